"""Streaming daily encounter counts by event time, with late rows counted apart.

Event time is the visit START (UTC); windows are UTC calendar days.  The
watermark of a delivery is the latest START in all deliveries that arrived
before it, minus the allowed delay (35 days).  A row whose day ends at or
before that watermark is late and is counted in ``late_rows`` instead of
``rows``.

All rows of one delivery and day are late or on time together, so the stream
only counts rows by delivery and day, in Spark's own checkpointed state, and
`daily_counts` applies the rule to those few counts.  The result depends
neither on how a delivery is split into files nor on how Spark groups files
into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.functions.parsing import parse_utc_time, utc_date
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import ENCOUNTERS
from vitalake.sources.files import with_lineage_schema
from vitalake.streaming.ingest import MAX_FILE_AGE

TABLE = "daily_encounter_counts_by_delivery"
DAY_MICROS = 86_400_000_000


def start_daily_counts(spark: SparkSession, source_glob: str, lake_root: str, checkpoint: str,
                       trigger: str = "available_now", files_per_batch: int = 1000) -> StreamingQuery:
    """Start the stream over stored encounter files (Parquet with lineage columns)."""
    lake = Lake(spark, lake_root)
    rows = (spark.readStream.schema(with_lineage_schema(ENCOUNTERS.schema)).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE).parquet(source_glob))
    counts = rows.withColumn("day", utc_date("START")).where("day is not null").groupBy(
        "source_file", "delivered_at", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros(parse_utc_time("START"))).alias("latest_us"))
    # every batch hands over all counts so far, so a replayed batch publishes the same table again
    w = counts.writeStream.outputMode("complete").foreachBatch(lambda batch, _: lake.publish(batch, TABLE)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()


def daily_counts(spark: SparkSession, lake_root: str, delay: dt.timedelta = dt.timedelta(days=35)) -> DataFrame:
    """On-time and late rows of every day, from all deliveries the stream has taken."""
    counts = Lake(spark, lake_root).read(TABLE)
    # one row per delivery, so a single task can order them
    earlier = Window.orderBy("delivered_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("source_file", "delivered_at").agg(F.max("latest_us").alias("latest_us")).select(
        F.col("source_file").alias("file"), F.col("delivered_at").alias("at"),
        (F.max("latest_us").over(earlier) - F.lit(delay // dt.timedelta(microseconds=1))).alias("watermark"))
    judged = counts.join(marks, F.col("source_file").eqNullSafe(F.col("file")) & F.col("delivered_at").eqNullSafe(F.col("at")))
    day_end = (F.unix_date("day").cast("bigint") + 1) * F.lit(DAY_MICROS)
    late = F.coalesce(day_end <= F.col("watermark"), F.lit(False))
    return judged.groupBy("day").agg(
        F.sum(F.when(late, 0).otherwise(F.col("rows"))).cast("bigint").alias("rows"),
        F.sum(F.when(late, F.col("rows")).otherwise(0)).cast("bigint").alias("late_rows"))
