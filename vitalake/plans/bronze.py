"""Bronze ingest: delivered feed files into append-only, date-partitioned tables.

Every record of every delivered file is appended unchanged to
``bronze_<feed>`` with three lineage columns: ``ingested_at`` (the run's load
instant), ``source_file`` (the delivered file name) and ``ingest_date``
(UTC date of the load, the partition column).  Files are parsed by
executors with the feed's declared schema, so types never drift between
loads.  Each feed is loaded independently: a feed that fails (missing
files, header mismatch, malformed records) is reported and the others
still load.  A rerun appends the same records again; for exactly-once
loading of new deliveries only, use `vitalake.streaming.ingest`.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalake.plans.lineage import add_bronze_lineage, utc
from vitalake.plans.storage import Lake
from vitalake.sources.feeds import FEEDS, Feed
from vitalake.sources.files import read_csv, read_parquet

log = logging.getLogger(__name__)

STATUS_SCHEMA = "dataset string, status string, rows_written bigint, error string"


def bronze_table(feed: str) -> str:
    """Name of a feed's bronze table."""
    return f"bronze_{feed}"


def ingest_feed(spark: SparkSession, paths, feed: Feed, lake: Lake, at: dt.datetime, fmt: str = "csv",
                arrival_column: str | None = None) -> int:
    """Append one feed's files (CSV or Parquet) to its bronze table; returns the number of records appended.

    The record count is observed while the write runs, so it costs no
    second pass over the files; the observation sits in the writing stage
    itself, whose task results Spark applies once per partition, so a
    retried task is not counted twice.
    """
    reader = read_csv if fmt == "csv" else read_parquet
    df = add_bronze_lineage(reader(spark, paths, feed.schema, arrival_column=arrival_column), at)
    obs = Observation(f"ingest_{feed.name}")
    lake.append(df.observe(obs, F.count(F.lit(1)).alias("n")), bronze_table(feed.name), ["ingest_date"])
    return int(obs.get["n"])


def ingest_bronze(
    spark: SparkSession, landing: str, lake_root: str, at: dt.datetime | None = None, feeds: dict[str, Feed] = FEEDS,
    fmt: str = "csv", database: str | None = None, arrival_column: str | None = None,
) -> DataFrame:
    """Load every file under ``<landing>/<feed>/`` into ``bronze_<feed>``; one status row per feed.

    `fmt` is ``csv`` or ``parquet``.  With `database`, each bronze table is
    also registered in the catalog as ``<database>.bronze_<feed>``.  With
    `arrival_column` (say ``delivered_at``), each record also keeps its
    file's modification time, the delivery's arrival, which silver curation
    uses as the version order.
    """
    at, lake = utc(at), Lake(spark, lake_root)

    def one(name: str, feed: Feed) -> tuple:
        try:
            n = ingest_feed(spark, f"{landing.rstrip('/')}/{name}", feed, lake, at, fmt, arrival_column)
            if database:
                lake.register(bronze_table(name), database, partitioned=True)
            return name, "ok", n, None
        except Exception as exc:  # one failing feed must not stop the others
            log.error("bronze ingest of %s failed: %s", name, exc)
            return name, "failed", 0, f"{type(exc).__name__}: {exc}"

    # Feeds are independent Spark jobs; submitting them together lets the
    # scheduler fill the cluster when one feed alone would not.
    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        statuses = list(pool.map(lambda item: one(*item), feeds.items()))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)
