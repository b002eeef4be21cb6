"""How the figures of each service month grew with later deliveries, in one pass over all versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.parsing import date_of_instant, utc_date
from vitalake.operators.versions import latest_per_key


def development(versions: DataFrame, key: str, service_time: str, amount: str, arrival: str = "delivered_at") -> DataFrame:
    """``(service_month, valuation_month, records, total, share_of_latest)`` as known at the end of each valuation month.

    A record's last version of a month counts from that month on, until the
    month of its next version.  So versions are first added up by service
    month, first and last valuation month, which leaves a few thousand rows
    at most; only these are repeated for each month between.  Amounts are
    never subtracted, so sums carry no rounding residue of replaced versions.
    Rows without a key or arrival time, and versions without a valid service
    time, are left out.
    """
    named = versions.withColumn("valued", F.trunc(date_of_instant(F.col(arrival)), "month")).where(F.col("valued").isNotNull())
    months = latest_per_key(named, [key, "valued"], arrival)
    until = F.lead("valued").over(Window.partitionBy(key).orderBy("valued"))
    spans = months.select(F.trunc(utc_date(service_time), "month").alias("service_month"), "valued", until.alias("until"), F.col(amount).alias("amount"))
    counted = spans.where("service_month is not null").groupBy("service_month", "valued", "until").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"))
    counted = counted.withColumn("end", named.agg(F.max("valued")).scalar())
    last = F.coalesce(F.add_months("until", -1), F.col("end"))
    each = counted.select(
        "service_month", "end", F.explode(F.sequence("valued", last, F.expr("INTERVAL 1 MONTH"))).alias("valuation_month"), "records", "total")
    sums = each.groupBy("service_month", "end", "valuation_month").agg(F.sum("records").alias("records"), F.sum("total").alias("total"))
    latest = F.max(F.when(F.col("valuation_month") == F.col("end"), F.col("total"))).over(Window.partitionBy("service_month"))
    return sums.select("service_month", "valuation_month", "records", "total",
                       F.when(latest != 0, F.col("total") / latest).alias("share_of_latest"))
