"""How many subjects hold each pair of codes.

A subject's distinct codes are collected once and paired in order, so the
rows made for a subject depend on how many codes there are, never on how
many records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_pair_counts(df: DataFrame, subject: str = "PATIENT", code: str = "CODE") -> DataFrame:
    """Distinct subjects holding both codes, per unordered pair ``code_a < code_b`` held by anyone."""
    held = df.select(F.col(subject).alias("subject"), F.col(code).cast("long").alias("code")).dropna()
    codes = held.groupBy("subject").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    first = codes.select("codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = first.select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients"))
