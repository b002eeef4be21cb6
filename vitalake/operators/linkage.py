"""Probable duplicates: records of one person that share no identifier, found by how well names and birth dates agree.

Records are compared if they share one of several blocking keys.  Each field
of a pair agrees on some level (equal, an edit apart, different).  How often
chance gives a level follows from pairs of records drawn at random; how often
a real person gives it is learnt without labelled pairs, by expectation
maximisation over the counts of all combinations of levels.  Together they
give the probability that a pair is one person.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.session import saved

FIELDS = ("FIRST", "LAST", "BIRTHDATE", "GENDER")
ROUNDS = 100


def _edits(a: Column, b: Column) -> Column:
    return F.when(a == b, 0).when(F.levenshtein(a, b, 2) == 1, 1).when(F.levenshtein(a, b, 2) == 2, 2).otherwise(3)


def agreement(a: str, b: str) -> Column:
    """The levels of all fields of two records as one text, such as ``0,1,0,0``; ``x`` where a value is missing."""
    def own(field: str, level) -> Column:
        left, right = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        return F.when(left.isNull() | right.isNull(), "x").otherwise(level(left, right).cast("string"))

    def dates(left: Column, right: Column) -> Column:
        typed = (F.abs(F.datediff(left, right)) <= 1) | (F.levenshtein(left.cast("string"), right.cast("string"), 1) == 1)
        return F.when(left == right, 0).when(typed, 1).when(F.year(left) == F.year(right), 2).otherwise(3)

    return F.concat_ws(",", own("FIRST", _edits), own("LAST", _edits), own("BIRTHDATE", dates), own("GENDER", lambda x, y: F.when(x == y, 0).otherwise(1)))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """``(id_a, id_b, levels)`` for records with the same birth date and initials, or the same first name and ends of the last.

    Keys are narrow, so a block grows far slower than the table; a missing
    value puts a record in no block of that key.
    """
    initials = F.struct(F.substring("FIRST", 1, 2), F.substring("LAST", 1, 1))
    ends = F.struct(F.substring("LAST", 1, 1), F.substring("LAST", -2, 2))
    keys = F.array(F.when(F.col("FIRST").isNotNull() & F.col("LAST").isNotNull(), F.xxhash64(F.lit(1), "BIRTHDATE", initials, F.col("BIRTHDATE").isNull())),
                   F.when(F.col("FIRST").isNotNull() & F.col("LAST").isNotNull(), F.xxhash64(F.lit(2), "FIRST", ends)))
    blocked = people.select(F.struct("Id", *FIELDS).alias("a"), F.explode(keys).alias("key")).where("key is not null")
    pairs = blocked.join(blocked.withColumnRenamed("a", "b"), "key").where("a.Id < b.Id")
    return pairs.select(F.col("a.Id").alias("id_a"), F.col("b.Id").alias("id_b"), agreement("a", "b").alias("levels")).distinct()


def chance_levels(people: DataFrame, rows: int) -> list[dict[str, float]]:
    """For each field, how often two records agree on each level by chance.

    Equal values are counted exactly from the values' frequencies, other
    levels on about as many random pairs as there are records.
    """
    drawn = people.select(F.struct("Id", *FIELDS).alias("a"), F.pmod(F.xxhash64(F.lit(1), "Id"), F.lit(rows)).alias("draw"))
    other = people.select(F.struct("Id", *FIELDS).alias("b"), F.pmod(F.xxhash64(F.lit(2), "Id"), F.lit(rows)).alias("draw"))
    counts = drawn.join(other, "draw").where("a.Id <> b.Id").groupBy(agreement("a", "b").alias("levels")).count().collect()
    found = []
    for k, field in enumerate(FIELDS):
        level: dict[str, float] = defaultdict(float)
        for r in counts:
            level[r["levels"].split(",")[k]] += r["count"]
        level.pop("x", None)
        total = max(sum(level.values()), 1.0)
        values = people.where(F.col(field).isNotNull()).groupBy(field).count()
        same, known = values.agg(F.sum(F.col("count") * (F.col("count") - 1).cast("double")), F.sum("count").cast("double")).first()
        chances = {x: max(level[x], 0.5) / total for x in "123"}
        if known and known > 1:
            chances["0"] = max(same, 1.0) / (known * (known - 1))
        found.append({"0": 0.5 / total, "x": 1.0} | chances)
    return found


def match_probabilities(patterns: dict[str, int], chance: list[dict[str, float]], pairs: float) -> dict[str, float]:
    """The probability that a pair is one person, by its levels, from the counts of all candidate pairs.

    `pairs` is the number of all pairs of records; those that are no
    candidates count as different persons.
    """
    real = [{"0": 0.8, "1": 0.1, "2": 0.05, "3": 0.05, "x": 1.0} for _ in FIELDS]
    share, found = min(0.5, max(1.0, sum(patterns.values()) / 2) / pairs), {}
    for _ in range(ROUNDS):
        for levels in patterns:
            alike, apart = share, 1 - share
            for k, level in enumerate(levels.split(",")):
                alike, apart = alike * real[k][level], apart * chance[k][level]
            found[levels] = alike / (alike + apart)
        share = min(0.5, max(sum(found[x] * n for x, n in patterns.items()), 0.5) / pairs)
        for k in range(len(FIELDS)):
            weight = dict.fromkeys("0123", 0.1)  # a little of every level, so that none becomes impossible
            for levels, n in patterns.items():
                if (level := levels.split(",")[k]) != "x":
                    weight[level] += found[levels] * n
            real[k] = {level: w / sum(weight.values()) for level, w in weight.items()} | {"x": 1.0}
    return found


def probable_duplicates(people: DataFrame, least: float = 0.5) -> DataFrame:
    """``(id_a, id_b, probability)`` for pairs of records that are one person with probability `least` or more.

    `people` has one row per ``Id`` with ``FIRST``, ``LAST``, ``BIRTHDATE`` (a
    date) and ``GENDER``.  Missing values count neither for nor against a
    pair; records without a first or last name are in none.
    """
    people = saved(people.select("Id", *FIELDS).where("Id is not null"))
    rows = people.count()
    pairs = saved(candidate_pairs(people))
    patterns = {r["levels"]: r["count"] for r in pairs.groupBy("levels").count().collect()}
    chosen = {}
    if patterns:
        chosen = match_probabilities(patterns, chance_levels(people, rows), rows * (rows - 1) / 2)
    judged = people.sparkSession.createDataFrame([(x, p) for x, p in chosen.items() if p >= least], "levels string, probability double")
    return pairs.join(F.broadcast(judged), "levels").select("id_a", "id_b", "probability")
