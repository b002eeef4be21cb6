"""Ingest of a feed whose files gain, lack or reorder columns over time.

Each file's header says where its values belong.  Files with the same header
are read together; a column that a file lacks is null in its rows, and one
that the table lacks is added to it as text.  The table lives in the catalog,
which holds its columns; adding one leaves earlier files as they are.
"""

from __future__ import annotations

import csv
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.plans.lineage import add_bronze_lineage, utc
from vitalake.sources.feeds import Feed
from vitalake.sources.files import read_csv


def delivered_files(spark: SparkSession, landing: str) -> list[tuple[int, str, tuple[str, ...]]]:
    """Arrival (in milliseconds), path and header of every file under a folder, in order of arrival.

    Only the first line of a file is read here, side by side for many files.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(landing)
    store = root.getFileSystem(conf)
    found, listing = [], store.listFiles(root, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getModificationTime(), status.getPath()))

    def header(path) -> tuple[str, ...]:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(store.open(path), "UTF-8"))
        try:
            return tuple(next(csv.reader([reader.readLine() or ""]), ()))
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda item: header(item[1]), found))
    return sorted((arrived, path.toString(), names) for (arrived, path), names in zip(found, headers, strict=True) if names)


def append_by_name(df: DataFrame, table: str, path: str, partition_by: str) -> None:
    """Add rows to a catalog table, creating it or adding columns to it as needed; columns are matched by name."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.partitionBy(partition_by).option("path", path).saveAsTable(table)
        return
    held = {c.lower() for c in spark.read.table(table).columns}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name.lower() not in held]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    given = {c.lower() for c in df.columns}
    rows = df.select(*(F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in spark.read.table(table).schema))
    rows.write.insertInto(table)


def ingest_evolving(spark: SparkSession, landing: str, feed: Feed, table: str, path: str, at: dt.datetime | None = None) -> DataFrame:
    """Load the files under `landing` that the table does not hold yet, and return the table.

    Declared columns keep their types and exist from the start; others are
    text.  Names are matched without regard to case.  Each group of files with
    the same header is one append; a run that stopped between two appends is
    completed by the next run.
    """
    files = delivered_files(spark, landing)
    if spark.catalog.tableExists(table):
        arrival = F.floor(F.unix_micros("delivered_at") / 1000)
        held = {tuple(r) for r in spark.read.table(table).select(arrival, "source_file").distinct().collect()}
        files = [f for f in files if (f[0], f[1].rsplit("/", 1)[-1]) not in held]
    declared = {f.name.lower(): f for f in feed.schema}
    groups: dict[tuple[str, ...], list[str]] = {}
    for _, file, header in files:
        groups.setdefault(header, []).append(file)
    for header, paths in groups.items():
        own = T.StructType([declared.get(name.lower(), T.StructField(name, T.StringType())) for name in header])
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in feed.schema if f.name not in own.names]
        rows = read_csv(spark, paths, own, arrival_column="delivered_at", recursive=False).select("*", *missing)
        append_by_name(add_bronze_lineage(rows, utc(at)), table, path, "ingest_date")
    return spark.read.table(table)
