"""Lake tables on any Hadoop-compatible file system (local, HDFS, S3A).

Append-only tables are plain Parquet folders: each append is one Spark write
whose files become visible when the job commits.

Replaceable tables (silver and gold) write their complete new content to a
fresh folder and then swap one small pointer file that names it, so a failed
write leaves the old content readable.  A publish may carry the progress of
the run that made it, as rows (say, the deliveries applied so far); they lie
in the same folder and so change together with the data.

One writer per table at a time.  Folders of earlier content stay in place for
the caller to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER = "_current"
#: Codec of the tables' Parquet files.
COMPRESSION = "zstd"


class Lake:
    """A folder of lake tables: ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p))

    def _current(self, table: str) -> str | None:
        """The folder of a table's current content, or None for an absent or append-only table."""
        pointer = f"{self.path(table)}/{POINTER}"
        if not self._exists(pointer):
            return None
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pointer)
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            return f"{self.path(table)}/{stream.readUTF()}"
        finally:
            stream.close()

    def _point_to(self, table: str, name: str) -> None:
        """Swap the pointer file in one rename."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsc.hadoopConfiguration()
        new, pointer = (hadoop.Path(f"{self.path(table)}/{n}") for n in (f"{POINTER}-{name}", POINTER))
        out = new.getFileSystem(conf).create(new, False)
        try:
            out.writeUTF(name)
        finally:
            out.close()
        rename = getattr(hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf).rename(
            new.getFileSystem(conf).makeQualified(new), new.getFileSystem(conf).makeQualified(pointer), options)

    def exists(self, table: str) -> bool:
        return self._exists(self.path(table)) and (self._current(table) is not None
                                                   or self._exists(f"{self.path(table)}/_SUCCESS"))

    def append(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Add rows to an append-only table, also after its content was replaced."""
        current = self._current(table)
        df.write.mode("append").partitionBy(*partition_by).parquet(
            f"{current}/rows" if current else self.path(table), compression=COMPRESSION)

    def publish(self, df: DataFrame, table: str, progress: DataFrame | None = None, partition_by: Sequence[str] = ()) -> None:
        """Replace the content of `table` by `df`, and its progress rows by `progress`."""
        if self._exists(f"{self.path(table)}/_spark_metadata"):
            raise ValueError(f"{table} is the sink of a file stream, which keeps its own list of files; it cannot be replaced")
        name = f"content-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path(table)}/{name}/rows", compression=COMPRESSION)
        if progress is not None:
            progress.write.parquet(f"{self.path(table)}/{name}/progress")
        self._point_to(table, name)

    def read(self, table: str) -> DataFrame:
        """Current content of a table."""
        current = self._current(table)
        return self.spark.read.parquet(f"{current}/rows" if current else self.path(table))

    def progress(self, table: str) -> DataFrame | None:
        """The progress rows published with the current content, if any."""
        current = self._current(table)
        return self.spark.read.parquet(f"{current}/progress") if current and self._exists(f"{current}/progress") else None

    def superseded(self, table: str) -> list[str]:
        """Files and folders of a replaced table that its current content no longer needs."""
        current = self._current(table)
        if current is None:
            return []
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        names = [s.getPath().getName() for s in folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)]
        return [f"{self.path(table)}/{n}" for n in sorted(names) if n != POINTER and n != current.rsplit("/", 1)[-1]]

    def register(self, table: str, database: str, partitioned: bool = False) -> str:
        """Name the table's current content in the catalog as ``<database>.<table>``; returns the name.

        Register a replaceable table again after each publish, so that catalog
        readers move on to its new content.
        """
        name, current = f"`{database}`.`{table}`", self._current(table)
        location = f"{current}/rows" if current else self.path(table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if not self.spark.catalog.tableExists(f"{database}.{table}"):
            self.spark.catalog.createTable(f"{database}.{table}", path=location, source="parquet")
        elif current:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{database}.{table}")
        return f"{database}.{table}"
