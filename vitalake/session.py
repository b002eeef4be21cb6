"""Session settings the lakehouse jobs are designed for, and the shared folder they write to.

The jobs never change a session's settings themselves; a caller building a
session for large runs can start from `recommended_conf`.  Jobs that
checkpoint or need a scratch lake use the folder the cluster names in
``spark.checkpoint.dir`` (`ensure_checkpoint_dir`).  Adaptive query
execution re-plans each stage from measured sizes: it coalesces small
shuffle partitions, splits skewed join partitions (a hot patient or
organization key), and switches a join to broadcast only when the measured
side is under the broadcast threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_conf(shuffle_partitions: int = 2000, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a large cluster: roughly one shuffle partition per `partition_mb` of shuffled data."""
    size = f"{partition_mb}m"
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }


def apply(builder, conf: dict[str, str] | None = None):
    """Apply settings to a ``SparkSession.builder`` and return it."""
    for k, v in (conf or recommended_conf()).items():
        builder = builder.config(k, v)
    return builder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, taken from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The rows written once as a table in the shared checkpoint folder, and read back from it.

    Later steps neither repeat the work nor depend on the executors that did
    it.  The table stays until the cluster clears its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
