"""Written tables: partition overwrites, appends and published snapshots.

A snapshot is a complete write into a new folder; Spark's commit protocol
writes ``_SUCCESS`` only after every task has committed, so a folder without
it is never read.  Readers take the newest complete snapshot.  A dynamic
partition overwrite replaces only the partitions present in the written rows, but
deletes the old ones first; tables with readers are kept as in ``periods`` instead.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def new_snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot under ``root`` and return its folder."""
    path = new_snapshot_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, root: str) -> DataFrame:
    """``df`` as a new snapshot, so that it is computed once however often it is used."""
    return df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, root))


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot folder under ``root``, or None."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    for name in reversed([n for n in names if n.startswith("v-")]):
        path = f"{root.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
