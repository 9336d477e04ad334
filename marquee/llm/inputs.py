"""Readers and small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of one Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage and computes ``df`` once, in files that outlive any
    executor.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_found(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Documents, each whole in a column ``doc``, joined to what was ``found`` for their doc_id.

    Only ``doc`` and the columns of ``found`` meet, so documents may have columns of any name.
    """
    return docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("doc_id"), how)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small slices, which bounds a task's working memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
