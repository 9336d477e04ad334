"""Files that tasks write and read themselves, on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from marquee.session import fresh_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder on shared storage, as a full URI that tasks on any machine can open."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, label))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return files.makeQualified(path).toString()


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of the same task uses, so a retry never overwrites."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str):
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
