"""Read and write binary shard files directly from tasks, on any Arrow-supported filesystem.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of
only one attempt, so files from failed or speculative attempts are never listed or read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanloom.session import resolve_hadoop_path


def qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI, so tasks resolve the same location as Spark."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")


def make_shard_name(index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then by `index`."""
    return f"shard-{TaskContext.get().partitionId():07}-{index:05}-{uuid.uuid4().hex}{suffix}"


def create(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    return file_system.open_output_stream(f"{folder}/{name}", None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows, which Spark would otherwise run as one task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path, mapping Hadoop's `s3a` and `s3n` schemes to `s3`."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
