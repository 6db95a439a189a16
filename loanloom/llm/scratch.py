"""Materialize intermediate tables in shared storage so they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.session import passing_folder, create_temp_folder, with_settings

Settings = Mapping[str, str] | None

# With a few fixed-width columns, this many rows use tens of megabytes per executor.
MAX_BROADCAST_ROWS = 250_000

# For stages that pass text to Python. Arrow batches can reach 64 MB by default, and each task holds
# several copies outside the JVM heap, where Spark can neither track nor spill them.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_WRITE_CONF = {
    # Upstream shuffle files are not read after the table is written, so free their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def write_table(rows: DataFrame, path: str, settings: Settings = None) -> DataFrame:
    """Write `rows` as Parquet to a new `path` with optional Spark `settings`, and read it back."""
    spark = rows.sparkSession
    with with_settings(spark, {**_WRITE_CONF, **(settings or {})}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, settings: Settings = None) -> DataFrame:
    """Materialize `rows` in a temporary table kept for the lifetime of the application."""
    return write_table(
        rows, f"{create_temp_folder(rows.sparkSession, 'corpus')}/rows", settings
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame if its row count is small.

    This avoids shuffling the texts joined to it. Larger DataFrames use a regular shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def stored_briefly(rows: DataFrame, settings: Settings = None) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary table that is deleted when the context exits."""
    with passing_folder(rows.sparkSession, "corpus") as temp_dir:
        yield write_table(rows, f"{temp_dir}/rows", settings)
