"""Streaming file sources that read Parquet files from landing directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.session import resolve_hadoop_path
from loanloom.sources.extracts import lowercase_codes
from loanloom.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory with one subdirectory per table. Move Parquet files in once fully written."""

    spark: SparkSession
    folder: str
    max_files_per_batch: int = 1000

    def read(self, table: str) -> DataFrame:
        """Read the table as a stream with lowercased codes, creating its directory if missing."""
        file_system, path = resolve_hadoop_path(self.spark, f"{self.folder}/{table}")
        file_system.mkdirs(path)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return lowercase_codes(reader.parquet(f"{self.folder}/{table}"))
