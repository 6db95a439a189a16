"""Readers for source extracts: one Parquet file or directory per table, named `<table>.parquet`."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.versions import latest
from loanloom.sources.schemas import (
    MIXED_CASE_COLUMNS,
    FEEDS_WITH_DUPLICATES,
    SCHEMAS,
    VERSIONED_TABLES,
)


class SourceError(ValueError):
    """Raised when an extract is missing columns from its declared schema."""


def lowercase_codes(df: DataFrame) -> DataFrame:
    """Lowercase statuses, roles and other codes so that jobs can compare them directly."""
    lowercase_exprs = {
        name: F.lower(name) for name in df.columns if name in MIXED_CASE_COLUMNS
    }
    if "kyc" in df.columns:
        lowercase_exprs["kyc"] = F.col("kyc").withField("status", F.lower("kyc.status"))
    return df.withColumns(lowercase_exprs)


@dataclass(frozen=True)
class Extracts:
    """Lazy readers for the source tables.

    Users and loans arrive as one row per version. Any feed may contain duplicates, so functions
    that take payments, ledger entries, audit rows or telemetry deduplicate after filtering.
    """

    spark: SparkSession
    folder: str
    _verified: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def raw(self, table: str) -> DataFrame:
        """Read the table as extracted, raising `SourceError` if a declared column is missing."""
        path = f"{self.folder}/{table}.parquet"
        df = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        if table not in self._verified:
            actual_columns = self.spark.read.parquet(path).columns
            if missing_columns := [
                name for name in df.columns if name not in actual_columns
            ]:
                raise SourceError(
                    f"{table} lacks the columns {', '.join(missing_columns)}"
                )
            self._verified.add(table)
        return df

    def read(self, table: str) -> DataFrame:
        """Read all rows of the table, with code columns lowercased."""
        return lowercase_codes(self.raw(table))

    def records(self, table: str) -> DataFrame:
        """Return one row per record, keeping the latest version or dropping duplicates."""
        df = self.read(table)
        if table in VERSIONED_TABLES:
            return latest(df)
        return (
            df.dropDuplicates(df.columns[:1]) if table in FEEDS_WITH_DUPLICATES else df
        )

    def users(self) -> DataFrame:
        """Return the latest version of each user."""
        return self.records("app_user")

    def loans(self) -> DataFrame:
        """Return the latest version of each loan."""
        return self.records("loan")
