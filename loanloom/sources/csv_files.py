"""Read and write CSV files for bulk loads, using a lossless dialect.

Fields are enclosed in double quotes, and embedded quotes are escaped by doubling. Null is an
unquoted empty field, and an empty string is `""`. Backslashes, leading and trailing whitespace
and line breaks are preserved as is.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so keep each file small.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` as CSV to `folder`, which must not already exist."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on any row that does not match `schema`."""
    return _make_csv_reader(spark).schema(schema).csv(folder, mode="FAILFAST")


def read_csv_as_text(
    spark: SparkSession, folder: str, columns: Sequence[str], corrupt_record_col: str
) -> DataFrame:
    """Read fields as strings, keeping raw rows with a wrong field count in `corrupt_record_col`."""
    schema = ", ".join(f"{name} string" for name in (*columns, corrupt_record_col))
    return (
        _make_csv_reader(spark)
        .schema(schema)
        .csv(folder, columnNameOfCorruptRecord=corrupt_record_col)
    )


def _make_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads any value equal to `nullValue` as null, even when quoted, so use a random
    # sentinel that does not occur in the data.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
