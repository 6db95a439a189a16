"""Parse and serialize the JSON documents in audit rows and log lines.

Parse a string once with `parse_object`, then extract fields from the result by path (`$.a.b`).
A field that is missing or has the wrong type yields null without affecting other fields.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName, as_column
from loanloom.functions.dates import EPOCH, time_literal

_INTEGER = r"\A-?(0|[1-9]\d*)\z"
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_DATETIME_PREFIX = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONED_TIMESTAMP = _DATETIME_PREFIX + r"(Z|[+-]\d\d(:?\d\d)?)\z"
_NAIVE_TIMESTAMP = _DATETIME_PREFIX + r"\z|\A\d{4}-\d\d-\d\d\z"


def parse_object(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse `text` as a variant, or return null unless it is exactly one complete JSON object.

    Duplicate keys resolve to the last value; the session setting that allows them stays enabled.
    Spark's parsers ignore trailing content after the first value. To detect it, the text is also
    wrapped as `[<text>,<hash>]`, and the second element must equal the text's hash.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw_json = as_column(text)
    sentinel = F.xxhash64(raw_json).cast("string")
    wrapped_json = F.concat(F.lit("["), raw_json, F.lit(","), sentinel, F.lit("]"))
    is_single_object = raw_json.rlike(r"\A\s*\{") & (
        F.get_json_object(wrapped_json, "$[1]") == sentinel
    )
    return F.when(is_single_object, F.try_parse_json(raw_json))


def text_member(document: ColumnOrName, path: str) -> Column:
    """Extract the field at `path` as a decoded string."""
    return F.try_variant_get(document, path, "string")


def integer_member(document: ColumnOrName, path: str) -> Column:
    """Extract a quoted or unquoted integer field; other values, including 5.0, yield null."""
    field_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    text = text_member(document, path)
    return F.when(
        field_type.isin("BIGINT", "STRING") & text.rlike(_INTEGER),
        text.try_cast("bigint"),
    )


def decimal_member(document: ColumnOrName, path: str, decimal_type: str) -> Column:
    """Extract a quoted or unquoted numeric field rounded to `decimal_type`; null on overflow."""
    text = text_member(document, path)
    # Check the magnitude first: rounding a number with a huge exponent can stall a task for hours.
    magnitude = F.abs(F.when(text.rlike(_NUMBER), text).try_cast("double"))
    return (
        F.when(magnitude < 1e-39, "0")
        .when(magnitude < 1e38, text)
        .try_cast(decimal_type)
    )


def utc_member(document: ColumnOrName, path: str) -> Column:
    """Extract an ISO 8601 field as a UTC timestamp; values without an offset are assumed UTC."""
    text = text_member(document, path)
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    epoch_micros = F.unix_micros(with_seconds.try_cast("timestamp_ltz"))
    utc_timestamp = F.timestamp_add("MICROSECOND", epoch_micros, time_literal(EPOCH))
    naive_timestamp = text.try_cast("timestamp_ntz")
    return F.when(text.rlike(_ZONED_TIMESTAMP), utc_timestamp).when(
        text.rlike(_NAIVE_TIMESTAMP), naive_timestamp
    )


def json_object(**columns: ColumnOrName) -> Column:
    """Serialize the named columns as a JSON object, keeping null fields."""
    fields = [as_column(value).alias(name) for name, value in columns.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
