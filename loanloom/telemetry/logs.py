"""Parsing of JSON log lines from ETL runs into a typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.documents import (
    integer_member,
    parse_object,
    text_member,
    utc_member,
)
from loanloom.quality.error_log import normalize_severity

# Log line schema: maps each field to its JSON path and extractor function.
LINE_SCHEMA = {
    "logged_at": ("$.timestamp", utc_member),
    "level": ("$.level", text_member),
    "correlation_id": ("$.correlation_id", text_member),
    "logger": ("$.logger", text_member),
    "step": ("$.step", text_member),
    "message": ("$.message", text_member),
    "rows_processed": ("$.metrics.rows_processed", integer_member),
}

_RUN_LOGGER_PATTERN = r"\Aetl\.run_(\d+)\z"
_ERROR_CODE_PATTERN = r"\A\[([A-Z_]+)\]"


def parse_lines(events: DataFrame) -> DataFrame:
    """Parse each log event into a typed row; non-object lines are kept unparsed in `raw_line`."""
    lines = events.filter("kind = 'log'")
    documents = lines.withColumn("document", parse_object(events.sparkSession, "line"))
    parsed = documents.withColumns(
        {
            name: extract("document", path)
            for name, (path, extract) in LINE_SCHEMA.items()
        }
    )
    is_parsed = F.isnotnull("document")
    return parsed.select(
        "event_id",
        is_parsed.alias("is_parsed"),
        "logged_at",
        F.when(is_parsed, normalize_severity("level")).alias("severity"),
        "correlation_id",
        _extract_first_match("logger", _RUN_LOGGER_PATTERN)
        .try_cast("bigint")
        .alias("run_id"),
        "step",
        "message",
        _extract_first_match("message", _ERROR_CODE_PATTERN).alias("error_code"),
        "rows_processed",
        "ts",
        F.when(~is_parsed, F.col("line")).alias("raw_line"),
    ).dropDuplicates(["event_id"])


def summarise_errors_by_code(lines: DataFrame) -> DataFrame:
    """Return occurrences, distinct message count and first/last timestamps per run and error code."""
    return (
        lines.filter("run_id IS NOT NULL AND error_code IS NOT NULL")
        .groupBy("run_id", "error_code")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("message").alias("distinct_messages"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def _extract_first_match(column: str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(column, F.lit(pattern)), 0)
