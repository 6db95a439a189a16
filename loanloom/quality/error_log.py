"""Shared error log in which every job records rejected and suspect rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName
from loanloom.operators.joins import anti_join
from loanloom.sources.store import TableStore, Write, replace_partition

ERROR_LOG = "error_log"
SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL")


def normalize_severity(level: ColumnOrName) -> Column:
    """Convert a log level to upper case, defaulting to ERROR if it is unknown or null."""
    return F.when(F.upper(level).isin(*SEVERITIES), F.upper(level)).otherwise("ERROR")


def log_errors(
    errors: DataFrame,
    process: str,
    run_id: int,
    severity: str | Column = "ERROR",
    abandoned_runs: Sequence[int] = (),
) -> Write:
    """Return a write that overwrites the error log partition for this process and run.

    `errors` must have `source_table`, `record_id`, `error_code`, `error_message` and the offending
    values as `error_data`. Entries that the process logged for `abandoned_runs` are dropped.
    """
    entries = errors.select(
        F.lit(f"{process}-{run_id}").alias("process_run"),
        F.lit(run_id).alias("run_id"),
        F.lit(process).alias("process_name"),
        normalize_severity(F.lit(severity)).alias("severity"),
        "source_table",
        "record_id",
        "error_code",
        "error_message",
        "error_data",
    )
    replaced_partitions = [f"{process}-{run}" for run in (run_id, *abandoned_runs)]
    return replace_partition(ERROR_LOG, entries, "process_run", *replaced_partitions)


def filter_unlogged_errors(
    store: TableStore, errors: DataFrame, process: str
) -> DataFrame:
    """Return the errors that no run of the process has logged with the same code and values."""
    if (log_df := store.find(ERROR_LOG)) is None:
        return errors
    logged_errors = log_df.filter(F.col("process_run").startswith(f"{process}-"))
    return anti_join(
        errors, logged_errors, "source_table", "record_id", "error_code", "error_data"
    )
