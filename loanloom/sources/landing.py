"""Full and watermark-based incremental loads of source tables into the landing layer."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import EPOCH, time_literal
from loanloom.session import run_in_parallel, create_local_df
from loanloom.sources import market
from loanloom.sources.extracts import Extracts, lowercase_codes
from loanloom.sources.store import TableStore, Write, replace, replace_run

WATERMARKS = "etl_watermarks"
MODES = ("full", "incremental")

# Password hashes, phone numbers, addresses and identity documents are never ingested.
USER_COLUMNS = (
    "id",
    "email",
    "full_name",
    "role",
    "credit_score",
    "region_code",
    "is_active",
    "created_at",
    "updated_at",
)


class SourceConfig(NamedTuple):
    """A table's source system, columns to land, and timestamp column for change detection."""

    system: str
    columns: Sequence[str]
    change_time: str | None = None


SOURCES = {
    "app_user": SourceConfig("transaction_db", USER_COLUMNS, "updated_at"),
    "loan": SourceConfig("transaction_db", ["*"], "updated_at"),
    "loan_application": SourceConfig(
        "transaction_db", ["* EXCEPT (purpose)"], "updated_at"
    ),
    "transaction_ledger": SourceConfig(
        "transaction_db", ["* EXCEPT (description)"], "created_at"
    ),
    "repayment_schedule": SourceConfig("transaction_db", ["*"], "created_at"),
    "ref_entry": SourceConfig("reference_db", ["*"]),
    "market_rate": SourceConfig("market_db", ["*"]),
}


class Consumer(NamedTuple):
    """A consumer of source data, with its own watermark table and landing table prefix."""

    watermarks: str
    prefix: str

    def table_for(self, source_table: str) -> str:
        """Return the landing table name for a source table."""
        return f"{self.prefix}_{source_table}"


WAREHOUSE_CONSUMER = Consumer(WATERMARKS, "landed")


class LandingResult(NamedTuple):
    """Load metrics for one landed table."""

    mode: str
    table_name: str
    source_system: str
    row_count: int
    next_watermark: datetime | None


def land_tables(
    extracts: Extracts,
    store: TableStore,
    run_id: int,
    mode: str,
    watermarks: Mapping[str, datetime],
    before: date | None = None,
    tables: Sequence[str] = tuple(SOURCES),
    abandoned_runs: Sequence[int] = (),
    consumer: Consumer = WAREHOUSE_CONSUMER,
) -> list[LandingResult]:
    """Copy raw source rows into the store under `run_id`.

    An incremental load selects rows changed after the table's watermark and earlier than `before`,
    if given. Lookups are loaded in full, and market data as the latest snapshot as of `before`.
    Row counts and next watermarks are observed during the write, so they match the landed data.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    writes, observations = [], {}
    for table, df in zip(tables, run_in_parallel(extracts.spark, extracts.raw, tables)):
        source = SOURCES[table]
        df = df.selectExpr(*source.columns)
        if table == "market_rate":
            df = market.get_latest_snapshot(df, as_of=before)
        if source.change_time:
            if mode == "incremental":
                df = _filter_changed_rows(
                    df, source.change_time, watermarks[table], before
                )
            observations[table] = Observation()
            df = df.observe(
                observations[table], F.max(source.change_time).alias("time")
            )
        writes.append(
            replace_run(consumer.table_for(table), df, run_id, abandoned_runs)
        )
    counts = store.commit(*writes)
    next_watermarks = {
        table: obs.get["time"] or watermarks[table]
        for table, obs in observations.items()
    }
    return [
        LandingResult(
            mode,
            table,
            SOURCES[table].system,
            counts[write.table],
            next_watermarks.get(table),
        )
        for table, write in zip(tables, writes)
    ]


def read_landed_rows(store: TableStore, table: str, run_id: int) -> DataFrame:
    """Read the rows landed by a warehouse load, with code columns lowercased."""
    return lowercase_codes(
        store.read(WAREHOUSE_CONSUMER.table_for(table), [run_id]).drop("run_id")
    )


def landings_to_df(spark: SparkSession, landings: Sequence[LandingResult]) -> DataFrame:
    """Convert landing results to a DataFrame."""
    return create_local_df(
        spark,
        landings,
        """mode string, table_name string, source_system string, row_count bigint,
           next_watermark timestamp_ntz""",
    )


def read_watermarks(
    store: TableStore,
    default: datetime = EPOCH,
    consumer: Consumer = WAREHOUSE_CONSUMER,
) -> dict[str, datetime]:
    """Return each incremental table's watermark, or `default` if it has never been loaded."""
    watermarks = {
        table: default for table, source in SOURCES.items() if source.change_time
    }
    stored_df = store.find(consumer.watermarks)
    if stored_df is not None:
        watermarks.update(
            stored_df.select("table_name", "watermark").take(len(SOURCES))
        )
    return watermarks


def advance_watermarks(
    spark: SparkSession,
    landings: Sequence[LandingResult],
    run_id: int,
    consumer: Consumer = WAREHOUSE_CONSUMER,
) -> Write:
    """Build the watermark update; commit it with or after outputs derived from the landed rows."""
    watermarks_df = landings_to_df(spark, landings).filter("next_watermark IS NOT NULL")
    columns = (
        "source_system",
        "table_name",
        "next_watermark AS watermark",
        f"{run_id} AS run_id",
    )
    return replace(consumer.watermarks, watermarks_df.selectExpr(*columns))


def _filter_changed_rows(
    df: DataFrame, time_col: str, watermark: datetime, before: date | None
) -> DataFrame:
    changed_df = df.filter(F.col(time_col) > time_literal(watermark))
    return (
        changed_df
        if before is None
        else changed_df.filter(F.col(time_col) < time_literal(before))
    )
