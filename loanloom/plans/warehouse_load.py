"""Warehouse load pipeline: extract, stage and validate, load dimensions, then load facts.

Every phase is idempotent, and the facts, snapshot and watermarks are written in a single final
commit. A load that fails at any point can therefore be recovered by rerunning it.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.domain import CALENDAR_END, HISTORY_START
from loanloom.functions.credit import loan_date
from loanloom.functions.dates import date_literal, to_date_key, midnight
from loanloom.operators.joins import union_by_name, anti_join
from loanloom.operators.versions import latest
from loanloom.plans.run_log import Run, Step
from loanloom.quality.validation import LOAN, USER, filter_valid_rows
from loanloom.sources import landing, market
from loanloom.sources.extracts import Extracts
from loanloom.sources.merging import (
    id_range_partition_expr,
    rebalance_for_write,
    upsert_by_id,
)
from loanloom.sources.store import TableStore, Write, replace
from loanloom.warehouse import (
    dimensions,
    enrichment,
    facts,
    snapshots,
    staging,
    star,
    user_history,
)

# The latest version of every user and loan seen so far, valid or not. Incremental runs validate
# borrowers against the known users and compute the snapshot from both tables.
KNOWN_USERS = "known_users"
KNOWN_LOANS = "known_loans"

# Maps each validated source table to its target warehouse table.
TARGET_TABLES = {
    "app_user": user_history.DIM_USER,
    "ref_entry": dimensions.DIM_PRODUCT,
    "loan": star.FACTS,
}
_LOGGED_TABLES = {
    *TARGET_TABLES.values(),
    dimensions.DIM_DATE,
    dimensions.DIM_CURRENCY,
    dimensions.DIM_STATUS,
    snapshots.SNAPSHOTS,
}


def load_warehouse(
    extracts: Extracts,
    store: TableStore,
    mode: str,
    run_date: date,
    dry_run: bool = False,
    quarters_until: int = facts.QUARTERLY_PARTITIONS_UNTIL,
) -> Run:
    """Load the star schema in `store` from `extracts` and return the logged run.

    A full load reads every row. An incremental load reads rows changed after the stored watermarks
    and before `run_date`. Invalid rows are logged and rejected, which marks the run as partial.
    A dry run stops after validation and reads only the sources that are validated. Facts are
    partitioned by quarter up to the year `quarters_until`.
    """
    with Run(store, mode, run_date, dry_run) as run:
        watermarks = landing.read_watermarks(store)
        landing_results = _extract(run, extracts, watermarks)
        users, loans = _stage(run, landing_results)
        if not dry_run:
            _load_dimensions(run, users, loans)
            _load_facts(
                run,
                users,
                loans,
                landing_results,
                _is_backdated_run(run, watermarks),
                quarters_until,
            )
    return run


def _extract(
    run: Run, extracts: Extracts, watermarks: Mapping[str, datetime]
) -> list[landing.LandingResult]:
    with run.phase("extract", "extract") as steps:
        landing_results = landing.land_tables(
            extracts,
            run.store,
            run.id,
            run.mode,
            watermarks,
            before=run.date,
            tables=tuple(TARGET_TABLES if run.dry_run else landing.SOURCES),
            abandoned_runs=run.abandoned,
        )
        for result in landing_results:
            table = result.table_name
            steps.append(
                Step(f"extract_{table}", table, rows_processed=result.row_count)
            )
    return landing_results


def _stage(
    run: Run, landing_results: list[landing.LandingResult]
) -> tuple[DataFrame, DataFrame]:
    """Stage the latest landed row per user and loan, and return both with validation results."""
    with run.phase("validate", "transform") as steps:
        users = latest(_read_landed(run, "app_user"))
        loans = latest(_read_landed(run, "loan"))
        known_users = _read_known_records(run, KNOWN_USERS)
        staged = staging.stage(
            run.store, users, loans, run.id, known_users, run.abandoned
        )
        rows_read = {result.table_name: result.row_count for result in landing_results}
        product_count = (
            _read_landed(run, "ref_entry").filter("ref_type = 'product'").count()
        )
        counts = {"ref_entry": (product_count, product_count, 0)}
        for entity, result in staged.items():
            counts[entity.table] = (
                rows_read[entity.table],
                result.valid_rows,
                result.invalid_rows,
            )
        for table, target in TARGET_TABLES.items():
            steps.append(Step(f"validate_{table}", table, target, *counts[table]))
    return staged[USER].rows, staged[LOAN].rows


def _load_dimensions(run: Run, users: DataFrame, loans: DataFrame) -> None:
    with run.phase("load_dimensions", "load") as steps:
        ref_entries = _read_landed(run, "ref_entry")
        steps += _commit(
            run,
            *dimensions.load_static_dimensions(
                run.store, ref_entries, *_get_calendar_range(run, loans)
            ),
            *dimensions.upsert_product_dimension(run.store, ref_entries, run.date),
            *user_history.merge(run.store, filter_valid_rows(users), ref_entries),
        )


def _load_facts(
    run: Run,
    users: DataFrame,
    loans: DataFrame,
    landing_results: list[landing.LandingResult],
    is_backdated: bool,
    quarters_until: int,
) -> None:
    with run.phase("load_facts", "load") as steps:
        quotes = market.get_current_quotes(_read_landed(run, "market_rate"))
        enriched_loans = enrichment.with_usd_amount(filter_valid_rows(loans), quotes)
        run_date = date_literal(run.date).alias("run_date")
        extra_cols = "fx_rate", "amount_usd", "run_id", run_date
        originations = facts.originations(
            enriched_loans, *extra_cols, quarters_until=quarters_until
        )
        facts_df = star.with_dimension_keys(run.store, originations)
        all_users, known_users_write = _merge_known_records(
            run, KNOWN_USERS, users, "role", "credit_score"
        )
        snapshot_cols = (
            "status",
            "principal_amount",
            "interest_rate",
            "outstanding_balance",
        )
        all_loans, known_loans_write = _merge_known_records(
            run, KNOWN_LOANS, loans, *snapshot_cols
        )
        steps += _commit(
            run,
            *facts.append_originations(run.store, star.FACTS, facts_df),
            enrichment.log_missing_fx_rates(enriched_loans, run.id),
            *(
                []
                if is_backdated
                else [snapshots.replace_day(all_users, all_loans, run.date)]
            ),
            known_users_write,
            known_loans_write,
            landing.advance_watermarks(run.store.spark, landing_results, run.id),
        )


def _get_calendar_range(run: Run, loans: DataFrame) -> tuple[date, date]:
    """Return the calendar's date range in whole years, covering the run and its valid loans."""
    loan_date_range = (
        filter_valid_rows(loans).agg(F.min(loan_date()), F.max(loan_date())).first()
    )
    years = [
        day.year
        for day in (HISTORY_START, CALENDAR_END, run.date, *loan_date_range)
        if day
    ]
    return date(min(years), 1, 1), date(max(years), 12, 31)


def _is_backdated_run(run: Run, watermarks: Mapping[str, datetime]) -> bool:
    """Return whether earlier loads have passed the run date, so its snapshot must be preserved.

    A full load always aggregates the whole extract, so it can still backfill a missing snapshot.
    """
    if max(watermarks["app_user"], watermarks["loan"]) < midnight(run.date):
        return False
    existing_snapshot = run.store.read(snapshots.SNAPSHOTS, [to_date_key(run.date)])
    return run.mode != "full" or not existing_snapshot.isEmpty()


def _read_landed(run: Run, table: str) -> DataFrame:
    return landing.read_landed_rows(run.store, table, run.id)


def _read_known_records(run: Run, table: str) -> DataFrame | None:
    return run.store.find(table) if run.mode == "incremental" else None


def _merge_known_records(
    run: Run, table: str, staged_df: DataFrame, *columns: str
) -> tuple[DataFrame, Write]:
    """Return all known records as of this run, and the write that persists the staged ones."""
    updates_df = staged_df.select("id", *columns)
    existing_df = _read_known_records(run, table)
    if existing_df is None:
        return updates_df, replace(
            table,
            rebalance_for_write(updates_df, id_range_partition_expr("id")),
            id_range_partition_expr("id"),
        )
    return union_by_name(
        updates_df, anti_join(existing_df, updates_df, "id")
    ), upsert_by_id(run.store, table, updates_df)


def _commit(run: Run, *writes: Write) -> list[Step]:
    return [
        Step(f"load_{table}", target_table=table, rows_processed=row_count)
        for table, row_count in run.store.commit(*writes).items()
        if table in _LOGGED_TABLES
    ]
