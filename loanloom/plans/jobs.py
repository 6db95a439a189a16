"""Jobs that load the warehouse from a directory of extracts into `store_dir` or a new store."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import BUSINESS_DATE
from loanloom.functions.money import ratio_or_zero
from loanloom.plans.run_log import STEP_LOG
from loanloom.plans.warehouse_load import load_warehouse
from loanloom.sources import landing
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore, replace_run
from loanloom.warehouse import star

EXTRACT_LOG = "extract_log"
EXTRACT_CONSUMER = landing.Consumer("extract_watermarks", "extracted")


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Run a full load of the star schema and return the facts with their natural keys."""
    store = TableStore(spark, store_dir)
    load_warehouse(Extracts(spark, data_dir), store, "full", run_date)
    return star.read_facts_with_natural_keys(store).select(
        "loan_id",
        "transaction_key",
        "date_key",
        "user_id",
        "product_code",
        "currency_code",
        "status",
        "principal_amount",
        "interest_amount",
        "total_amount",
    )


def etl_incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    run_dates: Sequence[date] = (date(2025, 1, 1), date(2025, 10, 1), BUSINESS_DATE),
) -> DataFrame:
    """Run one incremental load per date and return each fact with the run date that loaded it."""
    store = TableStore(spark, store_dir)
    for run_date in run_dates:
        load_warehouse(Extracts(spark, data_dir), store, "incremental", run_date)
    return star.read_facts_with_natural_keys(store).select(
        "loan_id",
        "run_date",
        "status",
        "principal_amount",
        "outstanding_balance",
        "updated_at",
    )


def etl_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    mode: str = "full",
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Extract and validate without loading; return row counts and error rate per target table."""
    store = TableStore(spark, store_dir)
    run = load_warehouse(Extracts(spark, data_dir), store, mode, run_date, dry_run=True)
    validation_steps = store.read(STEP_LOG, [run.id]).filter("step_type = 'transform'")
    rows_rejected = F.col("rows_rejected")
    error_rate = ratio_or_zero(
        rows_rejected * 100, F.col("rows_processed") + rows_rejected, 5, 2
    )
    return validation_steps.select(
        "target_table",
        F.col("rows_read").alias("rows_extracted"),
        F.col("rows_processed").alias("rows_transformed"),
        rows_rejected,
        error_rate.alias("error_rate_pct"),
    )


def source_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    modes: Sequence[str] = landing.MODES,
    since: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Land the source tables once per mode and return the row counts and next watermarks.

    All modes start from the previously stored watermarks, or from `since` in a new store. The rows
    and watermarks are stored separately from those of warehouse loads.
    """
    store = TableStore(spark, store_dir)
    source = Extracts(spark, data_dir)
    first_run_id = store.commits + 1
    watermarks = landing.read_watermarks(store, since, EXTRACT_CONSUMER)
    for mode in modes:
        run_id = store.commits + 1
        landing_results = landing.land_tables(
            source, store, run_id, mode, watermarks, consumer=EXTRACT_CONSUMER
        )
        store.commit(
            landing.advance_watermarks(
                spark, landing_results, run_id, EXTRACT_CONSUMER
            ),
            replace_run(
                EXTRACT_LOG, landing.landings_to_df(spark, landing_results), run_id
            ),
        )
    return (
        store.read(EXTRACT_LOG).filter(F.col("run_id") >= first_run_id).drop("run_id")
    )
