"""Staging tables that hold each run's rows and validation results until they are loaded."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanloom.operators.joins import union_by_name
from loanloom.quality import validation
from loanloom.quality.error_log import log_errors
from loanloom.quality.validation import LOAN, USER, Entity
from loanloom.session import passing_folder, create_local_df
from loanloom.sources.csv_files import read_csv, write_csv
from loanloom.sources.store import TableStore, replace_run

STAGING_COUNTS = "staging_counts"
BULK_USERS = "staging_user_bulk"


class StagedEntity(NamedTuple):
    """One entity's staged rows for a run, each with its `error_code`."""

    rows: DataFrame
    valid_rows: int
    invalid_rows: int


def stage(
    store: TableStore,
    users: DataFrame,
    loans: DataFrame,
    run_id: int,
    existing_users: DataFrame | None = None,
    abandoned_runs: Sequence[int] = (),
) -> dict[Entity, StagedEntity]:
    """Stage and validate a run's users and loans, log invalid rows and record the row counts.

    A loan's borrower may be in `users` or in `existing_users`, the users loaded by previous runs.
    """
    validated = {
        USER: validation.check_users(users),
        LOAN: validation.check_loans(loans, union_by_name(users, existing_users)),
    }
    observations, writes = {entity: Observation() for entity in validated}, []
    for entity, df in validated.items():
        observed = df.observe(
            observations[entity],
            F.count_if(F.isnull("error_code")).alias("valid_rows"),
            F.count("error_code").alias("invalid_rows"),
        )
        table = f"staging_{entity.name.lower()}"
        writes.append(replace_run(table, observed, run_id, abandoned_runs))
    writes = store.write_ahead(*writes)
    staged = {
        entity: StagedEntity(write.rows, **observations[entity].get)
        for entity, write in zip(validated, writes)
    }
    rejected = union_by_name(
        *[
            validation.get_rejected_rows(batch.rows, entity)
            for entity, batch in staged.items()
        ]
    )
    row_counts = create_local_df(
        store.spark,
        [
            (entity.name, batch.valid_rows, batch.invalid_rows)
            for entity, batch in staged.items()
        ],
        "entity string, valid_rows bigint, invalid_rows bigint",
    )
    store.commit(
        *writes,
        log_errors(rejected, "staging", run_id, abandoned_runs=abandoned_runs),
        replace_run(STAGING_COUNTS, row_counts, run_id, abandoned_runs),
    )
    return staged


def bulk_load_users(store: TableStore, raw_users: DataFrame, run_id: int) -> DataFrame:
    """Stage the raw user rows via CSV files and return the run's staged rows."""
    users = raw_users.selectExpr(
        "id AS user_id",
        "email",
        "full_name",
        "role",
        "credit_score",
        "region_code",
        "if(is_active, 1, 0) AS is_active",
        "updated_at",
    )
    with passing_folder(store.spark, "user-csv") as temp_dir:
        write_csv(users, f"{temp_dir}/files")
        loaded = read_csv(store.spark, f"{temp_dir}/files", users.schema)
        store.commit(replace_run(BULK_USERS, loaded, run_id))
    return store.read(BULK_USERS, [run_id])
