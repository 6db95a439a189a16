"""SCD Type 2 user dimension: one row per date range in which a user's tracked columns are unchanged.

Alongside the dimension, the warehouse stores each user's end-of-day state for every day it was
updated. A load merges into these daily states and rebuilds the affected users' versions, so the
result does not depend on batch boundaries, late-arriving rows or duplicates.
Each user has at most one row per day, so even the most active user fits in one window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.credit import credit_tier, loan_date
from loanloom.functions.dates import END_OF_TIME, date_literal, parse_date
from loanloom.functions.text import normalize_text
from loanloom.operators.asof import join_as_of
from loanloom.operators.joins import join_lookup, union_by_name
from loanloom.operators.keys import assign_surrogate_keys
from loanloom.operators.versions import latest
from loanloom.quality import validation
from loanloom.quality.error_log import log_errors, filter_unlogged_errors
from loanloom.session import materialize
from loanloom.sources import lookups
from loanloom.sources.merging import (
    AffectedRecords,
    read_max_surrogate_key,
    with_max_key_write,
)
from loanloom.sources.store import TableStore, Write
from loanloom.warehouse.dimensions import (
    UNKNOWN_CODE,
    read_members,
    with_unknown_member,
)

DIM_USER = "dim_user"
USER_DAYS = "user_days"

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("email", "role", "credit_score")
_VERSION_KEY = ["user_id", "effective_date"]


def get_latest_daily_states(
    valid_users: DataFrame, existing_states: DataFrame | None = None
) -> DataFrame:
    """Return the latest state per user and day across `valid_users` and any `existing_states`."""
    states = valid_users.select(
        F.col("id").alias("user_id"),
        parse_date("updated_at").alias("effective_date"),
        "updated_at",
        normalize_text("email").alias("email"),
        "full_name",
        "role",
        "credit_score",
        "region_code",
        "is_active",
    )
    return latest(union_by_name(states, existing_states), _VERSION_KEY)


def build_scd2_versions(daily_states: DataFrame) -> DataFrame:
    """Build a version for each day a tracked column changes, valid until `expiry_date` (exclusive)."""
    user_window = Window.partitionBy("user_id").orderBy("effective_date")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    next_effective_date = F.lead("effective_date").over(user_window)
    return (
        daily_states.withColumn(
            "_is_same",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(user_window)),
        )
        .filter("NOT _is_same")
        .withColumns(
            {
                "credit_tier": credit_tier("credit_score"),
                "expiry_date": F.coalesce(
                    next_effective_date, date_literal(END_OF_TIME)
                ),
                "is_current": next_effective_date.isNull(),
            }
        )
        .drop("_is_same", "updated_at")
    )


def merge(
    store: TableStore, valid_users: DataFrame, ref_entries: DataFrame
) -> list[Write]:
    """Return the writes that expire and insert versions. Retained versions keep their `user_key`."""
    affected = AffectedRecords(store, valid_users.selectExpr("id AS user_id"))
    daily_states = materialize(
        get_latest_daily_states(valid_users, affected.stored(USER_DAYS))
    )
    versions = build_scd2_versions(daily_states)
    existing_versions = affected.stored(DIM_USER)
    if existing_versions is not None:
        versions = versions.join(
            existing_versions.select(*_VERSION_KEY, "user_key"), _VERSION_KEY, "left"
        )
    versions = assign_surrogate_keys(
        versions, "user_key", _VERSION_KEY, read_max_surrogate_key(store, DIM_USER)
    )
    members = join_lookup(versions, lookups.region_names(ref_entries), "region_code")
    if existing_versions is None:
        members = with_unknown_member(members, "user_key", credit_tier=UNKNOWN_CODE)
    dimension_write, states_write = store.write_ahead(
        affected.supersede(DIM_USER, members),
        affected.supersede(USER_DAYS, daily_states),
    )
    return [states_write, *with_max_key_write(store, dimension_write, "user_key")]


def load(store: TableStore, user_versions: DataFrame, ref_entries: DataFrame) -> None:
    """Merge valid rows into the dimension and log rejected rows in a single commit.

    The commit number is used as the run ID. Errors logged by an earlier load are not logged again.
    """
    validated = validation.check_users(user_versions)
    new_errors = filter_unlogged_errors(
        store, validation.get_rejected_rows(validated, validation.USER), DIM_USER
    )
    store.commit(
        *merge(store, validation.filter_valid_rows(validated), ref_entries),
        log_errors(new_errors, DIM_USER, run_id=store.commits + 1),
    )


def read_versions(store: TableStore) -> DataFrame | None:
    """Read the user versions, excluding the unknown member. Return None before the first load."""
    return read_members(store, DIM_USER, "user_key")


def with_as_of_and_current_borrower(
    loans: DataFrame, user_versions: DataFrame
) -> DataFrame:
    """Return each loan with its borrower's score and tier, as of the loan date (end of day) and now."""
    daily_scores = get_latest_daily_states(
        validation.filter_valid_users(user_versions)
    ).selectExpr(
        "user_id AS borrower_id", "effective_date AS loan_date", "credit_score"
    )
    dated_loans = loans.withColumn("loan_date", loan_date()).selectExpr(
        "id AS loan_id", "borrower_id", "loan_date"
    )
    scored_loans = join_as_of(
        dated_loans, daily_scores, "borrower_id", "loan_date", "loan_id", into="then"
    )
    current_scores = daily_scores.groupBy("borrower_id").agg(
        F.max_by(F.struct("credit_score"), "loan_date").alias("now")
    )
    credit_columns = []
    for as_of in ("then", "now"):
        score = F.col(f"{as_of}.credit_score")
        tier = F.when(F.isnull(as_of), UNKNOWN_CODE).otherwise(credit_tier(score))
        credit_columns += [score.alias(f"score_{as_of}"), tier.alias(f"tier_{as_of}")]
    return join_lookup(scored_loans, current_scores, "borrower_id").select(
        *dated_loans.columns, *credit_columns
    )
