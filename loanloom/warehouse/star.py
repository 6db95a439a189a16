"""Dimension lookups for loading and reading the transaction fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import join_lookup
from loanloom.sources.store import TableStore
from loanloom.warehouse import dimensions, user_history
from loanloom.warehouse.dimensions import UNKNOWN_KEY

FACTS = "fact_loan_transactions"

# Fact column -> (dimension table, surrogate key column, natural key column).
_DIMENSION_LOOKUPS = {
    "product_code": (dimensions.DIM_PRODUCT, "product_key", "product_code"),
    "currency_code": (dimensions.DIM_CURRENCY, "currency_key", "currency_code"),
    "status": (dimensions.DIM_STATUS, "status_key", "status_code"),
}


def with_dimension_keys(store: TableStore, facts: DataFrame) -> DataFrame:
    """Replace natural keys with surrogate keys and add each borrower's current `user_key`."""
    current_users = user_history.read_versions(store).filter("is_current")
    facts = join_lookup(
        facts,
        current_users.selectExpr("user_id AS borrower_id", "user_key"),
        "borrower_id",
    )
    for column, (table, surrogate_key, natural_key) in _DIMENSION_LOOKUPS.items():
        members = dimensions.read_members(store, table, surrogate_key)
        facts = join_lookup(
            facts,
            members.select(F.col(natural_key).alias(column), surrogate_key),
            column,
        )
    surrogate_keys = ["user_key", *[key for _, key, _ in _DIMENSION_LOOKUPS.values()]]
    return facts.drop(*_DIMENSION_LOOKUPS).fillna(UNKNOWN_KEY, surrogate_keys)


def read_facts_with_natural_keys(store: TableStore) -> DataFrame:
    """Read the facts and look up `user_id` and the other natural keys from their dimensions."""
    users = store.read(user_history.DIM_USER).select("user_key", "user_id")
    facts = join_lookup(store.read(FACTS), users, "user_key").fillna(
        UNKNOWN_KEY, ["user_id"]
    )
    for column, (table, surrogate_key, natural_key) in _DIMENSION_LOOKUPS.items():
        facts = join_lookup(
            facts,
            store.read(table).select(surrogate_key, F.col(natural_key).alias(column)),
            surrogate_key,
        )
    return facts
