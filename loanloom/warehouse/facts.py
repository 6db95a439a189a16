"""Append-only loan fact tables, partitioned by date range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.domain import BASE_CURRENCY
from loanloom.functions.credit import loan_date
from loanloom.functions.dates import date_key, to_date_key
from loanloom.functions.money import TOTAL, simple_interest
from loanloom.operators import running
from loanloom.operators.asof import join_as_of
from loanloom.operators.joins import join_lookup, union_by_name, anti_join
from loanloom.operators.keys import assign_surrogate_keys
from loanloom.operators.versions import deduplicate
from loanloom.session import materialize
from loanloom.sources.merging import read_max_surrogate_key, with_max_key_write
from loanloom.sources.payments import posted_repayments
from loanloom.sources.store import TableStore, Write, append

# Fact tables for originations (with natural keys, for loads without dimensions) and all loan events.
ORIGINATIONS = "fact_loan_originations"
EVENTS = "fact_loan_events"

# Facts through the first year share one partition. Partitions are then quarterly through the second.
YEARLY_PARTITIONS_UNTIL = 2024
QUARTERLY_PARTITIONS_UNTIL = 2025
FIRST_PARTITION = f"p{YEARLY_PARTITIONS_UNTIL}"
LAST_PARTITION = "p_future"


def partition_name(
    date_key_col: Column, quarters_until: int = QUARTERLY_PARTITIONS_UNTIL
) -> Column:
    """Return the name of the range partition for a date key."""
    year = F.floor(date_key_col / 10_000)
    month = F.floor(date_key_col / 100) % 100
    return (
        F.when(year <= YEARLY_PARTITIONS_UNTIL, FIRST_PARTITION)
        .when(
            year <= quarters_until,
            F.concat(F.lit("p"), year, F.lit("q"), F.ceil(month / 3)),
        )
        .otherwise(LAST_PARTITION)
    )


def filter_by_date_range(facts: DataFrame, first: date, last: date) -> DataFrame:
    """Filter facts to the dates from `first` to `last` inclusive, with partition pruning.

    This works regardless of the `quarters_until` used at load time, so it can be raised each year.
    """
    partition = F.col("partition_name")
    lower, upper = (
        partition_name(F.lit(to_date_key(day)), day.year) for day in (first, last)
    )
    partition_filter = partition.between(lower, upper) | (
        (partition == LAST_PARTITION) & (upper != FIRST_PARTITION)
    )
    return facts.filter(
        partition_filter
        & F.col("date_key").between(to_date_key(first), to_date_key(last))
    )


def originations(
    valid_loans: DataFrame,
    *extra_columns: str | Column,
    quarters_until: int = QUARTERLY_PARTITIONS_UNTIL,
) -> DataFrame:
    """Build one origination fact per loan, with natural keys and any `extra_columns`."""
    loan_date_key = date_key(loan_date())
    interest = simple_interest("principal_amount", "interest_rate", "term_months")
    return valid_loans.select(
        F.col("id").alias("loan_id"),
        F.lit("origination").alias("transaction_type"),
        loan_date_key.alias("date_key"),
        "application_id",
        "borrower_id",
        "product_code",
        F.coalesce("currency_code", F.lit(BASE_CURRENCY)).alias("currency_code"),
        "status",
        "principal_amount",
        interest.alias("interest_amount"),
        (interest + F.col("principal_amount")).cast(TOTAL).alias("total_amount"),
        "interest_rate",
        "term_months",
        "outstanding_balance",
        "updated_at",
        *extra_columns,
    ).withColumn("partition_name", partition_name(F.col("date_key"), quarters_until))


def append_originations(store: TableStore, table: str, facts: DataFrame) -> list[Write]:
    """Return the writes that append facts for loans not already in the table."""
    return append_new(store, table, anti_join(facts, store.find(table), "loan_id"))


def append_new(store: TableStore, table: str, new_facts: DataFrame) -> list[Write]:
    """Return the writes that append facts known to be new, each with an unused `transaction_key`."""
    keyed = assign_surrogate_keys(
        new_facts,
        "transaction_key",
        ["loan_id"],
        taken=read_max_surrogate_key(store, table),
    )
    return with_max_key_write(
        store, append(table, keyed, "partition_name"), "transaction_key"
    )


def build_loan_events(loan_versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Build origination, status change and posted repayment events, with the loan status at event time."""
    amount_columns = "principal_amount", "outstanding_balance"
    versions = deduplicate(
        loan_versions,
        "id AS loan_id",
        "updated_at AS event_at",
        "status",
        *amount_columns,
    )
    with_previous = running.measure(
        versions, ["loan_id"], ["event_at"], old=running.previous_row("status")
    )
    status_events = with_previous.filter(
        "old IS NULL OR old.status IS DISTINCT FROM status"
    ).selectExpr(
        "if(old IS NULL, 'origination', 'status_change') AS transaction_type",
        "loan_id AS source_id",
        "event_at",
        "loan_id",
        "if(old IS NULL, principal_amount, outstanding_balance) AS amount",
        "status AS loan_status",
    )
    repayments = join_lookup(
        posted_repayments(payments),
        versions.select("loan_id").distinct(),
        "loan_id",
        how="left_semi",
    ).selectExpr(
        "'payment' AS transaction_type",
        "pay_id AS source_id",
        "created_at AS event_at",
        "loan_id",
        "amount",
    )
    statuses = versions.select("loan_id", "event_at", "status")
    repayments = materialize(repayments)
    with_status = join_as_of(
        repayments, statuses, "loan_id", "event_at", "source_id", into="loan"
    )
    events = union_by_name(
        status_events,
        with_status.selectExpr(*repayments.columns, "loan.status AS loan_status"),
    )
    return events.select(
        "transaction_type",
        "source_id",
        "event_at",
        "loan_id",
        date_key("event_at").alias("date_key"),
        "amount",
        "loan_status",
    )


def append_events(
    store: TableStore,
    events: DataFrame,
    quarters_until: int = QUARTERLY_PARTITIONS_UNTIL,
) -> Write:
    """Return the write that appends events not already in the table."""
    new_events = anti_join(
        events, store.find(EVENTS), "transaction_type", "source_id", "event_at"
    )
    with_partition = new_events.withColumn(
        "partition_name", partition_name(F.col("date_key"), quarters_until)
    )
    return append(EVENTS, with_partition, partition_by="partition_name")
