"""Lending jobs that read from a directory of extracts.

Jobs that make decisions persist them, so a rerun with the same `store_dir` processes only new
records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import BUSINESS_DATE
from loanloom.functions.credit import term_category
from loanloom.functions.dates import date_literal
from loanloom.functions.money import level_payment, simple_interest
from loanloom.ledger.books import Books
from loanloom.lending import (
    allocation,
    intake,
    matching,
    offers,
    origination,
    repayments,
    review,
    schedules,
    servicing,
)
from loanloom.operators.joins import union_by_name, filter_by_values
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore, replace

SCHEDULE_TABLE = "amortization_schedule"
OFFER_SCHEDULES_TABLE = "offer_schedules"
UNPLANNED_OFFERS_TABLE = "unplanned_offers"
ALLOCATIONS_TABLE = "repayment_allocation"


def application_pricing(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate open applications against intake limits, and quote a rate and monthly payment."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(
        *intake.build_quote_writes(
            intake.price_applications(source.read("loan_application"), source.users())
        )
    )
    return union_by_name(
        store.read(intake.PRICED_APPLICATIONS_TABLE),
        store.read(intake.REJECTED_APPLICATIONS_TABLE),
    ).selectExpr("id AS application_id", "outcome", "interest_rate", "monthly_payment")


def application_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all intake rule violations in stored applications and offers."""
    source = Extracts(spark, data_dir)
    return intake.find_limit_breaches(
        source.read("loan_application"), source.read("loan_offer")
    )


def application_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open applications with their risk grade, KYC status and offers for loan officers."""
    source = Extracts(spark, data_dir)
    applications = source.read("loan_application")
    return review.build_review_sheet(
        applications, source.users(), source.read("loan_offer")
    )


def application_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    applicant_id: int | None = None,
    application_id: int | None = None,
) -> DataFrame:
    """List each application's offers with their APR rank and total cost."""
    source = Extracts(spark, data_dir)
    applications = source.read("loan_application")
    selected_applications = filter_by_values(
        applications, applicant_id=applicant_id, id=application_id
    )
    selected_offers = filter_by_values(source.read("loan_offer"), app_id=application_id)
    return offers.compare_offers(selected_offers, selected_applications)


def offer_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    start: date = BUSINESS_DATE,
) -> DataFrame:
    """Compute and store each valid offer's schedule using its repayment type and exact rate."""
    store = TableStore(spark, store_dir)
    validated = offers.validate_terms(Extracts(spark, data_dir).read("loan_offer"))
    valid_offers = validated.filter("reason IS NULL")
    store.commit(
        replace(
            OFFER_SCHEDULES_TABLE,
            schedules.build_instalment_schedules(
                valid_offers, "offer_id", date_literal(start)
            ),
        ),
        replace(UNPLANNED_OFFERS_TABLE, validated.filter("reason IS NOT NULL")),
    )
    return store.read(OFFER_SCHEDULES_TABLE)


def application_review_apply(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply queued approvals and rejections, refusing invalid status transitions."""
    decisions = review.apply_requests(Books.open(spark, data_dir, store_dir))
    return decisions.drop("requested_by", "requested_at", "wanted")


def auto_lending_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose open applications to each auto-lending investor within their limits."""
    source = Extracts(spark, data_dir)
    return matching.propose_matches(source.users(), source.read("loan_application"))


def loan_origination(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Create disbursed loans and instalments from accepted offers, at most one per application."""
    return origination.originate_loans(Books.open(spark, data_dir, store_dir), day)


def monthly_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active loan's level payment and the simple interest the warehouse records."""
    term_columns = "principal_amount", "interest_rate", "term_months"
    return schedules.filter_schedulable_loans(Extracts(spark, data_dir).loans()).select(
        F.col("id").alias("loan_id"),
        *term_columns,
        term_category("term_months").alias("term_category"),
        level_payment(*term_columns).alias("monthly_payment"),
        simple_interest(*term_columns).alias("simple_interest"),
    )


def amortization_schedule(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute and store each active loan's amortization schedule, exact to the cent."""
    store = TableStore(spark, store_dir)
    store.commit(
        replace(
            SCHEDULE_TABLE,
            schedules.build_level_payment_schedules(Extracts(spark, data_dir).loans()),
        )
    )
    return store.read(SCHEDULE_TABLE)


def repayment_posting(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Post pending repayments to wallets and loans in order, rejecting invalid or unfunded ones."""
    decisions = repayments.post_repayments(Books.open(spark, data_dir, store_dir), day)
    return decisions.drop("created_at", "loan_id", "from_account_id", "amount")


def loan_servicing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply pending repayments to wallets, loans, the ledger and instalments in one commit."""
    return servicing.service_loans(Books.open(spark, data_dir, store_dir), day)


def loan_closeout_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    day: date = BUSINESS_DATE,
    days_until_default: int = servicing.DAYS_UNTIL_DEFAULT,
) -> DataFrame:
    """Mark repaid loans as paid off and long-overdue loans as defaulted, auditing each change."""
    return servicing.close_out_loans(
        Books.open(spark, data_dir, store_dir), day, days_until_default
    )


def payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posted repayment into interest and principal on a reducing-balance basis."""
    source = Extracts(spark, data_dir)
    return allocation.split_payments(source.read("payment"), source.loans())


def repayment_allocation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Allocate posted repayments to instalments, oldest first, and store the allocations."""
    source = Extracts(spark, data_dir)
    store = TableStore(spark, store_dir)
    allocations = allocation.allocate_repayments(
        source.read("payment"), source.read("repayment_schedule")
    )
    store.commit(replace(ALLOCATIONS_TABLE, allocations))
    return store.read(ALLOCATIONS_TABLE)
