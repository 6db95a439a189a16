"""Originate and disburse loans from accepted offers, at most one per application."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import history, trail
from loanloom.functions.dates import date_literal, time_literal
from loanloom.functions.documents import json_object
from loanloom.functions.money import MONEY, zero_if_null
from loanloom.ledger.books import (
    CHANGED_APPLICATIONS_TABLE,
    NEW_INSTALMENTS_TABLE,
    NEW_LOANS_TABLE,
    CHANGED_OFFERS_TABLE,
    GENERATED_ID_OFFSET,
    Books,
    advance_updated_at,
)
from loanloom.lending import intake, schedules
from loanloom.operators.joins import (
    add_exists_flag,
    join_lookup,
    union_by_name,
    anti_join,
)
from loanloom.operators.keys import assign_surrogate_keys
from loanloom.operators.rules import first_error_code
from loanloom.operators.versions import earliest
from loanloom.session import materialize, create_local_df
from loanloom.sources.merging import upsert_by_id
from loanloom.sources.store import append

DECISIONS_TABLE = "origination_decisions"

# Number of instalment IDs reserved for each loan.
_IDS_PER_SCHEDULE = 360


def validate_acceptances(
    requests: DataFrame,
    offers: DataFrame,
    applications: DataFrame,
    loan_versions: DataFrame,
) -> DataFrame:
    """Add offer terms and any `refusal` code, validating each request independently."""
    terms = offers.selectExpr(
        "app_id AS application_id", "* EXCEPT (app_id, conditions_text)"
    )
    applicants = applications.selectExpr(
        "id AS application_id", "applicant_id AS borrower_id", "product_code"
    )
    enriched = join_lookup(
        join_lookup(requests, terms, "offer_id"), applicants, "application_id"
    )
    for column in ("offer_id", "application_id"):
        enriched = add_exists_flag(
            enriched, column, loan_versions.select(column), f"{column}_used"
        )
    rejection_reason = (
        F.when(F.isnull("application_id"), "offer_not_found")
        .when(F.col("status") != "pending", "not_pending")
        .when(F.isnull("borrower_id"), "no_application")
        .when(first_error_code(intake.OFFER_RULES).isNotNull(), "invalid_terms")
        .when(F.expr("offer_id_used OR application_id_used"), "loan_exists")
    )
    return enriched.withColumn("refusal", rejection_reason)


def new_loans(
    validated: DataFrame, prior_loans: DataFrame | None, day: date
) -> DataFrame:
    """Build an active loan with a surrogate key from each application's earliest valid request."""
    valid_requests = validated.filter("refusal IS NULL")
    first_requests = earliest(
        valid_requests, ["application_id"], by="struct(requested_at, request_id)"
    )
    now = time_literal(day)
    reserved_ids = union_by_name(
        create_local_df(validated.sparkSession, [[GENERATED_ID_OFFSET]], "id bigint"),
        prior_loans,
    )
    return assign_surrogate_keys(
        first_requests, "id", ["application_id"], reserved_ids
    ).select(
        "id",
        "application_id",
        "offer_id",
        "borrower_id",
        "lender_id",
        "product_code",
        "currency_code",
        "principal_amount",
        F.col("interest_rate_apr").cast("decimal(5,2)").alias("interest_rate"),
        "term_months",
        F.col("principal_amount").alias("outstanding_balance"),
        F.lit("active").alias("status"),
        now.alias("disbursed_at"),
        F.add_months(date_literal(day), "term_months").alias("maturity_date"),
        now.alias("created_at"),
        now.alias("updated_at"),
        "request_id",
        "interest_rate_apr",
        "repayment_type",
        zero_if_null("fees_flat").alias("origination_fee"),
    )


def instalments(loans: DataFrame, day: date) -> DataFrame:
    """Build pending instalments for new loans using each offer's repayment type and exact rate."""
    terms = loans.withColumnRenamed("id", "loan_id")
    base_id = (
        GENERATED_ID_OFFSET
        + (F.col("loan_id") - GENERATED_ID_OFFSET) * _IDS_PER_SCHEDULE
    )
    return schedules.build_instalment_schedules(
        terms, "loan_id", date_literal(day)
    ).withColumns(
        {
            "id": base_id + F.col("installment_number"),
            "paid_amount": F.lit(0).cast(MONEY),
            "paid_at": F.lit(None).cast("timestamp_ntz"),
            "status": F.lit("pending"),
            "created_at": time_literal(day),
        }
    )


def build_disbursements(loans: DataFrame, wallets: DataFrame) -> DataFrame:
    """Build a disbursement to the borrower's lowest-ID wallet in each loan's currency.

    If no wallet matches the currency, fall back to the borrower's lowest-ID wallet.
    """
    borrower_wallets = wallets.selectExpr(
        "id", "user_id AS borrower_id", "currency AS currency_code"
    )
    currency_wallets = borrower_wallets.groupBy("borrower_id", "currency_code").agg(
        F.min("id").alias("wallet_alike")
    )
    fallback_wallets = borrower_wallets.groupBy("borrower_id").agg(
        F.min("id").alias("first_wallet")
    )
    loans_with_wallets = join_lookup(
        join_lookup(loans, currency_wallets, "borrower_id", "currency_code"),
        fallback_wallets,
        "borrower_id",
    )
    return loans_with_wallets.selectExpr(
        "coalesce(wallet_alike, first_wallet) AS wallet_id",
        "principal_amount AS amount",
        "'loan_disbursement' AS transaction_type",
        "id AS loan_id",
        "cast(NULL AS bigint) AS pay_id",
        "disbursed_at AS ordered_at",
        "concat('DISBURSEMENT-', id) AS reference_number",
    )


def originate_loans(books: Books, day: date) -> DataFrame:
    """Process new acceptance requests and return all stored decisions.

    Loans, instalments, disbursements, and offer and application status updates are written in one
    atomic commit.
    """
    source, store = books.source, books.store
    offers = source.read("loan_offer")
    applications = books.applications()
    loan_versions = source.read("loan")
    prior_loans = store.find(NEW_LOANS_TABLE)
    all_loans = union_by_name(loan_versions, prior_loans)
    requests = history.search(
        source.read("audit_log"), action="accept_requested"
    ).selectExpr(
        "id AS request_id", "record_id AS offer_id", "created_at AS requested_at"
    )
    requests = anti_join(requests, store.find(DECISIONS_TABLE), "request_id")
    validated = materialize(
        validate_acceptances(requests, offers, applications, all_loans)
    )
    loans = materialize(new_loans(validated, prior_loans, day))

    accepted = offers.join(loans.select("offer_id"), "offer_id")
    approved = applications.join(
        loans.selectExpr("application_id AS id"), "id"
    ).withColumns({"status": F.lit("approved"), "updated_at": advance_updated_at(day)})
    audit_rows = trail.entries(
        loans,
        "INSERT",
        "loan",
        record_id="id",
        actor="borrower_id",
        at="created_at",
        new=json_object(offer_id="offer_id", principal_amount="principal_amount"),
    )
    store.commit(
        append(DECISIONS_TABLE, _build_decisions(validated, loans)),
        append(NEW_LOANS_TABLE, loans.select(loan_versions.columns)),
        append(NEW_INSTALMENTS_TABLE, instalments(loans, day)),
        books.change_loans(loans.select(loan_versions.columns)),
        upsert_by_id(
            store,
            CHANGED_OFFERS_TABLE,
            accepted.withColumn("status", F.lit("accepted")),
            "offer_id",
        ),
        upsert_by_id(store, CHANGED_APPLICATIONS_TABLE, approved),
        *books.book(
            materialize(build_disbursements(loans, books.wallets())), day, audit_rows
        ),
    )
    return store.read(DECISIONS_TABLE)


def _build_decisions(validated: DataFrame, loans: DataFrame) -> DataFrame:
    originated = loans.selectExpr(
        "request_id",
        "id AS loan_id",
        "borrower_id",
        "lender_id",
        "principal_amount",
        "origination_fee",
        "to_date(disbursed_at) AS start_date",
        "maturity_date",
    )
    requests = validated.select("request_id", "offer_id", "refusal")
    return requests.join(originated, "request_id", "left").selectExpr(
        "request_id",
        "offer_id",
        "coalesce(refusal, if(loan_id IS NULL, 'loan_exists', 'originated')) AS outcome",
        *originated.columns[1:],
    )
