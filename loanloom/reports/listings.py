"""Listings for paginated UI views, computed in batch for all users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.credit import term_category
from loanloom.functions.money import TOTAL
from loanloom.functions.text import abbreviate
from loanloom.operators import running
from loanloom.operators.joins import join_lookup, filter_by_values
from loanloom.operators.versions import deduplicate
from loanloom.session import materialize
from loanloom.sources.payments import PAYMENT_ORDER

_LISTING_COLUMNS = (
    "borrower_id",
    "borrower_email",
    "principal_amount",
    "interest_rate",
    "term_months",
    "created_at",
)
_LABEL_LENGTH = 50
_TOP_K_LOANS = 10_000


def active_loans(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Return active loans of known borrowers, with borrower and, if available, lender details."""
    borrowers = users.selectExpr(
        "id AS borrower_id", "full_name AS borrower_name", "email AS borrower_email"
    )
    lenders = users.selectExpr("id AS lender_id", "full_name AS lender_name")
    with_borrower = join_lookup(
        loans.filter("status = 'active'"), borrowers, "borrower_id", how="inner"
    )
    return join_lookup(with_borrower, lenders, "lender_id").selectExpr(
        "id AS loan_id",
        "principal_amount",
        "interest_rate",
        "outstanding_balance",
        "disbursed_at",
        "maturity_date",
        "borrower_name",
        "borrower_email",
        "lender_name",
    )


def resolve_loan_terms(loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each loan's terms, preferring its offer's values and flagging mismatches."""
    term_cols = (
        "principal_amount",
        "interest_rate_apr",
        "term_months",
        "repayment_type",
        "fees_percent",
    )
    offer_terms = offers.select("offer_id", F.struct(*term_cols).alias("offer"))
    term_months = F.coalesce("offer.term_months", "term_months")
    terms_match = """principal_amount = offer.principal_amount AND term_months = offer.term_months
                AND interest_rate = offer.interest_rate_apr"""
    return join_lookup(loans, offer_terms, "offer_id").select(
        F.col("id").alias("loan_id"),
        "status",
        F.isnotnull("offer").alias("has_offer"),
        F.coalesce("offer.principal_amount", "principal_amount").alias(
            "principal_amount"
        ),
        F.coalesce("offer.interest_rate_apr", "interest_rate").alias("interest_rate"),
        term_months.alias("term_months"),
        term_category(term_months).alias("term_category"),
        "offer.repayment_type",
        F.expr("coalesce(offer.fees_percent, 0.000) AS fees_percent"),
        F.expr(f"offer IS NOT NULL AND ({terms_match}) IS NOT TRUE AS terms_differ"),
    )


def search_loans(
    loans: DataFrame,
    users: DataFrame,
    status: str | None = None,
    borrower_id: int | None = None,
) -> DataFrame:
    """Return loans of known borrowers that match the given filters, with the borrower's email."""
    filtered = filter_by_values(
        loans, status=status and status.lower(), borrower_id=borrower_id
    )
    emails = users.selectExpr("id AS borrower_id", "email AS borrower_email")
    return join_lookup(filtered, emails, "borrower_id", how="inner").selectExpr(
        "id loan_id", *_LISTING_COLUMNS
    )


def get_latest_loans(search_results: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` loans, ordered by `created_at` descending with nulls last."""
    return search_results.orderBy(*_listing_order()).limit(count)


def paginate(search_results: DataFrame, page_size: int) -> DataFrame:
    """Assign each loan a page number and a position within the page, in listing order."""
    oldest_first = running.measure(
        materialize(search_results),
        [],
        ["created_at", "loan_id"],
        place=running.row_number(),
        total_count=running.group_size(),
    )
    return _assign_pages(
        oldest_first.withColumn("ahead", F.expr("total_count - place")), page_size
    )


def get_page_and_next(
    search_results: DataFrame, page: int, page_size: int
) -> DataFrame:
    """Return `page` and the next page. Early pages use a top-k query to avoid a full sort."""
    row_limit = (page + 1) * page_size
    if row_limit > _TOP_K_LOANS:
        pages = paginate(search_results, page_size)
    else:
        row_offset = (
            F.row_number().over(Window.orderBy(*_listing_order())).cast("bigint") - 1
        )
        pagination_cols = {
            "ahead": row_offset,
            "total_count": search_results.selectExpr("count(*)").scalar(),
        }
        pages = _assign_pages(
            get_latest_loans(search_results, row_limit).withColumns(pagination_cols),
            page_size,
        )
    return pages.filter(F.col("page").between(page, page + 1))


def loans_by_participant(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return one row per loan and participant (borrower or lender), with the next due date."""
    next_due = (
        schedule.filter("status IN ('pending', 'partial', 'overdue')")
        .groupBy(F.col("loan_id").alias("id"))
        .agg(F.min("due_date").alias("next_payment_due"))
    )
    participant_loans = loans.join(next_due, "id", "left").selectExpr(
        "id AS loan_id",
        "stack(2, 'borrower', borrower_id, 'lender', lender_id) AS (side, user_id)",
        "principal_amount",
        "interest_rate",
        "outstanding_balance",
        "status",
        "next_payment_due",
    )
    return participant_loans.filter("user_id IS NOT NULL")


def build_payment_history(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Number each known loan's payments in order and add a running total of posted amounts."""
    history = running.measure(
        deduplicate(
            payments.filter("loan_id IS NOT NULL"),
            "loan_id",
            *PAYMENT_ORDER,
            "amount",
            "status",
        ),
        ["loan_id"],
        PAYMENT_ORDER,
        payment_no=running.row_number(),
        paid=running.total(F.expr("if(status = 'posted', amount, NULL)")),
    )
    participants = loans.selectExpr("id AS loan_id", "borrower_id", "lender_id")
    return join_lookup(history, participants, "loan_id", how="inner").selectExpr(
        "pay_id",
        "loan_id",
        "borrower_id",
        "lender_id",
        "payment_no",
        "amount",
        "status",
        "created_at",
        f"cast(paid AS {TOTAL}) AS paid_to_date",
    )


def list_applications(
    applications: DataFrame, applicant_id: int | None = None, status: str | None = None
) -> DataFrame:
    """List applications for display to applicants, with the full purpose and a truncated label."""
    status = status and status.lower()
    filtered = filter_by_values(applications, applicant_id=applicant_id, status=status)
    return filtered.select(
        F.col("id").alias("application_id"),
        "applicant_id",
        F.col("amount").alias("amount_requested"),
        "currency_code",
        "term_months",
        "status",
        abbreviate("purpose", _LABEL_LENGTH).alias("label"),
        "purpose",
        "created_at",
        "updated_at",
    )


def _listing_order() -> list[Column]:
    return [F.desc("created_at"), F.desc("loan_id")]


def _assign_pages(numbered_loans: DataFrame, page_size: int) -> DataFrame:
    """Derive the pagination columns from `ahead`, each loan's zero-based row offset."""
    if page_size < 1:
        raise ValueError("a page holds at least one loan")
    return numbered_loans.selectExpr(
        "loan_id",
        f"ahead DIV {page_size:d} + 1 AS page",
        f"int(ahead % {page_size:d} + 1) AS page_position",
        *_LISTING_COLUMNS,
        "total_count",
        f"(total_count - 1) DIV {page_size:d} + 1 AS total_pages",
        "page > 1 AS has_prev",
        "page < total_pages AS has_next",
    )
