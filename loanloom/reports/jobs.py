"""Report jobs that read from a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.domain import BUSINESS_DATE, CALENDAR_END, HISTORY_START
from loanloom.functions.dates import ONE_DAY, time_literal
from loanloom.operators.joins import filter_by_values
from loanloom.quality.validation import filter_valid_loans
from loanloom.reports import activity, listings, portfolio, revenue, volumes
from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore
from loanloom.warehouse import facts, star


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for the whole loan portfolio."""
    return portfolio.summarize_portfolio(Extracts(spark, data_dir).loans())


def user_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts lent, borrowed and outstanding for each lender and borrower."""
    return portfolio.user_totals(Extracts(spark, data_dir).loans())


def portfolio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's wallets with their lending and borrowing totals and risk ratios."""
    source = Extracts(spark, data_dir)
    return portfolio.build_dashboard(
        source.users(), source.read("wallet_account"), source.loans()
    )


def lender_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every lender's investments, earnings and defaults."""
    source = Extracts(spark, data_dir)
    return portfolio.lender_performance(source.loans(), source.read("payment"))


def admin_dashboard(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Report users, active loans, pending applications, volume, monthly revenue and default rate.

    If `as_of` is given, revenue is month-to-date through the end of that day.
    """
    source = Extracts(spark, data_dir)
    applications = source.read("loan_application")
    payments = source.read("payment")
    if as_of is not None:
        payments = payments.filter(payments.created_at < time_literal(as_of + ONE_DAY))
    month = as_of or BUSINESS_DATE
    return activity.admin_overview(
        source.users(), source.loans(), applications, payments, month
    )


def platform_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    since: date | None = None,
) -> DataFrame:
    """Report originations, revenue and growth per standard period, or from `since` if given."""
    source = Extracts(spark, data_dir)
    period_starts = (
        activity.reporting_periods(as_of) if since is None else {"custom": since}
    )
    payments = source.read("payment")
    return activity.period_metrics(
        source.users(), source.loans(), payments, period_starts, as_of
    )


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = HISTORY_START,
    last: date = BUSINESS_DATE - ONE_DAY,
) -> DataFrame:
    """Report new users, applications, originations and repayments, one row per day."""
    source = Extracts(spark, data_dir)
    applications = source.read("loan_application")
    payments = source.read("payment")
    return activity.daily_activity(
        source.users(), applications, source.loans(), payments, first, last
    )


def revenue_report(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the last 365 days' interest and fee revenue, in total and in 30-day buckets."""
    source = Extracts(spark, data_dir)
    payments = source.read("payment")
    offers = source.read("loan_offer")
    return revenue.revenue_by_30_day_bucket(payments, source.loans(), offers, as_of)


def revenue_breakdown(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Break the last 365 days' revenue down by month, quarter, year, product and geography."""
    source = Extracts(spark, data_dir)
    payments = source.read("payment")
    offers = source.read("loan_offer")
    ref_entries = source.read("ref_entry")
    return revenue.breakdown(
        payments, source.loans(), offers, source.users(), ref_entries, as_of
    )


def loans_by_status(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the count, principal and mean rate of warehouse loans by status."""
    return volumes.volume_by_status(
        _get_facts(Extracts(spark, data_dir), warehouse_dir)
    )


def monthly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first: date = HISTORY_START,
    last: date = CALENDAR_END,
    year: int | None = None,
    newest: int | None = None,
) -> DataFrame:
    """Report originations and volume per month, from `first` to `last` or for a given `year`."""
    if year is not None:
        first, last = date(year, 1, 1), date(year, 12, 31)
    return volumes.volume_by_month(
        _get_facts(Extracts(spark, data_dir), warehouse_dir), first, last, newest
    )


def volume_by_category_tier(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each quarter's loan volume by product category and borrower credit tier."""
    source = Extracts(spark, data_dir)
    originations = _get_facts(source, warehouse_dir)
    return volumes.volume_by_category_and_tier(
        originations, source.users(), source.read("ref_entry")
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up users and loan volume through a region hierarchy of any depth."""
    source = Extracts(spark, data_dir)
    return volumes.volume_by_region(
        source.read("ref_entry"), source.users(), source.loans()
    )


def active_loans_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active loans with their borrower and, where known, their lender."""
    source = Extracts(spark, data_dir)
    return listings.active_loans(source.loans(), source.users())


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each loan's terms from its offer and flag mismatches."""
    source = Extracts(spark, data_dir)
    return listings.resolve_loan_terms(source.loans(), source.read("loan_offer"))


def loan_listing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "active",
    borrower_id: int | None = None,
    page_size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Paginate loans, newest first; return all pages, or only `page` and the next if given."""
    source = Extracts(spark, data_dir)
    search_results = listings.search_loans(
        source.loans(), source.users(), status, borrower_id
    )
    if page is None:
        return listings.paginate(search_results, page_size)
    return listings.get_page_and_next(search_results, page, page_size)


def recent_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = "active",
    count: int = 10,
) -> DataFrame:
    """List the most recent loans in the given status, with their borrowers."""
    source = Extracts(spark, data_dir)
    search_results = listings.search_loans(source.loans(), source.users(), status)
    return listings.get_latest_loans(search_results, count)


def user_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int | None = None,
    side: str | None = None,
) -> DataFrame:
    """List the loans each user borrowed or funded, with the next instalment's due date."""
    source = Extracts(spark, data_dir)
    loans = listings.loans_by_participant(
        source.loans(), source.read("repayment_schedule")
    )
    return filter_by_values(loans, user_id=user_id, side=side)


def payment_history(
    spark: SparkSession, data_dir: str, *, loan_id: int | None = None
) -> DataFrame:
    """List each loan's numbered payments, with the borrower and lender allowed to view them."""
    source = Extracts(spark, data_dir)
    payments = filter_by_values(source.read("payment"), loan_id=loan_id)
    return listings.build_payment_history(payments, source.loans())


def application_list(
    spark: SparkSession,
    data_dir: str,
    *,
    applicant_id: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """List applications for display to applicants, optionally filtered by applicant or status."""
    applications = Extracts(spark, data_dir).read("loan_application")
    return listings.list_applications(applications, applicant_id, status)


def _get_facts(source: Extracts, warehouse_dir: str | None) -> DataFrame:
    """Read facts from the warehouse if given; otherwise build the facts a full load would store."""
    if warehouse_dir is not None:
        return star.read_facts_with_natural_keys(
            TableStore(source.spark, warehouse_dir)
        )
    return facts.originations(filter_valid_loans(source.loans(), source.users()))
