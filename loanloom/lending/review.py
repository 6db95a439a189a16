"""Build the credit review sheet for loan officers and apply their queued decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.domain import OPEN_APPLICATION_STATUSES
from loanloom.functions.documents import json_object
from loanloom.ledger.books import CHANGED_APPLICATIONS_TABLE, Books
from loanloom.lending.intake import filter_open_applications
from loanloom.operators.joins import join_lookup, anti_join
from loanloom.sources.merging import upsert_by_id
from loanloom.sources.store import append

DECISIONS_TABLE = "review_decisions"
REJECTABLE_STATUSES = ("pending", "under_review")


def build_review_sheet(
    applications: DataFrame, users: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return open applications with credit score, KYC status and the lowest-APR pending offer."""
    is_pending = F.col("status") == "pending"
    is_eligible = is_pending & F.col("interest_rate_apr").between(0, 100)
    offer_stats = offers.groupBy(F.col("app_id").alias("id")).agg(
        F.count("*").alias("offers"),
        F.count_if(is_pending).alias("pending"),
        F.min(F.when(is_eligible, F.struct("interest_rate_apr", "offer_id"))).alias(
            "best"
        ),
    )
    applicants = users.selectExpr(
        "id AS applicant_id", "credit_score", "kyc.status AS kyc_status"
    )
    with_offer_stats = filter_open_applications(applications).join(
        offer_stats, "id", "left"
    )
    return join_lookup(with_offer_stats, applicants, "applicant_id").selectExpr(
        "id AS application_id",
        "applicant_id",
        "amount",
        "term_months",
        "risk_band",
        "created_at",
        "credit_score",
        "coalesce(kyc_status, 'none') AS kyc_status",
        "coalesce(offers, 0) AS offer_count",
        "coalesce(pending, 0) AS pending_offers",
        "best.offer_id AS best_offer_id",
        "best.interest_rate_apr AS best_apr",
    )


def get_queued_requests(audit_log: DataFrame) -> DataFrame:
    """Return deduplicated approval and rejection requests, with the target status as `wanted`."""
    requests = audit_log.filter("action IN ('approve_requested', 'reject_requested')")
    return requests.dropDuplicates(["id"]).selectExpr(
        "id AS request_id",
        "record_id AS application_id",
        "user_id AS requested_by",
        "created_at AS requested_at",
        "if(action = 'approve_requested', 'approved', 'rejected') AS wanted",
    )


def decide_requests(requests: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each request's outcome and the application status before and after it.

    Approval and rejection are terminal, so only the first request valid for the current status is
    applied. An aggregation finds it, avoiding a sequential scan of each application's requests.
    """
    statuses = applications.selectExpr(
        "id AS application_id", "status", "true AS is_found"
    )
    with_status = join_lookup(requests, statuses, "application_id")
    status = F.col("status")
    is_allowed = F.when(
        F.col("wanted") == "approved", status.isin(*OPEN_APPLICATION_STATUSES)
    )
    is_allowed = is_allowed.otherwise(status.isin(*REJECTABLE_STATUSES))
    sort_key = F.struct("requested_at", "request_id", "wanted")
    applied = (
        with_status.filter(is_allowed)
        .groupBy("application_id")
        .agg(F.min(sort_key).alias("applied"))
    )
    return (
        join_lookup(with_status, applied, "application_id")
        .withColumn("turn", sort_key)
        .selectExpr(
            *requests.columns,
            """CASE WHEN is_found IS NULL THEN 'not_found'
                    WHEN turn = applied THEN 'applied'
                    ELSE 'not_pending' END AS outcome""",
            "if(turn > applied, applied.wanted, status) AS status_before",
            "if(turn >= applied, applied.wanted, status) AS status_after",
        )
    )


def apply_requests(books: Books) -> DataFrame:
    """Apply unprocessed review requests in one commit and return all stored decisions."""
    store = books.store
    audit_log = books.source.read("audit_log")
    applications = books.applications()
    requests = anti_join(
        get_queued_requests(audit_log), store.find(DECISIONS_TABLE), "request_id"
    )
    (decisions_write,) = store.write_ahead(
        append(DECISIONS_TABLE, decide_requests(requests, applications))
    )
    applied = decisions_write.rows.filter("outcome = 'applied'")
    reviewed = applications.join(applied, F.expr("id = application_id")).withColumns(
        {
            "status": F.col("status_after"),
            "reviewed_by": F.col("requested_by"),
            "reviewed_at": F.col("requested_at"),
            "updated_at": F.greatest("updated_at", "requested_at"),
        }
    )
    audit_rows = trail.entries(
        applied,
        F.expr("if(wanted = 'approved', 'loan_approval', 'loan_rejection')"),
        "loan_application",
        record_id="application_id",
        actor="requested_by",
        at="requested_at",
        old=json_object(status="status_before"),
        new=json_object(status="status_after"),
    )
    store.commit(
        decisions_write,
        upsert_by_id(
            store, CHANGED_APPLICATIONS_TABLE, reviewed.select(applications.columns)
        ),
        append(trail.AUDIT_LOG_TABLE, audit_rows),
    )
    return store.read(DECISIONS_TABLE)
