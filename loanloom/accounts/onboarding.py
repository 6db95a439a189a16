"""User registration and KYC document ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.audit import trail
from loanloom.functions import text
from loanloom.operators.joins import join_lookup, union_by_name, anti_join
from loanloom.operators.rules import Rule, first_error_code
from loanloom.operators.versions import earliest
from loanloom.quality.validation import ROLE_RULE, SCORE_RULE
from loanloom.session import materialize
from loanloom.sources.store import TableStore, append

REGISTERED_USERS_TABLE = "registered_users"
REJECTED_SIGNUPS_TABLE = "refused_signups"
IDENTITIES_TABLE = "identity_records"

SIGNUP_RULES = (
    Rule(
        "email",
        "invalid_email",
        "email_is_storable IS NOT TRUE",
        "email must be an address",
    ),
    SCORE_RULE.coded("invalid_score"),
    ROLE_RULE.coded("invalid_role"),
)


def validate_signups(
    signups: DataFrame, registered: DataFrame | None = None
) -> DataFrame:
    """Normalise and validate sign-ups, adding an `outcome` column.

    For each email, only the earliest valid sign-up is accepted, provided that no `registered`
    user already has that email.
    """
    email = text.normalize_text("email")
    validated = signups.select(
        "id",
        email.alias("email"),
        "full_name",
        F.coalesce("role", F.lit("borrower")).alias("role"),
        "phone",
        "credit_score",
        "updated_at",
        text.is_phone("phone").alias("phone_valid"),
        text.is_storable_email(email).alias("email_is_storable"),
    ).withColumn("refusal", first_error_code(SIGNUP_RULES))
    candidates = union_by_name(
        validated.filter("refusal IS NULL").withColumn("is_new", F.lit(True)),
        registered,
    )
    email_owners = candidates.groupBy("email").agg(
        F.min_by("id", F.struct(F.isnotnull("is_new"), "updated_at", "id")).alias(
            "holder"
        )
    )
    outcome = F.expr(
        "coalesce(refusal, if(holder = id, 'accepted', 'duplicate_email'))"
    )
    result = join_lookup(validated, email_owners, "email").withColumn(
        "outcome", outcome
    )
    return result.drop("email_is_storable", "refusal", "holder")


def register_users(store: TableStore, user_versions: DataFrame) -> DataFrame:
    """Process new sign-ups (each user's earliest version) and return all stored outcomes."""
    registered = store.find(REGISTERED_USERS_TABLE)
    rejected = store.find(REJECTED_SIGNUPS_TABLE)
    signups = anti_join(
        anti_join(earliest(user_versions), registered, "id"), rejected, "id"
    )
    outcomes = materialize(validate_signups(signups, registered))
    accepted = outcomes.filter("outcome = 'accepted'")
    store.commit(
        append(REGISTERED_USERS_TABLE, accepted),
        append(REJECTED_SIGNUPS_TABLE, outcomes.filter("outcome != 'accepted'")),
        append(trail.AUDIT_LOG_TABLE, trail.build_user_insert_entries(accepted)),
    )
    return union_by_name(
        store.read(REGISTERED_USERS_TABLE), store.read(REJECTED_SIGNUPS_TABLE)
    )


def identity_records(user_versions: DataFrame) -> DataFrame:
    """Return each user's first submitted document, with its number hashed before any shuffle."""
    submissions = user_versions.filter("kyc.document_number != ''").selectExpr(
        "id AS user_id",
        "kyc.document_type",
        "sha2(kyc.document_number, 256) AS id_hash",
        "'pending' AS status",
        "updated_at AS submitted_at",
    )
    rejected_count = F.count_distinct("id_hash") - 1
    return earliest(
        submissions, ["user_id"], by="submitted_at", refused_documents=rejected_count
    )


def store_identity_records(store: TableStore, user_versions: DataFrame) -> DataFrame:
    """Append an identity record for each user without one and return all stored records."""
    new_records = anti_join(
        identity_records(user_versions), store.find(IDENTITIES_TABLE), "user_id"
    )
    store.commit(append(IDENTITIES_TABLE, new_records))
    return store.read(IDENTITIES_TABLE)
