"""Redacted profiles and user reports for analysts and administrators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import text
from loanloom.functions.credit import credit_rating, credit_tier

ADDRESS_PREVIEW_LENGTH = 20
_ACCESS_FLAGS = {
    "has_admin": "admin",
    "has_lender": "lender",
    "has_borrower": "borrower",
}


def redact_profiles(users: DataFrame) -> DataFrame:
    """Return profiles without secrets, identity documents, full addresses or exact scores."""
    return users.select(
        F.col("id").alias("user_id"),
        "email",
        "full_name",
        "role",
        "phone",
        F.substring("address", 1, ADDRESS_PREVIEW_LENGTH).alias("address_preview"),
        credit_rating("credit_score").alias("credit_rating"),
        "is_active",
        "created_at",
    )


def get_access_flags(users: DataFrame) -> DataFrame:
    """Return each user's primary role and a flag for each of the three access roles."""
    flags = [
        f"exists(granted_roles, granted -> lower(granted) = '{role}') IS TRUE AS {flag}"
        for flag, role in _ACCESS_FLAGS.items()
    ]
    primary_role = "coalesce(role, 'unknown') AS role"
    return users.selectExpr("id AS user_id", primary_role, *flags, "is_active")


def summarize_roles(users: DataFrame) -> DataFrame:
    """Count users by primary role and access flags, including the total per primary role."""
    return (
        get_access_flags(users)
        .groupBy("role", *_ACCESS_FLAGS)
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("is_active").alias("active_users"),
        )
        .withColumn("role_total", F.sum("user_count").over(Window.partitionBy("role")))
    )


def compute_score_distribution(users: DataFrame, bin_width: int) -> DataFrame:
    """Count users by tier and score bin of `bin_width` points; unscored users get their own row."""
    score = F.col("credit_score").cast("bigint")
    return users.groupBy(
        credit_tier(score).alias("credit_tier"),
        (score - F.pmod(score, bin_width)).alias("score_from"),
    ).agg(
        F.count("*").alias("user_count"),
        F.expr("count_if(role = 'borrower') AS borrowers"),
    )


def find_invalid_contacts(users: DataFrame) -> DataFrame:
    """Return users whose email is missing, or whose email or phone fails sign-up form validation."""
    return users.select(
        F.col("id").alias("user_id"),
        "email",
        "phone",
        text.is_form_email("email").alias("email_valid"),
        text.is_phone("phone").alias("phone_valid"),
    ).filter("email_valid IS NOT TRUE OR NOT phone_valid")
