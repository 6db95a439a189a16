"""Fraud ring detection: accounts linked by shared phone numbers, documents or IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.graphs import connected_components
from loanloom.operators.joins import join_lookup

# Identifiers shared by more users than this (e.g. a gateway IP) are treated as public and ignored.
MAX_HOLDERS = 20


def extract_identifiers(users: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return each user's phone, document number and distinct application IP addresses."""
    profile_identifiers = users.selectExpr(
        "stack(2, 'phone', phone, 'document', kyc.document_number) AS (kind, value)",
        "id AS user_id",
    )
    ip_addresses = audit_log.filter("action = 'application_submitted'").selectExpr(
        "'address' AS kind", "ip_address AS value", "user_id"
    )
    user_ids = users.selectExpr("id AS user_id")
    known_user_ips = join_lookup(
        ip_addresses.distinct(), user_ids, "user_id", how="left_semi"
    )
    return profile_identifiers.unionByName(known_user_ips).filter("value != ''")


def build_edges(identifiers: DataFrame, max_holders: int) -> DataFrame:
    """Link users who share a private identifier to their minimum user id, avoiding all-pairs edges.

    Keeping `max_holders + 1` rows is enough to detect a public identifier. Spark applies that
    limit before the shuffle, so a hot key such as a gateway IP cannot skew a partition.
    """
    window = Window.partitionBy("kind", "value")
    return (
        identifiers.withColumn("place", F.row_number().over(window.orderBy("user_id")))
        .filter(F.col("place") <= max_holders + 1)
        .withColumns(
            {
                "holders": F.count("*").over(window),
                "first": F.min("user_id").over(window),
            }
        )
        .filter(F.col("holders") <= max_holders)
        .select("user_id", "first")
    )


def find_rings(
    users: DataFrame, audit_log: DataFrame, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Return each user linked to another, with their ring's id (its minimum user id) and size."""
    members = connected_components(
        build_edges(extract_identifiers(users, audit_log), max_holders)
    )
    members = members.toDF("user_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return join_lookup(members, ring_sizes, "ring_id")
