"""Lookup lists stored in the `ref_entry` table, and the static list of loan statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.domain import LOAN_STATUSES
from loanloom.operators.joins import union_by_name
from loanloom.operators.versions import earliest
from loanloom.session import create_local_df

# Maps each `ref_type` to its published list name.
LIST_NAMES = {
    "currency": "currencies",
    "product": "loan_types",
    "region": "regions",
    "tier": "credit_tiers",
}


def entries(ref_entries: DataFrame, ref_type: str) -> DataFrame:
    """Return the earliest entry per code for `ref_type`, so that joins to it cannot fan out."""
    return earliest(
        ref_entries.filter(F.col("ref_type") == ref_type), ["code"], by="ref_id"
    )


def product_categories(ref_entries: DataFrame) -> DataFrame:
    """Return the lookup from `product_code` to `category`."""
    return entries(ref_entries, "product").selectExpr(
        "code AS product_code", "category"
    )


def region_names(ref_entries: DataFrame) -> DataFrame:
    """Return the lookup from `region_code` to `region_name`."""
    return entries(ref_entries, "region").selectExpr(
        "code AS region_code", "name AS region_name"
    )


def loan_statuses(spark: SparkSession) -> DataFrame:
    """Return the eight loan statuses, keyed by display order."""
    return create_local_df(
        spark,
        [
            (position, *status, position)
            for position, status in enumerate(LOAN_STATUSES, start=1)
        ],
        """status_key bigint, status_code string, status_name string, status_category string,
           is_terminal boolean, display_order int""",
    )


def build_reference_lists(ref_entries: DataFrame) -> DataFrame:
    """Build the option lists for forms and reports: active entries, all tiers and all statuses."""
    list_names = F.create_map(
        *[F.lit(item) for pair in LIST_NAMES.items() for item in pair]
    )
    options_df = (
        ref_entries.filter("is_active OR ref_type = 'tier'")
        .withColumn("list_type", list_names[F.col("ref_type")])
        .filter("list_type IS NOT NULL")
    )
    deduped_df = earliest(options_df, ["list_type", "code"], by="ref_id")
    statuses_df = loan_statuses(ref_entries.sparkSession).selectExpr(
        "'loan_statuses' AS list_type", "status_code AS code", "status_name AS name"
    )
    return union_by_name(
        deduped_df.select("list_type", "code", "name", "category"), statuses_df
    )
