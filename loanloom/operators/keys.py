"""Generate unique surrogate keys without a global sort or the risk of hash collisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 16


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    taken: DataFrame | None = None,
) -> DataFrame:
    """Fill missing `key_col` values with positive keys greater than any key in `taken`.

    Rows must be unique on `natural_key`. They are hashed into n buckets, a few per shuffle
    partition, and bucket i assigns i, i + n, i + 2 * n and so on. Keys are nearly contiguous in a
    large table and deterministic across task retries.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.lit(None).cast("bigint"))
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(num_buckets))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(key_col, *natural_key))
        .cast("bigint")
    )
    new_key = (row_num - 1) * num_buckets + bucket + 1
    if taken is not None:
        new_key += taken.selectExpr(f"greatest(max(`{key_col}`), 0)").scalar()
    return df.withColumn(key_col, F.coalesce(key_col, new_key))


def reuse_or_assign_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    existing_df: DataFrame | None,
) -> DataFrame:
    """Look up surrogate keys in `existing_df` by natural key, assigning new ones if unmatched."""
    if existing_df is not None:
        df = df.join(
            existing_df.select(*natural_key, key_col), list(natural_key), "left"
        )
    return assign_surrogate_keys(df, key_col, natural_key, existing_df)
