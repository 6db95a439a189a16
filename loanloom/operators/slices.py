"""Split skewed groups that are too large for one task into contiguous slices by sort key.

Slice boundaries are sample quantiles, so slices are balanced whether a group's rows span years or
share one timestamp. Sampling only affects the boundaries: every row belongs to exactly one slice.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import join_null_safe
from loanloom.session import materialize_with_metric

SLICE = "_slice"

# Groups up to this many rows are cheaper to process unsplit, however small the table.
WHOLE_GROUP_SETTING = "spark.loanloom.wholeGroupRows"
WHOLE_GROUP_ROWS = 100_000

_SAMPLES_PER_SLICE = 32


class SlicedFrame(NamedTuple):
    """Rows with their slice number, which is null for groups that were not split."""

    rows: DataFrame
    # Rows of the split groups, filtered as early in the plan as possible; None if none were split.
    cut_rows: DataFrame | None


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    per_partition: int,
    size_factor: int = 1,
) -> SlicedFrame:
    """Assign slice numbers within each group that is larger than an average shuffle partition.

    `order` is ascending with nulls first. Its last column should be unique within a group because
    rows are sampled by its hash, which also lets Spark push the sampling below a deduplication.
    There are at most about `per_partition` slices per shuffle partition, regardless of data size.
    This bound makes it safe to broadcast one row per slice. `size_factor` scales the row count up
    to which a group is never split.
    """
    conf = df.sparkSession.conf
    min_threshold = size_factor * int(
        conf.get(WHOLE_GROUP_SETTING, str(WHOLE_GROUP_ROWS))
    )
    total_rows, max_group_rows = _estimate_sizes(df, keys, order, min_threshold)
    threshold = max(
        min_threshold, total_rows // int(conf.get("spark.sql.shuffle.partitions")), 1
    )
    if max_group_rows > threshold:
        bounds_df = _cuts(
            df, keys, order, threshold, slice_rows=max(threshold // per_partition, 1)
        )
        bounds_df, max_bound_count = materialize_with_metric(
            bounds_df, F.max(F.size("_cuts"))
        )
        if max_bound_count:
            skewed_df = (
                join_null_safe(df, F.broadcast(bounds_df), *keys, how="left_semi")
                if keys
                else df
            )
            return SlicedFrame(
                *[
                    _assign_slice_numbers(
                        input_df, keys, order, bounds_df, max_bound_count
                    )
                    for input_df in (df, skewed_df)
                ]
            )
    return SlicedFrame(df.withColumn(SLICE, F.lit(None).cast("int")), None)


def _sample(df: DataFrame, order: Sequence[str], rows_per_sample: int) -> DataFrame:
    max_hash = 2**64 // rows_per_sample - 2**63 - 1
    return df.filter(F.xxhash64(order[-1]) <= max_hash)


def _estimate_sizes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], resolution: int
) -> tuple[int, int]:
    """Estimate the total row count and the size of the largest group from a sample."""
    rows_per_sample = max(1, resolution // _SAMPLES_PER_SLICE)
    group_sizes = _sample(df, order, rows_per_sample).groupBy(*keys).count()
    total_rows, max_group_rows = group_sizes.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    return (total_rows or 0) * rows_per_sample, (max_group_rows or 0) * rows_per_sample


def _cuts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    threshold: int,
    slice_rows: int,
) -> DataFrame:
    """Return the sorted slice lower bounds for each group with more than `threshold` rows."""
    rows_per_sample = max(1, slice_rows // _SAMPLES_PER_SLICE)
    stride = slice_rows // rows_per_sample
    group_window = Window.partitionBy(*keys)
    return (
        _sample(df, order, rows_per_sample)
        .select(*keys, F.struct(*order).alias("_position"))
        .withColumn("_rank", F.row_number().over(group_window.orderBy("_position")))
        .withColumn("_size", F.count("*").over(group_window))
        .filter(f"_size > {threshold // rows_per_sample} AND _rank % {stride} = 0")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _assign_slice_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bounds_df: DataFrame,
    max_bound_count: int,
) -> DataFrame:
    """Count the bounds at or before each row, using a binary search unrolled into projections."""
    if keys:
        df = join_null_safe(df, F.broadcast(bounds_df), *keys)
        bounds = F.col("_cuts")
    else:
        bounds = bounds_df.scalar()
    df = df.withColumn(SLICE, F.when(bounds.isNotNull(), 0))
    for bit in reversed(range(max_bound_count.bit_length())):
        candidate_slice = F.col(SLICE) + (1 << bit)
        reaches_bound = F.get(bounds, candidate_slice - 1) <= F.struct(*order)
        df = df.withColumn(
            SLICE, F.when(reaches_bound, candidate_slice).otherwise(F.col(SLICE))
        )
    return df.drop("_cuts")
