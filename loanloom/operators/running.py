"""Skew-tolerant window functions over ordered groups of any size.

    running.measure(ledger, ["wallet_id"], ["created_at", "id"],
                    entry_no=running.row_number(), net=running.total("amount"))

returns the same results as the equivalent window functions, but splits any group that is too large
for one task into slices. Each slice is aggregated to one row, and the contribution of the other
slices is joined back, so no task ever sorts more than one slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.functions import ColumnOrName
from loanloom.functions.money import zero_if_null
from loanloom.operators.joins import join_null_safe
from loanloom.operators.slices import SLICE, slice_groups

# Slices are hash-partitioned, so several per partition are needed for an even distribution.
_SLICES_PER_PARTITION = 8

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to combine its partial results across slices."""

    within_slice: Callable[[WindowSpec], Column]
    # Aggregates a slice's rows, given their sort key.
    summary: Callable[[Column], Column]
    # Computes a slice's inherited value from the summaries and a window over the group's slices.
    inherited: Callable[[Column, WindowSpec], Column]
    # Combines the within-slice value with the inherited value (null if there is none).
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        within_slice=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: F.count("*"),
        inherited=_sum_preceding_slices,
        combine=_add_inherited,
    )


def total(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the running sum of `value` through the current row; nulls count as 0."""
    return WindowMeasure(
        within_slice=lambda window: zero_if_null(
            F.sum(value).over(window.rowsBetween(*_FRAME_THROUGH_CURRENT))
        ),
        summary=lambda _: F.sum(value),
        inherited=_sum_preceding_slices,
        combine=_add_inherited,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of each group."""
    return WindowMeasure(
        within_slice=lambda window: F.count("*").over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        summary=lambda _: F.count("*"),
        inherited=lambda sizes, slices: F.sum(sizes).over(
            slices.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        combine=_prefer_inherited,
    )


def first_row(*columns: str) -> WindowMeasure:
    """Return a measure for a struct of `columns` from the group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.first(F.struct(*columns)).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        inherited=lambda first_rows, slices: F.first(first_rows).over(slices),
        combine=_prefer_inherited,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure for a struct of `columns`; null only for the group's first row."""
    return WindowMeasure(
        within_slice=lambda window: F.lag(F.struct(*columns)).over(window),
        summary=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        inherited=lambda last_rows, slices: F.lag(last_rows).over(slices),
        combine=F.coalesce,
    )


def last_non_null(column: str) -> WindowMeasure:
    """Return a measure that forward-fills `column` with its last non-null value."""
    return WindowMeasure(
        within_slice=lambda window: F.last(column, True).over(
            window.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        summary=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        inherited=lambda last_values, slices: F.last(last_values, True).over(
            slices.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=F.coalesce,
    )


def measure(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` in ascending `order` (nulls first).

    `order` must be unique within a group. Without keys, the table is one group and is always split.
    """
    sliced = slice_groups(
        rows, keys, order, _SLICES_PER_PARTITION, size_factor=1 if keys else 0
    )
    partition_cols = list(keys) if sliced.cut_rows is None else [*keys, SLICE]
    window = Window.partitionBy(partition_cols).orderBy(*order)
    result = sliced.rows.withColumns(
        {name: spec.within_slice(window) for name, spec in measures.items()}
    )
    if sliced.cut_rows is not None:
        dtypes = dict(result.dtypes)
        inherited = F.broadcast(_inherited(sliced.cut_rows, keys, order, measures))
        result = join_null_safe(result, inherited, *keys, SLICE).withColumns(
            {
                name: spec.combine(F.col(name), F.col(f"_inherited.{name}")).cast(
                    dtypes[name]
                )
                for name, spec in measures.items()
            }
        )
    return result.select(*rows.columns, *measures)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the latest `count` rows per group, with a `recency` rank starting at 1.

    Spark pushes a small rank limit below the shuffle, so each task shuffles a bounded number of
    rows per group. Above that threshold, large groups are split into slices instead.
    """
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
        ranked_df = rows.withColumn("recency", F.row_number().over(recency_window))
    else:
        windowed_df = measure(
            rows, keys, order, _place=row_number(), _size=group_size()
        )
        ranked_df = windowed_df.select(
            *rows.columns, F.expr("int(_size - _place + 1) AS recency")
        )
    return ranked_df.filter(F.col("recency") <= count)


def _inherited(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row of inherited values per slice, so the size is bounded by the slice count."""
    sort_key = F.struct(*order)
    summaries = rows.groupBy(*keys, SLICE).agg(
        *[spec.summary(sort_key).alias(name) for name, spec in measures.items()]
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    inherited_cols = [
        spec.inherited(F.col(name), slice_window).alias(name)
        for name, spec in measures.items()
    ]
    return summaries.select(*keys, SLICE, F.struct(*inherited_cols).alias("_inherited"))


def _sum_preceding_slices(sums: Column, slices: WindowSpec) -> Column:
    return F.sum(sums).over(slices.rowsBetween(*_FRAME_BEFORE_CURRENT))


def _add_inherited(own: Column, inherited: Column) -> Column:
    return own + zero_if_null(inherited)


def _prefer_inherited(own: Column, inherited: Column) -> Column:
    return F.coalesce(inherited, own)
