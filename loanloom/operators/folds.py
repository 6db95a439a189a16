"""Running balances that a cumulative sum cannot express, as each step depends on the prior balance.

For example, a declined payment leaves funds available for a later one, and interest is rounded at
every step. The fold is vectorized across the accounts in a sorted Arrow batch. An account too large
for one task is split into slices that run in parallel from estimated opening balances, which are
corrected until each slice's opening balance equals the previous slice's closing balance.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanloom.functions.money import from_cents, zero_if_null, to_hundredths
from loanloom.operators.joins import union_by_name
from loanloom.operators.slices import SLICE, slice_groups
from loanloom.session import materialize, materialize_with_metric

Integers = int | np.ndarray
# Takes the balance and a row's inputs, all in integer hundredths, and returns the next balance. It
# must support both scalars and arrays with one element per account.
StepFunction = Callable[..., Integers]

# Below this size, array operations cost more per element than scalar arithmetic.
_MIN_ACCOUNTS_TO_VECTORIZE = 16

# Kept low because, in the worst case, convergence takes one pass per slice of an account.
_SLICES_PER_PARTITION = 2


def fold_balance(
    rows: DataFrame,
    account: str,
    order: Sequence[str],
    opening: str,
    inputs: Sequence[str],
    step: StepFunction,
) -> DataFrame:
    """Add `balance_before` and `balance_after`, applying `step` to each account's rows in order.

    `account` is a non-null id column. Each account starts from the `opening` of its first row.
    `opening` and `inputs` must be non-null decimals with scale 2. Balances in cents must fit int64.
    """
    sliced = slice_groups(rows, [account], order, _SLICES_PER_PARTITION)
    input_exprs = {f"_input_{name}": to_hundredths(name) for name in inputs}
    scaled_exprs = {"_opening": to_hundredths(opening), **input_exprs}
    steps_df = sliced.rows.withColumns(scaled_exprs)

    def fold(df: DataFrame) -> DataFrame:
        return _fold_slices(df, account, order, list(input_exprs), step)

    if sliced.cut_rows is not None:
        split_df = sliced.cut_rows.withColumns(scaled_exprs).select(
            account, SLICE, *order, *scaled_exprs
        )
        openings_df = _compute_opening_balances(
            materialize(split_df), account, order, fold
        )
        steps_df = _apply_opening_balances(steps_df, openings_df, account)
    return fold(steps_df).select(
        *rows.columns,
        from_cents("_before").alias("balance_before"),
        from_cents("_after").alias("balance_after"),
    )


def _reconcile_opening_balances(
    estimates_df: DataFrame,
    account: str,
    run_slices: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Correct each slice's `opening` until it matches the previous slice's closing balance.

    `estimates_df` must be exact for each account's first slice. `run_slices` takes the opening
    balances of selected slices and the predicate that selected them, and returns them with each
    slice's net `change`. The fixed point is the exact solution. Each pass finalizes at least one
    more slice, usually most of them, and only slices whose opening balances changed are recomputed.
    """
    window = Window.partitionBy(account).orderBy(SLICE)
    prior_changes = F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    corrected = F.first("opening").over(window) + zero_if_null(prior_changes)
    stale_metric = F.collect_set(
        F.when(F.col("corrected") != F.col("opening"), F.col(SLICE))
    )
    results_df = run_slices(estimates_df, F.lit(True))
    while True:
        results_df, stale_slices = materialize_with_metric(
            results_df.withColumn("corrected", corrected), stale_metric
        )
        openings_df = results_df.select(
            account, SLICE, F.col("corrected").alias("opening")
        )
        if not stale_slices:
            return openings_df
        is_stale = F.expr(f"{SLICE} IN ({', '.join(map(str, stale_slices))})")
        results_df = union_by_name(
            results_df.filter(~is_stale),
            run_slices(openings_df.filter(is_stale), is_stale),
        )


def _compute_opening_balances(
    split_df: DataFrame,
    account: str,
    order: Sequence[str],
    fold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    opening = F.min_by("_opening", F.struct(*order)).alias("opening")
    net_change = F.expr("sum(_after - _before) AS change")

    def run_slices(openings_df: DataFrame, predicate: Column) -> DataFrame:
        folded_df = fold(
            _apply_opening_balances(split_df.filter(predicate), openings_df, account)
        )
        return folded_df.groupBy(account, SLICE).agg(opening, net_change)

    return _reconcile_opening_balances(
        split_df.groupBy(account, SLICE).agg(opening), account, run_slices
    )


def _apply_opening_balances(
    steps_df: DataFrame, openings_df: DataFrame, account: str
) -> DataFrame:
    """Set slice opening balances for split accounts, broadcasting only one row per slice."""
    joined_df = steps_df.join(F.broadcast(openings_df), [account, SLICE], "left")
    return joined_df.withColumn("_opening", F.coalesce("opening", "_opening")).drop(
        "opening"
    )


def _fold_slices(
    steps_df: DataFrame,
    account: str,
    order: Sequence[str],
    input_cols: list[str],
    step: StepFunction,
) -> DataFrame:
    columns = [account, SLICE, "_opening", *input_cols]

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_balance = None
        for batch in batches:
            accounts, slices, openings, *inputs = (
                batch[name].to_numpy() for name in columns
            )
            before = openings.copy()
            if (accounts[0], slices[0]) == last_key:
                before[0] = last_balance
            is_group_start = (accounts[1:] != accounts[:-1]) | (
                slices[1:] != slices[:-1]
            )
            after = _compute_running_balances(
                before, np.flatnonzero(np.append(True, is_group_start)), inputs, step
            )
            last_key = (accounts[-1], slices[-1])
            last_balance = after[-1]
            batch = batch.append_column("_before", pa.array(before))
            yield batch.append_column("_after", pa.array(after))

    sorted_df = (
        steps_df.withColumn(SLICE, zero_if_null(SLICE))
        .repartition(account, SLICE)
        .sortWithinPartitions(account, SLICE, *order)
    )
    balance_fields = [
        StructField("_before", LongType()),
        StructField("_after", LongType()),
    ]
    return sorted_df.mapInArrow(
        fold_partition, StructType(sorted_df.schema.fields + balance_fields)
    )


def _compute_running_balances(
    before: np.ndarray,
    group_starts: np.ndarray,
    inputs: list[np.ndarray],
    step: StepFunction,
) -> np.ndarray:
    """Return the balance after each row and fill `before`, seeded at `group_starts`, in place."""
    after = np.empty_like(before)
    rows, ends, balances = (
        group_starts,
        np.append(group_starts[1:], len(before)),
        before[group_starts],
    )
    while len(rows) >= _MIN_ACCOUNTS_TO_VECTORIZE:
        before[rows] = balances
        after[rows] = balances = step(balances, *(values[rows] for values in inputs))
        has_next = rows + 1 < ends
        rows, ends, balances = rows[has_next] + 1, ends[has_next], balances[has_next]
    for row, end, balance in zip(rows, ends, balances.tolist()):
        remaining_inputs = zip(*(values[row:end].tolist() for values in inputs))
        history = list(
            accumulate(
                remaining_inputs,
                lambda acc, values: step(acc, *values),
                initial=balance,
            )
        )
        before[row:end], after[row:end] = history[:-1], history[1:]
    return after
