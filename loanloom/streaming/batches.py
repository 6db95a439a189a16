"""Streaming writes to a table store, with shared micro-batch operations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators.joins import union_by_name, anti_join
from loanloom.session import with_settings
from loanloom.sources.merging import rebalance_for_write
from loanloom.sources.store import TableStore, Write, append, replace_partitions


@dataclass(frozen=True)
class StreamSink:
    """A stream's target store, with `partition_days` days of events per table partition.

    The partition width is fixed by the store's first batch. Use more than one day only for
    low-volume feeds where daily partitions would produce very small files.
    """

    store: TableStore
    partition_days: int = 1

    def partition_of(self, time_expr: str) -> str:
        """Return a SQL expression for the start date of the partition containing `time_expr`."""
        date_expr = f"to_date({time_expr})"
        return f"date_sub({date_expr}, pmod(unix_date({date_expr}), {self.partition_days:d}))"

    def span_of(
        self, batch: DataFrame, time_col: str, reach: timedelta = timedelta(0)
    ) -> "Span":
        """Return the partitions within `reach` (at most one day) of any row in the batch."""
        offsets = {
            f"INTERVAL {sign * reach.total_seconds():.0f} SECONDS"
            for sign in (-1, 0, 1)
        }
        partition_sets = [
            F.collect_set(F.expr(self.partition_of(f"{time_col} + {offset}")))
            for offset in offsets
        ]
        return Span(
            self, batch.agg(F.concat(*partition_sets).cast("array<string>")).first()[0]
        )


@dataclass(frozen=True)
class Span:
    """The partitions affected by a batch. A late row adds its own partition, not those in between."""

    target: StreamSink
    partitions: list[str]

    def stored(self, table: str) -> DataFrame | None:
        """Read these partitions of the table, or return None if the table does not exist yet."""
        return self.target.store.find(table, self.partitions)

    def with_following(self) -> "Span":
        """Return a span with these partitions and the one immediately after each."""
        width = timedelta(days=self.target.partition_days)
        next_partitions = [
            str(date.fromisoformat(day) + width) for day in self.partitions
        ]
        return Span(self.target, self.partitions + next_partitions)

    def append_unseen(
        self, table: str, df: DataFrame, key: str, time_col: str
    ) -> Write:
        """Append rows whose `key` is not stored yet; the returned write's `rows` reads them back.

        A duplicate has the same timestamp as its original, so only this span's partitions need
        to be checked, however late the duplicate arrives.
        """
        new_rows = anti_join(df.dropDuplicates([key]), self.stored(table), key)
        partition_expr = self.target.partition_of(time_col)
        (write,) = self.target.store.write_ahead(
            append(table, rebalance_for_write(new_rows, partition_expr), partition_expr)
        )
        return write

    def rewrite(self, table: str, df: DataFrame, time_col: str) -> Write:
        """Overwrite these partitions of the table with `df`."""
        partition_expr = self.target.partition_of(time_col)
        return replace_partitions(
            table,
            rebalance_for_write(df, partition_expr),
            partition_expr,
            self.partitions,
        )

    def add_to_counters(
        self, table: str, increments: DataFrame, key_cols: Sequence[str]
    ) -> Write:
        """Increment the stored counters. The first of `key_cols` must be the period start."""
        counters = [
            (name, dtype) for name, dtype in increments.dtypes if name not in key_cols
        ]
        sum_exprs = [F.sum(name).cast(dtype).alias(name) for name, dtype in counters]
        totals = (
            union_by_name(increments, self.stored(table))
            .groupBy(*key_cols)
            .agg(*sum_exprs)
        )
        return self.rewrite(table, totals.select(increments.columns), key_cols[0])


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the function that builds the table writes for each micro-batch."""

    name: str
    rows: DataFrame
    merge: Callable[[StreamSink, DataFrame], Sequence[Write]]
    # Use "update" for stateful aggregations.
    output_mode: str = "append"

    def start(
        self,
        target: StreamSink,
        trigger_interval: str | None = None,
        shuffle_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint in the store.

        With a `trigger_interval` such as "1 minute" the query keeps running; without one it
        processes the available data and stops. `shuffle_partitions` overrides the session setting.
        For a stateful query, that value is fixed permanently on the first start.
        """

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            target.store.commit(*self.merge(target, batch))

        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": shuffle_partitions}
            if shuffle_partitions
            else {}
        )
        with with_settings(self.rows.sparkSession, shuffle_conf):
            return (
                self.rows.writeStream.trigger(**trigger)
                .option(
                    "checkpointLocation", f"{target.store.root}/_progress/{self.name}"
                )
                .outputMode(self.output_mode)
                .foreachBatch(commit_batch)
                .start()
            )
