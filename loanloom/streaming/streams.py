"""Registry of streams and their inputs, with an entry point to start a stream by name."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from loanloom.sources.extracts import Extracts
from loanloom.sources.store import TableStore
from loanloom.streaming import activity, cache_metrics, money, records
from loanloom.streaming.batches import Stream, StreamSink
from loanloom.streaming.feeds import Inbox


class StreamDefinition(NamedTuple):
    """A stream's builder function and its streaming and static input tables."""

    build: Callable[..., Stream]
    feeds: Sequence[str]
    static_tables: Sequence[str] = ()


STREAMS = {
    "loan_ingest": StreamDefinition(records.loan_ingest, ["loan"], ["app_user"]),
    "user_versions": StreamDefinition(
        records.user_versions, ["app_user"], ["ref_entry"]
    ),
    "ledger_flows": StreamDefinition(money.ledger_flows, ["transaction_ledger"]),
    "payment_matches": StreamDefinition(
        money.payment_matches, ["payment", "transaction_ledger"]
    ),
    "cache_minutes": StreamDefinition(cache_metrics.minute_counters, ["ops_event"]),
    "cache_hours": StreamDefinition(cache_metrics.live_hours, ["ops_event"]),
    "application_floods": StreamDefinition(activity.application_floods, ["audit_log"]),
    "activity_windows": StreamDefinition(activity.activity_windows, ["audit_log"]),
    "user_sessions": StreamDefinition(activity.user_sessions, ["audit_log"]),
}


def get_inbox(store: TableStore) -> Inbox:
    """Return the store's inbox, where streaming input lands under `<root>/inbox/<table>/`."""
    return Inbox(store.spark, f"{store.root}/inbox")


def follow(
    name: str,
    store: TableStore,
    extracts: Extracts | None = None,
    *,
    every: str | None = None,
    partition_days: int = 1,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a stream on the store's inbox; `extracts` supplies its static tables.

    To backfill, put the historical files in the inbox like any other input. `every` is the trigger
    interval. See `StreamSink` and `Stream.start` for details on the options.
    """
    build_stream, feeds, static_tables = STREAMS[name]
    if static_tables and extracts is None:
        raise ValueError(f"{name} also needs the extract of {', '.join(static_tables)}")
    inputs = [get_inbox(store).read(table) for table in feeds]
    inputs += [extracts.read(table) for table in static_tables]
    return build_stream(*inputs).start(
        StreamSink(store, partition_days), every, shuffle_partitions
    )
