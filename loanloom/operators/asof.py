"""As-of (point-in-time) joins of events to the record version in effect at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators import running
from loanloom.operators.joins import union_by_name


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    event_id_col: str,
    into: str,
) -> DataFrame:
    """Attach the latest version of each event's key at or before event time as the struct `into`.

    Both DataFrames must have `key_col` and `time_col`, and `versions_df` must be unique on them.
    The struct holds the remaining version columns and is null if no version matches. Events and
    versions are unioned into one sequence per key, so the cost scales with the sum of their row
    counts rather than the product.
    """
    payload = F.struct(
        *[name for name in versions_df.columns if name not in (key_col, time_col)]
    )
    tagged_versions_df = versions_df.filter(
        F.isnotnull(key_col) & F.isnotnull(time_col)
    ).select(
        key_col,
        time_col,
        payload.alias("_version"),
        F.lit(False).alias("_is_event"),
        F.xxhash64(time_col).alias("_tie_break"),
    )
    tagged_events_df = events_df.withColumns(
        {"_is_event": F.lit(True), "_tie_break": F.col(event_id_col)}
    )
    merged_df = running.measure(
        union_by_name(tagged_events_df, tagged_versions_df),
        [key_col],
        [time_col, "_is_event", "_tie_break"],
        **{into: running.last_non_null("_version")},
    )
    return merged_df.filter("_is_event").select(*events_df.columns, into)
