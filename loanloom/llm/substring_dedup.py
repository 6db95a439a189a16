"""Exact substring deduplication across documents, using seed-and-extend matching.

Seed. In each window of `min_words` words, the short word n-gram with the minimum hash is the
window's anchor (winnowing, Schleimer et al. 2003). Identical windows select identical anchors, and
neighbouring windows usually share one. Only anchors that occur in multiple documents become seeds,
which carry the words of their windows as left and right context.

Extend. Each seed is joined to the earliest seed with the same anchor, and the match is extended
word by word in both directions, so a passage in a million documents costs a million comparisons.
After a partial match, the seed's remaining windows may still match a later occurrence of the
anchor. A second pass joins them on the full window text, which makes the result exact.

Overlapping or adjacent matches are merged into maximal duplicate spans. Every match is verified on
the words themselves; hashes are only used to generate candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.corpus import drop_null_doc_ids, text_variant, unique_column_name
from loanloom.llm.scratch import SMALL_BATCH_CONF, stored, stored_briefly
from loanloom.llm.words import Words, split_words
from loanloom.operators.joins import join_lookup

MIN_WORDS = 13

_SEEDS_SCHEMA = """doc_id bigint, variant bigint, anchor bigint, is_earliest boolean,
            position int, start int, end int, before string, onward string"""


class _Anchors(NamedTuple):
    """A batch's anchors; `starts` and `ends` bound the words of the windows that selected each."""

    rows: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_duplicate_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur under a smaller `doc_id`.

    Returns `doc_id`, text `variant`, the word offsets `start` (zero-based) and `end` (exclusive),
    and `source_id`, the earliest document found to contain part of the span. Words are split on
    ASCII whitespace and compared without normalization. Duplicates within one `doc_id` are ignored,
    whether in one row or several. Null texts have no words; rows with a null `doc_id` are skipped.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = drop_null_doc_ids(docs).selectExpr("bigint(doc_id)", "text")
    with stored_briefly(
        _list_anchors(texts, min_words), SMALL_BATCH_CONF
    ) as doc_anchors:
        shared_anchors = stored(_find_shared_anchors(doc_anchors))
    with stored_briefly(
        _build_seeds(texts, shared_anchors, min_words), SMALL_BATCH_CONF
    ) as seeds:
        matches = stored(_extend_seeds(seeds))
    long_matches = matches.filter(
        f"source_id < doc_id AND match_end - match_start >= {min_words}"
    )
    return _merge_overlapping_matches(
        long_matches.selectExpr(
            "doc_id", "variant", "match_start AS start", "match_end AS end", "source_id"
        ).unionByName(_match_remaining_windows(matches, min_words))
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, into: str = "cleaned"
) -> DataFrame:
    """Add a struct column named `into` with the fields `text`, `n_words` and `n_removed`.

    Its `text` omits the spans from `find_duplicate_spans` and their trailing whitespace. The rest
    is unchanged, and nulls stay null. A passage is kept in the earliest document that contains it.
    """
    spans_col = unique_column_name(docs, "found")
    duplicate_spans = (
        find_duplicate_spans(docs, min_words)
        .groupBy("doc_id", "variant")
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias(
                "bounds"
            )
        )
    )
    join_condition = (F.col("doc_id") == F.col(f"{spans_col}.doc_id")) & (
        text_variant() == F.col(f"{spans_col}.variant")
    )

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_spans(texts[rows], bounds[rows])
                for rows in buffers.iter_row_slices(texts)
            ]
        )

    joined = docs.join(
        stored(duplicate_spans).select(F.struct("*").alias(spans_col)),
        join_condition,
        "left",
    )
    # Marked nondeterministic only so that a downstream filter does not evaluate the UDF again.
    cleaned = remove_spans.asNondeterministic()("text", f"{spans_col}.bounds")
    return joined.withColumn(into, cleaned).drop(spans_col)


def _winnow(words: Words, min_words: int) -> _Anchors:
    window_counts = np.maximum(words.counts - min_words + 1, 0)
    starts = buffers.concat_ranges(words.firsts[:-1], window_counts)
    if not len(starts):
        return _Anchors(*[starts] * len(_Anchors._fields))

    ngram_size = max(min_words // 2, 1)
    ngram_hashes = words.gram_hashes(ngram_size)
    min_positions = (
        starts
        + sliding_window_view(ngram_hashes, min_words - ngram_size + 1).argmin(axis=1)[
            starts
        ]
    )
    first_windows = np.flatnonzero(np.diff(min_positions, prepend=-1))
    last_windows = np.append(first_windows[1:], len(min_positions)) - 1
    positions = min_positions[first_windows]
    rows = np.searchsorted(words.firsts, positions, side="right") - 1
    hashes = ngram_hashes[positions].view(np.int64)
    return _Anchors(
        rows, hashes, positions, starts[first_windows], starts[last_windows] + min_words
    )


def _list_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            anchors = _winnow(split_words(batch["text"]), min_words)
            row_offsets = np.searchsorted(anchors.rows, np.arange(len(batch) + 1))
            anchor_lists = buffers.to_list_array(anchors.hashes, row_offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "anchors": anchor_lists})

    doc_anchors = texts.mapInArrow(
        extract_anchors, "doc_id bigint, anchors array<bigint>"
    )
    return doc_anchors.withColumn("anchors", F.array_distinct("anchors"))


def _find_shared_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Return each document's anchors that also occur in other rows.

    `leads` lists the anchors for which the document has the minimum `doc_id`, `follows` the rest.
    """
    anchors = doc_anchors.select("doc_id", F.explode("anchors").alias("anchor"))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    shared_anchors = join_lookup(
        anchors, anchor_stats.filter("n > 1"), "anchor", how="inner"
    )
    return shared_anchors.groupBy("doc_id").agg(
        F.expr("collect_set(anchor) FILTER (WHERE doc_id = first) AS leads"),
        F.expr("collect_set(anchor) FILTER (WHERE doc_id > first) AS follows"),
    )


def _build_seeds(
    texts: DataFrame, shared_anchors: DataFrame, min_words: int
) -> DataFrame:
    """Build a seed for each occurrence of a shared anchor, with its windows' words as context.

    `before` holds the words preceding the anchor, and `onward` the words starting at it.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            words = split_words(batch["text"])
            anchors = _winnow(words, min_words)
            shared_hashes = np.append(
                batch["leads"].flatten(), batch["follows"].flatten()
            )
            is_seed = np.isin(anchors.hashes, shared_hashes)
            rows, hashes, positions, starts, ends = (
                column[is_seed] for column in anchors
            )
            word_offsets = {"position": positions, "start": starts, "end": ends}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "variant": batch["variant"].take(rows),
                    "anchor": hashes,
                    "is_earliest": _is_earliest(rows, hashes, batch["leads"]),
                    **{
                        name: np.int32(offsets - words.firsts[rows])
                        for name, offsets in word_offsets.items()
                    },
                    "before": pa.array(words.phrases(starts, positions), pa.string()),
                    "onward": pa.array(words.phrases(positions, ends), pa.string()),
                }
            )

    candidate_docs = texts.join(shared_anchors, "doc_id").withColumn(
        "variant", text_variant()
    )
    return candidate_docs.dropDuplicates(["doc_id", "variant"]).mapInArrow(
        extract_seeds, _SEEDS_SCHEMA
    )


def _is_earliest(
    rows: np.ndarray, anchors: np.ndarray, lead_anchors: pa.Array
) -> np.ndarray:
    """Flag each seed that is its row's first occurrence of one of the row's `lead_anchors`.

    In a stable sort by row and anchor, such a seed directly follows its `lead_anchors` entry.
    """
    keys = np.hstack(
        [[lead_anchors.value_parent_indices(), lead_anchors.flatten()], [rows, anchors]]
    )
    order = np.lexsort(keys)
    n_leads = keys.shape[1] - len(rows)
    is_earliest = np.zeros(len(order), bool)
    is_earliest[order[1:]] = (order[:-1] < n_leads) & ~np.diff(keys[:, order]).any(
        axis=0
    )
    return is_earliest[n_leads:]


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend each seed against its anchor's earliest seed; `words` is null for a full match."""
    source = F.struct("doc_id", "before", "onward").alias("source")
    sources = seeds.filter("is_earliest").select("anchor", source)
    pairs = seeds.filter("NOT is_earliest").join(sources, "anchor")
    start = F.col("start")
    position = F.col("position")
    end = F.col("end")
    is_partial = (F.col("match_start") > start) | (F.col("match_end") < end)
    words = F.concat_ws(" ", F.nullif("before", F.lit("")), "onward")
    return pairs.select(
        "*",
        (position - _count_matching_words("before", position - start, True)).alias(
            "match_start"
        ),
        (position + _count_matching_words("onward", end - position, False)).alias(
            "match_end"
        ),
    ).select(
        *("doc_id", "variant", "start", "end", "match_start", "match_end"),
        F.col("source.doc_id").alias("source_id"),
        F.when(is_partial, words).alias("words"),
    )


def _count_matching_words(context_col: str, n_words: Column, reverse: bool) -> Column:
    """Count consecutive words that match the source, outward from the anchor, up to `n_words`."""
    context = F.col(context_col)
    source_context = F.col(f"source.{context_col}")
    word_arrays = [F.split(text, " ") for text in (context, source_context)]
    is_equal = F.zip_with(
        *(map(F.reverse, word_arrays) if reverse else word_arrays), F.equal_null
    )
    return F.when(context == source_context, n_words).otherwise(
        F.array_position(is_equal, False).cast("int") - 1
    )


def _match_remaining_windows(matches: DataFrame, min_words: int) -> DataFrame:
    """Find duplicates among the windows that extend beyond their seed's match.

    Such a window does not occur at the anchor's earliest seed, so all its occurrences reach here.
    """
    windows = (
        matches.filter("words IS NOT NULL")
        .withColumn("words", F.split("words", " "))
        .selectExpr(
            "*", f"posexplode(sequence(start, end - {min_words})) AS (skipped, first)"
        )
        .filter(f"first < match_start OR first + {min_words} > match_end")
        .withColumn(
            "window", F.expr(f"array_join(slice(words, skipped + 1, {min_words}), ' ')")
        )
        .selectExpr(
            "doc_id",
            "variant",
            "first AS start",
            f"first + {min_words} AS end",
            "window",
        )
    )
    # Avoid a broadcast: Spark would estimate its size from the far smaller compressed matches.
    sources = (
        windows.groupBy("window").agg(F.min("doc_id").alias("source_id")).hint("merge")
    )
    return (
        join_lookup(windows, sources, "window")
        .filter("source_id < doc_id")
        .drop("window")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(window_spec)
        )
        .groupBy("doc_id", "variant", "start")
        .agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))
    )


def _remove_word_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Remove word spans from each text, given as alternating start and end offsets in `bounds`."""
    data, offsets = buffers.flatten_bytes(texts)
    words = split_words(texts)
    rows = np.repeat(
        np.arange(len(texts)), bounds.value_lengths().fill_null(0).to_numpy()
    )
    word_bounds = bounds.flatten().to_numpy()
    byte_bounds = np.append(words.origins, len(data))[words.firsts[rows] + word_bounds]
    byte_bounds = np.minimum(byte_bounds, offsets[rows + 1])

    def sum_span_lengths(span_bounds: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows[::2], span_bounds[1::2] - span_bounds[::2], len(texts)
        ).astype(np.int64)

    segment_lengths = np.diff(byte_bounds, prepend=0, append=len(data))
    cleaned = data[np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)]
    cleaned = buffers.to_binary_array(
        cleaned, offsets - buffers.lengths_to_offsets(sum_span_lengths(byte_bounds))
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned.cast(pa.string()), None),
        "n_words": words.counts,
        "n_removed": sum_span_lengths(word_bounds),
    }
    return pa.record_batch(columns).to_struct_array()
