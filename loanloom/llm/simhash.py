"""Near-duplicate detection with SimHash fingerprints and a grid index of segment bit counts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a grid
cell. Flipping a bit changes one coordinate by one, so the Manhattan distance between two cells is a
lower bound on the Hamming distance between their fingerprints. Candidate pairs are generated by an
equi-join on a cell halfway between the two, then verified against the exact Hamming distance.

Only distinct fingerprints enter the join, so any number of exact duplicates collapses to one node,
and a node's degree is bounded by the number of ways to flip the allowed number of bits.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.corpus import drop_null_doc_ids, select_documents, text_variant
from loanloom.llm.scratch import SMALL_BATCH_CONF, stored
from loanloom.llm.words import split_words
from loanloom.operators.graphs import connected_components
from loanloom.operators.joins import join_lookup
from loanloom.session import with_settings

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Two unrelated fingerprints collide in a cell with probability 1 in 4e13 for 2-bit segments, 1 in
# 1e9 for 4-bit and 1 in 5e5 for 8-bit. Wider segments give fewer neighbouring cells to probe.
SEGMENT_BITS = 2

_SEED = 42
# Cell ids are offset from the minimum bigint so that the top segment cannot overflow.
_ORIGIN = -(2**63)
_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, text `variant` and 64-bit `fingerprint` for rows with a non-null `doc_id`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    computed after ASCII lowercasing. A text shorter than `shingle_words` is a single shingle; a
    null text or one with no words gets fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            fingerprints = pa.array(_simhash(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = drop_null_doc_ids(docs).select(
        F.col("doc_id").cast("bigint"), text_variant(), "text"
    )
    return texts.toDF("doc_id", "variant", "text").mapInArrow(
        fingerprint_batches, "doc_id bigint, variant bigint, fingerprint bigint"
    )


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return the pairs `a`, `b` of distinct `fingerprint`s within Hamming distance `max_distance`.

    `a` is the one with more set bits, so at least half of the steps from its cell to that of `b`
    are decrements. `a` is therefore expanded only by decrements, and `b` covers the remaining steps
    in either direction. A pair appears once for each cell on which the two join.
    """
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")
    cells = fingerprints.select(
        "fingerprint", _grid_cell(F.col("fingerprint"), segment_bits).alias("cell")
    )
    left_cells = _expand_to_neighbour_cells(
        cells, (max_distance + 1) // 2, [-1], segment_bits
    ).toDF("a", "cell")
    right_cells = _expand_to_neighbour_cells(
        cells, max_distance // 2, [-1, 1], segment_bits
    ).toDF("b", "cell")
    # Spark's size estimate ignores the expansion to tens of rows per fingerprint, so it would
    # collect one side on the driver for a broadcast. A sort-merge join can spill at any size.
    return (
        left_cells.join(right_cells.hint("merge"), "cell")
        .filter("bit_count(a) > bit_count(b) OR bit_count(a) = bit_count(b) AND a > b")
        .filter(f"bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return the output of `compute_fingerprints` with a near-duplicate `component_id` added.

    `component_id` is the minimum `doc_id` in the row's connected component. Texts with no words
    share fingerprint 0 and are matched like any others. Rows with a null `doc_id` are dropped. Rows
    that share a `doc_id` each produce an output row and may merge their texts' components.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words), SMALL_BATCH_CONF)
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edges = find_near_pairs(nodes, max_distance, segment_bits)
    for endpoint in ("a", "b"):
        edges = edges.join(nodes.toDF(endpoint, f"node_{endpoint}"), endpoint).drop(
            endpoint
        )
    # These tables all grow with the corpus and take many times their stored size as broadcast
    # hash tables, so use sort-merge joins regardless of their estimated size.
    with with_settings(docs.sparkSession, _NO_BROADCAST_CONF):
        node_components = stored(connected_components(edges))
    components = nodes.join(node_components.hint("merge"), "node", "left")
    components = components.selectExpr(
        "fingerprint", "nvl(component, node) AS component_id"
    )
    return join_lookup(fingerprints, components.hint("merge"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the full row with the minimum `doc_id` in each near-duplicate component.

    See `find_near_duplicates` for `options`.
    """
    return select_documents(
        docs, find_near_duplicates(docs, **options).filter("doc_id = component_id")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths, words.counts - shingle_widths + 1, 0)
    shingle_starts = buffers.concat_ranges(words.firsts[:-1], shingle_counts)
    shingles = words.phrases(
        shingle_starts, shingle_starts + np.repeat(shingle_widths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )

    has_words = shingle_counts > 0
    row_offsets = buffers.lengths_to_offsets(shingle_counts)[:-1][has_words]
    majority_bits = np.zeros((len(texts), 64), bool)
    for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            votes = np.add.reduceat(values >> bit & 1, row_offsets, dtype=np.int32)
            majority_bits[has_words, 8 * byte + bit] = (
                votes > shingle_counts[has_words] // 2
            )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _grid_cell(fingerprint: Column, segment_bits: int) -> Column:
    """Compute the cell id by packing each segment's popcount into that segment's bits."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, segment_bits))
    shifted = (F.shiftrightunsigned(fingerprint, bit) for bit in range(segment_bits))
    first, *rest = (bits.bitwiseAND(low_bit_mask) for bits in shifted)
    return sum(rest, first.bitwiseXOR(_ORIGIN))


def _expand_to_neighbour_cells(
    cells: DataFrame, max_steps: int, directions: Sequence[int], segment_bits: int
) -> DataFrame:
    """Replicate each fingerprint to all cells within `max_steps`, visiting coordinates in order."""
    moves = [
        (shift, sign) for shift in range(0, 64, segment_bits) for sign in directions
    ]
    moves_sql = ", ".join(f"({shift}, {sign}L)" for shift, sign in [(-1, 0), *moves])
    popcount_sql = (
        f"(shiftrightunsigned(cell ^ {_ORIGIN}L, shift) & {(1 << segment_bits) - 1})"
    )
    expanded = cells.selectExpr("*", "-1 AS last_shift", "0L AS last_sign")
    for _ in range(max_steps):
        expanded = (
            expanded.selectExpr("*", f"inline(array({moves_sql})) AS (shift, sign)")
            .filter("shift > last_shift OR shift = last_shift AND sign = last_sign")
            .filter(f"sign = 0 OR {popcount_sql} + sign BETWEEN 0 AND {segment_bits}")
            .selectExpr("fingerprint", "cell + shiftleft(sign, shift)", "shift", "sign")
            .toDF(*expanded.columns)
        )
    return expanded.select("fingerprint", "cell")
