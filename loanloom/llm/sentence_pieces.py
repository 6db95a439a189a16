"""SentencePiece encoding and decoding, with segmentation lattices built in Spark SQL.

Normalized texts are split into words at boundaries that no piece can span. Each distinct word is
then segmented once: its substrings are exploded and joined to the piece table, and the resulting
edges are grouped by word. Viterbi decoding then runs over batches of words.

The most frequent words are broadcast, up to a fixed byte limit. The rest are joined to the
documents that contain them, which avoids shuffling a row for every word occurrence in the corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.piece_model import PieceModel
from loanloom.llm.piece_paths import END_BIT, START_BIT, PathFinder
from loanloom.llm.scratch import stored, stored_briefly
from loanloom.operators.joins import join_lookup
from loanloom.session import create_local_df

BROADCAST_BYTES = 16 << 20
# The Viterbi pass is quadratic in word length. The few longer words, such as runs of a single
# character, fall back to the sentencepiece library, which produces the same ids.
LATTICE_WORD_BYTES = 256

_BATCH_BYTES = 4 << 20
# Keep tasks small enough to group edges in memory instead of using sort-based aggregation.
_LATTICE_BYTES_PER_TASK = 400_000
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "200000"
}
# A prefix of this length prunes most substrings that are not in the vocabulary.
_PREFIX_LENGTH = 4
# Sentinel that terminates each word in a document's flattened list of rare-word ids.
_WORD_END = -1
_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode(
    docs: DataFrame, model: PieceModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Tokenize every row, including those with a null or duplicate `doc_id`.

    Returns `doc_id`, `ids`, `n_tokens` and `round_trip`, which is true if decoding the ids
    reproduces the text exactly. Normalization, unknown characters or a literal word-start marker
    can make it false. Null text is treated as empty and produces no ids.
    """
    costs = model.piece_costs()
    splitter = _Splitter(model, [piece for piece, _, _ in costs])
    decoder = _Decoder(model)
    row_key = "array(nvl(doc_id, 0), xxhash64(text)) AS row_key"
    texts = docs.selectExpr("bigint(doc_id)", row_key, "text")
    counts = texts.select("text").mapInArrow(
        splitter.count_words, "word string, uses bigint"
    )
    with (
        stored_briefly(
            counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        ) as words,
        stored_briefly(
            _segment_words(words, model, costs), _HASH_AGGREGATE_CONF
        ) as lexicon,
    ):
        is_common = F.col("uses") >= _find_common_word_threshold(
            lexicon, broadcast_bytes
        )
        common_words = (
            lexicon.filter(is_common).select("word", "ids").toArrow().combine_chunks()
        )
        common_words = docs.sparkSession.sparkContext.broadcast(common_words)
        rare_df = stored(
            _lookup_rare_word_ids(
                texts, splitter, common_words, lexicon.filter(~is_common)
            )
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_ids = (
            column.combine_chunks() for column in common_words.value.columns
        )
        sp = model.processor(normalizing=False)
        for batch, words, indices, doc_offsets in splitter.split(batches):
            is_long = ~_fits_lattice(words)
            long_ids = [sp.encode(word) for word in words.filter(is_long).to_pylist()]
            rare_ids = _split_at_word_ends(batch["rare"].flatten().to_numpy())
            id_arrays = (
                known_ids,
                pa.array(long_ids, known_ids.type),
                rare_ids.cast(known_ids.type),
            )

            positions = buffers.lookup_indices(known_words, words)
            positions[is_long] = len(known_ids) + np.arange(len(long_ids))
            positions = positions[indices]
            positions[positions < 0] = (
                len(known_ids) + len(long_ids) + np.arange(len(rare_ids))
            )
            ids = _concat_word_ids(
                pa.concat_arrays(id_arrays).take(positions), doc_offsets, sp.unk_id()
            )
            round_trip = pc.equal(decoder.decode(ids), batch["text"].fill_null(""))
            columns = [
                batch["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
            ]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "round_trip"])

    return texts.join(rare_df, "row_key", "left").mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean",
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode arrays of ids to text, preserving nulls. Invalid UTF-8 bytes become U+FFFD."""
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), decoder.decode(id_lists), None)

    return decode_pieces(ids)


def _segment_words(
    words: DataFrame, model: PieceModel, costs: list[tuple]
) -> DataFrame:
    """Add the `ids` on the lowest-cost path through each word's lattice."""
    num_tasks = (
        words.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    ) // _LATTICE_BYTES_PER_TASK
    num_tasks = max(num_tasks, words.sparkSession.sparkContext.defaultParallelism)
    finder = PathFinder(model, costs)

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = finder.ids(batch["word"], batch["edges"])
            yield batch.drop_columns("edges").append_column("ids", ids)

    lattices = _build_lattices(words.repartition(num_tasks, "word"), costs)
    return lattices.withColumn("word", F.col("word").cast("binary")).mapInArrow(
        find_paths, "word binary, uses bigint, ids array<int>"
    )


def _build_lattices(words: DataFrame, costs: list[tuple]) -> DataFrame:
    """Collect each word's `edges`: the labels of substrings that match multi-character pieces."""
    piece_to_id = {piece: piece_id for piece, piece_id, _ in costs if len(piece) > 1}
    pieces = create_local_df(
        words.sparkSession, piece_to_id.items(), "piece string, id int"
    )
    label = f"shiftleft(bigint(end), {END_BIT}) + shiftleft(bigint(start), {START_BIT}) + id"
    return (
        _generate_substrings(words, list(piece_to_id))
        .join(F.broadcast(pieces), "piece", "left")
        # Always keep the first substring so words with no matching pieces are not dropped.
        .filter("id IS NOT NULL OR end = 2")
        .select("word", "uses", F.expr(label).alias("label"))
        .groupBy("word", "uses")
        .agg(F.collect_list("label").alias("edges"))
    )


def _generate_substrings(words: DataFrame, pieces: list[str]) -> DataFrame:
    """Explode words into substrings, from two characters up to the longest piece with that prefix."""
    long_pieces = sorted(
        (piece for piece in pieces if len(piece) >= _PREFIX_LENGTH), key=len
    )
    max_lengths = {piece[:_PREFIX_LENGTH]: len(piece) for piece in long_pieces}
    prefixes = create_local_df(
        words.sparkSession, max_lengths.items(), "head string, reach int"
    )
    max_end = f"greatest(least(start + nvl(reach, {_PREFIX_LENGTH - 1}), size), 2)"
    return (
        words.selectExpr("*", "length(word) AS size")
        .selectExpr("*", "explode(sequence(0, greatest(size - 2, 0))) AS start")
        .selectExpr("*", f"substring(word, start + 1, {_PREFIX_LENGTH}) AS head")
        .join(F.broadcast(prefixes), "head", "left")
        .selectExpr(
            "word", "uses", "start", f"explode(sequence(start + 2, {max_end})) AS end"
        )
        .selectExpr("*", "substring(word, start + 1, end - start) AS piece")
    )


def _lookup_rare_word_ids(
    texts: DataFrame, splitter: "_Splitter", common_words: Broadcast, lexicon: DataFrame
) -> DataFrame:
    """For each row with words not in `common_words`, return their ids in order of occurrence."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_words = common_words.value["word"].combine_chunks()
        for batch, words, indices, doc_offsets in splitter.split(batches):
            is_rare = (buffers.lookup_indices(known_words, words) < 0) & _fits_lattice(
                words
            )
            pos = np.flatnonzero(is_rare[indices])
            rows = np.searchsorted(doc_offsets, pos, side="right") - 1
            columns = (
                batch["row_key"].take(rows),
                pos - doc_offsets[rows],
                words.take(indices[pos]),
            )
            yield pa.record_batch(list(columns), ["row_key", "place", "word"])

    rare_words = texts.mapInArrow(
        extract_rare_words, "row_key array<bigint>, place bigint, word binary"
    )
    occurrence = F.struct("place", F.array_append("ids", _WORD_END).alias("ids"))
    ordered_ids = F.flatten(F.sort_array(F.collect_set(occurrence))["ids"])
    return (
        join_lookup(rare_words, lexicon, "word")
        .groupBy("row_key")
        .agg(ordered_ids.alias("rare"))
    )


def _split_at_word_ends(ids: np.ndarray) -> pa.Array:
    ends = np.flatnonzero(ids == _WORD_END)
    return buffers.to_list_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _find_common_word_threshold(lexicon: DataFrame, broadcast_bytes: int) -> float:
    """Return the lowest power-of-two frequency threshold whose words fit in `broadcast_bytes`."""
    size_bytes = F.sum(F.octet_length("word") + 4 * F.size("ids") + 8)
    buckets = lexicon.groupBy(F.length(F.bin("uses")) - 1).agg(size_bytes).collect()
    threshold = float("inf")
    for exponent, bucket_bytes in sorted(buckets, reverse=True):
        if (broadcast_bytes := broadcast_bytes - bucket_bytes) >= 0:
            threshold = 2**exponent
    return threshold


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= LATTICE_WORD_BYTES


def _concat_word_ids(
    id_lists: pa.Array, doc_offsets: np.ndarray, unknown_id: int
) -> pa.Array:
    """Concatenate per-word ids for each document, collapsing consecutive unknown ids into one."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()[doc_offsets]
    unknown_positions = np.flatnonzero(ids == unknown_id)
    repeats = np.setdiff1d(
        unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
    )
    return buffers.to_list_array(
        np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
    )


class _Splitter:
    """Splits normalized text at character boundaries whose adjacent byte pair is in no piece."""

    def __init__(self, model: PieceModel, pieces: list[str]):
        self._model = model
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._is_cut[left.encode()[-1], right.encode()[0]] = False

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each sub-batch with its words, encoded by `buffers.split_and_dictionary_encode`."""
        for batch in buffers.split_batches(batches, _BATCH_BYTES):
            data, offsets = buffers.flatten_bytes(self._model.normalize(batch["text"]))
            is_boundary = self._is_cut.ravel().take(
                np.roll(data, 1).astype(np.uint16) << 8 | data
            )
            yield batch, *buffers.split_and_dictionary_encode(
                data, offsets, is_boundary
            )

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-batch counts of the words that are short enough for a lattice."""
        for _, words, indices, _ in self.split(batches):
            counts = {"word": words.cast(pa.string()), "uses": np.bincount(indices)}
            yield pa.record_batch(counts).filter(_fits_lattice(words))


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._prefix = model.prefix.encode()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = buffers.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = buffers.join_parts(self._surfaces, id_lists.flatten(), offsets)
        texts = [
            _decode_utf8(raw.as_py().removeprefix(self._prefix)) for raw in raw_texts
        ]
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_REPLACEMENTS)
