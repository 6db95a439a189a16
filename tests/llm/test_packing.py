import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import jobs
from loanloom.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    plan_slots,
)
from loanloom.llm.tokenization import Vocabulary, resolve_vocabulary_path
from loanloom.session import create_local_df
from tests.helpers import collect_dict, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length); fail on gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*chunks) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    assert list(sequences) == list(range(len(sequences)))
    return sorted(sum(chunks[-1]) for chunks in sequences.values())


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 20)
        for rank in range(slots.end_rank - slots.first_rank)
        for sequence_index, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    histogram = {length: 10**9 + length**2 for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 20_000


def test_job_splits_only_long_documents_and_packs_by_best_fit(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    result_df = jobs.packed_sequences(spark, sample_dir)
    expected = [
        (row["doc_id"], start // 2048, start, len(chunk), zlib.crc32(chunk.tobytes()))
        for row, ids in zip(
            rows,
            get_reference_token_ids(WORD_BPE, [row["text"] for row in rows], end_id=0),
        )
        for start in range(0, len(ids), 2048)
        for chunk in [np.array(ids[start : start + 2048], "<u4")]
    ]
    assert collect_tuples(
        result_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = get_sequence_lengths(
        collect_tuples(result_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_best_fit([row[3] for row in expected], 2048)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_text(1, 5000)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    vocabulary = Vocabulary.load(resolve_vocabulary_path(WORD_BPE), end_id=0)
    packed_df = pack(
        tokenize_and_chunk(
            with_conflicting_columns(documents(spark, rows)), vocabulary, 16
        ),
        16,
    )
    sequences = collect_dict(assemble_sequences(packed_df), "sequence_id", "ids")
    restored = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(WORD_BPE, [text for _, text in rows], end_id=0)
    ):
        expected[doc_id] += ids
    assert restored == expected


def test_handles_skewed_lengths_and_conflicting_columns(spark):
    lengths = [3 if n % 3 else n % 10 + 1 for n in range(900)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, piece int, length int")
    )
    packed_df = pack(chunks_df, 10)
    assert packed_df.columns == [
        *chunks_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    sequence_lengths = get_sequence_lengths(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_best_fit(lengths, 10)
    with pytest.raises(ValueError, match="30 pieces"):
        pack(chunks_df, 9)


def test_arrow_batch_size_is_bounded_for_large_partitions(spark):
    def record_batch_size(batches):
        for batch in batches:
            sizes = pa.repeat(batch.nbytes, len(batch))
            yield batch.drop_columns("text").append_column("batch_bytes", sizes)

    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "id AS doc_id", "0 AS piece", "5 AS length", "repeat('x', 10000) AS text"
    )
    chunks_df = texts_df.mapInArrow(
        record_batch_size, "doc_id bigint, piece int, length int, batch_bytes bigint"
    )
    sizes = collect_dict(pack(chunks_df, 10), "doc_id", "batch_bytes")
    assert len(sizes) == 2000 and max(sizes.values()) < 3 << 20
