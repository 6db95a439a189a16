import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from loanloom.llm import jobs, token_records, tokenization
from loanloom.llm.tokenization import Vocabulary, tokenize, resolve_vocabulary_path
from tests.helpers import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\n  \t\r.,!'aZé́  \x1c\x859中😀", "'s", "the", "<|endoftext|>"]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_vocabulary_path(BYTE_BPE), end_id=2)


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 2000)
    encoder = tokenization._CachingEncoder(resolve_vocabulary_path(name).read_text())
    assert encoder.is_wordwise

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        assert encoder.encode(pa.array(texts)) == encoder._whole(pa.array(texts))

    assert_encodings_match()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "First line, then.\nAnother"
    tokenized_df = tokenize(
        documents(spark, [text]), Vocabulary(tokenizer.to_str(), end_id=7)
    )
    assert tokenized_df.first().ids == packed([*tokenizer.encode(text).ids, 7])


def test_job_round_trips_reference_token_ids_in_order(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    ids_per_doc = get_reference_token_ids(
        BYTE_BPE, [row["text"] for row in rows], end_id=2
    )
    assert collect_tuples(jobs.token_record_round_trip(spark, sample_dir)) == [
        (row["doc_id"], offset, len(ids), zlib.crc32(packed(ids)))
        for row, ids, offset in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]


def test_edge_case_rows_round_trip_with_multiple_files_and_shuffled_reads(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [*enumerate(texts), (None, "left out"), (4, texts[4])]
    output_dir = str(tmp_path / "with space%20")
    large_end_id = 70_000
    uint32_vocab = Vocabulary.load(resolve_vocabulary_path(BYTE_BPE), large_end_id)
    token_records.write_records(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        uint32_vocab,
        file_bytes=200,
    )
    expected = list(
        enumerate(map(packed, get_reference_token_ids(BYTE_BPE, texts, large_end_id)))
    )
    expected = sorted([*expected, expected[4]])

    records_df = token_records.read_records(spark, output_dir)
    offsets = accumulate((len(ids) // 4 for _, ids in expected), initial=0)
    assert collect_tuples(records_df) == [
        (n, offset, ids) for (n, ids), offset in zip(expected, offsets)
    ]
    assert (
        token_records.read_index(spark, output_dir).select("file").distinct().count()
        > 3
    )
    shuffled, same_seed, other_seed = (
        token_records.read_shuffled(spark, output_dir, seed).collect()
        for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed and sorted(map(tuple, shuffled)) == expected
    )


def test_record_is_framed_with_length_and_masked_checksums(spark, tmp_path, vocabulary):
    def masked_crc32(data: bytes) -> bytes:
        checksum = zlib.crc32(data)
        return struct.pack(
            "<I", (checksum // 2**15 + checksum * 2**17 + 0xA282EAD8) % 2**32
        )

    token_records.write_records(documents(spark, [(5, "!")]), str(tmp_path), vocabulary)
    (file,) = (tmp_path / "records").iterdir()
    payload = struct.pack("<qBHH", 5, 2, 0, 2)
    length = struct.pack("<Q", len(payload))
    assert file.read_bytes() == length + masked_crc32(length) + payload + masked_crc32(
        payload
    )

    # Simulate a failed task attempt by leaving an orphan file that is not in the index.
    file.with_name("shard-0-stray.records").write_bytes(file.read_bytes())
    assert token_records.read_records(spark, str(tmp_path)).count() == 1
    # Corrupt the file by truncating it.
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="payload of a record"):
        token_records.read_records(spark, str(tmp_path)).collect()


def test_detects_bit_flip_at_every_byte_offset():
    frame = token_records._encode_frame(b"some payload")
    for offset in range(len(frame)):
        corrupted = frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        with pytest.raises(token_records.CorruptRecordError):
            token_records._read_frame(pa.BufferReader(corrupted))
