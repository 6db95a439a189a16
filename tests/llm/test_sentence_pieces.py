import random
import struct

import pytest
from pyspark.sql import functions as F

from loanloom.llm import jobs, sentence_pieces
from loanloom.llm.piece_model import PieceModel
from loanloom.llm.tokenization import resolve_vocabulary_path
from loanloom.session import create_local_df
from tests.helpers import collect_dict, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_vocabulary_path("piece_bpe_32k.model"))


def write_model_file(path, scores: dict[str, float], kind: int = 1) -> str:
    """Write a synthetic unigram model without byte fallback as a hand-encoded protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, kind) for entry in scores.items()),
    ]
    path.write_bytes(b"".join(pieces))
    return path


def test_job_matches_sentencepiece_ids_and_round_trips_every_text(
    spark, sample_dir, model
):
    processor = model.processor()
    actual = jobs.sentence_piece_ids(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents")
    assert {row.doc_id: row.ids for row in actual} == {
        row["doc_id"]: processor.encode(row["text"]) for row in rows
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_edge_cases_match_sentencepiece_ids_with_join_or_broadcast(
    spark, model, broadcast_bytes
):
    rng = random.Random(3)
    tie_texts = ["".join(rng.choices("ael=-.  ", k=60)) for _ in range(200)]
    repeated_char_texts = [
        f"a{char * length}the" for char in " =-a" for length in range(1, 50)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *tie_texts,
                *repeated_char_texts,
                generate_text(1, 60_000),
                " " * 999,
                "a▁b",
            ]
        )
    )
    rows += [(None, "no id"), rows[5], (5, "same id")]
    result_df = sentence_pieces.encode(
        with_conflicting_columns(documents(spark, rows)), model, broadcast_bytes
    )
    processor = model.processor()
    expected = [
        (doc_id, processor.encode(text or ""), text != "a▁b") for doc_id, text in rows
    ]
    actual = collect_tuples(result_df, "doc_id", "ids", "round_trip")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_words_of_every_length_are_segmented_without_interpreted_lambdas(spark, model):
    rng = random.Random(7)
    lengths = range(1, sentence_pieces.LATTICE_WORD_BYTES + 1)
    words = {"".join(rng.choices("aeinrst= ", k=length)) for length in lengths}
    words |= {
        "𐍈",
        "a𐍈𐍈the",
        "qz",
        " internationalization",
        " représentation",
        " " * 256,
    }
    words_df = create_local_df(
        spark, [(word, 1) for word in words], "word string, uses bigint"
    )
    lexicon_df = sentence_pieces._segment_words(words_df, model, model.piece_costs())
    processor = model.processor(normalizing=False)
    actual = {row.word.decode(): row.ids for row in lexicon_df.collect()}
    assert actual == {word: processor.encode(word) for word in words}
    assert (
        "lambdafunction"
        not in lexicon_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_substring_length_is_capped_by_longest_piece_with_same_prefix(spark):
    words_df = create_local_df(spark, [("abcdefg", 1)], "word string, uses bigint")
    substrings = sentence_pieces._generate_substrings(
        words_df, ["bcdeX", "bcde", "fg"]
    ).collect()
    assert sorted(row.piece for row in substrings) == (
        "ab abc bc bcd bcde bcdef cd cde de def ef efg fg".split()
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(5)
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "ca", "▁a", "▁bc", "cab", "dc"]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    unigram = PieceModel.load(write_model_file(tmp_path / "made.model", scores))
    texts = ["".join(rng.choices("aabbccdx ", k=25)) for _ in range(200)]
    actual = collect_dict(
        sentence_pieces.encode(documents(spark, texts), unigram), "doc_id", "ids"
    )
    assert not unigram.is_bpe and actual == dict(
        enumerate(unigram.processor().encode(texts))
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.load(write_model_file(tmp_path / "made.model", {"<tag>": 0}, kind=4))


def test_decode_matches_sentencepiece_on_control_ids_and_invalid_utf8(spark, model):
    processor = model.processor()
    invalid_utf8_ids = processor.piece_to_id(["<0xF0>", "<0x90>", "a", "<0xFF>"])
    id_lists = [
        [],
        [1, *processor.encode("  Hello 𐍈"), 2],
        invalid_utf8_ids,
        processor.encode("a") + [0],
    ]
    ids_df = create_local_df(
        spark, enumerate([*id_lists, None]), "n int, ids array<int>"
    )
    decoded_df = ids_df.withColumn("text", sentence_pieces.decode(F.col("ids"), model))
    assert collect_dict(decoded_df, "n", "text") == dict(
        enumerate([*map(processor.decode, id_lists), None])
    )
