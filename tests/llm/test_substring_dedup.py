import random
import re

import pytest

from loanloom.llm import jobs
from loanloom.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.helpers import get_executed_plan, collect_dict, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Compute (doc ID, word count, removed count, remaining words) per row by brute force."""
    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        result.append((doc_id, len(words), len(removed), remaining_words))
    return sorted(result)


def run_substring_dedup(docs_df, window_size: int) -> list[tuple]:
    rows = (
        remove_duplicate_spans(docs_df, window_size)
        .select("doc_id", "cleaned.*")
        .collect()
    )
    return sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(jobs.repeated_passages, sample_dir)
    assert collect_tuples(jobs.repeated_passages(spark, sample_dir)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


@pytest.mark.parametrize(("size", "vocabulary"), [(1, 900), (4, 7), (13, 2)])
def test_handles_small_vocabularies_with_many_partial_matches(spark, size, vocabulary):
    rng = random.Random(size)
    texts = [
        " ".join(map(str, rng.choices(range(vocabulary), k=n % 70))) for n in range(150)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (60, texts[60]),
        (61, texts[62]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert run_substring_dedup(docs_df, size) == reference_substring_dedup(rows, size)


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.words._MIXER", 1 << 63)
    rows = [
        (n, generate_text(n % 20, 30, "a b") + " " + generate_text(n, 30, "a b"))
        for n in range(60)
    ]
    assert run_substring_dedup(documents(spark, rows), 6) == reference_substring_dedup(
        rows, 6
    )


def test_handles_frequent_passage_and_long_documents(spark):
    passage = generate_text(0, 60)
    rows = [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(n % 7, 9)}")
        for n in range(1, 300)
    ]
    rows += [
        (400, "same " * 30_000),
        (401, f"{generate_text(400, 90_000)} {passage} {'same ' * 13}"),
    ]
    assert run_substring_dedup(documents(spark, rows), 13) == reference_substring_dedup(
        rows, 13
    )


def test_duplicate_spans_are_maximal_and_remaining_text_is_preserved(spark):
    texts = [
        "a b c d e",
        " x\n\na  b\tc d\ny\tc d e ",
        "a b",
        "q r s q r s\n",
        None,
        "b c d",
    ]
    docs_df = documents(spark, [*texts, (None, "a b c")])
    assert collect_tuples(
        find_duplicate_spans(docs_df, 3), "doc_id", "start", "end", "source_id"
    ) == [
        (1, 1, 5, 0),
        (1, 6, 9, 0),
        (5, 0, 3, 0),
    ]
    cleaned = collect_dict(remove_duplicate_spans(docs_df, 3), "doc_id", "cleaned.text")
    assert cleaned == dict(enumerate(texts)) | {1: " x\n\ny\t", 5: "", None: "a b c"}


def test_partial_match_windows_are_not_broadcast(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 20)} {generate_text(99, 15)} {generate_text(-n, 20)}"
            for n in range(30)
        ],
    )
    assert "Broadcast" not in get_executed_plan(find_duplicate_spans(docs_df))
