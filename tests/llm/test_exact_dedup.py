import hashlib
import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanloom.llm import exact_dedup, jobs
from loanloom.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.helpers import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    run_reference_sql,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    with patch.object(exact_dedup, "stored", wraps=exact_dedup.stored) as stored_spy:
        result_df = jobs.exact_copies(spark, sample_dir)
    assert collect_tuples(result_df) == run_reference_sql(jobs.exact_copies, sample_dir)
    plans = "".join(
        call.args[0]._jdf.queryExecution().toString()
        for call in stored_spy.call_args_list
    )
    assert "sort_array" in plans and not re.search("Python|Arrow|Pandas", plans)


@pytest.mark.parametrize(("fan_in", "partitions"), [(2, 7), (3, 1)])
def test_keeps_smallest_id_per_text_for_any_fan_in_and_partitioning(
    spark, fan_in, partitions
):
    rng = random.Random(1)
    texts = [rng.choice(["hot", f"text {rng.randrange(90)}"]) for _ in range(400)]
    result_df = find_duplicates(
        documents(spark, texts, partitions), fan_in=fan_in, run_entries=16
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == [
        (doc_id, texts.index(text), texts.count(text), texts.index(text) == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO WORDS",
        "äöü İstanbul ΟΔΟΣ straße é ﬁn",
        "Long " * 400_000,
    ]
    result_df = find_duplicates(
        documents(spark, texts), keep="largest", ignore_case=True
    )
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for text in texts
    ]
    assert collect_tuples(result_df, "doc_id", "text_sha256") == list(
        enumerate(digests)
    )
    assert collect_tuples(result_df.where("NOT kept"), "doc_id", "keep_id") == [
        (0, 1),
        (5, len(EDGE_CASE_TEXTS)),
    ]


def test_handles_duplicate_conflicting_extreme_and_null_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (min_id, "b"),
        (max_id, "c"),
        (0, "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_tuples(
        find_duplicates(docs_df, keep="largest"), *RESULT_COLUMNS
    ) == [
        (min_id, 1, 2, False),
        (0, max_id, 2, False),
        *[(1, 1, 2, True)] * 3,
        (max_id, max_id, 2, True),
    ]
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (min_id, "b"),
        (0, "c"),
        (1, "a"),
    ]


def test_hash_collision_raises_instead_of_dropping_text(spark, monkeypatch):
    original_digests = exact_dedup._digests
    monkeypatch.setattr(
        exact_dedup,
        "_digests",
        lambda *args: original_digests(*args).withColumn("digest", F.lit(b"same")),
    )
    with pytest.raises(RuntimeError, match="document 1"):
        find_duplicates(documents(spark, ["one", "other"]))
