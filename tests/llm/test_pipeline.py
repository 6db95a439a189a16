import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanloom.llm import jobs
from loanloom.llm.__main__ import main
from loanloom.llm.scratch import stored
from loanloom.session import create_local_df, with_settings
from tests.helpers import collect_dict, collect_tuples
from tests.llm.samples import (
    get_reference_token_ids,
    generate_text,
    make_distinct_documents,
    with_conflicting_columns,
)

OTHER_SYLLABLES = "zch urg ebb yff och dwi pff gh"


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark):
    passage = generate_text(100, 60)
    long_text = generate_text(101, 6000)
    clean_texts = {
        doc_id: generate_text(doc_id, 200) + ".\n\n End" for doc_id in range(20)
    }
    other_language_texts = {
        doc_id: generate_text(doc_id, 200, OTHER_SYLLABLES) for doc_id in range(20, 30)
    }
    target_texts = {
        30: None,
        31: "1234 5678",
        32: clean_texts[0].upper(),
        33: long_text,
        34: long_text + " more",
        35: f"{generate_text(102, 50)} {passage}",
        36: f"{passage}\nkalo mine",
        37: passage,
    }
    texts = clean_texts | other_language_texts | target_texts
    rows = [
        (doc_id, text, "bb" if doc_id in other_language_texts else "aa", None, 0)
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[1],
        (38, "これは別の言葉です。" * 20, None, None, None),
        (None, long_text, "aa", "s", 1),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = with_conflicting_columns(create_local_df(spark, rows, schema)).withColumn(
        "odd.name`", F.lit(1)
    )

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids, dropped_ids = {row[0] for row in rows}, []
    for _, stage in filter_stages:
        input_dtypes, docs_df = docs_df.dtypes, stored(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        dropped_ids.append(
            ids - (ids := {doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")})
        )
    assert dropped_ids == [{30, 31, 38}, {0, None}, {34}, {37}]
    expected_texts = {doc_id: texts[doc_id] for doc_id in ids} | {36: "kalo mine"}
    assert collect_dict(docs_df, "doc_id", "text") == expected_texts
    assert collect_dict(docs_df.filter("n_chars > 0"), "doc_id", "n_chars") == {36: 9}

    token_counts = map(
        len,
        get_reference_token_ids(
            "word_bpe_49k.json", list(expected_texts.values()), end_id=0
        ),
    )
    packed_counts_df = (
        pack_stage(spark, docs_df, "unused")
        .groupBy("doc_id")
        .agg(F.sum("length").alias("tokens"))
    )
    assert collect_dict(packed_counts_df, "doc_id", "tokens") == dict(
        zip(expected_texts, token_counts)
    )


def test_near_duplicate_search_avoids_large_broadcasts(spark):
    docs_df = make_distinct_documents(spark, 40_000)
    duplicates_df = docs_df.filter("doc_id < 100").withColumn(
        "doc_id", F.col("doc_id") + 40_000
    )
    with with_settings(spark, {"spark.sql.maxBroadcastTableSize": "16m"}):
        deduplicated_df = corpus_pipeline.drop_near_copies(
            spark, docs_df.union(duplicates_df), "unused"
        )
    assert tuple(deduplicated_df.agg(F.count("*"), F.max("doc_id")).first()) == (
        40_000,
        39_999,
    )


def test_full_pipeline_achieves_high_packing_efficiency(spark, data_root):
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    num_documents, num_sequences, num_tokens = packed_df.agg(
        F.count_distinct("doc_id"), F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert (
        170 < num_documents < 200
        and num_tokens / (num_sequences * jobs.SEQUENCE_TOKENS) > 0.97
    )


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "found")
    main(
        [
            "similar_embeddings",
            sample_dir,
            "--every",
            "400",
            "--count",
            "1",
            "--output",
            output_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path), "query_id", "rank") == [
        (0, 1),
        (400, 1),
    ]
