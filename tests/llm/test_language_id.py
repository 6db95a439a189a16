import zlib
from unittest.mock import ANY

import pytest
from pyspark.sql import functions as F

from loanloom.llm import jobs
from loanloom.llm.language_id import fit_dictionaries, identify_languages
from loanloom.session import create_local_df
from tests.helpers import collect_tuples
from tests.llm.samples import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ne su ta ri vo", "bb": "zch urg ebb yff och dwi pff gh"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    rows += [(None, "cc"), ("123", "dd"), ("no label", None), *[rows[0]] * 50]
    return create_local_df(spark, rows, "text string, lang string")


def test_job_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    correct = [
        row for row in held_out if row.accepted and row.lang_pred == labels[row.doc_id]
    ]
    assert len(correct) >= 0.98 * len(held_out)


def test_accepts_known_languages_and_rejects_unknown_or_non_alphabetic_text(
    spark, labelled
):
    mixed_language_text = (
        generate_text(90, 300, SYLLABLES["aa"])
        + " "
        + generate_text(91, 100_000, SYLLABLES["bb"])
    )
    texts = [
        generate_text(92, 40).upper(),
        mixed_language_text,
        "これは別の言葉です。" * 20,
        None,
        "",
        "12 + 3 ?",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (None, texts[0]), (0, texts[0])])
    )
    result_df = identify_languages(
        docs_df, fit_dictionaries(with_conflicting_columns(labelled))
    )
    assert collect_tuples(result_df, "doc_id", "lang_pred", "accepted") == [
        (None, "aa", True),
        (0, "aa", True),
        (0, "aa", True),
        (1, "bb", True),
        (2, ANY, False),
        (3, "und", False),
        (4, "und", False),
        (5, "und", False),
    ]


def test_rejects_ties_and_handles_one_or_zero_languages(spark):
    sample = generate_text(1, 3000).encode()
    docs_df = documents(spark, [generate_text(2, 80)])
    tied_df = identify_languages(docs_df, {"bb": sample, "aa": sample})
    assert collect_tuples(tied_df, "lang_pred", "score", "accepted") == [
        ("bb", 0, False)
    ]
    assert identify_languages(docs_df, {"aa": sample}).first().accepted
    assert identify_languages(docs_df, {}).first().lang_pred == "und"


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(labelled):
    limits = {"sample_documents": 5, "excerpt_characters": 100}
    dictionaries = fit_dictionaries(labelled, **limits)
    assert dictionaries == fit_dictionaries(
        labelled.distinct().repartition(5), **limits
    )
    assert {lang: len(sample) <= 505 for lang, sample in dictionaries.items()} == {
        "aa": True,
        "bb": True,
    }
    with pytest.raises(ValueError, match="more than 3"):
        fit_dictionaries(labelled.withColumn("lang", F.col("text")), max_languages=3)
