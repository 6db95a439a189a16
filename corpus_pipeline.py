"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. See each stage's operator for how it handles null texts, null
or duplicate ids, and ties.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import (
    exact_dedup,
    jobs,
    language_id,
    packing,
    simhash,
    substring_dedup,
)
from loanloom.llm.corpus import unique_column_name
from loanloom.llm.scratch import stored, stored_briefly


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no clear best match among labelled languages."""
    dictionaries = language_id.fit_dictionaries(docs)
    return docs.filter(
        language_id.predict_language(F.col("text"), dictionaries)["accepted"]
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest", ignore_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that lose all their words.

    If an `n_chars` column exists, it is recomputed for the modified texts.
    """
    temp_column = unique_column_name(docs, "cleaned")
    cleaned = F.col(temp_column)
    is_unchanged = cleaned["n_removed"] == 0
    updated_columns = {"text": cleaned["text"]}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length = F.length(cleaned["text"]).cast(n_chars_type)
        updated_columns["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            length
        )
    return (
        substring_dedup.remove_duplicate_spans(docs, into=temp_column)
        .filter(is_unchanged | (cleaned["n_removed"] < cleaned["n_words"]))
        .withColumns(updated_columns)
        .drop(temp_column)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, sequence and offset in that sequence."""
    return packing.pack(jobs.build_training_chunks(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    stored_briefly(stage(spark, docs, sf_dir))
                )
        return stored(final_stage(spark, docs, sf_dir))
