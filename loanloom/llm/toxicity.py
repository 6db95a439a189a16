"""Toxicity scoring with a factorization machine over hashed terms.

A linear model weights each word independently. A factorization machine also models pairwise
interactions, so it can learn that a group name and an insult are harmless apart but toxic together.

A term is a word or a word stem, so inflected forms share statistics. Spark computes each term's
document frequency by label over all labelled documents. Feature selection keeps the terms most
strongly associated with a label, plus the most frequent ones, which may matter only in
interactions. The model is fitted on a bounded sample, and scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.corpus import bounded_sample
from loanloom.llm.factorization import Machine, fit_factorization_machine
from loanloom.llm.scratch import broadcast_if_small, stored
from loanloom.llm.words import Words, split_terms
from loanloom.operators.joins import join_lookup

SAMPLE_DOCUMENTS = 30_000
MAX_TERMS = 1024
RANK = 8
THRESHOLD = 0.5
# Cost of missing a toxic document, relative to the cost of dropping a clean one.
FALSE_NEGATIVE_COST = 3.0

_HASH_BITS = 26
_STEM_BYTES = (4, 6)
_SKETCH_WORDS, _SKETCH_SIZE = 5, 4
_STEPS, _BATCH_ROWS = 1500, 256
# Precisions of the Gaussian priors. A weight's precision decays from the first value towards the
# second as its term's likelihood-ratio statistic grows; the statistic is about 1 by chance alone.
_BIAS_PRECISION, _FACTOR_PRECISION = 0.1, 10.0
_WEIGHT_PRECISIONS = (100.0, 0.02)
_SCORING_BATCH_ROWS = 1024
_PASSAGE_WORDS = 600
# Length normalization: one occurrence has value 1 in a text of this length, less in a longer one.
_TYPICAL_WORD_COUNT = 400


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes in ascending order, and the factorization machine fitted on them."""

    terms: np.ndarray
    machine: Machine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_terms: int = MAX_TERMS,
    rank: int = RANK,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `toxic` value in `labels` is 0 or 1.

    Other labels and null ids are ignored; conflicting labels for an id resolve to 1. Documents are
    deduplicated. Training uses at most `sample_documents` documents and `max_terms` features. With
    no labelled documents, the model scores every text below the threshold. The fitted odds are
    multiplied by `false_negative_cost`.
    """
    doc_labels = (
        labels.selectExpr("doc_id", "int(toxic)")
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
    )
    doc_labels = broadcast_if_small(
        stored(doc_labels.agg(F.max("toxic").alias("toxic")))
    )
    texts = docs.selectExpr("bigint(doc_id)", "text")
    doc_labels = broadcast_if_small(
        stored(_drop_near_duplicates(texts.join(doc_labels, "doc_id")))
    )
    terms, llr_scores = _select_terms(texts.join(doc_labels, "doc_id"), max_terms)
    sampled_labels = F.broadcast(bounded_sample(doc_labels, "doc_id", sample_documents))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            features = _extract_features(split_terms(batch["text"]), terms)
            yield batch.drop_columns("text").append_column("features", features)

    schema = "draw bigint, toxic int, features array<struct<column: int, value: float>>"
    training_data = (
        texts.join(sampled_labels, "doc_id")
        .selectExpr("xxhash64(doc_id, text) AS draw", "toxic", "text")
        .mapInArrow(featurize, schema)
        .distinct()
        .orderBy("draw")
        .limit(sample_documents)
    )
    machine = _fit(training_data.toArrow(), llr_scores, rank)
    return ToxicityModel(
        terms, machine._replace(bias=machine.bias + np.log(false_negative_cost))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` for every row, regardless of its `doc_id`.

    A text's score is the maximum over its passages of a few hundred words, so toxic content is not
    diluted in long texts. A null or empty text scores the same as any text with no known terms.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            scores = _max_passage_scores(split_terms(batch["text"]), model)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.selectExpr("bigint(doc_id)", "text")
    scores = texts.mapInArrow(score_batches, "doc_id bigint, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _max_passage_scores(words: Words, model: ToxicityModel) -> np.ndarray:
    """Split each text into passages of roughly equal length and return its maximum score."""
    n_passages = words.counts // _PASSAGE_WORDS + 1
    rows = np.repeat(np.arange(len(n_passages)), n_passages)
    passage_offsets = (
        buffers.concat_ranges(np.zeros_like(n_passages), n_passages)
        * words.counts[rows]
        // n_passages[rows]
    )
    passages = words._replace(
        firsts=np.append(words.firsts[rows] + passage_offsets, words.firsts[-1])
    )
    features = _extract_features(passages, model.terms)
    batches = (
        features[start : start + _SCORING_BATCH_ROWS]
        for start in range(0, len(rows), _SCORING_BATCH_ROWS)
    )
    matrices = (
        np.float64(_to_dense_matrix(batch, len(model.terms))) for batch in batches
    )
    scores = np.concatenate(
        [model.machine.probabilities(matrix) for matrix in matrices]
    )
    return np.maximum.reduceat(scores, buffers.lengths_to_offsets(n_passages)[:-1])


def _drop_near_duplicates(labelled_docs: DataFrame) -> DataFrame:
    """Deduplicate documents with MinHash, returning `doc_id` and `toxic` for those that remain.

    A document is dropped if it shares a MinHash value with an earlier one that has the same label.
    Otherwise every word of a heavily duplicated toxic text would appear toxic.
    """
    salts = np.random.default_rng(0).integers(
        2**64, size=(_SKETCH_SIZE, 1), dtype=np.uint64
    )

    @F.arrow_udf("array<bigint>")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        signatures = []
        for rows in buffers.iter_row_slices(texts):
            words = split_terms(texts[rows])
            ngram_hashes = (words.gram_hashes(_SKETCH_WORDS) ^ salts).view(np.int64)
            for start, count in zip(words.firsts, words.counts - _SKETCH_WORDS + 1):
                signatures.append(
                    ngram_hashes[:, start : start + count].min(axis=1)
                    if count > 0
                    else None
                )
        return pa.array(signatures, pa.list_(pa.int64()))

    minhashes = F.explode(
        F.coalesce(compute_minhash("text"), F.array(F.xxhash64("text")))
    )
    minhashes = stored(labelled_docs.select("doc_id", "toxic", minhashes.alias("mark")))
    min_doc_ids = minhashes.groupBy("toxic", "mark").agg(F.min("doc_id").alias("first"))
    return (
        join_lookup(minhashes, min_doc_ids, "toxic", "mark")
        .groupBy("doc_id", "toxic")
        .agg(F.min("first").alias("first"))
        .filter("first = doc_id")
        .drop("first")
    )


def _count_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term hash and frequency of each distinct term in each text."""
    word_indices, stem_hashes = zip(*map(words.stem_hashes, _STEM_BYTES))
    rows = words.rows
    rows = np.concatenate([rows, *(rows[indices] for indices in word_indices)])
    terms = (np.concatenate([words.hashes(), *stem_hashes]) >> 64 - _HASH_BITS).view(
        np.int64
    )
    packed_keys, counts = np.unique(rows << _HASH_BITS | terms, return_counts=True)
    return packed_keys >> _HASH_BITS, packed_keys & (1 << _HASH_BITS) - 1, counts


def _select_terms(
    labelled_docs: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their log-likelihood ratio (LLR) scores against the label."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches(batches):
            rows, terms, _ = _count_terms(split_terms(batch["text"]))
            terms, term_indices = np.unique(terms, return_inverse=True)
            toxic_counts = np.bincount(
                term_indices, batch["toxic"].to_numpy()[rows]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": terms,
                    "holders": np.bincount(term_indices),
                    "toxic": toxic_counts,
                }
            )

    term_stats = labelled_docs.mapInArrow(
        count_doc_frequencies, "term bigint, holders bigint, toxic bigint"
    )
    term_stats = stored(
        term_stats.groupBy("term").sum("holders", "toxic").toDF(*term_stats.columns)
    )
    toxic_rate = (
        term_stats.selectExpr("try_divide(sum(toxic), sum(holders))").first()[0] or 0.0
    )

    def build_llr_summand(observed: str, expected_rate: float) -> str:
        return f"if({observed} = 0, 0, {observed} * ln({observed} / holders / {expected_rate}D))"

    llr_sql = f"2 * ({build_llr_summand('toxic', toxic_rate)} + {build_llr_summand('(holders - toxic)', 1 - toxic_rate)})"
    term_stats = term_stats.selectExpr("term", "holders", f"{llr_sql} AS evidence")
    most_predictive = term_stats.orderBy(F.desc("evidence"), "term").take(
        max_terms // 2
    )
    most_frequent = term_stats.orderBy(F.desc("holders"), "term").take(
        max_terms - max_terms // 2
    )
    selected = sorted({*most_predictive, *most_frequent})
    return np.int64([row.term for row in selected]), np.array(
        [row.evidence for row in selected]
    )


def _extract_features(words: Words, terms: np.ndarray) -> pa.Array:
    """Return a sparse vector per text, with a `column` and `value` for each of `terms` present.

    The value saturates from 0 towards 2 as term frequency grows, more slowly for longer texts.
    """
    rows, doc_terms, counts = _count_terms(words)
    columns = pc.index_in(doc_terms, pa.array(terms))
    in_vocabulary = columns.is_valid().to_numpy(zero_copy_only=False)
    rows = rows[in_vocabulary]
    counts = counts[in_vocabulary]
    values = 2 * counts / (counts + (1 + words.counts[rows] / _TYPICAL_WORD_COUNT) / 2)
    entries = {"column": columns.drop_null(), "value": np.float32(values)}
    row_offsets = np.searchsorted(rows, np.arange(len(words.firsts)))
    return buffers.to_list_array(
        pa.record_batch(entries).to_struct_array(), row_offsets
    )


def _to_dense_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    matrix = np.zeros((len(features), n_features), np.float32)
    columns, values = features.flatten().flatten()
    matrix[features.value_parent_indices(), columns] = values
    return matrix


def _fit(training_data: pa.Table, llr_scores: np.ndarray, rank: int) -> Machine:
    features = training_data["features"].combine_chunks()
    labels = np.float32(training_data["toxic"])
    rng = np.random.default_rng(0)

    def sample_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(labels):
            rows = rng.integers(len(labels), size=_BATCH_ROWS)
            yield _to_dense_matrix(features.take(rows), len(llr_scores)), labels[rows]

    high_precision, low_precision = _WEIGHT_PRECISIONS
    precisions = (
        _BIAS_PRECISION,
        low_precision + high_precision / (1 + (llr_scores / 2) ** 4),
        _FACTOR_PRECISION,
    )
    penalties = Machine(
        *[np.float32(precision / max(len(labels), 1)) for precision in precisions]
    )
    return fit_factorization_machine(sample_minibatches(), _STEPS, rank, penalties)
