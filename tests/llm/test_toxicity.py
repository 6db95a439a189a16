import random
import zlib

import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.factorization import Machine
from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.session import create_local_df
from tests.helpers import collect_dict, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id bigint, toxic int")


def test_holdout_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    holdout_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in holdout_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in holdout_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in holdout_rows)


def test_learns_term_interactions_where_linear_model_fails(spark):
    # Synthetic data: each insult is toxic only when it co-occurs with its fictional target group.
    rng, texts, labels = random.Random(2), [], []
    for n in range(1200):
        group, insult = rng.randrange(2), rng.randrange(2)
        texts.append(
            f"{['zorbs', 'quilks'][group]} {generate_text(n, 12)} {['grubby', 'snide'][insult]}"
        )
        labels.append(int(group == insult))
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(spark, enumerate(labels[:1000]))

    def evaluate_accuracy(**options) -> float:
        scores_df = score_toxicity(
            docs_df.filter("doc_id >= 1000"),
            fit_toxicity(docs_df, labels_df, **options),
        )
        return np.mean(
            [
                labels[n] == predicted
                for n, predicted in collect_tuples(scores_df, "doc_id", "predicted")
            ]
        )

    assert evaluate_accuracy() > 0.97 and evaluate_accuracy(rank=0) < 0.8


def test_handles_edge_case_documents_and_invalid_labels(spark):
    texts = [
        generate_text(n, 30) + " Grubby, GRUBBY!" * (n % 5 == 0) for n in range(200)
    ]
    pairs = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (3, None), (4, texts[4])])
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, pairs), sample_documents=150, max_terms=64
    )
    assert len(model.terms) <= 64

    toxic_suffix_text = generate_text(7, 50_000) + " grubby" * 6
    edge_case_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (-1, toxic_suffix_text), (None, texts[5])])
    )
    predictions = collect_dict(
        score_toxicity(edge_case_df, model), "doc_id", "predicted"
    )
    assert predictions == {None: 1, -1: 1} | dict.fromkeys(
        range(len(EDGE_CASE_TEXTS)), 0
    )


@pytest.mark.parametrize("pairs", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, pairs):
    docs_df = documents(spark, ["some words", None, "others"])
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, pairs))
    )
    assert collect_tuples(scores_df, "predicted") == [(0,)] * 3


def test_log_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.random((9, 4))
    labels = rng.integers(2, size=9)
    model = Machine(rng.normal(size=1), rng.normal(size=4), rng.normal(size=(4, 2)))

    def log_loss() -> float:
        probabilities = model.probabilities(features)
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for params, gradient in zip(model, model.gradients(features, labels)):
        for index in np.ndindex(params.shape):
            base_loss = log_loss()
            params[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
