"""Tests for toxicity scoring: held-out accuracy and term interactions a linear model cannot learn."""

import random
import zlib
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from feedmill.llm import queries, toxicity
from feedmill.llm.factorization import FactorizationMachine, TrainingConfig, TermSets
from feedmill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, read_input_rows, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_model_learns_interaction_between_insult_and_target_group(spark):
    # Synthetic insults and groups: each insult is toxic only when its target group is mentioned.
    rng = random.Random(0)
    filler = generate_text(1, 200).split()
    pairs = list(product(["snarf", "blerg", ""], ["gnomes", "elves", ""])) * 100
    is_toxic = [
        int(pair in (("snarf", "gnomes"), ("blerg", "elves"))) for pair in pairs
    ]
    docs = corpus(
        spark, enumerate(" ".join([*pair, *rng.sample(filler, 9)]) for pair in pairs)
    )
    labels = make_df(spark, LABELS_SCHEMA, list(enumerate(is_toxic))[:720])

    def count_held_out_errors(config: TrainingConfig) -> int:
        scores = score_toxicity(
            docs, train_toxicity(docs, labels, fitting=config)
        ).collect()
        return sum(
            row.predicted != is_toxic[row.doc_id] for row in scores if row.doc_id >= 720
        )

    assert count_held_out_errors(TrainingConfig()) == 0
    assert count_held_out_errors(TrainingConfig(factors=0)) >= 20


def test_model_sums_pairwise_interactions_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(np.arange(4), rng.random(4), 2, rng.normal(size=13))
    term_sets = TermSets(np.array([0, 1, 3, 2]), np.array([0, 3, 3, 4]))
    labels = np.array([1, 0, 0])
    bias, weights, factors = model.parts(model.vector)
    scaled_factors = factors * model.values
    interactions = sum(
        scaled_factors[:, a] @ scaled_factors[:, b] for a, b in [(0, 1), (0, 3), (1, 3)]
    )
    logit = bias[0] + (weights * model.values)[[0, 1, 3]].sum() + interactions
    assert model.chances(term_sets)[0] == pytest.approx(1 / (1 + np.exp(-logit)))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.chances(term_sets))).sum()

    gradient = model.gradient(term_sets, labels, np.ones(3))
    initial_loss = compute_loss()
    direction = rng.random(13)
    model.vector[:] += 1e-7 * direction
    assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
        gradient @ direction, rel=1e-4
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, f"{generate_text(n % 2, 5)} {'Snarf!' * (n < 30)}") for n in range(200)
    ] + make_edge_case_rows()
    rows.append((500, f"{generate_text(2, 30_000)} ＳＮＡＲＦ"))
    labels = [(n, int(n < 30)) for n in range(200)]
    labels += [(0, 0), (None, 1), (40, None), (41, 7), (9000, 0), (9005, 0), (777, 1)]
    docs = corpus(spark, rows)
    scores = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert "Exchange" not in get_physical_plan(scores)
    expected = [(n, int(n in (*range(30), 500))) for n, _ in rows]
    assert_rows_equal(scores.filter("score BETWEEN 0 AND 1").drop("score"), expected)

    untrained_scores = score_toxicity(
        docs, train_toxicity(docs, make_df(spark, LABELS_SCHEMA))
    )
    assert set(collect_rows(untrained_scores.drop("doc_id"))) == {(0.5, 0)}


def test_sampling_caps_rows_and_terms_and_reweights_classes(spark):
    docs = corpus(
        spark, [(n, generate_text(n, 30 if n < 20 else 2)) for n in range(100)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(100)])
    with patch.object(toxicity, "fit_machine") as mock_fit:
        train_toxicity(docs, labels, rows_per_label=10, terms_per_label=100)
    _, sampled_labels, weights, _ = mock_fit.call_args.args
    assert np.bincount(sampled_labels).tolist() == [10, 3]
    assert np.bincount(sampled_labels, weights) == pytest.approx([80, 20])


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_docs):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id, _ in sample_docs
    }
    assert {doc_id: row.held_out for doc_id, row in scores.items()} == is_held_out
    held_out_labels = [
        row
        for row in read_input_rows(sample_dir, "labels")
        if is_held_out[row["doc_id"]]
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                scores[row["doc_id"]].predicted
                for row in held_out_labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.5
