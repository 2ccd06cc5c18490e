"""Tests for attention network numerics and for scoring, using reference counts and held-out text."""

import math
import random
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from feedmill.llm import attention, language_model, queries
from feedmill.llm.adam import Adam
from feedmill.llm.attention import Network, NetworkConfig, iter_window_batches
from feedmill.llm.blocks import lengths_to_offsets
from feedmill.llm.corpus import get_tokenizer_path
from feedmill.llm.language_model import Lexicon, score_texts, train_language_model
from feedmill.llm.vocabulary import Vocabulary
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import make_arrow_table, assert_rows_equal, collect_rows

SMALL_SHAPE = NetworkConfig(
    width=4, hidden=6, context=5, stride=3, classes=7, embeddings=9
)


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_unigram_scores(rows, training_rows) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total() + len(counts) + 1
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokens(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / total) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


@pytest.fixture(scope="module")
def subwords():
    return Vocabulary.from_file(get_tokenizer_path(queries.SCORING_RANK_FILE))


@pytest.fixture
def network():
    return Network(SMALL_SHAPE, 3 * Network.untrained(SMALL_SHAPE).vector.astype(float))


@pytest.mark.parametrize(("context", "stride"), [(5, 3), (4, 4), (6, 1)])
def test_windows_score_each_token_once_within_document_boundaries(context, stride):
    offsets = lengths_to_offsets([1, 2, 5, 6, 8, 9, 40, 3])
    scored = []
    for batch in iter_window_batches(offsets, context, stride, batch_tokens=20):
        for flat_index, position in zip(batch.scored, batch.scored_positions):
            position_in_doc = position - offsets[offsets <= position].max()
            assert (
                min(position_in_doc, context - stride)
                <= flat_index % context
                <= position_in_doc
            )
            scored.append(position)
    assert scored == list(range(offsets[-1]))


def test_predictions_are_normalized_and_causal(network):
    def predict_probs(*inputs: int) -> np.ndarray:
        window = np.array([inputs])
        positions = np.arange(5)
        return np.exp(
            [
                network.log_probabilities(window, positions, np.full(5, n))
                for n in range(7)
            ]
        )

    original = predict_probs(1, 2, 3, 4, 5)
    changed = predict_probs(1, 2, 8, 4, 5)
    assert original.sum(axis=0) == pytest.approx(1)
    assert np.isclose(original, changed).all(axis=0).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_log_probabilities_are_stable_for_large_logits(network):
    scaled_network = Network(SMALL_SHAPE, (20 * network.vector).astype(np.float32))
    window = np.array([[1, 2, 3, 4, 5]])
    positions = np.arange(5)
    log_probs = np.array(
        [
            scaled_network.log_probabilities(window, positions, np.full(5, n))
            for n in range(7)
        ]
    )
    assert np.isfinite(log_probs).all() and log_probs.max(axis=0) == pytest.approx(
        0, abs=1e-3
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    batch = (
        rng.integers(9, size=(3, 5)),
        np.array([0, 1, 4, 7, 8, 14]),
        rng.integers(7, size=6),
    )

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -Network(SMALL_SHAPE, network.vector + delta)
            .log_probabilities(*batch)
            .mean()
        )

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.vector))
    ]
    assert network.gradient(*batch) == pytest.approx(expected, abs=1e-5)


def test_results_are_independent_of_micro_batch_size(network, monkeypatch):
    rng = np.random.default_rng(0)
    scored = np.flatnonzero(rng.random(35) < 0.7)
    batch = rng.integers(9, size=(7, 5)), scored, rng.integers(7, size=len(scored))
    monkeypatch.setattr(attention, "_PORTION_TOKENS", 15)
    micro_batched = Network(SMALL_SHAPE, network.vector)
    assert micro_batched.log_probabilities(*batch) == pytest.approx(
        network.log_probabilities(*batch)
    )
    assert micro_batched.gradient(*batch) == pytest.approx(network.gradient(*batch))


def test_scoring_skips_context_only_positions(network, monkeypatch):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([50, 2, 41, 32])
    inputs = rng.integers(9, size=offsets[-1])
    classes = rng.integers(7, size=offsets[-1])
    batches = list(
        iter_window_batches(offsets, 5, 3, batch_tokens=20, openings_first=True)
    )
    assert sorted(np.concatenate([b.scored_positions for b in batches])) == [
        *range(offsets[-1])
    ]

    def score_batch(indices: np.ndarray, scored: np.ndarray) -> np.ndarray:
        return network.log_probabilities(
            inputs[indices], scored, classes[indices.take(scored)]
        )

    expected = np.concatenate(
        [
            score_batch(indices, np.arange(indices.size))[scored]
            for indices, scored in batches
        ]
    )
    monkeypatch.setattr(network, "_class_odds", spy := Mock(wraps=network._class_odds))
    assert np.concatenate([score_batch(*batch) for batch in batches]) == pytest.approx(
        expected
    )
    # The two-token document leaves three padding positions in its window.
    assert sum(call.args[0].shape[1] for call in spy.call_args_list) == offsets[-1] + 3


def test_adam_matches_published_update_rule():
    params, expected, first_moment, second_moment = np.zeros((4, 6))
    optimizer = Adam(params)
    for step, gradient in enumerate(np.random.default_rng(0).normal(size=(20, 6)), 1):
        optimizer.step(gradient, 0.1)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.1
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step))
        )
    assert params == pytest.approx(expected, abs=1e-5)


def test_subword_probabilities_sum_to_one_per_class(subwords):
    counts = np.zeros(len(subwords) + 1)
    counts[[5, 262, -1]] = 900, 50, 10
    empty_word_counts = make_arrow_table("word string, count bigint", [])
    lexicon = Lexicon.from_counts(subwords, counts, empty_word_counts, NetworkConfig())
    assert np.bincount(lexicon.class_of, np.exp(lexicon.log_share)) == pytest.approx(
        1, rel=1e-4
    )


def test_model_learns_dependencies_beyond_previous_token(spark, subwords):
    rng = random.Random(0)
    colours = ["red", "green", "blue", "black"]

    def generate_phrases(num_phrases: int, shift: int = 0) -> str:
        colour_indices = rng.choices(range(4), k=num_phrases)
        return " ".join(
            f"if {colours[n]} then say {colours[n - shift]}" for n in colour_indices
        )

    model = train_language_model(
        corpus(spark, [(n, generate_phrases(200)) for n in range(2400)]), subwords
    )
    held_out_docs = corpus(
        spark, [(0, generate_phrases(100)), (1, generate_phrases(100, shift=1))]
    )
    matched, mismatched = sorted(score_texts(held_out_docs, model).collect())
    # A bigram model would have to guess both colours in each phrase.
    assert (
        mismatched.score
        < 200 * math.log10(1 / 4)
        < 0.8 * 200 * math.log10(1 / 4)
        < matched.score
    )


def test_edge_case_counts_are_exact_with_rare_word_join(spark, subwords, monkeypatch):
    monkeypatch.setattr(language_model, "_COMMON_WORDS", 3)
    training_rows = [
        (1, "The the THE É é"),
        (2, "x" * 500 + "\x0bend\x1cless "),
        *make_edge_case_rows(),
    ]
    rows = [
        *training_rows,
        (3, f"the {generate_text(1, 50)} {'x' * 500}"),
        (4, "é " * 500),
    ]
    model = train_language_model(corpus(spark, training_rows), subwords)
    scores = score_texts(corpus(spark, rows), model).collect()
    assert_rows_equal(
        [row[:4] for row in scores], compute_unigram_scores(rows, training_rows)
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in scores
    )


def test_encodes_corpus_once_and_excludes_held_out_rows_from_training(
    spark, subwords, monkeypatch
):
    docs = corpus(
        spark, [*((n, generate_text(n, 30)) for n in range(20)), (None, "no id")]
    ).coalesce(1)
    reference_model = train_language_model(
        docs.filter("doc_id >= 5 OR doc_id IS NULL"), subwords
    )
    expected = collect_rows(score_texts(docs, reference_model))
    monkeypatch.setattr(
        language_model, "_encoded", spy := Mock(wraps=language_model._encoded)
    )
    model = train_language_model(docs, subwords, held_out=docs.doc_id < 5)
    assert_rows_equal(score_texts(docs, model), expected)
    assert spy.call_count == 1


def test_report_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in sample_docs
    }
    training_rows = [doc for doc in sample_docs if not is_held_out[doc[0]]]
    num_training_tokens = sum(len(tokens(text)) for _, text in training_rows)
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            num_tokens,
            num_in_vocab,
            num_training_tokens,
            unigram_score,
        )
        for doc_id, num_tokens, num_in_vocab, unigram_score in compute_unigram_scores(
            sample_docs, training_rows
        )
    ]
    report = queries.language_model_scores(spark, sample_dir).collect()
    assert_rows_equal([row[:6] for row in report], expected)
    per_token_scores = [
        np.divide(row[5:7], row.n_tokens) for row in report if row.held_out
    ]
    assert np.corrcoef(per_token_scores, rowvar=False)[0, 1] > 0.5
