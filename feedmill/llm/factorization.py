"""A factorization machine (Rendle, 2010) over hashed term-presence features.

Each term has a linear weight and a short vector of latent factors. Each pair of terms in a text
adds the inner product of their factors, which captures interactions: an insult together with the
mention of a group can score higher than the two do separately. All pairwise interactions are
computed in a single pass over the terms.
"""

from dataclasses import dataclass

import numpy as np

from feedmill.llm.adam import Adam
from feedmill.llm.blocks import lengths_to_offsets

_BATCH_ROWS = 256
# Chi-squared critical value at p = 0.001 for independence of a term and the label.
_MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    factors: int = 8
    max_terms: int = 2**15
    steps: int = 1500
    rate: float = 0.05
    # Gaussian priors (inverse L2 strength): the squared norm that costs one unit of one row's loss.
    weight_spread: float = 100.0
    factor_spread: float = 0.2


@dataclass(frozen=True)
class TermSets:
    """The distinct term hashes of each text, stored as a flat array with row offsets."""

    terms: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.offsets))

    def numbered(self, vocabulary: np.ndarray) -> "TermSets":
        """Map terms to their indices in the sorted ``vocabulary``, dropping unknown terms."""
        indices = np.searchsorted(vocabulary, self.terms).astype(np.int32)
        found = indices < len(vocabulary)
        found[found] = vocabulary[indices[found]] == self.terms[found]
        return TermSets(
            indices[found], np.searchsorted(np.flatnonzero(found), self.offsets)
        )

    def take(self, rows: np.ndarray) -> "TermSets":
        """Select the texts at the given row indices."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(sizes)
        indices = np.repeat(self.offsets[rows] - offsets[:-1], sizes) + np.arange(
            offsets[-1]
        )
        return TermSets(self.terms[indices], offsets)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model stored as sorted term hashes, their feature values and a flat parameter vector."""

    terms: np.ndarray
    values: np.ndarray
    factor_count: int
    vector: np.ndarray

    def chances(self, texts: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return self._forward(texts.numbered(self.terms))[0]

    def parts(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a vector with the model's parameter layout into bias, weight and factor views."""
        bias, weights, factors = np.split(vector, [1, 1 + len(self.terms)])
        return bias, weights, factors.reshape(self.factor_count, len(self.terms))

    def gradient(
        self, features: TermSets, labels: np.ndarray, loss_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the logistic loss, weighting each text by ``loss_weights``."""
        probs, factors, factor_sums = self._forward(features)
        text_ids = features.owners()
        terms = features.terms
        d_logits = (probs - labels) * loss_weights
        d_weights = d_logits[text_ids] * self.values[terms]
        grads = [d_weights, *(d_weights * (factor_sums[:, text_ids] - factors))]
        term_grads = [np.bincount(terms, grad, len(self.terms)) for grad in grads]
        return np.concatenate([[d_logits.sum()], *term_grads])

    def _forward(self, features: TermSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bias, weights, factors = self.parts(self.vector)
        text_ids = features.owners()
        terms = features.terms
        size = len(features)
        factors = factors[:, terms] * self.values[terms]
        factor_sums = np.array(
            [np.bincount(text_ids, row, size) for row in factors]
        ).reshape(-1, size)
        term_scores = weights[terms] * self.values[terms] - (factors**2).sum(axis=0) / 2
        logits = (
            bias
            + np.bincount(text_ids, term_scores, size)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factors, factor_sums


def fit_machine(
    texts: TermSets,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a factorization machine to 0/1 labels. With no training rows, the model predicts 0.5."""
    terms, values = _select_features(texts, labels, config.max_terms)
    vector = np.zeros(1 + (1 + config.factors) * len(terms))
    model = FactorizationMachine(terms, values, config.factors, vector)
    if not len(texts):
        return model

    rng = np.random.default_rng(0)
    bias, _, factors = model.parts(vector)
    bias[:] = np.log(
        (sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 0.5)
    )
    factors[:] = rng.normal(0, 0.01, factors.shape)
    decay = np.zeros_like(vector)
    _, weight_decay, factor_decay = model.parts(decay)
    weight_decay[:] = 2 / (config.weight_spread * len(texts))
    factor_decay[:] = 2 / (config.factor_spread * len(texts))

    features = texts.numbered(terms)
    optimiser = Adam(vector)
    loss_weights = sample_weights / (sample_weights.mean() * _BATCH_ROWS)
    for step in range(config.steps):
        rows = rng.integers(len(texts), size=_BATCH_ROWS)
        gradient = model.gradient(features.take(rows), labels[rows], loss_weights[rows])
        optimiser.step(
            gradient + decay * vector, config.rate * (1 - step / config.steps)
        )
    return model


def _select_features(
    texts: TermSets, labels: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top terms by chi-squared score and return them with their feature values.

    Without selection, the small weights of the thousands of other terms in a long text would add
    up to noise. A term's feature value is its absolute log-count ratio between the labels (Wang
    and Manning, 2012).
    """
    terms, doc_freq = np.unique(texts.terms, return_counts=True)
    pos_terms = texts.terms[np.repeat(labels == 1, np.diff(texts.offsets))]
    pos_freq = np.bincount(
        np.searchsorted(terms, np.sort(pos_terms)), minlength=len(terms)
    )
    prior = (labels.sum() + 0.5) / (len(texts) + 1)
    variance = doc_freq * prior * (1 - prior) * (1 - doc_freq / (len(texts) + 1))
    chi_squared = (pos_freq - doc_freq * prior) ** 2 / variance
    selected = np.argsort(-chi_squared, kind="stable")[:max_terms]
    selected = np.sort(
        selected[(chi_squared[selected] >= _MIN_CHI_SQUARED) & (doc_freq[selected] > 1)]
    )
    odds = (pos_freq[selected] + prior) / (
        doc_freq[selected] - pos_freq[selected] + 1 - prior
    )
    return terms[selected], np.abs(np.log(odds * (1 - prior) / prior))
