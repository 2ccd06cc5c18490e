"""A single-block causal self-attention network in NumPy, run locally by each task.

The network predicts the class of the next token. Each token has a fixed probability within its
class, so the model is a proper distribution over the whole vocabulary with only a small softmax.

Activations have shape (features, tokens), because NumPy is several times faster on a few long rows
than on many short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from feedmill.llm.blocks import lengths_to_offsets

# For logits within this limit, the exponentials and their ratios fit in float32.
_LOGIT_LIMIT = 30.0
_EXP_LOGIT_LIMIT = float(np.exp(_LOGIT_LIMIT))
# Maximum tokens per micro-batch, chosen so that activations stay in the CPU cache.
_PORTION_TOKENS = 880


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Scoring slides a window of ``context`` tokens in steps of ``stride``."""

    width: int = 16
    hidden: int = 32
    context: int = 16
    stride: int = 12
    classes: int = 64
    embeddings: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must lie between 1 and the context.")

    def layout(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix, keyed by name."""
        square = (self.width, self.width)
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.context, self.width),
            # With a single head, the query and key projections can be fused into one matrix.
            "query_key": square,
            "value": square,
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "output": (self.width, self.classes),
        }

    def matrices(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into matrix views according to ``layout``."""
        matrices, start = {}, 0
        for name, (rows, columns) in self.layout().items():
            matrices[name] = vector[start : start + rows * columns].reshape(
                rows, columns
            )
            start += rows * columns
        return matrices


class WindowBatch(NamedTuple):
    """A batch of context windows: token positions and the flat indices of the tokens to score."""

    positions: np.ndarray
    scored: np.ndarray

    @property
    def scored_positions(self) -> np.ndarray:
        return self.positions.take(self.scored)


def iter_window_batches(
    offsets: np.ndarray,
    context: int,
    stride: int,
    batch_tokens: int,
    shuffled: bool = False,
    openings_first: bool = False,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows over the texts delimited by ``offsets``.

    Each token is scored exactly once, and scored tokens never attend to another text. The first
    window of a text scores all its tokens; later windows score only the last ``stride`` and use
    the rest as context. ``openings_first`` groups the first windows together, so that most batches
    can skip predictions for context tokens.
    """
    overlap = context - stride
    window_counts = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    window_ids = np.arange(len(text_ids)) - lengths_to_offsets(window_counts)[text_ids]
    starts = offsets[text_ids] + window_ids * stride
    relative_positions = np.arange(context)
    is_scored = relative_positions < (offsets[text_ids + 1] - starts)[:, None]
    is_scored[window_ids > 0, :overlap] = False
    order = (
        np.argsort(window_ids > 0, kind="stable")
        if openings_first
        else np.arange(len(text_ids))
    )
    if shuffled:
        np.random.default_rng(0).shuffle(order)
    batch_size = max(batch_tokens // context, 1)
    for batch_start in range(0, len(order), batch_size):
        batch = order[batch_start : batch_start + batch_size]
        positions = (starts[batch, None] + relative_positions).clip(0, offsets[-1] - 1)
        yield WindowBatch(positions, np.flatnonzero(is_scored.take(batch, axis=0)))


class LayerActivations(NamedTuple):
    """Activations from one forward pass. ``attention`` has one row per key position."""

    embedded: np.ndarray
    tokens: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    final: np.ndarray


class Network:
    """Forward and backward passes over weights stored as views of one flat vector."""

    def __init__(self, config: NetworkConfig, vector: np.ndarray) -> None:
        self.shape = config
        self.vector = vector
        self.weights = config.matrices(vector)
        self._portion_tokens = _PORTION_TOKENS

    def __reduce__(self):
        return Network, (self.shape, self.vector)

    @classmethod
    def untrained(cls, config: NetworkConfig, seed: int = 0) -> "Network":
        """Initialise a network with small random weights."""
        size = sum(rows * cols for rows, cols in config.layout().values())
        vector = np.random.default_rng(seed).normal(0, 0.5 / config.width**0.5, size)
        return cls(config, vector.astype(np.float32))

    def log_probabilities(
        self, inputs: np.ndarray, scored: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of the target class at each scored position."""
        is_scored = _scatter(np.True_, scored, inputs.shape)
        first = int(is_scored.any(axis=0).argmax())
        targets = _scatter(classes, scored, inputs.shape)[:, first:]
        probs = []
        for batch in self._portions(*targets.shape):
            final = self._forward(inputs[batch], first).final
            _, target_exp, sum_exp = self._class_odds(
                final, _flat_indices(targets[batch])
            )
            probs.append(target_exp / sum_exp)
        return np.log(np.concatenate(probs)[is_scored[:, first:].ravel()])

    def gradient(
        self, inputs: np.ndarray, scored: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the layout of the weights."""
        gradient = np.zeros_like(self.vector)
        grads = self.shape.matrices(gradient)
        targets = _scatter(classes, scored, inputs.shape)
        loss_weights = _scatter(
            gradient.dtype.type(1 / len(scored)), scored, inputs.shape
        )
        d_tokens = np.hstack(
            [
                self._backward(
                    inputs[batch], targets[batch], loss_weights[batch].ravel(), grads
                )
                for batch in self._portions(*inputs.shape)
            ]
        )
        grads["position"] += _column_sums(d_tokens.reshape(-1, *inputs.shape)).T
        input_ids = inputs.ravel().astype(np.intp)
        # np.add.at also works, but is 30x slower once the weights have been pickled.
        for grad, d_feature in zip(grads["embedding"].T, d_tokens):
            grad[:] = np.bincount(input_ids, d_feature, len(grad))
        return gradient

    def _portions(self, window_count: int, places: int) -> list[slice]:
        step = max(self._portion_tokens // places, 1)
        return [slice(start, start + step) for start in range(0, window_count, step)]

    def _forward(self, inputs: np.ndarray, first: int = 0) -> LayerActivations:
        """Compute activations from window position ``first`` on, with earlier tokens as context."""
        weights, count = self.weights, len(inputs)
        embedded = weights["embedding"].take(inputs, axis=0)
        embedded += weights["position"]
        tokens = (
            embedded[:, first:].transpose(2, 0, 1).copy().reshape(self.shape.width, -1)
        )

        queries = weights["query_key"].T @ tokens
        scores = _batched_matmul(embedded, _reshape_by_window(queries, count))
        attention = _softmax_numerators(
            scores, _causal_mask(self.shape.context, first, count, scores.dtype)
        )
        attention *= 1 / _column_sums(attention)
        mixed = _batched_matmul(
            embedded.swapaxes(1, 2), _reshape_by_window(attention, count)
        )
        attended = weights["value"].T @ mixed
        attended += tokens

        hidden = weights["expand"].T @ attended
        np.maximum(hidden, np.zeros(hidden.shape[1], hidden.dtype), out=hidden)
        final = weights["contract"].T @ hidden
        final += attended
        return LayerActivations(
            embedded, tokens, queries, attention, mixed, attended, hidden, final
        )

    def _class_odds(
        self, final: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all softmax numerators, those at flat indices ``cells``, and the denominators.

        The last two are used to detect overflow and underflow without scanning all the logits.
        """
        exp_logits = self.weights["output"].T @ final
        with np.errstate(over="ignore", invalid="ignore"):
            sum_exp = _column_sums(np.exp(exp_logits, out=exp_logits))
        target_exp = exp_logits.take(cells)
        if sum_exp.max() < _EXP_LOGIT_LIMIT and target_exp.min() > 1 / _EXP_LOGIT_LIMIT:
            return exp_logits, target_exp, sum_exp
        exp_logits = _softmax_numerators(self.weights["output"].T @ final)
        return exp_logits, exp_logits.take(cells), _column_sums(exp_logits)

    def _backward(
        self,
        inputs: np.ndarray,
        wanted: np.ndarray,
        loss_weights: np.ndarray,
        grads: dict,
    ) -> np.ndarray:
        """Accumulate non-embedding gradients in ``grads`` and return the embedded tokens' gradient.

        ``wanted`` holds each token's target class, and ``loss_weights`` its weight in the loss.
        """
        activations = self._forward(inputs)
        weights = self.weights
        count = len(inputs)

        # The logit gradient is ``errors * scale``. Apply the scale to the smaller matrices instead.
        errors, target_exp, sum_exp = self._class_odds(
            activations.final, target_indices := _flat_indices(wanted)
        )
        errors.ravel()[target_indices] = target_exp - sum_exp
        scale = loss_weights / sum_exp
        grads["output"] += (activations.final * scale) @ errors.T
        d_final = weights["output"] @ errors
        d_final *= scale

        grads["contract"] += activations.hidden @ d_final.T
        d_hidden = weights["contract"] @ d_final
        d_hidden *= activations.hidden > 0
        grads["expand"] += activations.attended @ d_hidden.T
        d_attended = weights["expand"] @ d_hidden
        d_attended += d_final

        grads["value"] += activations.mixed @ d_attended.T
        d_mixed = _reshape_by_window(weights["value"] @ d_attended, count)
        d_scores = _batched_matmul(activations.embedded, d_mixed)
        d_scores -= _column_sums(d_scores * activations.attention)
        d_scores *= activations.attention
        d_scores = _reshape_by_window(d_scores, count)
        d_queries = _batched_matmul(
            _reshape_by_window(activations.tokens, count), d_scores
        )
        grads["query_key"] += activations.tokens @ d_queries.T

        d_tokens = weights["query_key"] @ d_queries
        d_tokens += d_attended
        d_tokens += _batched_matmul(
            d_mixed, _reshape_by_window(activations.attention, count).swapaxes(1, 2)
        )
        d_tokens += _batched_matmul(
            _reshape_by_window(activations.queries, count), d_scores.swapaxes(1, 2)
        )
        return d_tokens


def _reshape_by_window(activations: np.ndarray, count: int) -> np.ndarray:
    """Return a view of the activations with one matrix for each of ``count`` windows."""
    return activations.reshape(len(activations), count, -1).swapaxes(0, 1)


def _batched_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply the matrices of each window and concatenate the results column-wise."""
    result = np.empty((left.shape[1], len(left), right.shape[2]), left.dtype)
    np.matmul(left, right, out=result.swapaxes(0, 1))
    return result.reshape(len(result), -1)


@lru_cache(maxsize=16)
def _causal_mask(context: int, first: int, count: int, dtype: np.dtype) -> np.ndarray:
    """Build the causal mask (1 = visible) for positions from ``first`` on in ``count`` windows."""
    return np.ascontiguousarray(
        np.tile(np.tri(context, dtype=dtype).T[:, first:], count)
    )


def _scatter(
    values: np.ndarray, places: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Scatter ``values`` into a zero-filled array at the flat indices ``places``."""
    result = np.zeros(shape, values.dtype)
    result.ravel()[places] = values
    return result


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Convert one row index per column into flat indices of an activation matrix."""
    return rows.ravel() * rows.size + np.arange(rows.size)


def _softmax_numerators(
    logits: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Compute column-wise softmax numerators in place, zeroing entries where ``mask`` is 0.

    Subtracting the column maximum is slow and does not change the softmax, so it is done only when
    needed for numerical stability.
    """
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits -= (logits if mask is None else np.where(mask, logits, -np.inf)).max(
            axis=0
        )
        np.clip(logits, -2 * _LOGIT_LIMIT, 0, out=logits)
    np.exp(logits, out=logits)
    return logits if mask is None else np.multiply(logits, mask, out=logits)


def _column_sums(values: np.ndarray) -> np.ndarray:
    """Sum each column using a matrix product, which is faster than ``sum``."""
    return _ones(values.shape[-2], values.dtype) @ values


@lru_cache(maxsize=16)
def _ones(size: int, dtype: np.dtype) -> np.ndarray:
    return np.ones(size, dtype)
