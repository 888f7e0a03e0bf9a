"""A linear-chain conditional random field (CRF) that tags each word as toxic or not.

With two tags, the score of a tag sequence is the sum of its toxic words' feature weights plus one
transition weight (``coupling``) per adjacent pair of toxic words. Features are hashed: the word,
its four-, five- and seven-byte prefixes and its three-byte suffix, so that a known stem generalises
to unseen inflections.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfscope.llm.words import Words, mix64

FEATURE_BITS = 22
_PREFIXES, _SUFFIX = (4, 5, 7), 3
_MAX_LOG_ODDS = 30.0
_CHUNK_WORDS = 2**15


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: at most ``2 ** FEATURE_BITS`` features with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def reader(self) -> Callable[[Words], np.ndarray]:
        """Return a function that computes each word's marginal probability of being toxic."""
        weight_table = np.zeros(2**FEATURE_BITS, np.float32)
        weight_table[self.features] = self.weights

        def predict_marginals(words: Words) -> np.ndarray:
            marginals = np.empty(len(words))
            for chunk, bounds in _split_into_chunks(words):
                scores = weight_table[extract_word_features(words, chunk)].sum(
                    axis=0, dtype=np.float64
                )
                marginals[chunk] = Posterior(
                    scores + self.bias, self.coupling, bounds
                ).marginals
            return marginals

        return predict_marginals


class Posterior:
    """Forward-backward inference over concatenated texts delimited by ``bounds``."""

    def __init__(self, scores: np.ndarray, coupling: float, bounds: np.ndarray):
        odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._linked = np.ones(len(scores) + 1, bool)
        self._linked[bounds] = False
        self._linked = self._linked[1:-1]
        transition_factor = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._links = np.where(self._linked, transition_factor, 1.0)
        backward_messages = _messages(odds[::-1], self._links[::-1])[::-1]
        self._forward = odds * _messages(odds, self._links)
        self._backward = odds * backward_messages
        posterior_odds = self._forward * backward_messages
        self.marginals = posterior_odds / (1 + posterior_odds)

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()

    def expected_pairs(self) -> float:
        """Return the expected number of adjacent pairs of toxic words."""
        left = self._forward[:-1]
        right = self._backward[1:]
        both_toxic = left * self._links * right
        return (both_toxic / (1 + left + right + both_toxic))[self._linked].sum()


def extract_word_features(
    words: Words, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return the hashed feature ids of the selected words, with one row per feature type."""
    starts = words.starts[selection]
    ends = words.ends[selection]
    leading_bytes = words.bytes_at(starts, ends - starts)
    suffix_lengths = np.minimum(ends - starts, _SUFFIX)
    affixes = [leading_bytes & np.uint64(256**length - 1) for length in _PREFIXES]
    affixes.append(words.bytes_at(ends - suffix_lengths, suffix_lengths))
    hashes = [
        mix64(affix + np.uint64(affix_type << 56))
        for affix_type, affix in enumerate(affixes)
    ]
    features = np.stack([words.hashes[selection], *hashes]) >> np.uint64(
        64 - FEATURE_BITS
    )
    return features.view(np.int64)


def fit_tagger(
    words: Words, tags: np.ndarray, penalty: float = 0.05, steps: int = 60
) -> Tagger:
    """Maximise the conditional likelihood of the per-word ``tags`` under an L2 ``penalty``."""
    if not tags.any():
        return Tagger(
            np.zeros(0, np.int32), np.zeros(0, np.float32), -_MAX_LOG_ODDS, 0.0
        )
    representatives, vocab_ids = words.kinds()
    features, feature_indices = np.unique(
        extract_word_features(words, representatives), return_inverse=True
    )
    n_pairs = np.count_nonzero(tags[1:] & tags[:-1] & (words.places()[1:] > 0))
    chunks = _split_into_chunks(words)
    # Precondition: scaling each weight by its frequency in toxic words evens out the curvature.
    toxic_counts = np.bincount(
        feature_indices[:, vocab_ids[tags]].ravel(), minlength=len(features)
    )
    scale = 1 / np.sqrt(1 + penalty * np.append(toxic_counts, [tags.sum(), n_pairs]))
    residuals = np.empty(len(words))

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        bias, coupling = weights[-2:]
        vocab_scores = weights[feature_indices].sum(axis=0) + bias
        loss = -coupling * n_pairs
        coupling_grad = -n_pairs
        for chunk, bounds in chunks:
            scores = vocab_scores.take(vocab_ids[chunk])
            posterior = Posterior(scores, coupling, bounds)
            loss += posterior.log_partition() - scores[tags[chunk]].sum()
            loss += np.maximum(scores - _MAX_LOG_ODDS, 0).sum()
            coupling_grad += posterior.expected_pairs()
            residuals[chunk] = posterior.marginals - tags[chunk]
        vocab_residuals = np.tile(
            np.bincount(vocab_ids, residuals), len(feature_indices)
        )
        grad = np.append(
            np.bincount(feature_indices.ravel(), vocab_residuals),
            [residuals.sum(), coupling_grad],
        )
        return (
            loss + penalty / 2 * weights @ weights,
            (grad + penalty * weights) * scale,
        )

    fitted_weights = (
        minimise(compute_loss_and_grad, np.zeros(len(features) + 2), steps) * scale
    )
    return Tagger(
        features.astype(np.int32),
        fitted_weights[:-2].astype(np.float32),
        *fitted_weights[-2:].tolist(),
    )


def _split_into_chunks(words: Words) -> list[tuple[slice, np.ndarray]]:
    """Group whole texts into chunks of about ``_CHUNK_WORDS`` words, with chunk-relative bounds."""
    split_indices = np.searchsorted(
        words.bounds, [*range(0, len(words), _CHUNK_WORDS), len(words)]
    )
    chunk_bounds = (
        words.bounds[first : last + 1]
        for first, last in pairwise(np.unique(split_indices))
    )
    return [
        (slice(bounds[0], bounds[-1]), bounds - bounds[0]) for bounds in chunk_bounds
    ]


def _messages(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which earlier words scale each word's toxic odds."""
    messages = _scan_mobius_maps(odds[:-1] * links, np.ones(len(links)), odds[:-1])
    return np.append(1.0, messages)[: len(odds)]


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Apply the maps ``t -> (a t + b) / (c t + 1)`` in sequence from 1 and return every value.

    Möbius maps are closed under composition, so this runs as a vectorised prefix scan that
    recursively halves the chain instead of looping over words.
    """
    if len(a) <= 1:
        return (a + b) / (c + 1)
    (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    norm = 1 / (c2 * b1 + 1)
    values = np.empty(len(a))
    composed = a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1
    values[1::2] = _scan_mobius_maps(*(coefficient * norm for coefficient in composed))
    previous = np.append(1.0, values[1:-1:2])
    values[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=5)
    loss, grad = objective(params)
    for _ in range(steps):
        direction, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= np.linalg.norm(grad) or 1
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        new_loss, new_grad = objective(params + direction)
        while new_loss > loss + 1e-4 * grad @ direction:
            direction /= 2
            new_loss, new_grad = objective(params + direction)
        if loss - new_loss <= 1e-4 * abs(loss):
            return params + direction
        history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
