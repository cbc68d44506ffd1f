"""Batched NumPy kernels for a hashed maximum-entropy language model.

The model uses a class-based hierarchical softmax (Goodman, 2001): a token's probability is the
probability of its class times its probability within that class. Classes form a tree with a
branching factor of eight, so a token costs a few eight-way softmaxes however large the vocabulary
is. Each (feature, class) pair is hashed to a row of eight weights in a single table (Mikolov et
al., 2011).
"""

import math
from typing import NamedTuple

import numpy as np

from floorsmith.llm.arrays import SPLITMIX_GAMMA, expand_runs, mix64

BRANCHES = 8
# Lags of the context tokens in each feature: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Pseudo-count that damps early updates, as if each row had seen this many zero-gradient tokens.
PRIOR_EVIDENCE = 100.0
_STEP_SIZE = 2.0
_TOKENS_PER_BATCH = 4096
_ROWS_PER_RUN = 256
_CHOICES_PER_BATCH = 4096
_PAIRS = BRANCHES // 2
_ONES = np.ones(BRANCHES, np.float32)


class ClassTree(NamedTuple):
    """Hierarchical softmax tree with tokens as leaves and classes as internal nodes.

    ``token_seats`` and ``class_seats`` hold each node's slot in its parent, encoded as
    ``parent_class * BRANCHES + child_index``, or -1 for the root. ``log_shares`` holds each slot's
    log relative frequency within its class, which is what the model predicts with zero weights.
    """

    token_seats: np.ndarray
    class_seats: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def by_frequency(cls, counts: np.ndarray) -> "ClassTree":
        """Build a tree by merging the rarest nodes first, so frequent tokens are near the root."""
        n_leaves = 1 + (BRANCHES - 1) * max(
            math.ceil((len(counts) - 1) / (BRANCHES - 1)), 1
        )
        node_counts = np.concatenate([counts, np.zeros(n_leaves - len(counts))])
        nodes = np.arange(n_leaves)
        children = []
        priors = []
        next_id = n_leaves
        while len(nodes) > 1:
            order = np.argsort(node_counts, kind="stable")
            nodes = nodes[order]
            node_counts = node_counts[order]
            # As in Huffman coding, only merge nodes no more frequent than the rarest new class.
            n_new_classes = (
                np.searchsorted(node_counts, node_counts[:BRANCHES].sum(), "right")
                // BRANCHES
            )
            n_merged = n_new_classes * BRANCHES
            child_counts = node_counts[:n_merged].reshape(n_new_classes, BRANCHES)
            children.append(nodes[:n_merged])
            priors.append(child_counts / child_counts.sum(axis=1, keepdims=True))
            nodes = np.concatenate(
                [nodes[n_merged:], next_id + np.arange(n_new_classes)]
            )
            node_counts = np.concatenate(
                [node_counts[n_merged:], child_counts.sum(axis=1)]
            )
            next_id += n_new_classes
        slots = np.full(next_id, -1, np.int32)
        slots[np.concatenate(children)] = np.arange(next_id - 1)
        log_priors = np.log(np.maximum(np.concatenate(priors), 1e-30)).astype(
            np.float32
        )
        return cls(slots[: len(counts)], slots[n_leaves:], log_priors)


def context_features(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a hash for each feature and token, for concatenated texts of the given lengths."""
    _, positions = expand_runs(lengths)
    lags = {lag for feature in FEATURES for lag in feature}
    lagged_tokens = {lag: np.roll(tokens, lag) * (positions >= lag) for lag in lags}
    hashes = np.empty((len(FEATURES), len(tokens)), np.uint32)
    for feature_idx, feature in enumerate(FEATURES):
        combined = np.full(len(tokens), feature_idx + 1, np.uint64)
        for lag in feature:
            combined = combined * SPLITMIX_GAMMA + lagged_tokens[lag]
        hashes[feature_idx] = mix64(combined)
    return hashes


def log_probabilities(
    tree: ClassTree, weights: np.ndarray, features: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each token, given its context features."""
    log_probs = np.empty(len(tokens))
    for start in range(0, len(tokens), _TOKENS_PER_BATCH):
        batch = slice(start, start + _TOKENS_PER_BATCH)
        token_idx, target_idx, _, exp_logits = _path_choices(
            tree, weights, features[:, batch], tokens[batch]
        )
        log_probs[batch] = np.bincount(
            token_idx, np.log(exp_logits.ravel()[target_idx] / (exp_logits @ _ONES))
        )
    return log_probs


def update_weights(
    tree: ClassTree,
    weights: np.ndarray,
    evidence: np.ndarray,
    features: np.ndarray,
    tokens: np.ndarray,
) -> None:
    """Run mini-batch gradient ascent on the tokens' log-likelihood, updating the arrays in place.

    ``evidence`` counts the gradients applied to each row, and the row's learning rate is inversely
    proportional to it.
    """
    n_batches = -(-len(tokens) // _TOKENS_PER_BATCH)
    for batch_idx in range(n_batches):
        # Striding puts several texts into every batch, so no single one dominates a step.
        batch = slice(batch_idx, None, n_batches)
        _, target_idx, weight_rows, exp_logits = _path_choices(
            tree, weights, features[:, batch], tokens[batch]
        )
        gradient = np.multiply(
            exp_logits, (-_STEP_SIZE / (exp_logits @ _ONES))[:, None], out=exp_logits
        )
        gradient.ravel()[target_idx] += _STEP_SIZE
        _apply_gradient(weights, evidence, weight_rows, gradient)


def _apply_gradient(
    weights: np.ndarray,
    evidence: np.ndarray,
    weight_rows: np.ndarray,
    gradient: np.ndarray,
) -> None:
    """Add each branch choice's gradient to every feature's weight row, divided by its evidence.

    Column pairs are viewed as complex numbers, which halves the number of scatter-adds. The adds
    run in small blocks of rows, so a row is still in the CPU cache when its next pair is updated.
    """
    n_choices = len(gradient)
    padded = np.pad(gradient, ((0, -n_choices % _ROWS_PER_RUN), (0, 0)))
    blocks = (
        padded.view(np.complex64)
        .reshape(-1, _ROWS_PER_RUN, _PAIRS)
        .swapaxes(1, 2)
        .copy()
    )
    updates = padded.reshape(len(blocks), _PAIRS, -1)
    flat_idx = np.empty(blocks.shape, np.intp)
    row_offsets = np.zeros((len(blocks), 1, _ROWS_PER_RUN), np.intp)
    rates = np.zeros((len(blocks), 1, 2 * _ROWS_PER_RUN), np.float32)
    real_rates, imag_rates = rates.reshape(-1, 2)[:n_choices].T
    flat_weights = weights.view(np.complex64).reshape(-1)
    for feature_rows in weight_rows:
        np.add.at(evidence, feature_rows, 1.0)
        real_rates[:] = imag_rates[:] = np.reciprocal(
            evidence.take(feature_rows), dtype=np.float32
        )
        np.multiply(blocks.view(np.float32), rates, out=updates)
        np.multiply(feature_rows, _PAIRS, out=row_offsets.ravel()[:n_choices])
        np.add(row_offsets, np.arange(_PAIRS)[:, None], out=flat_idx)
        np.add.at(flat_weights, flat_idx.ravel(), updates.view(np.complex64).ravel())


def _path_choices(
    tree: ClassTree, weights: np.ndarray, features: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Evaluate every eight-way branch choice on the path from the root to each token.

    For each choice, returns its token's index, the target branch's index in the flattened scores,
    each feature's weight row, and the eight unnormalised scores (exponentiated logits).
    """
    token_idx_by_level = [np.arange(len(tokens))]
    slots_by_level = [tree.token_seats.take(tokens)]
    while len(slots_by_level[-1]):
        parent_slots = tree.class_seats.take(slots_by_level[-1] // BRANCHES)
        non_root_idx = np.flatnonzero(parent_slots >= 0)
        token_idx_by_level.append(token_idx_by_level[-1].take(non_root_idx))
        slots_by_level.append(parent_slots.take(non_root_idx))
    token_idx = np.concatenate(token_idx_by_level)
    slots = np.concatenate(slots_by_level).astype(np.int64)
    class_ids = slots // BRANCHES
    # Classes near the root have adjacent ids, so a context's rows share cache lines.
    weight_rows = features.astype(np.int64).take(token_idx, axis=1)
    weight_rows += class_ids
    weight_rows &= len(weights) - 1
    exp_logits = np.empty((len(slots), BRANCHES), np.float32)
    # Use batches small enough for the accumulated logits to stay in the CPU cache.
    for start in range(0, len(slots), _CHOICES_PER_BATCH):
        batch = slice(start, start + _CHOICES_PER_BATCH)
        logits = tree.log_shares.take(class_ids[batch], axis=0)
        for feature_rows in weight_rows:
            logits += weights.take(feature_rows[batch], axis=0)
        np.exp(np.clip(logits, -80, 80, out=logits), out=exp_logits[batch])
    target_idx = (np.arange(len(slots)) - class_ids) * BRANCHES + slots
    return token_idx, target_idx, weight_rows, exp_logits
