"""Numerical routines that run inside Spark tasks on pre-aggregated data.

This module has no floorsmith imports and is pickled by value with the tasks, so executors need
NumPy and pandas but do not need this package installed.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_SCALE = 1e9
MAX_DENSE_TERMS = 2000


def as_list_array(table: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(table) + 1) * table.shape[1], table.ravel()
    )


class WeightMatrices:
    """A policy's weights as one matrix per feature, with a row per code and a column per action.

    ``codes`` holds the sorted codes for the intercept, followed by those for each feature.
    """

    def __init__(
        self, weights: pd.DataFrame, actions: pd.DataFrame, codes: dict[str, np.ndarray]
    ):
        sorted_actions = actions.sort_values("action")
        self.actions = sorted_actions["action"].to_numpy(np.int64)
        self.floors = sorted_actions["upr"].to_numpy(float)
        self.codes = codes
        self._intercepts, *self._matrices = (
            weights[weights["feature"] == feature]
            .pivot_table("weight", index="code", columns="action", aggfunc="sum")
            .reindex(index=feature_codes, columns=self.actions)
            .to_numpy(float, na_value=0.0)
            .copy(order="C")
            for feature, feature_codes in codes.items()
        )

    def scores(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Score every action for each row, given one column of codes per feature."""
        return np.rint(self._add(self._intercepts, columns, 0) * SCORE_SCALE) + 0.0

    def best_for_pairs(
        self, leading: Sequence[np.ndarray], trailing: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best action, its floor and its cost over the cross join of two feature groups.

        Each result has shape (rows of trailing codes, rows of leading codes).
        """
        partial_scores = self._add(self._intercepts, leading, 0)
        best_indices, min_scores = [], []
        for codes in zip(*trailing):
            scores = np.rint(
                self._add(partial_scores, codes, len(leading)) * SCORE_SCALE
            )
            best_indices.append(scores.argmin(axis=1))
            min_scores.append(scores[np.arange(len(scores)), best_indices[-1]])
        best = np.array(best_indices)
        return (
            self.actions[best],
            self.floors[best],
            np.array(min_scores) / SCORE_SCALE + 0.0,
        )

    def _add(
        self, total: np.ndarray, columns: Sequence[np.ndarray], offset: int
    ) -> np.ndarray:
        known_codes = list(self.codes.values())[1 + offset :]
        for column, feature_codes, matrix in zip(
            columns, known_codes, self._matrices[offset:]
        ):
            total = total + matrix[np.searchsorted(feature_codes, column)]
        return total


class NormalEquations:
    """``X'WX`` and ``X'Wy`` for a weighted least-squares problem, built from sparse entries.

    ``entries`` holds ``importance``, ``weighted_cost`` and ``examples`` summed over the examples
    containing both terms ``row`` and ``col``, where ``row <= col``. Every example contains the
    intercept (term 0), so the entries in row 0 are per-term totals and also give the diagonal.
    """

    def __init__(self, entries: pd.DataFrame):
        row, col, values = (
            entries[name].to_numpy() for name in ("row", "col", "importance")
        )
        order = np.lexsort((col, row))
        intercept_row = order[row[order] == 0]
        off_diag = order[row[order] != col[order]]
        self.terms = col[intercept_row]
        self.examples = entries["examples"].to_numpy()[intercept_row]
        self.target = entries["weighted_cost"].to_numpy()[intercept_row]
        self.diagonal = values[intercept_row]
        self._rows = np.searchsorted(
            self.terms, np.concatenate([row[off_diag], col[off_diag]])
        )
        self._cols = np.roll(self._rows, len(off_diag))
        self._values = np.tile(values[off_diag], 2)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply ``X'WX`` by a weight vector."""
        products = self._values * weights[self._cols]
        return self.diagonal * weights + np.bincount(
            self._rows, products, len(self.terms)
        )

    def solve(
        self, rhs: np.ndarray, penalties: np.ndarray, active: np.ndarray | None = None
    ) -> np.ndarray:
        """Solve ``(X'WX + diag(penalties)) w = rhs`` for the active terms; other weights are 0."""
        num_terms = len(self.terms)
        active = np.ones(num_terms, bool) if active is None else active
        if num_terms > MAX_DENSE_TERMS:
            return conjugate_gradient(
                lambda weights: active * (self.times(weights) + penalties * weights),
                active * rhs,
                self.diagonal + penalties,
            )
        matrix = np.diag(self.diagonal + penalties)
        matrix[self._rows, self._cols] = self._values
        weights = np.zeros(num_terms)
        weights[active] = np.linalg.solve(matrix[np.ix_(active, active)], rhs[active])
        return weights

    def solve_near(self, start: np.ndarray, stiffness: float) -> np.ndarray:
        """Solve for the weights with an L2 penalty of ``stiffness`` on deviation from ``start``."""
        penalties = np.full(len(self.terms), stiffness)
        return start + self.solve(self.target - self.times(start), penalties)


def conjugate_gradient(
    times: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system by Jacobi-preconditioned conjugate gradient.

    ``times`` computes the matrix-vector product.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.astype(float)
    direction = residual / diagonal
    norm_sq = residual @ direction
    tolerance = norm_sq * 1e-26
    for _ in range(10 * len(rhs) + 100):
        if norm_sq <= tolerance:
            return solution
        product = times(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the least-squares solution did not converge")


def fit_isotonic_decreasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted non-increasing isotonic regression by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        length = 1
        while pools and pools[-1][0] < mean:
            last_mean, last_weight, last_length = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight = weight + last_weight
            length = length + last_length
        pools.append((mean, weight, length))
    means, _, lengths = zip(*pools)
    return np.repeat(means, lengths)
