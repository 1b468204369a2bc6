"""Sparse logistic regression with a logit pairing penalty."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-3


class Entries(NamedTuple):
    """The nonzero entries of a sparse matrix in coordinate (COO) format, ordered by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def minus(self, other: "Entries") -> "Entries":
        """Subtract ``other`` from this matrix element-wise."""
        coords = np.concatenate([np.column_stack(self[:2]), np.column_stack(other[:2])])
        unique_coords, inverse = np.unique(coords, axis=0, return_inverse=True)
        values = np.bincount(
            inverse.ravel(), np.concatenate([self.values, -other.values])
        )
        return Entries(*unique_coords[values != 0].T, values[values != 0])

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values for each of the ``n_columns`` columns."""
        order = np.argsort(self.columns, kind="stable")
        split_indices = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], split_indices),
                np.split(self.values[order], split_indices),
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_paired_logistic(
    features: Entries,
    labels: np.ndarray,
    pair_diffs: Entries,
    n_sparse: int,
    n_free: int,
    pairing: float,
    lasso: float,
    ridge: float,
) -> np.ndarray:
    """Fit weights that minimise ``log loss + pairing * |pair_diffs @ w|**2 + lasso * |w|_1 + ridge * |w|**2``.

    The first ``n_sparse`` weights are constrained to be non-negative so that benign words cannot offset toxic
    ones; the remaining ``n_free`` have no L1 penalty. The objective is strictly convex. Coordinate descent
    takes Newton steps, halving them to avoid overshooting, and stops when all updates are within tolerance.
    """
    n_features = n_sparse + n_free
    weights = np.zeros(n_features)
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(pair_diffs.rows.max(initial=-1) + 1)
    columns = list(
        zip(features.by_column(n_features), pair_diffs.by_column(n_features))
    )

    def update_coordinate(column: int) -> float:
        (rows, values), (pairs, diffs) = columns[column]
        weight = weights[column]
        is_sparse = column < n_sparse
        penalty_hessian = 2 * (pairing * diffs @ diffs + ridge)
        penalty_grad = (
            2 * (pairing * diffs @ logit_diffs[pairs] + ridge * weight)
            + lasso * is_sparse
        )

        def gradient_at(step: float) -> float:
            return (
                values @ (sigmoid(logits[rows] + step * values) - labels[rows])
                + penalty_grad
                + penalty_hessian * step
            )

        probs = sigmoid(logits[rows])
        initial_grad = gradient_at(0.0)
        step = -initial_grad / (values**2 @ (probs * (1 - probs)) + penalty_hessian)
        step = max(step, -weight) if is_sparse else step
        while step and gradient_at(step) / initial_grad < -0.5:
            step /= 2
        weights[column] += step
        logits[rows] += step * values
        logit_diffs[pairs] += step * diffs
        return abs(step)

    while (
        max(update_coordinate(column) for column in reversed(range(n_features)))
        > _TOLERANCE
    ):
        # Most weights stay at zero, so converge on the active set before the next full pass.
        while (
            max(
                (update_coordinate(column) for column in np.flatnonzero(weights)),
                default=0,
            )
            > _TOLERANCE
        ):
            continue
    return weights
