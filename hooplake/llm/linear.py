"""Linear models over sparse features, fitted on a sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import to_list_array, owners

SPARSE_ROW_SCHEMA = "array<struct<feature: int, value: float>>"

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows in coordinate (COO) format, with entries sorted by row."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def counting(cls, count: int, row: np.ndarray, feature: np.ndarray) -> SparseRows:
        """Build a count matrix from (row, feature) occurrences."""
        packed_indices, counts = np.unique(row << 32 | feature, return_counts=True)
        return cls(count, packed_indices >> 32, packed_indices & 0xFFFFFFFF, counts)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseRows:
        """Build a matrix from an Arrow column of type `SPARSE_ROW_SCHEMA`."""
        rows = column.combine_chunks()
        feature, value = (field.to_numpy() for field in rows.flatten().flatten())
        return cls(
            len(rows),
            owners(rows.value_lengths().to_numpy()),
            feature.astype(np.int64),
            value,
        )

    def to_arrow(self) -> pa.Array:
        """Convert the matrix to an Arrow column of type `SPARSE_ROW_SCHEMA`."""
        entries = pa.record_batch(
            {
                "feature": self.feature.astype(np.int32),
                "value": self.value.astype(np.float32),
            }
        )
        return to_list_array(
            np.bincount(self.row, minlength=self.count), entries.to_struct_array()
        )

    def thinned(self, num_copies: int, dropout: float) -> SparseRows:
        """Stack `num_copies` copies of the matrix, applying feature dropout to all but the first."""
        keep_mask = (
            np.random.default_rng(0).random((num_copies, len(self.row))) >= dropout
        )
        keep_mask[0] = True
        copy_idx, entry_idx = np.nonzero(keep_mask)
        row = copy_idx * self.count + self.row[entry_idx]
        return SparseRows(
            num_copies * self.count, row, self.feature[entry_idx], self.value[entry_idx]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.row, self.value * weights[self.feature], self.count)


@dataclass(frozen=True)
class CumulativeLink:
    """P(grade > k) = sigmoid(weights . x - thresholds[k]), with shared weights and increasing thresholds.

    This is McCullagh's proportional odds model. With two grades it reduces to logistic regression.
    """

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        features: int,
        l1: float = 0,
        l2: float = 0,
    ) -> CumulativeLink:
        """Maximise the penalised likelihood. `targets[i, k]` is the probability that row i has grade k.

        An all-zero row adds a pseudocount of 0.5 per grade, so thresholds stay finite for unobserved grades.
        """
        rows = SparseRows(rows.count + 1, rows.row, rows.feature, rows.value)
        targets = np.vstack([targets, np.full(targets.shape[1], 0.5)])
        inner_counts = targets[:, 1:-1].sum(axis=0)
        # Precondition by rescaling the parameters, so frequent and rare features have similar curvature.
        sum_squares = np.bincount(
            rows.feature, np.square(rows.value, dtype=np.float64), features
        )
        scale = 1 / np.sqrt(
            1 + np.append(sum_squares, np.full(targets.shape[1] - 1, rows.count)) / 100
        )

        def build_model(params: np.ndarray) -> CumulativeLink:
            weights, first_threshold, log_gaps = np.split(
                params * scale, [features, features + 1]
            )
            return cls(weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps))))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            # P(grade = k) = P(grade > k - 1) * P(grade <= k) * (1 - exp(-gap between their thresholds)).
            model = build_model(params)
            margins = model._margins(rows)
            gaps = np.diff(model.thresholds)
            nll_le = np.logaddexp(0, margins)
            nll_gt = np.logaddexp(0, -margins)
            smooth_abs = np.hypot(model.weights, 0.01)
            loss = (
                targets[:, :-1] * nll_le + targets[:, 1:] * nll_gt
            ).sum() - inner_counts @ np.log(-np.expm1(-gaps))
            loss += l1 * smooth_abs.sum() + l2 / 2 * model.weights @ model.weights

            margin_grad = targets[:, :-1] * np.exp(-nll_gt) - targets[:, 1:] * np.exp(
                -nll_le
            )
            weight_grad = np.bincount(
                rows.feature, rows.value * margin_grad.sum(axis=1)[rows.row], features
            )
            weight_grad = weight_grad + (l1 / smooth_abs + l2) * model.weights
            increment_grad = np.cumsum(-margin_grad.sum(axis=0)[::-1])[::-1]
            log_gap_grad = (increment_grad[1:] - inner_counts / np.expm1(gaps)) * gaps
            return (
                loss,
                np.concatenate([weight_grad, increment_grad[:1], log_gap_grad]) * scale,
            )

        with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
            return build_model(_minimise(loss_and_gradient, np.zeros(len(scale))))

    def exceedance(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k. Summing over k gives the expected grade."""
        return np.exp(-np.logaddexp(0, -self._margins(rows)))

    def _margins(self, rows: SparseRows) -> np.ndarray:
        return rows.dot(self.weights)[:, None] - self.thresholds


def bounded_sample(
    df: DataFrame, limit: int, total_rows: int, *columns: Column | str
) -> DataFrame:
    """Select `columns` from a deterministic sample of at most `limit` rows, taking those with the lowest hashes.

    A hash cutoff based on `total_rows` filters rows during the scan, so only about `limit` rows are sorted.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(1 << 53)
    candidates = df.filter(sample_key * total_rows < 1.2 * limit + 100).select(
        *columns, sample_key.alias("draw")
    )
    return candidates.orderBy("draw").limit(limit).drop("draw")


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(500):
        step = -_apply_inverse_hessian(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step = step / 2
            if np.abs(step).max() < 1e-12:
                return params
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement < 1e-7 * abs(loss):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
