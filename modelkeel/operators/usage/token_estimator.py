"""Lightweight token count estimation using a linear model with one weight per byte value."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, fill_null
from modelkeel.operators.core.matrices import sum_matrices

BYTE_VALUES = 256


def fit_byte_weights(df: DataFrame, text_col: str, token_count_col: str) -> np.ndarray:
    """Fit per-byte weights that predict a text's token count, using non-negative least squares.

    The normal equations are accumulated in a single pass over rows with a known token count. The
    size of the resulting system is independent of the number of rows.
    """

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        counts = _byte_counts(batch[text_col])
        return counts.T @ np.column_stack([counts, batch[token_count_col].to_numpy()])

    training_df = df.select(text_col, token_count_col).dropna()
    augmented_matrix = sum_matrices(
        training_df, compute_normal_equations, (BYTE_VALUES, BYTE_VALUES + 1)
    )
    return _solve_nnls(augmented_matrix[:, :-1], augmented_matrix[:, -1])


def estimated_tokens(text_col: ColumnOrName, weights: np.ndarray) -> Column:
    """Estimate the token count as the rounded sum of byte weights, capped at the byte length."""

    def estimate_batch(texts: pa.Array) -> pa.Array:
        counts = _byte_counts(texts)
        estimates = np.minimum(
            np.rint(np.round(counts @ weights, 9)), counts.sum(axis=1)
        )
        return pa.array(estimates.astype(np.int64))

    return F.arrow_udf(estimate_batch, "bigint")(fill_null(text_col, ""))


def _byte_counts(texts: pa.Array) -> np.ndarray:
    """Compute a byte histogram for each text directly from the Arrow buffers."""
    encoded = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = encoded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[encoded.offset :][
        : len(texts) + 1
    ]
    bin_indices = np.repeat(np.arange(len(texts)) * BYTE_VALUES, np.diff(offsets))
    bin_indices += np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    counts = np.bincount(bin_indices, minlength=len(texts) * BYTE_VALUES)
    return counts.reshape(-1, BYTE_VALUES).astype(float)


def _solve_nnls(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly with the Lawson-Hanson (1974) active-set method.

    A small ridge penalty towards the best uniform weight makes the solution unique, so unseen
    bytes default to that weight. Each iteration strictly decreases the loss, which prevents
    cycling and guarantees termination.
    """
    uniform_weight = max(moments.sum(), 0) / max(gram.sum(), 1)
    ridge_penalty = 1e-9 * np.maximum(gram.diagonal(), 1)
    gram, moments = (
        gram + np.diag(ridge_penalty),
        moments + ridge_penalty * uniform_weight,
    )

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ (gram @ weights - 2 * moments)

    best_weights = _optimize_free_weights(
        gram, moments, np.full(BYTE_VALUES, uniform_weight), np.ones(BYTE_VALUES, bool)
    )
    while True:
        is_free = best_weights > 0
        is_free[np.where(is_free, -np.inf, moments - gram @ best_weights).argmax()] = (
            True
        )
        candidate_weights = _optimize_free_weights(gram, moments, best_weights, is_free)
        if compute_loss(candidate_weights) >= compute_loss(best_weights):
            return best_weights
        best_weights = candidate_weights


def _optimize_free_weights(
    gram: np.ndarray, moments: np.ndarray, weights: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Optimize the free weights, fixing at 0 any that reach the non-negativity bound."""
    while True:
        solution = np.zeros(len(weights))
        solution[is_free] = np.linalg.solve(
            gram[np.ix_(is_free, is_free)], moments[is_free]
        )
        blocking_indices = np.flatnonzero(solution < 0)
        if not len(blocking_indices):
            return solution
        step_sizes = weights[blocking_indices] / (
            weights[blocking_indices] - solution[blocking_indices]
        )
        weights = np.maximum(weights + step_sizes.min() * (solution - weights), 0)
        is_free = is_free & (
            np.arange(len(weights)) != blocking_indices[step_sizes.argmin()]
        )
