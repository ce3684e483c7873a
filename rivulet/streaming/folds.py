"""Vectorised folds shared by the streaming state functions.

Each takes the rows of one key in order plus the state carried from earlier micro-batches,
and returns per-row results and the new state. They use numpy accumulations, which run left
to right, so a double sum equals the sequential sum in arrival order.
"""

from __future__ import annotations

import numpy as np


def running_max(values: np.ndarray, prior: float | None) -> np.ndarray:
    """Running maximum with NaN above every number, continuing from `prior` (None: no rows yet)."""
    nan = np.isnan(values)
    base = np.where(nan, -np.inf, values)
    if prior is not None:
        base = np.concatenate([[(-np.inf if np.isnan(prior) else prior)], base])
        nan = np.concatenate([[bool(np.isnan(prior))], nan])
    acc = np.maximum.accumulate(base)
    seen_nan = np.logical_or.accumulate(nan)
    out = np.where(seen_nan, np.nan, acc)
    return out[1:] if prior is not None else out


def same_double(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Element-wise equality where two NaN are equal."""
    return (a == b) | (np.isnan(a) & np.isnan(b))


def running_sum_count(values: np.ndarray, prior_sum: float, prior_count: int):
    """Sequential running sum and count continuing from the prior state."""
    sums = np.add.accumulate(np.concatenate([[prior_sum], values]))[1:]
    counts = prior_count + np.arange(1, len(values) + 1, dtype=np.int64)
    return sums, counts
