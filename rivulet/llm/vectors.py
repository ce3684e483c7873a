"""Vectors in Arrow list columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_rows(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that hold exactly `size` finite components, and these components as doubles."""
    fits = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(fits, pa.int64())).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(-1, size)
    finite = np.isfinite(matrix).all(axis=1)
    return fits[finite], matrix[finite]


def scaled_integers(matrix: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(scale * component) as 64-bit integers; values beyond `limit` in size count as `limit`."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * matrix), -limit, limit).astype(np.int64)
