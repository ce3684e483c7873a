"""Carrying doubles through pandas without losing NaN.

Arrow hands NaN and null to pandas both as NaN, and turns NaN returned from pandas into null.
Before a pandas function, a double column is split into a finite-or-infinite value and a kind
(0 number, 1 NaN, 2 null); after it, the two are joined back in a native projection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER, NAN, NULL = 0, 1, 2


def kind_col(name: str) -> str:
    return f"_kind_{name}"


def split_column(df: DataFrame, name: str) -> DataFrame:
    c = F.col(name)
    kind = F.when(c.isNull(), F.lit(NULL)).when(F.isnan(c), F.lit(NAN)).otherwise(F.lit(NUMBER))
    return df.withColumn(kind_col(name), kind).withColumn(name, F.when(kind == NUMBER, c).otherwise(F.lit(0.0)))


def join_column(df: DataFrame, name: str) -> DataFrame:
    k = F.col(kind_col(name))
    value = F.when(k == NULL, F.lit(None).cast("double")).when(k == NAN, F.lit(float("nan"))).otherwise(F.col(name))
    return df.withColumn(name, value).drop(kind_col(name))


def read(pdf: pd.DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    """(values with NaN restored, null mask) of a split column in a pandas frame."""
    kind = pdf[kind_col(name)].to_numpy()
    vals = pdf[name].to_numpy(dtype=float).copy()
    vals[kind == NAN] = np.nan
    return vals, kind == NULL


def write(values: np.ndarray, null: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(value, kind) arrays for returning doubles from pandas."""
    values = np.asarray(values, dtype=float)
    kind = np.where(np.isnan(values), NAN, NUMBER)
    if null is not None:
        kind = np.where(null, NULL, kind)
    return np.where(kind == NUMBER, values, 0.0), kind.astype(np.int32)


def pack(x: float | None) -> tuple[float, int]:
    """A scalar double as (value, kind) for keeping in streaming state."""
    if x is None:
        return 0.0, NULL
    if x != x:
        return 0.0, NAN
    return float(x), NUMBER


def unpack(value: float, kind: int) -> float | None:
    if kind == NULL:
        return None
    if kind == NAN:
        return float("nan")
    return float(value)
