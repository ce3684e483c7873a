"""Keyed state functions for `applyInPandasWithState`.

Every function receives all rows of one key in the current micro-batch, sorts them by the
order columns (arrival order), folds them onto the state kept from earlier micro-batches and
emits its rows. Because the fold is exact in arrival order, results do not depend on how
arrivals are cut into micro-batches, and a restart from the checkpoint continues the state.

A call per key is slow for many keys. The per-batch updates at the end of this module therefore have no state
function: the batch operators compute them in every micro-batch (`rivulet.streaming.updates`).

Doubles cross into pandas as (value, kind) pairs (see `rivulet.streaming.doubles`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.relational import LOWEST_DOUBLE, entering_value
from rivulet.streaming import doubles, folds
from rivulet.streaming.updates import Aggregate, Top2, Updates

K = doubles.kind_col


def _in_order(pdf: pd.DataFrame, order: list[str]) -> bool:
    """Whether rows are already sorted by the order columns (checked for up to two columns)."""
    a = pdf[order[0]].to_numpy()
    if len(order) == 1:
        return bool(np.all(a[1:] >= a[:-1]))
    if len(order) == 2:
        b = pdf[order[1]].to_numpy()
        return bool(np.all((a[1:] > a[:-1]) | ((a[1:] == a[:-1]) & (b[1:] >= b[:-1]))))
    return False


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    """All rows of the key in this micro-batch, in arrival order."""
    parts = list(chunks)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    if _in_order(pdf, order):
        return pdf.reset_index(drop=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def _types(df: DataFrame, cols: list[str]) -> str:
    t = dict(df.dtypes)
    return ", ".join(f"`{c}` {t[c]}" for c in cols)


def _apply(df, key, value, fn, out_schema, state_schema, out_doubles, mode="append") -> DataFrame:
    prepared = doubles.split_column(df, value) if value else df
    out = prepared.groupBy(key).applyInPandasWithState(
        fn, out_schema, state_schema, mode, GroupStateTimeout.NoTimeout
    )
    for name in out_doubles:
        out = doubles.join_column(out, name)
    return out


def _input(df: DataFrame, order: list[str], key: str, value: str) -> DataFrame:
    return df.where(df[key].isNotNull() & df[value].isNotNull()).select(*order, key, value)


# --- changelogs ---------------------------------------------------------------------------


def drop_dominated(df: DataFrame, order: list[str], key: str, value: str) -> DataFrame:
    """Drop rows that cannot raise their key's running maximum, before the shuffle.

    Within each partition a row is dropped when an earlier row of the same key in that
    partition, in arrival order, is at least as large (NaN above every number). Such a row is at
    or below the key's maximum whatever other partitions hold, so the maximum's changelog is
    unchanged, while a hot key ships only its record-setting rows. Maxima are carried from one
    Arrow batch to the next only when the next batch lies wholly after the rows seen so far;
    otherwise the carry restarts, which only keeps more rows.
    `value` must be split into value and kind (`doubles.split_column`).
    """
    kind = K(value)
    schema = df.schema

    def keep_candidates(batches):
        # Greatest (is NaN, value) seen so far per key in this partition.
        empty = pd.DataFrame({key: pd.Series([], dtype=object), "_nan": pd.Series([], dtype=bool),
                              "_v": pd.Series([], dtype=float)})
        carried, last_seen = empty, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
            first = tuple(pdf[order].iloc[0])
            if last_seen is not None and not first > last_seen:
                carried = empty
            last_seen = tuple(pdf[order].iloc[-1])
            rows = pd.DataFrame({
                key: pdf[key].to_numpy(),
                "_nan": (pdf[kind] == doubles.NAN).to_numpy(),
                "_v": np.where(pdf[kind] == doubles.NAN, -np.inf, pdf[value].to_numpy(dtype=float)),
                "_row": np.arange(len(pdf)),
            })
            both = pd.concat([carried.assign(_row=-1), rows], ignore_index=True)
            g = both.groupby(key, sort=False)
            both["_cnan"] = g["_nan"].cummax()
            both["_cv"] = g["_v"].cummax()
            g = both.groupby(key, sort=False)
            first = (g.cumcount() == 0).to_numpy()
            prev_nan = g["_cnan"].shift(1, fill_value=False).to_numpy(dtype=bool)
            prev_v = g["_cv"].shift(1, fill_value=-np.inf).to_numpy(dtype=float)
            raises = ~prev_nan & (both["_nan"].to_numpy(dtype=bool) | (both["_v"].to_numpy(dtype=float) > prev_v))
            keep = (first | raises) & (both["_row"].to_numpy() >= 0)
            last = both.groupby(key, sort=False).tail(1)
            carried = pd.DataFrame({key: last[key].to_numpy(), "_nan": last["_cnan"].to_numpy(dtype=bool),
                                    "_v": last["_cv"].to_numpy(dtype=float)})
            yield pdf.iloc[both["_row"].to_numpy()[keep]]

    return df.mapInPandas(keep_candidates, schema)


def max_changelog_stream(df: DataFrame, order: list[str], key: str = "id", value: str = "temperature",
                         inserts_only: bool = False) -> DataFrame:
    """Changelog of the running maximum per key (NaN greatest): order columns, step, is_insert,
    key, max_temperature. With `inserts_only`, only the insertions (the successive maxima).

    Rows dominated inside their partition are dropped before the shuffle (`drop_dominated`).
    """
    src = _input(df, order, key, value)

    def fold(k, chunks, state: GroupState):
        pdf = _rows(chunks, order)
        vals, _ = doubles.read(pdf, value)
        prior = doubles.unpack(*state.get) if state.exists else None
        cur = folds.running_max(vals, prior)
        prev = np.concatenate([[np.nan if prior is None else prior], cur[:-1]])
        first = np.zeros(len(cur), dtype=bool)
        first[0] = prior is None
        changed = first | ~folds.same_double(cur, prev)
        state.update(doubles.pack(cur[-1]))
        parts = []
        if not inserts_only:
            keep = changed & ~first
            v, kd = doubles.write(prev[keep])
            parts.append(pdf.loc[keep, order].assign(step=0, is_insert=False, max_temperature=v, **{K("max_temperature"): kd}))
        v, kd = doubles.write(cur[changed])
        parts.append(pdf.loc[changed, order].assign(step=1, is_insert=True, max_temperature=v, **{K("max_temperature"): kd}))
        out = pd.concat(parts, ignore_index=True)
        out[key] = k[0]
        yield out[[*order, "step", "is_insert", key, "max_temperature", K("max_temperature")]]

    prepared = drop_dominated(doubles.split_column(src, value), order, key, value)
    out = prepared.groupBy(key).applyInPandasWithState(
        fold,
        f"{_types(src, order)}, step int, is_insert boolean, `{key}` string, max_temperature double, {K('max_temperature')} int",
        "max double, max_kind int",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return doubles.join_column(out, "max_temperature")


def avg_changelog_stream(df: DataFrame, order: list[str], key: str = "id", value: str = "temperature") -> DataFrame:
    """Changelog of the running average per key; the sum is added sequentially in arrival order
    and an unchanged average (NaN equal to NaN) emits nothing."""
    src = _input(df, order, key, value)

    def fold(k, chunks, state: GroupState):
        pdf = _rows(chunks, order)
        vals, _ = doubles.read(pdf, value)
        if state.exists:
            sv, sk, n0, av, ak = state.get
            s0, a0 = doubles.unpack(sv, sk), doubles.unpack(av, ak)
        else:
            s0, n0, a0 = 0.0, 0, np.nan
        sums, counts = folds.running_sum_count(vals, s0, n0)
        avg = sums / counts
        prev = np.concatenate([[a0], avg[:-1]])
        first = np.zeros(len(avg), dtype=bool)
        first[0] = n0 == 0
        changed = first | ~folds.same_double(avg, prev)
        keep = changed & ~first
        state.update((*doubles.pack(sums[-1]), int(counts[-1]), *doubles.pack(avg[-1])))
        rv, rk = doubles.write(prev[keep])
        iv, ik = doubles.write(avg[changed])
        out = pd.concat([
            pdf.loc[keep, order].assign(step=0, is_insert=False, avg_temperature=rv, **{K("avg_temperature"): rk}),
            pdf.loc[changed, order].assign(step=1, is_insert=True, avg_temperature=iv, **{K("avg_temperature"): ik}),
        ], ignore_index=True)
        out[key] = k[0]
        yield out[[*order, "step", "is_insert", key, "avg_temperature", K("avg_temperature")]]

    return _apply(
        src, key, value, fold,
        f"{_types(src, order)}, step int, is_insert boolean, `{key}` string, avg_temperature double, {K('avg_temperature')} int",
        "sum double, sum_kind int, cnt long, avg double, avg_kind int",
        ["avg_temperature"],
    )


# --- per-batch updates ---------------------------------------------------------------------


def max_updates_stream(df: DataFrame, key: str = "id", value: str = "temperature", batch: str = "batch") -> Updates:
    """After each arrival batch, the running maximum of every key seen in it (NaN greatest,
    null while the key has no non-null value)."""
    values = Aggregate({"max_temperature": F.max})
    return Updates(df.select(batch, key, F.col(value).alias("max_temperature")), batch, key, values, ["max_temperature"])


def avg_updates_stream(df: DataFrame, key: str = "id", value: str = "temperature", batch: str = "batch") -> Updates:
    """After each arrival batch, count and average of the non-null values of every key seen in it."""
    known = F.col(value).isNotNull().cast("long").alias("cnt")
    average = (F.col("total") / F.col("cnt")).alias("avg_temperature")
    values = Aggregate({"total": F.sum, "cnt": F.sum})
    return Updates(df.select(batch, key, F.col(value).alias("total"), known), batch, key, values, ["cnt", average])


def top2_updates_stream(df: DataFrame, key: str = "id", value: str = "temperature", batch: str = "batch") -> Updates:
    """After each arrival batch, the current (rank, temp) pair of every key seen in it."""
    pairs = F.array(*(F.struct(F.lit(rank).alias("rank"), F.col(name).alias("temp")) for rank, name in ((1, "first"), (2, "second"))))
    rows = df.select(batch, key, entering_value(F.col(value)).alias("first"), F.lit(LOWEST_DOUBLE).alias("second"))
    return Updates(rows, batch, key, Top2(), [F.inline(pairs)])


def count_updates_stream(tokens: DataFrame, key: str = "word", batch: str = "batch") -> Updates:
    """After each arrival batch, the running count of every key seen in it."""
    return Updates(tokens.select(batch, key, F.lit(1).cast("long").alias("count")), batch, key, Aggregate({"count": F.sum}), ["count"])
