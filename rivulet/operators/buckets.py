"""Per-key ordered buckets of bounded row count: the cut that keeps hot keys from landing in one task.

Operators that need a key's rows in order (running values, OVER frames) partition by (key, bucket)
instead of key. A key with at most `target_rows` rows keeps one bucket. The rows of a larger key are
cut at quantiles of its order column, so that buckets hold about `target_rows` rows however unevenly
the values lie: one outlier does not stretch a bucket. Only rows with equal order values stay
together in any case.

There are at most (rows of the table / target_rows) larger keys. Their cut points form a small table that is
checkpointed (quantile sketches may differ from run to run) and joined to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.config import checkpoint_root

DEFAULT_TARGET_ROWS = 1_000_000
# Cut points up to which their table is broadcast: at most 8 bytes each, and a key for every two or more.
BROADCAST_CUTS = 4_000_000
# Error of a quantile's rank, as a share of the rows between two quantiles.
RANK_ERROR = 0.05
MOST = 2**63 - 1


def with_buckets(
    df: DataFrame,
    keys: list[str],
    order: str,
    target_rows: int = DEFAULT_TARGET_ROWS,
    reach: int | None = None,
) -> DataFrame:
    """Add `_b`, the number of the row's bucket within its key; it rises with `order`, a BIGINT column.

    With `reach`, also add `_until`, the bucket that holds the value `order + reach`.
    """
    checkpoint_root(df.sparkSession)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    many, largest = sizes.agg(F.count_if(F.col("_n") > target_rows), F.max("_n")).first()
    if not many:
        return df.select("*", F.lit(0).alias("_b"), *([] if reach is None else [F.lit(0).alias("_until")]))
    sizes = sizes.where(F.col("_n") > target_rows).checkpoint()
    # Quantiles fine enough for the largest key; smaller ones use every second, third, ... of them.
    parts = 1 << (2 * largest // target_rows).bit_length()
    points = F.percentile_approx(order, [i / parts for i in range(1, parts)], int(parts / RANK_ERROR))
    every = F.greatest(F.lit(1), F.floor(F.lit(parts * target_rows) / F.first("_n")))
    large = df.select(*keys, order).join(F.broadcast(sizes) if many <= BROADCAST_CUTS else sizes, keys)
    cuts = large.groupBy(*keys).agg(points.alias("_points"), every.alias("_every"))
    used = F.array_distinct(F.filter("_points", lambda _, i: (i + 1) % F.col("_every") == 0))
    cuts = cuts.select(*keys, used.alias("_cuts")).checkpoint()
    total = cuts.agg(F.sum(F.size("_cuts") + 1)).first()[0]
    rows = df.join(F.broadcast(cuts) if total <= BROADCAST_CUTS else cuts, keys, "left")
    value = F.col(order)
    buckets = [_count_up_to(F.col("_cuts"), value, parts).alias("_b")]
    if reach is not None:
        end = F.when(value > F.lit(MOST - reach), F.lit(MOST)).otherwise(value + F.lit(reach))
        buckets.append(_count_up_to(F.col("_cuts"), end, parts).alias("_until"))
    return rows.select(*df.columns, *buckets)


def _count_up_to(cuts: Column, value: Column, most: int) -> Column:
    """How many of the rising `cuts` (fewer than `most`, a power of two) are at most `value`: a binary search.
    0 without cuts."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length() - 1))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) <= value, step).otherwise(0))
    return F.when(cuts.isNull(), 0).otherwise(found)
