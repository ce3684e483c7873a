"""Retract-and-insert changelogs of running per-key aggregates, computed in batch.

A changelog row is (order columns, step, is_insert, key, values): for each input row that
changes its key's result, the retraction of the previous result (is_insert false) precedes the
insertion of the new one. Applying the changelog in order leaves the final aggregate.

Running maximum and top-2 are associative, so they use a two-level scan: rows are cut into
seq-range buckets of bounded row count (`rivulet.operators.buckets`), and a
key's running value inside each bucket is combined with the summary of all its earlier
buckets. No task ever holds all rows of a hot key. The running average is
defined as a left-to-right double sum in seq order, which only a sequential pass reproduces
bit for bit, so it is one ordered window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.buckets import DEFAULT_TARGET_ROWS, with_buckets
from rivulet.operators.relational import LOWEST_DOUBLE, entering_value, top2_pairs

UNB = Window.unboundedPreceding


def changelog_input(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Rows that feed a changelog: non-null key and non-null value."""
    return readings.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def _emit(order: list[str], rows: list[tuple[Column, int, bool, list[Column]]]) -> Column:
    """Array of changelog structs, keeping those whose condition holds."""
    items = [
        F.when(cond, F.struct(F.lit(step).alias("step"), F.lit(ins).alias("is_insert"), *vals))
        for cond, step, ins, vals in rows
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def max_changelog(
    readings: DataFrame,
    order: str = "seq",
    key: str = "id",
    value: str = "temperature",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Changelog of the running maximum per key (NaN above every number).

    Columns: order, step, is_insert, key, max_temperature. A row at or below the maximum emits
    nothing; a key's first row emits only its insertion.
    """
    rows = with_buckets(changelog_input(readings, key, value).select(order, key, value), [key], order, target_rows)
    w = Window.partitionBy(key, "_b").orderBy(order)
    local = rows.select(
        order,
        key,
        "_b",
        F.max(value).over(w.rowsBetween(UNB, 0)).alias("_cur"),
        F.max(value).over(w.rowsBetween(UNB, -1)).alias("_prev"),
    )
    # Bucket maxima straight from the input: partial aggregation, so only one small row per
    # (key, bucket) and task is shuffled for the carry.
    totals = rows.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
    carry = totals.select(
        key, "_b", F.max("_bmax").over(Window.partitionBy(key).orderBy("_b").rowsBetween(UNB, -1)).alias("_carry")
    )
    j = local.join(carry, [key, "_b"])
    cur = F.greatest(F.col("_cur"), F.col("_carry"))
    prev = F.greatest(F.col("_prev"), F.col("_carry"))
    changes = j.select(order, key, cur.alias("_new"), prev.alias("_old")).where(~F.col("_new").eqNullSafe(F.col("_old")))
    events = _emit(
        [order],
        [
            (F.col("_old").isNotNull(), 0, False, [F.col(key).alias(key), F.col("_old").alias("max_temperature")]),
            (F.lit(True), 1, True, [F.col(key).alias(key), F.col("_new").alias("max_temperature")]),
        ],
    )
    return changes.select(order, F.inline(events)).select(order, "step", "is_insert", key, "max_temperature")


def avg_changelog(readings: DataFrame, order: str = "seq", key: str = "id", value: str = "temperature") -> DataFrame:
    """Changelog of the running average per key; the sum is added in `order` in double precision.

    An unchanged average (two NaN count as equal) emits nothing.
    """
    w = Window.partitionBy(key).orderBy(order)
    running = changelog_input(readings, key, value).select(
        order,
        key,
        (F.sum(value).over(w.rowsBetween(UNB, 0)) / F.count(value).over(w.rowsBetween(UNB, 0))).alias("_new"),
    )
    changes = running.withColumn("_old", F.lag("_new").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    ).where(F.col("_first") | ~F.col("_new").eqNullSafe(F.col("_old")))
    events = _emit(
        [order],
        [
            (~F.col("_first"), 0, False, [F.col(key).alias(key), F.col("_old").alias("avg_temperature")]),
            (F.lit(True), 1, True, [F.col(key).alias(key), F.col("_new").alias("avg_temperature")]),
        ],
    )
    return changes.select(order, F.inline(events)).select(order, "step", "is_insert", key, "avg_temperature")


def _second(c1: Column, c2: Column, r1: Column, r2: Column) -> Column:
    """Second highest of the union of two top-2 pairs (c1 >= c2, r1 >= r2)."""
    return F.greatest(F.least(c1, r1), c2, r2)


def top2_changelog(
    readings: DataFrame,
    order: str | list[str] = "seq",
    key: str = "id",
    value: str = "temperature",
    target_rows: int = DEFAULT_TARGET_ROWS,
    before: DataFrame | None = None,
) -> DataFrame:
    """Changelog of the two highest values per key, for every row.

    State (first, second) starts at the lowest double; a value above first pushes first down,
    a value above second replaces it, NaN and -Infinity never enter. Every row retracts the
    previous (first, 1), (second, 2) as steps 0 and 1, unless it is its key's first row, and
    inserts the new pair as steps 2 and 3, even when unchanged. The state goes on from `before`
    (key, first, second), if given. Columns: order, step, is_insert, key, temp, rank.
    """
    order = [order] if isinstance(order, str) else list(order)
    low = F.lit(LOWEST_DOUBLE)
    rows = with_buckets(
        changelog_input(readings, key, value).select(*order, key, entering_value(F.col(value)).alias("_e")),
        [key], order[0], target_rows,
    )
    w = Window.partitionBy(key, "_b").orderBy(*order)
    # Running second = running max of least(value, running max before it).
    local = (
        rows.withColumn("_p1", F.coalesce(F.max("_e").over(w.rowsBetween(UNB, -1)), low))
        .withColumn("_z", F.least("_e", "_p1"))
        .withColumn("_l1", F.max("_e").over(w.rowsBetween(UNB, 0)))
        .withColumn("_l2", F.max("_z").over(w.rowsBetween(UNB, 0)))
        .withColumn("_p2", F.coalesce(F.max("_z").over(w.rowsBetween(UNB, -1)), low))
        .withColumn("_rn", F.row_number().over(w))
    )
    # Bucket summaries straight from the input: the two highest entering values per
    # (key, bucket) through a partial top-2 and the row count through partial aggregation.
    tops = (
        rows.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_b").orderBy(F.col("_e").desc())))
        .where(F.col("_r") <= 2)
        .groupBy(key, "_b")
        .agg(
            F.max(F.when(F.col("_r") == 1, F.col("_e"))).alias("_b1"),
            F.coalesce(F.max(F.when(F.col("_r") == 2, F.col("_e"))), low).alias("_b2"),
        )
    )
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    totals = tops.join(counts, [key, "_b"])
    if before is not None:  # the earlier state lies in a bucket before all others
        totals = totals.unionByName(before.select(
            key, F.lit(-1).alias("_b"), F.col("first").alias("_b1"), F.col("second").alias("_b2"), F.lit(1).alias("_bn")
        ))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(UNB, -1)
    carry = (
        totals.withColumn("_c1", F.coalesce(F.max("_b1").over(earlier), low))
        .withColumn("_g", F.greatest("_b2", F.least("_b1", "_c1")))
        .withColumn("_c2", F.coalesce(F.max("_g").over(earlier), low))
        .withColumn("_cn", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)))
        .select(key, "_b", "_c1", "_c2", "_cn")
    )
    j = local.join(carry, [key, "_b"])
    c1, c2 = F.col("_c1"), F.col("_c2")
    new1 = F.greatest(c1, F.col("_l1"))
    new2 = _second(c1, c2, F.col("_l1"), F.col("_l2"))
    old1 = F.greatest(c1, F.col("_p1"))
    old2 = _second(c1, c2, F.col("_p1"), F.col("_p2"))
    first = (F.col("_cn") == 0) & (F.col("_rn") == 1)
    k = F.col(key).alias(key)
    events = _emit(
        order,
        [
            (~first, 0, False, [k, old1.alias("temp"), F.lit(1).alias("rank")]),
            (~first, 1, False, [k, old2.alias("temp"), F.lit(2).alias("rank")]),
            (F.lit(True), 2, True, [k, new1.alias("temp"), F.lit(1).alias("rank")]),
            (F.lit(True), 3, True, [k, new2.alias("temp"), F.lit(2).alias("rank")]),
        ],
    )
    return j.select(*order, F.inline(events)).select(*order, "step", "is_insert", key, "temp", "rank")


def top2_after(readings: DataFrame, before: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """The two highest values of each key in `readings` and `before` (key, first, second) together."""
    rows = changelog_input(readings, key, value).select(key, F.col(value).alias("_value"))
    for earlier in ("first", "second"):
        rows = rows.unionByName(before.select(key, F.col(earlier).alias("_value")))
    return top2_pairs(rows, [key], "_value").select(key, F.col("_first").alias("first"), F.col("_second").alias("second"))
