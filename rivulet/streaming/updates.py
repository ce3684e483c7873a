"""Running values per key after each arrival batch of a stream, computed by batch operators in every micro-batch.

A micro-batch may hold many arrival batches. Its rows are first reduced to one per arrival batch and key. A key's
running values then come from an ordered window, which a key present in very many arrival batches shares among
several tasks: its rows are cut into buckets (`rivulet.operators.buckets`), and each bucket begins with what the buckets
and micro-batches before it came to. The last values of every key are kept in `KeyedTotals` for the next micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.buckets import DEFAULT_TARGET_ROWS, with_buckets
from rivulet.operators.relational import LOWEST_DOUBLE, top2_pairs
from rivulet.streaming.running import KeyedTotals

UNB = Window.unboundedPreceding


@dataclass(frozen=True)
class Aggregate:
    """Values that merge by an aggregate function each, such as sums and maxima."""

    functions: dict[str, Callable[[str], Column]]

    def merge(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """One row per key group."""
        return rows.groupBy(*keys).agg(*(merge(name).alias(name) for name, merge in self.functions.items()))

    def running(self, rows: DataFrame, order: WindowSpec) -> DataFrame:
        """Every row with the values of all rows up to it."""
        upto = order.rowsBetween(UNB, 0)
        return rows.withColumns({name: merge(name).over(upto) for name, merge in self.functions.items()})


@dataclass(frozen=True)
class Top2:
    """The two highest values, `first` and `second`, padded with the lowest double."""

    def merge(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        both = F.when(F.col("second") > F.lit(LOWEST_DOUBLE), F.array("first", "second")).otherwise(F.array("first"))
        pairs = top2_pairs(rows.select(*keys, F.explode(both).alias("_value")), keys, "_value")
        return pairs.withColumnsRenamed({"_first": "first", "_second": "second"})

    def running(self, rows: DataFrame, order: WindowSpec) -> DataFrame:
        upto = order.rowsBetween(UNB, 0)
        # A row's second candidate: its own second value, or the lower of its first and the highest before it.
        highest = F.coalesce(F.max("first").over(order.rowsBetween(UNB, -1)), F.lit(LOWEST_DOUBLE))
        rows = rows.withColumn("second", F.greatest("second", F.least("first", highest)))
        return rows.withColumns({name: F.max(name).over(upto) for name in ("first", "second")})


@dataclass(frozen=True)
class Updates:
    """A stream of `rows` (batch, key, values) and what to give for every key after each arrival batch.

    `runner.start_epochs` runs it. Rows without a batch or key are left out.
    """

    rows: DataFrame
    batch: str
    key: str
    values: Aggregate | Top2
    results: list[str | Column]
    target_rows: int = DEFAULT_TARGET_ROWS

    @property
    def schema(self) -> StructType:
        return self.rows.select(self.batch, self.key, *self.results).schema

    def write(self, rows: DataFrame, epoch: int, path: str, state: str) -> None:
        """Write the results of micro-batch `epoch` to `path`, and its keys' last values below `state`."""
        batch, key = self.batch, self.key
        names = [c for c in rows.columns if c not in (batch, key)]
        totals = KeyedTotals(state, key, StructType([rows.schema[c] for c in (key, *names)]))
        known = rows.where(F.col(batch).isNotNull() & F.col(key).isNotNull())
        reduced = self.values.merge(known, [batch, key]).persist()
        try:
            parts = with_buckets(reduced, [key], batch, self.target_rows).select(batch, key, "_b", *names)
            sums = self.values.merge(parts, [key, "_b"])
            before = totals.before(rows.sparkSession, epoch).join(reduced.select(key).distinct(), key, "left_semi")
            sums = sums.select(key, "_b", *names).unionByName(before.select(key, F.lit(-1).alias("_b"), *names))
            by_bucket = Window.partitionBy(key).orderBy("_b")
            # What a key came to by the end of each bucket is where its next bucket begins.
            ends = self.values.running(sums.withColumn("_next", F.lead("_b").over(by_bucket)), by_bucket).persist()
            begins = ends.where("_next is not null").select(F.lit(None).cast("long").alias(batch), key, F.col("_next").alias("_b"), *names)
            in_order = Window.partitionBy(key, "_b").orderBy(F.col(batch).asc_nulls_first())
            running = self.values.running(parts.unionByName(begins), in_order).where(F.col(batch).isNotNull())
            running.select(batch, key, *self.results).write.mode("overwrite").parquet(path)
            totals.write(ends.where("_next is null").select(key, *names), epoch)
            ends.unpersist()
        finally:
            reduced.unpersist()
