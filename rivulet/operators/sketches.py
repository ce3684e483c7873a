"""Approximate word statistics in bounded memory.

* `approx_distinct`: HyperLogLog++ (`approx_count_distinct`), mergeable across tasks.
* `frequent_words`: a mergeable Misra-Gries summary with k = ceil(1/error) counters. Each
  partition folds its Arrow batches into at most k counters: counts of a batch are added,
  and when more than k words remain, the (k+1)-th largest count is subtracted from all and
  non-positive counters dropped. Partition summaries are summed per word across the shuffle.
  Each estimate lies in [true - error*N, true], so reporting words with estimate >=
  (support - error) * N returns every word with count >= support*N and none below
  (support - error) * N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.config import checkpoint_root


def approx_distinct(tokens: DataFrame, rsd: float = 0.0044) -> DataFrame:
    """One row: approximate number of distinct words.

    rsd 0.0044 gives 2^16 registers: a standard error near 0.4 %, so a 2 % bound holds at nearly
    five standard errors.
    """
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def misra_gries_partition(k: int):
    """Per-partition summary function for `mapInPandas`: rows (word, count, n)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            batch_counts = pdf["word"].value_counts()
            counts = _reduce(counts.add(batch_counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"word": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["n"] = 0
        yield pd.concat([out, pd.DataFrame({"word": [None], "count": [0], "n": [n]})], ignore_index=True)

    return summarize


def frequent_words(tokens: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words with estimated count >= (support - error) * N, N being the number of tokens."""
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)
    checkpoint_root(tokens.sparkSession)
    summaries = tokens.select("word").mapInPandas(misra_gries_partition(k), "word string, count bigint, n bigint")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"), F.sum("n").alias("n")).checkpoint()
    total = merged.where(F.col("word").isNull()).select("n").first()
    n_tokens = int(total["n"]) if total and total["n"] is not None else 0
    threshold = (support - error) * n_tokens
    return merged.where(F.col("word").isNotNull() & (F.col("count") >= F.lit(threshold))).select("word", "count")
