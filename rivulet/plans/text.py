"""Batch jobs over text lines: tokens, word counts, the lateral split and the string hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.functions.sql import register_split_function
from rivulet.functions.strings import scaled_hash
from rivulet.operators import sketches
from rivulet.operators import text as ops
from rivulet.sources.tables import read_table
from rivulet.sources.text import read_text_lines, write_text_lines

HASH_FACTOR = 1.23


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "text_lines")


def tokenize(spark: SparkSession, table_dir: str) -> DataFrame:
    """(seq, pos, word) for every space-separated token, empty tokens kept."""
    return ops.tokenize(_lines(spark, table_dir))


def word_line(word, count):
    """One output line per word: (word,count)."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def parse_word_line(line):
    """Inverse of `word_line`; the count follows the last comma."""
    m = r"(?s)^\((.*),([0-9]+)\)\z"
    return F.regexp_extract(line, m, 1), F.regexp_extract(line, m, 2).cast("bigint")


def word_count_batch_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count every token (empty ones included), write one text line per word, read them back."""
    counts = ops.word_count(ops.tokenize(_lines(spark, table_dir)))
    out = work_path(spark, "word_count_batch")
    write_text_lines(counts, word_line(F.col("word"), F.col("count")), out)
    word, count = parse_word_line(F.col("value"))
    return read_text_lines(spark, out).select(word.alias("word"), count.alias("count"))


def running_word_count_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each non-empty token with its word's count so far in (seq, pos) order."""
    return ops.running_word_count(ops.words(ops.tokenize(_lines(spark, table_dir))))


def lateral_split_text(spark: SparkSession, table_dir: str, sep: str = " ") -> DataFrame:
    """Labelled pieces of every line through the registered lateral table function."""
    name = register_split_function(spark, "split_pieces", sep)
    return spark.sql(
        f"SELECT t.seq, p.pos, p.word, p.length FROM {{lines}} AS t, LATERAL {name}(t.value) AS p",
        lines=_lines(spark, table_dir),
    )



def scaled_hash_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """(seq, hash) of every line under the scaled string hash with factor 1.23."""
    return _lines(spark, table_dir).select("seq", scaled_hash("value", HASH_FACTOR).alias("hash"))


FIRST_HOUR = 1709510400  # arrival batch 0: 2024-03-04 00:00 UTC, one batch per minute


def top_words(tokens: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    """The `n` most frequent words per group, equal counts in code point order: keys, rank, word, cnt."""
    order = Window.partitionBy(*keys).orderBy(F.col("cnt").desc(), "word")
    counts = tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(*keys, "rank", "word", "cnt")


def hourly_top_words_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most frequent words in each hour of arriving text."""
    words = ops.words(ops.tokenize(_lines(spark, table_dir), "value", keep=("batch",)))
    hour = F.timestamp_seconds(F.floor(F.col("batch") / F.lit(60)) * 3600 + FIRST_HOUR)
    return top_words(words.select(hour.alias("hour_start"), "word"), ["hour_start"])


def approx_word_count(spark: SparkSession, table_dir: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Frequent non-empty words with approximate counts from a mergeable bounded summary."""
    return sketches.frequent_words(ops.words(ops.tokenize(_lines(spark, table_dir))), support, error)


def approx_distinct_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate number of distinct non-empty words."""
    return sketches.approx_distinct(ops.words(ops.tokenize(_lines(spark, table_dir))))
