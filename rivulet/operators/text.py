"""Tokens and word counts over text lines.

Lines split at a literal separator (a space by default) with JVM `String.split` semantics:
trailing empty tokens are dropped, inner and leading ones kept. Tokens compare as exact
strings (case, punctuation, white space other than the separator, Unicode form all matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.strings import split_text, utf16_length
from rivulet.operators.buckets import DEFAULT_TARGET_ROWS, with_buckets



def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",), sep: str = " ") -> DataFrame:
    """One row per token: `keep` columns, pos (0-based, INT) and word."""
    return lines.select(*keep, F.posexplode(split_text(value, sep)).alias("pos", "word"))


def words(tokens: DataFrame) -> DataFrame:
    """Non-empty tokens."""
    return tokens.where(F.col("word") != "")


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token (partial counts are combined before the shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    tokens: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, before: DataFrame | None = None
) -> DataFrame:
    """Each occurrence with the count of its word at or before it in (seq, pos) order.

    Two-level prefix count, so a common word is spread over many tasks: occurrences are
    numbered within (word, seq bucket), bucket totals are summed over earlier buckets of the
    word, and the two are added. Buckets are ranges of seq (`rivulet.operators.buckets`), so they follow
    arrival order and split only common words. Bucket totals come from a partial count of the input, so the
    tokens cross the shuffle once. Counts go on from `before` (word, count), if given.
    """
    b = with_buckets(tokens, ["word"], "seq", target_rows)
    local = b.withColumn("_n", F.row_number().over(Window.partitionBy("word", "_b").orderBy("seq", "pos")))
    totals = b.groupBy("word", "_b").agg(F.count(F.lit(1)).alias("_t"))
    if before is not None:  # what was counted earlier lies in a bucket before all others
        totals = totals.unionByName(before.select("word", F.lit(-1).alias("_b"), F.col("count").alias("_t")))
    earlier = Window.partitionBy("word").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("word", "_b", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_c"))
    return local.join(carry, ["word", "_b"]).select(
        "seq", "pos", "word", (F.col("_n") + F.col("_c")).cast("bigint").alias("count")
    )


def counts_after(tokens: DataFrame, before: DataFrame) -> DataFrame:
    """Count of each word in `tokens` and `before` (word, count) together."""
    both = word_count(tokens).unionByName(before)
    return both.groupBy("word").agg(F.sum("count").alias("count"))


def numbered_lines(lines: DataFrame, first: int = 0) -> DataFrame:
    """Lines of text files with `seq`, their number from `first` on: by file name, then by place in the file.

    `lines` has the columns path, start and value of `rivulet.sources.text.text_line_stream`, in the order in which
    the files are read. A file is read in pieces that begin at byte `start`; each is numbered by itself, and
    the sizes of the pieces, one small row each, give its first number.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    local = placed.withColumn("_n", F.row_number().over(Window.partitionBy("path", "start").orderBy("_at")))
    earlier = Window.orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("path", "start").agg(F.count(F.lit(1)).alias("_size"))
    pieces = pieces.select("path", "start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    seq = F.lit(first - 1) + F.col("_before") + F.col("_n")
    return local.join(pieces, ["path", "start"]).select(seq.cast("bigint").alias("seq"), "value")


def labelled_pieces(df: DataFrame, value: str, sep: str, keep: tuple[str, ...]) -> DataFrame:
    """Lateral split: one row per piece of `value` with pos, 'word_split<piece>' and
    'word_length=<UTF-16 length>'. A value without pieces gives no row (inner lateral join)."""
    return df.select(*keep, F.posexplode(split_text(value, sep)).alias("pos", "_piece")).select(
        *keep,
        "pos",
        F.concat(F.lit("word_split"), F.col("_piece")).alias("word"),
        F.concat(F.lit("word_length="), utf16_length(F.col("_piece")).cast("string")).alias("length"),
    )
