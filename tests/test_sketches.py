"""Approximate word statistics against exact counts over whole tables."""

from rivulet.operators import sketches
from rivulet.operators import text as text_ops


def test_frequent_words_bounds(spark, sf001):
    tokens = text_ops.words(text_ops.tokenize(spark.read.parquet(f"{sf001}/text_lines.parquet")))
    n = tokens.count()
    exact = {r.word: r["count"] for r in text_ops.word_count(tokens).collect()}
    got = {r.word: r["count"] for r in sketches.frequent_words(tokens, 0.001, 0.0001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.0001 * n <= est <= exact[w]


def test_frequent_words_with_tiny_summary(spark, sf001):
    # Few counters force many reductions; the error bound must still hold.
    tokens = text_ops.words(text_ops.tokenize(spark.read.parquet(f"{sf001}/text_lines.parquet")))
    n = tokens.count()
    exact = {r.word: r["count"] for r in text_ops.word_count(tokens).collect()}
    got = {r.word: r["count"] for r in sketches.frequent_words(tokens, 0.05, 0.01).collect()}
    for w, c in exact.items():
        if c >= 0.05 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] - 0.01 * n <= est <= exact[w]


def test_approx_distinct_within_two_percent(spark, sf001):
    tokens = text_ops.words(text_ops.tokenize(spark.read.parquet(f"{sf001}/text_lines.parquet")))
    exact = tokens.select("word").distinct().count()
    est = sketches.approx_distinct(tokens).first()[0]
    assert abs(est - exact) <= 0.02 * exact
