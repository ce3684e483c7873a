"""Buckets hold a bounded number of rows, however unevenly a key's order values lie."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators.buckets import with_buckets

TARGET = 500


@pytest.fixture(scope="module")
def uneven(spark):
    """One key with 40,000 rows within a second-long rush and one time far ahead, one with equal times, small keys."""
    rush = spark.range(40_000).select(F.lit("rush").alias("id"), (F.col("id") % 20_011).alias("t"))
    later = spark.range(1).select(F.lit("rush").alias("id"), F.lit(2**62).alias("t"))
    spread = spark.range(3_000).select(F.lit("spread").alias("id"), F.pow(F.lit(1.01), F.col("id")).cast("long").alias("t"))
    equal = spark.range(2_000).select(F.lit("equal").alias("id"), F.lit(7).cast("long").alias("t"))
    small = spark.range(3_000).select((F.col("id") % 10).cast("string").alias("id"), F.col("id").alias("t"))
    return rush.union(later).union(spread).union(equal).union(small)


def test_no_bucket_exceeds_twice_the_target(uneven):
    sizes = with_buckets(uneven, ["id"], "t", TARGET).groupBy("id", "_b").count().collect()
    by_key = {}
    for row in sizes:
        by_key.setdefault(row.id, []).append(row["count"])
    assert max(by_key["rush"]) <= 2 * TARGET and len(by_key["rush"]) >= 40_000 / 2 / TARGET
    assert by_key["equal"] == [2_000]  # equal times cannot be told apart
    assert all(len(by_key[str(i)]) == 1 for i in range(10))


def test_buckets_follow_the_order(uneven):
    spans = with_buckets(uneven, ["id"], "t", TARGET).groupBy("id", "_b").agg(F.min("t").alias("low"), F.max("t").alias("high"))
    rows = spans.orderBy("id", "_b").collect()
    assert all(a.high < b.low for a, b in zip(rows, rows[1:]) if a.id == b.id)


def test_reach_gives_the_bucket_of_a_later_value(uneven):
    rows = with_buckets(uneven, ["id"], "t", TARGET, reach=100).where("id = 'rush'").select("t", "_b", "_until").distinct().collect()
    bucket = {r.t: r._b for r in rows}
    assert all(r._until == bucket[r.t + 100] for r in rows if r.t + 100 in bucket)


def test_without_large_keys_there_is_one_bucket_and_no_join(uneven):
    rows = with_buckets(uneven, ["id"], "t")
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.where("_b <> 0").count() == 0
