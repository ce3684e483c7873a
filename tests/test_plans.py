"""Plan shape of the batch jobs: native operators only (but for the string hash), no single-partition exchange of data
rows, and column pruning at the scan."""

import re

import pytest

from rivulet.plans import readings, text

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|AggregateInPandas")

NATIVE = {
    "parse_readings": readings.parse_readings,
    "reading_quarantine": readings.reading_quarantine,
    "csv_table_scan": readings.csv_table_scan,
    "group_max": readings.group_max,
    "avg_per_sensor": readings.avg_per_sensor,
    "top2_per_key": readings.top2_per_key,
    "over_rows": readings.over_rows,
    "over_rows_sql": readings.over_rows_sql,
    "over_time_range": readings.over_time_range,
    "over_unbounded_rows": readings.over_unbounded_rows,
    "tumble_count_10min": readings.tumble_count_10min,
    "tumble_count_10s": readings.tumble_count_10s,
    "tumble_stats_10min": readings.tumble_stats_10min,
    "window_top2_10min": readings.window_top2_10min,
    "max_changelog": readings.max_changelog,
    "avg_changelog": readings.avg_changelog,
    "top2_changelog": readings.top2_changelog,
    "tokenize": text.tokenize,
    "running_word_count_batch": text.running_word_count_batch,
    "lateral_split_text": text.lateral_split_text,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_plan(spark, sf0001, name):
    plan = plan_of(NATIVE[name](spark, sf0001))
    assert not PYTHON_NODES.search(plan), plan
    assert "SinglePartition" not in plan, plan


def test_string_hash_is_one_arrow_step(spark, sf0001):
    """Whole Arrow batches go through Python once, without a shuffle."""
    plan = plan_of(text.scaled_hash_text(spark, sf0001))
    assert PYTHON_NODES.findall(plan) == ["ArrowEvalPython"], plan
    assert "Exchange" not in plan, plan


def test_global_sketch_merges_partial_states(spark, sf0001):
    plan = plan_of(text.approx_distinct_words(spark, sf0001))
    assert not PYTHON_NODES.search(plan)
    # Only one partial sketch per task crosses the single-partition exchange.
    single = plan.index("SinglePartition")
    assert "partial_approx_count_distinct" in plan[single:]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(readings.group_max(spark, sf0001))
    assert "ReadSchema: struct<id:string,temperature:double>" in plan
    plan = plan_of(readings.tumble_count_10min(spark, sf0001))
    assert "ReadSchema: struct<id:string,timestamp:bigint>" in plan


def test_top2_limits_before_shuffle(spark, sf0001):
    plan = plan_of(readings.top2_per_key(spark, sf0001))
    assert plan.index("WindowGroupLimit") < plan.rindex("Partial")
    assert "Partial" in plan and "Exchange hashpartitioning" in plan
