"""A user's own aggregates and table functions give the rows of the built-in operators."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from rivulet.functions.sql import register_table_function
from rivulet.operators import aggregates, relational
from rivulet.operators.text import labelled_pieces
from rivulet.schemas import SENSOR_READINGS
from rivulet.streaming import runner
from tests.compare import assert_same_rows

LOWEST = relational.LOWEST_DOUBLE


def sum_and_count(rows: pa.Table) -> tuple:
    known = rows["temperature"].drop_null()
    return (pc.sum(known, min_count=0).as_py(), len(known))


AVERAGE = aggregates.UserAggregate(
    state="total double, n bigint",
    result="cnt bigint, avg_temperature double",
    accumulate=sum_and_count,
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    emit=lambda s: [(s[1], s[0] / s[1] if s[1] else None)],
)


def highest(values) -> tuple:
    return tuple(sorted([*(v for v in values if v is not None and v > LOWEST), LOWEST, LOWEST], reverse=True)[:2])


TOP2 = aggregates.UserAggregate(
    state="first double, second double",
    result="rank int, temp double",
    accumulate=lambda rows: highest(rows["temperature"].to_pylist()),
    merge=lambda a, b: highest([*a, *b]),
    emit=lambda s: enumerate(s, 1),
)


@pytest.fixture(scope="module")
def readings(spark, sf0001):
    return spark.read.schema(SENSOR_READINGS).parquet(f"{sf0001}/sensor_readings.parquet").where("id is not null")


def test_average_equals_built_in_form(readings):
    got = aggregates.aggregate_groups(readings.repartition(5), ["id"], AVERAGE)
    assert_same_rows(got, relational.avg_per_sensor(readings), ["id", "cnt", "avg_temperature"], rel=1e-9)


def test_top2_as_table_aggregate_equals_built_in_form(readings, monkeypatch):
    monkeypatch.setattr(aggregates, "STATES_KEPT", 3)
    got = aggregates.aggregate_groups(readings.repartition(5), ["id"], TOP2)
    assert_same_rows(got, relational.top2_per_key(readings), ["id", "rank", "temp"], rel=0.0)


def test_a_huge_group_sends_one_row_per_task(spark):
    one = spark.range(0, 200_000, 1, 6).select(F.lit(None).cast("string").alias("id"), F.col("id").cast("double").alias("temperature"))
    assert aggregates.partial_states(one, ["id"], AVERAGE).count() == 6
    assert [tuple(r) for r in aggregates.aggregate_groups(one, ["id"], AVERAGE).collect()] == [(None, 200_000, 99_999.5)]
    assert aggregates.aggregate_groups(one.where("false"), ["id"], AVERAGE).count() == 0


def pieces(text):
    parts = text.split("_")
    while parts and not parts[-1] and len(parts) > 1:
        parts.pop()
    for pos, piece in enumerate(parts):
        yield pos, f"word_split{piece}", f"word_length={len(piece)}"


def test_table_function_on_a_table_and_on_a_stream(spark, readings, sf0001, tmp_path):
    name = register_table_function(spark, "python_pieces", pieces, "pos int, word string, length string")
    query = f"SELECT r.seq, p.pos, p.word, p.length FROM {{r}} AS r, LATERAL {name}(r.id) AS p"
    ascii_only = "id rlike '^[ -~]+$'"
    expected = labelled_pieces(readings.where(ascii_only), "id", "_", keep=("seq",))
    assert_same_rows(spark.sql(query, r=readings.where(ascii_only)), expected, expected.columns)
    source = spark.readStream.schema(SENSOR_READINGS).option("pathGlobFilter", "sensor_readings.parquet").parquet(sf0001)
    rows = spark.sql(query, r=source.where(f"id is not null and {ascii_only}"))
    runner.finish(runner.start_append(rows, str(tmp_path / "out"), str(tmp_path / "ck")))
    assert_same_rows(runner.read_output(spark, str(tmp_path / "out"), rows), expected, expected.columns)
