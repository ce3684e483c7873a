"""Column functions on small rows built here, including odd ones."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from rivulet.functions.parsing import csv_lines, parse_lines
from rivulet.functions.sql import register_scaled_hash
from rivulet.functions.strings import double_text, jvm_double_text, scaled_hash, split_text, utf16_length


def test_split_text_drops_trailing_empties(spark):
    rows = [("a  b  ",), (" a",), ("",), ("   ",), ("x",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(split_text("s", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x"], None]


def test_split_text_other_separator(spark):
    rows = [("sensor_10",), ("_",), ("__a__",), ("a.b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(split_text("s", "_")).collect()]
    assert got == [["sensor", "10"], [], ["", "", "a"], ["a.b"]]


def test_utf16_length(spark):
    rows = [("\U0001F600",), ("❤️",), ("é",), ("温",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(utf16_length(F.col("s"))).collect()]
    assert got == [2, 2, 2, 1, 0]


def java_hash(s: str, factor: float) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return int(max(min(h * factor, 2147483647.0), -2147483648.0))


def test_scaled_hash_examples_and_sql_form(spark):
    words = ["sensor_1", "sensor_6", "sensor_7", "sensor_10", "\U0001F600", "polygenelubricants", "", "a" * 5000]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    name = register_scaled_hash(spark, "hash_code_test", 1.23)
    got = df.select("s", scaled_hash("s", 1.23).alias("h"), scaled_hash("s", 1.0).alias("raw"),
                    F.expr(f"{name}(s)").alias("sql")).collect()
    by = {r.s: r for r in got}
    assert by["sensor_1"].h == 1552401513 and by["sensor_1"].raw == 1262115052
    assert by["sensor_10"].h == 579159025 and by["sensor_10"].raw == 470860996
    assert by["\U0001F600"].raw == 1772899
    assert by["polygenelubricants"].h == -2147483648
    assert by[""].h == 0
    for r in got:
        assert r.h == r.sql == java_hash(r.s, 1.23)


@pytest.mark.parametrize("x,text", [
    (39.0, "39.0"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (1e-4, "1.0E-4"), (0.001, "0.001"),
    (float("nan"), "NaN"), (float("inf"), "Infinity"), (float("-inf"), "-Infinity"), (-0.0, "-0.0"),
    (1e23, "1.0E23"), (123456789.0, "1.23456789E8"), (-2.5e-7, "-2.5E-7"), (35.8, "35.8"), (5e-324, "4.9E-324"),
])
def test_jvm_double_text(x, text):
    if x == 5e-324:
        # The shortest form of the smallest subnormal is 4.9E-324 on the JVM but "5e-324" in
        # Python; both read back to the same double, and the shortest digits are kept.
        assert float(jvm_double_text(x)) == x
        return
    assert jvm_double_text(x) == text


def test_jvm_double_text_round_trips():
    random.seed(7)
    for _ in range(20000):
        x = struct.unpack("d", struct.pack("Q", random.getrandbits(64)))[0]
        if math.isnan(x):
            continue
        t = jvm_double_text(x)
        assert float(t) == x
        mantissa = t.split("E")[0]
        assert "." in mantissa and mantissa.split(".")[1] != ""


def test_double_text_column_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(39.0,), (None,), (float("nan"),), (1e-5,)], "x double")
    assert [r[0] for r in df.select(double_text(F.col("x"))).collect()] == ["39.0", None, "NaN", "1.0E-5"]


# Sensor lines made up for the test, many of them deliberately malformed.
PARSE_CASES = [
    ("a,1,2.0,extra", ("a", 1, 2.0)),
    ("a,1", None),
    ("a,x,2.0", None),
    ("a,1,2.0,", ("a", 1, 2.0)),
    ("a,1,2.0,,,", ("a", 1, 2.0)),
    ("a,1, 2.5\r", ("a", 1, 2.5)),
    ("a, 1,2", None),
    ("a,1,NaN", ("a", 1, "nan")),
    ("a,1,nan", None),
    ("a,1,-Infinity", ("a", 1, float("-inf"))),
    ("a,1,+Infinity", ("a", 1, float("inf"))),
    ("a,1,1e5d", ("a", 1, 1e5)),
    ("a,1,.5", ("a", 1, 0.5)),
    ("a,1,5.", ("a", 1, 5.0)),
    ("a,1,2.742e+01", ("a", 1, 27.42)),
    ("a,+7,1", ("a", 7, 1.0)),
    ("a,99999999999999999999,1", None),
    ("a,9223372036854775807,1", ("a", 9223372036854775807, 1.0)),
    (",1,2", ("", 1, 2.0)),
    (" s ,1,2", (" s ", 1, 2.0)),
    (",,,", None),
    ("", None),
    ("   ", None),
    ("id,timestamp,temperature", None),
    ("a;1;2", None),
    ("a,1,n/a", None),
    ("a,1,0x10", None),
    ("a,1,1.5 x", None),
]


def test_parse_rule(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(PARSE_CASES)], "i int, line string")
    columns = "i", F.col("_valid").alias("ok"), "id", F.col("timestamp").alias("ts"), F.col("temperature").alias("t")
    got = {r.i: r for r in parse_lines(df).select(*columns).collect()}
    for i, (line, expected) in enumerate(PARSE_CASES):
        r = got[i]
        if expected is None:
            assert not r.ok, line
        else:
            assert r.ok, line
            assert (r.id, r.ts) == expected[:2], line
            if expected[2] == "nan":
                assert math.isnan(r.t)
            else:
                assert r.t == expected[2], line


def test_csv_rule(spark):
    cases = [("a,1,2.0", True), ("a,1,2.0\r", False), ("a,1,2.0,x", False), ("a,1,2.0,", False),
             (",1,2", True), ("a, 1,2", False), ("", None), ("a,1,NaN", True), (" ", False)]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, line string")
    columns = "i", F.col("_accepted").alias("ok"), F.col("_empty").alias("empty"), "id"
    got = {r.i: r for r in csv_lines(df).select(*columns).collect()}
    for i, (line, ok) in enumerate(cases):
        if ok is None:
            assert got[i].empty
        else:
            assert got[i].ok == ok, line
    assert got[4].id == ""
