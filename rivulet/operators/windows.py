"""Event-time windows over readings: OVER frames per sensor and tumbling windows.

OVER frames are ordered by (timestamp, seq) within a sensor. A plain `partitionBy(id)` window
sends all of a sensor's rows to one task, which fails when one sensor holds a large share of
the data. Here a large sensor's rows are cut into event-time buckets of bounded row count
(partitioned by (id, bucket); see `rivulet.operators.buckets`), and each bucket gets what its
frame needs from earlier buckets:

* bounded ROWS frames: the last n rows before the bucket are copied in as halo rows, found from
  the per-bucket tails of the previous n non-empty buckets;
* a trailing time range of r seconds: rows are copied into the later buckets that begin within r
  seconds after them;
* unbounded frames: running count and sum of all earlier buckets are carried in.

Halo rows shape frames but produce no output. Bucket results equal the whole-sensor window;
floating sums in unbounded frames may differ in the last bits because they are added per
bucket first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.time import valid_event_second
from rivulet.operators.buckets import DEFAULT_TARGET_ROWS, with_buckets

OUT = ["seq", "id", "timestamp", "cnt", "avg_temperature"]


def event_rows(readings: DataFrame) -> DataFrame:
    """Rows that take part in OVER frames: non-null id and timestamp."""
    return readings.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "seq", "id", "timestamp", "temperature"
    )


def with_row_halo(rows: DataFrame, preceding: int, target_rows: int) -> DataFrame:
    """Rows tagged with bucket `_b` and `_halo`, plus copies of the `preceding` rows before each bucket."""
    b = with_buckets(rows, ["id"], "timestamp", target_rows).withColumn("_halo", F.lit(False))
    last_first = Window.partitionBy("id", "_b").orderBy(F.col("timestamp").desc(), F.col("seq").desc())
    tails = (
        b.withColumn("_rn", F.row_number().over(last_first))
        .where(F.col("_rn") <= preceding)
        .groupBy("id", "_b")
        .agg(F.collect_list(F.struct("timestamp", "seq", "temperature")).alias("_tail"))
    )
    earlier = Window.partitionBy("id").orderBy("_b").rowsBetween(-preceding, -1)
    before = F.array_sort(F.flatten(F.collect_list("_tail").over(earlier)))
    halo = (
        tails.select("id", "_b", before.alias("_before"))
        .select(
            "id",
            "_b",
            F.explode(
                F.slice("_before", F.greatest(F.size("_before") - preceding + 1, F.lit(1)), preceding)
            ).alias("_r"),
        )
        .select(
            F.col("_r.seq").alias("seq"),
            "id",
            F.col("_r.timestamp").alias("timestamp"),
            F.col("_r.temperature").alias("temperature"),
            "_b",
            F.lit(True).alias("_halo"),
        )
    )
    return b.unionByName(halo)


def over_rows(readings: DataFrame, preceding: int = 2, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Count and average over each row and the `preceding` rows of its sensor before it."""
    rows = with_row_halo(event_rows(readings), preceding, target_rows)
    w = Window.partitionBy("id", "_b").orderBy("timestamp", "seq").rowsBetween(-preceding, 0)
    return (
        rows.select(
            "*",
            F.count(F.lit(1)).over(w).alias("cnt"),
            F.avg("temperature").over(w).alias("avg_temperature"),
        )
        .where(~F.col("_halo"))
        .select(*OUT)
    )


OVER_ROWS_SQL = """
SELECT seq, id, timestamp, cnt, avg_temperature
FROM (
  SELECT seq, id, timestamp, _halo,
         count(1) OVER w AS cnt,
         avg(temperature) OVER w AS avg_temperature
  FROM {rows}
  WINDOW w AS (PARTITION BY id, _b ORDER BY timestamp, seq ROWS BETWEEN %d PRECEDING AND CURRENT ROW)
)
WHERE NOT _halo
"""


def over_rows_sql(spark: SparkSession, readings: DataFrame, preceding: int = 2,
                  target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The same frame as `over_rows`, written as an SQL named window over the bucketed rows."""
    rows = with_row_halo(event_rows(readings), preceding, target_rows)
    return spark.sql(OVER_ROWS_SQL % int(preceding), rows=rows)


def over_time_range(readings: DataFrame, range_seconds: int = 60, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Count and average over the rows of the sensor with timestamp in [t - range, t]."""
    b = with_buckets(event_rows(readings), ["id"], "timestamp", target_rows, reach=max(int(range_seconds), 0))
    rows = b.select(*event_rows(readings).columns, F.col("_b").alias("_own"), F.explode(F.sequence("_b", "_until")).alias("_b"))
    rows = rows.withColumn("_halo", F.col("_b") > F.col("_own")).drop("_own")
    # As a decimal, since the frame's lower bound may lie below the lowest BIGINT.
    w = Window.partitionBy("id", "_b").orderBy(F.col("timestamp").cast("decimal(20,0)")).rangeBetween(-range_seconds, 0)
    return (
        rows.select("*", F.count(F.lit(1)).over(w).alias("cnt"), F.avg("temperature").over(w).alias("avg_temperature"))
        .where(~F.col("_halo"))
        .select(*OUT)
    )


def _over_unbounded(readings: DataFrame, by_range: bool, target_rows: int, before: DataFrame | None) -> DataFrame:
    b = with_buckets(event_rows(readings), ["id"], "timestamp", target_rows)
    if by_range:
        w = Window.partitionBy("id", "_b").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    else:
        w = Window.partitionBy("id", "_b").orderBy("timestamp", "seq").rowsBetween(Window.unboundedPreceding, 0)
    local = b.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_lc"),
        F.sum("temperature").over(w).alias("_ls"),
        F.count("temperature").over(w).alias("_ln"),
    )
    totals = b.groupBy("id", "_b").agg(
        F.count(F.lit(1)).alias("_bc"), F.sum("temperature").alias("_bs"), F.count("temperature").alias("_bn")
    )
    if before is not None:  # earlier rows lie in a bucket before all others
        totals = totals.unionByName(before.select(
            "id", F.lit(-1).alias("_b"), F.col("cnt").alias("_bc"), F.col("total").alias("_bs"), F.col("n").alias("_bn")
        ))
    earlier = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "id",
        "_b",
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_cc"),
        F.sum("_bs").over(earlier).alias("_cs"),
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_cn"),
    )
    n = F.col("_ln") + F.col("_cn")
    total = F.when(F.col("_cs").isNull(), F.col("_ls")).when(F.col("_ls").isNull(), F.col("_cs")).otherwise(
        F.col("_ls") + F.col("_cs")
    )
    return local.join(carry, ["id", "_b"]).select(
        "seq",
        "id",
        "timestamp",
        (F.col("_lc") + F.col("_cc")).alias("cnt"),
        F.when(n > 0, total / n).alias("avg_temperature"),
    )


def over_unbounded_rows(
    readings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, before: DataFrame | None = None
) -> DataFrame:
    """Running count and average over all rows of the sensor up to this one in (timestamp, seq) order.
    Counts and sums go on from `before` (id, cnt, total, n), if given."""
    return _over_unbounded(readings, by_range=False, target_rows=target_rows, before=before)


def over_unbounded_range(
    readings: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, before: DataFrame | None = None
) -> DataFrame:
    """Count and average over all rows of the sensor with timestamp at or before this one's.
    Counts and sums go on from `before` (id, cnt, total, n), if given."""
    return _over_unbounded(readings, by_range=True, target_rows=target_rows, before=before)


def temperature_jumps(readings: DataFrame, degrees: float = 10.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Readings whose temperature differs by `degrees` or more from the one before them in (timestamp, seq) order."""
    rows = with_row_halo(event_rows(readings), 1, target_rows)
    order = Window.partitionBy("id", "_b").orderBy("timestamp", "seq")
    compared = rows.withColumn("previous_temperature", F.lag("temperature").over(order)).where(~F.col("_halo"))
    jump = F.abs(F.col("temperature") - F.col("previous_temperature")) >= degrees
    return compared.where(jump).select("seq", "id", "timestamp", "previous_temperature", "temperature")


def windowed_rows(readings: DataFrame) -> DataFrame:
    """Rows with a sensor id and a representable event time, with `ts`."""
    return readings.where(F.col("id").isNotNull() & valid_event_second(F.col("timestamp"))).withColumn(
        "ts", F.timestamp_seconds("timestamp")
    )


def tumble_count(readings: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Rows per sensor per epoch-aligned tumbling window, with the window's exclusive end."""
    return (
        windowed_rows(readings)
        .groupBy("id", F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("id", F.col("w.end").alias("window_end"), "cnt")
    )


TUMBLE_COUNT_SQL = """
SELECT id, window(ts, '{size}').end AS window_end, count(1) AS cnt
FROM {{rows}}
GROUP BY id, window(ts, '{size}')
"""


def tumble_count_sql(spark: SparkSession, readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """`tumble_count` written as an SQL group-by over the window of a named view."""
    return spark.sql(TUMBLE_COUNT_SQL.format(size=size), rows=windowed_rows(readings))


def tumble_stats(readings: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Count, average and maximum temperature per sensor per tumbling window."""
    return (
        windowed_rows(readings)
        .groupBy("id", F.window("ts", size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .select("id", F.col("w.end").alias("window_end"), "cnt", "avg_temperature", "max_temperature")
    )


def window_top2(readings: DataFrame, size: str = "10 minutes", pad: bool = True) -> DataFrame:
    """The two highest temperatures per sensor and tumbling window, as (rank, temp) rows."""
    from rivulet.operators.relational import top2

    rows = windowed_rows(readings).withColumn("window_end", F.window("ts", size).end)
    return top2(rows, ["id", "window_end"], pad=pad).select("id", "window_end", "rank", "temp")
