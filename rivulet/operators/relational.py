"""Keyed aggregates over readings: maximum, user-defined average, and top-2 as a table aggregate.

All of them aggregate map-side before the shuffle (partial aggregation, or a partial
`WindowGroupLimit` for top-k), so a hot key costs one small partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Padding for a missing top-2 rank: the lowest finite double, -Double.MAX_VALUE.
LOWEST_DOUBLE = -1.7976931348623157e308


def keyed(df: DataFrame, key: str = "id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def group_max(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Greatest non-null value per key (NaN above every number); null if all are null."""
    return keyed(readings, key).groupBy(key).agg(F.max(value).alias("max_temperature"))


def avg_temp(col: str | Column) -> Column:
    """User-defined average as a named aggregate: sum of non-null values over their count.

    Built from `sum` and `count`, so it aggregates partially before the shuffle. NaN or mixed
    infinities give NaN, one-signed infinities that infinity, and no value gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c) / F.count(c)


@F.arrow_udf(DoubleType())
def _avg_temp_arrow(values: pa.Array) -> float:
    known = values.drop_null()
    if len(known) == 0:
        return None
    return pc.sum(known).as_py() / len(known)


def register_avg_temp(spark: SparkSession, name: str = "avg_temp") -> str:
    """Register the user-defined average as an SQL aggregate: `SELECT id, avg_temp(t) ... GROUP BY id`.

    It runs as an Arrow grouped aggregate, which sees each group's values whole (nulls and NaN
    stay distinct) but cannot combine partial results; `avg_temp` is the form for large groups.
    """
    spark.udf.register(name, _avg_temp_arrow)
    return name


def avg_per_sensor(readings: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Count of non-null values and their average per key."""
    return keyed(readings, key).groupBy(key).agg(
        F.count(value).alias("cnt"), avg_temp(value).alias("avg_temperature")
    )


def entering_value(col: Column) -> Column:
    """The value if it can enter a top-k (a number above -Infinity, not NaN), else the padding."""
    ok = col.isNotNull() & ~F.isnan(col) & (col > F.lit(float("-inf")))
    return F.when(ok, col).otherwise(F.lit(LOWEST_DOUBLE))


def top2_pairs(df: DataFrame, keys: list[str], value: str = "temperature") -> DataFrame:
    """The two highest values per key group as `_first` and `_second`, padded like `top2`."""
    order = Window.partitionBy(*keys).orderBy(F.col("_v").desc())
    ranked = (
        df.select(*keys, entering_value(F.col(value)).alias("_v"))
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= 2)
    )
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("_v"))).alias("_first"),
        F.coalesce(F.max(F.when(F.col("_rn") == 2, F.col("_v"))), F.lit(LOWEST_DOUBLE)).alias("_second"),
    )


def top2(
    df: DataFrame,
    keys: list[str],
    value: str = "temperature",
    pad: bool = True,
) -> DataFrame:
    """Table aggregate: the two highest values per key group as rows (keys..., rank, temp).

    Repeats are kept, so equal highest values fill both ranks. NaN, -Infinity and nulls never
    enter; a missing rank is the lowest double, or left out when `pad` is False. Every key
    group with at least one row is present when padding.
    """
    pairs = top2_pairs(df, keys, value)
    out = pairs.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("rank"), F.col("_first").alias("temp")),
                F.struct(F.lit(2).alias("rank"), F.col("_second").alias("temp")),
            )
        ),
    )
    if not pad:
        out = out.where(F.col("temp") != F.lit(LOWEST_DOUBLE))
    return out


def top2_per_key(readings: DataFrame, pad: bool = True, key: str = "id") -> DataFrame:
    return top2(keyed(readings, key), [key], pad=pad).select(key, "rank", "temp")


def flat_aggregate(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """A user's own table aggregate: `fn` maps all rows of one key group to any number of rows.

    Runs through `applyInPandas`, which holds a whole group in one worker's memory; prefer
    a native plan such as `top2` when the aggregate can be written with built-ins.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
