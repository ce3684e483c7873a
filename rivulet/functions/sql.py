"""Registering functions for SQL callers.

The parameterised hash and split are SQL functions whose bodies are the same native expressions the Column
helpers use, so a query calling them by name plans exactly like the DataFrame form (no Python worker).
`register_table_function` does the same for a user's own function in Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from rivulet.functions.strings import _sql_str, scaled_hash_sql, split_text_sql

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name) or name.lower() == "split":
        raise ValueError(f"not a usable function name: {name!r}")
    return name


def register_scaled_hash(spark: SparkSession, name: str = "hash_code", factor: float = 1.23) -> str:
    """Register `name(s STRING) -> INT`, the scaled string hash with a fixed factor."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_check_name(name)}(s STRING) RETURNS INT "
        f"RETURN {scaled_hash_sql('s', factor)}"
    )
    return name


def register_split_function(spark: SparkSession, name: str = "split_pieces", sep: str = " ") -> str:
    """Register the table function `name(s STRING)` -> (pos INT, word STRING, length STRING).

    It splits `s` at the fixed separator `sep` and labels each piece as 'word_split<piece>'
    with 'word_length=<UTF-16 length>'. Call it laterally: `FROM t, LATERAL name(t.col)`.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    pieces = split_text_sql("s", _sql_str(sep))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_check_name(name)}(s STRING) "
        f"RETURNS TABLE (pos INT, word STRING, length STRING) RETURN "
        f"SELECT pos, concat('word_split', piece) AS word, "
        f"concat('word_length=', cast(octet_length(encode(piece, 'UTF-16BE')) div 2 AS STRING)) AS length "
        f"FROM (SELECT posexplode({pieces}) AS (pos, piece))"
    )
    return name


def register_table_function(spark: SparkSession, name: str, rows: Callable[..., Iterable[tuple]], returns: str) -> str:
    """Register a Python function that turns its arguments into any number of rows, with the columns `returns`.

    Call it laterally, on tables and on streams: `FROM t, LATERAL name(t.col)`. An input without rows drops out.
    """

    class Rows:
        def eval(self, *args):
            yield from rows(*args)

    spark.udtf.register(_check_name(name), udtf(Rows, returnType=returns))
    return name
