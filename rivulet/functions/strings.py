"""String functions with JVM semantics.

* `split_text`: split at a literal separator and drop trailing empty pieces, as `String.split` does.
* `utf16_length`: length in UTF-16 code units (an emoji counts 2).
* `scaled_hash`: the 32-bit string hash `h = 31*h + unit` over UTF-16 units, scaled by a
  factor, truncated toward zero and clamped to the int range.
* `double_text`: a double in the shortest decimal form that reads back to the same value,
  laid out as the JVM prints doubles (39.0, 1.0E7, 1.0E-4, NaN, Infinity).

Each SQL-text builder takes an SQL expression for its argument, so the same text backs the
Column helper and the function registered for SQL callers.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _regex_literal(sep: str) -> str:
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_text_sql(arg: str, sep_sql: str) -> str:
    """SQL for splitting `arg` at every occurrence of the string `sep_sql` (an SQL expression).

    An empty input gives one empty piece, an input made only of separators gives no piece,
    otherwise trailing separators are removed and the rest is split keeping inner empties.
    """
    pattern = f"concat('\\\\Q', {sep_sql}, '\\\\E')"
    stripped = f"regexp_replace({arg}, concat('(?:', {pattern}, ')+\\\\z'), '')"
    return (
        f"CASE WHEN {arg} = '' THEN array('') "
        f"WHEN {stripped} = '' THEN cast(array() AS array<string>) "
        f"ELSE split({stripped}, {pattern}, -1) END"
    )


def split_text(col: str, sep: str = " ") -> Column:
    """Array of pieces of column `col` split at the literal `sep` (see `split_text_sql`)."""
    if not sep:
        raise ValueError("separator must not be empty")
    return F.expr(split_text_sql(_quote_ident(col), _sql_str(sep)))


def utf16_length(col: Column) -> Column:
    """Number of UTF-16 code units of a string column."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


INT_MIN = -2147483648
INT_MAX = 2147483647


def _double_literal(x: float) -> str:
    x = float(x)
    if x != x or x in (float("inf"), float("-inf")):
        return "double('NaN')" if x != x else ("double('Infinity')" if x > 0 else "double('-Infinity')")
    return f"cast('{x!r}' AS DOUBLE)"


def scaled_hash_sql(arg: str, factor: float) -> str:
    """SQL for the scaled 32-bit string hash of `arg` (an SQL expression).

    The fold runs once over the UTF-16 code units, cut four hex digits at a time from the
    hex form of the UTF-16BE encoding in one regex pass, wrapping to 32 bits at every step.
    Its finish step reinterprets the result as a signed int, multiplies by `factor` in double
    precision, truncates toward zero and clamps to [-2147483648, 2147483647] rather than
    overflowing (NaN gives 0). An empty string hashes to 0, null to null.
    """
    units = f"regexp_extract_all(hex(encode({arg}, 'UTF-16BE')), '[0-9A-F]{{4}}', 0)"
    signed = "(CASE WHEN h >= 2147483648L THEN h - 4294967296L ELSE h END)"
    scaled = f"(cast({signed} AS DOUBLE) * {_double_literal(factor)})"
    finish = (
        f"h -> CASE WHEN isnan({scaled}) THEN 0 ELSE cast(cast(least(greatest({scaled}, "
        f"{float(INT_MIN)!r}D), {float(INT_MAX)!r}D) AS BIGINT) AS INT) END"
    )
    return (
        f"aggregate(transform({units}, u -> cast(conv(u, 16, 10) AS BIGINT)), "
        f"0L, (h, u) -> (h * 31 + u) & 4294967295L, {finish})"
    )


def string_hashes(texts: list[str]) -> np.ndarray:
    """Unscaled 32-bit hash of each text, all texts at once."""
    encoded = [text.encode("utf-16-le") for text in texts]
    lengths = np.array([len(e) // 2 for e in encoded], np.int64)
    out = np.zeros(len(texts), np.uint32)
    full = lengths > 0
    if full.any():
        units = np.frombuffer(b"".join(encoded), "<u2").astype(np.uint32)
        ends = np.cumsum(lengths)
        power = np.cumprod(np.r_[1, np.full(lengths.max() - 1, 31)].astype(np.uint32), dtype=np.uint32)
        units *= power[np.repeat(ends, lengths) - np.arange(len(units)) - 1]
        out[full] = np.add.reduceat(units, (ends - lengths)[full], dtype=np.uint32)
    return out.view(np.int32)


def scaled_hash(col: str, factor: float) -> Column:
    """Scaled 32-bit string hash of column `col`, equal to `scaled_hash_sql` but a whole Arrow batch at a time."""

    @F.pandas_udf(IntegerType())
    def batch(values: pd.Series) -> pd.Series:
        known = values.notna().to_numpy()
        scaled = np.nan_to_num(string_hashes(values[known].tolist()) * float(factor), nan=0.0)
        out = pd.Series(pd.NA, index=values.index, dtype="Int32")
        out[known] = np.clip(scaled, INT_MIN, INT_MAX).astype(np.int64).astype(np.int32)
        return out

    return batch(F.col(_quote_ident(col)))


def jvm_double_text(x: float) -> str:
    """One double in the JVM layout, with the shortest digits that read back to it."""
    if x != x:
        return "NaN"
    if x == float("inf"):
        return "Infinity"
    if x == float("-inf"):
        return "-Infinity"
    if x == 0.0:
        return "-0.0" if repr(x).startswith("-") else "0.0"
    sign, digit_tuple, exp = Decimal(repr(x)).normalize().as_tuple()
    digits = "".join(map(str, digit_tuple))
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return prefix + digits + "0" * exp + ".0"
        point = len(digits) + exp
        if point > 0:
            return prefix + digits[:point] + "." + digits[point:]
        return prefix + "0." + "0" * (-point) + digits
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{prefix}{mantissa}E{len(digits) + exp - 1}"


@F.pandas_udf(StringType())
def _double_text_batch(values: pd.Series) -> pd.Series:
    return pd.Series([jvm_double_text(v) for v in values.tolist()], dtype=object)


def double_text(col: Column) -> Column:
    """Shortest round-trip decimal text of a double column in the JVM layout; null stays null."""
    return F.when(col.isNotNull(), _double_text_batch(col))
