"""A user's own aggregates that combine partial results, for groups of any size.

An aggregate is three functions around a small state, a tuple: `accumulate` makes the state of some rows of a
group, `merge` joins two states, and `emit` turns the final state into result rows, one for an
ordinary aggregate or any number for a table aggregate. Rows are accumulated where they are read; only one state per
task and group is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# States that a task keeps in memory; with more groups it sends them on and begins anew.
STATES_KEPT = 50_000


class UserAggregate(NamedTuple):
    """`state` and `result` are the schemas of the state and of the result rows, without the keys.

    `accumulate` gets an Arrow table, in which nulls and NaN stay distinct. `merge` must not depend on the order
    of the states.
    """

    state: str
    result: str
    accumulate: Callable[[pa.Table], tuple]
    merge: Callable[[tuple, tuple], tuple]
    emit: Callable[[tuple], Iterable[tuple]]


def _schema(df: DataFrame, keys: list[str], columns: str) -> StructType:
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(columns)])


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def partial_states(df: DataFrame, keys: list[str], aggregate: UserAggregate) -> DataFrame:
    """The state of each group in each task: the keys, then the state's columns."""
    schema = _schema(df, keys, aggregate.state)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple[Any, ...], tuple] = {}
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            numbered = rows.select(keys).append_column("_row", pa.array(np.arange(len(rows))))
            groups = numbered.group_by(keys, use_threads=False).aggregate([("_row", "list")])
            for *key, members in zip(*(groups[name].to_pylist() for name in [*keys, "_row_list"]), strict=True):
                state = aggregate.accumulate(rows.take(members))
                key = tuple(key)
                states[key] = aggregate.merge(states[key], state) if key in states else state
            if len(states) > STATES_KEPT:
                yield _batch([key + state for key, state in states.items()], arrow)
                states = {}
        yield _batch([key + state for key, state in states.items()], arrow)

    return df.mapInArrow(run, schema)


def aggregate_groups(df: DataFrame, keys: list[str], aggregate: UserAggregate) -> DataFrame:
    """The result rows of `aggregate` for every group: the keys, then the result's columns. A null key is a group."""
    schema = _schema(df, keys, aggregate.result)
    arrow = to_arrow_schema(schema)

    def finish(key: tuple[pa.Scalar, ...], states: pa.Table) -> pa.Table:
        columns = [states[name].to_pylist() for name in states.column_names[len(keys) :]]
        state = functools.reduce(aggregate.merge, zip(*columns, strict=True))
        values = tuple(value.as_py() for value in key)
        return pa.Table.from_batches([_batch([values + tuple(row) for row in aggregate.emit(state)], arrow)])

    return partial_states(df, keys, aggregate).groupBy(*keys).applyInArrow(finish, schema)
