"""Running values per key over a stream, computed by the batch operators in every micro-batch.

A keyed state function receives all new rows of a key in one call. Here a micro-batch is an ordinary
DataFrame instead: the two-level operators (`running_word_count`, `top2_changelog`) spread a common key over many
tasks, and what earlier micro-batches left behind enters as each key's first row.

That is kept in a folder of small tables: `epoch=n` holds the keys that micro-batch n changed, and every
SNAPSHOT_EVERY micro-batches `all=n` holds all keys. Micro-batch n reads only what lies before n and
overwrites what it writes, so one that is run again after a failure gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.config import matching_paths
from rivulet.operators import changelog, text

SNAPSHOT_EVERY = 32


class KeyedTotals:
    """The latest values of every key after each micro-batch, below one folder."""

    def __init__(self, folder: str, key: str, schema: str | StructType) -> None:
        self.folder, self.key, self.schema = folder, key, schema

    def _written(self, spark: SparkSession, kind: str, epoch: int) -> list[int]:
        """Numbers below `epoch` of the complete tables of a kind."""
        paths = matching_paths(spark, f"{self.folder}/{kind}=*/_SUCCESS")
        return [n for n in (int(path.split("/")[-2].partition("=")[2]) for path in paths) if n < epoch]

    def before(self, spark: SparkSession, epoch: int) -> DataFrame:
        """One row for each key seen in micro-batches before `epoch`."""
        start = max(self._written(spark, "all", epoch), default=-1)
        parts = [(start, "all")] if start >= 0 else []
        parts += [(n, "epoch") for n in sorted(self._written(spark, "epoch", epoch)) if n > start]
        if not parts:  # an empty list would start Python workers on the executors
            fields = StructType.fromDDL(self.schema) if isinstance(self.schema, str) else self.schema
            return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        tables = [spark.read.schema(self.schema).parquet(f"{self.folder}/{kind}={n}").withColumn("_n", F.lit(n)) for n, kind in parts]
        rows = tables[0]
        if len(tables) == 1:
            return rows.drop("_n")
        for table in tables[1:]:
            rows = rows.unionByName(table)
        values = [c for c in rows.columns if c not in (self.key, "_n")]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*values), "_n").alias("_v"))
        return latest.select(self.key, "_v.*")

    def write(self, changed: DataFrame, epoch: int) -> None:
        """Store the values that micro-batch `epoch` gave to the keys it changed."""
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{self.folder}/epoch={epoch}")
        if epoch % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            self.before(spark, epoch + 1).write.mode("overwrite").parquet(f"{self.folder}/all={epoch}")


# Turns a micro-batch and the values before it into the rows to emit and the new values of the keys it holds.
Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def start_running(
    stream: DataFrame,
    totals: KeyedTotals,
    step: Step,
    path: str,
    checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    emit: Callable[[DataFrame], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that appends the rows of every micro-batch as `<path>/epoch=<number>`.

    `prepare` turns the raw micro-batch into the rows that `step` takes; `emit` also sends the new rows elsewhere.
    """

    def advance(batch: DataFrame, epoch: int) -> None:
        rows = (prepare(batch, epoch) if prepare else batch).persist()
        present = rows.select(totals.key).distinct()
        before = totals.before(batch.sparkSession, epoch).join(present, totals.key, "left_semi").persist()
        try:
            out, after = step(rows, before)
            out.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
            if emit:
                emit(batch.sparkSession.read.schema(out.schema).parquet(f"{path}/epoch={epoch}"))
            totals.write(after, epoch)
        finally:
            before.unpersist()
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that the micro-batches of a query have written."""
    if not matching_paths(spark, f"{path}/epoch=*"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/epoch=*")


def start_running_counts(
    tokens: DataFrame, path: str, state: str, checkpoint: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None, emit: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Each token (seq, pos, word) of a stream with the count of its word so far.

    A stream of another form becomes tokens in `prepare`, micro-batch by micro-batch.
    """
    totals = KeyedTotals(state, "word", "word string, count bigint")

    def step(rows: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        return text.running_word_count(rows, before=before), text.counts_after(rows, before)

    return start_running(tokens, totals, step, path, checkpoint, prepare, emit)


def start_top2_changelog(
    readings: DataFrame, order: list[str], path: str, state: str, checkpoint: str, key: str = "id"
) -> StreamingQuery:
    """The changelog of the two highest temperatures per key (`changelog.top2_changelog`) over a stream."""
    totals = KeyedTotals(state, key, f"`{key}` string, first double, second double")

    def step(rows: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        return changelog.top2_changelog(rows, order, key, before=before), changelog.top2_after(rows, before, key)

    return start_running(readings.select(*order, key, "temperature"), totals, step, path, checkpoint)


def start_numbered_counts(lines: DataFrame, path: str, state: str, checkpoint: str) -> StreamingQuery:
    """`start_running_counts` over a stream of text files (`rivulet.sources.text.text_line_stream`).

    Lines are numbered from 0 in the order of file names within a micro-batch, and on from one to the next.
    """
    read = KeyedTotals(f"{state}-lines", "of", "of string, lines bigint")

    def tokens(batch: DataFrame, epoch: int) -> DataFrame:
        spark, lines = batch.sparkSession, batch.persist()
        before = read.before(spark, epoch).first()
        first = before.lines if before else 0
        read.write(spark.createDataFrame([("all files", first + lines.count())], read.schema), epoch)
        return text.words(text.tokenize(text.numbered_lines(lines, first)))

    return start_running_counts(lines, path, state, checkpoint, tokens)
