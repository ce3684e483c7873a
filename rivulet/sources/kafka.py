"""Kafka topics.

Spark's Kafka source delivers rows `key BINARY, value BINARY, topic, partition, offset,
timestamp, timestampType`. The connection is built by `kafka_source` / `kafka_sink`; everything
after it (decoding, parsing, encoding messages) works on DataFrames of that shape, so the same
code runs on a live topic or on a stored capture of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one topic from a broker list, with an optional consumer group."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_sink(df: DataFrame, brokers: str, topic: str, checkpoint: str):
    """Write the `key`/`value` columns of all present input to a topic; the query then ends."""
    return (
        df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def in_key_order(df: DataFrame) -> DataFrame:
    """All messages of a key in one partition, in `seq` order: a producer keeps the order of a partition.
    Messages without a key have no order to keep and are spread out."""
    if "seq" not in df.columns:
        return df
    return df.repartition("key", F.when(F.col("key").isNull(), F.col("seq"))).sortWithinPartitions("seq")


def write_kafka_batch(df: DataFrame, brokers: str, topic: str) -> None:
    """Batch write of `key`/`value` columns to a topic, each key's messages in `seq` order."""
    (
        in_key_order(df).select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def decoded_text(col: Column) -> Column:
    """UTF-8 text of a binary column; every invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))
