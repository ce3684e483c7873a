"""Declared schemas of the input tables. Schemas are always passed, never inferred."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSOR_LINES = StructType([
    StructField("seq", LongType()),
    StructField("batch", LongType()),
    StructField("source", StringType()),
    StructField("line", StringType()),
])

SENSOR_READINGS = StructType([
    StructField("seq", LongType()),
    StructField("batch", LongType()),
    StructField("id", StringType()),
    StructField("timestamp", LongType()),
    StructField("temperature", DoubleType()),
])

TEXT_LINES = StructType([
    StructField("seq", LongType()),
    StructField("batch", LongType()),
    StructField("source", StringType()),
    StructField("value", StringType()),
])

KAFKA_MESSAGES = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The reading record: id, event time in epoch seconds, temperature.
READING = StructType([
    StructField("id", StringType()),
    StructField("timestamp", LongType()),
    StructField("temperature", DoubleType()),
])

TABLES = {
    "sensor_lines": SENSOR_LINES,
    "sensor_readings": SENSOR_READINGS,
    "text_lines": TEXT_LINES,
    "kafka_messages": KAFKA_MESSAGES,
}
