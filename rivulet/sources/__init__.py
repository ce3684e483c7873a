"""Readers and writers: named parquet tables (batch and replayed as a stream), text files,
headerless CSV tables with a declared schema, and Kafka topics."""
