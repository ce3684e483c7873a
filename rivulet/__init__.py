"""rivulet: keyed sensor analytics and text counting on Spark DataFrames, SQL and Structured Streaming.

Modules:
  sources    readers and writers (tables, text, CSV, Kafka-shaped messages)
  functions  column functions (reading parser, Java-compatible split, hash and number text)
  operators  DataFrame -> DataFrame operators (aggregates, windows, changelogs, text counts, sketches)
  streaming  stateful streaming operators and query runners
  plans      whole jobs over named tables, each taking (spark, table_dir)
"""

__all__ = ["config", "schemas"]


def _ship_by_value() -> None:
    # Python functions of this package (pandas UDFs, state functions) travel to executors
    # with the task, so workers need no installed copy of the package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
