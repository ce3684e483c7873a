"""Whole jobs. Each public function takes (spark, table_dir), reads the named input tables
from `table_dir`, and returns its result as a DataFrame. Jobs that write (text, CSV, tables)
write under a fresh folder below `spark.checkpoint.dir` and return what they read back."""
