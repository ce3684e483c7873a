"""Preparing text and vectors for training language models, at corpus scale.

Each module is one operator: near duplicates, benchmark phrases, shards, language spans, personal
data, URL rules, web archives, source mixtures, fuzzy lines and exact vector search. Operators take
and return DataFrames; functions named after a job take `(spark, table_dir)`.
"""
