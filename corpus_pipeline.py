"""From raw documents to balanced shards for training, one stored table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.llm.language_spans import UNKNOWN, held_out, label_languages, learn_languages
from rivulet.llm.mixture import LEVELS, WEIGHTS, mix_sources, with_domain
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.phrase_index import build_index, search_index
from rivulet.llm.shard_slots import assign_shards
from rivulet.llm.storage import read_table, stored

# A text is rejected if its main language holds a smaller share of its letters.
LANGUAGE_SHARE = 0.5
# Texts whose shingles agree by this percentage count as copies of each other.
COPY_PERCENT = 80


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the listed ids. Rows that have no id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those with no main language."""
    labels = label_languages(docs, learn_languages(docs.where(~held_out())))
    return _without(docs, labels.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LANGUAGE_SHARE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, COPY_PERCENT).where(~F.col("kept")))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = search_index(build_index(docs), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.col("n_hit") > 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights; in scarce sources they occur several times."""
    return mix_sources(with_domain(docs), list(LEVELS), WEIGHTS).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every remaining document a shard and a place in it."""
    return assign_shards(docs, work_path(spark, "slot-map"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("mixture", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
