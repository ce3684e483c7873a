"""Benchmark phrases in training documents, found through a positional inverted index.

The index is a table. Documents are cut into segments; for each segment and term it stores the
ascending positions of the term, so that no list grows with the corpus. Words are numbered through a
segment with a gap between documents, which keeps phrases inside one document.

A search looks up only the terms of the test items. Per segment it starts from each phrase's rarest
term, shifts the lists of the other terms by their offsets in the phrase, and intersects them. Nothing
of the corpus but those lists is shuffled. With a `slack`, every word may also stand that many places
before or after its own place: a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import bounded_batches, read_table, stored
from rivulet.llm.words import ALPHANUMERIC, find_words

PHRASE_WORDS = 10
# Places by which words of a proximity match may be off.
SLACK = 2
GAP = PHRASE_WORDS + 2 * SLACK + 1
# Test items searched for in one pass over the index.
ITEMS_PER_PASS = 20_000


class PhraseIndex(NamedTuple):
    """postings: segment, term, positions. documents: segment and, per document, id, first position, words."""

    postings: DataFrame
    documents: DataFrame


_INDEX_SCHEMA = (
    "segment string, term long, positions binary, doc_ids array<long>, first array<long>, n_words array<long>"
)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    names = ["segment", "term", "positions", "doc_ids", "first", "n_words"]
    for number, batch in enumerate(batches):
        words = find_words(batch.column(1), ALPHANUMERIC)
        counts = np.diff(words.first)
        shift = GAP * np.arange(len(counts))
        position = (np.arange(len(words.hash)) + np.repeat(shift, counts)).astype(np.uint32)
        terms = words.hash.view(np.int64)
        order = np.argsort(terms, kind="stable")
        terms, position = terms[order], position[order]
        begins = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1)) if len(terms) else np.zeros(0, np.int64)
        # Steps between positions instead of positions: small numbers, which compress well.
        steps = np.diff(position, prepend=np.uint32(0))
        steps[begins] = position[begins]
        lists = pa.Array.from_buffers(
            pa.binary(),
            len(begins),
            [None, pa.py_buffer(np.append(begins, len(terms)).astype(np.int32) * np.int32(4)), pa.py_buffer(steps)],
        )
        name = f"{task}-{number}"
        numbers = lambda x: pa.array([x], pa.list_(pa.int64()))
        none = pa.nulls(len(begins), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(begins), pa.string()), pa.array(terms[begins]), lists, none, none, none], names)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), numbers(words.first[:-1] + shift), numbers(counts)],
            names,
        )


def build_index(docs: DataFrame) -> PhraseIndex:
    """Write the index of all words of `docs` (doc_id, text) and return its two tables.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Null
    texts have no words. Rows are kept apart even if their ids are null or repeated.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_segments, _INDEX_SCHEMA)
    table = stored(rows, "phrase-index")
    return PhraseIndex(
        table.where("term is not null").select("segment", "term", "positions"),
        table.where("term is null").select("segment", "doc_ids", "first", "n_words"),
    )


def _phrases(items: pd.DataFrame) -> dict[tuple[int, ...], set]:
    """Every window of consecutive words, with the ids of the items that have it."""
    words = find_words(pa.array(items["text"], pa.string()), ALPHANUMERIC)
    found: dict[tuple[int, ...], set] = {}
    for i, item in enumerate(items["item_id"]):
        terms = words.hash[words.first[i] : words.first[i + 1]].view(np.int64).tolist()
        for at in range(max(1, len(terms) - PHRASE_WORDS + 1) if terms else 0):
            found.setdefault(tuple(terms[at : at + PHRASE_WORDS]), set()).add(item)
    return found


def occurrences(lists: list[np.ndarray], slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase begins, given its words' ascending positions, and whether the match is exact.

    Lists are intersected from the shortest on, each shifted by its word's offset in the phrase.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    begins = lists[order[0]].astype(np.int64) - order[0]
    exact = np.ones(len(begins), bool)
    for offset in order[1:]:
        if not len(begins):
            break
        places, wanted = lists[offset], begins + offset
        after = np.searchsorted(places, wanted)
        right = places[np.minimum(after, len(places) - 1)].astype(np.int64)
        left = places[np.maximum(after - 1, 0)].astype(np.int64)
        away = np.minimum(np.abs(right - wanted), np.abs(left - wanted))
        near = away <= slack
        begins, exact = begins[near], (exact & (away == 0))[near]
    return begins, exact


def _searcher(phrases: dict[tuple[int, ...], set], slack: int):
    """Find all phrases in one segment: its postings and its document row come as one group."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["positions"].isna()].iloc[0]
        listed = rows[rows["positions"].notna()]
        places = {
            int(term): np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.uint32)
            for term, steps in zip(listed["term"], listed["positions"], strict=True)
        }
        first, n_words = np.asarray(about["first"]), np.asarray(about["n_words"])
        hits: dict[int, list] = {}
        items: dict[int, set] = {}
        close: dict[int, set] = {}
        for phrase, owners in phrases.items():
            if not all(term in places for term in phrase):
                continue
            lists = [places[term] for term in phrase]
            begins, exact = occurrences(lists, slack)
            # A displaced match may seem to begin before its document; its rarest word stands where it was found.
            rarest = min(range(len(lists)), key=lambda i: len(lists[i]))
            docs = np.searchsorted(first, begins + rarest, side="right") - 1
            for at, same, doc in zip(begins.tolist(), exact.tolist(), docs.tolist(), strict=True):
                close.setdefault(doc, set()).update(owners)
                if same:
                    hits.setdefault(doc, []).append((at, len(phrase)))
                    items.setdefault(doc, set()).update(owners)
        out = []
        for doc, (doc_id, words) in enumerate(zip(about["doc_ids"], n_words.tolist(), strict=True)):
            covered = sorted({p for at, size in hits.get(doc, ()) for p in range(at, at + size)})
            known = [[str(x) for x in found.get(doc, ()) if x is not None] for found in (items, close)]
            out.append((about["segment"], doc, doc_id, words, covered, *known))
        columns = ["segment", "place", "doc_id", "n_words", "covered", "items", "near_items"]
        return pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return search


_FOUND_SCHEMA = (
    "segment string, place int, doc_id long, n_words long, covered array<long>, items array<string>, "
    "near_items array<string>"
)


def search_index(index: PhraseIndex, items: DataFrame, slack: int = SLACK) -> DataFrame:
    """Search for every 10-word window of `items` (item_id, text) in the indexed documents.

    Returns per document: doc_id, n_words, n_hit (words inside an exact match), items (ids with exact
    matches, sorted as text) and near_items (exact or proximity). An item of fewer words is one window;
    one without words matches nothing. Items without an id mark words but are not listed. `items` is
    the query set: it passes through the driver to every task in parts of about ITEMS_PER_PASS items.
    """
    if slack > SLACK:
        raise ValueError(f"documents lie far enough apart for a slack of {SLACK}")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        columns = {"item_id": [row[0] for row in part], "text": [row[1] for row in part]}
        result = _search(index, _phrases(pd.DataFrame(columns, dtype=object)), slack)
        found = result if found is None else found.unionByName(result)
    if passes > 1:
        every = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(*map(every, ("covered", "items", "near_items")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("covered").cast("long").alias("n_hit"),
        F.array_sort("items").alias("items"),
        F.array_sort("near_items").alias("near_items"),
    )


def _search(index: PhraseIndex, phrases: dict[tuple[int, ...], set], slack: int) -> DataFrame:
    terms = pd.DataFrame({"term": sorted({term for phrase in phrases for term in phrase})}, dtype="int64")
    wanted = index.postings.sparkSession.createDataFrame(terms, "term long")
    rows = (
        index.postings.join(F.broadcast(wanted), "term", "left_semi")
        .unionByName(index.documents, allowMissingColumns=True)
        # pandas would turn a column of numbers and nulls into doubles.
        .select("segment", F.coalesce("term", F.lit(0)).alias("term"), "positions", "doc_ids", "first", "n_words")
    )
    return rows.groupBy("segment").applyInPandas(_searcher(phrases, slack), _FOUND_SCHEMA)


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every one of `documents` stands in `benchmark`, and in which items.

    items_sha256 is the hash of the comma-joined ids, so that reports compare without listing them.
    """
    index = build_index(read_table(spark, table_dir, "documents"))
    found = search_index(index, read_table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
