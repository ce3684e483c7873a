"""Language of texts, word by word: spans of mixed-language text and one label for the whole.

Words are scored by how probable their byte trigrams are in each learned language. The script of a
word (from its lead bytes) leaves only languages written in that script. Viterbi then labels all words
of a text, where each change of language costs a penalty, so that single odd words do not break a
span. A whole Arrow batch of texts is decoded together, one word position after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import bounded_batches, read_table
from rivulet.llm.words import byte_class, raw_bytes

# About how many documents of a language are learned from; languages with fewer are learned whole.
TRAINING_DOCUMENTS = 5_000
FEATURES = 1 << 16
# Cost of a change of language, in natural-log units of probability.
SWITCH_PENALTY = 12.0
# A script belongs to a language if it makes up this share of the words learned from.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"

# Bytes of ASCII letters and of every character beyond ASCII; digits and punctuation part words.
_LETTERS = byte_class(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Unicode blocks by the lead bytes of their UTF-8 form.
SCRIPTS = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "east asian", "other")
_SCRIPT_OF_LEAD = np.full(256, SCRIPTS.index("other"), np.uint8)
for _leads, _script in (
    (range(0x00, 0x80), "latin"), (range(0x80, 0xC0), "latin"), (range(0xC2, 0xCE), "latin"), (range(0xCE, 0xD0), "greek"),
    (range(0xD0, 0xD5), "cyrillic"), (range(0xD6, 0xD8), "hebrew"), (range(0xD8, 0xDC), "arabic"),
    (range(0xE0, 0xE1), "indic"), (range(0xE3, 0xEE), "east asian"),
):
    _SCRIPT_OF_LEAD[list(_leads)] = SCRIPTS.index(_script)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class LanguageModel(NamedTuple):
    """languages: names. scores: log probability of each trigram feature by language. scripts: allowed or not."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


class _Spelling(NamedTuple):
    first: np.ndarray
    begins: np.ndarray
    script: np.ndarray
    feature: np.ndarray


def _spelling(column: pa.Array) -> _Spelling:
    """Words of all texts, their scripts, and one trigram feature for each byte of the words."""
    data, offsets = raw_bytes(column)
    inside = _LETTERS[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    where = np.flatnonzero(inside)
    starts = opens[where]
    letter = _LOWER[data[where]]
    # The two bytes before within the word; a word's own beginning counts as a space.
    back1 = np.where(starts, 32, np.concatenate(([32], letter[:-1]))[: len(letter)]).astype(np.uint32)
    second = np.concatenate(([True], starts[:-1]))[: len(starts)]
    back2 = np.where(starts | second, 32, np.concatenate(([32, 32], letter[:-2]))[: len(letter)]).astype(np.uint32)
    packed = letter | (back1 << np.uint32(8)) | (back2 << np.uint32(16))
    feature = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    begins = np.flatnonzero(starts)
    script = np.maximum.reduceat(_SCRIPT_OF_LEAD[data[where]], begins) if len(begins) else np.zeros(0, np.uint8)
    return _Spelling(np.searchsorted(where[begins], offsets), begins, script, feature)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of a batch by language; features from FEATURES on stand for scripts."""
    for batch in batches:
        for lang in batch.column(1).unique().to_pylist():
            texts = batch.column(0).filter(pa.compute.equal(batch.column(1), lang))
            spelling = _spelling(texts)
            counts = np.bincount(np.concatenate([spelling.feature, spelling.script + np.int64(FEATURES)]))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())],
                ["lang", "feature", "n"],
            )


def learn_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from `docs` (doc_id, text, lang), about `per_language` documents of each language.

    Rows without text or language teach nothing. The sample is chosen by a hash of the id. The model
    holds FEATURES numbers per language, which is all that reaches the driver.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30)
    counted = docs.where(chosen).select("text", "lang").mapInArrow(_count, "lang string, feature long, n long")
    totals = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    table[totals["feature"], totals["lang"].map(languages.index)] = totals["n"]
    spelling, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    scores = np.log(spelling / spelling.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, scores, scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0)))


def word_scores(spelling: _Spelling, model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language; languages of other scripts are far behind."""
    out = np.empty((len(spelling.begins), len(model.languages)), np.float32)
    for i in range(len(model.languages)):
        if len(spelling.begins):
            out[:, i] = np.add.reduceat(np.ascontiguousarray(model.scores[:, i])[spelling.feature], spelling.begins)
    allowed = model.scripts[spelling.script]
    allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language has leaves all of them
    return np.where(allowed, out, out - np.float32(1000))


def decode(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word of every text. Text i has the rows first[i]:first[i + 1] of scores.

    Longer texts come first, so the texts that still have a word at a position are a prefix.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than each position
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int32)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(steps):
        n = active[t]
        rows, value = begins[:n] + t, best[:n]
        if t:
            top = value.argmax(axis=1)
            least = value[np.arange(n), top, None] - np.float32(penalty)
            leader[rows], switched[rows] = top, value < least
            # Only differences count; a leader at 0 keeps long texts precise.
            value = np.maximum(value, least) - (least + np.float32(penalty))
        best[:n] = value + scores[rows]
    labels = np.zeros(len(scores), np.int32)
    label = best.argmax(axis=1).astype(np.int32)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        rows = begins[:n] + t
        labels[rows] = label[:n]
        if t:
            label[:n] = np.where(switched[rows, label[:n]], leader[rows], label[:n])
    return labels


def _labeller(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelling = _spelling(batch.column(1))
            labels = decode(word_scores(spelling, model), spelling.first) if model.languages else None
            letters = np.diff(spelling.begins, append=len(spelling.feature))
            names, shares, spans = [], [], []
            texts = batch.column(1).to_pylist()
            for i, text in enumerate(texts):
                own = slice(spelling.first[i], spelling.first[i + 1])
                if labels is None or own.start == own.stop or not (any(map(str.isalpha, text[:200])) or any(map(str.isalpha, text))):
                    names.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                weight = np.bincount(labels[own], letters[own], len(model.languages))
                names.append(model.languages[int(weight.argmax())])
                shares.append(float(weight.max() / weight.sum()))
                change = np.flatnonzero(np.diff(labels[own], prepend=-1))
                ends = np.append(change[1:], own.stop - own.start)
                spans.append([{"first": int(a), "end": int(b), "lang": model.languages[labels[own][a]]} for a, b in zip(change, ends, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return run


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, lang_pred, score, spans.

    lang_pred is the language with the most letters in its spans and score their share of all letters.
    spans are ranges of words (first, end exclusive) in one language. A text that is null or has no
    letter is `und` with score 0 and no spans. Equal texts always get equal labels.
    """
    bounded_batches(docs.sparkSession)
    schema = "doc_id long, lang_pred string, score double, spans array<struct<first: int, end: int, lang: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_labeller(model), schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids that no model is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of all `documents`, learned from those that are not held out."""
    docs = read_table(spark, table_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans")
    )
