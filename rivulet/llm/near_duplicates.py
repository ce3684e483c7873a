"""Near-duplicate documents by shingle sets: MinHash candidates, exact confirmation, components.

1. Each text becomes the set of its distinct five-word shingles. One-permutation hashing keeps the
   smallest hash in each of 128 bins; empty bins copy a random full one (optimal densification).
2. Texts with equal sets form one class, and only the class's smallest id goes on.
3. Bands of bins put classes into buckets. A band has as many bins as leave two sets of the least
   similarity asked for a probability of more than 0.999999 to share a bucket: 5 at 0.85, 4 at 0.8.
4. In each bucket one member is the centre and all others are compared with it: a star, not all
   pairs. Sizes, MinHash bits and parities rule most dissimilar pairs out; full sets decide on the rest. Buckets whose members do not end up in one component
   go through further stars around other members until no unseen pair could join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import bucket_components
from rivulet.llm.storage import bounded_batches, read_table, stored
from rivulet.llm.words import NON_SPACE, find_words, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BINS = 128
# Probability with which a pair of the least similarity may share no bucket.
MISSED = 1e-6
# The one-bit sketches of two similar sets differ in no more bits than the average and this many deviations.
DEVIATIONS = 6.2
# Every shingle flips one of 512 parity bits. Two sets differ in at most as many parities as they have
# shingles not in common, so this rules pairs out without ever losing a link.
PARITY_BITS = 512
_BITS = ["bits1", "bits2"]
_PARITIES = [f"parity{i}" for i in range(PARITY_BITS // 64)]
_NUMBERS = ["n_shingles", "digest1", "digest2", *_BITS, *_PARITIES]

_random = np.random.default_rng(20240304)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
# Row i: the order in which empty bin i tries the others.
_DONORS = np.stack([_random.permutation(BINS) for _ in range(BINS)])
_SALT = _random.integers(1, 2**63, BINS, dtype=np.uint64)


def band_rows(percent: int) -> int:
    """The most bins a band can have without missing pairs of this similarity."""
    fits = lambda rows: (1 - (percent / 100) ** rows) ** (BINS // rows) <= MISSED
    rows = max(filter(fits, range(1, BINS + 1)), default=0)
    if not rows:
        raise ValueError(f"{BINS} bins are too few to find pairs of {percent} percent")
    return rows


def sketch_bits(percent: int) -> int:
    """Bits of 128 by which the one-bit sketches of two sets of this similarity may differ."""
    share = (1 - percent / 100) / 2
    return int(BINS * share + DEVIATIONS * (BINS * share * (1 - share)) ** 0.5)


def shingles(hashes: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of every run of `words` words; a shorter text is one run."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(words, n)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : n - size + 1 + i]
    return np.unique(mix(out))


def bin_minima(items: np.ndarray) -> np.ndarray:
    """One value per bin for a non-empty sorted set of hashes."""
    first = np.searchsorted(items, _EDGES)
    full = np.diff(first, append=len(items)) > 0
    source = np.arange(BINS)
    if not full.all():
        empty = np.flatnonzero(~full)
        source[empty] = _DONORS[empty, full[_DONORS[empty]].argmax(axis=1)]
    return items[first[source]]


def _sketch(item: np.ndarray, rows: int) -> tuple[list[int], list[int]]:
    """Bucket keys of bands of `rows` bins, and 128 single bits as two numbers."""
    minima, bands = bin_minima(item), BINS // rows
    keys = np.zeros(bands, np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for column in minima[: bands * rows].reshape(bands, rows).T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    bits = np.packbits((mix(minima ^ _SALT) & np.uint64(1)).astype(np.uint8)).view(np.int64)
    return keys.view(np.int64), bits


def parities(items: np.ndarray) -> np.ndarray:
    """For each of 512 cells, whether an odd number of the items falls into it, as eight numbers."""
    cells = np.bincount((items % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _sketches(rows_of_band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column(1), NON_SPACE)
            rows = []
            for i in range(batch.num_rows):
                items = shingles(words.hash[words.first[i] : words.first[i + 1]])
                if not len(items):
                    rows.append((0, *[None] * (len(_NUMBERS) - 1), None))
                    continue
                keys, bits = _sketch(items, rows_of_band)
                digest = [int(mix(items ^ salt).sum(dtype=np.uint64).view(np.int64)) for salt in _SALT[:2]]
                rows.append((len(items), *digest, *bits.tolist(), *parities(items).tolist(), keys))
            *numbers, keys = list(zip(*rows, strict=True)) or [[]] * (len(_NUMBERS) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in numbers), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", *_NUMBERS, "keys"],
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = find_words(batch.column(1), NON_SPACE)
        sets = [shingles(words.hash[words.first[i] : words.first[i + 1]]).tobytes() for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "items"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, one, two = batch.columns
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(c[i].as_buffer(), np.uint64) for c in (one, two))
                small, large = (x, y) if len(x) <= len(y) else (y, x)
                at = np.searchsorted(large, small)
                shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep))

    return run


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have a similarity of `percent` or more;
    component_id is the smallest id reachable over links, and only that document is kept. Texts that
    are null or hold no words have no shingles, link to nothing and are kept, as are rows without an
    id, whose component is null. A repeated row shares the fate of the row it repeats.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = ", ".join(f"{name} long" for name in ["doc_id", *_NUMBERS]) + ", keys array<long>"
    sketches = stored(texts.mapInArrow(_sketches(band_rows(percent)), schema), "sketches")

    digest = ["digest1", "digest2"]
    first = sketches.where("doc_id is not null and n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    classes = stored(
        sketches.select("doc_id", "n_shingles", *digest).join(first, digest, "left").drop(*digest), "classes"
    )
    nodes = sketches.join(first.select("node"), F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"])
    joined = _links(texts, nodes, percent)
    found = joined.withColumnRenamed("component", "_component")
    own = F.coalesce("_component", "node", "doc_id")
    return classes.join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"),
    )


def _links(texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the confirmed links between distinct sets."""
    rows = nodes.select(F.explode("keys").alias("bucket"), F.col("doc_id").alias("node"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("_lo"), F.max("node").alias("_hi")).where("_lo < _hi")
    members = rows.join(shared.select("bucket"), "bucket", "left_semi")
    # Only members of shared buckets carry their sketches on.
    facts = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), *_BITS, *_PARITIES, "keys")
    members = stored(members.join(facts, "node").select("bucket", *facts.columns), "buckets")
    sets = stored(
        texts.withColumnRenamed("doc_id", "node")
        .join(members.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
        .mapInArrow(_sets, "node long, items binary"),
        "sets",
    )

    def near(a: str, b: str) -> Column:
        """Sizes and sketches that allow the similarity asked for."""
        differ = lambda names: sum((F.bit_count(F.expr(f"{a}{n} ^ {b}{n}")) for n in names), F.lit(0))
        small, large = F.least(f"{a}size", f"{b}size"), F.greatest(f"{a}size", f"{b}size")
        # With u shingles in the union and s in common, s >= percent * u, so u - s <= (100 - percent) / (100 + percent) * (u + s).
        apart = differ(_PARITIES) * (100 + percent) <= (small + large) * (100 - percent)
        similar = (small * 100 >= large * percent) & apart & (differ(_BITS) <= sketch_bits(percent))
        # A pair counts in the first bucket it shares only. That bucket stays open until the pair was compared
        # there or belongs to one component.
        return similar & (F.get(F.array_intersect(f"{a}keys", f"{b}keys"), 0) == F.col("bucket"))

    def confirm(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        return (
            pairs.join(sets.select(F.col("node").alias("b"), F.col("items").alias("two")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("items").alias("one")), "a")
            .select("a", "b", "one", "two")
            .mapInArrow(_confirm(percent), "a long, b long")
        )

    return bucket_components(members, near, confirm)


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all `documents`: which document of each group stays."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
