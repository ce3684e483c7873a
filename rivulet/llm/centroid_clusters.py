"""Centroid clustering of vectors with exact integer arithmetic.

Vectors are packed into blocks. Beside its vectors a block keeps their inner products with all centroids.
When centroids move, only the components that changed are multiplied and added to the stored products, and
each vector goes to the centroid with the smallest squared distance. Every round writes a new generation
of blocks to the shared folder, so no round depends on an executor of an earlier one; the generation before is
then removed. A block also keeps the sum of its vectors by cluster, so the next centroids need only these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.llm.storage import bounded_batches, read_table, remove_folder
from rivulet.llm.vectors import finite_rows, scaled_integers

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
SEED = 3
# Larger integers count as this much, which keeps them in 32 bits.
LIMIT = 1 << 30

Block = tuple[pa.Array, np.ndarray, np.ndarray]
BLOCKS = "ids array<long>, vectors binary, products binary, clusters binary, sums array<long>"


def _first_blocks(size: int, scale: int, clusters: int) -> Callable[[pa.RecordBatch], Iterator[Block]]:
    """Blocks of a batch of (vec_id, embedding), whose products are those with centroids at the origin."""

    def read(batch: pa.RecordBatch) -> Iterator[Block]:
        rows, matrix = finite_rows(batch.column(1), size)
        if len(rows):
            ids = batch.column(0).take(pa.array(rows))
            yield ids, scaled_integers(matrix, scale, LIMIT), np.zeros((len(rows), clusters), np.int64)

    return read


def _stored_blocks(size: int, clusters: int) -> Callable[[pa.RecordBatch], Iterator[Block]]:
    """Blocks of a batch of an earlier generation."""

    def read(batch: pa.RecordBatch) -> Iterator[Block]:
        for row in range(batch.num_rows):
            vectors, products = (batch.column(name)[row].as_buffer() for name in ("vectors", "products"))
            yield (
                batch.column("ids")[row].values,
                np.frombuffer(vectors, np.int32).reshape(-1, size).astype(np.int64),
                np.frombuffer(products, np.int64).reshape(-1, clusters).copy(),
            )

    return read


def distances(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to centroids. Exact for results below 2**63: excess bits cancel out."""
    return (vectors * vectors).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)


def _moved(read: Callable[[pa.RecordBatch], Iterator[Block]], before: np.ndarray, after: np.ndarray):
    """The next generation of blocks, for centroids that moved from `before` to `after`."""
    change = after - before

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, products in read(batch):
                for number, row in enumerate(change):
                    moved = np.flatnonzero(row)
                    if len(moved):
                        products[:, number] += vectors[:, moved] @ row[moved]
                clusters = distances(vectors, products, after).argmin(axis=1)
                members = (clusters == np.arange(len(after))[:, None]).astype(np.int64)
                sums = np.column_stack([members.sum(axis=1), members @ vectors])
                binary = (vectors.astype(np.int32), products, clusters.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                        *(pa.array([x.tobytes()], pa.binary()) for x in binary),
                        pa.array([sums.ravel()], pa.list_(pa.int64())),
                    ],
                    ["ids", "vectors", "products", "clusters", "sums"],
                )

    return run


def _next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Rounded-down means of the clusters; an empty cluster keeps its centroid."""
    parts = blocks.select(F.posexplode("sums").alias("place", "part"))
    totals = parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect()
    table = np.zeros(centroids.shape[0] * (centroids.shape[1] + 1), object)
    for row in totals:
        table[row.place] = int(row.total)
    table = table.reshape(len(centroids), -1)
    means = [row[1:] // row[0] if row[0] else old for row, old in zip(table, centroids, strict=True)]
    return np.array(means).astype(np.int64)


def _assigned(size: int, centroids: np.ndarray):
    read = _stored_blocks(size, len(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (ids, vectors, products) in enumerate(read(batch)):
                clusters = np.frombuffer(batch.column("clusters")[row].as_buffer(), np.int32)
                distance = distances(vectors, products, centroids)[np.arange(len(clusters)), clusters]
                yield pa.RecordBatch.from_arrays([ids, pa.array(clusters), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    scale: int = SCALE,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of each vector (vec_id, cluster, distance) and the centroids, one row for each cluster.

    `vectors` has (vec_id, embedding). Only vectors of exactly `size` finite components take part; components
    count as floor(scale * x). The first centroids are the vectors whose SHA-256 of "<seed>:<vec_id>" is smallest.
    Each round assigns every vector to the nearest centroid (of equally near ones to the first), then moves every
    centroid to the rounded-down mean of its vectors; at last vectors are assigned once more. `distance` is squared.

    Repeated rows count each time. Rows without an id take part, but never as a first centroid. With fewer
    vectors than `clusters` there are as many clusters as vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # A sum over the components is finite only if all are: NaN and infinities carry on.
    total = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * 0)
    fits = F.col("vec_id").isNotNull() & (F.size("embedding") == size) & (total == 0)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.embedding for r in rows.where(fits).orderBy(order, "embedding").limit(clusters).collect()]
    centroids = scaled_integers(np.array(first, np.float64).reshape(-1, size), scale, LIMIT)
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    folder = work_path(spark, "centroid-blocks")
    rows.mapInArrow(_moved(_first_blocks(size, scale, len(first)), np.zeros_like(centroids), centroids), BLOCKS).write.parquet(f"{folder}/0")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/0")
    for number in range(1, rounds + 1):
        after = _next_centroids(blocks, centroids)
        if (after == centroids).all():
            break  # nothing moves any more
        blocks.mapInArrow(_moved(_stored_blocks(size, len(first)), centroids, after), BLOCKS).write.parquet(f"{folder}/{number}")
        blocks, centroids = spark.read.schema(BLOCKS).parquet(f"{folder}/{number}"), after
        remove_folder(spark, f"{folder}/{number - 1}")
    return blocks.mapInArrow(_assigned(size, centroids), "vec_id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cluster of every vector of `embeddings`, with the squared distances summed by cluster and in all."""
    assigned, centroids = cluster_vectors(read_table(spark, table_dir, "embeddings"))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    most = 2**63 - 1
    inertia = min(sum(int(r.inertia) for r in sums), most)
    about = [(r.cluster, min(int(r.inertia), most), inertia, digests[r.cluster]) for r in sums]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
