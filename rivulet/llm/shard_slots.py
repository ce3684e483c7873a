"""Shards through fixed virtual slots and a versioned slot-to-shard map.

A document's slot is a hash of its id and never changes. Which shard a slot belongs to stands in a
small table. Rebalancing adds a version to that table that moves a few slots; everything else stays
where it is, and old versions remain readable. Only the totals of the slots reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.llm.storage import read_table, stored

SLOTS = 8192
SHARDS = 16


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus one), text_crc32 and virtual_slot of each row.

    A null text counts as empty. Rows without an id are spread by their text.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.xxhash64(F.when(F.col("doc_id").isNull(), text), "doc_id"), F.lit(0))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def rebalance(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The slots to move, and where to, so that shards hold nearly equal bytes.

    Slots go one at a time from the fullest shard to the emptiest, always the one whose size is closest
    to half their difference. It ends when no move makes any shard's load more even.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, size in sizes.items():
        held[slot_map[slot]].append((size, slot))
    loads = []
    for shard, slots in enumerate(held):
        slots.sort()
        loads.append((sum(size for size, _ in slots), shard))
    loads.sort()
    moves: dict[int, int] = {}
    while len(loads) > 1:
        (low, to), (high, source) = loads[0], loads[-1]
        own = held[source]
        at = bisect_left(own, ((high - low) // 2, -1))
        near = [x for x in own[max(0, at - 1) : at + 1] if 0 < x[0] < high - low]
        if not near:
            loads.pop()  # its slots are too large to move; go on with the others
            continue
        best = min(near, key=lambda x: (abs(2 * x[0] - (high - low)), x[1]))
        own.remove(best)
        insort(held[to], best)
        moves[best[1]] = to
        loads = loads[1:-1]
        insort(loads, (low + best[0], to))
        insort(loads, (high - best[0], source))
    return {slot: shard for slot, shard in moves.items() if slot_map[slot] != shard}


def write_version(spark: SparkSession, path: str, version: int, moves: dict[int, int]) -> None:
    """Add a version to the map stored at `path`: the slots that change, with their new shard."""
    rows = spark.createDataFrame([(version, *move) for move in sorted(moves.items())], "version int, slot int, shard int")
    rows.coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """The slot-to-shard map as of a version, the latest by default."""
    rows = spark.read.schema("version int, slot int, shard int").parquet(path)
    if version is not None:
        rows = rows.where(F.col("version") <= version)
    return {row["slot"]: row["shard"] for row in rows.groupBy("slot").agg(F.max_by("shard", "version").alias("shard")).collect()}


def assign_shards(docs: DataFrame, map_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its size, checksum, shard and place in the shard.

    A new map deals slots out in turn; then, as on later runs over the same `map_path`, a further version
    evens out the bytes. `slot` numbers the rows of a shard from 0, by virtual slot and id. Rows with the
    same id share a shard.
    """
    spark = docs.sparkSession
    rows = stored(with_slots(docs, slots), "slots")
    totals = {
        row["virtual_slot"]: (row["bytes"], row["rows"])
        for row in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    }
    try:
        version = spark.read.parquet(map_path).agg(F.max("version")).first()[0]
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        version = 1
        write_version(spark, map_path, version, {slot: slot % shards for slot in range(slots)})
    moves = rebalance(read_map(spark, map_path), {slot: size for slot, (size, _) in totals.items()}, shards)
    if moves:
        version += 1
        write_version(spark, map_path, version, moves)
    slot_map = read_map(spark, map_path)
    begins, places = [0] * shards, []
    for slot in range(slots):
        shard = slot_map[slot]
        places.append((slot, shard, begins[shard]))
        begins[shard] += totals.get(slot, (0, 0))[1]
    # One row for each of a fixed number of slots.
    placed = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, _begin long"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("_place", F.row_number().over(within))
        .join(placed, "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("_begin") + F.col("_place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
            F.lit(version).alias("map_version"),
        )
    )


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """All `documents` in 16 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, table_dir, "documents"), work_path(spark, "slot-map"))
