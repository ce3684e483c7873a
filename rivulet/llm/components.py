"""Connected components of a link table, with every step a Spark join or aggregate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

# Members compared with all others of their bucket: one in the first round, then 64 times more each time.
STAR_GROWTH = 64


def bucket_components(
    members: DataFrame,
    near: Callable[[str, str], Column],
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Components (node, component) of nodes that share buckets, `members` being (bucket, node, facts...).

    `near` is a cheap condition on the facts of two members, whose columns begin with the given prefixes;
    it is part of the join, so pairs that fail it are never written. `confirm` keeps the true links of the
    remaining pairs (a, b). In each bucket one member is compared
    with all others: a star, not all pairs. A bucket is done once its remaining members belong to one
    component, since no further link could change anything; in the others more members become
    centres, so no link that joins two components is lost.
    """
    facts = [c for c in members.columns if c not in ("bucket", "node")]
    named = lambda prefix: [F.col(c).alias(prefix + c) for c in facts]
    found = None
    width = 1
    while True:
        label = F.lit(None).cast("long")
        if found is not None:
            members = members.join(found, "node", "left")
            label = F.col("component")
        members = members.select("bucket", "node", *facts, label.alias("component"))
        own = F.coalesce("component", "node")
        mixed = members.groupBy("bucket").agg(F.min(own).alias("_lo"), F.max(own).alias("_hi")).where("_lo < _hi")
        members = stored(members.join(mixed.select("bucket"), "bucket", "left_semi"), "open-buckets")
        if members.isEmpty():
            break
        # Members that already have links come first: their neighbours are likely neighbours of the rest.
        order = Window.partitionBy("bucket").orderBy(F.col("component").isNull(), "node")
        centres = stored(
            members.withColumn("_place", F.row_number().over(order))
            .where(F.col("_place") <= width)
            .select("bucket", F.col("node").alias("a"), own.alias("_a"), *named("a_")),
            "centres",
        )
        pairs = (
            members.select("bucket", F.col("node").alias("b"), own.alias("_b"), *named("b_"))
            .join(centres, "bucket")
            .where((F.col("a") != F.col("b")) & (F.col("_a") != F.col("_b")) & near("a_", "b_"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        links = stored(confirm(pairs), "confirmed")
        if found is not None:
            links = links.unionByName(found.select(F.col("component").alias("a"), F.col("node").alias("b")))
        found = components(links)
        members = members.select("bucket", "node", *facts).join(
            centres.select("bucket", F.col("a").alias("node")), ["bucket", "node"], "left_anti"
        )
        width *= STAR_GROWTH
    return found if found is not None else members.select("node", F.col("node").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (a, b: long) to the smallest node it can reach: (node, component).

    Only nodes whose component differs from themselves are returned. In each round every component
    joins its smallest neighbour, and chains of such joins are shortened by doubling, so the number
    of rounds grows with the logarithm of a component's size. A node with many links adds one
    partial row per task to each aggregate, and skewed joins are split by adaptive execution.
    """
    a, b = F.col("a"), F.col("b")
    ordered = lambda df: df.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    links = stored(ordered(links), "links")
    found = None
    while not links.isEmpty():
        parents = _roots(stored(links.groupBy("b").agg(F.min("a").alias("a")), "parents"))
        new = parents.select(F.col("b").alias("node"), F.col("a").alias("component"))
        if found is not None:
            moved = new.select(F.col("node").alias("component"), F.col("component").alias("_to"))
            new = new.unionByName(
                found.join(moved, "component", "left").select("node", F.coalesce("_to", "component").alias("component"))
            )
        found = stored(new, "components")
        for end in ("a", "b"):
            to = parents.select(F.col("b").alias(end), F.col("a").alias("_to"))
            links = links.join(to, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
        links = stored(ordered(links), "links")
    return links.select(a.alias("node"), b.alias("component")) if found is None else found


def _roots(parents: DataFrame) -> DataFrame:
    """Follow each node's chain of ever smaller parents (b to a) to its end."""
    while True:
        above = parents.select(F.col("b").alias("a"), F.col("a").alias("_up"))
        if parents.join(above, "a", "left_semi").isEmpty():
            return parents
        parents = stored(parents.join(above, "a", "left").select("b", F.coalesce("_up", "a").alias("a")), "parents")
