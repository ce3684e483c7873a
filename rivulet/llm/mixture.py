"""Mixing sources to target weights, with a token budget that runs down a tree.

Levels of the tree are columns, such as domain, language and source. A node shares its budget among
its children by weight. A child that cannot fill its share, even with all its texts repeated in several
epochs, takes what it has; the rest goes to its siblings first, and only what none of them can take has
already been left to the level above. Each leaf then takes its texts in an order that a seed fixes:
whole epochs, and of the last one the beginning that comes closest to the rest of its budget.

All steps are DataFrame operations. Texts are never shuffled: the selection comes down to one cut-off
value for each leaf, by which every document decides for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import read_table, stored

MAX_EPOCHS = 4
SEED = 17
# Ranges of the seeded order in which tokens are totalled before the exact cut is sought in one of them.
RANGES = 4096

LEVELS = ("domain", "lang", "source")
# Weight of a child by its column's value; values that are not listed weigh 1.
WEIGHTS = {
    "domain": {"note": 1.0, "article": 6.0, "book": 3.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
    "source": {},
}


def with_domain(docs: DataFrame) -> DataFrame:
    """Add `domain` by length, unless there is one: notes have under 1,000 characters, books 10,000 or more."""
    if "domain" in docs.columns:
        return docs
    size = F.coalesce(F.length("text"), F.lit(0))
    return docs.withColumn("domain", F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("book"))


def _weight(level: str, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    return F.coalesce(table[F.col(level).cast("string")], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: int | None, epochs: int) -> DataFrame:
    """Share `total` tokens (default: as many as there are) among leaves (levels..., tokens).

    Adds `budget`. It never exceeds tokens x epochs. Null values form a branch of their own.
    """
    all_tokens = F.sum("tokens").over(Window.partitionBy())
    tree = leaves.withColumn("_cap0", F.col("tokens").cast("double") * epochs).withColumn("_total", all_tokens)
    for level in levels:
        tree = tree.withColumn(f"_w_{level}", _weight(level, weights.get(level, {})))
        tree = tree.withColumn("_cap0", F.when(F.col(f"_w_{level}") > 0, F.col("_cap0")).otherwise(0.0))
    every = Window.partitionBy()
    wanted = F.col("_total").cast("double") if total is None else F.lit(float(total))
    tree = tree.withColumn("_budget", F.least(wanted, F.sum("_cap0").over(every)))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        children = tree.groupBy(*node).agg(
            F.first("_budget").alias("_budget"), F.first(f"_w_{level}").alias("_w"), F.sum("_cap0").alias("_cap")
        )
        siblings = Window.partitionBy(*parent)
        # Children that fill up at the lowest level come first; each either fills up, or all later ones do not.
        order = siblings.orderBy(F.col("_cap") / F.when(F.col("_w") > 0, F.col("_w")), F.col(level))
        before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        left = F.col("_budget") - (F.sum("_cap").over(before) - F.col("_cap"))
        weight_left = F.sum("_w").over(siblings) - (F.sum("_w").over(before) - F.col("_w"))
        full = F.coalesce(left * F.col("_w") >= F.col("_cap") * weight_left, F.lit(False)) | (F.col("_cap") == 0)
        children = children.withColumn("_full", full)
        taken = F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(siblings)
        share = F.when(F.col("_full"), F.col("_cap")).otherwise((F.col("_budget") - taken) * F.col("_w") / open_weight)
        children = children.select(*(F.col(c).alias(f"_k_{c}") for c in node), F.least(share, F.col("_cap")).alias("_share"))
        same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in node]
        tree = tree.join(children, same).drop("_budget", *(f"_k_{c}" for c in node)).withColumnRenamed("_share", "_budget")
    # Rounding to a thousandth first keeps whole budgets whole.
    return tree.select(*levels, "tokens", F.floor(F.round("_budget", 3)).cast("long").alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    total: int | None = None,
    epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The rows of `docs` (doc_id, text and the levels), as often as they are chosen, with `epoch` from 0
    (`mixture_epoch` if `docs` has a column `epoch` of its own).

    A leaf's tokens differ from its budget by half a text at most. Tokens are runs of
    characters that are not white space. Texts without any are left out, as they cannot fill a budget. Repeated rows stand at the same place in the order and are chosen together.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    keyed = docs.select(
        "*",
        *(F.col(level).alias(name) for level, name in zip(levels, names, strict=True)),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("_key"),
    )
    spans = keyed.select(*names, "_key", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("_tokens"))
    rows = stored(spans.where("_tokens > 0"), "mixture-tokens")
    leaves = stored(rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens")), "mixture-leaves")
    by_name = {name: weights.get(level, {}) for level, name in zip(levels, names, strict=True)}
    plan = leaf_budgets(leaves, names, by_name, total, epochs).select(
        F.xxhash64(*names, *(F.col(n).isNull() for n in names)).alias("_leaf"),
        F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_epochs"),
        (F.col("budget") % F.col("tokens")).alias("_rest"),
    )
    plan = stored(plan, "mixture-plan")
    leaf = F.xxhash64(*names, *(F.col(n).isNull() for n in names))
    place = F.shiftrightunsigned(F.xxhash64("_key", "_epochs"), 1)
    placed = rows.select(leaf.alias("_leaf"), "_key", "_tokens").join(plan, "_leaf").where("_rest > 0")
    placed = placed.select("_leaf", "_rest", "_tokens", place.alias("_place"))
    part = F.floor(F.col("_place") / F.lit((1 << 63) // RANGES)).cast("int")
    totals = placed.groupBy("_leaf", part.alias("_part")).agg(F.sum("_tokens").alias("_n"), F.first("_rest").alias("_rest"))
    upto = Window.partitionBy("_leaf").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("_upto", F.sum("_n").over(upto))
    # The one range of each leaf in which its budget runs out.
    last = totals.where("_upto > _rest and _upto - _n <= _rest").select("_leaf", "_part", (F.col("_rest") - F.col("_upto") + F.col("_n")).alias("_left"))
    inside = placed.withColumn("_part", part).join(last, ["_leaf", "_part"])
    inside = inside.groupBy("_leaf", "_part", "_place", "_left").agg(F.sum("_tokens").alias("_tokens"))
    running = F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_place"))
    fits = F.expr("2 * _running - _tokens <= 2 * _left")
    # The last place that is chosen. If no text of the range fits, that is the end of the range before.
    before = F.min("_part") * F.lit((1 << 63) // RANGES) - 1
    cut = inside.withColumn("_running", running).groupBy("_leaf").agg(F.coalesce(F.max(F.when(fits, F.col("_place"))), before).alias("_cut"))
    chosen = stored(plan.join(cut, "_leaf", "left").select("_leaf", "_epochs", F.coalesce("_cut", F.lit(-1)).alias("_cut")), "mixture-cuts")
    times = F.col("_epochs") + F.when(place <= F.col("_cut"), 1).otherwise(0)
    return (
        keyed.withColumn("_leaf", leaf)
        .where(F.col("text").rlike(r"\S"))
        .join(chosen, "_leaf")
        .withColumn("_times", times)
        .where("_times > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .select(*docs.columns, F.col("_epoch").alias("mixture_epoch" if "epoch" in docs.columns else "epoch"))
    )


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All `documents` mixed by domain, language and source to as many tokens as there are."""
    docs = with_domain(read_table(spark, table_dir, "documents"))
    mixed = mix_sources(docs, list(LEVELS), WEIGHTS)
    return mixed.select("doc_id", "epoch", *LEVELS, F.regexp_count("text", F.lit(r"\S+")).alias("tokens"))
