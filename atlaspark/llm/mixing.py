"""Mixing sources to target weights by hierarchical budgeting.

Documents form a tree of domains, languages and sources. A token budget flows
down from the root by weight. Where a node holds fewer tokens than its share
(counting repeats up to a number of epochs), what it lacks goes to its siblings
by weight; only what a whole subtree lacks reaches the subtree's own siblings.
Each leaf then takes its budget from its documents in seeded random order,
epoch after epoch: full epochs first, then a prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from atlaspark.session import run_folder
from atlaspark.sources.tables import load

LEVELS = ("domain", "language", "source")

#: The domain of each source; any other source belongs to ``general``.
SOURCE_DOMAINS = {"src0": "web", "src1": "reference", "src2": "reference", "src3": "reference", "src4": "forum", "src5": "forum"}
#: Weights by level and name; any other name weighs 1.
WEIGHTS = {
    "domain": {"web": 3.0, "reference": 2.0, "forum": 1.0, "general": 4.0},
    "language": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
#: The budget as a share of the corpus's tokens.
BUDGET_SHARE = 0.8
#: No document is taken more often.
MAX_EPOCHS = 3
SEED = 17

#: Steps of the random order that a prefix is first cut to; only the step that it ends in is sorted.
_STEPS = 4096
_RANGE = 1 << 40


def word_count(text: str) -> Column:
    """Words of a text as its number of tokens (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    found = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        found = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """The tokens that each leaf of ``leaves`` (the levels and ``tokens``) is to give, as ``budget``.

    Children are filled in order of tokens per weight: a child that cannot use
    its share of what is left gives all it has, the others share the rest.
    A node of weight 0 gives nothing.
    """
    open_ways = F.lit(True)
    for level in LEVELS:
        open_ways = open_ways & (_weight(level, weights) > 0)
    leaves = leaves.withColumn("room", F.when(open_ways, F.col("tokens").cast("double") * max_epochs).otherwise(0.0))
    nodes = leaves.select(F.lit(float(budget)).alias("budget")).limit(1)
    for depth, level in enumerate(LEVELS):
        above, here = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        children = leaves.groupBy(*here).agg(F.sum("room").alias("room")).where("room > 0")
        children = children.join(nodes, above) if above else children.crossJoin(nodes)
        by_need = W.partitionBy(*above, "budget").orderBy("need", level)
        family = W.partitionBy(*above, "budget")
        children = children.withColumn("weight", _weight(level, weights)).withColumn("need", F.col("room") / F.col("weight"))
        given = F.sum("room").over(by_need) - F.col("room")
        weight_left = F.sum("weight").over(family) - F.sum("weight").over(by_need) + F.col("weight")
        children = children.withColumn("full", given + F.col("need") * weight_left <= F.col("budget"))
        rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
        share = F.col("weight") / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
        nodes = children.select(*here, F.when(F.col("full"), F.col("room")).otherwise(rest * share).alias("budget"))
    return nodes


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    text: str = "text",
) -> DataFrame:
    """The documents to train on, with their columns and ``epoch`` (from 0; it replaces a column of that name).

    ``levels`` gives a column for each of ``LEVELS``; null is a name of its own,
    ``unknown``. A document whose tokens reach over its leaf's budget is the last
    one taken. Documents without tokens come with the full epochs and the prefix
    they fall in. Rows equal in all columns share one place in the order and are
    taken together.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    names = [F.coalesce(levels[level].cast("string"), F.lit("unknown")).alias(level) for level in LEVELS]
    kinds = dict(docs.dtypes)
    draw = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch" and "map<" not in kinds[c] and kinds[c] != "variant"]).alias("draw")

    # A narrow table of the corpus: leaf, tokens and the number that decides a document's places.
    docs.select(*names, draw, word_count(text).alias("tokens")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    leaves = counts.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, total * budget_share, weights, max_epochs).join(leaves, list(LEVELS))
    epochs = F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)).cast("int")
    budgets = budgets.select(*LEVELS, epochs.alias("full"), (F.col("budget") - epochs * F.col("tokens")).alias("rest"))
    budgets.coalesce(1).write.parquet(f"{folder}/budgets")
    budgets = spark.read.parquet(f"{folder}/budgets")

    # Where each leaf's prefix ends in the order of its unfinished epoch.
    def place(epoch: Column) -> Column:
        return F.pmod(F.xxhash64("draw", F.lit(seed), epoch), F.lit(_RANGE))

    placed = counts.join(budgets, list(LEVELS)).withColumn("place", place(F.col("full")))
    placed = placed.withColumn("step", F.floor(F.col("place") / F.lit(_RANGE // _STEPS)))
    steps = placed.groupBy(*LEVELS, "rest", "step").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(W.partitionBy(*LEVELS).orderBy("step")) - F.col("tokens")
    last = steps.withColumn("before", before).where("before < rest and before + tokens >= rest").select(*LEVELS, "step", "before")
    ending = placed.join(last, [*LEVELS, "step"]).groupBy(*LEVELS, "step", "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
    so_far = F.col("before") + F.sum("tokens").over(W.partitionBy(*LEVELS, "step").orderBy("place")) - F.col("tokens")
    ends = ending.withColumn("so_far", so_far).where("so_far < rest").groupBy(*LEVELS).agg(F.max("place").alias("end"))
    # Read back, the plan has a known size: Spark broadcasts it to the documents while it is small.
    budgets.join(ends, list(LEVELS), "left").coalesce(1).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan").select(*LEVELS, "full", F.coalesce("end", F.lit(-1)).alias("end"))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"]).alias("row")
    taken = docs.select(row, draw, *names).join(plan, list(LEVELS))
    times = F.col("full") + (place(F.col("full")) <= F.col("end")).cast("int")
    taken = taken.select("row", times.alias("times")).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")).select("row.*", "epoch")


def corpus_levels() -> dict[str, Column]:
    """The tree of the documents table."""
    domain = F.lit("general")
    for source, name in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source") == source, name).otherwise(domain)
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def mix_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents chosen for training, once for each epoch that they are taken in."""
    return mix_sources(load(spark, base_dir, "documents"), corpus_levels())
