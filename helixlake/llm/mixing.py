"""Mixing sources to target weights by capped water-filling.

Every source wants its share of the mix by weight, but none may be read more
than a maximum number of times. Sources whose share is beyond that are clamped
and the excess goes to the others by weight, until no share is too large. Each
document is then taken a whole number of times plus, for a seeded part of the
source, once more. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by weight, at most ``max_epochs`` times its size.

    ``sources`` has source_size and weight (above zero), one row per source.
    Each pass clamps the sources above the current level and raises the level
    for the others; only two sums reach the driver per pass. If every source is
    clamped, the budget cannot be met and all targets are the caps.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = cap <= F.lit(level) * F.col("weight")
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0))
        ).first()
        raised = (budget - taken) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))
        level = raised


def mix(
    docs: DataFrame,
    work: Workspace,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    size_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """Decide how often each document enters the mix.

    A document's size is its number of words; a null text has none. Sources in
    code-point order, null last, take ``weights`` in turn and share
    ``size_share`` times all words. Returns the ``carried`` columns (doc_id), size,
    source_size, target (of the source), copies and taken (size times copies)
    for every row. Documents come in the order of a seeded hash of doc_id;
    the extra copy goes to the first of them until the source's words are
    closest to its target. Repeated rows with one doc_id are told apart by size
    only and share their fate. The same input gives the same mix.
    """
    carried = {"doc_id": F.col("doc_id").cast("long")} if carried is None else carried
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = work.store(
        docs.select(
            *(column.alias(name) for name, column in carried.items()),
            F.col("source").cast("string").alias("_source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("_order"),
        ).withColumn("_slice", F.pmod("_order", F.lit(SLICES))),
        "sizes",
    )
    by_source = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_source) - 1, F.lit(len(weights)))
    sources = work.store(
        sized.groupBy("_source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)),
        "sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, size_share * total, max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("_whole", F.floor(ratio)).withColumn(
        "_extra", F.col("target") - F.col("_whole") * F.col("source_size")
    )

    same = lambda other: F.col("_source").eqNullSafe(F.col(other))
    slices = sized.groupBy("_source", "_slice").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_slice")) - F.col("_words")
    cut = (
        slices.withColumn("_before", before)
        .join(plan.select(F.col("_source").alias("_s"), "_extra"), same("_s"))
        .where((F.col("_before") <= F.col("_extra")) & (F.col("_extra") < F.col("_before") + F.col("_words")))
        .select(F.col("_source").alias("_cut_source"), F.col("_slice").alias("_cut"), "_before", "_extra")
    )
    inside = sized.join(cut, same("_cut_source") & (F.col("_slice") == F.col("_cut"))).groupBy(
        "_cut_source", "_cut", "_before", "_extra", "_order"
    ).agg(F.sum("size").alias("_words"))
    so_far = F.col("_before") + F.sum("_words").over(Window.partitionBy("_cut_source").orderBy("_order"))
    last = (
        inside.withColumn("_end", so_far)
        .where(F.col("_end") - F.col("_words") / 2 <= F.col("_extra"))
        .groupBy("_cut_source")
        .agg(F.max("_order").alias("_last"))
    )
    plan = work.store(
        plan.join(cut.select("_cut_source", "_cut"), same("_cut_source"), "left")
        .drop("_cut_source")
        .join(last, same("_cut_source"), "left")
        .select(F.col("_source").alias("_plan_source"), "source_size", "target", "_whole", "_extra", "_cut", "_last"),
        "plan",
    )
    again = (F.col("_extra") > 0) & (
        F.when(F.col("_cut").isNull(), True)
        .when(F.col("_slice") == F.col("_cut"), F.coalesce(F.col("_order") <= F.col("_last"), F.lit(False)))
        .otherwise(F.col("_slice") < F.col("_cut"))
    )
    return (
        sized.join(plan, same("_plan_source"))
        .withColumn("copies", (F.col("_whole") + again.cast("int")).cast("long"))
        .select(
            *carried,
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return mix(documents(spark, folder), Workspace(spark, "mix")).select("doc_id", "size", "source_size", "target", "taken")


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    chosen = mix(docs, Workspace(spark, "mix-stage"), carried={"document": F.struct("*")})
    copies = F.explode(F.array_repeat("document", F.col("copies").cast("int")))
    return chosen.where("copies > 0").select(copies.alias("document")).select("document.*")
