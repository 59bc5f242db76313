"""Exact deduplication by distributed MSD radix partitioning.

Documents are split by a run of their leading bytes, each part again by the
following bytes, and so on. A part with one document is unique; a part whose
documents have all ended holds equal texts. The runs grow eightfold from level
to level, so even texts of a gigabyte need fewer than ten, and only documents
that still share everything read so far go on to the next. Bytes are compared
themselves; no digest decides equality. Texts meet the counts of their parts in
merge joins at every size: those counts grow with the corpus, and Spark splits a
hot part's rows over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents

FIRST_RUN = 64
GROWTH = 8


def group_equal(docs: DataFrame, carried: dict[str, Column], work: Workspace) -> DataFrame:
    """Group the rows of ``docs`` by identical text; a null text counts as empty.

    Returns the ``carried`` columns, keep_id (the largest doc_id of the group),
    group_size and kept, for every row. Exactly one row of a group is kept: one
    with the largest doc_id, even if that id repeats. A group whose doc_ids are
    all null has a null keep_id and still keeps one row.
    """
    names = list(carried)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("_id"), text.alias("_text"), *(c.alias(f"_c_{n}") for n, c in carried.items())
    ).withColumn("_run", F.substring("_text", 1, FIRST_RUN))
    shared = rows.groupBy("_run").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").hint("rebalance").hint("merge")
    opened = F.col("_n").isNotNull()
    level = work.store(
        rows.join(shared, "_run", "left").select(
            "_id",
            *(f"_c_{n}" for n in names),
            F.when(opened, F.col("_text")).alias("_text"),
            F.monotonically_increasing_id().alias("_row"),
            F.lit(0).cast("long").alias("_part"),
            F.col("_id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"),
        ),
        "level-0",
    )
    settled = [level.where("_text is null")]
    open_rows = level.where("_text is not null")
    start, width = 0, FIRST_RUN * GROWTH
    while not open_rows.isEmpty():
        rows = open_rows.drop("keep_id", "group_size", "kept").withColumn("_run", F.substring("_text", start + 1, width))
        parts = rows.groupBy("_part", "_run").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.max("_id").alias("keep_id"),
            F.min("_row").alias("_next"),
            F.max(F.struct("_id", "_row")).alias("_keeper"),
        ).hint("rebalance")
        opened = (F.col("group_size") > 1) & (F.octet_length("_run") == width)
        level = work.store(
            rows.join(parts, ["_part", "_run"]).select(
                "_id",
                *(f"_c_{n}" for n in names),
                F.when(opened, F.col("_text")).alias("_text"),
                "_row",
                F.col("_next").alias("_part"),
                "keep_id",
                "group_size",
                (F.col("_row") == F.col("_keeper._row")).alias("kept"),
            ),
            f"level-{len(settled)}",
        )
        settled.append(level.where("_text is null"))
        open_rows = level.where("_text is not null")
        start, width = start + width, width * GROWTH
    return reduce(DataFrame.unionByName, settled).select(
        *(F.col(f"_c_{n}").alias(n) for n in names), "keep_id", "group_size", "kept"
    )


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, with the text's SHA-256 for reference."""
    docs = documents(spark, folder)
    shown = {"doc_id": F.col("doc_id").cast("long"), "text_sha256": F.sha2(F.coalesce("text", F.lit("")), 256)}
    found = group_equal(docs, shown, Workspace(spark, "exact-copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, with all its columns."""
    found = group_equal(docs, {"document": F.struct("*")}, Workspace(spark, "drop-copies"))
    return found.where("kept").select("document.*")
