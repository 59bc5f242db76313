"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction, and takes the vectors inside a cap around it. Two vectors
with a small angle between them share many filters, two unrelated ones hardly any,
so only vectors that meet under a filter are compared.

Millions of directions are needed. They come from structured random product codes:
after a random rotation a vector is cut in halves, and every pair of a codeword for
the first half and one for the second is a direction. Its product with the vector is
the sum of two numbers, so all directions inside the cap are listed without trying
the others. Several codes with rotations of their own keep a vector that lies badly
for one of them from being missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, map_batches
from helixlake.llm.components import connected_components
from helixlake.llm.near_dedup import linked_groups
from helixlake.sources.tables import read_table

BLOCK_ROWS = 1_500
COLUMNS = 1_024
ROWS_AT_ONCE = 256


@dataclass
class Filters:
    """Rotations, codewords of both halves and the height that a vector must reach under a direction."""

    codes: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    height: float

    @classmethod
    def make(cls, length: int, codes: int = 32, words: int = 512, lists: float = 64, seed: int = 11) -> Filters:
        """``codes`` codes of ``words`` squared directions each; a random vector lies under about ``lists`` of them.

        Pairs with a cosine of 0.93 share about 22 directions then, and fewer than one in
        ten thousand of them share none. More words make smaller caps for larger tables.
        """
        random, half = np.random.default_rng(seed), -(-length // 2)
        width = 2 * half
        words_of = lambda: _unit(random.normal(size=(words, half))) / np.sqrt(2)
        made = [
            (np.linalg.qr(random.normal(size=(width, width)))[0][:length], words_of(), words_of()) for _ in range(codes)
        ]
        return cls(made, _cap_height(width, lists / (codes * words * words)))

    def listed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all directions that each unit vector reaches, ascending."""
        found = [np.zeros((2, 0), np.int64)]
        for number, (turn, first, second) in enumerate(self.codes):
            turned = vectors @ turn
            half = turned.shape[1] // 2
            a, b = turned[:, :half] @ first.T, turned[:, half:] @ second.T
            order_a, order_b = np.argsort(-a, axis=1), np.argsort(-b, axis=1)
            a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
            # Codewords that no partner lifts over the height are never paired.
            wide = max((a + b[:, :1] >= self.height).sum(axis=1).max(), 1), max((b + a[:, :1] >= self.height).sum(axis=1).max(), 1)
            for start in range(0, len(vectors), ROWS_AT_ONCE):
                rows = slice(start, start + ROWS_AT_ONCE)
                row, i, j = np.nonzero(a[rows, : wide[0], None] + b[rows, None, : wide[1]] >= self.height)
                row += start
                word = order_a[row, i] * len(second) + order_b[row, j]
                found.append(np.stack([row, word + number * len(first) * len(second)]))
        row, direction = np.concatenate(found, axis=1)
        order = np.lexsort((direction, row))
        return np.split(direction[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safely for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_height(length: int, share: float) -> float:
    """The height over which a cap holds this share of the unit sphere."""
    heights = np.linspace(0, 1, 200_001)
    above = np.cumsum(((1 - heights**2) ** ((length - 3) / 2))[::-1])[::-1] if length > 3 else 1 - heights
    return float(np.interp(-share, -above / above[0] / 2, heights))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _digests(vectors: DataFrame) -> DataFrame:
    """Add a digest of each vector's components, so that equal vectors are compared once."""

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            rows = _matrix(batch.column("embedding")) + 0.0
            digests = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in rows]
            return {n: batch.column(n) for n in ("vec_id", "within", "embedding")} | {"same": pa.array(digests, pa.binary())}

        return run

    return map_batches(vectors, make, "vec_id long, within long, embedding array<double>, same binary")


def _filed(nodes: DataFrame, filters: Filters) -> DataFrame:
    """Add the filters of each vector."""

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            listed = filters.listed(_unit(_matrix(batch.column("embedding"))))
            sizes = np.concatenate([[0], np.cumsum([len(x) for x in listed])])
            numbers = pa.array(np.concatenate(listed).astype(np.int32))
            return {n: batch.column(n) for n in ("node", "within", "copies", "embedding")} | {
                "filters": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), numbers)
            }

        return run

    return map_batches(nodes, make, "node long, within long, copies long, embedding array<double>, filters array<int>")


def _meetings(filed: DataFrame, work: Workspace) -> DataFrame:
    """Each vector once under every filter that it shares with another one.

    A filter with many vectors is dealt into blocks, and every two blocks meet in a
    task of their own. Which filters are shared is found on ids alone.
    """
    posts = filed.select("node", "within", F.explode("filters").alias("filter"))
    shared = posts.groupBy("within", "filter").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = work.store(
        posts.join(shared, ["within", "filter"])
        .groupBy("node", "within")
        .agg(F.collect_list(F.struct("filter", F.ceil(F.col("holders") / BLOCK_ROWS).alias("blocks"))).alias("held")),
        "shared-filters",
    )
    block = F.pmod(F.xxhash64("node"), F.col("at.blocks"))
    return (
        filed.join(held, ["node", "within"])
        .select("*", F.explode("held").alias("at"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("at.blocks") - 1)))
        .select(
            F.xxhash64("within", "at.filter", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            "within",
            F.col("at.filter").alias("filter"),
            (F.col("block") != F.col("other")).alias("across"),
            *("block", "node", "copies", "embedding", "filters"),
        )
    )


def _met_before(filters: list[np.ndarray], this: int) -> np.ndarray:
    """Which pairs of rows share a filter with a smaller number than ``this``, under which they are counted."""
    sizes = [int(np.searchsorted(f, this)) for f in filters]
    row = np.repeat(np.arange(len(filters)), sizes)
    numbers, column = np.unique(np.concatenate([f[:n] for f, n in zip(filters, sizes, strict=True)]), return_inverse=True)
    met = np.zeros((len(filters), len(filters)), bool)
    for start in range(0, len(numbers), COLUMNS):
        some = (column >= start) & (column < start + COLUMNS)
        held = np.zeros((len(filters), COLUMNS), np.float32)
        held[row[some], column[some] - start] = 1
        met |= held @ held.T > 0
    return met


def _compared(meetings: DataFrame, cosine: float) -> DataFrame:
    """node, root, n: a link to the first of its group under a filter, and the vectors linked that no earlier filter counts."""
    names = ["task", "within", "filter", "across", "block", "node", "copies"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []

        def settle(rows: dict, vectors: np.ndarray, filters: pa.Array) -> None:
            linked = vectors @ vectors.T >= cosine
            linked &= rows["node"][:, None] != rows["node"]
            if rows["across"][0]:
                linked &= rows["block"][:, None] != rows["block"]
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                linked, node = linked[np.ix_(some, some)], rows["node"][some]
                lists = [f.values.to_numpy() for f in filters.take(pa.array(some))]
                new = linked & ~_met_before(lists, rows["filter"][0])
                root = linked_groups(len(some), lambda i, others: linked[i, others])
                found.append((node, node[root], new @ rows["copies"][some]))

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            batch = table.to_batches()[0]
            rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}
            vectors, filters = _unit(_matrix(batch.column("embedding"))), batch.column("filters")
            new = (rows["task"][1:] != rows["task"][:-1]) | (rows["within"][1:] != rows["within"][:-1])
            edges = [0, *(np.flatnonzero(new) + 1).tolist()]
            for start, end in zip(edges, edges[1:], strict=False):
                if end - start > 1:
                    settle({n: x[start:end] for n, x in rows.items()}, vectors[start:end], filters.slice(start, end - start))
            held = batch.slice(edges[-1])
            if found:
                yield _links(found)
                found.clear()
        if held is not None and held.num_rows > 1:
            rows = {n: held.column(n).to_numpy(zero_copy_only=False) for n in names}
            settle(rows, _unit(_matrix(held.column("embedding"))), held.column("filters"))
        if found:
            yield _links(found)

    dealt = meetings.repartition("task").sortWithinPartitions("task", "within")
    return dealt.mapInArrow(compare, "node long, root long, n long")


def _links(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["node", "root", "n"])


def near_vectors(vectors: DataFrame, work: Workspace, cosine: float = 0.93, within: str = "label", **code) -> DataFrame:
    """Groups of vectors connected by a cosine of at least ``cosine``, among rows with one value of ``within``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable, itself included) and kept (whether that is its own) for
    every row. Vectors that are null, zero, or hold a null or non-finite component, and
    rows whose ``within`` or vec_id is null, link with nothing. Equal vectors are
    compared as one and counted each. Rows that repeat a vec_id are vectors of their
    own in the counts and share a component. All vectors must have one length. ``code``
    goes to :meth:`Filters.make`; its defaults suit a cosine of 0.93 and more.
    """
    values = F.col("embedding")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(F.col(within).isNotNull(), F.xxhash64(within)).alias("within"),
        values.cast("array<double>").alias("embedding"),
    )
    usable = F.expr("vec_id is not null and within is not null and embedding is not null")
    usable &= ~F.exists(values, bad) & F.exists(values, lambda x: x != 0)
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    named = work.store(_digests(rows.where(usable)), "digests")
    first = named.select(F.size("embedding")).first()
    if first is None:
        return alone
    nodes = named.groupBy("within", "same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    nodes = work.store(nodes, "distinct")
    filed = work.store(_filed(nodes.drop("same"), Filters.make(first[0], **code)), "filed")
    found = work.store(_compared(_meetings(filed, work), cosine), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), work, "components")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = (
        nodes.drop("embedding")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "within",
            "same",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = named.select("vec_id", "within", "same").join(work.store(groups, "groups"), ["within", "same"])
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")).unionByName(alone)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and group of every vector of ``embeddings``, among vectors of one label."""
    return near_vectors(read_table(spark, folder, "embeddings"), Workspace(spark, "near-vectors"))
