"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves. A query walks the tree best bin first: a priority queue holds the
branches not taken by the distance to their centres, so leaves come out roughly
nearest first. How many leaves to open is calibrated: a sample of queries is
answered exactly, and the visits widen until the tree finds enough of the true
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, map_batches
from helixlake.sources.tables import read_table

BRANCHES = 8
LIMBS = 32
BLOCK_ROWS = 1 << 20
PANEL_ROWS = 1 << 14
PENDING = 1 << 16
SCALE = 1_000_003


@dataclass
class Tree:
    """Unit centres of each node's children; a child is a node number, or -1 - leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safely for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _kmeans(vectors: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centres and each vector's centre. Empty centres are dropped."""
    centres = vectors[random.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        present, own = np.unique(own, return_inverse=True)
        sums = np.zeros((len(present), vectors.shape[1]))
        np.add.at(sums, own, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres[present])
    return centres, (vectors @ centres.T).argmax(axis=1)


def grow(sample: np.ndarray, leaf_size: int, seed: int = 7) -> Tree:
    """Split unit vectors by k-means until a leaf holds at most ``leaf_size`` of them, or equal ones."""
    tree, random = Tree(), np.random.default_rng(seed)

    def split(vectors: np.ndarray) -> int:
        if len(vectors) > leaf_size:
            centres, own = _kmeans(vectors, min(BRANCHES, len(vectors)), random)
            present = np.unique(own)
            if len(present) > 1:
                node = len(tree.centres)
                tree.centres.append(centres[present])
                tree.children.append([])
                tree.children[node] = [split(vectors[own == c]) for c in present]
                return node
        tree.leaves += 1
        return -tree.leaves

    if split(sample) < 0:
        tree.centres, tree.children = [np.zeros((1, sample.shape[1]))], [[-1]]
    return tree


def best_bins(tree: Tree, query: np.ndarray, visits: int, sizes: Sequence[int] = (), wanted: int = 0) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order, and further ones until they hold ``wanted`` rows.

    ``sizes`` gives the rows of each leaf.
    """
    queue, found, held = [(0.0, 0)], [], 0
    while queue and (len(found) < visits or held < wanted):
        _, node = heappop(queue)
        if node < 0:
            found.append(-1 - node)
            held += sizes[-1 - node] if wanted else 0
        else:
            for near, child in zip((tree.centres[node] @ query).tolist(), tree.children[node], strict=True):
                heappush(queue, (-near, child))
    return found


def file_under(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector: the nearest centre at every level."""
    leaf, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if node < 0:
            leaf[rows] = -1 - node
        elif len(rows):
            own = (vectors[rows] @ tree.centres[node].T).argmax(axis=1)
            todo += [(child, rows[own == k]) for k, child in enumerate(tree.children[node])]
    return leaf


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a non-zero vector of finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.col("embedding")
    return (
        vectors.select(F.col("vec_id").cast("long"), values.cast("array<double>").alias("embedding"))
        .where("vec_id is not null and embedding is not null")
        .where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows per query from partial answers, as rank, vec_id and score."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return (
        found.groupBy("query_id")
        .agg(F.slice(order, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
    )


ANSWER = "query_id long, vec_id long, score double"


def _top(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k nearest of the rows, without itself; ties go to the smaller id.

    A matrix product may round one vector's cosine differently from place to
    place, so equal vectors share one product, and the score of each answer is
    summed anew in an order that does not depend on the other rows.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], np.ascontiguousarray(rows[order])
    _, one, same = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    out = []
    for start in range(0, len(queries), 512):
        near = (queries[start : start + 512] @ rows[one].T)[:, same]
        near[query_ids[start : start + 512, None] == ids[None, :]] = -np.inf
        reach = min(k, near.shape[1])
        level = -np.partition(-near, reach - 1, axis=1)[:, reach - 1 : reach]
        q, r = np.nonzero((near >= level - 1e-9) & (near > -np.inf))
        place = np.lexsort((ids[r], -near[q, r], q))
        q, r = q[place], r[place]
        first = np.searchsorted(q, q)
        keep = np.arange(len(q)) - first < k
        q, r = q[keep], r[keep]
        out.append((query_ids[start + q], ids[r], (queries[start + q] * rows[r]).sum(axis=1)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def exact_neighbours(queries: dict[int, np.ndarray], vectors: DataFrame, k: int) -> DataFrame:
    """True nearest neighbours of a bounded set of queries, each batch of vectors against all of them."""
    query_ids = np.array(list(queries), np.int64)
    matrix = _unit(np.array(list(queries.values())))

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            a, b, near = _top(matrix, query_ids, _unit(_matrix(batch.column("embedding"))), batch.column("vec_id").to_numpy(), k)
            return {"query_id": pa.array(a), "vec_id": pa.array(b), "score": pa.array(near)}

        return run

    return _best(map_batches(vectors, make, ANSWER), k)


class Panel:
    """The queries of one task, with a running best ``k`` each while rows pass by."""

    def __init__(self, k: int):
        self.k = k
        self.asked: list[tuple[np.ndarray, np.ndarray, list[list[int]]]] = []
        self.opened: dict[int, np.ndarray] | None = None
        self.found: list[tuple[np.ndarray, ...]] = []
        self.pending = 0

    def ask(self, rows: pa.RecordBatch) -> None:
        self.asked.append((rows.column("vec_id").to_numpy(), _unit(_matrix(rows.column("embedding"))), rows.column("leaves").to_pylist()))

    def pass_by(self, leaf: int, rows: pa.RecordBatch) -> None:
        """Compare rows of one leaf with the queries that open it."""
        if self.opened is None:
            self.opened = {}
            if self.asked:
                self.ids, self.unit = (np.concatenate(x) for x in list(zip(*self.asked, strict=True))[:2])
                leaves = [x for _, _, lists in self.asked for x in lists]
                query = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
                leaf_of = np.concatenate([np.array(x, np.int64) for x in leaves])
                order = np.argsort(leaf_of, kind="stable")
                names, starts = np.unique(leaf_of[order], return_index=True)
                self.opened = dict(zip(names.tolist(), np.split(query[order], starts[1:]), strict=True))
        if (asking := self.opened.get(leaf)) is not None:
            vectors, ids = _unit(_matrix(rows.column("embedding"))), rows.column("vec_id").to_numpy()
            self.found.append(_top(self.unit[asking], self.ids[asking], vectors, ids, self.k))
            self.pending += len(self.found[-1][0])
            if self.pending > PENDING + self.k * len(self.ids):
                self.found, self.pending = [self.best()], 0

    def best(self) -> tuple[np.ndarray, ...]:
        query, ids, near = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.lexsort((ids, -near, query))
        query, ids, near = query[order], ids[order], near[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[keep], ids[keep], near[keep]


def _search(vectors: DataFrame, is_query: Column, tree: Tree, visits: int, k: int) -> DataFrame:
    """Search the first ``visits`` leaves of every query row of ``vectors`` (vec_id, embedding, leaf).

    A query whose leaves hold fewer than ``k`` rows of other ids goes on to further leaves.
    The leaves are dealt over a fixed number of limbs, neighbours in the tree together. A
    query goes once to every limb with leaves that it opens, and comes back with its best
    ``k`` rows there, so what is sent grows with the queries and not with the leaves.
    """
    rows = [0] * tree.leaves
    for leaf, count in vectors.groupBy("leaf").count().collect():
        rows[leaf] = count

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            unit, own = _unit(_matrix(batch.column("embedding"))), batch.column("own").to_pylist()
            row, limb, leaves = [], [], []
            for n, (query, copies) in enumerate(zip(unit, own, strict=True)):
                parts: dict[int, list[int]] = {}
                for leaf in best_bins(tree, query, visits, rows, k + copies):
                    parts.setdefault(leaf * LIMBS // tree.leaves, []).append(leaf)
                row += [n] * len(parts)
                limb += parts
                leaves += parts.values()
            return {
                "vec_id": batch.column("vec_id").take(pa.array(row, pa.int64())),
                "embedding": batch.column("embedding").take(pa.array(row, pa.int64())),
                "limb": pa.array(limb, pa.int64()),
                "leaves": pa.array(leaves, pa.list_(pa.int64())),
            }

        return run

    repeated = vectors.groupBy("vec_id").agg(F.count(F.lit(1)).alias("own")).where("own > 1")
    asked = vectors.where(is_query).join(repeated, "vec_id", "left").select("vec_id", "embedding", F.coalesce("own", F.lit(1)).alias("own"))
    asked = map_batches(asked, make, "vec_id long, embedding array<double>, limb long, leaves array<long>")
    held = [sum(rows[leaf] for leaf in range(tree.leaves) if leaf * LIMBS // tree.leaves == limb) for limb in range(LIMBS)]
    queries = vectors.where(is_query).count()
    # Every limb may be asked by all queries, so they are dealt over panels that fit in a task.
    panels = F.lit(-(-queries // PANEL_ROWS)).cast("long")
    blocks = F.element_at(F.array(*(F.lit(max(-(-n // BLOCK_ROWS), 1)).cast("long") for n in held)), (F.col("limb") + 1).cast("int"))
    share = lambda salt, parts: F.pmod(F.xxhash64("vec_id", F.lit(salt)), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    asked = asked.withColumn("block", every(blocks)).select(
        F.xxhash64("limb", "block", share("query", panels)).alias("task"),
        *(F.lit(-1).cast("long").alias("leaf"), "vec_id", "embedding", "leaves"),
    )
    filed = vectors.withColumn("limb", F.floor(F.col("leaf") * LIMBS / tree.leaves)).withColumn("panel", every(panels)).select(
        F.xxhash64("limb", share("row", blocks), "panel").alias("task"),
        *("leaf", "vec_id", "embedding", F.lit(None).cast("array<long>").alias("leaves")),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        panel, current = Panel(k), None
        answer = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in panel.best()], ["query_id", "vec_id", "score"])
        for batch in batches:
            task, leaf = batch.column("task").to_numpy(), batch.column("leaf").to_numpy()
            edges = np.flatnonzero((task[1:] != task[:-1]) | (leaf[1:] != leaf[:-1])) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(task)], strict=True):
                if start == end:
                    continue
                if task[start] != current:
                    if panel.found:
                        yield answer()
                    panel, current = Panel(k), task[start]
                part = batch.slice(start, end - start)
                if leaf[start] < 0:
                    panel.ask(part)
                else:
                    panel.pass_by(int(leaf[start]), part)
        if panel.found:
            yield answer()

    both = asked.unionByName(filed).repartition("task").sortWithinPartitions("task", "leaf")
    return _best(both.mapInArrow(compare, ANSWER), k)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    work: Workspace,
    k: int = 5,
    recall: float = 0.95,
    sample: int = 20_000,
    leaf_size: int = 256,
    probes: int = 200,
) -> DataFrame:
    """The ``k`` nearest other rows by cosine for every row where ``is_query`` holds.

    The tree is fitted on about ``sample`` vectors and visits are calibrated on
    about ``probes`` queries answered exactly, both chosen by a hash of vec_id;
    every row is filed and can be found. A query gets fewer than ``k`` rows only
    if there are fewer others. Returns query_id, rank (from 1), vec_id
    and score, with ties to the smaller vec_id. Null and zero vectors and those
    with null or non-finite components take no part. Rows that repeat a vec_id
    are one candidate each but never a neighbour of their own id. All vectors
    must have one length.
    """
    spark = vectors.sparkSession
    usable = work.store(_usable(vectors), "usable")
    chosen = lambda frame, n, salt, rows: frame.where(
        F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(SCALE)) < min(SCALE, -(-SCALE * n // max(rows, 1)))
    )
    rows, asking = usable.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    if not rows or not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = chosen(usable, sample, "tree", rows).select("embedding").toPandas()["embedding"]
    fitted = fitted if len(fitted) else usable.limit(1).toPandas()["embedding"]
    tree = grow(_unit(np.stack(fitted.to_numpy()).astype(np.float64)), leaf_size)

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            leaf = file_under(tree, _unit(_matrix(batch.column("embedding"))))
            return {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"), "leaf": pa.array(leaf)}

        return run

    filed = work.store(map_batches(usable, make, "vec_id long, embedding array<double>, leaf long"), "filed")
    probe = {r.vec_id: np.array(r.embedding) for r in chosen(usable.where(is_query), probes, "probe", asking).collect()}
    visits = _calibrated(tree, probe, usable, k, recall) if probe else tree.leaves
    return _search(filed, is_query, tree, visits, k)


def _calibrated(tree: Tree, probe: dict[int, np.ndarray], vectors: DataFrame, k: int, recall: float) -> int:
    """The fewest leaf visits that find the wanted share of the probes' true neighbours."""
    truth = exact_neighbours(probe, vectors, k).select("query_id", "vec_id")
    hits = truth.join(vectors, "vec_id").select("query_id", "embedding").collect()
    if not hits:
        return tree.leaves
    leaf = file_under(tree, _unit(np.array([h.embedding for h in hits])))
    place = {q: {b: n for n, b in enumerate(best_bins(tree, _unit(v[None])[0], tree.leaves), 1)} for q, v in probe.items()}
    needed = np.sort([place[h.query_id][b] for h, b in zip(hits, leaf.tolist(), strict=True)])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1])


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, F.col("vec_id") % 50 == 0, Workspace(spark, "neighbours"))
