"""Near-duplicate detection by a signature-coordinate inverted join.

Each document's set of word shingles gets a MinHash signature. Documents are
posted under the values of its first coordinates. Prefix filtering keeps the
lists short: with k coordinates and at least t agreements asked for, two such
documents must share one of the k-t+1 rarest values of each, so the most common
values are never posted. Documents that meet in a list become candidates if they
agree on enough of all coordinates, of which a posting carries one byte each:
enough to tell texts of one template from near copies. Candidates are confirmed
on their full sets.

Inside a list, and inside a group of candidates, documents are linked by a
breadth-first search that compares each of them only with those not yet linked.
A tight group of thousands of near copies is so settled after a few comparisons
each, and no pair that could add a link is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents, map_batches, runs
from helixlake.llm.components import connected_components

#: Coordinates that documents are posted under, and those that count agreements.
COORDINATES = 24
COMPARED = 128
MISSED = 1e-5
LIST_BLOCK = 2_000
GROUP_BLOCK = 1_000_000
TEXT_BLOCK = 1 << 18

_random = np.random.default_rng(20240607)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_ODD = _random.integers(1, 1 << 62, COORDINATES + 16, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, COORDINATES, np.uint64)
_COMPARED_ODD, _COMPARED_SHIFTS = _random.integers(1, 1 << 31, (2, COMPARED - COORDINATES), np.uint32) * np.uint32(2) + np.uint32(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE, _BASE_INVERSE = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)


def _powers(base: int, n: int, held: dict[int, np.ndarray]) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``n`` of them."""
    if base not in held or len(held[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        held[base] = np.cumprod(factors, dtype=np.uint64)
    return held[base][:n]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes, held: dict[int, np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case.

    A long text is taken in blocks; the hash of a word that runs over the end of
    one is put together from its parts.
    """
    found: list[np.ndarray] = []
    part = 0
    for start in range(0, len(text), TEXT_BLOCK):
        data = np.frombuffer(text, np.uint8, min(TEXT_BLOCK, len(text) - start), start)
        space = np.concatenate([[True], _SPACE[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, len(data), held), out=sums[1:])
        hashes = (sums[last] - sums[first]) * _powers(_BASE_INVERSE, len(data) + 1, held)[first]
        if part and len(first) and first[0] == 0:
            hashes[:1] = found[-1][-1:] + hashes[:1] * np.array([pow(_BASE, part, 1 << 64)], np.uint64)
            found[-1] = found[-1][:-1]
        else:
            part = 0
        runs_on = len(last) and last[-1] == len(data)
        part = int(last[-1] - first[-1]) + (part if len(first) == 1 else 0) if runs_on else 0
        found.append(hashes)
    return _mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, width: int, held: dict[int, np.ndarray]) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``width`` words; all its words as one run if there are fewer."""
    words = word_hashes((text or "").encode(), held)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * _ODD[COORDINATES + k]
    return np.unique(_mixed(total))


def _least(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest of the values under each permutation, worked out in blocks that fit a core's cache."""
    least = np.full(len(factors), np.iinfo(values.dtype).max, values.dtype)
    held = np.empty((len(factors), min(len(values), 512)), values.dtype)
    for start in range(0, len(values), 512):
        part = values[start : start + 512]
        block = np.multiply(part, factors[:, None], out=held[:, : len(part)])
        block += shifts[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each coordinate's permutation."""
    return _mixed(_least(values, _ODD[:COORDINATES], _SHIFTS))


def compared_bytes(values: np.ndarray, posted: np.ndarray) -> bytes:
    """One byte of every coordinate: of those in ``posted``, then of the others, which only count agreements and take 32 bits."""
    others = _least((values >> np.uint64(32)).astype(np.uint32), _COMPARED_ODD, _COMPARED_SHIFTS)
    return np.concatenate([posted, _mixed(others.astype(np.uint64))]).astype(np.uint8).tobytes()


def linked_groups(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each item's group, where ``linked(i, others)`` marks the others that i links to."""
    group = np.full(count, -1)
    rest = np.arange(count)
    while len(rest):
        root, rest = rest[0], rest[1:]
        group[root] = root
        queue = [root]
        while queue and len(rest):
            near = linked(queue.pop(), rest)
            found = rest[near]
            group[found] = root
            queue.extend(found.tolist())
            rest = rest[~near]
    return group


def _links(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from every item to the first of its group."""
    others = group != np.arange(len(group))
    return ids[others], ids[group[others]]


def _map_runs(frame: DataFrame, key: str, work: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) found inside each run of rows with one ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_a: list[np.ndarray] = []
        held_b: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (held_a, held_b)], ["a", "b"])
            held_a.clear()
            held_b.clear()
            return out

        for table in runs(batches, key):
            if table.num_rows > 1:
                a, b = work(table)
                held_a.append(a)
                held_b.append(b)
                if len(held_a) >= 10_000:
                    yield flush()
        if held_a:
            yield flush()

    return frame.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a long, b long")


def _pairs_of_blocks(item: str, blocks: F.Column) -> F.Column:
    """The pairs of blocks in which an item meets every item of a list dealt into ``blocks``."""
    own = F.pmod(F.xxhash64(F.col(item), F.lit("block")), blocks)
    return F.when(blocks == 1, F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")))).otherwise(
        F.transform(
            F.sequence(F.lit(0).cast("long"), blocks - 1),
            lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")),
        )
    )


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def make():
        held: dict[int, np.ndarray] = {}

        def run(batch: pa.RecordBatch) -> dict:
            sizes, digests, signatures, compared = [], [], [], []
            for text in batch.column("text").to_pylist():
                values = shingles(text, width, held)
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
                posted = signature(values) if len(values) else None
                signatures.append(posted if posted is None else posted.astype(np.int64))
                compared.append(posted if posted is None else compared_bytes(values, posted))
            return {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "same": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures, pa.list_(pa.int64())),
                "compared": pa.array(compared, pa.binary()),
            }

        return run

    columns = "doc_id long, n_shingles long, same binary, signature array<long>, compared binary"
    return map_batches(docs, make, columns, at_once=1_000)


def least_matches(similarity: float, coordinates: int = COORDINATES) -> int:
    """The agreements to ask for so that at most a share ``MISSED`` of the pairs with this similarity has fewer.

    One is the least; with 24 coordinates and a similarity below about 0.4, more pairs than that share have none.
    """
    missed = 0.0
    for matches in range(coordinates):
        missed += math.comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if missed > MISSED:
            return max(matches, 1)
    return coordinates


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents whose signatures agree as often as those of texts with this similarity."""
    matches, agreements = least_matches(similarity), least_matches(similarity, COMPARED)
    values = sets.select("doc_id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    rarest = (
        values.join(shared, "value")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("values"))
        .where(F.size("values") >= matches)
        .select("doc_id", F.slice("values", F.lit(1), F.size("values") - matches + 1).alias("values"))
    )
    postings = (
        sets.select("doc_id", "compared")
        .join(rarest, "doc_id")
        .select("doc_id", "compared", F.explode("values").alias("posted"))
        .withColumn("pair", F.explode(_pairs_of_blocks("doc_id", F.ceil(F.col("posted.holders") / LIST_BLOCK))))
        .select(F.xxhash64("posted.value", "pair.x", "pair.y").alias("list"), "doc_id", "compared")
    )

    def agree(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        compared = np.frombuffer(b"".join(table.column("compared").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        near = lambda i, others: np.count_nonzero(compared[others] == compared[i], axis=1) >= agreements
        return _links(table.column("doc_id").to_numpy(), linked_groups(table.num_rows, near))

    return _map_runs(postings, "list", agree)


def _confirmed(docs: DataFrame, groups: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links inside each candidate group between documents whose full sets are similar enough.

    The members grow with the corpus, so they meet their texts in a merge join at every size.
    """
    percent = round(similarity * 100)
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks"))
    members = (
        groups.join(sizes, "component")
        .withColumn("pair", F.explode(_pairs_of_blocks("node", F.col("blocks"))))
        .select("node", F.xxhash64("component", "pair.x", "pair.y").alias("task"))
    )
    texts = docs.join(members.hint("merge"), F.col("doc_id") == F.col("node")).select("task", "doc_id", "text")

    held: dict[int, np.ndarray] = {}

    def similar(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("doc_id").to_numpy()
        sets = [shingles(t.as_py(), width, held) for t in table.column("text")]
        sizes = np.array([len(s) for s in sets])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        mark = np.zeros(numbers.max() + 1, np.int64)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            mark[sets[i]] = 1
            starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            common = np.add.reduceat(mark[np.concatenate([sets[k] for k in others])], starts)
            mark[sets[i]] = 0
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return _links(ids, linked_groups(len(ids), near))

    return _map_runs(texts, "task", similar)


def near_duplicates(docs: DataFrame, work: Workspace, width: int = 5, similarity: float = 0.75) -> DataFrame:
    """Groups of documents connected by similar word shingles.

    Two documents are linked when the Jaccard similarity of their sets is at
    least ``similarity``. Returns doc_id, n_shingles, component_id (the smallest
    doc_id it is connected with, itself included) and kept (whether that is its
    own) for every row. A document without words has an empty set and no links.
    Rows that repeat a doc_id stand for one document and should hold one text;
    a null doc_id is never linked.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = work.store(_signatures(docs, width), "signatures")
    sets = work.store(
        found.where("same is not null and doc_id is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), *(F.first(c).alias(c) for c in ("signature", "compared"))),
        "sets",
    )
    candidates = connected_components(_candidates(sets, similarity), work, "candidates")
    groups = work.store(
        candidates.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "candidate-groups"
    )
    links = work.store(_confirmed(docs, groups, width, similarity), "links")
    components = connected_components(links, work, "components")
    named = sets.select("same", F.col("doc_id").alias("node")).join(components, "node", "left")
    named = named.select("same", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return found.join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder), Workspace(spark, "near-duplicates"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    found = near_duplicates(docs, Workspace(spark, "drop-near-duplicates"))
    dropped = found.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
