import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from helixlake.llm.batches import Workspace
from helixlake.llm.part_codes import compress, compress_embeddings, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts=8, entries=16, rounds=6):
    """The same codes with every entry compared, in Python's whole numbers."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: r[0])
    cut = [
        [[math.floor(4096 * x) for x in r[1][p * len(r[1]) // parts : (p + 1) * len(r[1]) // parts]] for p in range(parts)]
        for r in kept
    ]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for c in cut:
                own[nearest(c[p], books[p])[1]].append(c[p])
            for e, members in own.items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found, by_label = {}, defaultdict(int)
    for r, c in zip(kept, cut, strict=True):
        best = [nearest(c[p], books[p]) for p in range(parts)]
        found[r[0]] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), r[2])
        by_label[r[2]] += sum(d for d, _ in best)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in found.items()}


def result(frame):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in frame.collect()}


def test_codes_equal_those_of_every_comparison(spark):
    """Coarse components, so that many distances tie, some equal vectors, a null label and unusable rows."""
    source = np.random.default_rng(8)
    rows = [(n, (source.integers(-3, 4, 16) / 1024).tolist(), int(n % 3) or None) for n in range(400)]
    rows[5] = (5, rows[4][1], 1)
    rows += [(-1, None, 1), (500, [math.nan] * 16, 1), (501, [None] + [0.0] * 15, 1), (502, [math.inf] * 16, None)]
    assert result(compress(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "test"))) == expected(rows)


def test_codes_of_the_embeddings(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert result(compress_embeddings(spark, small)) == expected(rows)


def test_few_short_and_large_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, -1e30, 3e38], 1), (2, [0.5, 0.0, 0.0], 1)], SCHEMA)
    found = compress(frame, Workspace(spark, "test")).orderBy("vec_id").collect()
    assert [(r.code, r.error, r.label_error) for r in found] == [("00" * 8, 0, 0), ("010101" + "00" * 5, 0, 0)]
    assert compress(frame.limit(0), Workspace(spark, "test")).collect() == []


@pytest.mark.parametrize("spread", [2, 1000])
def test_search_finds_the_first_of_the_nearest_entries(spread):
    source = np.random.default_rng(spread)
    parts, entries = source.integers(-spread, spread, (3000, 4)), source.integers(-spread, spread, (16, 4))
    best, distance = nearest_entries(parts, entries)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all()
    assert (distance == every.min(axis=1)).all()
