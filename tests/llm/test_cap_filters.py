import math

import numpy as np
import pytest

from helixlake.llm import cap_filters
from helixlake.llm.batches import Workspace
from helixlake.llm.cap_filters import Filters, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, cosine=0.93):
    """Every pair compared: vec_id -> (n_links, component_id, kept)."""
    good = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[1]]
    good = [r for r in good if np.isfinite(r[1]).all() and np.any(r[1])]
    matrix = np.array([r[1] for r in good], np.float32).astype(np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (matrix @ matrix.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.array([r[0] for r in good])
    while True:
        least = np.minimum(component, np.where(linked, component, np.iinfo(np.int64).max).min(axis=1))
        if (least == component).all():
            break
        component = least
    found = {r[0]: (0, r[0], True) for r in rows}
    for r, n, c in zip(good, linked.sum(axis=1), component, strict=True):
        found[r[0]] = (int(n), int(c), r[0] == c)
    return found


def result(frame):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in frame.collect()}


def near_copies(source, count, length, spread):
    centres = source.normal(size=(count, length)) / np.sqrt(length)
    return centres[source.integers(0, count, 900)] + source.normal(size=(900, length)) * spread / np.sqrt(length)


@pytest.mark.parametrize(("length", "spread"), [(64, 0.2), (19, 0.12)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, length, spread):
    """Groups of every tightness, chained over the limit, and small blocks; a third of the rows is one vector."""
    monkeypatch.setattr(cap_filters, "BLOCK_ROWS", 40)
    source = np.random.default_rng(5)
    vectors = near_copies(source, 60, length, spread)
    vectors[::3] = vectors[0]
    rows = [(n, v.tolist(), int(source.integers(0, 3))) for n, v in enumerate(vectors.astype(np.float32))]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    assert len({c for _, c, _ in want.values()}) > 60
    assert result(near_vectors(frame, Workspace(spark, "test"))) == want


def test_links_of_the_embeddings(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").distinct().collect()]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert result(near_vectors(frame, Workspace(spark, "test"))) == expected(rows)
    assert cap_filters.link_embeddings(spark, odd).count() == spark.read.parquet(f"{odd}/embeddings.parquet").count()


def test_odd_rows_link_with_nothing(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1, "x"), (2, [2.0, 0.0, 0.0, 0.0], 1, "x"), (3, [1.0, 0.0, 0.0, 0.0], 2, "x"),
        (4, None, 1, "x"), (5, [0.0] * 4, 1, None), (6, [1.0, None, 0.0, 0.0], 1, "x"), (7, [math.nan, 0.0, 0.0, 0.0], 1, "x"),
        (8, [math.inf, 0.0, 0.0, 0.0], 1, "x"), (9, [1.0, 0.0, 0.0, 0.0], None, "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA + ", within string")
    found = result(near_vectors(frame, Workspace(spark, "test")))
    assert found == {1: (1, 1, True), 2: (1, 1, False)} | {n: (0, n, True) for n in range(3, 10)}
    assert near_vectors(frame.limit(0), Workspace(spark, "test")).collect() == []


def test_close_vectors_share_a_filter():
    source = np.random.default_rng(6)
    a, b = (cap_filters._unit(source.normal(size=(2_000, 64))) for _ in range(2))
    b = cap_filters._unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    filters = Filters.make(64)
    near = filters.listed(0.93 * a + math.sqrt(1 - 0.93**2) * b)
    own = filters.listed(a)
    shared = [len(np.intersect1d(x, y)) for x, y in zip(own, near, strict=True)]
    assert min(shared) > 0
    assert 50 < np.mean([len(x) for x in own]) < 80
    turn, first, second = filters.codes[3]
    turned = a[0] @ turn
    heights = (turned[:32] @ first.T)[:, None] + turned[32:] @ second.T
    size = heights.size
    assert own[0][(own[0] >= 3 * size) & (own[0] < 4 * size)].tolist() == (np.flatnonzero(heights >= filters.height) + 3 * size).tolist()
