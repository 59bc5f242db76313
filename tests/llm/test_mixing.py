import re
from collections import defaultdict

import pytest

from helixlake.llm import mixing
from helixlake.llm.batches import Workspace


def _targets(sizes: dict, budget: float, weights: dict, cap: float) -> dict:
    """Water-filling by hand: clamp what is too large and share the rest again."""
    targets, free = {}, set(sizes)
    while free:
        left = budget - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: cap * sizes[s] for s in over}
        free -= over
    return targets


def _words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _check(rows, texts: dict[int, tuple[str | None, str | None]]) -> None:
    by_source = defaultdict(int)
    largest = defaultdict(int)
    for text, source in texts.values():
        by_source[source] += _words(text)
        largest[source] = max(largest[source], _words(text))
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    targets = _targets(by_source, 1.5 * sum(by_source.values()), weights, 2.0)
    taken = defaultdict(int)
    assert len(rows) == len(texts)
    for row in rows:
        text, source = texts[row.doc_id]
        assert (row.size, row.source_size) == (_words(text), by_source[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        assert not row.size or row.taken % row.size == 0
        taken[source] += row.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= largest[source] / 2 + 1e-6


def test_mix_of_the_corpus_meets_its_targets(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    found = mixing.mix_corpus(spark, small).collect()
    _check(found, {r.doc_id: (r.text, r.source) for r in docs})
    assert sorted(found) == sorted(mixing.mix_corpus(spark, small).collect())


def test_mix_of_uneven_sources(spark):
    """A hot source, tiny ones, one of empty texts only, and documents without a source."""
    rows = [(n, "w " * (n % 40), "hot") for n in range(400)]
    rows += [(1000 + n, "w " * 7, s) for n, s in enumerate(["a", "b", "b", "é", None, None, "zz"])]
    rows += [(2000, None, "empty"), (2001, "", "empty"), (2002, "  \x0b x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, Workspace(spark, "test")).collect()
    _check(found, {i: (t, s) for i, t, s in rows})
    assert max(r.copies for r in found) <= 2


def test_mix_stage_repeats_whole_documents(spark):
    rows = [(1, "a b c", "s", 5), (2, "d e f", "s", 6), (3, "g h i", "t", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumnRenamed("size", "a.b")
    found = mixing.mix_stage(spark, docs, "")
    assert found.columns == docs.columns
    copies = [tuple(r) for r in found.collect()]
    assert set(copies) <= set(rows)
    assert max(copies.count(r) for r in rows) <= 2
    assert mixing.mix_stage(spark, docs.limit(0), "").count() == 0


def test_mix_runs_no_python_on_executors(spark, small):
    plan = mixing.mix_corpus(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan
    assert "Arrow" not in plan
