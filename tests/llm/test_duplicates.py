import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from helixlake.llm import exact_dedup, near_dedup
from helixlake.llm.batches import Workspace
from helixlake.llm.components import connected_components

LONG = "shared start " * 60
#: Made-up rows: nulls, repeated ids, and texts that differ only after a long common start.
ROWS = [
    (1, "same"), (2, "same"), (9, "same"), (3, "Same"), (4, None), (5, ""), (6, "same "), (None, "same"),
    (7, LONG), (8, LONG), (10, LONG + "a"), (11, LONG + "b"), (12, LONG + "b"), (12, LONG + "b"), (None, "alone"),
    (13, "é"), (14, "é"), (15, "x" * 64), (16, "x" * 64), (17, "x" * 65), (18, "x" * 576), (19, "x" * 576),
]


def test_exact_groups_equal_grouping_by_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    found = exact_dedup.group_equal(docs, {"doc_id": docs.doc_id, "text": docs.text}, Workspace(spark, "test")).collect()
    assert len(found) == len(ROWS)
    kept = defaultdict(list)
    for row in found:
        ids = groups[row.text or ""]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        if row.kept:
            kept[row.text or ""].append(row.doc_id)
    assert {t: [max((i for i in ids if i is not None), default=None)] for t, ids in groups.items()} == kept


def test_copies_of_the_corpus(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    found = exact_dedup.find_copies(spark, small).collect()
    assert len(found) == len(texts)
    for row in found:
        ids, digest = groups[texts[row.doc_id]], hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert tuple(row) == (row.doc_id, max(ids), len(ids), row.doc_id == max(ids), digest)


def test_dropping_copies_keeps_all_columns(spark):
    rows = [(1, "a", 1, "p"), (2, "a", 2, "q"), (3, None, 3, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int, `odd.name` string")
    found = exact_dedup.drop_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [rows[1], rows[2]]
    assert exact_dedup.drop_copies(spark, docs.limit(0), "").count() == 0


def _shingles(text: str | None) -> set:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(texts: dict[int, str | None]) -> dict[int, int]:
    """Every document's smallest reachable id, from all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def _made_up_corpus(seed: int) -> dict[int, str | None]:
    """Random texts, chains of edits from near-identical to unlike, shared passages, short and empty ones."""
    source = random.Random(seed)
    words = [f"w{n}" for n in range(500)]
    passage = source.choices(words, k=60)
    texts: list[str | None] = [None, "", " \t\n", "two Words", "TWO words", "one", "one", " ", "É a b c d", "é a b c d"]
    for _ in range(25):
        current = source.choices(words, k=source.randint(5, 200))
        for _ in range(source.randint(1, 8)):
            texts.append(" ".join(current))
            current = list(current)
            for _ in range(source.randint(0, 1 + len(current) // 25)):
                current[source.randrange(len(current))] = source.choice(words)
    texts += [" ".join(source.choices(words, k=30) + passage) for _ in range(10)]
    source.shuffle(texts)
    return {3 * n + 1: t for n, t in enumerate(texts)}


@pytest.mark.parametrize("blocks", [None, 6])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(near_dedup, "LIST_BLOCK", blocks)
        monkeypatch.setattr(near_dedup, "GROUP_BLOCK", 100 * blocks)
    texts = _made_up_corpus(5)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, Workspace(spark, "test")).collect()
    want = _components(texts)
    assert len(set(want.values())) < len(want) - 50
    assert {r.doc_id: r.component_id for r in found} == want
    assert all(r.n_shingles == len(_shingles(texts[r.doc_id])) and r.kept == (want[r.doc_id] == r.doc_id) for r in found)


def test_near_duplicates_of_the_corpus(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = near_dedup.find_near_duplicates(spark, small).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(texts)


def test_dropping_near_duplicates_keeps_odd_rows(spark):
    text = " ".join(f"word{n}" for n in range(100))
    rows = [(None, text, 1), (5, text + " more", 2), (3, text, 3), (8, None, 4), (9, "", 5), (5, text + " more", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").withColumnRenamed("component_id", "Kept.x")
    found = near_dedup.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r[2] for r in found.collect()) == [1, 3, 4, 5]
    assert near_dedup.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"Word{n % 97}" for n in range(5000))
    whole = near_dedup.shingles(text, 5, {})
    monkeypatch.setattr(near_dedup, "TEXT_BLOCK", 1000)
    assert np.array_equal(near_dedup.shingles(text, 5, {}), whole)
    assert len(whole) == len(_shingles(text))


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(7, n) for n in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (1, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, Workspace(spark, "test"), "test").collect()}
    assert found == {n: 100 for n in range(100, 161)} | {n: 1 for n in [1, 7, *range(200, 260)]}


def test_fewer_matches_are_asked_for_at_lower_similarity():
    assert [near_dedup.least_matches(s) for s in (0.2, 0.5, 0.75, 1.0)] == [1, 2, 8, 24]


def test_texts_of_one_template_form_no_candidate_group(spark):
    """Made-up pages that share half of their words: about a third alike, and linked with nothing."""
    source = random.Random(3)
    words = [f"w{n}" for n in range(5000)]
    template = source.choices(words, k=100)
    texts = {n: " ".join(template + source.choices(words, k=100)) for n in range(400)}
    assert 0.3 < len(_shingles(texts[0]) & _shingles(texts[1])) / len(_shingles(texts[0]) | _shingles(texts[1])) < 0.36
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = near_dedup._signatures(docs, 5)
    assert near_dedup._candidates(sets, 0.75).count() == 0
    assert near_dedup._candidates(sets, 0.25).count() > 300
