import random

import numpy as np
import pytest

from helixlake.llm import language, toxicity


def _best_segments(scores: list[float], start: int = 0) -> list[tuple[int, int, float]]:
    """Maximal segments by definition: the best one, then those on either side of it."""
    best = max(
        ((sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
        default=(0.0, 0, 0),
    )
    total, a, b = best
    if total <= 0:
        return []
    found = (start + a, start + b - 1, total)
    return [*_best_segments(scores[:a], start), found, *_best_segments(scores[b:], start + b)]


def test_segments_equal_their_definition():
    source = random.Random(3)
    for _ in range(150):
        scores = [source.uniform(-1, 2) if source.random() < 0.4 else -0.4 for _ in range(source.randint(1, 25))]
        hits = [(i, s) for i, s in enumerate(scores) if s != -0.4]
        found = [(hits[a][0], hits[b][0], pytest.approx(s)) for a, b, s in toxicity.segments(hits, 0.4)]
        assert found == _best_segments(scores)


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.doc_id: r for r in toxicity.score_documents(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(found) == docs.count()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tested = [(r.predicted, labels[i]) for i, r in found.items() if r.held_out and i in labels]
    assert len(tested) > 50
    assert np.mean([p == t for p, t in tested]) >= 0.95
    assert np.mean([p for p, t in tested if not t]) <= 0.02
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())


#: Made-up training rows; the odd word stands for an insult.
WORDS = "the cat sat on a mat and saw birds".split()


def _training(spark):
    source = random.Random(4)
    rows, labels = [], []
    for n in range(200):
        text = source.choices(WORDS, k=40)
        if n % 4 == 0:
            text[10:13] = ["grobblehead", "snarfling", "grobblehead"]
        rows.append((n, " ".join(text)))
        labels.append((n, int(n % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxic_passages_are_located_in_odd_rows(spark):
    model = toxicity.fit(*_training(spark))
    bad = "the cat " * 20 + "Grobblehead snarfling grobblehead" + " on a mat" * 200
    rows = [(1, bad, 0), (2, None, 0), (3, "", 0), (3, "", 0), (None, "the cat sat", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = toxicity.score(docs, model).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].score > 0.5
    assert [bad[p.start : p.end] for p in by_id[1].passages] == ["Grobblehead snarfling grobblehead"]
    assert all(r.score < 0.5 and r.passages == [] for r in found if r.doc_id != 1)


def test_telling_words_that_are_common_in_clean_texts(spark):
    """Every toxic text holds eight made-up words, each of which a tenth of the clean texts holds too."""
    source = random.Random(6)
    telling = [f"grob{x}" for x in "abcdefgh"]
    rows, labels = [], []
    for n in range(2000):
        toxic = n % 5 == 0
        text = source.choices([f"word{k}" for k in "abcdefghijklmnopqrstuvwxyz"], k=40)
        text[10:10] = telling if toxic else [t for t in telling if source.random() < 0.1]
        rows.append((n, " ".join(text)))
        labels.append((n, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 2 = 0"))
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, model).collect()}
    assert sum(found[n] for n, toxic in labels if toxic) >= 390
    assert sum(found[n] for n, toxic in labels if not toxic) <= 10


def test_toxicity_without_examples_of_both_classes(spark):
    docs, labels = _training(spark)
    for some in (labels.limit(0), labels.where("toxic = 0")):
        model = toxicity.fit(docs, some)
        assert {0 < r.score < 1 for r in toxicity.score(docs, model).collect()} == {True}
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = language.identify_languages(spark, folder).collect()
    assert len(found) == len(known)
    tested = [r.lang_pred == known[r.doc_id].lang for r in found if r.held_out and known[r.doc_id].lang and r.lang_pred != "und"]
    assert len(tested) > 100
    assert np.mean(tested) >= 0.97
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in known[r.doc_id].text or ""))


def test_language_of_odd_rows(spark):
    rows = [(n, "the quick brown fox and the dog", "en") for n in range(9)] + [(n, "der schnelle braune Fuchs", "de") for n in range(9, 18)]
    filters = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 !? "), (4, "The dog and the fox" * 100_000), (4, "FUCHS, schnelle"), (None, "東京")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.lang_pred) for r in language.predict(docs, filters).collect())
    assert found == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en")]
    assert language.predict(docs.limit(0), filters).collect() == []
    untrained = language.fit(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.predict(docs, untrained).collect()} == {"und"}


def test_filters_hold_every_ngram_of_their_profile(spark):
    rows = [(1, "abcdefgh", "xx"), (2, "ijklmnop", "yy")]
    filters = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for text, number in (("abcdefgh", 0), ("ijklmnop", 1)):
        counts, total = language._hits(text, filters)
        assert counts[number] == total
        assert counts[1 - number] < total / 2


def test_every_language_gets_a_profile(spark):
    """Made-up languages, each with letters of its own."""
    rows = [(n, "".join(chr(0x4E00 + 8 * n + k) for k in range(8)), f"l{n:03}") for n in range(520)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    found = language.predict(docs, language.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {n: lang for n, _, lang in rows}
