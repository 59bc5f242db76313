"""Toxicity by maximum-scoring segments.

Each token carries its log-odds of appearing in a toxic rather than a clean
document, smoothed by a Dirichlet prior taken from both classes together; a
word that training never saw falls back to the log-odds of its first letters.
One
linear scan per text finds every maximal segment whose tokens add up to more
than chance allows; Karlin-Altschul statistics turn a segment's score into an
expected count among clean texts of that length, and the evidence of all
significant segments is calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents, map_batches
from helixlake.sources.tables import read_table

TOKEN = re.compile(r"[^\W\d_]+")
STEM = 4
LINEAR = 20.0
BINS = 401

SCORES = (
    "doc_id long, score double, "
    "passages array<struct<start: int, end: int, score: double, expected: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the scale and search-space constants of their extreme values, and the calibration."""

    weights: dict[str, float]
    stems: dict[str, float]
    background: float
    decay: float
    space: float
    intercept: float
    slope: float


def segments(hits: list[tuple[int, float]], background: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first hit, last hit, score), left to right.

    ``hits`` are (token position, score) in order; every other token costs
    ``background``. Each segment points back to the nearest one that
    starts lower, so the scan is linear in the number of hits.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, reached = 0.0, 0
    for k, (position, score) in enumerate(hits):
        total -= background * (position - reached)
        reached = position + 1
        first, low = k, total
        total += score
        if score <= 0:
            continue
        j = len(found) - 1
        while j >= 0:
            if found[j][2] >= low:
                j = found[j][4]
            elif found[j][3] >= total:
                break
            else:
                first, low, back = found[j][0], found[j][2], found[j][4]
                del found[j:]
                j = back
        found.append((first, k, low, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _evidence(tokens: list[str], model: ToxicityModel) -> tuple[float, list[tuple[int, int, float, float]]]:
    """Summed log-significance of a text's segments, and those segments with their expected counts."""
    words, stems = model.weights, model.stems
    found = [words[t] if t in words else stems.get(t[:STEM]) for t in tokens]
    hits = [(i, weight) for i, weight in enumerate(found) if weight]
    if not hits:
        return 0.0, []
    room = math.log(max(len(tokens), 1) * model.space)
    total, kept = 0.0, []
    for first, last, score in segments(hits, model.background):
        bits = model.decay * score - room
        if bits > 0:
            total += bits
            kept.append((hits[first][0], hits[last][0], score, math.exp(-bits)))
    return total, kept


def _grade(evidence: float) -> float:
    """The evidence as it enters the calibration: in full at first, then ever more slowly, so that no two texts need tie."""
    return evidence if evidence <= LINEAR else LINEAR + math.log(evidence / LINEAR)


def _tokens(text: str | None) -> list[str]:
    """The lower-cased letter runs of a text, one for each run of the text as written."""
    if not text:
        return []
    low = text.lower()
    return TOKEN.findall(low) if len(low) == len(text) else [t.lower() for t in TOKEN.findall(text)]


def _token_counts(examples: DataFrame) -> DataFrame:
    """Documents of each class that hold a token, or (with a star) a longer word's first letters."""

    def make():
        def count(batch: pa.RecordBatch) -> dict:
            toxic, clean = Counter(), Counter()
            for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")), strict=True):
                tokens = set(_tokens(text))
                stems = {t[:STEM] + "*" for t in tokens if len(t) > STEM}
                (toxic if label else clean).update(tokens | stems)
            words = list(toxic.keys() | clean.keys())
            return {
                "token": pa.array(words, pa.string()),
                "toxic_docs": pa.array([toxic[w] for w in words], pa.int64()),
                "clean_docs": pa.array([clean[w] for w in words], pa.int64()),
            }

        return count

    partial = map_batches(examples, make, "token string, toxic_docs long, clean_docs long")
    return partial.groupBy("token").agg(
        F.sum("toxic_docs").alias("toxic_docs"), F.sum("clean_docs").alias("clean_docs")
    )


def _decay(shares: np.ndarray, scores: np.ndarray, background: float) -> float:
    """The positive root d of E[exp(d * score)] = 1 for one token of a clean text."""
    rest = 1.0 - shares.sum()
    low, high = 1e-6, 1.0
    value = lambda d: float((shares * np.exp(d * scores)).sum() + rest * math.exp(-d * background))
    while value(high) < 1.0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1.0 else (low, middle)
    return low


def _logistic(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> tuple[float, float]:
    """Newton fit of P(toxic) = 1 / (1 + exp(-(a + b x))) to counts per value, lightly regularised."""
    a, b = -2.0, 0.5
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        weight = (positive + negative) * p * (1 - p)
        error = positive - (positive + negative) * p
        gradient = np.array([error.sum() - 1e-3 * a, (error * x).sum() - 1e-1 * b])
        curvature = np.array([[weight.sum() + 1e-3, (weight * x).sum()], [(weight * x).sum(), (weight * x * x).sum() + 1e-1]])
        step = np.clip(np.linalg.solve(curvature, gradient), -2, 2)
        a, b = a + step[0], max(b + step[1], 0.0)
        if abs(step).max() < 1e-8:
            break
    return float(a), float(b)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    prior_share: float = 0.1,
    significance: float = 3.0,
    min_odds: float = 1.0,
    background: float = 0.05,
) -> ToxicityModel:
    """Learn a model from documents with a 0/1 ``toxic`` label; rows without a label or text are ignored.

    At most about ``max_examples`` labelled documents are read, chosen by a
    hash of doc_id; that bounds the ids broadcast to find them, so the corpus
    is scanned once and never shuffled. The Dirichlet prior weighs ``prior_share`` of the counts
    themselves. Tokens enter the model when their log-odds are at least
    ``min_odds`` and ``significance`` standard deviations away from zero, on either
    side. All others cost ``background``, or more where telling words are so common that
    clean text would rise on average. Without a toxic or a clean example every
    text scores the share of toxic labels seen.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = known.count()
    if rows > max_examples:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(1_000_003 * max_examples / rows))
    examples = Workspace(docs.sparkSession, "toxicity").store(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"),
        "examples",
    )
    words = F.sum(F.regexp_count("text", F.lit(r"\p{L}+")))
    totals = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic")), words).first()
    toxic, clean, tokens = (int(v or 0) for v in totals)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return ToxicityModel({}, {}, background, 1.0, 1.0, math.log(share / (1 - share)), 0.0)

    prior = F.lit(prior_share) * (F.col("toxic_docs") + F.col("clean_docs"))
    in_toxic, in_clean = F.col("toxic_docs") + prior, F.col("clean_docs") + prior
    spread = prior_share * (toxic + clean)
    odds = F.log(in_toxic / (toxic + spread)) - F.log(in_clean / (clean + spread))
    scored = (
        _token_counts(examples)
        .withColumn("odds", odds)
        .withColumn("z", F.col("odds") / F.sqrt(1 / in_toxic + 1 / in_clean))
        .where((F.abs("odds") >= min_odds) & (F.abs("z") >= significance))
        .withColumn("share", in_clean / (clean + spread))
        .orderBy(F.desc("z"), "token")
        .select("token", "odds", "share")
        .collect()
    )
    weights = {r.token: r.odds for r in scored if not r.token.endswith("*")}
    stems = {r.token[:-1]: r.odds for r in scored if r.token.endswith("*")}
    per_token = np.array([r.share for r in scored]) * (toxic + clean) / max(tokens, 1)
    per_token *= min(1.0, 0.5 / max(per_token.sum(), 1e-12))
    odds_values = np.array([r.odds for r in scored])
    rise = float((per_token * np.maximum(odds_values, 0)).sum())
    background = max(background, (rise + float((per_token * odds_values).sum())) / (1 - per_token.sum()))
    decay = _decay(per_token, odds_values, background) if scored else 1.0
    space = float((per_token * np.exp(decay * odds_values)).sum()) if scored else 1.0
    raw = ToxicityModel(weights, stems, background, decay, max(space, 1e-9), 0.0, 0.0)

    def make():
        def count(batch: pa.RecordBatch) -> dict:
            bins = Counter(
                (round(_grade(_evidence(_tokens(text), raw)[0]) * 4), label)
                for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")), strict=True)
            )
            keys = list(bins)
            return {
                "bin": pa.array([k[0] for k in keys], pa.int32()),
                "toxic": pa.array([k[1] for k in keys], pa.int32()),
                "docs": pa.array([bins[k] for k in keys], pa.int64()),
            }

        return count

    bins = map_batches(examples, make, "bin int, toxic int, docs long").groupBy("bin", "toxic").agg(F.sum("docs").alias("docs")).collect()
    by_label = np.zeros((2, BINS))
    for r in bins:
        by_label[r.toxic, r.bin] += r.docs
    intercept, slope = _logistic(np.arange(BINS) / 4, by_label[1], by_label[0])
    return ToxicityModel(weights, stems, background, decay, raw.space, intercept, slope)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and its significant passages.

    A passage gives the character range from its first to its last telling
    token, its score and how many such segments a clean text of that length
    would hold. Null and empty texts have no passage and get the score of a text
    without evidence. Repeated rows are scored alike; other columns are ignored.
    """

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                total, kept = _evidence(_tokens(text), model)
                scores.append(1 / (1 + math.exp(-(model.intercept + model.slope * _grade(total)))))
                spans = [m.span() for m in TOKEN.finditer(text)] if kept else []
                passages.append(
                    [{"start": spans[a][0], "end": spans[b][1], "score": s, "expected": e} for a, b, s, e in kept]
                )
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))
            return {
                "doc_id": batch.column("doc_id"),
                "score": pa.array(scores, pa.float64()),
                "passages": pa.array(passages, kind),
            }

        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, SCORES)


def held_out() -> F.Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_training_part(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit(docs, labels.where(~held_out()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a model learned from the labels that are not held out.

    Returns doc_id, held_out, score, predicted (1 from 0.5) and the toxic passages.
    """
    docs = documents(spark, folder)
    model = fit_on_training_part(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    model = fit_on_training_part(docs, read_table(spark, folder, "labels"))

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        evidence = texts.map(lambda t: _grade(_evidence(_tokens(t), model)[0]))
        return model.intercept + model.slope * evidence < 0

    return docs.where(clean("text"))
