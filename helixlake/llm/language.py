"""Language identification with bit-sliced Bloom filters.

One table of 64-bit masks holds a Bloom filter per language: bit ``l`` of a slot
belongs to language ``l``. Looking up a letter n-gram ANDs its slots, which
gives every language whose profile holds the n-gram in one step. A text's
language is the one with most hits once those expected by false positives are
taken out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixlake.llm.batches import documents, map_batches

ORDERS = (2, 3)
SLOTS = 1 << 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
CHUNK = 1 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """The languages, their bit-sliced filters (one column of masks per 64 languages), and false-positive rates."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or to a space for anything else."""
    folded = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            folded[code] = ord(low) if len(low) == 1 else code
    return folded


def _ngrams(text: str):
    """The text's letter n-grams as exact 64-bit keys, a bounded block at a time; none that start or lie in a gap."""
    letters = _letters()
    for start in range(0, max(len(text), 1), CHUNK):
        part = text[max(start - max(ORDERS) + 1, 0) : start + CHUNK]
        codes = letters[np.frombuffer(f" {part} ".encode("utf-32-le"), np.uint32)].astype(np.uint64)
        for order in ORDERS:
            if len(codes) >= order:
                keys = codes[: len(codes) - order + 1].copy()
                for k in range(1, order):
                    keys <<= np.uint64(21)
                    keys |= codes[k : len(codes) - order + 1 + k]
                yield keys[codes[order // 2 : order // 2 + len(keys)] != 32]


def _slots_of(keys: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    return [(((keys * np.uint64(m)) ^ (keys >> np.uint64(23))) * np.uint64(m | 6)) >> shift for m in MULTIPLIERS]


def fit(
    docs: DataFrame,
    documents_per_language: int = 2000,
    ngrams_per_language: int = 6000,
    typical: float = 0.5,
) -> LanguageFilters:
    """Learn a profile per ``lang`` value from texts with a non-null language.

    About ``documents_per_language`` texts of each language are read, chosen by
    a hash of doc_id. An n-gram is typical of a language if its share there is at
    least ``typical`` times its largest share in any; this keeps out what stray
    words and quotations bring in. The ``ngrams_per_language`` most frequent of
    these make the profile.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint64), np.zeros(0))
    scale = 1_000_003
    dealt = [(r["lang"], -(-scale * documents_per_language // r["count"])) for r in sizes]
    wanted = F.broadcast(docs.sparkSession.createDataFrame(dealt, "lang string, wanted long"))
    chosen = known.join(wanted, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < F.col("wanted"))

    def make():
        def count(batch: pa.RecordBatch) -> dict:
            texts, langs = (np.array(batch.column(c).to_pylist(), object) for c in ("text", "lang"))
            out: list[tuple[str, np.ndarray, np.ndarray]] = []
            for lang in set(langs):
                grams = [g for t in texts[langs == lang] for g in _ngrams(t)]
                out.append((lang, *np.unique(np.concatenate(grams), return_counts=True)))
            return {
                "lang": pa.array([lang for lang, keys, _ in out for _ in keys], pa.string()),
                "ngram": pa.array(np.concatenate([k for _, k, _ in out]).astype(np.int64)),
                "n": pa.array(np.concatenate([n for _, _, n in out]).astype(np.int64)),
            }

        return count

    counts = map_batches(chosen.select("lang", "text"), make, "lang string, ngram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    profile = (
        counts.groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", share)
        .withColumn("most", F.max("share").over(Window.partitionBy("ngram")))
        .where(F.col("share") >= typical * F.col("most"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= ngrams_per_language)
        .groupBy("lang")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .collect()
    )
    slots = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
    rates = np.zeros(len(languages))
    for row in profile:
        number = languages.index(row["lang"])
        bit = np.uint64(1 << (number % 64))
        for at in _slots_of(np.array(row["ngrams"], np.int64).astype(np.uint64)):
            slots[at, number // 64] |= bit
        rates[number] = ((slots[:, number // 64] & bit) != 0).mean() ** len(MULTIPLIERS)
    return LanguageFilters(languages, slots, rates)


def _hits(text: str, filters: LanguageFilters) -> tuple[np.ndarray, int]:
    """N-grams of the text that each language's profile holds, and all n-grams."""
    counts, total = np.zeros(len(filters.languages)), 0
    for keys in _ngrams(text):
        total += len(keys)
        first, *others = _slots_of(keys)
        masks = filters.slots[first]
        for at in others:
            masks &= filters.slots[at]
        for number in range(len(counts)):
            counts[number] += np.count_nonzero(masks[:, number // 64] & np.uint64(1 << (number % 64)))
    return counts, total


def detect(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The most likely language and how far it leads the next one, from 0.5 (level) to 1."""
    counts, total = _hits(text, filters) if text else (np.zeros(0), 0)
    if not total or not len(counts):
        return UNDETERMINED, 0.0
    rates = filters.false_positives
    true = np.maximum(counts - total * rates, 0) / (1 - rates)
    best = int(true.argmax())
    second = np.delete(true, best).max(initial=0.0)
    lead = true[best] - second
    return filters.languages[best], float(1 / (1 + np.exp(-min(lead, 30.0))))


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. A text that
    fits no profile gets the first language by name with score 0.5. Ties go to
    the first language by name; repeated rows are answered alike.
    """

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            found = [detect(t, filters) for t in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
            }

        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` of those not held out."""
    docs = documents(spark, folder)
    filters = fit(docs.where(~held_out()))
    return predict(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
