"""Relations between reads and between samples that follow from shared stretches of sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixlake.operators.profiles import different, kmer_counts
from helixlake.operators.sizing import written

SKETCH = 2_000
SHOWN = 200
LEAST_OVERLAP = 40
WORD = 20


def _sketches(reads: DataFrame) -> DataFrame:
    """sample_id, sketch: the smallest hashes of the 21-mers that a sample has at least twice, in order.

    Hashes are spread evenly, so a sample's number of k-mers tells below which value
    some more than the wanted ones lie. Only those are brought together.
    """
    kmers = kmer_counts(reads, least=2)
    hashes = written(kmers.select("sample_id", F.xxhash64("kmer").alias("hash")), "sample-kmers")
    sizes = hashes.groupBy("sample_id").agg(F.count(F.lit(1)).alias("kmers"))
    low = F.col("hash") / 2.0**64 + 0.5 <= 2.0 * SKETCH / F.col("kmers")
    few = hashes.join(written(sizes, "sample-sizes"), "sample_id").filter(low)
    return few.groupBy("sample_id").agg(F.slice(F.array_sort(F.collect_list("hash")), 1, SKETCH).alias("sketch"))


def _similarity(a: Column, b: Column) -> Column:
    """The share of common k-mers among all of two samples, from the hashes up to where both sketches reach."""
    reach = lambda x: F.when(F.size(x) == SKETCH, F.element_at(x, -1)).otherwise(F.lit(2**63 - 1))
    end = F.least(reach(a), reach(b))
    count = lambda x: F.size(F.filter(x, lambda h: h <= end))
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common.cast("double"), count(a) + count(b) - common), F.lit(0.0))


def related_samples(reads: DataFrame, sheet: DataFrame, least: float = 0.2) -> DataFrame:
    """sample_a, sample_b, similarity, same_subject of all pairs that are alike or said to be of one subject.

    A similar pair of different subjects, or a dissimilar one of the same subject, points
    to swapped samples. similarity is the share of common 21-mers, estimated from the
    ``SKETCH`` smallest hashes with a standard error of about 0.01. Pairs are looked for
    among samples that share one of the ``SHOWN`` smallest.
    """
    subjects = sheet.filter("subject_id is not null").groupBy("sample_id").agg(F.collect_set("subject_id").alias("subjects"))
    samples = reads.select("sample_id").distinct().join(_sketches(reads), "sample_id", "left").join(subjects, "sample_id", "left")
    samples = written(samples.withColumn("sketch", F.coalesce("sketch", F.array().cast("array<long>"))), "sample-sketches")

    def sharing(values: Column) -> DataFrame:
        one = samples.select(F.col("sample_id").alias("sample_a"), F.explode(values).alias("shared"))
        other = one.withColumnRenamed("sample_a", "sample_b")
        return one.join(other, "shared").filter("sample_a < sample_b").select("sample_a", "sample_b")

    pairs = sharing(F.slice("sketch", 1, SHOWN)).unionByName(sharing(F.col("subjects"))).distinct()
    side = lambda s: samples.select(*(F.col(c).alias(f"{c}_{s}") for c in ("sketch", "subjects")), F.col("sample_id").alias(f"sample_{s}"))
    found = pairs.join(side("a"), "sample_a").join(side("b"), "sample_b")
    return found.select(
        "sample_a",
        "sample_b",
        _similarity(F.col("sketch_a"), F.col("sketch_b")).alias("similarity"),
        F.arrays_overlap("subjects_a", "subjects_b").alias("same_subject"),
    ).filter((F.col("similarity") >= least) | F.col("same_subject"))


def _turned(sequence: Column, is_reversed: Column) -> Column:
    return F.when(is_reversed, F.reverse(F.translate(sequence, "ACGT", "TGCA"))).otherwise(sequence)


def _marks(reads: DataFrame) -> DataFrame:
    """The marks of every read in both directions: library columns, read_key, reversed, first, mark, at, size.

    The mark of a window of ``LEAST_OVERLAP`` bases is its word of ``WORD`` bases with the
    smallest hash, the leftmost of equal ones, and ``at`` is its place in the read. Equal
    windows so have equal marks, while neighbouring windows mostly share one. ``first``
    marks the window at the start of the read. Windows with other letters than A, C, G
    and T have none.
    """
    codes = np.full(256, 4, np.uint8)
    codes[np.frombuffer(b"ACGT", np.uint8)] = range(4)
    library = ["sample_id", "run_id", "lane", "read_key"]
    words = LEAST_OVERLAP - WORD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [s.encode() for s in batch.column("sequence").to_pylist()]
            if not sequences:
                continue
            sizes = np.array([len(s) for s in sequences])
            starts = np.concatenate([[0], np.cumsum(sizes + 1)])
            forward = codes[np.frombuffer(b"-".join([*sequences, b"-" * LEAST_OVERLAP]), np.uint8)]
            for turned in (False, True):
                text = forward
                if turned:
                    text = np.full(len(forward), 4, np.uint8)
                    for start, size in zip(starts.tolist(), sizes.tolist(), strict=False):
                        part = forward[start : start + size][::-1]
                        text[start : start + size] = np.where(part < 4, 3 - part, 4)
                count = len(text) - WORD + 1
                word, known = np.zeros(count, np.uint64), np.ones(count, bool)
                for i in range(WORD):
                    known &= text[i : i + count] < 4
                    word = word << np.uint64(2) | (text[i : i + count] & 3)
                mixed = (word ^ (word >> np.uint64(19))) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                windows = np.lib.stride_tricks.sliding_window_view(mixed, words)
                whole = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(known, words).all(axis=1))
                marked = whole + windows[whole].argmin(axis=1)
                opening = np.isin(whole, starts[:-1])
                for first, places in ((False, different(marked)), (True, marked[opening])):
                    owner = np.searchsorted(starts, places, side="right") - 1
                    columns = batch.select(library).take(pa.array(owner)).columns
                    flags = [pa.array(np.full(len(places), x)) for x in (turned, first)]
                    numbers = [mixed[places].view(np.int64), (places - starts[owner]).astype(np.int32), sizes[owner].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([*columns, *flags, *map(pa.array, numbers)], [*library, "reversed", "first", "mark", "at", "size"])

    schema = "sample_id string, run_id string, lane int, read_key long, reversed boolean, first boolean, mark long, at int, size int"
    return reads.select(*library, "sequence").mapInArrow(run, schema)


def read_overlaps(reads: DataFrame) -> DataFrame:
    """read_a, read_b, a_reversed, b_reversed, overlap: reads of one library of which one goes on where the other ends.

    The end of read_a and the start of read_b, each as it is or as its reverse complement,
    agree in ``overlap`` bases, the most that do and at least ``LEAST_OVERLAP``. Reads meet
    on the mark of read_b's first window, which read_a must hold at the same distance, and
    are then compared base by base. A mark that very many reads share is a skewed key of
    that join, which Spark splits over tasks.
    """
    reads = written(reads.select("sample_id", "run_id", "lane", "read_key", F.upper("sequence").alias("sequence")), "overlap-reads")
    marks = written(_marks(reads), "read-marks")
    library = ["sample_id", "run_id", "lane"]
    named = lambda s, first: marks.filter(F.col("first") == first).select(
        *library, "mark", *(F.col(c).alias(f"{c}_{s}") for c in ("read_key", "reversed", "at", "size"))
    )
    overlap = F.col("size_a") - F.col("at_a") + F.col("at_b")
    met = (
        named("a", False)
        .join(named("b", True), [*library, "mark"])
        .filter("read_key_a < read_key_b")
        .withColumn("overlap", overlap)
        .filter((F.col("overlap") >= LEAST_OVERLAP) & (F.col("overlap") <= F.least("size_a", "size_b")))
    )
    # Each read is turned once here, and not again for every read that it meets.
    directions = reads.select("read_key", "sequence", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
    texts = written(directions.select("read_key", "reversed", _turned(F.col("sequence"), F.col("reversed")).alias("sequence")), "turned-reads")
    text = lambda s: texts.select(*(F.col(c).alias(f"{c}_{s}") for c in texts.columns))
    both = met.join(text("a"), ["read_key_a", "reversed_a"]).join(text("b"), ["read_key_b", "reversed_b"])
    end = F.substring("sequence_a", F.col("size_a") - F.col("overlap") + 1, F.col("overlap"))
    start = F.substring("sequence_b", F.lit(1), F.col("overlap"))
    keys = [F.col("read_key_a").alias("read_a"), F.col("read_key_b").alias("read_b"), F.col("reversed_a").alias("a_reversed"), F.col("reversed_b").alias("b_reversed")]
    return both.filter((end == start) & ~F.contains(end, F.lit("N"))).groupBy(*keys).agg(F.max("overlap").alias("overlap"))
