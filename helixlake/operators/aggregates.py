"""Per-sample aggregates over read tables.

Every aggregate groups by sample_id with a partial aggregation in each task,
so a hot sample shuffles one partial row per task, not its reads. Means of
gc_content, which carries two decimals, are summed as decimals and divided
once, so they do not depend on the order Spark adds rows in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixlake.functions import fastq as fq
from helixlake.functions.classify import gc_category, quality_band
from helixlake.functions.paths import sample_id

GC_CATEGORIES = ("LOW", "MEDIUM", "HIGH")
LENGTH_BANDS = ("SHORT", "LONG")


def exact_mean_gc(gc: Column) -> Column:
    """Mean of two-decimal percentages: decimal sum over the non-null count, as a double."""
    return F.try_divide(F.sum(gc.cast("decimal(5,2)")).cast("double"), F.count(gc).cast("double"))


def sample_gc(curated: DataFrame) -> DataFrame:
    """sample_id, reads, avg_gc; a null sample is its own group."""
    return curated.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("reads"), exact_mean_gc(F.col("gc_content")).alias("avg_gc")
    )


def sample_stats(curated: DataFrame) -> DataFrame:
    """sample_id, total_reads, avg_gc, avg_length (fractional)."""
    return curated.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_reads"),
        exact_mean_gc(F.col("gc_content")).alias("avg_gc"),
        F.avg(F.col("read_length").cast("double")).alias("avg_length"),
    )


def ordered_by_sample(df: DataFrame) -> DataFrame:
    """Sort by sample_id ascending, by code point, null last (a range exchange, then a sort)."""
    return df.orderBy(F.col("sample_id").asc_nulls_last())


def sample_class_counts(curated: DataFrame) -> DataFrame:
    """sample_id, gc_category, quality_band, reads for each occurring combination."""
    return curated.groupBy("sample_id", "gc_category", "quality_band").agg(
        F.count(F.lit(1)).alias("reads")
    )


READ_LENGTH_BAND = 10


def read_length_histogram(curated: DataFrame, width: int = READ_LENGTH_BAND) -> DataFrame:
    """sample_id, band_start, band_end, reads: reads per sample and read-length band.

    A band covers lengths band_start..band_end inclusive (width bases each);
    a read without a length falls in a null band. The grouping keys are few,
    so the partial aggregate on each task leaves one row per key before the
    shuffle and a hot sample costs no more than a cold one.
    """
    start = (F.floor(F.col("read_length") / width) * width).cast("int")
    return (
        curated.groupBy("sample_id", start.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("reads"))
        .select(
            "sample_id",
            "band_start",
            (F.col("band_start") + (width - 1)).alias("band_end"),
            "reads",
        )
    )


def join_summary(summary: DataFrame, curated: DataFrame, above: float = 50.0) -> DataFrame:
    """One row per (summary row, read with gc_content > above) of the same sample.

    The filter is applied to the reads first so it reaches the Parquet scan.
    The summary has one row per sample, so Spark's size-based planning
    broadcasts it while small; adaptive execution splits a hot sample's
    partition if it shuffles.
    """
    hot = curated.filter(F.col("gc_content") > above).select("sample_id")
    return hot.join(summary, "sample_id", "inner").select(
        "sample_id", "run_date", "avg_gc", "total_reads"
    )


def _in_class(category: str, band: str):
    """Predicate on a (gc, len) struct: the read falls in ``category`` and ``band``."""
    return lambda x: (gc_category(x["gc"]) == category) & (quality_band(x["len"]) == band)


def _per_read_metrics(r: Column) -> Column:
    return F.struct(fq.gc_content(r["sequence"]).alias("gc"), fq.read_length(r["sequence"]).alias("len"))


def _totals(m: Column) -> Column:
    """Per-file totals of an array of (gc, len) structs."""
    zero = F.lit(0).cast("decimal(38,2)")
    classes = F.array(
        *[
            F.struct(
                F.lit(c).alias("gc_category"),
                F.lit(b).alias("quality_band"),
                F.size(F.filter(m, _in_class(c, b))).cast("long").alias("reads"),
            )
            for c in GC_CATEGORIES
            for b in LENGTH_BANDS
        ]
    )
    return F.struct(
        F.size(m).cast("long").alias("reads"),
        F.aggregate(
            m, zero, lambda acc, x: (acc + F.coalesce(x["gc"].cast("decimal(5,2)"), zero)).cast("decimal(38,2)")
        ).alias("gc_sum"),
        F.size(F.filter(m, lambda x: x["gc"].isNotNull())).cast("long").alias("gc_count"),
        F.aggregate(m, F.lit(0).cast("long"), lambda acc, x: acc + x["len"]).alias("length_sum"),
        classes.alias("classes"),
    )


def file_read_totals(staged: DataFrame) -> DataFrame:
    """One row per file: the per-file parts of every per-sample aggregate.

    ``staged`` carries path, valid and records (null for rejected files).
    Columns: file_id, path, valid, sample_id, reads, gc_sum (decimal sum of two-decimal GC
    percents), gc_count (reads with a GC value), length_sum, classes (reads
    per GC category and length band). Each file is summed inside its own
    row, so the table has one small row per file whatever its read count,
    and per-sample results shuffle one row per file, never one per read.
    Rejected files and files without reads have ``reads`` 0; the per-sample
    functions below skip them.

    The per-read metrics are bound once as the element of a one-item array
    and every total is taken from that binding, so the expression that
    decodes and judges the content is referenced a single time and the
    optimizer has nothing to inline repeatedly.
    """
    metrics = F.transform("records", _per_read_metrics)
    bound = F.element_at(F.transform(F.array(metrics), _totals), 1)
    t = staged.select(
        "file_id", "path", "valid", sample_id(F.col("path")).alias("sample_id"), bound.alias("t")
    )
    return t.select("file_id", "path", "valid", "sample_id", "t.*")


def file_quality(staged: DataFrame) -> DataFrame:
    """bucket, path, valid, read_count, bases, good_bases (quality of 30 and more) of every file, summed inside its own row."""
    qualities = F.transform("records", lambda r: r["quality_scores"])
    sums = F.aggregate(
        qualities,
        F.struct(F.lit(0).cast("long").alias("bases"), F.lit(0).cast("long").alias("good_bases")),
        lambda total, q: F.struct(
            (total["bases"] + F.length(q)).alias("bases"),
            (total["good_bases"] + F.length(F.regexp_replace(q, r"[\x00->]", ""))).alias("good_bases"),
        ),
    )
    return staged.select("bucket", "path", "valid", "read_count", sums.alias("sums")).select("bucket", "path", "valid", "read_count", "sums.*")


def _with_reads(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("reads") > 0)


def _mean_of_totals() -> Column:
    return F.try_divide(F.sum("gc_sum").cast("double"), F.sum("gc_count").cast("double"))


def sample_gc_of_totals(totals: DataFrame) -> DataFrame:
    """sample_id, reads, avg_gc from per-file totals (equal to ``sample_gc`` of the reads)."""
    return _with_reads(totals).groupBy("sample_id").agg(
        F.sum("reads").alias("reads"), _mean_of_totals().alias("avg_gc")
    )


def sample_stats_of_totals(totals: DataFrame, *by: str) -> DataFrame:
    """sample_id, total_reads, avg_gc, avg_length from per-file totals, for each value of the columns ``by``."""
    return _with_reads(totals).groupBy(*by, "sample_id").agg(
        F.sum("reads").alias("total_reads"),
        _mean_of_totals().alias("avg_gc"),
        (F.sum("length_sum").cast("double") / F.sum("reads").cast("double")).alias("avg_length"),
    )


def sample_class_counts_of_totals(totals: DataFrame) -> DataFrame:
    """sample_id, gc_category, quality_band, reads for each occurring combination."""
    per_class = _with_reads(totals).select("sample_id", F.inline("classes")).filter(F.col("reads") > 0)
    return per_class.groupBy("sample_id", "gc_category", "quality_band").agg(
        F.sum("reads").alias("reads")
    )


def in_runs(totals: DataFrame, uploads: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """The totals of each file once per run that sees it as current, with the run's ``run_date``.

    A run sees the uploads modified before 00:00 UTC of its date. A version is current
    from its own upload until the next one of its (bucket, path), so every run's files
    follow from one pass over the uploads' keys, whatever the number of runs.
    """
    versions = Window.partitionBy("bucket", "path").orderBy("modified", "file_id")
    current = uploads.select("file_id", "modified", F.lead("modified").over(versions).alias("replaced"))
    at = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)).cast("timestamp")
    runs = F.array(*(F.struct(F.lit(day).alias("run_date"), at(day).alias("start")) for day in run_dates))
    seen = lambda run: (F.col("modified") < run["start"]) & (F.col("replaced").isNull() | (F.col("replaced") >= run["start"]))
    times = current.select("file_id", F.explode(F.filter(runs, seen)["run_date"]).alias("run_date"))
    return totals.join(times, "file_id")


def summary_of_runs(totals: DataFrame) -> DataFrame:
    """The summary of every run_date and sample with reads, from :func:`in_runs`."""
    return sample_stats_of_totals(totals, "run_date").withColumn("gc_category", gc_category(F.col("avg_gc")))


def summary_of_stats(stats: DataFrame, run_date: dt.date) -> DataFrame:
    """Per-sample stats plus the sample's gc_category (of avg_gc) and the given run_date."""
    return stats.select(
        "sample_id",
        "total_reads",
        "avg_gc",
        "avg_length",
        gc_category(F.col("avg_gc")).alias("gc_category"),
        F.lit(run_date).cast("date").alias("run_date"),
    )
