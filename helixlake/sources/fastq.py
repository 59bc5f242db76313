"""FASTQ scan: uploads to kept lines, four-line records and per-read rows.

A file is one row of ``seq_files``, so its lines are split, filtered and
grouped inside that row with array functions and exploded only at the end.
Line numbers therefore need no window and no shuffle, however the table is
split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.functions import fastq as fq
from helixlake.functions.paths import sample_part
from helixlake.functions.text import kept_lines
from helixlake.sources.uploads import with_text

HEAD_BYTES = 8192

READ_COLUMNS = ["read_id", "sequence", "quality_scores", "read_length", "gc_content", "sample_id"]


def with_lines(uploads: DataFrame) -> DataFrame:
    """Add ``decodable`` and ``lines``, the array of kept lines (null when undecodable)."""
    t = with_text(uploads)
    return t.withColumn("lines", F.when(F.col("decodable"), kept_lines(F.col("text")))).drop("text")


def fastq_lines(uploads: DataFrame) -> DataFrame:
    """file_id, line_no (0-based among kept lines), line."""
    return (
        with_lines(uploads.select("file_id", "path", "content"))
        .select("file_id", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no").cast("long"))
    )


def fastq_records(uploads: DataFrame) -> DataFrame:
    """file_id, read_no (1-based), header, sequence, separator, quality_scores.

    Only files whose kept-line count is a positive multiple of 4 give rows.
    No rule is checked.
    """
    return (
        with_lines(uploads.select("file_id", "path", "content"))
        .select("file_id", F.inline(fq.records_of(F.col("lines"))))
    )


def reads_of_records(records: DataFrame, sample=sample_part, *more: str) -> DataFrame:
    """Per-read metrics from records carrying a ``path`` column, with the columns ``more``."""
    return records.select(
        *[c for c in records.columns if c in ("file_id", "read_no")],
        *more,
        fq.read_id(F.col("header")).alias("read_id"),
        "sequence",
        "quality_scores",
        fq.read_length(F.col("sequence")).alias("read_length"),
        fq.gc_content(F.col("sequence")).alias("gc_content"),
        sample(F.col("path")).alias("sample_id"),
    )


def fastq_reads(uploads: DataFrame) -> DataFrame:
    """file_id, read_no, read_id, sequence, quality_scores, read_length, gc_content, sample_id.

    sample_id is the third path part as it is: '' when empty, null when the
    path has fewer than three parts.
    """
    recs = with_lines(uploads.select("file_id", "path", "content")).select(
        "file_id", "path", F.inline(fq.records_of(F.col("lines")))
    )
    return reads_of_records(recs)


def file_heads(uploads: DataFrame, n: int = HEAD_BYTES) -> DataFrame:
    """file_id, head (the first ``n`` bytes as stored), head_bytes."""
    head = F.substring(F.col("content"), 1, n)
    return uploads.select("file_id", head.alias("head")).withColumn(
        "head_bytes", F.length("head").cast("int")
    )
