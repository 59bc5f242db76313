"""Upload validation: path, encoding and FASTQ format, first failure wins.

Every verdict is computed inside the upload's own row, so validating the
whole table is a single map-only pass over it. The path rule is checked
first and decides without touching the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixlake.functions import fastq as fq
from helixlake.functions.paths import VALID_FILENAME_MESSAGE, path_error
from helixlake.functions.text import kept_lines
from helixlake.sources.fastq import HEAD_BYTES, with_lines
from helixlake.sources.uploads import decodable

ENCODING_MESSAGE = "Binary or gzipped file - cannot decode as text"
STAGE_FILENAME = "filename"
STAGE_ENCODING = "encoding"
STAGE_FORMAT = "format"

VERDICT_COLUMNS = ["file_id", "bucket", "path", "valid", "stage", "message", "read_count"]


def path_verdicts(uploads: DataFrame) -> DataFrame:
    """file_id, path, valid, message for the naming convention."""
    err = path_error(F.col("path"))
    return uploads.select(
        "file_id",
        "path",
        err.isNull().alias("valid"),
        F.coalesce(err, F.lit(VALID_FILENAME_MESSAGE)).alias("message"),
    )


def encoding_verdicts(uploads: DataFrame) -> DataFrame:
    """file_id, decodable, message ('.gz' content is gunzipped first)."""
    t = with_lines(uploads.select("file_id", "path", "content"))
    return t.select(
        "file_id",
        "decodable",
        F.when(~F.col("decodable"), F.lit(ENCODING_MESSAGE)).alias("message"),
    )


def _judge(path: Column, ok: Column, lines: Column) -> list[Column]:
    """Stage, message and read count from path, decodability and kept lines."""
    return verdict_columns(path, ok, fq.format_error(lines), (F.size(lines) / 4).cast("long"))


def verdict_columns(path: Column, ok: Column, f_err: Column, n_reads: Column) -> list[Column]:
    """valid, stage, message and read_count of a file: its path decides first, then its encoding, then its format error."""
    p_err = path_error(path)
    stage = (
        F.when(p_err.isNotNull(), F.lit(STAGE_FILENAME))
        .when(~ok, F.lit(STAGE_ENCODING))
        .when(f_err.isNotNull(), F.lit(STAGE_FORMAT))
    )
    message = (
        F.when(p_err.isNotNull(), p_err)
        .when(~ok, F.lit(ENCODING_MESSAGE))
        .when(f_err.isNotNull(), f_err)
        .otherwise(fq.valid_message(n_reads))
    )
    return [
        stage.isNull().alias("valid"),
        stage.alias("stage"),
        message.alias("message"),
        F.when(stage.isNull(), n_reads).alias("read_count"),
    ]


def _content_for_checks(uploads: DataFrame) -> DataFrame:
    """Null out the content of uploads whose path already fails, so it is never decoded."""
    return uploads.withColumn(
        "content", F.when(path_error(F.col("path")).isNull(), F.col("content"))
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """One verdict per upload: file_id, bucket, path, valid, stage, message, read_count.

    The whole content is judged: '.gz' keys are gunzipped, a byte-order mark
    and CRLF line ends are accepted.
    """
    base = uploads.select("file_id", "bucket", "path", "content")
    t = with_lines(_content_for_checks(base))
    return t.select("file_id", "bucket", "path", *_judge(F.col("path"), F.col("decodable"), F.col("lines")))


def validate_uploads_head8k(uploads: DataFrame, head_bytes: int = HEAD_BYTES) -> DataFrame:
    """Verdicts from only the first ``head_bytes`` bytes, as stored.

    No gunzip, no CR removal and no byte-order-mark removal: the bounded
    check of the original validator.
    """
    head = F.substring(F.col("content"), 1, head_bytes)
    t = uploads.select("file_id", "bucket", "path", head.alias("head"))
    ok = decodable(F.col("head"))
    t = t.select(
        "file_id", "bucket", "path", ok.alias("ok"),
        F.when(ok, kept_lines(F.col("head").cast("string"), drop_carriage_return=False)).alias("lines"),
    )
    return t.select("file_id", "bucket", "path", *_judge(F.col("path"), F.col("ok"), F.col("lines")))


def content_verdicts(uploads: DataFrame) -> DataFrame:
    """file_id, valid, message, read_count for decodable uploads; path rules are not applied."""
    t = with_lines(uploads.select("file_id", "path", "content")).filter(F.col("decodable"))
    f_err = fq.format_error(F.col("lines"))
    n_reads = (F.size("lines") / 4).cast("long")
    t = t.select("file_id", f_err.alias("err"), n_reads.alias("n"))
    return t.select(
        "file_id",
        F.col("err").isNull().alias("valid"),
        F.coalesce("err", fq.valid_message(F.col("n"))).alias("message"),
        F.when(F.col("err").isNull(), F.col("n")).alias("read_count"),
    )


def both_verdicts(uploads: DataFrame, head_bytes: int = HEAD_BYTES) -> DataFrame:
    """file_id, path, full_valid, full_message, head_valid, head_message from one reading of the content.

    The full verdict is that of :func:`validate_uploads`, the head verdict that of
    :func:`validate_uploads_head8k`.
    """
    head = F.substring(F.col("content"), 1, head_bytes)
    t = with_lines(_content_for_checks(uploads.select("file_id", "path", "content", head.alias("head"))))
    ok = decodable(F.col("head"))
    t = t.select(
        "file_id", "path", "decodable", "lines", ok.alias("head_ok"),
        F.when(ok, kept_lines(F.col("head").cast("string"), drop_carriage_return=False)).alias("head_lines"),
    )
    full = _judge(F.col("path"), F.col("decodable"), F.col("lines"))
    short = _judge(F.col("path"), F.col("head_ok"), F.col("head_lines"))
    return t.select(
        "file_id", "path",
        full[0].alias("full_valid"), full[2].alias("full_message"),
        short[0].alias("head_valid"), short[2].alias("head_message"),
    )


def head_check_disagreements(both: DataFrame) -> DataFrame:
    """The rows of written :func:`both_verdicts` whose two verdicts differ in valid or message."""
    return both.filter(
        ~F.col("full_valid").eqNullSafe(F.col("head_valid"))
        | ~F.col("full_message").eqNullSafe(F.col("head_message"))
    )


def rejected_content(uploads: DataFrame) -> DataFrame:
    """Verdict and size of every upload, with the stored bytes of the rejected ones (null for the others)."""
    t = uploads.select("file_id", "bucket", "path", "size", "content", F.col("content").alias("stored"))
    t = with_lines(_content_for_checks(t))
    judged = t.select(
        "file_id", "bucket", "path", "size", "stored", *_judge(F.col("path"), F.col("decodable"), F.col("lines"))
    )
    return judged.withColumn("content", F.when(~F.col("valid"), F.col("stored"))).drop("stored")


def staged_uploads(uploads: DataFrame) -> DataFrame:
    """Verdict and records of every upload from one decoding of its content.

    file_id, bucket, path, size, modified, valid, stage, message, read_count,
    records (the four-line records of valid uploads, null otherwise). Written
    once, this table feeds verdicts, manifests and curated reads without
    decoding any content again.
    """
    base = uploads.select("file_id", "bucket", "path", "size", "modified", "content")
    # Each costly result is a column of its own: an expression used in several columns would be worked out for each.
    t = with_lines(_content_for_checks(base)).withColumn("framed", fq.records_of(F.col("lines")))
    t = t.withColumn("error", F.coalesce(fq.line_count_error(F.size("lines")), fq.first_record_error(F.col("framed"))))
    verdict = verdict_columns(F.col("path"), F.col("decodable"), F.col("error"), (F.size("lines") / 4).cast("long"))
    judged = t.select("file_id", "bucket", "path", "size", "modified", *verdict, "framed")
    return judged.withColumn("records", F.when(F.col("valid"), F.col("framed"))).drop("framed")


def judged_records(uploads: DataFrame) -> DataFrame:
    """Every four-line record of the uploads that fail on their format, each with its own first error.

    file_id, path, lines_left (lines after the last whole record), records (null for
    uploads that do not fail on their format). Records are counted off from the
    first line and never shifted.
    """
    t = with_lines(_content_for_checks(uploads.select("file_id", "path", "content")))
    lines = F.col("lines")
    left = F.size(lines) % 4
    records = F.transform(
        fq.records_of(F.slice(lines, F.lit(1), F.size(lines) - left)),
        lambda r: F.struct(
            *[r[c].alias(c) for c in ("read_no", "header", "sequence", "separator", "quality_scores")],
            fq.record_error(r).alias("error"),
        ),
    )
    return t.select(
        "file_id", "path", left.alias("lines_left"), F.when(fq.format_error(lines).isNotNull(), records).alias("records")
    )


# DuckDB SQL for the naming-convention verdicts, used as a test oracle.
PATH_VERDICTS_SQL = """
SELECT file_id, path, msg = 'Filename convention valid' AS valid, msg AS message
FROM (
  SELECT file_id, path,
    CASE
      WHEN len(string_split(path, '/')) <> 4
        THEN 'Expected 4 path parts, got ' || len(string_split(path, '/'))
      WHEN string_split(path, '/')[1] <> 'raw' THEN 'File must be in raw/ prefix'
      WHEN NOT (ends_with(path, '.fastq') OR ends_with(path, '.fastq.gz'))
        THEN 'File must end in .fastq or .fastq.gz'
      ELSE 'Filename convention valid'
    END AS msg
  FROM seq_files
)
"""
