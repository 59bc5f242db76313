"""The processed zone: CSV files of per-read rows.

Two readers. ``processed_rows`` parses CSV text held in a table (one row
per file, as an inventory of the zone delivers it) with JVM expressions:
split into lines, explode, split each line into fields. ``read_processed``
reads CSV files from a folder with Spark's CSV source, as written by
``write_processed``. Both use the fixed six-column schema of a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from helixlake.functions import csvline as csv
from helixlake.functions.paths import path_parts

CSV_HEADER = ["read_id", "sequence", "quality_scores", "read_length", "gc_content", "sample_id"]
READ_SCHEMA = StructType(
    [
        StructField("read_id", StringType()),
        StructField("sequence", StringType()),
        StructField("quality_scores", StringType()),
        StructField("read_length", IntegerType()),
        StructField("gc_content", DoubleType()),
        StructField("sample_id", StringType()),
    ]
)
PROCESSED_PREFIX = "processed/genomics/"

# What the reader gives for a quoted empty field. No read holds a line feed, so it cannot be a text.
EMPTY_FIELD = "\n"

# Options shared by writer and reader, so that values survive a round trip:
# quotes are doubled (not backslash-escaped), no white space is trimmed and
# only LF ends a line, since a read's texts may hold a CR. A null is written as
# nothing and an empty text as two quotes.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def is_processed_csv(path) -> F.Column:
    """True for processed/genomics/<sample>/<name>.csv: four parts, case-sensitive."""
    return (
        (F.size(path_parts(path)) == 4) & path.startswith(PROCESSED_PREFIX) & path.endswith(".csv")
    )


def processed_lines(files: DataFrame) -> DataFrame:
    """file_id, line_no (1-based, the header is line 1), fields of every data line.

    Only files of the processed pattern are read; the first line of each is
    skipped. A file is exploded into its lines within its own row, so the
    scan is map-only and splits with the table.
    """
    t = files.filter(is_processed_csv(F.col("path"))).select(
        "file_id", F.posexplode(csv.lines(F.col("content"))).alias("pos", "line")
    )
    return t.filter(F.col("pos") >= 1).select(
        "file_id",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        csv.fields(F.col("line")).alias("fields"),
    )


def processed_rows(files: DataFrame) -> DataFrame:
    """file_id plus the six typed read columns, one row per data line.

    Missing and empty fields are null; read_length takes only a signed
    integer and gc_content only a decimal or exponent number, else null.
    Text fields are kept exactly.
    """
    t = processed_lines(files)
    f = F.col("fields")
    return t.select(
        "file_id",
        csv.text_field(f, 0).alias("read_id"),
        csv.text_field(f, 1).alias("sequence"),
        csv.text_field(f, 2).alias("quality_scores"),
        csv.as_int(csv.text_field(f, 3)).alias("read_length"),
        csv.as_number(csv.text_field(f, 4)).alias("gc_content"),
        csv.text_field(f, 5).alias("sample_id"),
    )


def bad_rows(files: DataFrame) -> DataFrame:
    """file_id, line_no, problem for data lines with a wrong field count or an unreadable metric."""
    t = processed_lines(files)
    f = F.col("fields")
    length_text = csv.text_field(f, 3)
    gc_text = csv.text_field(f, 4)
    problems = F.array(
        F.when(F.size(f) != 6, F.lit("field_count")),
        F.when(~length_text.rlike(csv.INTEGER), F.lit("read_length")),
        F.when(gc_text.isNotNull() & csv.as_number(gc_text).isNull(), F.lit("gc_content")),
    )
    return t.select("file_id", "line_no", F.explode(F.array_compact(problems)).alias("problem"))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read processed CSV files under ``path`` (recursively) with the fixed read schema.

    A malformed number reads as null. Partition folders add no column.
    """
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_FIELD)
        .option("recursiveFileLookup", "true")
        .schema(READ_SCHEMA)
        .csv(path)
    )
    texts = [f.name for f in READ_SCHEMA if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_FIELD, "").otherwise(F.col(c)) for c in texts})
