"""FASTQ framing, per-read metrics and format rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_BASE = "[^ATGCNatgcn]"
MAX_INT = 2**31 - 1


def records_of(lines: Column) -> Column:
    """Group an array of kept lines into an array of four-line records.

    Each record is a struct (read_no, header, sequence, separator,
    quality_scores); read_no is 1-based. Files whose line count is not a
    positive multiple of 4 give an empty array.
    """
    n = F.size(lines)
    k = F.transform(
        F.sequence(F.lit(0), F.greatest(n / 4 - 1, F.lit(0)).cast("int")),
        lambda i: F.struct(
            (i + 1).cast("long").alias("read_no"),
            F.get(lines, i * 4).alias("header"),
            F.get(lines, i * 4 + 1).alias("sequence"),
            F.get(lines, i * 4 + 2).alias("separator"),
            F.get(lines, i * 4 + 3).alias("quality_scores"),
        ),
    )
    return F.when((n > 0) & (n % 4 == 0), k).otherwise(
        F.array_remove(F.array(F.lit(None)), None).cast(
            "array<struct<read_no:bigint,header:string,sequence:string,"
            "separator:string,quality_scores:string>>"
        )
    )


def record_error(rec: Column) -> Column:
    """First failing rule of one record, or null. Quality characters are unchecked."""
    i = rec["read_no"]
    h, s, sep, q = rec["header"], rec["sequence"], rec["separator"], rec["quality_scores"]
    return (
        F.when(~h.startswith("@"), F.format_string("Read %d: ID line must start with @", i))
        .when(s.rlike(INVALID_BASE), F.format_string("Read %d: Invalid DNA characters", i))
        .when(~sep.startswith("+"), F.format_string("Read %d: Separator line must start with +", i))
        .when(
            F.length(s) != F.length(q),
            F.format_string("Read %d: Sequence and quality length mismatch", i),
        )
    )


def format_error(lines: Column) -> Column:
    """First format error of a file's kept lines, or null when it is valid FASTQ.

    A line count that is not a multiple of 4 outranks every read rule; then the
    earliest faulty read decides. The whole file is judged inside its row.
    """
    return F.coalesce(line_count_error(F.size(lines)), first_record_error(records_of(lines)))


def first_record_error(records: Column) -> Column:
    """The error of the earliest faulty record in an array of records, or null."""
    return F.get(F.filter(F.transform(records, record_error), lambda e: e.isNotNull()), 0)


def line_count_error(n: Column) -> Column:
    """The error of a file whose kept lines do not make up whole records, or null."""
    return F.when(n % 4 != 0, F.format_string("Line count %d is not a multiple of 4", n))


def valid_message(read_count: Column) -> Column:
    return F.format_string("Valid FASTQ: %d reads", read_count)


def read_id(header: Column) -> Column:
    """The header without its first character, whatever that is."""
    return F.substring(header, 2, MAX_INT)


def read_length(sequence: Column) -> Column:
    return F.length(sequence).cast("int")


def gc_count(sequence: Column) -> Column:
    return F.length(sequence) - F.length(F.translate(sequence, "GCgc", ""))


def round2(x: Column) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even.

    ``format_number`` formats the exact value with half-even rounding, which
    matches Python's ``round(x, 2)``; ``round`` and ``bround`` on doubles do
    not always. The value never reaches 1,000, so no grouping comma appears.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def gc_content(sequence: Column) -> Column:
    """Percent of G, C, g and c bases: (gc / length) * 100 in doubles, to two decimals."""
    frac = F.try_divide(gc_count(sequence).cast("double"), F.length(sequence).cast("double"))
    return round2(frac * 100.0)
