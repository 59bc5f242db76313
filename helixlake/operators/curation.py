"""From uploads to curated reads: the current valid uploads, their reads, their classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.functions import classify
from helixlake.functions.paths import sample_id
from helixlake.sources.fastq import READ_COLUMNS, reads_of_records

CURATED_COLUMNS = READ_COLUMNS + ["gc_category", "quality_band"]


def classify_reads(reads: DataFrame) -> DataFrame:
    """Add gc_category and quality_band; a null metric falls to 'HIGH' and 'LONG'."""
    return reads.select(
        "*",
        classify.gc_category(F.col("gc_content")).alias("gc_category"),
        classify.quality_band(F.col("read_length")).alias("quality_band"),
    )


def file_reads(staged: DataFrame, *more: str) -> DataFrame:
    """Curated rows with the file_id, read_no and columns ``more`` that each comes from: valid files only.

    Staged records are null for rejected files, so exploding them keeps the
    reads of valid files without a filter. That matters for lazy plans: a
    filter on the verdict would be pushed below the projection that decodes
    and judges the content, and evaluated there a second time.
    sample_id is null when the path's sample part is empty.
    """
    recs = staged.select(*dict.fromkeys(["file_id", "path", *more]), F.inline("records"))
    return classify_reads(reads_of_records(recs, sample_id, *more))


def curated_reads(staged: DataFrame) -> DataFrame:
    """Curated rows (:data:`CURATED_COLUMNS`) of the valid files in ``staged`` (file_id, path, records)."""
    return file_reads(staged).select(*CURATED_COLUMNS)
