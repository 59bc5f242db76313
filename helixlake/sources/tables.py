"""Loading the input tables of a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEQ_FILES = "seq_files"
ARRIVAL_EVENTS = "arrival_events"
OBJECT_INVENTORY = "object_inventory"
PROCESSED_CSV = "processed_csv"
RUN_READS = "run_reads"
RUN_SHEET = "run_sheet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned by the queries that use it."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def seq_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per upload: file_id, bucket, path, size, modified, content."""
    return read_table(spark, folder, SEQ_FILES)


def arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered notification: event_id, received_at, body."""
    return read_table(spark, folder, ARRIVAL_EVENTS)


def object_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bucket inventory line."""
    return read_table(spark, folder, OBJECT_INVENTORY)


def processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV file of the processed zone: file_id, path, modified, content."""
    return read_table(spark, folder, PROCESSED_CSV)


def run_reads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per read of a lane not yet split by sample: read_key, run_id, lane, barcode, sequence, quality_scores."""
    return read_table(spark, folder, RUN_READS)


def run_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the runs' sheets: line_id, run_id, lane, barcode, sample_id, subject_id, bucket, path."""
    return read_table(spark, folder, RUN_SHEET)
