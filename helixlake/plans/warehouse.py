"""The per-sample summary table: creation, loading from Parquet, layout.

The table is bucketed by sample_id and sorted by run_date inside each
bucket, so joins and aggregations on sample_id can reuse its partitioning
and date filters can skip row groups by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.operators.sizing import written

SUMMARY_DDL = (
    "sample_id VARCHAR(50), total_reads BIGINT, avg_gc DOUBLE, avg_length DOUBLE, "
    "gc_category VARCHAR(10), run_date DATE"
)
SUMMARY_COLUMNS = ["sample_id", "total_reads", "avg_gc", "avg_length", "gc_category", "run_date"]


class SchemaMismatch(ValueError):
    """The folder's columns do not match the table's by name."""


def create_summary(spark: SparkSession, table: str, location: str, buckets: int = 8) -> None:
    """Create the summary table, bucketed by sample_id and sorted by run_date."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({SUMMARY_DDL}) USING parquet "
        f"CLUSTERED BY (sample_id) SORTED BY (run_date) INTO {int(buckets)} BUCKETS "
        f"LOCATION '{location}'"
    )


def load_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Append the Parquet folder ``path`` to ``table``, matching columns by name.

    A folder whose column names differ from the table's is refused before
    anything is written; columns are never matched by position.
    """
    source = spark.read.parquet(path)
    want = [f.name for f in spark.table(table).schema.fields]
    if sorted(c.lower() for c in source.columns) != sorted(c.lower() for c in want):
        raise SchemaMismatch(f"columns {sorted(source.columns)} do not match {sorted(want)}")
    source.select(*want).write.insertInto(table)


def load_runs(spark: SparkSession, table: str, summary: DataFrame) -> None:
    """Load the runs in ``summary``, replacing the rows of their run dates and leaving those of other dates.

    The table has a row per sample and run, so it is put together anew beside the old
    one and then swapped in. Loading a run again changes nothing.
    """
    new = written(summary.select(*SUMMARY_COLUMNS), "summary-runs")
    kept = read_summary(spark, table).join(new.select("run_date").distinct(), "run_date", "left_anti")
    whole = written(kept.select(*SUMMARY_COLUMNS).unionByName(new), "summary-table")
    whole.write.insertInto(table, overwrite=True)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write summary rows as Parquet, ready to be loaded."""
    summary.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(path)


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The summary table with plain string columns."""
    t = spark.table(table)
    return t.select(
        F.col("sample_id").cast("string").alias("sample_id"),
        "total_reads",
        "avg_gc",
        "avg_length",
        F.col("gc_category").cast("string").alias("gc_category"),
        "run_date",
    )


def table_layout(spark: SparkSession, table: str) -> DataFrame:
    """property, value rows of the table's bucketing and sort specification."""
    d = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    keep = ["Num Buckets", "Bucket Columns", "Sort Columns", "Provider", "Type"]
    return d.filter(F.col("col_name").isin(keep)).select(
        F.col("col_name").alias("property"), F.col("data_type").alias("value")
    )
