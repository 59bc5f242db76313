"""Catalog tables over lake folders: curated reads and their partitions.

Tables are external (they point at a LOCATION in the lake) and track their
partitions in the catalog, so a new partition is invisible to SQL until it
is registered; ``register_curated`` makes every partition on disk visible.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.plans.workspace import table_name

PARTITIONS_PER_STATEMENT = 500
CURATED_DDL = (
    "read_id STRING, sequence STRING, quality_scores STRING, read_length INT, "
    "gc_content DOUBLE, gc_category STRING, quality_band STRING, sample_id STRING"
)


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_curated(spark: SparkSession, table: str, path: str) -> None:
    """Create ``table`` over the curated folder if needed and bring its partitions in line with the folder."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({CURATED_DDL}) USING parquet "
        f"PARTITIONED BY (sample_id) LOCATION {_quote(path)}"
    )
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _partition(column: str, value: str | None) -> str:
    return f"{column} = {_quote('__HIVE_DEFAULT_PARTITION__' if value is None else value)}"


def _alter_partitions(spark: SparkSession, table: str, change: str, within: str, samples: DataFrame) -> None:
    """Add or drop the partitions of ``samples`` (one column), many to a statement. Only their names come to the driver."""
    between = ", " if change.startswith("DROP") else " "
    names = samples.coalesce(1).toLocalIterator()
    while some := list(itertools.islice(names, PARTITIONS_PER_STATEMENT)):
        specs = between.join(f"PARTITION ({within}{_partition('sample_id', name)})" for (name,) in some)
        spark.sql(f"ALTER TABLE {table} {change} {specs}")


def register_samples(spark: SparkSession, table: str, path: str, written: DataFrame, emptied: DataFrame) -> None:
    """Bring the partitions of the rebuilt samples in line with the folder, without listing those of the others."""
    if not spark.catalog.tableExists(table):
        return register_curated(spark, table, path)
    _alter_partitions(spark, table, "ADD IF NOT EXISTS", "", written)
    _alter_partitions(spark, table, "DROP IF EXISTS", "", emptied)
    spark.catalog.refreshTable(table)


def register_stream(
    spark: SparkSession, table: str, curated: str, superseded: str, batch_id: int, samples: DataFrame
) -> None:
    """Register the partitions that batch ``batch_id`` of a stream wrote; ``table`` is a view of the current reads.

    The files stand in ``<table>_files``, one partition per batch and sample, and the
    ids of replaced uploads in ``<table>_superseded``. Only the batch's own
    partitions are added, many to a statement; their names are all that comes to the driver.
    """
    files, replaced = f"{table}_files", f"{table}_superseded"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files} (file_id BIGINT, read_no BIGINT, {CURATED_DDL}, batch BIGINT) "
        f"USING parquet PARTITIONED BY (batch, sample_id) LOCATION {_quote(curated)}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {replaced} (file_id BIGINT) USING parquet LOCATION {_quote(superseded)}")
    columns = ", ".join(c.split()[0] for c in CURATED_DDL.split(", "))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {table} AS SELECT file_id, read_no, {columns} FROM {files} "
        f"LEFT ANTI JOIN {replaced} USING (file_id)"
    )
    _alter_partitions(spark, files, "ADD IF NOT EXISTS", f"batch = {batch_id}, ", samples)
    spark.catalog.refreshTable(files)
    spark.catalog.refreshTable(replaced)


def empty_partitions(spark: SparkSession, path: str, source: str, column: str, values: DataFrame) -> None:
    """Remove the files of the partitions named in ``values`` from the folder ``path``.

    Each is overwritten with no rows, through a table that exists only for this call.
    Only samples that lost their last valid read come here, and only their names
    come to the driver.
    """
    if values.isEmpty():
        return
    table = table_name("emptied")
    spark.sql(
        f"CREATE TABLE {table} (read_id STRING, {column} STRING) USING {source} "
        f"PARTITIONED BY ({column}) LOCATION {_quote(path)}"
    )
    for (value,) in values.coalesce(1).toLocalIterator():
        partition = f"PARTITION ({_partition(column, value)})"
        # Spark removes the folder itself only of a partition that the table knows.
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}")
        spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} SELECT CAST(NULL AS STRING) WHERE false")
    spark.sql(f"DROP TABLE {table}")


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """sample_id, rows: one row per partition the catalog shows, read through the table."""
    return spark.table(table).groupBy("sample_id").agg(F.count(F.lit(1)).alias("rows"))
