"""Batch ingest: validate, quarantine, tag, convert, classify and publish.

Layout under a lake ``root``:

- ``staging/<run>``: per upload, verdict and records from one decoding of
  its content. Written once; every later step reads it back, which also
  cuts the lineage, so a lost executor recomputes from this table and not
  from the raw bytes.
- ``verdicts``, ``quarantine``, ``validated``, ``outcomes``: small per-file
  tables.
- ``processed/genomics/sample=<s>/``: CSV of each sample's reads.
- ``curated/sample_id=<s>/``: Snappy Parquet, registered in the catalog.

A full run overwrites every output, so running it twice gives the same
tables. With ``samples`` the run rebuilds only those samples: their verdicts,
outcomes, CSV and curated partitions are replaced (dynamic partition
overwrite) and a sample left without valid reads loses its CSV and curated
partitions; those of all other samples stay as they are. The quarantine and
tag tables, a narrow row per upload, are derived anew from all verdicts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.functions.paths import sample_id
from helixlake.operators import manifests
from helixlake.operators.sizing import written
from helixlake.operators.curation import CURATED_COLUMNS, curated_reads
from helixlake.operators.validation import VERDICT_COLUMNS, staged_uploads
from helixlake.plans import catalog
from helixlake.sources.processed import CSV_HEADER, CSV_OPTIONS
from helixlake.sources.uploads import current_uploads, spread

PARTS = 64


@dataclass(frozen=True)
class Lake:
    """Folders of one lake root."""

    root: str

    def zone(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def curated(self) -> str:
        return self.zone("curated")

    @property
    def processed(self) -> str:
        return self.zone("processed/genomics")

    @property
    def verdicts(self) -> str:
        return self.zone("verdicts")

    @property
    def quarantine(self) -> str:
        return self.zone("quarantine_manifest")

    @property
    def validated(self) -> str:
        return self.zone("validated_manifest")

    @property
    def outcomes(self) -> str:
        return self.zone("outcomes")

    def staging(self) -> str:
        return self.zone(f"staging/{uuid.uuid4().hex[:12]}")


def stage(spark: SparkSession, uploads: DataFrame, lake: Lake) -> DataFrame:
    """Write verdicts and records of ``uploads`` once and read them back."""
    path = lake.staging()
    staged_uploads(uploads).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_processed(curated: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write the six read columns as CSV with a header, one folder per sample.

    The partition column is a copy of sample_id, so every file still holds
    all six columns. Rows are rebalanced by sample first, which spreads a
    hot sample over several files instead of one task.
    """
    out = curated.select(*CSV_HEADER).withColumn("sample", F.col("sample_id"))
    (
        out.hint("rebalance", "sample")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .options(**CSV_OPTIONS)
        .partitionBy("sample")
        .csv(path)
    )


def write_curated(curated: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write curated reads as Parquet partitioned by sample_id.

    Static overwrite replaces the whole table; dynamic overwrite replaces
    only the partitions present in ``curated``.
    """
    (
        curated.select(*CURATED_COLUMNS)
        .hint("rebalance", "sample_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("sample_id")
        .parquet(path)
    )


def _of_samples(rows: DataFrame, samples: DataFrame, how: str) -> DataFrame:
    """Join rows with a path to ``samples`` (column sample, null for an empty part)."""
    keyed = rows.withColumn("_s", sample_id(F.col("path")))
    return keyed.join(samples, keyed["_s"].eqNullSafe(samples["sample"]), how).drop("_s")


def _part(sample: Column) -> Column:
    return F.pmod(F.xxhash64(sample), F.lit(PARTS)).cast("int")


def write_per_file(df: DataFrame, path: str, samples: DataFrame | None = None) -> DataFrame:
    """Write a narrow table with a row per upload in ``PARTS`` parts and read the whole table back.

    A part holds the uploads of many samples, so the number of files does not grow with
    that of the samples. With ``samples`` only their rows are replaced: the parts they
    fall into are written anew with the rows of their other samples.
    """
    spark, rows = df.sparkSession, df
    if samples is not None:
        earlier = spark.read.parquet(path)
        parts = samples.select(_part(F.col("sample")).alias("part")).distinct()
        rows = df.unionByName(_of_samples(earlier.join(parts, "part", "left_semi"), samples, "left_anti").select(*df.columns))
    (
        rows.withColumn("part", _part(sample_id(F.col("path"))))
        .hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if samples is None else "dynamic")
        .partitionBy("part")
        .parquet(path)
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest(
    spark: SparkSession,
    uploads: DataFrame,
    root: str,
    samples: DataFrame | None = None,
    write_csv: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Run the ingest over the current versions of ``uploads``; return the outcome table.

    ``samples`` (a DataFrame with a sample_id column, null for an empty
    sample part) limits the run to those samples' uploads and partitions.
    ``table`` names the catalog table registered over the curated folder.
    """
    lake = Lake(root)
    current = current_uploads(spread(uploads))
    incremental = samples is not None
    if incremental:
        # Written first, so that its real size decides how Spark joins it.
        samples = written(samples.select(F.col("sample_id").alias("sample")).distinct(), "samples")
        current = _of_samples(current, samples, "left_semi")
    staged = stage(spark, current, lake)
    if incremental:
        rebuilt, emptied = _clear_emptied(spark, staged, samples, lake, write_csv)
    verdicts = write_per_file(staged.select(*VERDICT_COLUMNS), lake.verdicts, samples)
    manifests.quarantine_manifest(verdicts).write.mode("overwrite").parquet(lake.quarantine)
    manifests.validated_manifest(verdicts).write.mode("overwrite").parquet(lake.validated)
    reads = curated_reads(staged)
    if write_csv:
        write_processed(reads, lake.processed, dynamic=incremental)
    write_curated(reads, lake.curated, dynamic=incremental)
    if table and incremental:
        catalog.register_samples(spark, table, lake.curated, rebuilt, emptied)
    elif table:
        catalog.register_curated(spark, table, lake.curated)
    return write_per_file(manifests.outcomes(staged.select(*VERDICT_COLUMNS)), lake.outcomes, samples)


def _clear_emptied(
    spark: SparkSession, staged: DataFrame, samples: DataFrame, lake: Lake, write_csv: bool
) -> tuple[DataFrame, DataFrame]:
    """Remove the partitions of rebuilt samples that have no valid read left; return the samples with reads and those cleared.

    Only samples that had reads by the verdicts of the earlier runs have partitions. These
    verdicts are replaced afterwards, so a run that fails in between clears them again.
    """
    with_reads = lambda verdicts: verdicts.filter("read_count > 0").select(sample_id(F.col("path")).alias("sample")).distinct()
    rebuilt = written(with_reads(staged), "rebuilt-samples")
    earlier = with_reads(_of_samples(spark.read.parquet(lake.verdicts), samples, "left_semi"))
    emptied = written(earlier.exceptAll(rebuilt), "emptied-samples")
    catalog.empty_partitions(spark, lake.curated, "parquet", "sample_id", emptied)
    if write_csv:
        catalog.empty_partitions(spark, lake.processed, "csv", "sample", emptied)
    return rebuilt, emptied
