"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``seq_files``, ``arrival_events``, ``object_inventory``,
``processed_csv`` as Parquet) and returns its result as a DataFrame.

Jobs that write (ingest, CSV conversion, catalog tables, the summary table)
write into a fresh folder under the session's checkpoint directory, so they
run on a cluster against shared storage and never clobber an earlier run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.functions.paths import sample_id, sample_part
from helixlake.operators import aggregates as agg
from helixlake.operators import assembly, manifests, profiles, relatedness, reports
from helixlake.operators import validation as val
from helixlake.operators.curation import CURATED_COLUMNS, classify_reads, curated_reads
from helixlake.operators.lanes import find_adapters
from helixlake.operators.sizing import written
from helixlake.plans import catalog, warehouse
from helixlake.plans.ingest import Lake, ingest, stage, write_curated
from helixlake.plans.run_ingest import RUN_READ_COLUMNS, ingest_lanes, split_lanes
from helixlake.plans.workspace import run_folder, table_name
from helixlake.sources import events as ev
from helixlake.sources import fastq, inventory, processed, tables
from helixlake.sources.uploads import current_uploads, spread

RUN_DATE = dt.date(2026, 7, 1)
MONTHLY_RUNS = [dt.date(2025 + m // 12, m % 12 + 1, 1) for m in range(1, 19)]
TIER_AS_OF = dt.date(2026, 7, 1)
FORECAST_UNTIL = dt.date(2026, 9, 29)
INCREMENTAL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HIGH_GC_ABOVE = 50.0


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return tables.seq_files(spark, folder)


def _staged_current(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts and records of the current uploads, written once and read back.

    Decoding and judging content is the expensive step, so it runs once per
    query and later filters and joins read the written table; this also cuts
    the lineage back to the raw bytes.
    """
    lake = Lake(run_folder(spark, "stage"))
    return stage(spark, current_uploads(spread(_uploads(spark, folder))), lake)


def _curated_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Curated reads of all valid current uploads (only the staging table is written)."""
    return curated_reads(_staged_current(spark, folder))


def _current_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts (with size and modified) of the current uploads, written once and read back.

    Only the verdict columns are written; the records are pruned from the
    plan, so no read is materialised for these per-file reports.
    """
    path = Lake(run_folder(spark, "current_verdicts")).verdicts
    staged = val.staged_uploads(current_uploads(spread(_uploads(spark, folder)))).drop("records")
    staged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _file_totals(spark: SparkSession, folder: str, current: bool = True) -> DataFrame:
    """Per-file read totals of the valid uploads, only ``current`` ones or all, written once and read back.

    Aggregate queries need no read rows: each file is summed inside its own
    row and only that small row is written, so the cost is one pass over the
    content and a write of one row per file.
    """
    path = Lake(run_folder(spark, "file_totals")).zone("file_totals")
    uploads = spread(_uploads(spark, folder))
    staged = val.staged_uploads(current_uploads(uploads) if current else uploads)
    agg.file_read_totals(staged).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts (with size and modified) of every upload, re-uploads included, written once and read back."""
    path = Lake(run_folder(spark, "verdicts")).verdicts
    val.staged_uploads(spread(_uploads(spark, folder))).drop("records").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Validation of every upload -------------------------------------------------

def path_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Naming-convention verdict of every upload."""
    return val.path_verdicts(_uploads(spark, folder))


def encoding_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every upload's bytes (gunzipped under '.gz') read as UTF-8 text."""
    return val.encoding_verdicts(_uploads(spark, folder))


def content_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """First FASTQ format error, or the read count, of every decodable upload."""
    return val.content_verdicts(_uploads(spark, folder))


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every upload; write verdicts, the quarantine table and the tag manifest."""
    lake = Lake(run_folder(spark, "validate"))
    val.validate_uploads(spread(_uploads(spark, folder))).write.mode("errorifexists").parquet(lake.verdicts)
    verdicts = spark.read.parquet(lake.verdicts)
    manifests.quarantine_manifest(verdicts).write.mode("errorifexists").parquet(lake.quarantine)
    manifests.validated_manifest(verdicts).write.mode("errorifexists").parquet(lake.validated)
    return verdicts


def validate_uploads_head8k(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts from the first 8,192 stored bytes only, as the bounded validator gives them."""
    return val.validate_uploads_head8k(_uploads(spark, folder))


def head_check_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads judged differently by whole-file and first-8-KB validation."""
    both = written(val.both_verdicts(spread(_uploads(spark, folder))), "both-verdicts")
    return val.head_check_disagreements(both)


def quarantine_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table: every rejected upload with its quarantine key, stage and reason."""
    lake = Lake(run_folder(spark, "quarantine"))
    manifests.quarantine_manifest(_verdicts(spark, folder)).write.mode("errorifexists").parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def validated_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid upload with its two validation tags."""
    return manifests.validated_manifest(_verdicts(spark, folder))


def quarantine_relocation(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rejected raw uploads into the quarantine zone after recording why.

    The reasons table is written first; then each rejected upload's bytes are
    written under its quarantine key. Returns the quarantine zone as read
    back: file_id, bucket, quarantine_key, size, stage, reason.
    """
    lake = Lake(run_folder(spark, "relocate"))
    judged = lake.staging()
    val.rejected_content(spread(_uploads(spark, folder))).write.mode("errorifexists").parquet(judged)
    verdicts = spark.read.parquet(judged)
    manifests.quarantine_manifest(verdicts).write.mode("errorifexists").parquet(lake.quarantine)
    zone = lake.zone("quarantine_objects")
    manifests.quarantine_manifest(verdicts, "size", "content").drop("path").write.mode("errorifexists").parquet(zone)
    return spark.read.parquet(zone).select("file_id", "bucket", "quarantine_key", "size", "stage", "reason")


def fastq_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines of every decodable upload, numbered from 0."""
    return fastq.fastq_lines(_uploads(spark, folder))


def fastq_records(spark: SparkSession, folder: str) -> DataFrame:
    """Four-line records of every upload whose kept lines frame exactly."""
    return fastq.fastq_records(_uploads(spark, folder))


def fastq_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Per-read rows with read id, length, GC percent and sample id, without validation."""
    return fastq.fastq_reads(_uploads(spark, folder))


def file_heads(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8,192 stored bytes of every upload."""
    return fastq.file_heads(_uploads(spark, folder))


def key_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sample id of every upload, from its path."""
    return manifests.key_sample_ids(_uploads(spark, folder))


def zone_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine key and processed CSV key of every upload."""
    return manifests.zone_keys(_uploads(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected uploads and bytes by stage and rule."""
    return reports.rejection_summary(_verdicts(spark, folder))


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected uploads and bytes per UTC upload day, stage and rule."""
    return reports.quarantine_by_day(_verdicts(spark, folder))


def reupload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Paths uploaded more than once, and whether their verdict changed."""
    return reports.reupload_history(_verdicts(spark, folder))


def duplicate_content_report(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose bytes also appear under another path, with the shared digest."""
    return reports.duplicate_content_report(_uploads(spark, folder))


def sample_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: uploads, current, valid and rejected files, reads and bytes."""
    return reports.sample_intake_report(_uploads(spark, folder), _current_verdicts(spark, folder))


# Batch ingest and its products ----------------------------------------------

def _run_ingest(spark: SparkSession, folder: str, name: str) -> tuple[Lake, str, DataFrame]:
    lake = Lake(run_folder(spark, name))
    table = table_name("curated")
    out = ingest(spark, _uploads(spark, folder), lake.root, table=table)
    return lake, table, out


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Full batch ingest; returns the curated table as registered in the catalog."""
    _, table, _ = _run_ingest(spark, folder, "ingest")
    return spark.table(table).select(*CURATED_COLUMNS)


def ingest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every current upload in a batch ingest: verdict plus conversion status."""
    _, _, out = _run_ingest(spark, folder, "ingest")
    return out


def convert_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Processed CSV written by a batch ingest, read back with the fixed schema."""
    lake, _, _ = _run_ingest(spark, folder, "convert")
    return processed.read_processed(spark, lake.processed).select(*processed.CSV_HEADER)


def curated_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the registered curated table, with their row counts."""
    _, table, _ = _run_ingest(spark, folder, "partitions")
    return catalog.partition_rows(spark, table)


def status_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validator and converter responses of each valid current upload."""
    return manifests.status_documents(manifests.outcomes(_current_verdicts(spark, folder)))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """A batch up to the cutoff, then a run rebuilding only samples touched after it."""
    lake = Lake(run_folder(spark, "incremental"))
    table = table_name("curated")
    up = _uploads(spark, folder)
    cutoff = F.lit(INCREMENTAL_CUTOFF).cast("timestamp")
    ingest(spark, up.filter(F.col("modified") < cutoff), lake.root, table=table)
    touched = up.filter(F.col("modified") >= cutoff).select(sample_id(F.col("path")).alias("sample_id"))
    ingest(spark, up, lake.root, samples=touched.distinct(), table=table)
    return spark.table(table).select(*CURATED_COLUMNS)


def high_gc_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Curated reads with GC strictly above 50 percent."""
    return _curated_plan(spark, folder).filter(F.col("gc_content") > HIGH_GC_ABOVE)


def sample_gc(spark: SparkSession, folder: str) -> DataFrame:
    """Read count and mean GC per sample over the curated reads."""
    return agg.sample_gc_of_totals(_file_totals(spark, folder))


def samples_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """sample_gc sorted by sample id, null last."""
    return agg.ordered_by_sample(sample_gc(spark, folder))


def sample_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read count, mean GC and mean length per sample."""
    return agg.sample_stats_of_totals(_file_totals(spark, folder))


def sample_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reads per sample, GC category and length band."""
    return agg.sample_class_counts_of_totals(_file_totals(spark, folder))


def sample_read_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Reads per sample and 10-base read-length band, to spot truncated runs per sample."""
    return agg.read_length_histogram(_curated_plan(spark, folder))


def cycle_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quality and base composition per sample and sequencing cycle, to see where reads degrade."""
    return profiles.cycle_quality(_curated_plan(spark, folder))


def kmer_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """How many 21-mers occur how often in each sample."""
    return profiles.kmer_spectrum(_curated_plan(spark, folder))


def salvage_reads(spark: SparkSession, folder: str) -> DataFrame:
    """The sound reads of current uploads that were rejected for their format.

    Also writes the broken records with their first broken rule, and the files
    with lines left over at the end.
    """
    lake = Lake(run_folder(spark, "salvage"))
    judged = lake.staging()
    current = current_uploads(spread(_uploads(spark, folder)))
    val.judged_records(current).write.mode("errorifexists").parquet(judged)
    files = spark.read.parquet(judged).filter(F.col("records").isNotNull())
    files.filter(F.col("lines_left") > 0).select("file_id", "path", "lines_left").write.parquet(lake.zone("cut_files"))
    records = files.select("file_id", "path", F.inline("records"))
    records.filter(F.col("error").isNotNull()).select("file_id", "read_no", "error").write.parquet(lake.zone("bad_records"))
    return classify_reads(fastq.reads_of_records(records.filter(F.col("error").isNull()), sample=sample_id))


def sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample summary with its GC category and run date."""
    return agg.summary_of_stats(agg.sample_stats_of_totals(_file_totals(spark, folder)), RUN_DATE)


def latest_file_sample_gc(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, reads and mean GC of only its newest valid current upload.

    Works from the per-file totals, so no read row is written: the newest
    file per sample is picked on narrow columns and its totals give the
    result.
    """
    totals = _file_totals(spark, folder).filter(F.col("valid"))
    modified = _uploads(spark, folder).select("file_id", "modified")
    keyed = totals.join(modified, "file_id").withColumn("sample_id", sample_part(F.col("path")))
    newest = keyed.groupBy("sample_id").agg(
        F.max_by(
            F.struct("path", "reads", "gc_sum", "gc_count"), F.struct("modified", "path", "file_id")
        ).alias("n")
    )
    return newest.select(
        "sample_id",
        F.col("n.path").alias("path"),
        F.coalesce(F.col("n.reads"), F.lit(0)).cast("long").alias("reads"),
        F.try_divide(F.col("n.gc_sum").cast("double"), F.col("n.gc_count").cast("double")).alias("avg_gc"),
    )


def run_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and lane: files planned, delivered and rejected, and the yield and quality of the rest."""
    staged = val.staged_uploads(current_uploads(spread(_uploads(spark, folder))))
    return reports.delivery_report(tables.run_sheet(spark, folder), written(agg.file_quality(staged), "file-quality"))


# Lanes not yet split by sample -------------------------------------------------

def demultiplex_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The sample of every read of a shared lane, by barcode; also writes the samples' FASTQ files."""
    return split_lanes(spark, tables.run_reads(spark, folder), tables.run_sheet(spark, folder), run_folder(spark, "lanes"))


def adapter_report(spark: SparkSession, folder: str) -> DataFrame:
    """The adapter sequences that reads of each lane run into."""
    return find_adapters(tables.run_reads(spark, folder))


def _lane_reads(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_lanes(spark, tables.run_reads(spark, folder), tables.run_sheet(spark, folder), run_folder(spark, "lane-reads"))


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Reads of shared lanes, assigned to samples, cut and published."""
    return _lane_reads(spark, folder).select(*RUN_READ_COLUMNS)


def sample_relatedness(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of shared lanes that are alike, or said to be of one subject, to find swapped ones."""
    return relatedness.related_samples(_lane_reads(spark, folder), tables.run_sheet(spark, folder))


def read_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of reads of one library where the end of one continues in the start of the other."""
    return relatedness.read_overlaps(_lane_reads(spark, folder))


def assemble_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The contigs of every sample of the shared lanes, to get from reads to genome sequence without a reference."""
    return assembly.contigs(_lane_reads(spark, folder))


# Summary table -----------------------------------------------------------------

def _loaded_summary(spark: SparkSession, folder: str) -> tuple[str, Lake]:
    lake = Lake(run_folder(spark, "summary"))
    table = table_name("genomics_summary")
    warehouse.create_summary(spark, table, lake.zone("warehouse/genomics_summary"))
    staging = lake.zone("summary_load")
    warehouse.write_summary(sample_summary(spark, folder), staging)
    warehouse.load_parquet(spark, table, staging)
    return table, lake


def load_sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-sample summary and load it into the bucketed summary table."""
    table, _ = _loaded_summary(spark, folder)
    return warehouse.read_summary(spark, table)


def summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One summary run per month in one table, each as if later uploads did not exist.

    Content is read once for all runs. The last run is loaded a second time, which
    replaces its own rows only.
    """
    lake = Lake(run_folder(spark, "backfill"))
    table = table_name("genomics_summary")
    warehouse.create_summary(spark, table, lake.zone("warehouse/genomics_summary"))
    runs = agg.in_runs(_file_totals(spark, folder, current=False), _uploads(spark, folder), MONTHLY_RUNS)
    summary = written(agg.summary_of_runs(runs), "monthly-runs")
    warehouse.load_runs(spark, table, summary)
    warehouse.load_runs(spark, table, summary.filter(F.col("run_date") == MONTHLY_RUNS[-1]))
    return warehouse.read_summary(spark, table).select(
        "run_date", "sample_id", "total_reads", "avg_gc", "avg_length", "gc_category"
    )


def summary_lake_join(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded summary joined to curated reads with GC above 50, one row per read."""
    table, _ = _loaded_summary(spark, folder)
    return agg.join_summary(warehouse.read_summary(spark, table), _curated_plan(spark, folder))


def summary_table_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Bucketing and sort specification of the loaded summary table."""
    table, _ = _loaded_summary(spark, folder)
    return warehouse.table_layout(spark, table)


# Notifications -------------------------------------------------------------------

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.arrival_events(spark, folder)


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every delivered notification body."""
    return ev.parse_events(_events(spark, folder))


def decoded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Notification keys decoded from URL form encoding."""
    return ev.decoded_keys(_events(spark, folder))


def arrival_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records the arrival trigger fires on: created raw '.fastq' objects."""
    return ev.arrival_filter(_events(spark, folder))


def arrival_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The work list of announced raw FASTQ objects, one row per key."""
    return ev.arrival_keys(_events(spark, folder))


def missed_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw uploads never announced, and announced raw objects never uploaded."""
    return reports.missed_arrivals(_uploads(spark, folder), ev.decoded_records(_events(spark, folder)))


def conversion_status(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion status of each announced raw FASTQ object: converted, empty or missing."""
    keys = ev.arrival_keys(_events(spark, folder)).select("bucket", "key")
    cur = _current_verdicts(spark, folder).select(
        "bucket", F.col("path").alias("key"), "valid", "read_count"
    )
    j = keys.join(cur, ["bucket", "key"], "left").filter(F.col("valid").isNull() | F.col("valid"))
    missing = F.col("valid").isNull()
    status = manifests.conversion_columns(F.col("read_count"))
    return j.select(
        "bucket",
        "key",
        F.when(missing, F.lit(500)).otherwise(status[0]).alias("status_code"),
        F.when(missing, F.lit("ERROR")).otherwise(status[1]).alias("result"),
        F.when(missing, F.format_string("NoSuchKey: %s", F.col("key"))).otherwise(status[2]).alias("message"),
    )


# Inventory ---------------------------------------------------------------------

def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.current_objects(tables.object_inventory(spark, folder))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Current objects under raw/ with key and size."""
    return inventory.list_files(tables.object_inventory(spark, folder))


def storage_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tier each current object is due under the raw-zone age rule."""
    return reports.storage_tier_report(_objects(spark, folder), TIER_AS_OF)


def tier_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and bytes by bucket, reported class and due tier."""
    return reports.tier_bytes_report(storage_tier_report(spark, folder))


def tier_bytes_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Raw objects and bytes due in each storage tier on every day, past and coming."""
    return reports.tier_bytes_timeline(_objects(spark, folder), FORECAST_UNTIL)


def inventory_zone_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, bytes and newest change per bucket and zone."""
    return reports.inventory_zone_usage(_objects(spark, folder))


def stalled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose raw files or CSV are newer than what should have been made from them."""
    return reports.stalled_samples(_objects(spark, folder))


# Processed CSV and the curated lake ---------------------------------------------

def _processed_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.processed_csv(spark, folder)


def processed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the processed CSV files, metrics typed."""
    return processed.processed_rows(_processed_files(spark, folder))


def csv_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Processed CSV lines with a wrong field count or unreadable metric."""
    return processed.bad_rows(_processed_files(spark, folder))


def _curate_lake(spark: SparkSession, folder: str) -> str:
    """Curate the processed CSV into Parquet, register it, and return the table name."""
    lake = Lake(run_folder(spark, "lake"))
    table = table_name("genomics")
    rows = processed.processed_rows(_processed_files(spark, folder)).drop("file_id")
    write_curated(classify_reads(rows), lake.curated)
    catalog.register_curated(spark, table, lake.curated)
    return table


def curate_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The ETL job: processed CSV to classified Parquet partitioned by sample."""
    return spark.table(_curate_lake(spark, folder)).select(*CURATED_COLUMNS)


def lake_sample_gc(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship SQL over the lake: reads and mean GC per sample, in sample order."""
    table = _curate_lake(spark, folder)
    return spark.sql(
        f"SELECT sample_id, COUNT(*) AS reads, AVG(gc_content) AS avg_gc FROM {table} "
        "GROUP BY sample_id ORDER BY sample_id ASC NULLS LAST"
    )


def lake_sample_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reads, mean GC and mean length per sample over the lake, in sample order."""
    table = _curate_lake(spark, folder)
    return spark.sql(
        f"SELECT sample_id, COUNT(*) AS total_reads, AVG(gc_content) AS avg_gc, "
        f"AVG(CAST(read_length AS DOUBLE)) AS avg_length FROM {table} "
        "GROUP BY sample_id ORDER BY sample_id ASC NULLS LAST"
    )
