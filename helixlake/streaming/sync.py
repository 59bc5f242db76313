"""A table of reads kept in step with the object store.

Two streams feed it: the store's notices of created and removed objects, and the
uploads themselves. Spark's state store keeps two facts per object, the latest notice
and the newest upload, whatever the order in which they come. A batch hands on the
objects whose facts it touched. For each of them the batch

1. decides which upload stands for it, if any: the newest, unless the latest notice
   is a removal or there is no notice yet;
2. validates and publishes that upload, unless an earlier batch has done so;
3. writes the decision. The table shows the reads that the latest decisions name, so a
   replaced or removed object's reads vanish without any file being rewritten.

Batch ``b`` reads only decisions of earlier batches and writes only folders ``batch=b``:
one that is replayed after a failure leaves the same table. Decisions are partitioned
by a hash of the object, and a batch reads only the partitions that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixlake.functions.events import is_created
from helixlake.functions.paths import FASTQ_SUFFIXES, RAW_PREFIX, has_suffix
from helixlake.operators import manifests
from helixlake.operators.curation import CURATED_COLUMNS, file_reads
from helixlake.operators.sizing import written
from helixlake.operators.validation import VERDICT_COLUMNS, staged_uploads
from helixlake.sources.events import decoded_records
from helixlake.streaming.arrivals import StreamLake, content_of, notification_stream, write_batch

UPLOAD_SCHEMA = "file_id BIGINT, bucket STRING, path STRING, size BIGINT, modified TIMESTAMP, content BINARY"
DECISION_SCHEMA = "bucket STRING, path STRING, file_id BIGINT, written BIGINT"
REMOVED_PREFIX = "ObjectRemoved:"
PARTS = 64
SYNCED_COLUMNS = ["bucket", "path", "file_id", "read_no", *CURATED_COLUMNS]


def _part() -> Column:
    return F.pmod(F.xxhash64("bucket", "path"), F.lit(PARTS)).cast("int")


def object_facts(notices: DataFrame, uploads: DataFrame) -> DataFrame:
    """bucket, path, file_id: the upload that stands for each object, null while there is none.

    The notice with the latest event time decides, a removal among equal times; one
    without a time counts as the earliest. Works on tables and on streams.
    """
    created, removed = is_created(F.col("event_name")), F.col("event_name").startswith(REMOVED_PREFIX)
    told = decoded_records(notices).filter(
        (created | removed) & F.col("key").startswith(RAW_PREFIX) & has_suffix(F.col("key"), FASTQ_SUFFIXES)
    )
    told = told.select("bucket", F.col("key").alias("path"), F.struct("event_time", removed.alias("removed")).alias("notice"))
    stored = uploads.select("bucket", "path", F.struct("modified", "file_id").alias("upload"))
    facts = told.unionByName(stored, allowMissingColumns=True).groupBy("bucket", "path").agg(
        F.max("notice").alias("notice"), F.max("upload").alias("upload")
    )
    return facts.select("bucket", "path", F.when(~F.col("notice.removed"), F.col("upload.file_id")).alias("file_id"))


def _decisions(spark: SparkSession, lake: StreamLake) -> DataFrame:
    return spark.read.schema(f"{DECISION_SCHEMA}, batch BIGINT, part INT").parquet(lake.zone("decisions"))


def sync_batch(spark: SparkSession, facts: DataFrame, batch_id: int, uploads: DataFrame, lake: StreamLake) -> None:
    """Bring the table in line with the objects that one batch touched (see the module docstring)."""
    wanted = written(facts.withColumn("part", _part()), "touched-objects")
    if batch_id:
        parts = [r.part for r in wanted.select("part").distinct().collect()]
        earlier = _decisions(spark, lake).filter((F.col("batch") < batch_id) & F.col("part").isin(parts))
        done = earlier.join(wanted, ["bucket", "path", "file_id"], "left_semi").groupBy("file_id").agg(F.min("written").alias("written"))
        wanted = written(wanted.join(done, "file_id", "left"), "wanted-uploads")
    else:
        wanted = wanted.withColumn("written", F.lit(None).cast("long"))
    new = wanted.filter(F.col("file_id").isNotNull() & F.col("written").isNull()).select("file_id", "bucket", "path")
    staged = write_batch(staged_uploads(content_of(uploads, new)), lake.staged, batch_id)
    write_batch(manifests.quarantine_manifest(staged.select(*VERDICT_COLUMNS)), lake.quarantine, batch_id)
    reads = file_reads(staged, "bucket", "path").select(*SYNCED_COLUMNS)
    write_batch(reads.hint("rebalance", "sample_id"), lake.curated, batch_id, "sample_id")
    decided = wanted.select("bucket", "path", "file_id", F.coalesce("written", F.lit(batch_id)).cast("long").alias("written"), "part")
    write_batch(decided.hint("rebalance", "part"), lake.zone("decisions"), batch_id, "part")


def sync_stream(
    spark: SparkSession, notices: str, uploads: str, root: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Follow the Parquet files landing under ``notices`` and ``uploads`` until all that are there have been taken.

    Starting it again with the same ``root`` and ``checkpoint`` goes on with files that
    came since. The two belong together: start both anew or neither.
    """
    lake = StreamLake(root)
    landed = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_trigger:
        landed = landed.option("maxFilesPerTrigger", files_per_trigger)
    facts = object_facts(notification_stream(spark, notices, files_per_trigger), landed.parquet(uploads))

    def process(batch: DataFrame, batch_id: int) -> None:
        sync_batch(spark, batch, batch_id, spark.read.schema(UPLOAD_SCHEMA).parquet(uploads), lake)

    return (
        facts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def synced_reads(spark: SparkSession, root: str) -> DataFrame:
    """The reads of every object that stands in the store now: bucket, path, file_id, read_no and the curated columns."""
    lake = StreamLake(root)
    last = _decisions(spark, lake).groupBy("bucket", "path").agg(F.max_by(F.struct("file_id", "written"), "batch").alias("last"))
    shown = written(last.select(F.col("last.file_id").alias("file_id"), F.col("last.written").alias("batch")).filter("file_id is not null"), "shown")
    kinds = {"file_id": "BIGINT", "read_no": "BIGINT", "read_length": "INT", "gc_content": "DOUBLE"}
    schema = ", ".join(f"{c} {kinds.get(c, 'STRING')}" for c in SYNCED_COLUMNS)
    reads = spark.read.schema(f"{schema}, batch BIGINT").parquet(lake.curated)
    return reads.join(shown, ["file_id", "batch"], "left_semi").select(*SYNCED_COLUMNS)
