"""Notification-driven ingest as a Structured Streaming query.

The store's arrival notifications land as Parquet files in a queue folder
(event_id, received_at, body). A file stream over that folder feeds
``foreachBatch``; each micro-batch:

1. parses the bodies and keeps created raw FASTQ keys (``arrival_keys``);
   bodies that carry no record are written to ``bad_bodies``;
2. finds the current upload of each key on narrow columns and records it in
   ``versions``. A key whose object has not arrived yet is looked up again in
   the next batch;
3. validates the uploads that no earlier batch saw, writing verdict and
   records to ``staged`` and rejected uploads to ``quarantine``;
4. writes their reads to the curated files, and the ids of the uploads that
   they replace to ``superseded``.

The curated table is a view of the curated files without the reads of
superseded uploads, so a re-upload replaces its older version and no earlier
file is rewritten: a batch costs what it adds, however large its samples are.

Batch ``b`` writes only the folders ``batch=b`` (and ids to ``superseded``,
where repeats change nothing), so a batch replayed after a failure leaves the
same tables. The lake root and the checkpoint belong together: start both anew
or neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixlake.functions import events as evf
from helixlake.functions.paths import sample_id
from helixlake.operators import manifests
from helixlake.operators.curation import file_reads
from helixlake.operators.sizing import written
from helixlake.operators.validation import VERDICT_COLUMNS, staged_uploads
from helixlake.plans import catalog
from helixlake.sources import events as ev

NOTIFICATION_SCHEMA = "event_id BIGINT, received_at TIMESTAMP, body STRING"
VERSION_SCHEMA = "bucket STRING, path STRING, file_id BIGINT"


@dataclass(frozen=True)
class StreamLake:
    """Folders of a streaming ingest under one root."""

    root: str

    def zone(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def versions(self) -> str:
        return self.zone("versions")

    @property
    def superseded(self) -> str:
        return self.zone("superseded")

    @property
    def staged(self) -> str:
        return self.zone("staged")

    @property
    def quarantine(self) -> str:
        return self.zone("quarantine_manifest")

    @property
    def bad_bodies(self) -> str:
        return self.zone("bad_bodies")

    @property
    def curated(self) -> str:
        return self.zone("curated")


def notification_stream(spark: SparkSession, queue: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of notification rows from the Parquet files landing under ``queue``.

    A micro-batch takes every waiting file unless ``files_per_trigger`` is given.
    """
    files = spark.readStream.schema(NOTIFICATION_SCHEMA)
    if files_per_trigger:
        files = files.option("maxFilesPerTrigger", files_per_trigger)
    return files.parquet(queue)


def bad_bodies(events: DataFrame) -> DataFrame:
    """event_id, received_at, body, reason for bodies that announce nothing."""
    recs = evf.record_texts(F.col("body"))
    reason = (
        F.when(~evf.is_json(F.col("body")), F.lit("not JSON"))
        .when(recs.isNull(), F.lit("no Records"))
        .when(F.size(recs) == 0, F.lit("empty Records"))
    )
    return events.select("event_id", "received_at", "body", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> DataFrame:
    """Write the ``batch=batch_id`` folder of the table at ``path`` and read it back."""
    folder = f"{path}/batch={batch_id}"
    df.write.mode("overwrite").partitionBy(*partitions).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _resolve(spark: SparkSession, keys: DataFrame, batch_id: int, uploads: DataFrame, lake: StreamLake) -> DataFrame:
    """bucket, path, file_id: the current upload of each key, null while there is none.

    Keys that the last batch found without an upload are looked up again.
    """
    wanted = keys.select("bucket", F.col("key").alias("path"))
    if batch_id > 0:
        last = spark.read.schema(VERSION_SCHEMA).parquet(f"{lake.versions}/batch={batch_id - 1}")
        wanted = wanted.unionByName(last.filter(F.col("file_id").isNull()).select("bucket", "path"))
    wanted = written(wanted.distinct(), "announced-keys")
    newest = (
        uploads.select("file_id", "bucket", "path", "modified")
        .join(wanted, ["bucket", "path"], "left_semi")
        .groupBy("bucket", "path")
        .agg(F.max_by("file_id", F.struct("modified", "file_id")).alias("file_id"))
    )
    return write_batch(wanted.join(newest, ["bucket", "path"], "left"), lake.versions, batch_id)


def content_of(uploads: DataFrame, wanted: DataFrame) -> DataFrame:
    """The uploads named in ``wanted``.

    The range of their ids reaches the scan, so that a table in order of arrival
    is read only where the new uploads are.
    """
    first, last = wanted.agg(F.min("file_id"), F.max("file_id")).first()
    return uploads.filter(F.col("file_id").between(first, last)).join(
        wanted, ["file_id", "bucket", "path"], "left_semi"
    )


def ingest_notifications(
    spark: SparkSession,
    events: DataFrame,
    batch_id: int,
    uploads: DataFrame,
    lake: StreamLake,
    table: str,
) -> None:
    """Process one micro-batch of notifications (see the module docstring)."""
    write_batch(bad_bodies(events), lake.bad_bodies, batch_id)
    current = _resolve(spark, ev.arrival_keys(events), batch_id, uploads, lake)
    seen = spark.read.schema(f"{VERSION_SCHEMA}, batch BIGINT").parquet(lake.versions)
    earlier = written(
        seen.filter((F.col("batch") < batch_id) & F.col("file_id").isNotNull())
        .join(current.withColumnRenamed("file_id", "current_id"), ["bucket", "path"])
        .select("file_id", "current_id")
        .distinct(),
        "earlier-versions",
    )
    new = written(current.filter(F.col("file_id").isNotNull()).join(earlier, "file_id", "left_anti"), "new-uploads")
    staged = write_batch(staged_uploads(content_of(uploads, new)), lake.staged, batch_id)
    write_batch(manifests.quarantine_manifest(staged.select(*VERDICT_COLUMNS)), lake.quarantine, batch_id)
    write_batch(file_reads(staged).hint("rebalance", "sample_id"), lake.curated, batch_id, "sample_id")
    replaced = earlier.filter(F.col("file_id") != F.col("current_id")).select("file_id")
    replaced.write.mode("append").parquet(lake.superseded)
    samples = staged.filter(F.col("read_count") > 0).select(sample_id(F.col("path"))).distinct().coalesce(1)
    catalog.register_stream(spark, table, lake.curated, lake.superseded, batch_id, samples)


def ingest_stream(
    spark: SparkSession,
    queue: str,
    uploads: DataFrame,
    root: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the notification-driven ingest over the files now in ``queue``.

    Runs with ``availableNow``: every queue file present at start is
    processed, all at once or ``files_per_trigger`` per micro-batch, then the query stops.
    Starting it again with the same ``checkpoint`` picks up only files that
    arrived since. ``uploads`` is the table of uploaded objects (seq_files).
    """
    lake = StreamLake(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_notifications(spark, batch, batch_id, uploads, lake, table)

    return (
        notification_stream(spark, queue, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_bad_bodies(spark: SparkSession, root: str) -> DataFrame:
    """event_id, received_at, body, reason of every delivered body that the stream could not use."""
    return spark.read.parquet(StreamLake(root).bad_bodies).select("event_id", "received_at", "body", "reason")


def stream_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """bucket, path, file_id, valid, stage, message of the current upload of every announced key."""
    lake = StreamLake(root)
    staged = spark.read.parquet(lake.staged).select("bucket", "path", "file_id", "valid", "stage", "message")
    return staged.join(
        spark.read.schema("file_id BIGINT").parquet(lake.superseded), "file_id", "left_anti"
    ).select(*staged.columns)
