"""Upload sessions: when a delivery of a sample began and ended, and how many files it brought.

Spark's state store keeps the sessions. Notices count by their event time and may come
in any order and however late: one can lengthen a session or join two. So no session is
ever closed, and every batch writes the table of all sessions anew, under its own number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixlake.functions.paths import sample_part
from helixlake.sources.events import announced_records
from helixlake.streaming.arrivals import notification_stream, write_batch

GAP = "24 hours 1 microsecond"  # a session's end is exclusive, and 24 hours still belong together
SESSION_COLUMNS = ["sample_id", "session_start", "session_end", "files"]


def upload_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """sample_id, session_start, session_end, files, from a table or a stream of notices.

    A session is a run of a sample's upload notices, each less than ``gap`` after the one
    before. files counts different objects, whatever the number of their notices. Notices
    without a time are left out; those without a sample make up their own sessions.
    """
    told = announced_records(events).filter(F.col("event_time").isNotNull())
    told = told.select(sample_part(F.col("key")).alias("sample_id"), "event_time", F.struct("bucket", "key").alias("file"))
    sessions = told.groupBy("sample_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.collect_set("file").alias("seen")
    )
    return sessions.select("sample_id", "session_start", "session_end", F.size("seen").cast("long").alias("files"))


def session_stream(spark: SparkSession, queue: str, sessions: str, checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the notification files landing under ``queue`` until all that are there have been taken."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sessions, batch_id)

    return (
        upload_sessions(notification_stream(spark, queue, files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    """The sessions after the last batch."""
    found = spark.read.parquet(sessions)
    last = found.agg(F.max("batch")).first()[0]
    return found.filter(F.col("batch") == (-1 if last is None else last)).select(*SESSION_COLUMNS)
