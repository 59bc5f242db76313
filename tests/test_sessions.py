import datetime as dt
import json
import random

from helixlake.plans.workspace import run_folder
from helixlake.streaming.arrivals import NOTIFICATION_SCHEMA
from helixlake.streaming.sessions import read_sessions, session_stream, upload_sessions

T0 = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)


def notice(key, hours, name="ObjectCreated:Put", extra=dt.timedelta(0)):
    """A notification made up for the test."""
    time = {} if hours is None else {"eventTime": (T0 + hours * HOUR + extra).isoformat(timespec="milliseconds") + "Z"}
    return json.dumps({"Records": [{"eventName": name, **time, "s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})


BODIES = [
    notice("raw/g/s/a.fastq", 0), notice("raw/g/s/b.fastq", 24), notice("raw/g/s/a.fastq", 47),
    notice("raw/g/s/c.fastq.gz", 72), notice("raw/g/s/c.fastq.gz", 96, extra=dt.timedelta(milliseconds=1)),
    notice("raw/g//x.fastq", 5), notice("raw/x.fastq", 5), notice("raw/g/s/d.fastq", None), notice("raw/g/s/d.fastq", 1, "ObjectRemoved:Delete"),
    notice("raw/g/t/a.fastq", 0), notice("raw/g/t/b.fastq", 40), notice("raw/g/t/c.fastq", 20), notice("raw/g/t/x.txt", 60), "{",
]
WANT = [
    ("", 5, 5, 1), ("s", 0, 47, 2), ("s", 72, 72, 1), ("s", 96, 96, 1), ("t", 0, 40, 3), (None, 5, 5, 1),
]


def shown(frame):
    hours = lambda t: int((t - T0) / HOUR)
    rows = [(r.sample_id, hours(r.session_start), hours(r.session_end), r.files) for r in frame.collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_late_notices_join_sessions_across_restarts(spark):
    base = run_folder(spark, "sessions-test")
    rows = [(n, T0, body) for n, body in enumerate(BODIES)]
    random.Random(7).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3] + rows[:2], NOTIFICATION_SCHEMA).coalesce(1).write.parquet(f"{base}/queue/{part}")
        session_stream(spark, f"{base}/queue/*", f"{base}/sessions", f"{base}/checkpoint").awaitTermination()
    assert shown(read_sessions(spark, f"{base}/sessions")) == WANT
    assert shown(upload_sessions(spark.createDataFrame(rows, NOTIFICATION_SCHEMA))) == WANT
