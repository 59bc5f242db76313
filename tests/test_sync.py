import datetime as dt
import itertools
import json

import pytest

from helixlake.plans.workspace import run_folder
from helixlake.streaming import sync
from helixlake.streaming.arrivals import NOTIFICATION_SCHEMA, StreamLake

T0 = dt.datetime(2026, 1, 1)
GOOD, SHORT, BAD = b"@r1\nACGT\n+\nIIII\n@r2\nGGCA\n+\nIIII\n", b"@s\nA\n+\nI\n", b"@r\nACGU\n+\nIIII\n"


def notice(key, kind, hour):
    """A notification made up for the test; ``hour`` None leaves its time out."""
    time = {} if hour is None else {"eventTime": f"2026-01-01T{hour:02}:00:00.000Z"}
    record = {"eventName": kind, **time, "s3": {"bucket": {"name": "b"}, "object": {"key": key.replace(" ", "+")}}}
    return json.dumps({"Records": [record]})


PUT, GONE = "ObjectCreated:Put", "ObjectRemoved:Delete"
KEYS = {n: f"raw/g/{n}/x y.fastq" for n in ("kept", "mended", "spoilt", "removed", "back", "tie", "untimed", "missing", "silent")}
# What lands in each of three steps: notices as (object, event, hour), uploads as (file_id, object, content).
STEPS = [
    (
        [("kept", PUT, 1), ("mended", PUT, 1), ("removed", PUT, 1), ("back", GONE, 3), ("tie", PUT, 2), ("late", PUT, 1)],
        [(1, "kept", GOOD), (2, "mended", BAD), (3, "spoilt", GOOD), (4, "removed", GOOD), (9, "silent", GOOD)],
    ),
    (
        [("removed", GONE, 2), ("back", PUT, 4), ("tie", GONE, 2), ("untimed", GONE, None), ("missing", PUT, 1), ("kept", PUT, 1)],
        [(5, "mended", GOOD), (6, "spoilt", BAD), (7, "back", SHORT), (8, "tie", GOOD)],
    ),
    (
        [("removed", PUT, 1), ("untimed", PUT, 1), ("spoilt", PUT, 1), ("back", GONE, 3), ("kept", GONE, None)],
        [(10, "untimed", SHORT), (11, "late", GOOD), (12, "kept", SHORT)],
    ),
]
KEYS["late"] = "raw/g/late/x y.fastq"
EXPECTED = {("kept", 12, 1, "s"), ("back", 7, 1, "s"), ("untimed", 10, 1, "s")} | {
    (name, file_id, n, f"r{n}") for name, file_id in (("mended", 5), ("late", 11)) for n in (1, 2)
}


def land(spark, base, number, notices, uploads):
    rows = [(number * 100 + n, T0, notice(KEYS[k], kind, hour)) for n, (k, kind, hour) in enumerate(notices)]
    spark.createDataFrame(rows + rows[:2], NOTIFICATION_SCHEMA).coalesce(1).write.parquet(f"{base}/notices/{number}")
    rows = [(i, "b", KEYS[k], len(c), T0 + dt.timedelta(hours=i), bytearray(c)) for i, k, c in uploads]
    spark.createDataFrame(rows, sync.UPLOAD_SCHEMA).coalesce(1).write.parquet(f"{base}/uploads/{number}")


def run(spark, base, files=None):
    sync.sync_stream(spark, f"{base}/notices/*", f"{base}/uploads/*", f"{base}/lake", f"{base}/checkpoint", files).awaitTermination()


def shown(spark, base):
    rows = sync.synced_reads(spark, f"{base}/lake").collect()
    assert all(r.sample_id == r.path.split("/")[2] for r in rows)
    assert len(rows) == len({(r.path, r.read_no) for r in rows})
    return {(r.sample_id, r.file_id, r.read_no, r.read_id) for r in rows}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_any_order_of_notices_and_uploads_gives_the_same_table(spark, order):
    """Each step ends with a stop; notices come in one order and uploads in the opposite one."""
    base = run_folder(spark, "sync-test")
    for number, (a, b) in enumerate(zip(order, reversed(order), strict=True)):
        land(spark, base, number, STEPS[a][0], STEPS[b][1])
        run(spark, base)
    assert shown(spark, base) == EXPECTED
    lake = StreamLake(f"{base}/lake")
    before = spark.read.parquet(lake.zone("decisions")).count()
    run(spark, base)
    assert spark.read.parquet(lake.zone("decisions")).count() == before


def test_small_batches_and_a_replayed_one(spark):
    base = run_folder(spark, "sync-replay")
    for number, step in enumerate(STEPS):
        land(spark, base, number, *step)
    run(spark, base, files=1)
    assert shown(spark, base) == EXPECTED
    lake = StreamLake(f"{base}/lake")
    quarantined = {r.file_id for r in spark.read.parquet(lake.quarantine).collect()}
    assert quarantined <= {2, 6} and 6 in quarantined
    last = spark.read.parquet(lake.zone("decisions")).agg({"batch": "max"}).first()[0]
    again = spark.read.parquet(lake.zone("decisions")).filter(f"batch = {last}").select("bucket", "path", "file_id").collect()
    uploads = spark.read.schema(sync.UPLOAD_SCHEMA).parquet(f"{base}/uploads/*")
    facts = spark.createDataFrame(again, "bucket string, path string, file_id long")
    sync.sync_batch(spark, facts, last, uploads, lake)
    assert shown(spark, base) == EXPECTED


def test_facts_of_whole_tables(spark, odd):
    """The stream's rule applied to tables at once gives one row per object."""
    events, files = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("arrival_events", "seq_files"))
    facts = sync.object_facts(events, files)
    assert facts.count() == facts.select("bucket", "path").distinct().count()
