import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helixlake import jobs
from helixlake.operators.aggregates import file_quality
from helixlake.operators.reports import delivery_report


def uploads(folder):
    return pq.read_table(f"{folder}/seq_files.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejection_summary(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    want = defaultdict(lambda: [0, 0])
    for u in uploads(path):
        valid, stage, message, _ = judged[u["file_id"]]
        if not valid:
            key = (stage, re.sub("[0-9]+", "#", message))
            want[key][0] += 1
            want[key][1] += u["size"]
    got = {(r.stage, r.rule): [r.uploads, r.bytes] for r in jobs.rejection_summary(spark, path).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_by_day(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    want = defaultdict(lambda: [0, 0])
    for u in uploads(path):
        valid, stage, message, _ = judged[u["file_id"]]
        if not valid:
            day = u["modified"].astimezone(dt.timezone.utc).date() if u["modified"].tzinfo else u["modified"].date()
            key = (day, stage, re.sub("[0-9]+", "#", message))
            want[key][0] += 1
            want[key][1] += u["size"]
    got = {
        (r.upload_day, r.stage, r.rule): [r.uploads, r.bytes]
        for r in jobs.quarantine_by_day(spark, path).collect()
    }
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_intake_report(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    rows = uploads(path)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for u in rows:
        want[bf.sample_part(u["path"])][0] += 1
    for u in bf.current_rows(rows):
        valid, _, _, n = judged[u["file_id"]]
        w = want[bf.sample_part(u["path"])]
        w[1] += 1
        w[2 if valid else 3] += 1
        w[4] += n or 0
        w[5] += u["size"]
    got = {
        r.sample_id: [r.uploads, r.current_files, r.valid_files, r.rejected_files, r.reads, r.bytes]
        for r in jobs.sample_intake_report(spark, path).collect()
    }
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reupload_history(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    groups = defaultdict(list)
    for u in uploads(path):
        groups[(u["bucket"], u["path"])].append(u)
    want = {}
    for key, us in groups.items():
        if len(us) < 2:
            continue
        cur = bf.current_rows(us)[0]
        valids = {judged[u["file_id"]][0] for u in us}
        want[key] = (len(us), cur["file_id"], judged[cur["file_id"]][0], len(valids) > 1)
    got = {
        (r.bucket, r.path): (r.uploads, r.current_file_id, r.current_valid, r.verdict_changed)
        for r in jobs.reupload_history(spark, path).collect()
    }
    assert got == want
    assert Counter(len(v) for v in groups.values() if len(v) > 1) == Counter(v[0] for v in got.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_content_report(spark, data_root, folder):
    import hashlib

    path = f"{data_root}/{folder}"
    by_digest = defaultdict(list)
    for u in uploads(path):
        if u["size"] > 0:
            by_digest[hashlib.sha256(u["content"]).hexdigest()].append(u)
    want = Counter()
    for digest, us in by_digest.items():
        paths = {(u["bucket"], u["path"]) for u in us}
        if len(paths) > 1:
            for u in us:
                want[(digest, u["file_id"], u["bucket"], u["path"], bf.sample_part(u["path"]), len(paths))] += 1
    got = Counter(tuple(r) for r in jobs.duplicate_content_report(spark, path).collect())
    assert got == want
    assert sum(want.values()) > 0 or folder == "odd"


def test_tier_timeline_equals_a_count_of_every_day(spark, odd):
    last = dt.date(2026, 9, 29)
    want = Counter()
    objects = jobs.storage_tier_report(spark, odd).filter("key like 'raw/%'").collect()
    for o in objects:
        first = jobs.TIER_AS_OF - dt.timedelta(days=o.age_days)
        for age in range((last - first).days + 1):
            key = o.bucket, first + dt.timedelta(days=age), "GLACIER" if age >= 90 else "STANDARD_IA" if age >= 30 else None
            want[key, "objects"] += 1
            want[key, "bytes"] += o.size
    found = jobs.tier_bytes_timeline(spark, odd).collect()
    got = {((r.bucket, r.day, r.due_tier), c): r[c] for r in found for c in ("objects", "bytes")}
    assert len(objects) > 20 and len(found) * 2 == len(got)
    assert got == {(key, c): want[key, c] for key, _ in want for c in ("objects", "bytes")}


def test_delivery_of_planned_files(spark):
    sheet = [
        ("r", 1, "b", "x"), ("r", 1, "b", "x"), ("r", 1, "b", "bad"), ("r", 1, "b", "gone"), ("r", 2, "b", "x"), ("r", 2, "c", "y"),
        ("r", 3, "b", "gone"), ("r", 4, None, None),
    ]
    files = [("b", "x", True, 2, 8, 6), ("b", "bad", False, None, None, None), ("c", "y", True, 1, 8, 0), ("c", "x", True, 0, 0, 0)]
    found = delivery_report(
        spark.createDataFrame(sheet, "run_id string, lane int, bucket string, path string"),
        spark.createDataFrame(files, "bucket string, path string, valid boolean, read_count long, bases long, good_bases long"),
    )
    assert {(r.run_id, r.lane): tuple(r)[2:] for r in found.collect()} == {
        ("r", 1): (3, 2, 1, 2, 75.0), ("r", 2): (2, 2, 0, 3, 37.5), ("r", 3): (1, 0, 0, 0, None), (None, None): (0, 1, 0, 0, None),
    }


def test_good_bases_of_valid_files(spark):
    records = [(1, "@", "ACGT", "+", "?>~!"), (2, "@", "A", "+", "I")]
    kind = "array<struct<read_no:long,header:string,sequence:string,separator:string,quality_scores:string>>"
    staged = spark.createDataFrame(
        [("b", "x", True, 2, records), ("b", "y", False, None, None)], f"bucket string, path string, valid boolean, read_count long, records {kind}"
    )
    assert [tuple(r) for r in file_quality(staged).orderBy("path").collect()] == [("b", "x", True, 2, 5, 3), ("b", "y", False, None, None, None)]
