"""Every job over the hand-written lake, with the rows it must give."""

import datetime as dt
import json
from collections import Counter

import pytest

import lake_case as case
from helixlake import jobs

RUN = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return case.write(spark, str(tmp_path_factory.mktemp("lake-case")))


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_encoding_and_content_verdicts(spark, lake):
    assert rows(jobs.encoding_verdicts(spark, lake)) == Counter(
        (i, i != 9, case.ENCODING if i == 9 else None) for i in case.UPLOADS
    )
    reads = {1: 1, 2: 2, 4: 1, 5: 1, 6: 1, 7: 0, 8: 1}
    want = {(i, True, f"Valid FASTQ: {n} reads", n) for i, n in reads.items()}
    want |= {(3, False, "Line count 10 is not a multiple of 4", None), (10, False, "Line count 1 is not a multiple of 4", None)}
    assert rows(jobs.content_verdicts(spark, lake)) == Counter(want)


def test_manifests(spark, lake):
    assert {r.file_id: (r.stage, r.reason, r.quarantine_key) for r in jobs.quarantine_manifest(spark, lake).collect()} == case.REJECTED
    tags = {r.file_id: r.tags for r in jobs.validated_manifest(spark, lake).collect()}
    assert tags == {i: {"validated": "true", "validator": "fastq-lambda-v1"} for i in case.UPLOADS if i not in case.REJECTED}


def test_records_and_heads(spark, lake):
    want = Counter((i, n, *r) for i, found in case.RECORDS.items() for n, r in enumerate(found, 1))
    assert rows(jobs.fastq_records(spark, lake)) == want
    heads = {r.file_id: (bytes(r.head), r.head_bytes) for r in jobs.file_heads(spark, lake).collect()}
    assert heads == {i: (c[:8192], min(len(c), 8192)) for i, (_, _, _, c) in case.UPLOADS.items()}


def test_ingested_reads(spark, lake):
    assert rows(jobs.ingest_batch(spark, lake)) == Counter(case.READS)
    assert rows(jobs.convert_to_csv(spark, lake)) == Counter(r[:6] for r in case.READS)
    assert rows(jobs.curated_partitions(spark, lake)) == Counter([("s1", 2), ("000012", 1), ("12", 1), (None, 1)])
    assert rows(jobs.high_gc_reads(spark, lake)) == Counter(case.READS[:1])


def test_relocated_objects_hold_the_rejected_bytes(spark, lake):
    found = jobs.quarantine_relocation(spark, lake)
    assert {r.file_id: (r.stage, r.reason, r.quarantine_key) for r in found.collect()} == case.REJECTED
    stored = spark.read.parquet(found.inputFiles()[0].rsplit("/", 1)[0]).collect()
    assert {r.quarantine_key: bytes(r.content) for r in stored} == {key: case.UPLOADS[i][3] for i, (_, _, key) in case.REJECTED.items()}


def test_status_documents(spark, lake):
    found = {r.file_id: r for r in jobs.status_documents(spark, lake).collect()}
    reads = {2: 2, 4: 1, 5: 1, 6: 1, 7: 0}
    assert {i: (r.validator_status, r.validator_result, r.validator_message) for i, r in found.items()} == {
        i: (200, "PASS", f"Valid FASTQ: {n} reads") for i, n in reads.items()
    }
    passed = lambda n: (200, {"result": "PASS", "message": f"Converted {n} reads to CSV"})
    failed = (400, {"result": "FAIL", "message": "No reads parsed from file"})
    assert {i: (r.converter_status, json.loads(r.converter_body)) for i, r in found.items()} == {
        i: passed(n) if n else failed for i, n in reads.items()
    }


SUMMARY = [
    ("000012", 1, 50.0, 60.0, "MEDIUM", RUN), ("12", 1, 33.33, 3.0, "LOW", RUN), ("s1", 2, 50.0, 4.0, "MEDIUM", RUN), (None, 1, 50.0, 2.0, "MEDIUM", RUN),
]


def test_sample_results(spark, lake):
    assert [tuple(r) for r in jobs.samples_ordered(spark, lake).collect()] == [(s, n, gc) for s, n, gc, *_ in SUMMARY]
    assert rows(jobs.sample_summary(spark, lake)) == Counter(SUMMARY)
    assert rows(jobs.sample_read_length_histogram(spark, lake)) == Counter(
        [("s1", 0, 9, 2), ("000012", 60, 69, 1), ("12", 0, 9, 1), (None, 0, 9, 1)]
    )


def test_loaded_summary(spark, lake):
    assert rows(jobs.load_sample_summary(spark, lake)) == Counter(SUMMARY)
    layout = {r.property: r.value for r in jobs.summary_table_layout(spark, lake).collect()}
    assert layout["Bucket Columns"] == "[`sample_id`]" and layout["Sort Columns"] == "[`run_date`]" and int(layout["Num Buckets"]) > 1
    assert rows(jobs.summary_lake_join(spark, lake)) == Counter([("s1", RUN, 50.0, 2)])


def test_notices_against_uploads(spark, lake):
    unannounced = [(case.UPLOADS[i][0], case.UPLOADS[i][1], "no_notice") for i in (4, 5, 6, 9, 10)]
    assert rows(jobs.missed_arrivals(spark, lake)) == Counter([*unannounced, ("b", "raw/g/gone/x y.fastq", "no_object")])
    found = {r.key: (r.bucket, r.status_code, r.result, r.message) for r in jobs.conversion_status(spark, lake).collect()}
    assert found.pop("raw/g/gone/x y.fastq")[:3] == ("b", 500, "ERROR")
    assert found == {
        "raw/g/s1/a.fastq": ("b", 200, "PASS", "Converted 2 reads to CSV"),
        "raw/g/s2/e.fastq": ("b", 400, "FAIL", "No reads parsed from file"),
    }


def test_lake_of_processed_csv(spark, lake):
    assert rows(jobs.curate_processed_csv(spark, lake)) == Counter(
        [
            ("r1", "ACGT", 'I,"I', 4, 50.0, "007", "MEDIUM", "SHORT"), ("r2", "GG", "II", 2, 62.5, "007", "HIGH", "SHORT"),
            ("r3", "AT", "II", None, None, "7", "HIGH", "LONG"), ("r4", "AT", "II", 52, 10.5, None, "LOW", "LONG"),
        ]
    )
    assert [tuple(r) for r in jobs.lake_sample_gc(spark, lake).collect()] == [("007", 2, 56.25), ("7", 1, None), (None, 1, 10.5)]
    assert [tuple(r) for r in jobs.lake_sample_stats(spark, lake).collect()] == [("007", 2, 56.25, 3.0), ("7", 1, None, None), (None, 1, 10.5, 52.0)]


def test_salvaged_reads_keep_their_place(spark, lake):
    found = jobs.salvage_reads(spark, lake).collect()
    assert [(r.file_id, r.read_no, r.read_id, r.sequence, r.quality_scores) for r in found] == [(3, 1, "ok", "ACGT", "IIII")]
