"""A small lake made up for the tests, with its rows and what they hold written out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import json

UTC = dt.timezone.utc
SCHEMAS = {
    "seq_files": "file_id long, bucket string, path string, size long, modified timestamp, content binary",
    "arrival_events": "event_id long, received_at timestamp, body string",
    "processed_csv": "file_id long, path string, modified timestamp, content string",
}

# file_id: bucket, path, hour of the upload, content. Upload 1 is replaced by 2.
UPLOADS = {
    1: ("b", "raw/g/s1/a.fastq", 1, b"@old\nAAAA\n+\nIIII\n"),
    2: ("b", "raw/g/s1/a.fastq", 2, b"@r1 x\nGGCC\n+r1\nII@I\n\n@r2\nATAT\n+\n!!!!\n"),
    3: ("b", "raw/g/s1/b.fastq", 3, b"@ok\nACGT\n+\nIIII\n@bad\nACGU\n+\nIIII\n@cut\nAC\n"),
    4: ("c", "raw/g/000012/a.fastq.gz", 4, gzip.compress(b"@long\n" + b"g" * 30 + b"A" * 30 + b"\n+\n" + b"J" * 60)),
    5: ("b", "raw/g/12/a.fastq", 5, b'@q,"1"\r\nGAN\r\n+\r\nI",\r\n'),
    6: ("b", "raw/g//x.fastq", 6, b"@\nGA\n+\n\\N\n"),
    7: ("b", "raw/g/s2/e.fastq", 7, b""),
    8: ("b", "incoming/g/s3/x.fastq", 8, b"@in\nA\n+\nI\n"),
    9: ("b", "raw/g/s3/l.fastq", 9, b"@caf\xe9\nA\n+\nI\n"),
    10: ("b", "raw/g/s3/big.txt", 10, b"x" * 9000),
}
ENCODING = "Binary or gzipped file - cannot decode as text"
REJECTED = {
    3: ("format", "Line count 10 is not a multiple of 4", "quarantine/g/s1/b.fastq"),
    8: ("filename", "File must be in raw/ prefix", "quarantine/incoming/g/s3/x.fastq"),
    9: ("encoding", ENCODING, "quarantine/g/s3/l.fastq"),
    10: ("filename", "File must end in .fastq or .fastq.gz", "quarantine/g/s3/big.txt"),
}
# The records of every upload that frames exactly: header, sequence, separator, quality.
RECORDS = {
    1: [("@old", "AAAA", "+", "IIII")],
    2: [("@r1 x", "GGCC", "+r1", "II@I"), ("@r2", "ATAT", "+", "!!!!")],
    4: [("@long", "g" * 30 + "A" * 30, "+", "J" * 60)],
    5: [('@q,"1"', "GAN", "+", 'I",')],
    6: [("@", "GA", "+", "\\N")],
    8: [("@in", "A", "+", "I")],
}
# The reads of the valid current uploads, as the curated table holds them.
READS = [
    ("r1 x", "GGCC", "II@I", 4, 100.0, "s1", "HIGH", "SHORT"),
    ("r2", "ATAT", "!!!!", 4, 0.0, "s1", "LOW", "SHORT"),
    ("long", "g" * 30 + "A" * 30, "J" * 60, 60, 50.0, "000012", "MEDIUM", "LONG"),
    ('q,"1"', "GAN", 'I",', 3, 33.33, "12", "LOW", "SHORT"),
    ("", "GA", "\\N", 2, 50.0, None, "MEDIUM", "SHORT"),
]


def _notice(name: str, *keys: str) -> str:
    objects = [{"eventName": name, "eventTime": "2026-01-01T00:00:00Z", "s3": {"bucket": {"name": "b"}, "object": {"key": k}}} for k in keys]
    return json.dumps({"Records": objects})


NOTICES = [
    _notice("ObjectCreated:Put", "raw/g/s1/a.fastq", "raw/g/s1/b.fastq"),
    _notice("ObjectCreated:Put", "raw/g/s2/e.fastq"),
    _notice("ObjectCreated:Put", "raw/g/gone/x+y.fastq"),
    _notice("ObjectRemoved:Delete", "raw/g/12/a.fastq"),
    "cut off {",
]
HEADER = "read_id,sequence,quality_scores,read_length,gc_content,sample_id\r\n"
CSV_FILES = [
    ("processed/genomics/007/a.csv", HEADER + 'r1,ACGT,"I,""I",4,50.0,007\r\nr2,GG,II,2,62.5,007\r\n'),
    ("processed/genomics/7/a.csv", HEADER + "r3,AT,II,NA,,7\r\nr4,AT,II,52,10.5,\r\n"),
    ("processed/genomics/old/7/a.csv", HEADER + "r5,AT,II,2,0.0,7\r\n"),
]


def write(spark, folder: str) -> str:
    """Write the tables of the lake as Parquet."""
    at = lambda hour: dt.datetime(2026, 1, 1, hour, tzinfo=UTC)
    rows = {
        "seq_files": [(i, b, p, len(c), at(hour), bytearray(c)) for i, (b, p, hour, c) in UPLOADS.items()],
        "arrival_events": [(n, at(n), body) for n, body in enumerate(NOTICES)],
        "processed_csv": [(n, p, at(n), text) for n, (p, text) in enumerate(CSV_FILES)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
