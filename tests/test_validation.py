import gzip
import time

from pyspark.sql import functions as F

from helixlake.operators import validation as val
from helixlake.sources.fastq import fastq_lines, fastq_reads

UPLOAD_SCHEMA = "file_id bigint, bucket string, path string, size bigint, modified timestamp, content binary"

GOOD = b"@r1\nACGT\n+\nIIII\n@r2\nGGCC\n+\nIIII\n"


def uploads(spark, rows):
    """Uploads made up for the test: (file_id, path, content) with a fixed bucket and time."""
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, "seqlake-prod", p, len(c), t, bytearray(c)) for i, p, c in rows], UPLOAD_SCHEMA
    )


def verdicts_by_id(df):
    return {r.file_id: (r.valid, r.stage, r.message, r.read_count) for r in df.collect()}


ENCODING = "Binary or gzipped file - cannot decode as text"

CASES = [
    (1, "raw/genomics/s1/a.fastq", GOOD, (True, None, "Valid FASTQ: 2 reads", 2)),
    (2, "raw/genomics/s1/a.fastq", GOOD.replace(b"\n", b"\r\n"), (True, None, "Valid FASTQ: 2 reads", 2)),
    (3, "raw/genomics/s1/a.fastq", b"\xef\xbb\xbf" + GOOD, (True, None, "Valid FASTQ: 2 reads", 2)),
    (4, "raw/genomics/s1/a.fastq.gz", gzip.compress(GOOD), (True, None, "Valid FASTQ: 2 reads", 2)),
    (5, "raw/genomics/s1/a.fastq", b"", (True, None, "Valid FASTQ: 0 reads", 0)),
    (6, "raw/genomics/s1/a.fastq", b" \n\t\n", (True, None, "Valid FASTQ: 0 reads", 0)),
    (7, "raw/genomics/s1/a.fastq", b"\n\n" + GOOD.replace(b"+\n", b"+\n\n") + b"  \n", (True, None, "Valid FASTQ: 2 reads", 2)),
    (8, "raw/genomics/s1/a.fastq", b">r1\nACGT\n+\nIIII\n", (False, "format", "Read 1: ID line must start with @", None)),
    (9, "raw/genomics/s1/a.fastq", GOOD + b"@r3\nACGU\n+\nIIII\n", (False, "format", "Read 3: Invalid DNA characters", None)),
    (10, "raw/genomics/s1/a.fastq", b"@r1\nACGT\n-\nIIII\n", (False, "format", "Read 1: Separator line must start with +", None)),
    (11, "raw/genomics/s1/a.fastq", b"@r1\nACGT\n+\nIII\n", (False, "format", "Read 1: Sequence and quality length mismatch", None)),
    (12, "raw/genomics/s1/a.fastq", GOOD + b"@r3\nACGT\n+\n", (False, "format", "Line count 11 is not a multiple of 4", None)),
    (13, "raw/genomics/s1/a.fastq", b"@r1 caf\xe9\nACGT\n+\nIIII\n", (False, "encoding", ENCODING, None)),
    (14, "raw/genomics/s1/a.fastq", b"\xff\xfe" + GOOD, (False, "encoding", ENCODING, None)),
    (15, "raw/genomics/s1/a.fastq.gz", GOOD, (False, "encoding", ENCODING, None)),
    (16, "incoming/genomics/s1/a.fastq", GOOD, (False, "filename", "File must be in raw/ prefix", None)),
    (17, "raw/genomics/a.fastq", GOOD, (False, "filename", "Expected 4 path parts, got 3", None)),
    (18, "raw/genomics/s1/a.FASTQ", GOOD, (False, "filename", "File must end in .fastq or .fastq.gz", None)),
    (19, "raw/genomics//a.fastq", GOOD, (True, None, "Valid FASTQ: 2 reads", 2)),
    (20, "raw/genomics/s1/x/a.fastq", b"\xff", (False, "filename", "Expected 4 path parts, got 5", None)),
    (21, "raw/genomics/s1/a.fastq", b"@r1\nacgtn\n+\nII@+\n", (False, "format", "Read 1: Sequence and quality length mismatch", None)),
    (22, "raw/genomics/s1/a.fastq", b"@r1\nacgtn\n+x\nI@+\",\n", (True, None, "Valid FASTQ: 1 reads", 1)),
    (23, "raw/genomics/s1/a.fastq", b"@r1\nACGT\n+\nIIII \n@r2\nACGT\n+\nIIII \n", (False, "format", "Read 1: Sequence and quality length mismatch", None)),
]


def test_rule_cases(spark):
    df = uploads(spark, [(i, p, c) for i, p, c, _ in CASES])
    got = verdicts_by_id(val.validate_uploads(df))
    assert got == {i: v for i, _, _, v in CASES}


def test_long_run_of_blanks_is_judged_quickly(spark):
    body = b"@r1" + b" " * 200_000 + b"x\nACGT\n+\nIIII" + b" " * 200_000
    start = time.monotonic()
    got = verdicts_by_id(val.validate_uploads(uploads(spark, [(1, "raw/genomics/s1/a.fastq", body)])))
    assert got[1] == (True, None, "Valid FASTQ: 1 reads", 1)
    assert time.monotonic() - start < 20


def test_head_check_keeps_crlf_and_bom(spark):
    df = uploads(spark, [(2, CASES[1][1], CASES[1][2]), (3, CASES[2][1], CASES[2][2])])
    got = verdicts_by_id(val.validate_uploads_head8k(df))
    assert got[2][2] == "Read 1: Invalid DNA characters"
    assert got[3][2] == "Read 1: ID line must start with @"


def test_fault_beyond_first_8k_is_seen_only_by_whole_file_check(spark):
    body = b"@r\nACGT\n+\nIIII\n" * 1000 + b"@r\nACGX\n+\nIIII\n"
    df = uploads(spark, [(1, "raw/genomics/s1/a.fastq", body)])
    full = verdicts_by_id(val.validate_uploads(df))[1]
    assert full == (False, "format", "Read 1001: Invalid DNA characters", None)
    assert verdicts_by_id(val.validate_uploads_head8k(df))[1][2] != full[2]


def test_lines_are_numbered_after_blank_lines_drop(spark):
    df = uploads(spark, [(1, "raw/g/s/a.fastq", b"\n  @r1\n\nAC \n+\nII  \n\n")])
    got = [(r.line_no, r.line) for r in fastq_lines(df).orderBy("line_no").collect()]
    assert got == [(0, "@r1"), (1, "AC "), (2, "+"), (3, "II")]


def test_gc_rounding_examples(spark):
    seqs = {"gcNN": 50.0, "GAT": 33.33, "G" + "A" * 31: 3.12, "GCG" + "A" * 3997: 0.07, "gcgc": 100.0}
    body = b"".join(f"@r\n{s}\n+\n{'I' * len(s)}\n".encode() for s in seqs)
    df = uploads(spark, [(1, "raw/genomics/007/a.fastq", body)])
    got = {r.sequence: (r.gc_content, r.read_length, r.sample_id) for r in fastq_reads(df).collect()}
    assert got == {s: (g, len(s), "007") for s, g in seqs.items()}


def test_rounding_agrees_with_python_over_many_pairs(spark):
    df = spark.range(1, 601).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(0), F.col("id"))).alias("g")
    )
    from helixlake.functions.fastq import round2

    out = df.select("n", "g", round2(F.col("g") / F.col("n") * 100.0).alias("r")).collect()
    bad = [(r.n, r.g) for r in out if r.r != round(r.g / r.n * 100, 2)]
    assert bad == []
