import csv
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helixlake.sources import tables
from helixlake.sources.processed import bad_rows, processed_rows

INTEGER = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*", re.ASCII)


def matching(path):
    parts = path.split("/")
    return len(parts) == 4 and path.startswith("processed/genomics/") and path.endswith(".csv")


def data_lines(content):
    lines = re.split(r"\r?\n", content)
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return list(enumerate(lines, start=1))[1:]


def as_int(s):
    if s is None or not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def as_number(s):
    return float(s) if s is not None and NUMBER.fullmatch(s) else None


def fields(line):
    return next(csv.reader([line]), [])


def expected(folder):
    rows, problems = Counter(), Counter()
    for f in pq.read_table(f"{folder}/processed_csv.parquet").to_pylist():
        if not matching(f["path"]):
            continue
        for no, line in data_lines(f["content"]):
            fs = fields(line)

            def get(i, fs=fs):
                return (fs[i] or None) if i < len(fs) else None

            rows[(f["file_id"], get(0), get(1), get(2), as_int(get(3)), as_number(get(4)), get(5))] += 1
            if len(fs) != 6:
                problems[(f["file_id"], no, "field_count")] += 1
            if get(3) is not None and as_int(get(3)) is None and not INTEGER.fullmatch(get(3)):
                problems[(f["file_id"], no, "read_length")] += 1
            if get(4) is not None and as_number(get(4)) is None:
                problems[(f["file_id"], no, "gc_content")] += 1
    return rows, problems


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_scan_and_bad_rows_match_python_csv(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want_rows, want_problems = expected(path)
    files = tables.processed_csv(spark, path)
    assert Counter(tuple(r) for r in processed_rows(files).collect()) == want_rows
    assert Counter(tuple(r) for r in bad_rows(files).collect()) == want_problems


def test_csv_round_trip_keeps_every_text(spark, tmp_path):
    from helixlake.plans.ingest import write_processed
    from helixlake.sources.processed import CSV_HEADER, READ_SCHEMA, read_processed

    rows = [("", "AC", 'I"', 2, 50.0, "s1"), ("a\rb", "AC", ",I", 2, 0.07, "s1"), ("c", "", "", 0, None, None), (" d ", "G", "\\", 1, 100.0, "007")]
    rows += [("\\N", "AC", "\\N", 2, 50.0, "s1"), (None, None, '""', None, None, "s1"), ('"', " ", "null", 1, 0.0, "s1"), ("", "", "", 0, None, "s2")]
    write_processed(spark.createDataFrame(rows, READ_SCHEMA), str(tmp_path / "csv"))
    assert Counter(tuple(r) for r in read_processed(spark, str(tmp_path / "csv")).select(*CSV_HEADER).collect()) == Counter(rows)


def test_integer_beyond_32_bits_is_no_bad_row(spark):
    content = "read_id,sequence,quality_scores,read_length,gc_content,sample_id\r\na,A,I,99999999999,1.0,s\r\nb,A,I,1.5,1.0,s\r\n"
    files = spark.createDataFrame([(1, "processed/genomics/s/a.csv", content)], "file_id long, path string, content string")
    assert [(r.line_no, r.problem) for r in bad_rows(files).collect()] == [(3, "read_length")]
