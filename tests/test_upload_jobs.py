from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helixlake import jobs
from helixlake.operators.validation import validate_uploads_head8k


def uploads(folder):
    return pq.read_table(f"{folder}/seq_files.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_head_check_disagreements(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    heads = bf.verdicts(spark, path, validate_uploads_head8k)
    want = {}
    for u in uploads(path):
        full, head = judged[u["file_id"]], heads[u["file_id"]]
        if (full[0], full[2]) != (head[0], head[2]):
            want[u["file_id"]] = (full[0], full[2], head[0], head[2])
    got = {
        r.file_id: (r.full_valid, r.full_message, r.head_valid, r.head_message)
        for r in jobs.head_check_disagreements(spark, path).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_file_sample_gc(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    judged = bf.verdicts(spark, path)
    newest = {}
    for u in bf.current_rows(uploads(path)):
        if not judged[u["file_id"]][0]:
            continue
        s = bf.sample_part(u["path"])
        key = (u["modified"], u["path"].encode("utf-8"), u["file_id"])
        if s not in newest or key > newest[s][0]:
            newest[s] = (key, u)
    by_file = defaultdict(list)
    for r in jobs.fastq_reads(spark, path).select("file_id", "gc_content").collect():
        by_file[r.file_id].append(r.gc_content)
    want = {}
    for s, (_, u) in newest.items():
        gcs = by_file[u["file_id"]]
        known = [g for g in gcs if g is not None]
        want[s] = (u["path"], len(gcs), round(sum(known) / len(known), 9) if known else None)
    got = {
        r.sample_id: (r.path, r.reads, None if r.avg_gc is None else round(r.avg_gc, 9))
        for r in jobs.latest_file_sample_gc(spark, path).collect()
    }
    assert got == want
