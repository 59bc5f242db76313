import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helixlake import jobs
from helixlake.operators import aggregates as agg
from helixlake.operators.curation import CURATED_COLUMNS
from helixlake.plans import catalog
from helixlake.plans.ingest import PARTS, Lake, ingest
from helixlake.plans.workspace import run_folder, table_name
from helixlake.sources import tables
from helixlake.sources.processed import read_processed


def rows(df):
    return Counter(tuple(r) for r in df.select(*CURATED_COLUMNS).collect())


def test_mean_is_per_read_not_per_base(spark):
    df = spark.createDataFrame([("s", 100.0), ("s", 0.0)], "sample_id string, gc_content double")
    assert agg.sample_gc(df).collect()[0].avg_gc == 50.0


def test_rerun_changes_nothing(spark, small):
    up = tables.seq_files(spark, small)
    root = run_folder(spark, "rerun")
    table = table_name("curated")
    first = Counter(tuple(r) for r in ingest(spark, up, root, table=table).collect())
    before = rows(spark.table(table))
    second = Counter(tuple(r) for r in ingest(spark, up, root, table=table).collect())
    assert first == second
    assert rows(spark.table(table)) == before


def test_incremental_equals_batch(spark, small):
    assert rows(jobs.incremental_ingest(spark, small)) == rows(jobs.ingest_batch(spark, small))


def test_csv_round_trip_keeps_every_read(spark, small):
    got = Counter(tuple(r) for r in jobs.convert_to_csv(spark, small).collect())
    want = Counter(tuple(r)[:6] for r in jobs.ingest_batch(spark, small).collect())
    assert got == want


def test_summary_join_repeats_summary_per_high_gc_read(spark, small):
    joined = jobs.summary_lake_join(spark, small)
    high = jobs.high_gc_reads(spark, small).groupBy("sample_id").count()
    per_sample = joined.groupBy("sample_id").count()
    assert Counter(tuple(r) for r in per_sample.collect()) == Counter(
        tuple(r) for r in high.filter(F.col("sample_id").isNotNull()).collect()
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_per_file_totals_equal_aggregates_over_reads(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    curated = jobs.ingest_batch(spark, path)
    pairs = [
        (jobs.sample_stats(spark, path), agg.sample_stats(curated)),
        (jobs.sample_class_counts(spark, path), agg.sample_class_counts(curated)),
        (jobs.sample_gc(spark, path), agg.sample_gc(curated)),
    ]
    for got, want in pairs:
        assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_incremental_run_leaves_the_tables_of_a_full_run(spark):
    good, bad = b"@r1\nACGT\n+\nIIII\n", b"@r1\nACGU\n+\nIIII\n"  # made up for the test
    t = dt.datetime(2026, 1, 1)
    old = [(1, "mended", bad), (2, "spoilt", good), (3, "same", good), (4, "same_bad", bad)]
    new = [(5, "mended", good), (6, "spoilt", bad)]
    schema = "file_id bigint, bucket string, path string, size bigint, modified timestamp, content binary"

    def uploads(rows):
        return spark.createDataFrame(
            [(i, "b", f"raw/g/{s}/a.fastq", len(c), t + dt.timedelta(hours=i), bytearray(c)) for i, s, c in rows], schema
        )

    def tables_of(root):
        lake = Lake(root)
        frames = [spark.read.parquet(p) for p in (lake.verdicts, lake.quarantine, lake.validated, lake.outcomes, lake.curated)]
        frames.append(read_processed(spark, lake.processed))
        return [Counter(str(sorted(r.asDict().items())) for r in f.collect()) for f in frames]

    step, full, table = run_folder(spark, "steps"), run_folder(spark, "full"), table_name("curated")
    ingest(spark, uploads(old), step, table=table)
    untouched = set(glob.glob(f"{step.removeprefix('file:')}/curated/sample_id=same/*"))
    touched = spark.createDataFrame([("mended",), ("spoilt",)], "sample_id string")
    ingest(spark, uploads(old + new), step, samples=touched, table=table)
    ingest(spark, uploads(old + new), full)
    assert tables_of(step) == tables_of(full)
    assert untouched and set(glob.glob(f"{step.removeprefix('file:')}/curated/sample_id=same/*")) == untouched
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} == {"sample_id=mended", "sample_id=same"}


def test_a_sample_has_few_files(spark, small):
    root = run_folder(spark, "few-files")
    ingest(spark, tables.seq_files(spark, small), root, write_csv=False)
    per_sample = Counter(f.rsplit("/", 2)[-2] for f in spark.read.parquet(Lake(root).outcomes).inputFiles())
    assert max(per_sample.values()) == 1


def test_per_upload_tables_and_clearing_do_not_grow_with_the_samples(spark, monkeypatch):
    def uploads(spoilt):
        content = lambda s: b"@r1\nACGU\n+\nIIII\n" if s % 2 or s == spoilt else b"@r1\nACGT\n+\nIIII\n"  # made up for the test
        rows = [(s, "b", f"raw/g/s{s}/a.fastq", 16, dt.datetime(2026, 1, 1), bytearray(content(s))) for s in range(2 * PARTS)]
        return spark.createDataFrame(rows, "file_id bigint, bucket string, path string, size bigint, modified timestamp, content binary")

    cleared = []
    monkeypatch.setattr(catalog, "empty_partitions", lambda *a: cleared.append([r[0] for r in a[-1].collect()]))
    root = run_folder(spark, "many-samples")
    ingest(spark, uploads(-1), root, write_csv=False)
    samples = spark.createDataFrame([(f"s{s}",) for s in range(8)], "sample_id string")
    out = ingest(spark, uploads(4), root, samples=samples, write_csv=False)
    assert cleared == [["s4"]]
    assert out.count() == 2 * PARTS and out.filter("valid").count() == PARTS - 1
    for path in (Lake(root).verdicts, Lake(root).outcomes):
        assert len(spark.read.parquet(path).inputFiles()) <= PARTS
