import datetime as dt

from helixlake import jobs
from helixlake.operators import aggregates as agg
from helixlake.operators.validation import staged_uploads
from helixlake.plans import warehouse
from helixlake.plans.workspace import run_folder, table_name

UPLOADS = "file_id long, bucket string, path string, size long, modified timestamp, content binary"


def fastq(*sequences):
    return bytearray("".join(f"@r\n{s}\n+\n{'I' * len(s)}\n" for s in sequences).encode())


def test_each_run_sees_the_versions_of_its_time(spark):
    day = lambda month, d=1, hour=0: dt.datetime(2026, month, d, hour, tzinfo=dt.timezone.utc)
    mended, spoilt, none = "raw/g/a/x.fastq", "raw/g/b/x.fastq", "raw/g//x.fastq"
    # Uploads made up for the test; one stands exactly on a run's start, two share a time.
    rows = [
        (1, "b", mended, 0, day(1, 5), fastq("GGGG", "AAAA")),
        (2, "b", mended, 0, day(3), fastq("GGGGGG")),
        (3, "b", spoilt, 0, day(1, 31, 23), fastq("AT")),
        (4, "b", spoilt, 0, day(2, 2), fastq("XX")),
        (5, "b", none, 0, day(3, 3), fastq("GA")),
        (6, "b", none, 0, day(3, 3), fastq("GC", "AA", "AC")),
        (7, "c", mended, 0, day(3, 9), fastq("AAAA")),
    ]
    uploads = spark.createDataFrame(rows, UPLOADS)
    runs = [dt.date(2026, m, 1) for m in range(1, 5)]
    found = agg.summary_of_runs(agg.in_runs(agg.file_read_totals(staged_uploads(uploads)), uploads, runs))
    assert {(r.run_date.month, r.sample_id): (r.total_reads, r.avg_gc, r.avg_length, r.gc_category) for r in found.collect()} == {
        (2, "a"): (2, 50.0, 4.0, "MEDIUM"),
        (2, "b"): (1, 0.0, 2.0, "LOW"),
        (3, "a"): (2, 50.0, 4.0, "MEDIUM"),
        (4, "a"): (2, 50.0, 5.0, "MEDIUM"),
        (4, None): (3, 50.0, 2.0, "MEDIUM"),
    }


def test_loading_a_run_again_replaces_only_its_rows(spark):
    table = table_name("summary_runs")
    warehouse.create_summary(spark, table, run_folder(spark, "summary-runs"), buckets=2)
    first, second = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    schema = "sample_id string, total_reads long, avg_gc double, avg_length double, gc_category string, run_date date"
    rows = [("a", 2, 50.0, 4.0, "MEDIUM", first), (None, 1, 10.0, 4.0, "LOW", first), ("a", 3, 61.5, 4.0, "HIGH", second)]
    warehouse.load_runs(spark, table, spark.createDataFrame(rows, schema))
    assert sorted(map(str, warehouse.read_summary(spark, table).collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
    warehouse.load_runs(spark, table, spark.createDataFrame(rows[:2], schema))
    assert warehouse.read_summary(spark, table).count() == 3
    warehouse.load_runs(spark, table, spark.createDataFrame([("a", 9, 1.0, 1.0, "LOW", first)], schema))
    assert {(r.sample_id, r.total_reads, r.run_date) for r in warehouse.read_summary(spark, table).collect()} == {("a", 9, first), ("a", 3, second)}
    layout = {r.property: r.value for r in warehouse.table_layout(spark, table).collect()}
    assert layout["Bucket Columns"] == "[`sample_id`]" and layout["Sort Columns"] == "[`run_date`]"


def test_the_last_monthly_run_is_the_summary_of_that_day(spark, small):
    months = jobs.summary_backfill(spark, small)
    assert [r.run_date for r in months.select("run_date").distinct().orderBy("run_date").collect()][-1] == jobs.RUN_DATE
    last = months.filter(months.run_date == jobs.RUN_DATE)
    want = jobs.sample_summary(spark, small).select(*last.columns)
    assert sorted(map(str, last.collect())) == sorted(map(str, want.collect()))
    assert len(jobs.MONTHLY_RUNS) == 18 and jobs.MONTHLY_RUNS[0] == dt.date(2025, 2, 1)
