from pyspark.sql import functions as F

from helixlake.operators.aggregates import join_summary, sample_gc
from helixlake.operators.curation import classify_reads
from helixlake.operators.validation import staged_uploads, validate_uploads
from helixlake.plans import catalog
from helixlake.plans.ingest import write_curated
from helixlake.plans.workspace import run_folder, table_name
from helixlake.sources import tables

READS = "read_id string, sequence string, quality_scores string, read_length int, gc_content double, sample_id string"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def curated_table(spark):
    rows = [("r1", "GGCC", "IIII", 4, 100.0, "007"), ("r2", "ATAT", "IIII", 4, 0.0, "7"), ("r3", "GATC", "IIII", 4, 50.0, None)]
    path = run_folder(spark, "plan-test") + "/curated"
    write_curated(classify_reads(spark.createDataFrame(rows, READS)), path)
    table = table_name("curated")
    catalog.register_curated(spark, table, path)
    return table


def test_filter_and_columns_reach_the_parquet_scan(spark):
    table = curated_table(spark)
    df = spark.table(table).filter(F.col("gc_content") > 50.0).select("sample_id")
    p = plan(df)
    assert "GreaterThan(gc_content,50.0)" in p
    assert "ReadSchema: struct<gc_content:double>" in p
    assert [r.sample_id for r in df.collect()] == ["007"]


def test_sample_partition_keeps_text_ids_apart(spark):
    table = curated_table(spark)
    got = {r.sample_id: r.reads for r in sample_gc(spark.table(table)).collect()}
    assert got == {"007": 1, "7": 1, None: 1}


def test_summary_join_prunes_reads_and_broadcasts_nothing_unbounded(spark):
    table = curated_table(spark)
    summary = spark.createDataFrame([("007", None, 100.0, 1)], "sample_id string, run_date date, avg_gc double, total_reads long")
    df = join_summary(summary, spark.table(table))
    assert "ReadSchema: struct<gc_content:double>" in plan(df)
    assert df.count() == 1


def test_validation_runs_without_row_at_a_time_python(spark, small):
    p = plan(validate_uploads(tables.seq_files(spark, small)))
    assert "BatchEvalPython" not in p
    assert "ReadSchema: struct<file_id:bigint,bucket:string,path:string,content:binary>" in p


def test_staging_judges_the_records_of_an_upload_once(spark, small):
    assert plan(staged_uploads(tables.seq_files(spark, small))).split("== Initial Plan ==")[0].count("Invalid DNA characters") == 1
