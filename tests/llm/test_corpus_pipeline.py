import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from helixlake.llm import toxicity


def test_every_stage_works_on_what_the_one_before_kept(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, seen = docs.columns, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, small).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        seen[name] = docs
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= before
        assert name == "tokens" or docs.columns == columns
    rejected = {r.doc_id for r in toxicity.score_documents(spark, small).where("predicted = 1").collect()}
    kept = {r.doc_id for r in seen["toxicity"].collect()}
    assert kept == {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").collect()} - rejected
    texts = [r.text for r in seen["exact duplicates"].collect()]
    assert len(texts) == len(set(texts)) == len({r.text for r in seen["toxicity"].collect()})
    assert seen["tokens"].count() == seen["source mix"].count()


def test_run_on_rows_with_nulls_and_repeated_keys(spark, odd):
    found = corpus_pipeline.run(spark, odd)
    assert "ids" in found.columns
    assert found.count() > 0


def test_stages_on_an_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
