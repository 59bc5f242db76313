"""Token counts through a digest cache.

A count depends only on a text and a tokenizer, so it is stored under the
SHA-256 digests of both. Counting a corpus joins its digests to the stored
counts, encodes one copy of each text that is missing, appends those counts to
the cache and answers every document from it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, documents, map_batches
from helixlake.llm.byte_bpe import tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
CACHE = "content binary, tokenizer binary, n_tokens long"


def count_tokens(docs: DataFrame, model: bytes, cache: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text under a sentencepiece model.

    ``cache`` names a Parquet folder that is created when missing and grows by
    one row per text not counted before. Returns doc_id, n_bytes, n_tokens and
    over_limit (more than ``limit`` tokens) for every row; a null text counts as
    empty. Texts are compared as they are, since white space can change a count.
    """
    spark = docs.sparkSession
    version = F.lit(hashlib.sha256(model).digest())
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    missing = (
        rows.groupBy("content")
        .agg(F.min("doc_id").alias("holder"))
        .join(stored, "content", "left_anti")
        .withColumnRenamed("content", "missing")
    )
    texts = rows.join(
        missing, (F.col("content") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("holder"))
    ).select("content", "text")

    def make():
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

        def run(batch: pa.RecordBatch) -> dict:
            counts = [len(encoder.encode(t)) for t in batch.column("text").to_pylist()]
            return {"content": batch.column("content"), "n_tokens": pa.array(counts, pa.int64())}

        return run

    counted = map_batches(texts, make, "content binary, n_tokens long")
    counted.select("content", version.alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    counts = (
        spark.read.schema(CACHE)
        .parquet(cache)
        .where(F.col("tokenizer") == version)
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
        .hint("rebalance")
    )
    return (
        rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(counts, "content")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def count_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, through a cache that starts empty."""
    with open(tokenizer_file(MODEL_FILE), "rb") as file:
        model = file.read()
    return count_tokens(documents(spark, folder), model, f"{Workspace(spark, 'token-counts').folder}/cache")
