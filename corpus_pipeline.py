"""From raw documents to a tokenised training mix.

Each stage takes the documents that the one before kept, as a Parquet table,
and returns those it keeps: toxic texts go, one copy of each text stays, one
document of each near-duplicate group stays, sources are brought to their target
weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixlake.llm.batches import Workspace, documents
from helixlake.llm.byte_bpe import encode_stage
from helixlake.llm.exact_dedup import drop_copies
from helixlake.llm.mixing import mix_stage
from helixlake.llm.near_dedup import drop_near_duplicates
from helixlake.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_stage),
    ("tokens", encode_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``: one row of token ids per document taken."""
    work = Workspace(spark, "corpus-pipeline")
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
