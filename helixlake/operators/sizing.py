"""Narrow tables that are written before they are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from helixlake.plans.workspace import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a narrow table and read it back, so that Spark plans joins from its real size.

    A plan's estimate for an aggregate or a filter is far too large, which would
    shuffle the wide side of a join for a handful of keys.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
