"""Uploaded objects: decoding their bytes and picking the current version.

An upload's content is held in a binary column. Content under a '.gz' key is
gunzipped; everything else is read as UTF-8 directly. Gunzip is the one step
Spark has no built-in for, so it runs in an Arrow-batched pandas UDF that
only receives the bytes of '.gz' rows (other rows pass it a null).
"""

from __future__ import annotations

import functools
import gzip
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from helixlake.functions.text import drop_byte_order_mark
from helixlake.operators.sizing import written


# Ship this module's UDF code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gunzip_one(blob):
    if blob is None:
        return None
    try:
        return gzip.decompress(blob)
    except (OSError, EOFError, zlib.error):
        return None


def _gunzip_batch(blobs: pd.Series) -> pd.Series:
    return blobs.map(_gunzip_one)


@functools.cache
def _gunzip_udf():
    return pandas_udf(_gunzip_batch, "binary")


def gunzip(blob: Column) -> Column:
    """Decompress gzip bytes; null when they are not a complete gzip stream."""
    return _gunzip_udf()(blob)


def is_gzip_key(path: Column) -> Column:
    return path.endswith(".gz")


def text_bytes(path: Column, content: Column) -> Column:
    """The bytes to read as text: gunzipped under '.gz' keys, else as stored."""
    return F.when(is_gzip_key(path), gunzip(F.when(is_gzip_key(path), content))).otherwise(content)


def decodable(raw: Column) -> Column:
    """True when the bytes are present and valid UTF-8."""
    return raw.isNotNull() & F.is_valid_utf8(raw.cast("string"))


def with_text(uploads: DataFrame) -> DataFrame:
    """Add ``decodable`` and ``text`` (null when not decodable, one BOM dropped)."""
    raw = uploads.withColumn("_raw", text_bytes(F.col("path"), F.col("content")))
    ok = decodable(F.col("_raw"))
    return raw.withColumn("decodable", ok).withColumn(
        "text", F.when(ok, drop_byte_order_mark(F.col("_raw").cast("string")))
    ).drop("_raw")


def stale_file_ids(uploads: DataFrame) -> DataFrame:
    """file_id of every upload that a later version of its (bucket, path) replaced.

    Only re-uploaded paths contribute, so this list is a small share of the
    table. The newest version per path is joined back on the narrow key
    columns; a path with many versions still yields one row per version.
    """
    keys = uploads.select("file_id", "bucket", "path", "modified")
    newest = keys.groupBy("bucket", "path").agg(
        F.max_by("file_id", F.struct("modified", "file_id")).alias("current_id"),
        F.count(F.lit(1)).alias("versions"),
    ).filter(F.col("versions") > 1)
    return keys.join(newest, ["bucket", "path"]).filter(
        F.col("file_id") != F.col("current_id")
    ).select("file_id")


def current_uploads(uploads: DataFrame) -> DataFrame:
    """Restrict uploads to current versions.

    The superseded ids, a few percent of the table at 8 bytes a row, are written
    first. Spark then knows their size and removes them where the wide content
    column is scanned.
    """
    return uploads.join(written(stale_file_ids(uploads), "superseded"), "file_id", "left_anti")


def spread(uploads: DataFrame) -> DataFrame:
    """Spread a table of uploads over all cores when its scan yields fewer tasks than that.

    Decoding and judging content is CPU-bound per file. A table stored in a
    few large row groups scans in a few tasks only, so its rows are shuffled
    round-robin to one partition per core first. A large table already scans
    in more tasks than there are cores and is returned unchanged, so its
    content never crosses the network for this. Takes the table itself,
    before any join: counting the tasks of a plain scan runs nothing.
    """
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() >= cores:
        return uploads
    return uploads.repartition(cores)
