"""Bucket inventory: the current object of every key, and what lies under a prefix.

An inventory report may list an object twice and may end a key's history
with a delete marker (a line with null size). The current state of a key is
its newest line, ties to the larger line id; a delete marker there means the
object is gone. Finding it is one aggregation over the narrow inventory
columns, partial per task before the shuffle on (bucket, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.functions.paths import RAW_PREFIX

OBJECT_COLUMNS = ["bucket", "key", "size", "last_modified", "storage_class", "etag"]


def current_objects(inventory: DataFrame) -> DataFrame:
    """bucket, key, size, last_modified, storage_class, etag of each live object."""
    newest = F.max_by(
        F.struct("size", "last_modified", "storage_class", "etag"),
        F.struct("last_modified", "object_id"),
    )
    t = inventory.groupBy("bucket", "key").agg(newest.alias("o"))
    return t.filter(F.col("o.size").isNotNull()).select(
        "bucket", "key", "o.size", "o.last_modified", "o.storage_class", "o.etag"
    )


def list_files(inventory: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """bucket, key, size, last_modified of live objects under ``prefix``, folder markers left out.

    The prefix test is applied before the aggregation, so only matching keys
    are shuffled.
    """
    under = inventory.filter(F.col("key").startswith(prefix) & ~F.col("key").endswith("/"))
    return current_objects(under).select("bucket", "key", "size", "last_modified")


# DuckDB SQL for the live objects under raw/, used as a test oracle.
CURRENT_OBJECTS_SQL = """
SELECT bucket, key, size, last_modified, storage_class, etag
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY bucket, key ORDER BY last_modified DESC, object_id DESC) AS rn
  FROM object_inventory
)
WHERE rn = 1 AND size IS NOT NULL
"""

FILE_INVENTORY_SQL = f"""
SELECT bucket, key, size, last_modified FROM ({CURRENT_OBJECTS_SQL})
WHERE starts_with(key, 'raw/') AND NOT ends_with(key, '/')
"""
