"""Notification queue: one row per record of every delivered body.

Bodies are parsed with ``from_json`` against a fixed schema, so a truncated
or non-JSON body becomes a null record list instead of failing the job, and
all work stays in the JVM. Every operator here is a narrow projection or an
explode, except ``arrival_keys``, which aggregates per object key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.functions import events as ev
from helixlake.functions.paths import RAW_PREFIX, decode_key


def parse_events(events: DataFrame) -> DataFrame:
    """event_id, received_at, record_no, event_name, event_time, bucket, key (encoded), size.

    A body that is not JSON, has no ``Records`` or an empty list gives one
    row whose record columns are all null.
    """
    t = events.select(
        "event_id", "received_at", F.posexplode_outer(ev.records(F.col("body"))).alias("record_no", "r")
    )
    return t.select(
        "event_id",
        "received_at",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("r.eventName").alias("event_name"),
        ev.event_time(F.col("r.eventTime")).alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("key"),
        F.col("r.s3.object.size").alias("size"),
    )


def decoded_keys(events: DataFrame) -> DataFrame:
    """event_id, record_no, encoded_key, key for every record that carries a key."""
    p = parse_events(events).filter(F.col("key").isNotNull())
    return p.select(
        "event_id", "record_no", F.col("key").alias("encoded_key"), decode_key(F.col("key")).alias("key")
    )


def decoded_records(events: DataFrame) -> DataFrame:
    """parse_events with ``key`` decoded, records without a key dropped."""
    p = parse_events(events).filter(F.col("key").isNotNull())
    return p.withColumn("key", decode_key(F.col("key")))


def arrival_filter(events: DataFrame, prefix: str = RAW_PREFIX, suffixes=(".fastq",)) -> DataFrame:
    """Records the arrival trigger fires on: created objects under ``prefix`` with a listed suffix.

    event_id, record_no, bucket, key (decoded), size; redeliveries are kept.
    """
    d = decoded_records(events)
    return _fires(d, prefix, suffixes).select("event_id", "record_no", "bucket", "key", "size")


def _fires(d: DataFrame, prefix: str, suffixes) -> DataFrame:
    suffix_ok = F.lit(False)
    for s in suffixes:
        suffix_ok = suffix_ok | F.col("key").endswith(s)
    return d.filter(ev.is_created(F.col("event_name")) & F.col("key").startswith(prefix) & suffix_ok)


def announced_records(events: DataFrame, prefix: str = RAW_PREFIX, suffixes=(".fastq", ".fastq.gz")) -> DataFrame:
    """Created-object records of raw FASTQ keys, both suffixes, keys decoded."""
    return _fires(decoded_records(events), prefix, suffixes)


def arrival_keys(events: DataFrame, prefix: str = RAW_PREFIX, suffixes=(".fastq", ".fastq.gz")) -> DataFrame:
    """The work list: one row per announced (bucket, key).

    notices counts distinct event ids, so a redelivered message counts once;
    first and last event times bound the announcements. The aggregation is
    partial on the map side, so a hot key costs one row per task before the
    shuffle.
    """
    a = announced_records(events, prefix, suffixes)
    return a.groupBy("bucket", "key").agg(
        F.count_distinct("event_id").alias("notices"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


# DuckDB SQL for the notification records and the work list, used as test oracles.
PARSE_EVENTS_SQL = """
WITH bodies AS (
  SELECT event_id, received_at,
    CASE WHEN json_valid(body) THEN json_extract(body, '$.Records') END AS recs
  FROM arrival_events
), sized AS (
  SELECT *, CASE WHEN json_type(recs) = 'ARRAY' THEN CAST(json_array_length(recs) AS BIGINT) ELSE 0 END AS n
  FROM bodies
), each_record AS (
  SELECT event_id, received_at, json_extract(recs, '$[' || i || ']') AS r, CAST(i AS INTEGER) AS i
  FROM (SELECT *, unnest(range(n)) AS i FROM sized WHERE n > 0)
)
SELECT event_id, received_at, i AS record_no,
  json_extract_string(r, '$.eventName') AS event_name,
  CAST(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
  json_extract_string(r, '$.s3.bucket.name') AS bucket,
  json_extract_string(r, '$.s3.object.key') AS key,
  CAST(json_extract(r, '$.s3.object.size') AS BIGINT) AS size
FROM each_record
UNION ALL
SELECT event_id, received_at, NULL, NULL, NULL, NULL, NULL, NULL FROM sized WHERE n = 0
"""

# Form decoding: '+' is a space, a '%' without two hex digits after it is kept literally.
DECODE_KEY_SQL = (
    "url_decode(regexp_replace(replace({key}, '+', ' '), "
    "'%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)', '%25\\1', 'g'))"
)

DECODED_KEYS_SQL = f"""
SELECT event_id, record_no, key AS encoded_key, {DECODE_KEY_SQL.format(key='key')} AS key
FROM ({PARSE_EVENTS_SQL}) WHERE key IS NOT NULL
"""

ARRIVAL_FILTER_SQL = f"""
SELECT event_id, record_no, bucket, dkey AS key, size
FROM (SELECT *, {DECODE_KEY_SQL.format(key='key')} AS dkey FROM ({PARSE_EVENTS_SQL}) WHERE key IS NOT NULL)
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(dkey, 'raw/') AND ends_with(dkey, '.fastq')
"""

ARRIVAL_KEYS_SQL = f"""
SELECT bucket, dkey AS key, count(DISTINCT event_id) AS notices,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT *, {DECODE_KEY_SQL.format(key='key')} AS dkey FROM ({PARSE_EVENTS_SQL}) WHERE key IS NOT NULL)
WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(dkey, 'raw/')
  AND (ends_with(dkey, '.fastq') OR ends_with(dkey, '.fastq.gz'))
GROUP BY bucket, dkey
"""
