"""Operational reports over uploads, verdicts, notifications and the inventory.

All of them are grouped aggregations with partial aggregation per task; the
few joins are between narrow key tables, never the upload content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixlake.functions.events import is_created
from helixlake.functions.paths import RAW_PREFIX, has_suffix, path_parts, sample_part, zone
from helixlake.operators.sizing import written
from helixlake.sources.inventory import CURRENT_OBJECTS_SQL

STANDARD_IA = "STANDARD_IA"
GLACIER = "GLACIER"
# Age rule of the raw zone: days since the last change, and the tier then due.
RAW_TIER_RULES = ((90, GLACIER), (30, STANDARD_IA))
MICROS_PER_DAY = 86_400_000_000


def rejection_summary(verdicts: DataFrame) -> DataFrame:
    """stage, rule, uploads, bytes over rejected uploads; digits in a message become '#'."""
    rej = verdicts.filter(~F.col("valid")).select(
        "stage", F.regexp_replace("message", "[0-9]+", "#").alias("rule"), "size"
    )
    return rej.groupBy("stage", "rule").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size").cast("long").alias("bytes")
    )


def utc_day(ts):
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def quarantine_by_day(verdicts: DataFrame) -> DataFrame:
    """upload_day, stage, rule, uploads, bytes over rejected uploads, for a daily quality report.

    ``verdicts`` carries (valid, stage, message, size, modified) per upload; the
    day is the UTC date of ``modified`` and the rule is the message with digits
    as '#', as in :func:`rejection_summary`. A partial count per task precedes
    the shuffle, so a day holding most rejects still shuffles one row per task.
    """
    rej = verdicts.filter(~F.col("valid")).select(
        utc_day(F.col("modified")).alias("upload_day"),
        "stage",
        F.regexp_replace("message", "[0-9]+", "#").alias("rule"),
        "size",
    )
    return rej.groupBy("upload_day", "stage", "rule").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size").cast("long").alias("bytes")
    )


def reupload_history(verdicts: DataFrame) -> DataFrame:
    """Paths uploaded more than once: versions, time range, current file and verdict change.

    ``verdicts`` has one row per upload (file_id, bucket, path, modified, valid).
    """
    g = verdicts.groupBy("bucket", "path").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.max_by(F.struct("file_id", "valid"), F.struct("modified", "file_id")).alias("cur"),
        (F.count_distinct("valid") > 1).alias("verdict_changed"),
    )
    return g.filter(F.col("uploads") > 1).select(
        "bucket", "path", "uploads", "first_modified", "last_modified",
        F.col("cur.file_id").alias("current_file_id"),
        F.col("cur.valid").alias("current_valid"),
        "verdict_changed",
    )


def sample_intake_report(uploads: DataFrame, current_verdicts: DataFrame) -> DataFrame:
    """Per sample: uploads, current, valid and rejected files, reads and bytes.

    ``current_verdicts`` holds the verdicts of current uploads only (file_id,
    path, valid, read_count, size). Each side is aggregated per sample
    before the join, so the join sees one row per sample on each side.
    """
    all_up = uploads.groupBy(sample_part(F.col("path")).alias("sample_id")).agg(
        F.count(F.lit(1)).alias("uploads")
    )
    cur = current_verdicts.groupBy(sample_part(F.col("path")).alias("sample_id")).agg(
        F.count(F.lit(1)).alias("current_files"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_files"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_files"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("read_count"))), F.lit(0)).cast("long").alias("reads"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
    )
    j = all_up.join(cur, all_up["sample_id"].eqNullSafe(cur["sample_id"]), "left")
    return j.select(
        all_up["sample_id"],
        "uploads",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("current_files", "valid_files", "rejected_files", "reads", "bytes")],
    )


def missed_arrivals(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """bucket, path, kind: raw uploads never announced ('no_notice') and
    announced raw objects that were never uploaded ('no_object').

    ``records`` are decoded notification records (bucket, key, event_name).
    Both sides are reduced to distinct keys before the anti joins.
    """
    announced = (
        records.filter(is_created(F.col("event_name")))
        .select("bucket", F.col("key").alias("path"))
        .distinct()
    )
    raw_up = uploads.filter(F.col("path").startswith(RAW_PREFIX)).select("bucket", "path").distinct()
    no_notice = raw_up.join(announced, ["bucket", "path"], "left_anti").withColumn("kind", F.lit("no_notice"))
    no_object = (
        announced.filter(F.col("path").startswith(RAW_PREFIX))
        .join(uploads.select("bucket", "path"), ["bucket", "path"], "left_anti")
        .withColumn("kind", F.lit("no_object"))
    )
    return no_notice.unionByName(no_object)


def age_days(ts, as_of: dt.date):
    """Whole days from the UTC date of ``ts`` to ``as_of``, whatever the session time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return (F.unix_date(F.lit(as_of)) - day).cast("int")


def due_tier(key, age, prefix: str = RAW_PREFIX, rules=RAW_TIER_RULES):
    """The tier due under the age rules for keys under ``prefix``; null otherwise."""
    expr = None
    for days, tier in rules:
        cond = key.startswith(prefix) & (age >= days)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr


def storage_tier_report(objects: DataFrame, as_of: dt.date) -> DataFrame:
    """bucket, key, size, storage_class, age_days, due_tier per current object; nothing is moved."""
    age = age_days(F.col("last_modified"), as_of)
    t = objects.select("bucket", "key", "size", "storage_class", age.alias("age_days"))
    return t.withColumn("due_tier", due_tier(F.col("key"), F.col("age_days")))


def tier_bytes_report(tiers: DataFrame) -> DataFrame:
    """objects and bytes per (bucket, storage_class, due_tier), nulls as values."""
    return tiers.groupBy("bucket", "storage_class", "due_tier").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("long").alias("bytes")
    )


def tier_bytes_timeline(objects: DataFrame, last_day: dt.date) -> DataFrame:
    """bucket, day, due_tier, objects, bytes: what is due in each tier on every UTC day up to ``last_day``.

    An object enters a tier on one day and leaves it on another. Only those changes are
    summed, at most six per object however long it lies there, and running totals over
    the days of change give every day between them. Days to come are a forecast in which
    no object comes or goes.
    """
    since = F.date_from_unix_date(F.floor(F.unix_micros("last_modified") / F.lit(MICROS_PER_DAY)).cast("int"))
    raw = objects.filter(F.col("key").startswith(RAW_PREFIX)).select("bucket", "size", since.alias("since"))
    starts = [(None, 0), *((tier, age) for age, tier in sorted(RAW_TIER_RULES))]
    ends = [*(age for _, age in starts[1:]), None]
    change = lambda tier, age, sign: F.struct(F.lit(tier).cast("string").alias("due_tier"), F.date_add("since", age).alias("day"), F.lit(sign).alias("sign"))
    changes = [change(tier, age, 1) for tier, age in starts] + [change(tier, end, -1) for (tier, _), end in zip(starts, ends, strict=True) if end]
    sums = (
        raw.select("bucket", "size", F.inline(F.array(*changes)))
        .filter(F.col("day") <= last_day)
        .groupBy("bucket", "due_tier", "day")
        .agg(F.sum("sign").alias("objects"), F.sum(F.col("sign") * F.col("size")).alias("bytes"))
    )
    days = Window.partitionBy("bucket", "due_tier").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day))
    totals = sums.select(
        "bucket", "due_tier", "day", until.alias("until"), F.sum("objects").over(days).alias("objects"), F.sum("bytes").over(days).alias("bytes")
    )
    return totals.filter("objects > 0").select(
        "bucket", F.explode(F.sequence("day", "until")).alias("day"), "due_tier", "objects", F.col("bytes").cast("long").alias("bytes")
    )


def delivery_report(sheet: DataFrame, files: DataFrame) -> DataFrame:
    """run_id, lane, planned, delivered, rejected, reads, q30_percent of the files that the runs' sheets plan.

    ``files`` has a row per current upload: bucket, path, valid, read_count, bases and
    good_bases. A file counts once in each lane that plans it. Uploads that no sheet plans
    make up one more row without run and lane.
    """
    planned = sheet.filter("bucket is not null and path is not null").select("run_id", "lane", "bucket", "path").distinct()
    matched = planned.withColumn("planned", F.lit(1)).join(files, ["bucket", "path"], "left")
    others = files.join(planned, ["bucket", "path"], "left_anti").withColumn("planned", F.lit(0))
    return matched.unionByName(others, allowMissingColumns=True).groupBy("run_id", "lane").agg(
        F.sum("planned").alias("planned"),
        F.count("valid").alias("delivered"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.coalesce(F.sum("read_count"), F.lit(0)).alias("reads"),
        (F.try_divide(F.sum("good_bases").cast("double"), F.sum("bases").cast("double")) * 100).alias("q30_percent"),
    )


def inventory_zone_usage(objects: DataFrame) -> DataFrame:
    """objects, bytes and newest change per bucket and top-level zone."""
    return objects.groupBy("bucket", zone(F.col("key")).alias("zone")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("long").alias("bytes"),
        F.max("last_modified").alias("newest"),
    )


def stalled_samples(objects: DataFrame) -> DataFrame:
    """Samples stuck between zones, with the stage that is due and the newest object of each zone.

    'convert' is due when a sample's raw files are newer than its CSV, else 'curate'
    when its CSV is newer than its curated data; a zone without objects counts as older.
    ``objects`` are the live objects of the inventory.
    """
    key = F.col("key")
    parts = path_parts(key)
    place = (
        F.when(key.startswith(RAW_PREFIX) & has_suffix(key), F.lit("raw"))
        .when(key.startswith("processed/genomics/") & key.endswith(".csv"), F.lit("csv"))
        .when(key.startswith("curated/genomics/sample_id=") & key.endswith(".parquet"), F.lit("curated"))
    )
    t = objects.filter(F.size(parts) == 4).select(place.alias("place"), F.get(parts, 2).alias("part"), "last_modified")
    sample = F.when(F.col("place") == "raw", F.col("part")).otherwise(F.regexp_replace("part", r"\Asample_id=", ""))
    newest = (
        t.filter(F.col("place").isNotNull())
        .groupBy(sample.alias("sample_id"))
        .agg(*[F.max(F.when(F.col("place") == z, F.col("last_modified"))).alias(f"newest_{z}") for z in ("raw", "csv", "curated")])
    )
    behind = lambda later, earlier: F.col(earlier).isNull() | (F.col(earlier) < F.col(later))
    due = F.when(F.col("newest_raw").isNotNull() & behind("newest_raw", "newest_csv"), F.lit("convert")).when(
        F.col("newest_csv").isNotNull() & behind("newest_csv", "newest_curated"), F.lit("curate")
    )
    return newest.select("sample_id", due.alias("due_stage"), "newest_raw", "newest_csv", "newest_curated").filter(
        F.col("due_stage").isNotNull()
    )


# DuckDB SQL for the inventory reports, used as test oracles.
STALLED_SAMPLES_SQL = f"""
WITH placed AS (
  SELECT string_split(key, '/')[3] AS part, last_modified,
    CASE WHEN starts_with(key, 'raw/') AND (ends_with(key, '.fastq') OR ends_with(key, '.fastq.gz')) THEN 'raw'
         WHEN starts_with(key, 'processed/genomics/') AND ends_with(key, '.csv') THEN 'csv'
         WHEN starts_with(key, 'curated/genomics/sample_id=') AND ends_with(key, '.parquet') THEN 'curated' END AS place
  FROM ({CURRENT_OBJECTS_SQL}) WHERE len(string_split(key, '/')) = 4
), newest AS (
  SELECT CASE WHEN place <> 'raw' AND starts_with(part, 'sample_id=') THEN substr(part, 11) ELSE part END AS sample_id,
    max(last_modified) FILTER (place = 'raw') AS newest_raw,
    max(last_modified) FILTER (place = 'csv') AS newest_csv,
    max(last_modified) FILTER (place = 'curated') AS newest_curated
  FROM placed WHERE place IS NOT NULL GROUP BY 1
)
SELECT sample_id,
  CASE WHEN newest_raw > coalesce(newest_csv, '-infinity') THEN 'convert' ELSE 'curate' END AS due_stage,
  newest_raw, newest_csv, newest_curated
FROM newest
WHERE newest_raw > coalesce(newest_csv, '-infinity') OR newest_csv > coalesce(newest_curated, '-infinity')
"""

STORAGE_TIER_REPORT_SQL = f"""
SELECT bucket, key, size, storage_class, age_days,
  CASE WHEN starts_with(key, 'raw/') AND age_days >= 90 THEN 'GLACIER'
       WHEN starts_with(key, 'raw/') AND age_days >= 30 THEN 'STANDARD_IA' END AS due_tier
FROM (
  SELECT *, CAST(DATE '2026-07-01' - CAST(last_modified AS DATE) AS INTEGER) AS age_days
  FROM ({CURRENT_OBJECTS_SQL})
)
"""

TIER_BYTES_REPORT_SQL = f"""
SELECT bucket, storage_class, due_tier, count(*) AS objects, sum(size) AS bytes
FROM ({STORAGE_TIER_REPORT_SQL})
GROUP BY bucket, storage_class, due_tier
"""

INVENTORY_ZONE_USAGE_SQL = f"""
SELECT bucket, split_part(key, '/', 1) AS zone, count(*) AS objects, sum(size) AS bytes,
  max(last_modified) AS newest
FROM ({CURRENT_OBJECTS_SQL})
GROUP BY bucket, split_part(key, '/', 1)
"""


def duplicate_content_report(uploads: DataFrame) -> DataFrame:
    """Uploads whose non-empty bytes also appear under another (bucket, path).

    content_sha256, file_id, bucket, path, sample_id, paths (distinct
    (bucket, path) pairs holding those bytes). Re-uploads of one path with
    the same bytes count as one path. Content is read once: its digests are
    written with the key columns, and the rest works on that narrow table.
    """
    keyed = written(
        uploads.filter(F.col("size") > 0).select(
            "file_id", "bucket", "path", F.sha2(F.col("content"), 256).alias("content_sha256")
        ),
        "digests",
    )
    per_digest = keyed.groupBy("content_sha256").agg(
        F.count_distinct("bucket", "path").alias("paths")
    ).filter(F.col("paths") > 1)
    return keyed.join(per_digest, "content_sha256").select(
        "content_sha256", "file_id", "bucket", "path",
        sample_part(F.col("path")).alias("sample_id"), "paths",
    )


# DuckDB SQL for the duplicate-content report, used as a test oracle.
DUPLICATE_CONTENT_REPORT_SQL = """
WITH keyed AS (
  SELECT file_id, bucket, path, sha256(content) AS digest FROM seq_files WHERE size > 0
), repeated AS (
  SELECT digest, count(DISTINCT (bucket, path)) AS paths FROM keyed
  GROUP BY digest HAVING count(DISTINCT (bucket, path)) > 1
)
SELECT keyed.digest AS content_sha256, file_id, bucket, path,
  CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[3] END AS sample_id,
  repeated.paths
FROM keyed JOIN repeated USING (digest)
"""
