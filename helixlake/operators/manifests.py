"""Per-upload manifests derived from verdicts: quarantine, tags, keys, statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixlake.functions.paths import processed_key, quarantine_key, sample_part

VALIDATOR_NAME = "fastq-lambda-v1"
CONVERTED = "Converted %d reads to CSV"
NO_READS = "No reads parsed from file"


def quarantine_manifest(verdicts: DataFrame, *more: str) -> DataFrame:
    """file_id, bucket, path, quarantine_key, stage, reason and the columns ``more`` of every rejected upload."""
    return verdicts.filter(~F.col("valid")).select(
        "file_id",
        "bucket",
        "path",
        quarantine_key(F.col("path")).alias("quarantine_key"),
        "stage",
        F.col("message").alias("reason"),
        *more,
    )


def validated_manifest(verdicts: DataFrame, validator: str = VALIDATOR_NAME) -> DataFrame:
    """file_id, bucket, path, tags {validated: true, validator: <name>} for every valid upload."""
    tags = F.create_map(
        F.lit("validated"), F.lit("true"), F.lit("validator"), F.lit(validator)
    )
    return verdicts.filter(F.col("valid")).select("file_id", "bucket", "path", tags.alias("tags"))


def key_sample_ids(uploads: DataFrame) -> DataFrame:
    """file_id, path, sample_id: the third path part, '' when empty, null when missing."""
    return uploads.select("file_id", "path", sample_part(F.col("path")).alias("sample_id"))


def zone_keys(uploads: DataFrame) -> DataFrame:
    """file_id, quarantine_key, processed_key (null without a sample part)."""
    return uploads.select(
        "file_id",
        quarantine_key(F.col("path")).alias("quarantine_key"),
        processed_key(sample_part(F.col("path"))).alias("processed_key"),
    )


def conversion_columns(read_count) -> list:
    """status_code, result, message of a valid upload with ``read_count`` reads (unnamed)."""
    has = read_count > 0
    return [
        F.when(has, F.lit(200)).otherwise(F.lit(400)),
        F.when(has, F.lit("PASS")).otherwise(F.lit("FAIL")),
        F.when(has, F.format_string(CONVERTED, read_count)).otherwise(F.lit(NO_READS)),
    ]


def outcomes(verdicts: DataFrame) -> DataFrame:
    """Verdict plus sample_id and conversion status per upload; status null when rejected."""
    ok = F.col("valid")
    status = conversion_columns(F.col("read_count"))
    return verdicts.select(
        "file_id", "bucket", "path", "valid", "stage", "message", "read_count",
        sample_part(F.col("path")).alias("sample_id"),
        F.when(ok, status[0]).alias("status_code"),
        F.when(ok, status[1]).alias("result"),
        F.when(ok, status[2]).alias("conversion_message"),
    )


def status_documents(outcome_rows: DataFrame) -> DataFrame:
    """The validator's and converter's responses for each valid upload.

    converter_body is a JSON object with the keys result and message.
    """
    return outcome_rows.filter(F.col("valid")).select(
        "file_id",
        F.lit(200).alias("validator_status"),
        F.lit("PASS").alias("validator_result"),
        F.col("message").alias("validator_message"),
        F.col("status_code").alias("converter_status"),
        F.to_json(
            F.struct(F.col("result").alias("result"), F.col("conversion_message").alias("message"))
        ).alias("converter_body"),
    )


# DuckDB SQL for sample ids and zone keys, used as test oracles.
KEY_SAMPLE_IDS_SQL = """
SELECT file_id, path,
  CASE WHEN len(string_split(path, '/')) >= 3 THEN string_split(path, '/')[3] END AS sample_id
FROM seq_files
"""

ZONE_KEYS_SQL = """
SELECT file_id,
  CASE WHEN starts_with(path, 'raw/') THEN 'quarantine/' || substr(path, 5)
       ELSE 'quarantine/' || path END AS quarantine_key,
  CASE WHEN len(string_split(path, '/')) >= 3
       THEN 'processed/genomics/' || string_split(path, '/')[3] || '/'
            || string_split(path, '/')[3] || '_reads.csv' END AS processed_key
FROM seq_files
"""
