"""Object keys: naming rules, sample ids, zone keys and key decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
QUARANTINE_PREFIX = "quarantine/"
FASTQ_SUFFIXES = (".fastq", ".fastq.gz")
VALID_FILENAME_MESSAGE = "Filename convention valid"


def path_parts(path: Column) -> Column:
    """The '/'-separated parts of a key; empty parts are kept."""
    return F.split(path, "/", -1)


def sample_part(path: Column) -> Column:
    """Third part of the key: '' when that part is empty, null when missing."""
    return F.get(path_parts(path), 2)


def sample_id(path: Column) -> Column:
    """Sample id of a curated read: the third part, null when missing or empty."""
    return F.nullif(sample_part(path), F.lit(""))


def has_suffix(path: Column, suffixes=FASTQ_SUFFIXES) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | path.endswith(s)
    return cond


def path_error(path: Column) -> Column:
    """First failing naming rule, or null when the key follows the convention.

    Four parts, first part exactly 'raw', suffix '.fastq' or '.fastq.gz'
    (case-sensitive). The domain and sample parts are not checked.
    """
    n = F.size(path_parts(path))
    return (
        F.when(n != 4, F.format_string("Expected 4 path parts, got %d", n))
        .when(F.get(path_parts(path), 0) != "raw", F.lit("File must be in raw/ prefix"))
        .when(~has_suffix(path), F.lit("File must end in .fastq or .fastq.gz"))
    )


def quarantine_key(path: Column) -> Column:
    """Swap a leading 'raw/' for 'quarantine/'; other keys go under 'quarantine/' whole."""
    return F.when(
        path.startswith(RAW_PREFIX),
        F.concat(F.lit(QUARANTINE_PREFIX), F.substring(path, len(RAW_PREFIX) + 1, 2**31 - 1)),
    ).otherwise(F.concat(F.lit(QUARANTINE_PREFIX), path))


def processed_key(sample: Column) -> Column:
    """Key of a sample's processed CSV: processed/genomics/{s}/{s}_reads.csv."""
    return F.when(
        sample.isNotNull(), F.format_string("processed/genomics/%s/%s_reads.csv", sample, sample)
    )


def decode_key(encoded: Column) -> Column:
    """Decode a URL form-encoded key: '+' is a space, '%XX' a byte, bytes are UTF-8.

    A '%' not followed by two hex digits is kept as it is.
    """
    escaped = F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def zone(key: Column) -> Column:
    """Top-level zone: the key up to its first '/', or the whole key."""
    return F.substring_index(key, "/", 1)
