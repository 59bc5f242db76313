"""Arrival notifications: the JSON body of an object-store event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CREATED_PREFIX = "ObjectCreated:"

RECORD_SCHEMA = StructType(
    [
        StructField("eventVersion", StringType()),
        StructField("eventName", StringType()),
        StructField("eventTime", StringType()),
        StructField(
            "s3",
            StructType(
                [
                    StructField("bucket", StructType([StructField("name", StringType())])),
                    StructField(
                        "object",
                        StructType(
                            [
                                StructField("key", StringType()),
                                StructField("size", LongType()),
                                StructField("sequencer", StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

BODY_SCHEMA = StructType([StructField("Records", ArrayType(RECORD_SCHEMA))])


STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether the whole body is exactly one JSON value.

    The JSON reader stops where the first value of a text ends, so what follows a body
    would go unseen. Read as the element of a list and as the value of an object, stray
    text shows in at least one: a bracket that closes the list does not close the object.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(StringType()), STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), StructType([StructField("v", StringType())]), STRICT)
    whole = named["v"].isNotNull() | F.trim(F.translate(body, "\t\r\n", "   ")).eqNullSafe(F.lit("null"))
    return F.coalesce((F.size(listed) == 1) & whole, F.lit(False))


def _only_value(body: Column, kind) -> Column:
    """The body as one JSON value of ``kind``; null when it is not exactly one value."""
    return F.when(is_json(body), F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(kind), STRICT)[0])


def record_texts(body: Column) -> Column:
    """The elements of ``Records`` as JSON text, whatever they hold; null without such a list."""
    listed = StructType([StructField("Records", ArrayType(StringType()))])
    return _only_value(body, listed)["Records"]


def records(body: Column) -> Column:
    """The ``Records`` array of a body; null when the body is not JSON or has none."""
    return _only_value(body, BODY_SCHEMA)["Records"]


def event_time(text: Column) -> Column:
    """An ISO-8601 event time as a timestamp instant (null when unreadable)."""
    return F.try_to_timestamp(text)


def is_created(event_name: Column) -> Column:
    return event_name.startswith(CREATED_PREFIX)
