"""One line of comma-separated text: fields, unquoting and typed metrics.

Fields are split with one regular expression, so a whole CSV file held in a
row is parsed by JVM expressions without a Python worker. A field is either
double-quoted, with two quotes standing for one, or a run of characters
without a comma. The possessive quantifiers keep the regex engine from
recursing once per character on long quality strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
LINE_BREAK = r"\r?\n"


def fields(line: Column) -> Column:
    """The raw fields of ``line``, quotes still on; an empty line has one empty field.

    Every field is matched together with the comma before it, the first one
    with a comma put in front of the line, so no match is empty and an empty
    first field is kept.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and halve its inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), r'"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def text_field(fs: Column, i: int) -> Column:
    """Field ``i`` (0-based) unquoted; null when missing or empty."""
    return F.nullif(unquote(F.get(fs, i)), F.lit(""))


def as_int(text: Column) -> Column:
    """An optional sign and digits as an int; anything else, or an overflow, is null."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def as_number(text: Column) -> Column:
    """A decimal or exponent number, spaces around it allowed, as a double; else null."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER), stripped.try_cast("double"))


def lines(content: Column) -> Column:
    """The lines of a text: split at CRLF or LF, without the empty piece after a final break."""
    pieces = F.split(content, LINE_BREAK, -1)
    n = F.size(pieces)
    return F.when((n > 0) & (F.element_at(pieces, -1) == ""), F.slice(pieces, 1, n - 1)).otherwise(pieces)
