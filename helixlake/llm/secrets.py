"""Secret scanning by assignment-aware lexing.

A text is read as source or configuration: every ``name = literal``,
``"name": "literal"`` or ``name: literal`` becomes a pair, constants are followed
through later assignments, and a literal is scored by how sensitive the names
it reaches are and how random it looks. Well-known literal shapes (credential
words with a value, access keys, long hexadecimal runs) are found by the same
lexer wherever they stand.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import documents, map_batches

#: Literal shapes in the order in which equal starts are listed, with the least length of their value.
SHAPES = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
#: How strongly a part of a target name suggests a secret.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 3.0, "credentials": 3.0,
    "apikey": 3.0, "token": 2.5, "auth": 2.0, "private": 2.0, "signing": 2.0, "encryption": 2.0, "access": 1.0, "key": 1.5,
}
NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
#: A quoted literal with its escapes, or a bare one. White space, quotes, commas, semicolons and brackets end a bare
#: literal; so does other punctuation before the name of a next pair, as in ``user=a&token=b``.
LITERAL = (
    r"""(?:"(?P<double>(?:[^"\n\\]++|\\.)++)"|'(?P<single>(?:[^'\n\\]++|\\.)++)'"""
    rf"""|(?P<bare>(?:[\w+/=.$-]++|(?<=\$)\{{{NAME}\}}|[!#%&*:?@\\^|~](?!{NAME}[\x20\t]*+[:=]))++))"""
)
VALUE = re.compile(LITERAL)
#: A declared type between a name and its value, as in ``name: str = "value"``.
TYPE = r"(?::[\x20\t]*+[A-Za-z_][\w.<>\[\]|?]*+[\x20\t]++(?==(?!=)))?+"
PAIR = re.compile(
    rf"""(?<![A-Za-z0-9_.-])[0-9.-]*+(?P<name>{NAME})["'\]]{{0,2}}[\x20\t]*+{TYPE}(?::=|=>|=(?!=)|:(?!:|//))[\x20\t]*+{LITERAL}"""
)
#: A further literal that is joined to the one before, by an operator or by standing next to it.
JOINED = re.compile(rf"""["'][\x20\t]*+[+.]?[\x20\t]*+(?=["']){LITERAL}""")
#: An XML element that holds nothing but text.
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+(?P<value>[^<>\s]++)\s*+</")
REFERENCE = re.compile(rf"\$(?:({NAME})|\{{({NAME})\}})")
#: The lines around a key in PEM form, the only part of it with spaces.
ARMOUR = re.compile(r"-----(?:BEGIN|END) [A-Z0-9 ]+-----")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
THRESHOLD = 4.0


def _name_score(name: str) -> float:
    """The sensitivity of a name's parts; camel case, dots, dashes and underscores separate them."""
    parts = [p.lower() for p in PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return sum(SENSITIVE.get(p, 0.0) for p in {*parts, *joined})


def _randomness(literal: str) -> float:
    """Shannon entropy per character."""
    counts = Counter(literal).values()
    return -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts)


def pairs(text: str) -> list[tuple[str, str, int, int, bool]]:
    """Assignments, then XML elements, in order: target name, value, its start and end, and whether it is quoted."""
    found = []
    for m in PAIR.finditer(text):
        kind = m.lastgroup
        value, start, end = m[kind], *m.span(kind)
        while kind != "bare" and (more := JOINED.match(text, end)):
            value, end = value + more[more.lastgroup], more.end(more.lastgroup)
        found.append((m["name"], value, start, end, kind != "bare"))
    found += [(m["name"], m["value"], *m.span("value"), True) for m in ELEMENT.finditer(text)] if "</" in text else []
    return found


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    constants: dict[str, tuple[str, int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    for name, value, start, end, quoted in pairs(text):
        reference = REFERENCE.fullmatch(value)
        source = reference[1] or reference[2] if reference else None if quoted else value
        literal, start, end = constants.get(source, (value, start, end))
        constants[name] = (literal, start, end)
        sensitive = _name_score(name)
        if sensitive and len(literal) >= 8 and " " not in ARMOUR.sub("", literal):
            varied = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
            score = sensitive + _randomness(literal) / 2 + (0.5 if varied else -1.5)
            best[start, end] = max(best.get((start, end), 0.0), score)
    return [span for span, score in best.items() if score >= THRESHOLD]


def _whole_values(text: str, values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The literals of which ``values`` (spans in order) hold only the start."""
    found, reach = [], 0
    for start, end in values:
        if start >= reach:
            quoted = VALUE.match(text, start - 1) if text[start - 1] in "\"'" else None
            m = quoted or VALUE.match(text, start)
            reach = m.end(m.lastgroup)
            if reach > end:
                found.append((start, reach))
    return found


def scan(text: str) -> list[tuple[int, int, str]]:
    """Every secret as (start, end, kind), by start and then by kind; ends are exclusive.

    Spans of literal shapes come first. An assigned literal is added, with kind
    ``literal``, unless one such span covers all of it; so is the whole value
    where a credential word's span ends inside it.
    """
    found, values = [], []
    for order, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        if kind == "access" and "AKIA" not in text:
            continue
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end(), kind))
                if kind == "assign":
                    values.append(m.span(group))
    shaped = sorted((start, end) for start, _, end, _ in found)
    starts, reaches = [start for start, _ in shaped], list(accumulate((end for _, end in shaped), max))
    for start, end in {*assigned_secrets(text), *_whole_values(text, values)}:
        before = bisect_right(starts, start)
        if not before or reaches[before - 1] < end:
            found.append((start, len(SHAPES), end, "literal"))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


FOUND = (
    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "secrets array<struct<kind: string, start: int, end: int>>"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text; a null text counts as empty.

    Returns doc_id, the number of each literal shape, a digest of their spans,
    all spans as text (kind:start:end, joined by commas) and as an array.
    Positions count code points. Repeated rows are scanned alike; other columns
    are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            found = [scan(t) if t else [] for t in batch.column("text").to_pylist()]
            line = lambda spans: ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
            count = lambda name: pa.array([sum(k == name for _, _, k in spans) for spans in found], pa.int64())
            shaped = [[s for s in spans if s[2] in SHAPES] for spans in found]
            return {
                "doc_id": batch.column("doc_id"),
                **{f"n_{name}": count(name) for name in SHAPES},
                "base_sha256": pa.array([hashlib.sha256(line(s).encode()).hexdigest() for s in shaped], pa.string()),
                "spans": pa.array([line(s) for s in found], pa.string()),
                "secrets": pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in found], kind),
            }

        return run

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, FOUND)


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(documents(spark, folder)).drop("secrets")
