"""Vector compression: every part of a vector is replaced by the number of a codebook entry.

Codebooks are refined as in k-means, in whole numbers, so the result does not depend
on how rows are dealt over tasks. The nearest entry of a part is found by Orchard's
search. For each entry a list holds all entries by their distance from it. The search
walks the list of the best entry so far, jumps to the list of every better one it
meets, skips entries it has tried, and ends where the list passes twice the current
distance: by the triangle inequality nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixlake.llm.batches import Workspace, map_batches
from helixlake.sources.tables import read_table

LARGEST = 1 << 26


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the smaller number.

    All parts are searched at once, each at its own place in its own list.
    """
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    best, place = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    distance = ((parts - entries[0]) ** 2).sum(axis=1)
    tried = np.zeros((len(parts), len(entries)), bool)
    tried[:, 0] = True
    rows = np.arange(len(parts))
    while len(rows):
        rows = rows[place[rows] < len(entries)]
        other = lists[best[rows], place[rows]]
        near = between[best[rows], other] <= 4 * distance[rows]
        rows, other = rows[near], other[near]
        place[rows] += 1
        fresh = ~tried[rows, other]
        row, entry = rows[fresh], other[fresh]
        tried[row, entry] = True
        found = ((parts[row] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[row]) | ((found == distance[row]) & (entry < best[row]))
        row = row[better]
        best[row], distance[row], place[row] = entry[better], found[better], 0
    return best, distance


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """A batch of whole-number vectors as rows, parts and places."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay.

    Only sums leave the tasks: one row per part position, entry and place.
    """

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            cut = _parts(batch.column("units"), len(books))
            part, entry, count, total = [], [], [], []
            for p, book in enumerate(books):
                own = nearest_entries(cut[:, p], book)[0]
                for e in np.unique(own).tolist():
                    rows = cut[own == e, p]
                    part.append(p)
                    entry.append(e)
                    count.append(len(rows))
                    total.append(rows.sum(axis=0))
            return {"part": pa.array(part), "entry": pa.array(entry), "n": pa.array(count), "total": pa.array(total, pa.list_(pa.int64()))}

        return run

    sums = map_batches(vectors, make, "part long, entry long, n long, total array<long>")
    means = (
        sums.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
        .groupBy("part", "entry", "place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    new = books.copy()
    for part, entry, place, n, total in means.collect():
        new[part, entry, place] = total // n
    return new


def compress(
    vectors: DataFrame,
    work: Workspace,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    by: str = "label",
) -> DataFrame:
    """Codes of all vectors under codebooks fitted on all of them.

    Returns vec_id, code (two hexadecimal digits per part), error (the squared distance
    from the entries, in units of 1/``scale``), ``by``_error (the errors of all rows with
    the same ``by``, nulls together) and codebooks_sha256 (of all entries' components).
    Vectors that are null, empty or hold a null or non-finite component give no row. The
    codebooks start from the vectors with the smallest vec_ids; with fewer vectors than
    ``entries`` they are shorter. Components are rounded down to whole units and held
    within 2**26 of them, which keeps all sums exact. A length that ``parts`` does not
    divide is filled up with zeros. All vectors must have one length. Repeated rows count each.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.col("embedding").cast("array<double>")
    held = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * scale, F.lit(2.0 * LARGEST)), F.lit(-2.0 * LARGEST))), F.lit(LARGEST)), F.lit(-LARGEST))
    fill = F.array_repeat(F.lit(0).cast("long"), F.pmod(-F.size("embedding"), F.lit(parts)))
    units = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(values, bad)).select(
        F.col("vec_id").cast("long"), F.col(by).alias("by"), F.concat(F.transform(values, held), fill).alias("units")
    )
    units = work.store(units, "units")
    first = [r.units for r in units.orderBy("vec_id", "units").limit(entries).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id long, code string, error long, {by}_error long, codebooks_sha256 string"
        )
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refined(units, books)

    def make():
        def run(batch: pa.RecordBatch) -> dict:
            cut = _parts(batch.column("units"), parts)
            own, error = zip(*(nearest_entries(cut[:, p], book) for p, book in enumerate(books)), strict=True)
            digits = np.array([f"{e:02x}" for e in range(entries)])[np.stack(own, axis=1)]
            return {
                "vec_id": batch.column("vec_id"),
                "by": batch.column("by"),
                "code": pa.array(["".join(row) for row in digits.tolist()]),
                "error": pa.array(np.sum(error, axis=0)),
            }

        return run

    kind = units.schema["by"].dataType.simpleString()
    coded = work.store(map_batches(units, make, f"vec_id long, by {kind}, code string, error long"), "codes")
    totals = work.store(coded.groupBy(F.col("by").alias("own")).agg(F.sum("error").alias(f"{by}_error")), "errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("by").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", f"{by}_error", F.lit(digest).alias("codebooks_sha256")
    )


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector of ``embeddings``, with the errors of its label."""
    return compress(read_table(spark, folder, "embeddings"), Workspace(spark, "part-codes"))
