"""Shared plumbing: the corpus tables, Python over Arrow batches, and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from helixlake.plans.workspace import run_folder
from helixlake.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def map_batches(
    frame: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str, at_once: int = 10_000
) -> DataFrame:
    """Turn each Arrow batch of ``frame`` into rows of ``schema`` (columns by name).

    ``make`` runs once per task and returns the function for its batches, so
    models are unpacked once and caches live as long as the task. It gets at most
    ``at_once`` rows at a time, which bounds the memory of functions with large results.
    """
    kind = StructType.fromDDL(schema)
    names = kind.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                columns = work(batch.slice(start, at_once))
                yield pa.RecordBatch.from_arrays([_array(columns[n]) for n in names], names)

    return frame.mapInArrow(run, kind)


def _array(values) -> pa.Array:
    return values if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a stream of batches sorted by ``key`` into one table per key value.

    A run may span batches. Only one run and one batch are held at a time, so
    callers bound the run's size when they choose the key.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate([[0], edges])
        ends = np.concatenate([edges, [len(keys)]])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            if held and keys[start] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Workspace:
    """The intermediate tables of one run, in a fresh folder of the shared checkpoint directory.

    Writing and rereading cuts the lineage: a lost executor costs only the
    tasks it was running.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
