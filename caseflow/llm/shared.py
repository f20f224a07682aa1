"""Intermediate tables in the folder that all executors share, and sorted runs of Arrow rows."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.workspace import work_dir


class Scratch:
    """Tables written by one run of an operator, below the shared checkpoint folder.

    Writing a table cuts its lineage: a lost executor costs only the tasks it
    ran, and nothing expensive is computed twice.  ``drop`` removes a table
    that this run wrote and no longer needs; tables behind a returned
    DataFrame stay, as it is read lazily.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()
        self._numbers = itertools.count()

    def path(self, name: str) -> str:
        """A new location for files of this run."""
        out = f"{self.folder}/{name}-{next(self._numbers)}"
        self._made.add(out)
        return out

    def save(self, df: DataFrame, name: str) -> DataFrame:
        out = self.path(name)
        df.write.parquet(out)
        back = self.spark.read.schema(df.schema).parquet(out)
        back._scratch_path = out
        return back

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = getattr(table, "_scratch_path", None)
            if path in self._made:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
                self._made.discard(path)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole runs of equal ``key``, from rows sorted by it.

    Each table has the runs that end in one batch, so many short runs are
    handled at once; only the last run of a batch waits for the next one.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        turns = np.flatnonzero(keys[1:] != keys[:-1])
        if len(turns):
            cut = int(turns[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the number of keys last."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
