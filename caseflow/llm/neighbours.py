"""Nearest neighbours by cosine with a forest of random-projection trees.

Every tree halves the space again and again between two random vectors of a
sample.  A query visits the leaves of all trees in the order of one shared
priority queue: the farther it lies on a leaf's side of every split above it,
the earlier.  Rows of the visited leaves are then ranked exactly.

Equal vectors are one row of the index, so that a vector which fills a large part
of the table is no heavier than others; leaves are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.shared import Scratch, run_bounds, runs


@dataclass(frozen=True)
class Forest:
    """Shape of the index; it is fitted on at most ``sample`` distinct vectors and holds all.

    ``visited`` is the share of all leaves that a query looks into.  Vectors
    without any clusters need as much as the default for a recall above 0.9;
    clustered ones need far less.  A search goes on until it could have met
    ``least`` rows, so small tables are searched whole.
    """

    trees: int = 8
    depth: int = 7
    visited: float = 0.13
    least: int = 1000
    sample: int = 20_000
    block: int = 4096
    seed: int = 3


def grow(sample: np.ndarray, how: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Split directions and thresholds of each tree, the nodes level by level."""
    rng = np.random.default_rng(how.seed)
    nodes = (1 << how.depth) - 1
    directions, thresholds = np.zeros((how.trees, nodes, sample.shape[1])), np.zeros((how.trees, nodes))
    for t in range(how.trees):
        members = {0: np.arange(len(sample))}
        for k in range(nodes):
            own = members.pop(k, np.zeros(0, int))
            if len(own) >= 2:
                a, b = sample[rng.choice(own, 2, replace=False)]
                directions[t, k] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                side = sample[own] @ directions[t, k]
                thresholds[t, k] = np.median(side)
                right = side > thresholds[t, k]
                members[2 * k + 1], members[2 * k + 2] = own[~right], own[right]
    return directions, thresholds


def _leaves(unit: np.ndarray, forest: tuple[np.ndarray, np.ndarray], how: Forest) -> np.ndarray:
    """The leaf of each vector in each tree, numbered over all trees."""
    out = np.zeros((len(unit), how.trees), np.int64)
    for t, (directions, thresholds) in enumerate(zip(*forest)):
        right = unit @ directions.T > thresholds
        node = np.zeros(len(unit), np.int64)
        for _ in range(how.depth):
            node = 2 * node + 1 + right[np.arange(len(unit)), node]
        out[:, t] = node - len(thresholds) + (t << how.depth)
    return out


def _visits(unit: np.ndarray, forest: tuple[np.ndarray, np.ndarray], how: Forest) -> np.ndarray:
    """The leaves that each query visits: those that leave the shared priority queue first."""
    priority = []
    for directions, thresholds in zip(*forest):
        margin = unit @ directions.T - thresholds
        level = np.full((len(unit), 1), np.inf)
        for d in range(how.depth):
            own = margin[:, (1 << d) - 1 : (2 << d) - 1]
            level = np.stack([np.minimum(level, -own), np.minimum(level, own)], axis=2).reshape(len(unit), -1)
        priority.append(level)
    every = np.concatenate(priority, axis=1)
    n = max(1, round(every.shape[1] * how.visited))
    return np.argpartition(-every, n - 1, axis=1)[:, :n]


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles, without null, zero and non-finite ones."""
    for batch in batches:
        ids, out = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values
            if i is None or values is None or values.null_count or not len(values):
                continue
            values = values.to_numpy(zero_copy_only=False).astype("<f8")
            if np.isfinite(values).all() and values.any():
                ids.append(i)
                out.append(values.tobytes())
        yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(out, pa.binary())})


def _place(forest: tuple[np.ndarray, np.ndarray], how: Forest, blocks: np.ndarray | None):
    """Rows of the index (and queries) by leaf and block; without ``blocks`` just the size of each leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(how.trees << how.depth, np.int64)
        for whole in batches:
            for i in range(0, whole.num_rows, 1024):
                batch = whole.slice(i, 1024)
                unit, ids = _unit(_vectors(batch.column("vector"))), batch.column("member").to_numpy()
                leaves = _leaves(unit, forest, how)
                if blocks is None:
                    np.add.at(sizes, leaves.ravel(), 1)
                    continue
                row = np.repeat(np.arange(len(ids)), how.trees)
                leaf = leaves.ravel()
                yield _placed(batch, row, leaf * 2**32 + ids[row] % blocks[leaf], False)
                asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
                if len(asked):
                    visits = _visits(unit[asked], forest, how)
                    leaf, row = visits.ravel(), np.repeat(asked, visits.shape[1])
                    each = blocks[leaf]
                    leaf, row = np.repeat(leaf, each), np.repeat(row, each)
                    yield _placed(batch, row, leaf * 2**32 + np.arange(len(leaf)) - np.repeat(np.cumsum(each) - each, each), True)
        if blocks is None:
            leaf = np.flatnonzero(sizes)
            yield pa.record_batch({"leaf": leaf, "n": sizes[leaf]})

    return run


def _placed(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray, query: bool) -> pa.RecordBatch:
    taken = batch.select(["member", "vector"]).take(pa.array(row))
    return pa.record_batch({"place": place, "query": np.full(len(row), query), "member": taken.column(0), "vector": taken.column(1)})


def _rank(nearest: int):
    """The ``nearest`` members for each query within each place, by their exact cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "place"):
            table = table.combine_chunks()
            query, member = table.column("query").to_numpy(), table.column("member").to_numpy()
            vectors = _vectors(table.column("vector"))
            unit = _unit(vectors)
            bounds = run_bounds(table.column("place").to_numpy())
            for i, j in zip(bounds, bounds[1:]):
                asked, there = i + np.flatnonzero(query[i:j]), i + np.flatnonzero(~query[i:j])
                if not len(there):
                    continue
                for k in range(0, len(asked), 1024):
                    a = asked[k : k + 1024]
                    # two more than needed, as the product of matrices rounds by position
                    n = min(nearest + 2, len(there))
                    near = there[np.argpartition(-(unit[a] @ unit[there].T), n - 1, axis=1)[:, :n]]
                    x, y = vectors[a][:, None, :], vectors[near]
                    score = (x * y).sum(axis=2) / (np.sqrt((x * x).sum(axis=2)) * np.sqrt((y * y).sum(axis=2)))
                    yield pa.record_batch({"asker": np.repeat(member[a], n), "member": member[near].ravel(), "score": score.ravel()})

    return run


def nearest_neighbours(
    spark: SparkSession, embeddings: DataFrame, is_query: Column, nearest: int = 5, how: Forest = Forest()
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``nearest`` rows for each query of ``embeddings (vec_id, embedding)``.

    ``is_query`` is a condition on ``vec_id``.  All other rows are candidates,
    other queries too; of equal scores the smaller ``vec_id`` comes first.
    Vectors that are null, empty or zero, or hold null or non-finite values,
    take no part, and neither do those of another length than most of the sample's.
    ``vec_id`` identifies a row; repeated rows count once.
    """
    scratch = Scratch(spark, "neighbours")
    rows = embeddings.select("vec_id", "embedding").mapInArrow(_usable, "vec_id long, vector binary").distinct()
    asked = F.coalesce(is_query, F.lit(False))
    first = Window.partitionBy("vector").orderBy("vec_id")
    low = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= nearest + 1)
    low = low.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = rows.groupBy("vector").agg(F.min("vec_id").alias("member"), F.max(asked).alias("asked"))
    index = scratch.save(classes.join(low, "vector"), "index")
    drawn = index.select("vector").orderBy(F.xxhash64("member"), "member").limit(how.sample).collect()
    lengths = [len(r.vector) for r in drawn]
    common = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    index = index.where(F.length("vector") == common)
    sample = np.frombuffer(b"".join(bytes(r.vector) for r in drawn if len(r.vector) == common), np.float64).reshape(-1, max(1, common // 8))
    forest = grow(_unit(sample) if len(sample) else sample, how)

    # as many counts as the forest has leaves
    sizes = index.select("member", "vector", "asked").mapInArrow(_place(forest, how, None), "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).collect()
    blocks = np.ones(how.trees << how.depth, np.int64)
    for r in sizes:
        blocks[r.leaf] = -(-r.n // how.block)
    rows_held = sum(r.n for r in sizes) / how.trees
    how = replace(how, visited=max(how.visited, min(1.0, how.least / max(1, rows_held))))
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "member")
    found = (
        index.select("member", "vector", "asked")
        .mapInArrow(_place(forest, how, blocks), "place long, query boolean, member long, vector binary")
        .repartition("place").sortWithinPartitions("place")
        .mapInArrow(_rank(nearest + 1), "asker long, member long, score double")
        .distinct().withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1)
        .join(index.select("member", "ids"), "member")
        .groupBy("asker").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    )
    # every query takes the list of its vector, without itself
    queries = rows.where(asked).join(index.select("vector", F.col("member").alias("asker")), "vector").select(F.col("vec_id").alias("query_id"), "asker")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(found, "asker").select("query_id", F.explode("found").alias("f"))
        .select("query_id", "f.score", F.explode("f.ids").alias("vec_id")).where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
