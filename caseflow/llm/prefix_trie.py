"""The tree of shared beginnings of conversations, from neighbours in sorted order.

Conversations that begin alike lie side by side once they are sorted by their
turns.  What two neighbours share is an edge as deep as their longest common
beginning.  A union-find takes the edges of a block of neighbours from the
deepest up: each merge makes the node where the merged conversations branch,
so a block becomes a forest of chains.

Only the nodes on a block's outer edges, the beginnings of its first and last
conversation, can go on in other blocks.  These chains are contracted to
counts that add up, and the edge between two blocks says what both counted.
Blocks hold a bounded number of turns, so a beginning that a third of all
conversations share costs no task more than another one.  A turn's text is
never moved: 24 bytes stand for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import Scratch
from caseflow.llm.words import mix

WORDS = r"[^\x20\x09-\x0D]+"
#: Turns, counted again in each conversation, that a block holds; a longer conversation is a block of its own.
BLOCK_TURNS = 1 << 19
NODE = ["depth", "x", "y"]
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NOTHING = hashlib.sha256(b"").hexdigest()
_ROWS = (
    "kind string, part long, depth long, x long, y long, parent_x long, parent_y long, conv_id long, parent_conv_id long, "
    + "".join(f"{name} long, " for name in COUNTS) + "ends_sha256 string, ends array<long>, spine array<struct<x: long, y: long, tokens: long>>"
)
_SPINE = pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64()), ("tokens", pa.int64())]))


class _Block:
    """Sorted neighbours: turn ``k`` of conversation ``i`` is at ``begins[i] + k`` of the flat arrays.

    ``x`` and ``y`` name the beginning that ends with a turn; ``tokens`` are the words up to and with it.
    """

    def __init__(self, ids: np.ndarray, turns: pa.ListArray):
        self.ids, self.length = ids, turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.begins = np.r_[0, np.cumsum(self.length)]
        self.owner = np.repeat(np.arange(len(ids)), self.length)
        self.at = np.arange(len(self.owner)) - self.begins[self.owner]
        flat = turns.flatten()
        place = mix(self.at.astype(np.uint64) + np.uint64(1))
        self.x, self.y = (self._running(mix(flat.field(i).to_numpy().view(np.uint64) ^ place)).view(np.int64) for i in (0, 1))
        self.tokens = self._running(flat.field(2).to_numpy().astype(np.int64))

    def _running(self, values: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
        return total[1:] - total[self.begins[self.owner]]

    def shared(self) -> np.ndarray:
        """How many first turns each conversation has in common with the one before it."""
        before = np.maximum(self.owner - 1, 0)
        other = self.begins[before] + self.at
        alike = (self.owner > 0) & (self.at < self.length[before])
        other[~alike] = 0
        alike &= (self.x[other] == self.x) & (self.y[other] == self.y)
        return np.bincount(self.owner[alike], minlength=len(self.ids))

    def look(self, values: np.ndarray, conversation: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """``values`` at a depth of each conversation, zero at the root."""
        if not len(values):
            return np.zeros(len(depth), np.int64)
        return np.where(depth > 0, values[np.where(depth > 0, self.begins[conversation] + depth - 1, 0)], 0)

    def spine(self, i: int) -> list[dict]:
        a, b = self.begins[i], self.begins[i + 1]
        rows = zip(self.x[a:b].tolist(), self.y[a:b].tolist(), self.tokens[a:b].tolist())
        return [{"x": 0, "y": 0, "tokens": 0}, *({"x": x, "y": y, "tokens": t} for x, y, t in rows)]


def _chains(block: _Block) -> dict[str, np.ndarray]:
    """Chains of nodes with the same members, each from below a branching node down to the next one or an end.

    ``first .. last`` are the members, ``top .. bottom`` the depths, ``below``
    the tokens saved underneath and ``above`` the chain that it hangs from.
    """
    n = len(block.ids)
    shared, length, tokens, begins = block.shared(), block.length.tolist(), block.tokens, block.begins
    leader = list(range(n))
    # of each set of merged conversations, by its leader: members, smallest id, and what hangs from its deepest common node
    last, low, bottom = list(range(n)), block.ids.tolist(), list(length)
    children, leaves, below, ends, hanging = [0] * n, [0] * n, [0] * n, [1] * n, [[] for _ in range(n)]
    chains, above = [], []

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def close(i: int, top: int) -> None:
        """Write the chain from ``top`` down, and leave the set at the node above it."""
        here = len(chains)
        for chain in hanging[i]:
            above[chain] = here
        leaves[i] = leaves[i] if children[i] else 1
        chains.append((i, last[i], top, bottom[i], low[i], children[i], leaves[i], below[i], ends[i]))
        above.append(-1)
        down = int(tokens[begins[i] + bottom[i] - 1]) if bottom[i] else 0
        up = int(tokens[begins[i] + top - 2]) if top > 1 else 0
        below[i] += (last[i] - i) * (down - up)
        bottom[i], children[i], ends[i], hanging[i] = top - 1, 1, 0, [here]

    for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        depth, a = int(shared[i]), find(i - 1)  # a set's leader is its first member, so i leads its own
        for one in (a, i):
            if bottom[one] > depth:
                close(one, depth + 1)
        leader[i], last[a], low[a] = a, last[i], min(low[a], low[i])
        for sums in (children, leaves, below, ends):
            sums[a] += sums[i]
        small, large = sorted((hanging[a], hanging[i]), key=len)
        large.extend(small)
        hanging[a], hanging[i] = large, []
    close(0, 0)
    names = ("first", "last", "top", "bottom", "low", "children", "leaves", "below", "ends")
    return dict(zip(names, np.array(chains, np.int64).T)) | {"above": np.array(above)}


def _nodes(block: _Block, part: int) -> pa.RecordBatch:
    chains = _chains(block)
    n = len(block.ids)
    outer = (chains["first"] == 0) | (chains["last"] == n - 1)
    span = chains["bottom"] - chains["top"] + 1
    of = np.repeat(np.arange(len(span)), span)
    first, top, bottom, above = (chains[name][of] for name in ("first", "top", "bottom", "above"))
    depth = top + np.arange(len(of)) - np.repeat(np.cumsum(span) - span, span)
    members = chains["last"][of] - first + 1
    parent = np.where(depth > top, of, above)
    orphan = ~outer[of] & outer[parent]
    saved = chains["below"][of] + (members - 1) * (block.look(block.tokens, first, bottom) - block.look(block.tokens, first, np.maximum(depth - 1, 0)))
    at_end = np.flatnonzero((depth == bottom) & (chains["ends"][of] > 0))
    ends: list = [None] * len(of)
    digests = [_NOTHING] * len(of)
    for k, chain in zip(at_end.tolist(), of[at_end].tolist()):
        start = chains["first"][chain]
        ids = block.ids[start : start + chains["ends"][chain]].tolist()
        if outer[chain]:
            ends[k] = ids
        else:
            digests[k] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    up = np.maximum(depth - 1, 0)
    columns = {
        "kind": pa.array(np.select([outer[of], orphan], ["outer", "orphan"], "inner")),
        "part": np.full(len(of), part), "depth": depth,
        "x": block.look(block.x, first, depth), "y": block.look(block.y, first, depth),
        "parent_x": block.look(block.x, first, up), "parent_y": block.look(block.y, first, up),
        "conv_id": chains["low"][of], "parent_conv_id": chains["low"][parent],
        "n_convs": members, "n_children": np.where(depth == bottom, chains["children"][of], 1),
        "n_leaves": chains["leaves"][of], "saved_tokens": saved,
        "ends_sha256": pa.array(digests), "ends": pa.array(ends, pa.list_(pa.int64())), "spine": pa.nulls(len(of), _SPINE),
    }
    rows = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    outermost = pa.RecordBatch.from_pylist(
        [{"kind": "first", "part": part, "spine": block.spine(0)}, {"kind": "last", "part": part, "spine": block.spine(n - 1)}], rows.schema
    )
    return pa.Table.from_batches([rows, outermost]).combine_chunks().to_batches()[0]


def _forests(block_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            return _nodes(_Block(table.column("conv_id").to_numpy(), table.column("turns").chunk(0)), part)

        for batch in batches:
            # rows are cut where another block is full
            turns = np.cumsum(batch.column("turns").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            start = 0
            while start < batch.num_rows:
                before = turns[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(turns, before + block_turns - size, side="right")))
                held.append(batch.slice(start, stop - start))
                size += int(turns[stop - 1] - before)
                start = stop
                if size >= block_turns or start < batch.num_rows:
                    yield block()
                    held, size, part = [], 0, part + 1
        if held:
            yield block()

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come block by block in ascending order."""
    node, state = None, None
    done: list[tuple] = []
    for batch in batches:
        for row in batch.to_pylist():
            key = (row["depth"], row["x"], row["y"])
            text = ",".join(map(str, row["ends"])).encode()
            if key == node:
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = key, hashlib.sha256(text)
    if node:
        done.append((*node, state.hexdigest()))
    if done:
        yield pa.record_batch([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])


def _merged(outer: DataFrame, edges: DataFrame) -> DataFrame:
    """The nodes that lie on the edges of blocks, each once, with what its blocks counted together."""
    # a row for each block, with numbers alone
    order = edges.where("kind = 'first'").selectExpr("part as here", "lead(part) over (order by part) as next")
    pairs = (
        edges.where("kind = 'last'").selectExpr("part as here", "spine as left_spine").join(order.where("next is not null"), "here")
        .join(edges.where("kind = 'first'").selectExpr("part as next", "spine as right_spine"), "next")
    )
    alike = "size(filter(zip_with(left_spine, right_spine, (a, b) -> a.x <=> b.x and a.y <=> b.y), a -> a))"
    both = pairs.selectExpr("left_spine", f"{alike} as common").selectExpr(
        "common", "size(left_spine) as length", "left_spine", "posexplode(slice(left_spine, 1, common)) as (depth, node)"
    )
    twice = both.selectExpr(
        "cast(depth as long) as depth", "node.x", "node.y", "null as parent_x", "null as parent_y", "null as conv_id", "0L as n_convs",
        "if(common - 1 > depth, -1L, 0L) as n_children", "if(common = length, -1L, 0L) as n_leaves",
        "left_spine[common - 1].tokens - left_spine[greatest(depth - 1, 0)].tokens as saved_tokens",
    )
    counted = outer.select(*NODE, "parent_x", "parent_y", "conv_id", *COUNTS).unionByName(twice)
    return counted.groupBy(*NODE).agg(
        F.max("parent_x").alias("parent_x"), F.max("parent_y").alias("parent_y"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in COUNTS),
    )


def prefix_trie(
    spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    A node stands for the first ``depth`` turns, by role and text, of its
    members: all conversations that begin so.  ``conv_id`` is its smallest
    member and names it together with the depth; ``parent_conv_id`` is that
    of the node one turn shorter, null for the root.  ``n_children`` and
    ``n_leaves`` count the nodes one turn longer and the ends of branches.
    ``saved_tokens`` are the words that the members need not compute again
    when each node from here down is computed once.  ``ends_sha256`` is the
    digest of the comma-joined ids, ascending, of those that end here.

    Turns follow each other by ``turn``, null first; equal numbers are put in
    an order that depends only on what the turns hold, and repeated rows are
    turns of their own.  A null role or text counts as empty.  Rows without
    ``conv_id`` belong to no conversation and are left out.  Ids of
    ``conversations (conv_id)`` take part even if they have no turn.  Other
    columns are ignored, and without conversations there is no node.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", said.alias("said"))
    marks = [F.xxhash64(F.lit(seed), "said.role", "said.text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    rows = known.select("conv_id", F.struct("turn", *marks, F.regexp_count("said.text", F.lit(WORDS)).alias("words")).alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.selectExpr("conv_id", "transform(turns, t -> struct(t.a, t.b, t.words)) as turns")

    scratch = Scratch(spark, "prefix-trie")
    ordered = whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    forest = scratch.save(ordered.mapInArrow(_forests(block_turns), _ROWS), "forest")

    outer = forest.where("kind = 'outer'")
    merged = scratch.save(_merged(outer, forest.where("kind in ('first', 'last')").select("kind", "part", "spine")), "merged")
    ended = outer.where("ends is not null").select(*NODE, "part", "ends")
    digests = ended.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(_digests, "depth long, x long, y long, ends_sha256 string")

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    as_parent = ["depth as _depth", "x as parent_x", "y as parent_y", "conv_id as parent_conv_id"]
    edge_nodes = (
        merged.withColumn("_depth", F.col("depth") - 1).join(merged.selectExpr(*as_parent), ["_depth", "parent_x", "parent_y"], "left")
        .join(digests, NODE, "left").na.fill(_NOTHING, ["ends_sha256"])
    )
    # each block finds the merged nodes among its own, so no node gathers all its children
    homes = outer.select("part", *NODE).join(merged.select(*NODE, "conv_id"), NODE)
    orphans = (
        forest.where("kind = 'orphan'").drop("parent_conv_id").withColumn("_depth", F.col("depth") - 1)
        .join(homes.selectExpr("part", *as_parent), ["part", "_depth", "parent_x", "parent_y"])
    )
    return forest.where("kind = 'inner'").select(*columns).unionByName(orphans.select(*columns)).unionByName(edge_nodes.select(*columns))
