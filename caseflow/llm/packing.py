"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents above the capacity are cut into full pieces after a shorter first
one.  Pieces are dealt at random into groups of some ten thousand; within a
group, pieces above a third of the capacity, of which a sequence holds two at
most, are matched greedily, the longest with the longest that still fits.
Shorter ones then go, longest first, where they leave the smallest gap.  A
group leaves about one sequence part-filled, so the total stays within a
fraction of a per mille of what one packing of everything would need.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import Scratch, run_bounds, runs

#: How the vocabulary's texts are split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def _pieces(ranks: bytes, capacity: int, terminator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode(text.as_py() or "", allowed_special="all", disallowed_special=())
                ids = np.array([*ids, terminator], "<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = 2048, terminator: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of ``documents (doc_id, text)``.

    ``ranks`` is the content of a rank file (base64 token and rank on each
    line).  Each text is followed by the ``terminator``; a null text is empty
    and so has that one id.  Only texts above ``capacity`` ids are cut, into
    pieces of exactly that length after a first one of what is left over.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _pieces(ranks, capacity, terminator), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length: large ones matched in pairs, small ones best-fit."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    there = sum(1 << n for n in range(capacity + 1) if waiting[n])  # bit n: a piece of length n waits
    small = (1 << (capacity // 3 + 1)) - 1
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_, sequences = 0, 0  # bit g: a sequence has a gap of g

    def take(n: int) -> int:
        nonlocal there
        i = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
        return i

    while there & ~small:
        n = there.bit_length() - 1
        place[take(n)] = sequences
        gap = capacity - n
        fits = there & ~small & ((1 << (gap + 1)) - 1)
        if fits:
            m = fits.bit_length() - 1
            i = take(m)
            place[i], offset[i] = sequences, n
            gap -= m
        gaps[gap].append(sequences)
        open_ |= 1 << gap
        sequences += 1
    while there:
        n = there.bit_length() - 1
        i = take(n)
        wide = open_ >> n
        if wide:
            gap = n + (wide & -wide).bit_length() - 1
            at = gaps[gap].pop()
            if not gaps[gap]:
                open_ ^= 1 << gap
        else:
            gap, at, sequences = capacity, sequences, sequences + 1
        place[i], offset[i] = at, capacity - gap
        gaps[gap - n].append(at)
        open_ |= 1 << (gap - n)
    return place, offset


def _place(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in runs(batches, "packed_with"):
            group, lengths = table.column("packed_with").to_numpy(), table.column("length").to_numpy()
            begins = run_bounds(group)
            placed = [pack_lengths(lengths[i:j], capacity) for i, j in zip(begins, begins[1:])]
            at = np.concatenate([p for p, _ in placed]) + (group << 32)
            table = table.drop_columns(["packed_with"]).append_column("sequence_id", pa.array(at))
            yield from table.append_column("offset", pa.array(np.concatenate([o for _, o in placed]))).to_batches()

    return run


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048, group_size: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    besides any other columns but those two.  Equal rows are packed as often as they occur.  Lengths
    above the capacity are an error.  An empty table gives an empty one.
    """
    pieces = Scratch(spark, "packing").save(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / group_size))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (
        pieces.withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .repartition("packed_with").sortWithinPartitions("packed_with")
        .mapInArrow(_place(capacity), f"{kinds}, sequence_id long, offset long")
    )
