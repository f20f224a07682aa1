"""Interpolated modified Kneser-Ney model of word pairs, counted in Spark and read from mapped files.

Counting never moves single pairs: tasks pack their distinct pairs into blocks
by shard, so a word that follows everything costs no more than others.  A
shard becomes a file of sorted hashes with their counts; statistics of each
word (how often, after how many words, before how many) become another set of
such files.  Scoring tasks map the files into memory and look pairs up in sorted
order, so the model may be larger than any worker's memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.mapped import BLOCKS, keep_table, look_up, shard_count
from caseflow.llm.shared import Scratch, runs
from caseflow.llm.words import Words, cut_words, mix

_BEGIN, _END = np.uint64(0x5DEECE66D1234567), np.uint64(0xB5026F5AA96619E9)
#: In the file of a shard; what doesn't fit in 32 bits stands in the model's description.
_COUNT = np.dtype([("hash", "<u8"), ("n", "<u4")])
_MOST = 2**32 - 1
#: count as a word; count as one before another, of these once, twice, more often; number of words it follows
_STATS = ("n", "total", "once", "twice", "more", "follows")
_WORD = np.dtype([("hash", "<u8"), *((name, "<i8") for name in _STATS)])
#: What one shard of pairs knows of a word, as the first of a pair and as the second.
_PARTS = {"first": ("total", "once", "twice", "more"), "second": ("n", "follows")}


def _blocks(kind: str, by: np.ndarray, shards: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of 64-bit columns, one block for each shard by the leading bits of ``by``.

    A block holds one column after the other, ordered by the first, so equal
    words and the high bytes of small counts take next to no room once Spark
    compresses them.
    """
    shard = by >> np.uint64(65 - shards.bit_length()) if shards > 1 else np.zeros(len(by), np.uint64)
    order = np.argsort((shard << np.uint64(48)) | (columns[0] >> np.uint64(16)))
    shard = shard[order]
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.zeros(0, np.int64)
    columns = [c[order] for c in columns]
    blocks = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(starts, [*starts[1:], len(shard)])]
    return pa.record_batch({
        "shard": pa.array(shard[starts].astype(np.int32)), "kind": pa.array([kind] * len(starts), pa.string()), "block": pa.array(blocks, pa.binary()),
    })


def _columns(blocks: Iterable[pa.BinaryScalar], n: int) -> np.ndarray:
    """The ``n`` columns of all blocks, one below the other."""
    parts = [np.frombuffer(b.as_py(), np.uint64).reshape(n, -1) for b in blocks]
    return np.concatenate(parts, axis=1) if parts else np.zeros((n, 0), np.uint64)


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts (words and one end each), the token before each, and where texts begin."""
    begins = words.bounds[:-1] + np.arange(words.n)
    tokens = np.empty(len(words.hash) + words.n, np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[words.bounds[1:] + np.arange(words.n)] = True
    tokens[is_end], tokens[~is_end] = _END, words.hash
    before = np.empty_like(tokens)
    before[1:], before[begins] = tokens[:-1], _BEGIN
    return tokens, before, begins


def _pair_hash(before: np.ndarray, word: np.ndarray, shards: int = 1) -> np.ndarray:
    """A hash of each pair whose leading bits, which name its shard, keep the pairs of one first word together.

    With n shards, the pairs of a word lie in about the square root of n of them:
    few enough that little is said twice of the word, and enough for a word that
    stands before all others.
    """
    pair = mix(before * np.uint64(0x9FB21C651E98DF25) + word)
    if shards == 1:
        return pair
    shift = np.uint64(64 - shards.bit_length() // 2)
    lead = mix(before * np.uint64(0xD6E8FEB86659FD93) + (word >> shift))
    return (lead & np.uint64(0xFFFF << 48)) | (pair >> np.uint64(16))


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return (order[starts], keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values))


def _distinct(shards: int, before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs: hash, first word, second word and count."""
    first, pair, n = _summed(_pair_hash(before, word, shards), n)
    return pair, before[first], word[first], n


def _count_pairs(shards: int):
    def merged(held: list[np.ndarray]) -> pa.RecordBatch:
        pair, *columns = _distinct(shards, *np.concatenate(held, axis=1))
        return _blocks("pairs", pair, shards, *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in cut_words(batch.column("text")):
                tokens, before, _ = _sequence(words)
                held.append(np.stack(_distinct(shards, before, tokens, np.ones(len(tokens), np.uint64))[1:]))
                size += held[-1].shape[1]
                if size > 2_000_000:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    return run


def _spectrum(n: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


def _store_pairs(folder: str, shards: int):
    """Write each shard's pairs as a file; gives the file's description and what the shard knows of single words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "shard"):
            shard_of = table.column("shard").to_numpy()
            for shard in np.unique(shard_of):
                pair, before, word, n = _distinct(shards, *_columns(table.filter(pa.array(shard_of == shard)).column("block"), 3))
                out = np.empty(len(pair), _COUNT)
                out["hash"], out["n"] = pair, np.minimum(n, np.uint64(_MOST))
                large = n >= _MOST
                file = {
                    "kind": "pairs", "shard": int(shard), "file": keep_table(folder, "pairs", out), "rows": len(out), "spectrum": _spectrum(n),
                    "large": [[int(a), int(b)] for a, b in zip(pair[large], n[large])],
                }
                yield pa.record_batch({"shard": pa.array([int(shard)], pa.int32()), "kind": ["file"], "block": pa.array([json.dumps(file).encode()])})
                for kind, by, values in (
                    ("first", before, (n, n == 1, n == 2, n > 2)), ("second", word, (n, np.ones(len(n), bool)))
                ):
                    _, found, *sums = _summed(by, *(v.astype(np.uint64) for v in values))
                    yield _blocks(kind, found, shards, found, *sums)

    return run


def _store_words(folder: str):
    """Write the sums over all shards of pairs for each shard of words; gives the descriptions of all files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "shard"):
            shard_of = table.column("shard").to_numpy()
            for shard in np.unique(shard_of):
                part = table.filter(pa.array(shard_of == shard))
                blocks = {kind: [b for k, b in zip(part.column("kind").to_pylist(), part.column("block")) if k == kind] for kind in ("file", *_PARTS)}
                sums = {}
                for kind, names in _PARTS.items():
                    found, *values = _columns(blocks[kind], 1 + len(names))
                    _, *sums[kind] = _summed(found, *values)
                words = np.union1d(sums["first"][0], sums["second"][0])
                out = np.zeros(len(words), _WORD)
                out["hash"] = words
                for kind, (found, *totals) in sums.items():
                    for name, total in zip(_PARTS[kind], totals):
                        out[name][np.searchsorted(words, found)] = total
                known = out["n"] > 0
                file = {
                    "kind": "words", "shard": int(shard), "file": keep_table(folder, "words", out), "rows": len(out), "spectrum": _spectrum(out["follows"]),
                    "tokens": int(out["n"].sum()), "vocabulary": int(known.sum()), "pairs": int(out["follows"].sum()),
                    "follows": [int((out["follows"] == 1).sum()), int((out["follows"] == 2).sum()), int((out["follows"] > 2).sum())],
                }
                yield pa.record_batch({"file": [*(b.as_py().decode() for b in blocks["file"]), json.dumps(file)]})

    return run


def _discounts(spectrum: np.ndarray) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many counts are 1 to 4 (add one where a small corpus has none)."""
    n1, n2, n3, n4 = np.maximum(spectrum, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return [float(min(max(d, 0.05), k)) for k, d in zip((0.95, 1.9, 2.9), (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]


def train(spark: SparkSession, texts: DataFrame, shard_bytes: int = 8 << 20) -> dict:
    """Count ``texts (text)`` and write the model's files; gives its description, a small dictionary.

    Tokens are words, with A-Z as a-z, and one end for each text; a null text
    has only its end.  A shard holds about ``shard_bytes`` of input, so
    a task's memory doesn't grow with the corpus.
    """
    scratch = Scratch(spark, "language-model")
    folder = scratch.path("files")
    shards = shard_count(texts, shard_bytes)
    by_shard = lambda blocks: blocks.repartition(shards, "shard").sortWithinPartitions("shard")
    counted = texts.select("text").mapInArrow(_count_pairs(shards), BLOCKS)
    stored = by_shard(counted).mapInArrow(_store_pairs(folder, shards), BLOCKS)
    files = [json.loads(r.file) for r in scratch.save(by_shard(stored).mapInArrow(_store_words(folder), "file string"), "files").collect()]
    pairs, words = ([f for f in files if f["kind"] == kind] for kind in ("pairs", "words"))
    total = lambda name, files: np.sum([f[name] for f in files], axis=0) if files else np.zeros(4)
    return {
        "folder": folder, "shards": shards,
        "pairs": {f["shard"]: (f["file"], f["rows"]) for f in pairs}, "words": {f["shard"]: (f["file"], f["rows"]) for f in words},
        "discounts": _discounts(total("spectrum", pairs)), "lower_discounts": _discounts(total("spectrum", words)),
        "tokens": sum(f["tokens"] for f in words), "vocabulary": sum(f["vocabulary"] for f in words),
        "large": sorted(row for f in pairs for row in f["large"]),
        "distinct_pairs": sum(f["pairs"] for f in words), "follows": [int(x) for x in total("follows", words)[:3]],
    }


def _find(model: dict, kind: str, keys: np.ndarray) -> np.ndarray:
    """The stored row of each key (keys are sorted and distinct), zeros where there is none."""
    return look_up(model["folder"], model[kind], model["shards"], keys, _COUNT if kind == "pairs" else _WORD)


def _off(n: np.ndarray, discounts: list[float]) -> np.ndarray:
    return np.select([n == 0, n == 1, n == 2], [0.0, discounts[0], discounts[1]], discounts[2])


def _log_probabilities(model: dict, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each token's probability after the one before it, and its count in training."""
    distinct, at = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    stats = _find(model, "words", distinct)
    word, context = stats[at[: len(tokens)]], stats[at[len(tokens) :]]
    pairs, at = np.unique(_pair_hash(before, tokens, model["shards"]), return_inverse=True)
    n = _find(model, "pairs", pairs)["n"].astype(float)
    for pair, count in model["large"]:
        n[pairs == pair] = count
    n = n[at]
    uniform = 1 / (model["vocabulary"] + 1)
    if model["distinct_pairs"]:
        d = model["lower_discounts"]
        spare = sum(a * b for a, b in zip(d, model["follows"])) / model["distinct_pairs"]
        lower = (word["follows"] - _off(word["follows"], d)) / model["distinct_pairs"] + spare * uniform
    else:
        lower = np.full(len(tokens), uniform)
    d = model["discounts"]
    total = np.maximum(context["total"], 1)
    spare = np.where(context["total"] > 0, (d[0] * context["once"] + d[1] * context["twice"] + d[2] * context["more"]) / total, 1.0)
    return np.log10((n - _off(n, d)) / total + spare * lower), word["n"]


def _score(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.log10(model["tokens"] + model["vocabulary"] + 1)
        for batch in batches:
            for words in cut_words(batch.column("text")):
                tokens, before, begins = _sequence(words)
                logs, seen = _log_probabilities(model, before, tokens)
                sums = lambda values: np.add.reduceat(values, begins)
                part = pa.Table.from_batches([batch.slice(words.first, words.n)]).drop_columns(["text"])
                for name, values in {
                    "n_tokens": np.diff(np.r_[begins, len(tokens)]), "n_known": sums((seen > 0).astype(np.int64)),
                    "train_tokens": np.full(words.n, model["tokens"], np.int64),
                    "base_score": sums(np.log10(seen + 1.0) - floor), "score": sums(logs),
                }.items():
                    part = part.append_column(name, pa.array(values))
                yield from part.to_batches()

    return run


def score(texts: DataFrame, model: dict) -> DataFrame:
    """``texts`` with its ``text`` replaced by the token counts and log10 probability of each.

    ``base_score`` is that of single words with one added to each count, for
    comparison; perplexity is ``10 ** (-score / n_tokens)``.
    """
    kept = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes if name != "text")
    return texts.mapInArrow(
        _score(model), f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_held_out(spark: SparkSession, documents: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """Score every row of ``documents (doc_id, text)`` by a model of those that ``held_out(doc_id)`` doesn't name."""
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score(rows, train(spark, rows.where("not held_out").select("text")))
