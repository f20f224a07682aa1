"""Stretches of text that repeat themselves, caught as they are written.

A square is a sequence of words that stands twice in a row.  Its first half
holds a whole block of a power-of-two length that begins at a multiple of
that length.  So each block, once complete, gets a catcher, which waits for
the same block among the words appended after it.  With every appended word
the catcher compares the suffix that now ends the text with its block; where
they are equal, the distance is a period, and comparing what stands before
and after both tells whether a square is there.  Squares of one period that
overlap merge into a run.

All catchers of one size advance together, over many texts at once, so a step
is one comparison of two arrays.  Words of a block are compared by a hash that
is made from those of its halves; blocks of twice the length watch for periods
twice as long, so a word takes part in about two comparisons per doubling.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.words import Words, cut_words, mix

LEAST_WORDS = 12
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_LETTERS = np.random.default_rng(20250311).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _PAIR = 0x9E3779B97F4A7C15, np.uint64(0x9FB21C651E98DF25)


def _exact(words: Words) -> np.ndarray:
    """A 64-bit hash of each word in which capitals count."""
    power = np.full(len(words.data), _BASE, np.uint64)
    power[:1] = 1
    power = np.multiply.accumulate(power)
    back = np.full(len(words.data), pow(_BASE, -1, 2**64), np.uint64)
    back[:1] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[words.data] * power)])
    return mix((total[words.end] - total[words.start]) * np.multiply.accumulate(back)[words.start])


def _watched(longest: int, least: int) -> dict[int, list[int]]:
    """The periods that blocks of each size watch for: any stretch long enough to count holds a whole block.

    A run of period p has at least ``least - p`` and at least p words that equal
    the one p further on.
    """
    out: dict[int, list[int]] = {}
    for period in range(1, longest // 2 + 1):
        alike = max(least - period, period)
        out.setdefault(1 << ((alike + 1) // 2).bit_length() - 1, []).append(period)
    return out


def _alike(sizes: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` on (or before it) equal those at ``b``, at most ``room`` and twice the largest block less one."""
    n = np.zeros(len(a), np.int64)
    for level in range(len(sizes) - 1, -1, -1):
        size, hashes = 1 << level, sizes[level]
        at = np.flatnonzero(n + size <= room)
        shift = -n[at] - size if back else n[at]
        n[at[hashes[a[at] + shift] == hashes[b[at] + shift]]] += size
    return n


def _merge(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching stretches of one period become one."""
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    apart = period * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(apart + end)
    new = np.flatnonzero(np.r_[True, (apart + start)[1:] > reach[:-1]]) if len(start) else np.zeros(0, np.int64)
    return period[new], start[new], np.maximum.reduceat(end, new) if len(new) else end


def find_runs(hashes: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run of at least ``least`` words and two periods.

    Words of text i are ``bounds[i] .. bounds[i + 1] - 1`` of ``hashes``; runs come by start, then period.
    """
    count = np.diff(bounds)
    first, end = np.repeat(bounds[:-1], count), np.repeat(bounds[1:], count)
    found = [np.zeros((3, 0), np.int64)]
    sizes = [hashes]
    for size, periods in sorted(_watched(int(count.max(initial=0)), least).items()):
        while 1 << len(sizes) <= 2 * size:
            half, last = 1 << len(sizes) - 1, sizes[-1]
            sizes.append(mix(last[: max(0, len(last) - half)] * _PAIR + last[half:]))
        blocks, here = sizes[size.bit_length() - 1], sizes[: size.bit_length() + 1]
        caught = [np.zeros((3, 0), np.int64)]
        catchers = np.arange(0, len(blocks), size)
        pending, again = 0, 0
        for period in periods:
            if period >= again:  # catchers at the end of their text are done
                catchers = catchers[catchers + period + size <= end[catchers]]
                own, again = blocks[catchers], period + max(1, size // 4)
            hit = catchers[own == blocks.take(catchers + period, mode="clip")]
            hit = hit[hit + period + size <= end[hit]]
            if len(hit):
                after = _alike(here, hit + size, hit + size + period, end[hit] - hit - size - period, back=False)
                before = _alike(here, hit, hit + period, hit - first[hit], back=True)
                square = before + size + after >= period
                caught.append(np.stack([np.full(int(square.sum()), period), (hit - before)[square], (hit + size + after)[square]]))
                pending += caught[-1].shape[1]
                if pending > 1 << 20:
                    caught, pending = [np.stack(_merge(*np.concatenate(caught, axis=1)))], 0
        found.append(np.stack(_merge(*np.concatenate(caught, axis=1))))
    period, start, stop = np.concatenate(found, axis=1)
    length = stop - start + period
    enough = (stop - start >= period) & (length >= least)
    period, start, length = period[enough], start[enough], length[enough]
    # a run also has the multiples of its period, over the same words
    order = np.lexsort((period, length, start))
    period, start, length = period[order], start[order], length[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])] if len(start) else np.zeros(0, bool)
    period, start, length = period[smallest], start[smallest], length[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _describe(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in cut_words(batch.column("text")):
                start, length, period = find_runs(_exact(words), words.bounds, least)
                change = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                of = np.searchsorted(words.bounds, start, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - words.bounds[of], length, period)], fields=list(_RUNS.value_type))
                offsets = np.searchsorted(of, np.arange(words.n + 1)).astype(np.int32)
                text_ends, texts = np.r_[words.begins[1:], len(words.data)], []
                for a, b, low, high in zip(words.begins.tolist(), text_ends.tolist(), words.bounds.tolist(), words.bounds[1:].tolist()):
                    # bytes are split at the six white-space characters that part words
                    texts.append(b" ".join(compress(words.data[a:b].tobytes().split(), kept[low:high].tolist())))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(words.first, words.n), "n_words": pa.array(np.diff(words.bounds)),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), runs), "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    return run


def periodic_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs of each of ``documents (doc_id, text)``, and its text with each run cut to one period.

    A run is a stretch of words with a smallest period q (words q apart are
    equal, capitals too) that has at least ``least_words`` words and two
    periods and can't be extended either way.  Gives ``doc_id``, ``n_words``,
    ``runs``, an array of ``(start, length, period)`` by start and period, where
    words count from 0, and ``collapsed``: the words that no run holds after its
    first period, joined by one space.

    A null, empty or blank text has no words, no runs and an empty
    ``collapsed``.  Each row is handled by itself, so repeated rows and ids give
    rows of their own and a null id stays; other columns are left out.  A task
    holds about eight bytes for each word and doubling of the length of a text.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        _describe(least_words),
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
