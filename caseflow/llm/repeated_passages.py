"""Passages that documents share, word for word or nearly so.

1. Of each window of word shingles the smallest hash is a seed, so equal runs
   of words have equal seeds.  Seeds that several documents have go to sorted
   files, with all who have them.
2. Each document looks its seeds up there, and finds all earlier documents that
   have one of the rarer ones.  A passage of nothing but common seeds is found by its
   stretches: two common seeds as far apart as those at the ends of a passage, or
   the ends of a run of words as long as the shortest passage.  Stretches with equal ends
   and the same common seeds between them are copies, so the first document with
   each different one stands for all who have it.
   Matches with one document are chained
   in the order of both texts: a Fenwick tree holds the best chain that ends
   before each place, and gaps between matches cost points.
3. Gaps within a chain and the words at its ends are aligned with the other document's
   words, which lie in mapped files as well.  Well aligned stretches with one document are
   joined to passages.

Only seeds and stretches are shuffled.  However many documents have a common line,
each of them is compared with one document for each different form of it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.mapped import BLOCKS, by_file, by_shard, keep, keep_table, mapped, mapped_table, shard_count
from caseflow.llm.shared import Scratch, run_bounds, runs
from caseflow.llm.words import PUNCTUATION, Words, cut_words, mix, shingles

#: ``at`` is a place in the words of ``file``, which holds those of many documents.
_SEED = np.dtype([("seed", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("file", "<u8")])
#: The first document with a stretch; ``ends`` tells its two ends, ``between`` the common seeds there.
_STRETCH = np.dtype([("ends", "<u8"), ("between", "<u8"), ("doc", "<i8")])
_TABLES = {"seeds": _SEED, "stretches": _STRETCH}
_TEXT = np.dtype("<u4")
#: Rows of stretches that are looked at in one go.
_BLOCK = 1 << 18
_FACTOR = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class Passages:
    """A passage has ``least`` words or more, of which ``identity`` agree with an earlier document."""

    shingle: int = 5
    window: int = 8
    least: int = 50
    identity: float = 0.8
    fragment: int = 16
    widest_gap: int = 40
    few: int = 16

    @property
    def apart(self) -> int:
        """So many words at least lie between the first and the last seed of a passage: equal words beyond them would have another."""
        return self.least - 2 * (self.window - 1) - self.shingle


def _seeds(words: Words, how: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Smallest shingle of each window, mixed so that seeds lie evenly among all numbers, and the index of its first word."""
    hashes, at = shingles(words, how.shingle)
    n = len(hashes) - how.window + 1
    if n <= 0:
        return mix(hashes), at
    least = np.lib.stride_tricks.sliding_window_view(hashes, how.window).argmin(axis=1) + np.arange(n)
    # windows that run over into the next text only add seeds; the last shingle of each text stays in
    chosen = np.unique(np.r_[least, len(hashes) - 1])
    return mix(hashes[chosen]), at[chosen]


def _collect(how: Passages, shards: int, folder: str):
    """Seeds of each batch with the documents that have them, by shard; the words go to a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            file = uuid.uuid4().int >> 64
            texts, parts, offset = [], [], 0
            for words in cut_words(batch.column("text"), PUNCTUATION):
                seed, at = _seeds(words, how)
                rows = np.zeros(len(seed), _SEED)
                rows["seed"], rows["doc"], rows["at"], rows["file"] = seed, ids[words.first + words.text[at]], at + offset, file
                parts.append(rows)
                texts.append((words.hash >> np.uint64(32)).astype(_TEXT))
                offset += len(words.hash)
            if offset:
                keep(folder, "words", *texts, mark=f"{file:016x}")
                rows = _holders(np.concatenate(parts))
                yield by_shard("", rows, rows["seed"], shards)

    return run


def _holders(rows: np.ndarray) -> np.ndarray:
    """One row for each seed and document, in that order: the first place where it stands."""
    rows = rows[np.lexsort((rows["at"], rows["doc"], rows["seed"]))]
    return rows[np.r_[True, (rows["seed"][1:] != rows["seed"][:-1]) | (rows["doc"][1:] != rows["doc"][:-1])]] if len(rows) else rows


def _firsts(rows: np.ndarray, last: bool = False) -> np.ndarray:
    """The first document for each different stretch, and the ``last`` too if asked for, in order of their ends."""
    rows = rows[np.lexsort((rows["doc"], rows["between"], rows["ends"]))]
    new = np.r_[True, (rows["ends"][1:] != rows["ends"][:-1]) | (rows["between"][1:] != rows["between"][:-1]), True][: len(rows) + 1]
    return rows[new[:-1] | (last & new[1:])]


def _several(rows: np.ndarray) -> np.ndarray:
    """Rows, sorted by their first field, whose key more than one document has."""
    bounds = run_bounds(rows[rows.dtype.names[0]])
    if not len(rows):
        return rows
    low, high = (f.reduceat(rows["doc"], bounds[:-1]) for f in (np.minimum, np.maximum))
    return rows[np.repeat(low < high, np.diff(bounds))]


def _repeated(folder: str, kind: str):
    """Write the seeds or stretches of each shard that several documents have as a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "shard"):
            shard_of = table.column("shard").to_numpy()
            for shard in np.unique(shard_of):
                blocks = table.filter(pa.array(shard_of == shard)).column("block")
                rows = np.concatenate([np.frombuffer(b.as_py(), _TABLES[kind]) for b in blocks])
                if kind == "seeds":
                    rows = _several(_holders(rows))
                else:
                    rows = _firsts(_several(rows[np.argsort(rows["ends"])]))
                    rows = rows[np.lexsort((rows["doc"], rows["ends"]))]
                file = {"shard": int(shard), "file": keep_table(folder, kind, rows), "rows": len(rows)}
                yield pa.record_batch({"file": [json.dumps(file)]})

    return run


def _held(index: dict, kind: str, key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """File by file, the numbers of those of the sorted keys that several documents have, where their rows begin and end, and the rows."""
    for name, rows, low, high in by_file(index[kind], index["shards"], key):
        known, values = mapped_table(index["folder"], name, _TABLES[kind], rows)
        first, end = np.searchsorted(known, key[low:high]), np.searchsorted(known, key[low:high], side="right")
        hit = np.flatnonzero(end > first)
        yield low + hit, first[hit], end[hit], values


def _place(values: np.ndarray, first: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The first row between ``first`` and ``end`` whose document isn't before ``doc``."""
    a, b = first.copy(), end.copy()
    while (open_ := np.flatnonzero(a < b)).size:
        middle = (a[open_] + b[open_]) // 2
        less = values["doc"][middle] < doc[open_]
        a[open_[less]], b[open_[~less]] = middle[less] + 1, middle[~less]
    return a


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``count`` numbers from each ``first`` on: which one it belongs to, and the number."""
    of = np.repeat(np.arange(len(first)), count)
    return of, np.arange(len(of)) + np.repeat(first - np.cumsum(count) + count, count)


def _distinct(partners: np.ndarray, done: np.ndarray = np.zeros((0, 2), np.int64)) -> np.ndarray:
    """Different rows of text and document, sorted, without those that are done."""
    rows, known = np.r_[done, partners], np.arange(len(done) + len(partners)) < len(done)
    order = np.lexsort((rows[:, 1], rows[:, 0]))  # stable, so what is done comes first
    rows, known = rows[order], known[order]
    return rows[np.r_[True, (np.diff(rows, axis=0) != 0).any(axis=1)][: len(rows)] & ~known]


def _links(numbers: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    link = np.zeros(len(rows), _SEED)
    for field in values.dtype.names:
        link[field] = values[field][rows]
    return numbers, link


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    parts = [(np.zeros(0, np.int64), np.zeros(0, _SEED)), *parts]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _earlier(index: dict, seed: np.ndarray, doc: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
    """For seeds in ascending order, each with its document: all earlier documents that have it, if no more than ``few`` do.

    Stretches lead to the documents that have common seeds.
    Gives the number of the seed for each link, and the link's row.
    """
    out = []
    for hit, first, end, values in _held(index, "seeds", seed):
        count = _place(values, first, end, doc[hit]) - first
        of, rows = _spread(first, np.where(end - first > few, 0, count))
        out.append(_links(hit[of], values, rows))
    return _joined(out)


def _common(index: dict, seed: np.ndarray, text: np.ndarray, partners: np.ndarray, few: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the seeds in more than ``few`` documents with the partners of their text: sorted rows of text and document."""
    out = []
    for hit, first, end, values in _held(index, "seeds", seed):
        many = end - first > few
        hit, first, end = hit[many], first[many], end[many]
        low, high = (np.searchsorted(partners[:, 0], text[hit], side=side) for side in ("left", "right"))
        of, partner = _spread(low, high - low)
        doc = partners[partner, 1]
        rows = _place(values, first[of], end[of], doc)
        same = np.flatnonzero(rows < end[of])
        same = same[values["doc"][rows[same]] == doc[same]]
        out.append(_links(hit[of[same]], values, rows[same]))
    return _joined(out)


def _stretches(index: dict, words: Words, seed: np.ndarray, at: np.ndarray, how: Passages, nearest: int, farthest: int, earlier: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches between common seeds, the sorted ones given: rows without document, the first word of each and its end.

    One kind lies between two seeds that stand so many words apart.  The other has as many
    words as the shortest passage, and equal words up to its first seed and from its last one on.
    """
    many = np.concatenate([np.zeros(0, np.int64), *(hit[end - first > how.few] for hit, first, end, _ in _held(index, "seeds", seed))])
    many = many[np.argsort(at[many])]
    seed, at = seed[many], at[many]
    text = words.text[at]
    # matches lead to the first place of a seed in the earlier document
    new = np.zeros(len(seed), bool)
    order = np.lexsort((at, text, seed))
    new[order] = np.r_[True, (np.diff(seed[order]) != 0) | (np.diff(text[order]) != 0)][: len(seed)]
    total = np.cumsum(mix(seed) * new)
    low, high = np.searchsorted(at, at + nearest), np.searchsorted(at, at + farthest, side="right")
    one, other = _spread(low, (high - low) * (new | (not earlier)))
    within = (text[one] == text[other]) & (new[other] | (not earlier)) & (seed[one] != seed[other])
    one, other = one[within], other[within]
    ends = mix(seed[one] * _FACTOR + seed[other])
    # the sum of hashes of neighbouring words tells a run of words
    run = np.cumsum(np.r_[np.uint64(0), mix(words.hash[:-1] * _FACTOR + words.hash[1:])]) if len(words.hash) else words.hash
    begin = np.arange(max(0, len(run) - how.least + 1))
    begin = begin[words.text[begin] == words.text[begin + how.least - 1]]
    a, b = np.searchsorted(at, begin), np.searchsorted(at, begin + how.least - how.shingle, side="right") - 1
    some = np.flatnonzero(a < b)
    some = some[(at[a[some]] - begin[some] < how.window) & (begin[some] + how.least - how.shingle - at[b[some]] < how.window)]
    begin, a, b = begin[some], a[some], b[some]
    whole = mix((run[at[a] + how.shingle - 1] - run[begin]) * _FACTOR + run[begin + how.least - 1] - run[at[b]])
    rows = np.zeros(len(ends) + len(whole), _STRETCH)
    rows["ends"], rows["between"] = np.r_[ends, whole], np.r_[total[other] - total[one], total[b] - total[a]]
    order = np.argsort(rows["ends"])
    return rows[order], np.r_[at[one], begin][order], np.r_[at[other] + how.shingle, begin + how.least][order]


def chains(at: np.ndarray, there: np.ndarray, size: np.ndarray, gap_cost: float = 0.05) -> list[list[int]]:
    """Matches as chains that go forward in both texts, the best chain first; each match is in one.

    A match is worth its ``size`` in words; each word of a gap, in either
    text, costs ``gap_cost``.  A Fenwick tree over the places in the other text
    gives the best chain that ends before a place.  Chains are read off by
    falling score, each back to a match that a better one has taken.
    """
    if len(at) == 1:
        return [[0]]
    places = np.unique(there + size)
    last = (np.searchsorted(places, there + size) + 1).tolist()  # where a match enters the tree
    first = np.searchsorted(places, there, side="right").tolist()  # and up to where it looks
    order = np.lexsort((there, at)).tolist()
    ends = np.argsort(at + size, kind="stable").tolist()
    begins, stops, worth = at.tolist(), (at + size).tolist(), size.tolist()
    gone, ahead = (gap_cost * (at + there)).tolist(), (gap_cost * (at + there + 2 * size)).tolist()
    n = len(places) + 1
    tree, holder = [0.0] * n, [-1] * n
    before, score = [-1] * len(begins), [0.0] * len(begins)
    e = 0
    for i in order:
        while e < len(ends) and stops[ends[e]] <= begins[i]:
            j = ends[e]
            value, k = score[j] + ahead[j], last[j]
            while k < n:
                if holder[k] < 0 or value > tree[k]:
                    tree[k], holder[k] = value, j
                k += k & -k
            e += 1
        best, from_, k = gone[i], -1, first[i]
        while k:
            if holder[k] >= 0 and tree[k] > best:
                best, from_ = tree[k], holder[k]
            k -= k & -k
        score[i], before[i] = worth[i] + best - gone[i], from_
    out, taken = [], [False] * len(begins)
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        found = []
        while i >= 0 and not taken[i]:
            taken[i] = True
            found.append(i)
            i = before[i]
        if found:
            out.append(found[::-1])
    return out


def _agreeing(a: np.ndarray, b: np.ndarray, enough: float) -> int:
    """Words that agree in the best alignment of two short runs; 0 if it can't have ``enough``."""
    x, y = a.tolist(), b.tolist()
    n, same = min(len(x), len(y)), 0
    while same < n and x[same] == y[same]:
        same += 1
    x, y, n = x[same:], y[same:], n - same
    after = 0
    while after < n and x[-1 - after] == y[-1 - after]:
        after += 1
    x, y, same = x[: len(x) - after], y[: len(y) - after], same + after
    # no alignment has more agreeing words than the runs have in common
    known = set(y)
    common = sum(word in known for word in x)
    if same + common < enough:
        return 0
    if common < 2:
        return same + common
    other, best = np.array(y), np.zeros(len(y) + 1, np.int64)
    for word in x:
        new = np.maximum(best[1:], best[:-1] + (other == word))
        best[1:] = np.maximum.accumulate(new)
    return same + int(best[-1])


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the equal beginning of two runs of one length."""
    begin, size = 0, 16
    while begin < len(a):
        differ = a[begin : begin + size] != b[begin : begin + size]
        if differ.any():
            return begin + int(differ.argmax())
        begin, size = begin + size, 4 * size
    return len(a)


def _align(own: np.ndarray, other: np.ndarray, matches: list[tuple[int, int, int]], how: Passages) -> list[tuple[int, int, int]]:
    """``begin, end, agreeing words`` in ``own`` of well aligned stretches of a chain."""
    out: list[tuple[int, int, int]] = []
    begin = end = other_end = same = 0
    for a, b, n in matches:
        if out or same:
            x, y = own[end:a], other[other_end:b]
            if max(len(x), len(y)) <= how.widest_gap:
                enough = how.identity * (a + n - begin + max(0, len(y) - len(x))) - same - n
                agree = _agreeing(x, y, enough)
                if agree >= enough:
                    same, end, other_end = same + agree + n, a + n, b + n
                    continue
            out.append((begin, end, same))
        # equal words before the first match belong to it
        back = min(a - end, b - other_end)
        back = _equal(own[a - back : a][::-1], other[b - back : b][::-1])
        begin, end, other_end, same = a - back, a + n, b + n, n + back
    more = min(len(own) - end, len(other) - other_end)
    more = _equal(own[end : end + more], other[other_end : other_end + more])
    return [*out, (begin, end + more, same + more)]


def _reach(spans: list[tuple[int, int]], more: int) -> int:
    """Length of the longest stretch that the spans cover together if each has ``more`` words at both ends."""
    longest, start, stop = 0, 0, -(1 << 62)
    for begin, end in sorted(spans):
        if begin - more > stop + 1:
            start = begin - more
        stop = max(stop, end + more)
        longest = max(longest, stop - start)
    return longest


def _with_partners(words: Words, index: dict, how: Passages, at: np.ndarray, link: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """``text, begin, end, other document, agreeing words`` of the passages that the linked seeds lead to."""
    if not len(at):
        return []
    text, doc, there, file = words.text[at], link["doc"], link["at"].astype(np.int64), link["file"]
    order = np.lexsort((at, doc, text))
    order = order[np.r_[True, (np.diff(at[order]) != 0) | (np.diff(doc[order]) != 0)]]
    at, text, doc, there, file = (x[order] for x in (at, text, doc, there, file))
    # no passage goes over a wide gap, and each has a seed near both of its ends
    group = np.cumsum(np.r_[0, (text[1:] != text[:-1]) | (doc[1:] != doc[:-1]) | (np.diff(at) > how.widest_gap + how.shingle)])
    bounds = run_bounds(group)
    wide = np.repeat(at[bounds[1:] - 1] - at[bounds[:-1]] >= how.apart, np.diff(bounds))
    at, text, doc, there, file, group = (x[wide] for x in (at, text, doc, there, file, group))
    if not len(at):
        return []
    own = (words.hash >> np.uint64(32)).astype(_TEXT)
    # matches that overlap or touch on one diagonal are one longer match
    same = (group[1:] == group[:-1]) & (at[1:] - at[:-1] == there[1:] - there[:-1]) & (at[1:] - at[:-1] <= how.shingle)
    starts = np.flatnonzero(np.r_[True, ~same])
    ends = np.r_[starts[1:], len(at)] - 1
    size = at[ends] - at[starts] + how.shingle
    at, there, text, doc, file, group = (x[starts] for x in (at, there, text, doc, file, group))
    fragments: list[tuple[int, int, int, int, int]] = []
    bounds = run_bounds(group)
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        low, high = words.bounds[text[i]], words.bounds[text[i] + 1]
        other = mapped(index["folder"], f"words-{int(file[i]):016x}", _TEXT)
        found = chains(at[i:j], there[i:j], size[i:j])
        if _reach([(int(at[i + c[0]]), int(at[i + c[-1]] + size[i + c[-1]])) for c in found], how.window - 1) < how.least:
            continue
        until = np.zeros(high - low, np.int64)  # where what is found with this document ends, for each word in it
        for best in found:
            a, b = i + best[0], i + best[-1]
            if until[max(0, at[a] - low - how.window)] >= min(high - low, at[b] + size[b] - low + how.window):
                continue  # it can't add to what a better chain has found
            if at[b] + size[b] - at[a] + 2 * how.window < how.fragment:
                continue
            # the owner's text may end within these words, but then so does the agreement of the seeds
            first = max(0, int(there[a]) - int(at[a] - low))
            last = min(len(other), int(there[b]) + int(high - at[b]))
            matches = [(int(at[i + m] - low), int(there[i + m]) - first, int(size[i + m])) for m in best]
            for begin, end, agree in _align(own[low:high], other[first:last], matches, how):
                if end - begin >= how.fragment:
                    until[begin:end] = np.maximum(until[begin:end], end)
                    fragments.append((int(text[i]), int(doc[i]), begin, end, agree))
    fragments.sort()
    joined: list[list[int]] = []
    for t, other_doc, begin, end, agree in fragments:
        if joined and joined[-1][:2] == [t, other_doc] and begin <= joined[-1][3] + 1:
            if end > joined[-1][3]:
                joined[-1][4] += min(agree, end - joined[-1][3])
                joined[-1][3] = end
        else:
            joined.append([t, other_doc, begin, end, agree])
    return [(t, begin, end, d, agree) for t, d, begin, end, agree in joined if end - begin >= how.least]


def _passages(words: Words, ids: np.ndarray, index: dict, how: Passages) -> list[tuple[int, int, int, int, int]]:
    """``text, first word, end, other document, agreeing words`` of each repeated passage, in order.

    Passages may overlap where they come from different documents, but none lies within another.
    """
    seed, at = _seeds(words, how)
    order = np.argsort(seed)
    seed, at = seed[order], at[order]
    texts = words.text[at]

    def compare(of: np.ndarray, link: np.ndarray, partners: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        more, common = _common(index, seed, texts, _distinct(partners), how.few)
        return _with_partners(words, index, how, at[np.r_[of, more]], np.r_[link, common])

    of, link = _earlier(index, seed, ids[words.first + texts], how.few)
    found = compare(of, link, np.c_[texts[of], link["doc"]])
    # what is left are passages of nothing but common seeds
    until = np.zeros(len(words.hash), np.int64)

    def cover(passages: list[tuple[int, int, int, int, int]]) -> None:
        for t, begin, end, _, _ in passages:
            low = words.bounds[t]
            until[low + begin : low + end] = np.maximum(until[low + begin : low + end], low + end)

    cover(found)
    rows, begin, end = _stretches(index, words, seed, at, how, how.apart, how.apart + how.widest_gap + how.shingle, earlier=False)
    left = np.flatnonzero(until[begin] < end)
    key, begin, end = rows["ends"][left], begin[left], end[left]
    text = words.text[begin]
    held = []
    for hit, first, last, values in _held(index, "stretches", key):
        held.append((hit, first, _place(values, first, last, ids[words.first + text[hit]]), values))
    done, size = _distinct(np.c_[texts[of], link["doc"]]), 1
    while held:
        new, more = [], []
        for hit, first, last, values in held:
            # a stretch within a passage needs no other partner
            still = (first < last) & (until[begin[hit]] < end[hit])
            if still.any():
                hit, first, last = hit[still], first[still], last[still]
                of, rows = _spread(first, np.minimum(last - first, size))
                new.append(_distinct(np.c_[text[hit[of]], values["doc"][rows]]))
                more.append((hit, first + size, last, values))
        if new:
            partners = _distinct(np.concatenate(new), done)
            passages = compare(*_joined([]), partners)
            cover(passages)
            found += passages
            done = np.concatenate([done, partners])
        held = more
        size = max(1, min(2 * size, _BLOCK // max(1, sum(len(hit) for hit, *_ in held))))
    out: list[tuple[int, int, int, int, int]] = []
    for t, begin, end, other_doc, agree in sorted(found, key=lambda p: (p[0], p[1], -p[2], p[3])):
        if not (out and out[-1][0] == t and end <= out[-1][2]):
            out.append((t, begin, end, other_doc, agree))
    return out


def _collect_stretches(how: Passages, index: dict):
    """Different stretches between common seeds in each batch, with their first documents, by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in cut_words(batch.column("text"), PUNCTUATION):
                seed, at = _seeds(words, how)
                order = np.argsort(seed)
                # words may be missing or added between them, as many as the identity allows
                nearest, farthest = int(how.apart * how.identity) - how.shingle, int((how.apart + how.widest_gap + how.shingle) / how.identity)
                rows, begin, _ = _stretches(index, words, seed[order], at[order], how, nearest, farthest, earlier=True)
                rows["doc"] = ids[words.first + words.text[begin]]
                # the last document tells whether there are several
                rows = _firsts(rows, last=True)
                yield by_shard("", rows, rows["ends"], index["shards"])

    return run


def index_seeds(spark: SparkSession, documents: DataFrame, how: Passages = Passages(), shard_bytes: int = 32 << 20) -> dict:
    """Files of all seeds that several of ``documents (doc_id, text)`` have; gives their description."""
    scratch = Scratch(spark, "passages")
    folder = scratch.path("files")
    shards = shard_count(documents, shard_bytes)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    index = {"folder": folder, "shards": shards}
    for kind, collect in (("seeds", _collect(how, shards, folder)), ("stretches", _collect_stretches(how, index))):
        rows = texts.mapInArrow(collect, BLOCKS).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_repeated(folder, kind), "file string")
        found = [json.loads(r.file) for r in scratch.save(rows, kind).collect()]
        index[kind] = {f["shard"]: (f["file"], f["rows"]) for f in found}
    return index


def repeated_passages(spark: SparkSession, documents: DataFrame, how: Passages = Passages()) -> DataFrame:
    """``doc_id, other_id, first_word, n_words, agreeing`` of each passage that an earlier document has too.

    ``other_id`` is one that has all of it; the first document with a passage
    has no row for it.  Two passages of a document may overlap if different
    documents have them.  Words are runs of letters and
    digits, A-Z as a-z.  Repeats within one document don't count.  Null, empty and
    short texts have no passages; ``doc_id`` identifies a text.
    """
    index = index_seeds(spark, documents, how)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in cut_words(batch.column("text"), PUNCTUATION):
                rows = [(int(ids[words.first + t]), owner, begin, end - begin, agree) for t, begin, end, owner, agree in _passages(words, ids, index, how)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "other_id", "first_word", "n_words", "agreeing"])

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, other_id long, first_word long, n_words long, agreeing long")


def without_repeats(spark: SparkSession, documents: DataFrame, how: Passages = Passages()) -> DataFrame:
    """``documents`` with every passage cut from ``text`` that an earlier document has too.

    Rows, order of columns and all other values stay; a text that is nothing
    but repeats becomes empty.
    """
    index = index_seeds(spark, documents, how)
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-(2**63)).to_numpy()
            texts = batch.column("text").to_pylist()
            for words in cut_words(batch.column("text"), PUNCTUATION):
                starts = np.searchsorted(words.text, np.arange(words.n))
                cuts: dict[int, list[tuple[int, int]]] = {}
                for t, begin, end, _, _ in _passages(words, ids, index, how):
                    cuts.setdefault(t, []).append((int(words.start[starts[t] + begin]), int(words.end[starts[t] + end - 1])))
                for t, spans in cuts.items():
                    raw = texts[words.first + t].encode()
                    zero = int(words.begins[t])
                    kept, at = [], 0
                    for begin, end in spans:
                        kept.append(raw[at : max(at, begin - zero)])
                        at = end - zero
                    texts[words.first + t] = b"".join([*kept, raw[at:]]).decode().strip()
            columns = list(batch.columns)
            columns[place] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)
