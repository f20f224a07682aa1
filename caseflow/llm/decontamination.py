"""Benchmark passages in documents, found by their template.

Numbers, names and units become typed placeholders, so a question whose values
were changed keeps its template.  Windows of template words are joined by hash;
the values behind the placeholders must then map consistently, as they do when
one set of values was put in place of another.  Items with few such windows are
also compared by the words themselves, so that plain copies are always found.

Few document windows occur in a benchmark.  A Bloom filter of fixed size, made
from the benchmark and sent to every task, drops most others before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, Words, cut_words, mix, shingles, word_hash

UNITS = (
    "percent cent cents dollar dollars euro euros pound pounds mm cm m km inch inches foot feet yard yards mile miles "
    "mg g kg ounce ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years kmh mph degrees"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(0xA24BAED4963EE407 + k) for k in range(3))
_SHIFTS = (0, 24, 40)
_FIRST_UPPER = np.array([65 <= b < 91 for b in range(256)])
_LOWER = np.array([97 <= b < 123 or b >= 128 for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_STOPS = np.array([chr(b) in ".!?:;|\"\n\r" for b in range(256)])


@dataclass(frozen=True)
class Templates:
    """``window`` template words are compared at once, ``literal`` of them at least no placeholders.

    A document holds an item if ``runs`` of the item's windows, or half of them
    if it has fewer than twice as many, are found in it.  ``filter_bits`` is a
    power of two up to 2**24.
    """

    window: int = 8
    literal: int = 5
    runs: int = 6
    consistent: float = 0.5
    filter_bits: int = 1 << 23


def canonical(words: Words, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template word for each word, and whether it is a placeholder.

    A word that begins with a digit is a number, one of the unit words after a
    number is a unit, and a capitalised word that begins no sentence is a name.
    """
    data, start = words.data, words.start
    number = _DIGIT[data[start]]
    after_number = np.r_[False, number[:-1]]
    unit = after_number & np.isin(words.hash, units)
    # what stands between a word and the one before it: the last byte that isn't a space tells
    stops = np.cumsum(np.r_[0, _STOPS[data]])
    previous_end = np.r_[0, words.end[:-1]]
    begins = (stops[start] > stops[previous_end]) | np.r_[True, words.text[1:] != words.text[:-1]][: len(start)]
    second = data[np.minimum(start + 1, len(data) - 1)]
    name = _FIRST_UPPER[data[start]] & _LOWER[second] & (words.end - start > 1) & ~begins
    out = words.hash.copy()
    out[name], out[unit], out[number] = _NAME, _UNIT, _NUMBER
    return out, number | unit | name


def _windows(how: Templates, bits: np.ndarray | None, lengths: Iterable[int]):
    """``id, window, at, literal, slots`` of each window of a text, by the filter if there is one.

    Windows of template words have ``literal`` 0.  Those of the words themselves
    have their length there: ``lengths`` are looked for in documents; without a
    filter, they are made for texts with too few template windows to go by.
    """
    units = np.array([word_hash(u) for u in UNITS], np.uint64)

    def known(hashed: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashed), bool)
        for shift in _SHIFTS if bits is not None else ():
            out &= bits[(hashed >> np.uint64(shift)) & np.uint64(len(bits) - 1)]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in cut_words(batch.column(1), PUNCTUATION):

                def rows(at: np.ndarray, hashed: np.ndarray, literal: int, slots: list) -> pa.RecordBatch:
                    return pa.record_batch({
                        "id": batch.column(0).take(pa.array(words.first + words.text[at])), "window": hashed.view(np.int64),
                        "at": at - words.bounds[words.text[at]], "literal": np.full(len(at), literal, np.int32), "slots": pa.array(slots, pa.list_(pa.int64())),
                    })

                n = len(words.hash) - how.window + 1
                at = np.zeros(0, np.int64)
                if n > 0:
                    template, slot = canonical(words, units)
                    hashed = template[:n].copy()
                    for k in range(1, how.window):
                        hashed = hashed * np.uint64(0x9FB21C651E98DF25) + template[k : n + k]
                    hashed = mix(hashed)
                    filled = np.cumsum(np.r_[0, slot])
                    fits = (words.text[:n] == words.text[how.window - 1 :]) & (filled[how.window :] - filled[:n] <= how.window - how.literal)
                    at = np.flatnonzero(fits & known(hashed))
                    yield rows(at, hashed[at], 0, [words.hash[i : i + how.window][slot[i : i + how.window]].view(np.int64) for i in at])
                few = np.bincount(words.text[at], minlength=words.n) < how.runs
                own = np.where(few, np.minimum(np.diff(words.bounds), how.window), 0)
                for length in lengths:
                    hashed, at = shingles(words, length)
                    hashed = mix(hashed + np.uint64(length))  # apart from template windows without placeholders
                    kept = np.flatnonzero(known(hashed) if bits is not None else own[words.text[at]] == length)
                    if length < how.window:  # a whole item: where else the text has it adds nothing
                        kept = kept[np.unique(np.c_[words.text[at[kept]].astype(np.uint64), hashed[kept]], axis=0, return_index=True)[1]]
                    yield rows(at[kept], hashed[kept], length, [[]] * len(kept))

    return run


def _filter(windows: DataFrame, size: int) -> tuple[np.ndarray, list[int]]:
    """A Bloom filter of ``size`` bits over the windows, and the lengths of literal ones; what comes to the driver has that bound."""
    places = [F.shiftrightunsigned("window", shift).bitwiseAND(size - 1) for shift in _SHIFTS]
    found = windows.select(F.explode(F.array(*places, F.col("literal") + size)).alias("place")).distinct().collect()
    bits = np.zeros(size, bool)
    bits[[r.place for r in found if r.place < size]] = True
    return bits, sorted(r.place - size for r in found if r.place > size)


def _places() -> Column:
    """The parts of a document that a hit counts for, each judged by itself.

    Hits of one copy of an item lie at one distance from the item's own places,
    or at near ones where values of more or fewer words were put in.  Copies
    side by side are as far apart as the item is long, so of two overlapping
    ranges of that length one holds a copy without its neighbours.  The whole
    document counts too, for items that it holds in scattered pieces.
    """
    distance = F.col("at") - F.col("item_at")
    lengths = distance / F.col("words")
    places = [F.lit(0), distance, F.floor(lengths), F.floor(lengths + 0.5)]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), place.cast("long").alias("at")) for kind, place in enumerate(places)])


def find_leaks(documents: DataFrame, benchmark: DataFrame, how: Templates = Templates()) -> DataFrame:
    """``doc_id, item_id, windows, share, consistency`` of benchmark items found in documents.

    ``documents`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``.
    ``windows`` counts the item's windows found in the best copy of it, ``share``
    is their part of all the item has, and ``consistency`` that of its values
    which became one value each there (1 without values).  Items that are short,
    or mostly numbers and names, are also looked for word by word; one shorter
    than a window is found where a document has all its words in a row, be it a
    single common word.  Null and empty texts hold nothing.
    Rows that repeat an id count as one text.
    """
    shape = "id long, window long, at long, literal int, slots array<long>"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(_windows(how, None, range(1, how.window + 1)), shape)
    items = items.withColumnsRenamed({"id": "item_id", "at": "item_at", "slots": "item_slots"})
    width = F.when(F.col("literal") == 0, how.window).otherwise(F.col("literal"))
    sizes = items.groupBy("item_id", "literal").agg(F.countDistinct("window").alias("all"), F.max(F.col("item_at") + width).alias("words"))
    bits, lengths = _filter(items, how.filter_bits)
    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_windows(how, bits, lengths), shape).withColumnRenamed("id", "doc_id")
    hits = found.join(items.join(sizes, ["item_id", "literal"]), ["window", "literal"]).withColumn("place", F.explode(_places()))
    key = ["doc_id", "item_id", "literal", "all", "place"]
    values = (
        hits.select(*key, F.explode(F.arrays_zip("item_slots", "slots")).alias("v"))
        .groupBy(*key, F.col("v.item_slots").alias("old")).agg((F.min("v.slots") == F.max("v.slots")).cast("double").alias("one"))
        .groupBy(*key).agg(F.avg("one").alias("consistency"))
    )
    best = (
        hits.groupBy(*key).agg(F.countDistinct("window").alias("windows"))
        .where(F.col("windows") >= F.least(F.lit(how.runs), F.ceil(F.col("all") / 2)))
        .join(values, key, "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= how.consistent)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("windows", "consistency", "all")).alias("best"))
    )
    return best.select("doc_id", "item_id", "best.windows", (F.col("best.windows") / F.col("best.all")).alias("share"), "best.consistency")
