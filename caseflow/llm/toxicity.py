"""Toxicity of texts, also where words are disguised.

Disguised words (leetspeak, letters set apart, letters repeated) go through a
noisy channel backwards: each character opens a lattice of letters it may stand
for, and Viterbi decoding picks the likeliest path under a character model.
The restored words and the plain ones are then looked up in a lexicon of words
that, in labelled texts, occur almost only in toxic ones.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PUNCTUATION, Words, cut_words, word_hash

#: Letters that a character may stand for in leetspeak.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}


@dataclass(frozen=True)
class Evidence:
    """Bounds of what is learned: labelled texts read, words the character model sees, least share of a lexicon word."""

    sample: int = 20_000
    model_words: int = 20_000
    least: float = 0.25
    base: float = 0.02


@dataclass
class Characters:
    """Trigram model of the letters in words, with the spelling of disguises as its channel."""

    counts: dict[str, dict[str, float]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(float)))

    def learn(self, word: str, weight: float) -> None:
        padded = f"^^{word}$"
        for i in range(2, len(padded)):
            for context in (padded[i - 2 : i], padded[i - 1 : i], ""):
                self.counts[context][padded[i]] += weight
                self.counts[context]["sum"] += weight

    def log_probability(self, context: str, letter: str) -> float:
        p = 0.01
        for c in ("", context[-1:], context):
            if seen := self.counts.get(c):
                p = (seen.get(letter, 0.0) + 2 * p) / (seen["sum"] + 2)
        return math.log(p)

    def restore(self, text: str, whole: bool = False) -> str:
        """The likeliest word behind a disguised one (lower case); with ``whole`` no character that has a letter is dropped."""
        paths = {"^^": (0.0, "")}
        previous = ""
        for character in text:
            options = [(letter, -0.5) for letter in LEET.get(character, "")]
            if character.isalpha():
                options.append((character, 0.0))
                if character == previous:
                    options = [("", -0.1), (character, -1.0)]
            elif not options or not character.isdigit():
                options.append(("", -1.0 if options else -0.1))
            elif character == previous:
                options.append(("", -0.1))
            if whole:
                options = [option for option in options if option[0]] or options
            previous = character
            new: dict[str, tuple[float, str]] = {}
            for context, (score, word) in paths.items():
                for letter, cost in options:
                    s = score + cost + (self.log_probability(context, letter) if letter else 0.0)
                    to = (context + letter)[-2:]
                    if to not in new or s > new[to][0]:
                        new[to] = (s, word + letter)
            paths = new
        return max((score + self.log_probability(context, "$"), word) for context, (score, word) in paths.items())[1]


@dataclass
class Lexicon:
    shares: dict[str, float]  # of each word: the share of toxic texts among those that have it, at least
    characters: Characters
    base: float
    plain: frozenset[str] = frozenset()  # words that mostly stand in texts that aren't toxic


_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_MARK = PUNCTUATION.copy()
_MARK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LEET_MARK = np.array([chr(b) in LEET and not chr(b).isalnum() and b < 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)
#: Longer words are keys or encoded data, and no evidence.
_LONGEST = 40
_AROUND = ".,;:!?\"'()[]*%&#"
_REPEATED, _TWICE = re.compile(r"(.)\1{2,}", re.S), re.compile(r"(.)\1+", re.S)


def _sizes(words: Words) -> np.ndarray:
    """Characters in each word."""
    begun = np.cumsum(np.r_[0, (words.data & 0xC0) != 0x80])
    return begun[words.end] - begun[words.start]


def disguised(words: Words) -> np.ndarray:
    """Index of each word that may be a disguise, of words parted by white space.

    They have a leetspeak symbol, a digit beside a letter, a mark before a
    letter, or a letter twice in a row.
    """
    data = words.data
    if not len(words.start):
        return np.zeros(0, np.int64)
    a, b = data[:-1], data[1:]
    turns = _LEET_MARK[data]
    opening = np.zeros(len(data), bool)
    opening[words.start] = True
    lower = _LOWER[data]
    turns[:-1] |= (_DIGIT[a] & _LETTER[b]) | (_LETTER[a] & _DIGIT[b]) | (_MARK[a] & _LETTER[b] & ~opening[:-1])
    turns[:-1] |= _LETTER[a] & (a < 128) & (lower[:-1] == lower[1:])
    if (data >= 128).any():
        for symbol in (c.encode() for c in LEET if ord(c) >= 128):
            n = len(data) - len(symbol) + 1
            turns[: max(n, 0)] |= np.logical_and.reduce([data[k : n + k] == byte for k, byte in enumerate(symbol)])
        for size, least, most in ((2, 0xC3, 0xE0), (3, 0xE0, 0xF0)):  # letters of so many bytes
            if (n := len(data) - 2 * size + 1) > 0:
                twice = (data[:n] >= least) & (data[:n] < most)
                for k in range(size):
                    twice &= data[k : n + k] == data[k + size : n + k + size]
                turns[:n] |= twice
    return np.unique(np.searchsorted(words.start, np.flatnonzero(turns), side="right") - 1)


def set_apart(words: Words) -> list[tuple[int, str]]:
    """Text index and letters of each row of four or more single characters in one text."""
    out = []
    single = (_sizes(words) == 1).astype(np.int8)
    edges = np.flatnonzero(np.diff(np.r_[0, single, 0]))
    for i, j in zip(edges[::2], edges[1::2]):
        if j - i >= 4:
            for t in np.unique(words.text[i:j]):
                own = np.arange(i, j)[words.text[i:j] == t]
                if len(own) >= 4:
                    out.append((int(t), b"".join(words.data[words.start[k] : words.end[k]].tobytes() for k in own).decode("utf-8", "replace").lower()))
    return out


class Spellings:
    """Tells which disguises the decoder can turn into one of some words, as it drops no letters but repeated ones."""

    def __init__(self, words: Iterable[str]):
        self.once = {_TWICE.sub(r"\1", word) for word in words}
        self.having: dict[str, set[str]] = defaultdict(set)
        for word in words:
            for letter in word:
                self.having[letter].add(word)

    def may_give(self, spelled: str) -> bool:
        if spelled.isalpha():
            return _TWICE.sub(r"\1", spelled) in self.once
        letters = [c for before, c in zip(" " + spelled, spelled) if c != before and c.isalpha()]
        if not letters:  # symbols alone may be a word, but a number is one
            return not any(map(str.isdigit, spelled))
        for word in set.intersection(*[self.having.get(letter, set()) for letter in set(letters)]):
            rest = iter(word)
            if all(letter in rest for letter in letters):
                return True
        return False


def readings(lexicon: Lexicon, spelled: str, spellings: Spellings) -> set[str]:
    """Words that a disguise may stand for, with the marks around it as letters and without.

    A word that is known from texts that aren't toxic stands for itself.
    """
    spelled = _REPEATED.sub(r"\1\1", spelled)
    core = spelled.strip(_AROUND)
    if core in lexicon.plain and core.isalpha() or not spellings.may_give(spelled):
        return set()
    restore = lexicon.characters.restore
    forms = {spelled, core, spelled.lstrip(_AROUND), spelled.rstrip(_AROUND)} - {""}
    return {restore(form) for form in forms} | {restore(form, whole=True) for form in forms if not form.isalpha()}


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word with the word before it, by label."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for words in cut_words(batch.column("text"), PUNCTUATION):
            before = np.r_[np.uint64(0), words.hash[:-1]]
            label = toxic[words.first + words.text].astype(np.int32)
            _, once = np.unique((words.hash * np.uint64(31) + before) * np.uint64(2) + label.astype(np.uint64), return_index=True)
            once = once[_sizes(words)[once] <= _LONGEST]
            spelled = [words.data[s:e].tobytes().decode("utf-8", "replace").lower() for s, e in zip(words.start[once], words.end[once])]
            yield pa.record_batch({"word": pa.array(spelled, pa.string()), "before": before[once].view(np.int64), "toxic": label[once]})


def learn(documents: DataFrame, labels: DataFrame, how: Evidence = Evidence()) -> Lexicon:
    """A lexicon from ``documents (doc_id, text)`` with ``labels (doc_id, toxic)``, of which nulls don't count.

    It learns from at most ``how.sample`` labelled texts, drawn by a hash of
    the id.  A word counts once for each word it follows, so copies of a text
    add no evidence; its share is the lower end of a confidence interval.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.sample)
    # the sample has a bound, so its labels may be sent to every task
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    pairs = rows.mapInArrow(_evidence, "word string, before long, toxic int").distinct()
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    z = 9.0
    p = F.col("toxic") / F.col("n")
    low = (p + z / (2 * F.col("n")) - F.sqrt(z * p * (1 - p) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))) / (1 + z / F.col("n"))
    counts = counts.withColumn("share", low).withColumn("bad", F.col("share") >= how.least)
    known = counts.orderBy(F.desc("bad"), F.desc("n"), "word").limit(how.model_words).collect()
    characters = Characters()
    for r in known:
        if r.word.isalpha():
            characters.learn(r.word, math.sqrt(r.n) * (5 if r.bad else 1))
    characters.counts = {c: dict(seen) for c, seen in characters.counts.items()}
    plain = frozenset(r.word for r in known if not r.bad and 2 * r.toxic < r.n)
    return Lexicon({r.word: r.share for r in known if r.bad}, characters, how.base, plain)


def _score(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = sorted((word_hash(w), share, w) for w, share in lexicon.shares.items())
        hashes = np.array([h for h, _, _ in spelled], np.uint64)
        clean = np.array([math.log1p(-min(share, 0.999)) for _, share, _ in spelled])
        number = {w: i for i, (_, _, w) in enumerate(spelled)}
        longest = max(map(len, number), default=0)
        spellings = Spellings(number)
        restored: dict[int, list[int]] = {}  # lexicon words by the hash of a disguise
        for batch in batches:
            text = batch.column("text")
            found: list[np.ndarray] = []  # text index and lexicon word, as one number
            for words in cut_words(text, PUNCTUATION) if len(hashes) else ():
                at = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
                hit = np.flatnonzero(hashes[at] == words.hash)
                found.append(np.unique((words.first + words.text[hit]) * len(hashes) + at[hit]))
            for words in cut_words(text) if len(hashes) else ():
                more = []
                at = disguised(words)
                kinds, first, kind = np.unique(words.hash[at], return_index=True, return_inverse=True)
                if len(restored) > 200_000:
                    restored.clear()
                toxic = np.zeros(len(kinds), bool)
                for k, (h, i) in enumerate(zip(kinds.tolist(), at[first].tolist())):
                    if (known := restored.get(h)) is None:
                        spelled_so = words.data[words.start[i] : words.end[i]].tobytes().decode("utf-8", "replace").lower()
                        known = restored[h] = [number[w] for w in readings(lexicon, spelled_so, spellings) if w in number]
                    toxic[k] = bool(known)
                for i in at[toxic[kind]].tolist():
                    more += [(words.first + int(words.text[i])) * len(hashes) + w for w in restored[int(words.hash[i])]]
                for i, letters in set_apart(words):  # the word may have neighbours
                    word = lexicon.characters.restore(letters)
                    parts = {word[a : a + n] for a in range(len(word)) for n in range(4, longest + 1)}
                    more += [(words.first + i) * len(hashes) + number[w] for w in parts if w in number]
                found.append(np.array(more, np.int64))
            every = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            log_clean = np.full(len(text), math.log1p(-lexicon.base))
            if len(every):
                np.add.at(log_clean, every // len(hashes), clean[every % len(hashes)])
            score = 1 - np.exp(log_clean)
            part = pa.Table.from_batches([batch]).drop_columns(["text"])
            yield from part.append_column("score", pa.array(score)).append_column("predicted", pa.array((score >= 0.3).astype(np.int32))).to_batches()

    return run


def score_toxicity(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts (text, ...)`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) for the ``text``, which is dropped.

    A null or empty text, or one without a word of the lexicon, has the
    lexicon's base score.  The other columns stay as they are.
    """
    kept = "".join(f"`{name}` {kind}, " for name, kind in texts.dtypes if name != "text")
    return texts.mapInArrow(_score(lexicon), f"{kept}score double, predicted int")
