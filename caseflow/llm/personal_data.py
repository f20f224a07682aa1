"""Personal data in whole texts: fixed patterns, and spans that a conditional random field adds.

The patterns find mail addresses, IPv4 addresses, card numbers and international
phone numbers.  What has no fixed form (a number without a country code, a name
after a title, a password) is found by a linear-chain conditional random field
over the shapes of words and of their neighbours.  It is trained on a small
table of labelled sentences.

A word is decoded only if it can matter: where its own evidence for "nothing
personal" outweighs all that its neighbours' labels could add, the best labelling
has that label for certain, so the text is cut there without a loss.  What
lies between such words is decoded by Viterbi's algorithm, all pieces of a batch
at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.words import Words, cut_words, word_hash

#: In the order in which spans that start together are listed.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "account", "secret")
_LABELS = ("", "email", "ip", "phone", "name", "account", "secret")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOUBLED = [int(d) * 2 - 9 * (int(d) > 4) for d in "0123456789"]


def _checks(digits: str) -> bool:
    """Luhn's check of a card number."""
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all that the fixed patterns find, by start and then kind; offsets are code points."""
    out = []
    done, at = 0, text.find("@")
    while at >= 0:  # from each @ to both sides, so a long run of letters is read once
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, "email", domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            out.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _checks(digits):
                out.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], _ORDER[s[1]]))


# --- shapes of words

_MARKS = "@.-:=+()[]_/\"'"
_BIT = np.zeros(256, np.uint16)
_BIT[[b for b in range(0x21, 0x7F)]] = 1 << 4  # other marks
for _chars, _bit in (("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0), ("abcdefghijklmnopqrstuvwxyz", 1), ("0123456789", 2)):
    _BIT[[ord(c) for c in _chars]] = 1 << _bit
_BIT[0x80:] = 1 << 3
for _i, _c in enumerate("@.-:=+("):
    _BIT[ord(_c)] = 1 << (5 + _i)
_DIGIT = (_BIT == 1 << 2).astype(np.int32)
#: upper case, lower case, digit, other letter; then marks
_SIDE = np.select([_BIT == 1 << i for i in range(4)], [0, 1, 2, 3], 4).astype(np.int64)
for _i, _c in enumerate(".,:\"(;"):
    _SIDE[ord(_c)] = 5 + _i
_DIGIT_STEPS, _LENGTH_STEPS = np.array([1, 2, 3, 4, 5, 7, 9, 12, 16, 17, 25]), np.array([2, 3, 5, 8, 13, 21, 35])
_FIELDS = (("bits", 12), ("digits", 4), ("length", 3), ("begins", 4), ("ends", 4), ("cue", 10))
#: Words that say what comes next or before, as they are written in the labelled sentences.
_AROUND = ("", ":", ",", ".")


def shapes(words: Words, cues: np.ndarray) -> np.ndarray:
    """One number for the shape of each word: kinds of characters, digits, length, both ends, and which cue it is."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    found = np.minimum(np.searchsorted(cues["hash"], words.hash), len(cues) - 1)
    values = {
        "bits": np.bitwise_or.reduceat(_BIT[words.data], words.start), "digits": np.searchsorted(_DIGIT_STEPS, np.add.reduceat(_DIGIT[words.data], words.start), "right"),
        "length": np.searchsorted(_LENGTH_STEPS, words.end - words.start, "right"), "begins": _SIDE[words.data[words.start]],
        "ends": _SIDE[words.data[words.end - 1]], "cue": np.where(cues["hash"][found] == words.hash, cues["number"][found], 0),
    }
    out = np.zeros(len(words.start), np.int64)
    for name, width in _FIELDS:
        out = (out << width) | values[name].astype(np.int64)
    return out


@cache
def _features(shape: int) -> tuple[str, ...]:
    """What the weights see of a shape; -1 stands for the edge of a text."""
    if shape < 0:
        return ("edge",)
    values = {}
    for name, width in reversed(_FIELDS):
        values[name], shape = shape & ((1 << width) - 1), shape >> width
    bits, cue = values["bits"], values["cue"]
    return (
        "any", *(f"has{i}" for i in range(12) if bits >> i & 1), f"kinds{bits & 15}", "known" if cue else "unknown", f"digits{values['digits']}", f"length{values['length']}",
        f"begins{values['begins']}", f"ends{values['ends']}", f"kinds{bits & 15}-digits{values['digits']}-length{values['length']}",
        *([f"cue{cue}"] if cue else []),
    )


# --- the random field


class Model:
    """Weights of a random field: ``tables[k]`` for the features of a word (0), of the one before (1) and after it (2)."""

    def __init__(self, cues: np.ndarray, names: dict[str, int], tables: np.ndarray, steps: np.ndarray):
        self.cues, self.names, self.tables, self.steps = cues, names, tables, steps
        # the most that a neighbour's label can speak for a label against none
        gain = steps[:, :, None] + steps[None, :, :] - steps[:, :1, None] - steps[None, :1, :]
        self.swing = float(gain[:, 1:].max())

    def weights(self, shapes_: np.ndarray) -> np.ndarray:
        """Sums over the features of each shape: position, shape, label."""
        out = np.zeros((3, len(shapes_), len(_LABELS)))
        for i, shape in enumerate(shapes_.tolist()):
            known = [self.names[f] for f in _features(shape) if f in self.names]
            out[:, i] = self.tables[:, known].sum(axis=1)
        return out


def labelled_sentences(lines: Iterable[str]) -> list[tuple[str, list[tuple[int, str, int]]]]:
    """Texts and their ``(start, kind, end)`` from lines that mark them as ``{kind:words}``; ``#`` begins a remark."""
    out = []
    for line in lines:
        text, spans = "", []
        for i, part in enumerate(re.split(r"\{(\w+:[^{}]+)\}", line.rstrip("\n"))):
            if i % 2:
                kind, _, part = part.partition(":")
                spans.append((len(text), kind, len(text) + len(part)))
            text += part
        if text and not line.startswith("#"):
            out.append((text, spans))
    return out


def examples() -> list[tuple[str, list[tuple[int, str, int]]]]:
    """The labelled sentences that come with the library."""
    return labelled_sentences(resources.files(__package__).joinpath("personal_data_examples.txt").read_text("utf-8").splitlines())


def _cues(texts: list[str]) -> np.ndarray:
    """Words without digits that the sentences hold more than once, with the hashes of their usual spellings."""
    seen: dict[str, int] = {}
    for text in texts:
        for word in {w.strip(".,:;!?\"'()").lower() for w in text.split()}:
            seen[word] = seen.get(word, 0) + 1
    often = sorted(w for w, n in seen.items() if n > 1 and w and not any(c.isdigit() for c in w))[:1000]
    rows = {word_hash(word + mark): i for i, word in enumerate(often, 1) for mark in _AROUND}
    return np.array(sorted(rows.items()), np.dtype([("hash", "<u8"), ("number", "<i8")]))


def _normal(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(sentences: list[tuple[str, list[tuple[int, str, int]]]] | None = None, rounds: int = 120, penalty: float = 0.2) -> Model:
    """Fit the field to labelled sentences, by default those of :func:`examples`; takes seconds, as they are few."""
    sentences = examples() if sentences is None else sentences
    texts = [text for text, _ in sentences]
    cues = _cues(texts)
    encoded, gold = [], []
    for text, spans in sentences:
        words = next(cut_words(pa.array([text])))
        at = [len(words.data[:b].tobytes().decode()) for b in words.start]
        encoded.append(np.r_[-1, shapes(words, cues), -1])
        gold.append([next((_LABELS.index(k) for s, k, e in spans if s <= a < e), 0) for a in at])
    names: dict[str, int] = {}
    for shape in np.unique(np.concatenate(encoded)).tolist():
        for feature in _features(shape):
            names.setdefault(feature, len(names))
    # all sentences side by side, padded; one-hot features of each word and its neighbours
    n, longest, labels = len(texts), max(map(len, gold)), len(_LABELS)
    x = np.zeros((n, longest, 3, len(names)), np.float32)
    y, real = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (shape, label) in enumerate(zip(encoded, gold)):
        y[i, : len(label)], real[i, : len(label)] = label, True
        for t in range(len(label)):
            for k, s in enumerate((shape[t + 1], shape[t], shape[t + 2])):
                x[i, t, k, [names[f] for f in _features(int(s))]] = 1
    x = x.reshape(n * longest, -1)
    tables, steps = np.zeros((x.shape[1], labels)), np.zeros((labels, labels))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (tables, steps)]
    once = np.eye(labels)
    before = np.concatenate([np.zeros((n, 1), np.int64), y[:, :-1]], axis=1)
    target = once[y] * real[..., None]
    followed = np.einsum("nta,ntb->ab", once[before] * real[..., None], target)
    last = np.array([len(g) - 1 for g in gold])
    np.add.at(followed, (y[np.arange(n), last], 0), 1)
    for step in range(1, rounds + 1):
        emit = (x @ tables.astype(np.float32)).astype(float).reshape(n, longest, labels)
        ahead, back = np.zeros((n, longest, labels)), np.zeros((n, longest, labels))
        ahead[:, 0] = steps[0] + emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], _normal(ahead[:, t - 1, :, None] + steps, 1) + emit[:, t], ahead[:, t - 1])
        total = _normal(ahead[:, -1] + steps[:, 0], 1)
        back[:, -1] = steps[:, 0]
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(real[:, t + 1, None], _normal(steps + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2), steps[:, 0])
        chance = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (emit + back)[:, 1:, None, :] - total[:, None, None, None]) * real[:, 1:, None, None]
        expected = pairs.sum(axis=(0, 1))
        expected[0] += chance[:, 0].sum(axis=0)
        expected[:, 0] += chance[np.arange(n), last].sum(axis=0)
        slopes = (x.T @ (target - chance).astype(np.float32).reshape(n * longest, labels) - penalty * tables, followed - expected - penalty * steps)
        for value, slope, (mean, square) in zip((tables, steps), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(cues, names, tables.reshape(3, len(names), labels), steps)


def _best_labels(model: Model, words: Words) -> np.ndarray:
    """The label of each word in the most probable labelling of its text."""
    out = np.zeros(len(words.start), np.int64)
    if not len(out):
        return out
    distinct, of = np.unique(np.concatenate([[-1], shapes(words, model.cues)]), return_inverse=True)
    edge, of = of[0], of[1:]
    own, left, right = model.weights(distinct)
    opens, closes = np.r_[True, words.text[1:] != words.text[:-1]], np.r_[words.text[1:] != words.text[:-1], True]
    previous, following = np.where(opens, edge, np.r_[edge, of[:-1]]), np.where(closes, edge, np.r_[of[1:], edge])
    against = [(table[:, 1:] - table[:, :1]).max(axis=1) for table in (own, left, right)]
    open_ = np.flatnonzero(against[0][of] + against[1][previous] + against[2][following] + model.swing >= 0)
    if not len(open_):
        return out
    begin = np.flatnonzero(np.r_[True, (np.diff(open_) > 1) | opens[open_[1:]]])
    size = np.diff(np.r_[begin, len(open_)])
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    emit = own[of[open_]] + left[previous[open_]] + right[following[open_]]
    came = np.zeros(emit.shape, np.int8)
    score = model.steps[0] + emit[begin]
    still = [int(np.searchsorted(-size, -t, side="left")) for t in range(int(size[0]) + 1)]  # pieces of more than t words
    for t in range(1, int(size[0])):
        n = still[t]
        ways = score[:n, :, None] + model.steps
        best = ways.argmax(axis=1)
        came[begin[:n] + t] = best
        score[:n] = np.take_along_axis(ways, best[:, None], 1)[:, 0] + emit[begin[:n] + t]
    label = (score + model.steps[:, 0]).argmax(axis=1)
    for t in range(int(size[0]) - 1, -1, -1):
        n = still[t]
        at = begin[:n] + t
        out[open_[at]] = label[:n]
        if t:
            label[:n] = came[at, label[:n]]
    return out


#: What a span of each kind must have; the field alone sees one word and its neighbours at a time.
_MUST_HAVE = {
    "email": re.compile(r"@.*\.|\bat\b.*\bdot\b", re.I | re.S), "ip": re.compile(r"[0-9a-f]*:[0-9a-f:]+|[0-9]+(\.[0-9]+){3}", re.I),
    "phone": re.compile(r"(\D*[0-9]){6}"), "name": re.compile(r"^(?!.*\b(\w+)\b.*\b\1\b)\w+\W+(\w+\W*){0,4}$|^\w\w+$", re.S), "account": re.compile(r"(\D*[0-9]){8}"), "secret": re.compile(r"\S{6}"),
}


def _added(model: Model, words: Words) -> dict[int, list[tuple[int, str, int]]]:
    """Spans that the field finds in each text, in code points of that text."""
    label = _best_labels(model, words)
    new = np.flatnonzero((label > 0) & np.r_[True, (label[1:] != label[:-1]) | (words.text[1:] != words.text[:-1])]) if len(label) else []
    out: dict[int, list[tuple[int, str, int]]] = {}
    if not len(new):
        return out
    ends = np.flatnonzero((label > 0) & np.r_[(label[1:] != label[:-1]) | (words.text[1:] != words.text[:-1]), True])
    points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    for first, last in zip(new.tolist(), ends.tolist()):
        text, a, b = int(words.text[first]), int(words.start[first]), int(words.end[last])
        said = words.data[a:b].tobytes()
        a, b = a + len(said) - len(said.lstrip(b"\"'<[,;:|")), b - len(said) + len(said.rstrip(b"\"'>],.;:!?|*#&%$"))
        if a < b and _MUST_HAVE[_LABELS[label[first]]].search(words.data[a:b].tobytes().decode()):
            origin = int(points[words.begins[text]])
            out.setdefault(text, []).append((int(points[a]) - origin, _LABELS[label[first]], int(points[b]) - origin))
    return out


def _with_added(fixed: list[tuple[int, str, int]], more: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """All of the first spans, and those others that overlap none of them."""
    if not more:
        return fixed
    taken, reach = [], 0
    for start, _, end in fixed:
        reach = max(reach, end)
        taken.append((start, reach))
    starts, reaches = (np.array(c, np.int64) for c in (zip(*taken) if taken else ((), ())))
    free = []
    for span in more:
        before = int(np.searchsorted(starts, span[2])) - 1  # the last one that starts before this ends
        if before < 0 or reaches[before] <= span[0]:
            free.append(span)
    return sorted([*fixed, *free], key=lambda s: (s[0], _ORDER[s[1]], s[2]))


def _find(model: Model):
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in cut_words(batch.column("text")):
                added = _added(model, words)
                rows = []
                for i, text in enumerate(batch.column("text").slice(words.first, words.n).to_pylist()):
                    fixed = pattern_spans(text or "")
                    sure = set(fixed)
                    rows.append([(k, s, e, (s, k, e) in sure) for s, k, e in _with_added(fixed, added.get(i, []))])
                flat = [span for spans in rows for span in spans]
                spans = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*flat) if flat else [[]] * 4, kind)], fields=list(kind))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(words.first, words.n),
                    "spans": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), spans),
                })

    return run


def personal_data(documents: DataFrame, model: Model) -> DataFrame:
    """Where each of ``documents (doc_id, text)`` holds personal data: ``doc_id, spans``.

    A span has a ``kind`` (see ``KINDS``), ``start`` and ``end`` in code points,
    the end not included, and says whether it was found ``by_pattern`` or by
    ``model`` (see :func:`train`).  Patterns of different kinds may overlap; the
    model only adds spans that overlap none of them.  Spans come by start, then kind.

    A null or empty text has no spans.  Each row is handled by itself, so
    repeated rows and ids give rows of their own and a null id stays; other
    columns are left out.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        _find(model), f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
