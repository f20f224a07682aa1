"""Language of texts by a small convolutional network over their bytes.

Filters of several widths slide over one-hot bytes, so a filter's answer is a
sum of table rows; the largest answer in each fixed-length window goes through
a softmax.  The network is trained in numpy on a bounded sample of labelled
texts.  A text's language has the largest mean probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Bytes as input classes: lower-case letters, a digit, a space, other ASCII, and 128 values of other scripts.
_CLASS = np.zeros(256, np.int16)
_CLASS[0x21:0x80] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[ord("a") : ord("z") + 1] = np.arange(3, 29)
_CLASS[ord("A") : ord("Z") + 1] = np.arange(3, 29)
_CLASS[0x80:] = np.arange(29, 157)
_CLASSES = 157


@dataclass(frozen=True)
class Network:
    """Sizes of the network and its training; ``sample`` bounds the labelled texts it learns from."""

    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 12
    sample: int = 4000
    windows_each: int = 4
    epochs: int = 6
    batch: int = 64
    rate: float = 0.01
    seed: int = 5


@dataclass
class Model:
    how: Network
    languages: list[str]
    tables: list[np.ndarray]  # for each width: (width, classes, filters)
    weights: np.ndarray
    bias: np.ndarray


def _windows(codes: np.ndarray, size: int, widest: int) -> np.ndarray:
    """Non-overlapping windows of a text, each with the first bytes of the next one."""
    n = max(1, -(-len(codes) // size))
    padded = np.zeros(n * size + widest - 1, np.int16)
    padded[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, size + widest - 1)[::size]


def _convolve(windows: np.ndarray, tables: list[np.ndarray], size: int) -> list[np.ndarray]:
    return [sum(table[j][windows[:, j : j + size]] for j in range(len(table))) for table in tables]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, label: np.ndarray, languages: list[str], how: Network) -> Model:
    """Train on windows of byte classes by Adam on the cross-entropy."""
    rng = np.random.default_rng(how.seed)
    tables = [rng.normal(0, 0.1, (w, _CLASSES, how.filters)).astype(np.float32) for w in how.widths]
    values = [*tables, rng.normal(0, 0.1, (how.filters * len(tables), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(how.epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), how.batch):
            x, y = windows[order[i : i + how.batch]], label[order[i : i + how.batch]]
            answers = _convolve(x, values[: len(tables)], how.window)
            peaks = [a.argmax(axis=1) for a in answers]
            pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1)
            hidden = np.tanh(pooled)
            error = _softmax(hidden @ values[-2] + values[-1])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ values[-2].T) * (1 - hidden**2)
            steps = []
            rows, column = np.arange(len(y))[:, None], np.arange(how.filters)
            for k, table in enumerate(tables):
                gradient = np.zeros_like(table)
                part = back[:, k * how.filters : (k + 1) * how.filters]
                for j in range(len(table)):
                    np.add.at(gradient[j], (x[rows, peaks[k] + j], np.broadcast_to(column, part.shape)), part)
                steps.append(gradient)
            steps += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for v, g, m, s in zip(values, steps, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Model(how, languages, values[: len(tables)], values[-2], values[-1])


def _codes(text: str) -> np.ndarray:
    return _CLASS[np.frombuffer(text.encode(), np.uint8)]


def train(labelled: DataFrame, how: Network = Network()) -> Model | None:
    """A model from ``labelled (doc_id, text, lang)``; None if no row has both text and language.

    It learns from at most ``how.sample`` rows, drawn by a hash of the id, and
    from windows spread evenly over each text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                windows = _windows(_codes(text), how.window, max(how.widths))
                for i in np.unique(np.linspace(0, len(windows) - 1, how.windows_each).astype(int)):
                    found.append((lang, windows[i].tobytes()))
            yield pa.record_batch({"lang": pa.array([a for a, _ in found], pa.string()), "window": pa.array([b for _, b in found], pa.binary())})

    usable = labelled.where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.sample)
    # the sample has a bound, so its ids may be sent to every task
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = sorted((r.lang, bytes(r.window)) for r in rows.select("text", "lang").mapInArrow(cut, "lang string, window binary").collect())
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    windows = np.frombuffer(b"".join(w for _, w in rows), np.int16).reshape(len(rows), -1)
    return fit(windows, np.array([languages.index(lang) for lang, _ in rows]), languages, how)


def probabilities(model: Model, texts: list[str]) -> np.ndarray:
    """Mean probability of each language over the windows of each text."""
    size, widest = model.how.window, max(model.how.widths)
    out = np.zeros((len(texts), len(model.languages)))
    held: list[np.ndarray] = []
    owner: list[np.ndarray] = []

    def flush() -> None:
        windows, owners = np.concatenate(held), np.concatenate(owner)
        for i in range(0, len(windows), 256):
            pooled = np.concatenate([a.max(axis=1) for a in _convolve(windows[i : i + 256], model.tables, size)], axis=1)
            np.add.at(out, owners[i : i + 256], _softmax(np.tanh(pooled) @ model.weights + model.bias))
        held.clear()
        owner.clear()

    waiting = 0
    for i, text in enumerate(texts):
        windows = _windows(_codes(text), size, widest)
        held.append(windows)
        owner.append(np.full(len(windows), i))
        waiting += len(windows)
        if waiting >= 4096:
            flush()
            waiting = 0
    if held:
        flush()
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-12)


def identify(texts: DataFrame, model: Model | None) -> DataFrame:
    """``texts (text, ...)`` with ``lang_pred`` and ``score`` for the ``text``, which is dropped.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if there is no model.  The other columns stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").fill_null("")
            lang = np.full(len(text), UNDETERMINED, object)
            score = np.zeros(len(text))
            lettered = np.flatnonzero(pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False))
            if model and len(lettered):
                p = probabilities(model, text.take(pa.array(lettered)).to_pylist())
                lang[lettered] = np.array(model.languages, object)[p.argmax(axis=1)]
                score[lettered] = p.max(axis=1)
            part = pa.Table.from_batches([batch]).drop_columns(["text"])
            yield from part.append_column("lang_pred", pa.array(lang, pa.string())).append_column("score", pa.array(score)).to_batches()

    kept = "".join(f"`{name}` {kind}, " for name, kind in texts.dtypes if name != "text")
    return texts.mapInArrow(run, f"{kept}lang_pred string, score double")
