"""Personal data: patterns against plain regular expressions, the random field against unseen sentences.

All names, numbers and passwords here are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import personal_data as pii
from caseflow.llm.words import cut_words

SCHEMA = "doc_id long, text string, spans string, kind long"  # the last two clash with columns in use inside

UNSEEN = """
Call us at {phone:030 5550188} if the heating fails.
Phone: {phone:(555) 019-7766}
Tel. {phone:0221 5550 133} oder per Post.
Her number is {phone:555-0177} until Friday.
Mr. {name:Albert Stone} left the room.
Frau {name:Neumann} hat heute frei.
Madame {name:Rousset} est absente.
Ask Dr. {name:Helen Park} about it.
My name is {name:Oscar Lund} and I paint.
token = {secret:"84983e441c3bd26ebaae4aa1f95129e5e54670f1"} in the log
password: {secret:Blue42Whale}
password = {secret:"xK9mmQ2p"} was changed
Write to {email:karl at sample dot org} today.
The server at {ip:2001:db8::ff00:42:8329} is down.
IBAN {account:DE75 5121 0800 1245 1261 99} is new.
The shop has 14 lamps and 3 chairs.
In 1987 about 3000 people lived there.
Order 7351620498276354 has left the house.
Licensed under the MIT License, version 2.
The old man went home. Then the rain began.
Die Brücke wurde 1904 gebaut. Sie steht noch.
""".strip().splitlines()


@pytest.fixture(scope="module")
def model():
    return pii.train()


def _plain_patterns(text: str) -> list[tuple[int, str, int]]:
    out = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            out.append((m.start(), "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.findall("[0-9]", m.group())) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], pii.PATTERN_KINDS.index(s[1])))


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "  ", "\n", "(", ")", "7", "42", "255", "256", "007", "1.2.3.4", "4539 1488 0343 6467", "4539148803436467", "ä", "_", "+1 (555) 010-9999", "x@y.org", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert pii.pattern_spans(text) == _plain_patterns(text), repr(text)


def test_long_runs_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1" + " " * 300_000, "+1 " * 100_000):
        pii.pattern_spans(text)


def test_labels_are_the_best_of_all(model):
    """Cutting texts at words that are certain changes nothing: scores equal those of a search over whole texts."""
    rng = random.Random(4)
    vocabulary = [w for text, _ in pii.examples() for w in text.split()]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 40]))) for _ in range(300)]
    for words in cut_words(pa.array(texts)):
        shape = pii.shapes(words, model.cues)
        found = pii._best_labels(model, words)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            around = np.r_[-1, shape[a:b], -1]
            own, left, right = model.weights(around)
            emit = own[1:-1] + left[:-2] + right[2:]
            score = model.steps[0] + emit[0]
            for e in emit[1:]:
                score = (score[:, None] + model.steps).max(axis=0) + e
            labels = found[a:b]
            path = np.r_[0, labels, 0]
            assert emit[np.arange(b - a), labels].sum() + model.steps[path[:-1], path[1:]].sum() == pytest.approx((score + model.steps[:, 0]).max())


def test_unseen_sentences(spark, model):
    sentences = pii.labelled_sentences(UNSEEN)
    rows = spark.createDataFrame([(i, text, "", 0) for i, (text, _) in enumerate(sentences)], SCHEMA)
    hits = found = 0
    for r in pii.personal_data(rows, model).collect():
        text, true = sentences[r.doc_id]
        true = {(k, text[s:e].strip('"')) for s, k, e in true}
        got = {(s.kind, text[s.start : s.end]) for s in r.spans}
        hits, found = hits + len(true & got), found + len(got)
    wanted = sum(len(spans) for _, spans in sentences)
    assert hits >= 0.8 * wanted and hits >= 0.8 * found


def test_odd_rows(spark, model):
    long_text = "ä " * 200_000 + "me@example.org"
    rows = [(None, None, "", 0), (1, "", "", 0), (2, " \n", "", 0), (3, "ß +1 (555) 010-9999", "", 0), (3, "ß +1 (555) 010-9999", "", 0), (4, long_text, "", 0)]
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in pii.personal_data(spark.createDataFrame(rows, SCHEMA), model).collect()]
    phone = [("phone", 2, 19, True)]
    assert sorted(got, key=str) == sorted(
        [(None, []), (1, []), (2, []), (3, phone), (3, phone), (4, [("email", 400_000, 400_014, True)])], key=str
    )
    assert pii.personal_data(spark.createDataFrame([], SCHEMA), model).collect() == []
