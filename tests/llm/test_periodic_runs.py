"""Runs of repeated words against a search of every period, on small texts made up for each test."""

from __future__ import annotations

import random
import re

import pytest

from caseflow.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start long"  # the last two clash with columns in use inside


def _every_period(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= least:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "A a " * 30, "x\ty\x0bz\n" * 40, "ä b c " * 9]
    for _ in range(150):
        kinds = rng.choice([1, 2, 3, 50])
        words = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([5, 13, 40, 300]))]
        for _ in range(rng.randrange(4)):
            period, at = rng.randrange(1, 60), rng.randrange(len(words))
            part = [f"v{rng.randrange(kinds)}" for _ in range(period)]
            words[at:at] = (part * 9)[: rng.randrange(period, 9 * period + 1)]
        texts.append(" ".join(words))
    a, b = "a", "b"
    for _ in range(11):
        a, b = f"{a} {b}", a
    return [*texts, a, "all the same " * 3000]


@pytest.mark.parametrize("least", [2, 12, 33])
def test_runs_equal_search_of_every_period(spark, least):
    texts = _texts()[:-1] if least == 2 else _texts()
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in periodic_runs(rows, least).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 5000:
            expected = _every_period(words, least)
        else:
            expected = [(0, len(words), 3)]
        assert [tuple(r) for r in got[i].runs] == expected, i
        again = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
        assert got[i].n_words == len(words)


def test_odd_rows(spark):
    rows = [(None, "a " * 20, "", 0), (1, "b " * 20, "", 0), (1, "b " * 20, "", 0)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.collapsed) for r in got) == [(0, "a"), (1, "b"), (1, "b")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
