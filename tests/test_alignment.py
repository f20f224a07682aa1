"""Cheapest edits against a search of every path, on cases and rules made up for each test."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from caseflow.operators.alignment import align

LOG = "case_id string, activity string, seq int, case_size long, cost long"  # 'cost' clashes with a result
RULES = "activity string, next_activity string"


def _cheapest(events: list[str], rules: set[tuple]) -> int | None:
    """Dijkstra over (events read, activity written last)."""
    follows = defaultdict(set)
    for a, b in rules:
        follows[a or "<begin>"].add(b or "<end>")
    queue, seen = [(0, 0, "<begin>")], set()
    while queue:
        cost, i, last = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if last == "<end>":
            if i == len(events):
                return cost
            continue
        if i < len(events):
            heapq.heappush(queue, (cost + 1, i + 1, last))
            if events[i] in follows[last]:
                heapq.heappush(queue, (cost, i + 1, events[i]))
        for b in follows[last]:
            if b != "<end>" or i == len(events):
                heapq.heappush(queue, (cost + (b != "<end>"), i, b))
    return None


def _edited(events: list[str], edits: list) -> list[str]:
    added, removed = defaultdict(list), set()
    for e in sorted(edits, key=lambda e: (e.position, e.step)):
        if e.change == "added":
            added[e.position].append(e.activity)
        else:
            assert events[e.position - 1] == e.activity
            removed.add(e.position)
    out = []
    for i, a in enumerate(events, 1):
        out += added[i] + ([] if i in removed else [a])
    return out + added[len(events) + 1]


@pytest.mark.parametrize("piece_events", [1, 3, 100_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_costs_equal_a_search_of_every_path(spark, seed, piece_events):
    rng = random.Random(seed)
    letters = "abcdefg"
    rules = {(rng.choice(letters), rng.choice(letters)) for _ in range(11)} | {(None, "a"), (None, "c"), ("d", None), ("a", "b"), ("b", "d"), ("z", "z")}
    cases = {f"c{i}": [rng.choice(letters + "xz") for _ in range(rng.choice([1, 2, 5, 17]))] for i in range(80)}
    log = [(c, a, i, len(events), 0) for c, events in cases.items() for i, a in enumerate(events, 1)]
    rng.shuffle(log)
    costs, edits = align(spark.createDataFrame(log, LOG), spark.createDataFrame([*rules, *list(rules)[:4]], RULES), piece_events)
    changed = defaultdict(list)
    for e in edits.collect():
        changed[e.case_id].append(e)
    shortest = _cheapest([], rules)
    rows = costs.collect()
    assert sorted(r.case_id for r in rows) == sorted(cases)
    for r in rows:
        events = cases[r.case_id]
        assert (r.n_events, r.cost) == (len(events), _cheapest(events, rules))
        assert r.fitness == pytest.approx(1 - r.cost / (len(events) + shortest))
        assert len(changed[r.case_id]) == r.cost
        path = [None, *_edited(events, changed[r.case_id]), None]
        assert all(step in rules for step in zip(path, path[1:]))


def test_no_path_is_allowed(spark):
    log = spark.createDataFrame([("c", "a", 1, 2, 0), ("c", "b", 2, 2, 0)], LOG)
    costs, edits = align(log, spark.createDataFrame([("a", "b"), (None, "a")], RULES))
    assert [tuple(r) for r in costs.collect()] == [("c", 2, None, None)]
    assert edits.count() == 0


def test_only_the_empty_path_is_allowed(spark):
    log = spark.createDataFrame([("c", "a", 1, 2, 0), ("c", "b", 2, 2, 0)], LOG)
    costs, edits = align(log, spark.createDataFrame([(None, None)], RULES))
    assert [tuple(r) for r in costs.collect()] == [("c", 2, 2, 0.0)]
    assert sorted(tuple(e) for e in edits.collect()) == [("c", 1, 0, "a", "removed"), ("c", 2, 0, "b", "removed")]
