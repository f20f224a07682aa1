"""Features and predictions of single events, and stays of open cases, on rows made up for each test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from caseflow.operators.features import event_features
from caseflow.operators.stays import eventual_followers, observed_stays, staying_curve
from caseflow.operators.waiting_model import (
    fit_waiting_model, load_waiting_model, predict_waits, save_waiting_model,
)

AT = dt.datetime(2024, 1, 1)
EVENTS = "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp"
EXAMPLES = (
    "line_no long, case_id string, activity string, waiting_min double, service_min double, since_previous_min double, "
    "previous_wait_min double, place double, hour double, weekend double, holiday double"
)


def _minute(m: float) -> dt.datetime:
    return AT + dt.timedelta(minutes=m)


@pytest.mark.parametrize("hot", [1, 1_000_000])
def test_event_features(spark, hot):
    rows = [(1, "a", " X ", _minute(0), _minute(5)), (2, "a", "y", _minute(0), _minute(9)), (3, "a", "y", _minute(90.5), _minute(1)), (4, "b", "z", _minute(2880), _minute(1))]
    got = sorted(tuple(r) for r in event_features(spark.createDataFrame(rows[::-1], EVENTS), hot_case_rows=hot).collect())
    assert got == [
        (1, "a", "X", _minute(0), 1, None, "Monday"), (2, "a", "y", _minute(0), 2, 0.0, "Monday"),
        (3, "a", "y", _minute(90.5), 3, 90.5, "Monday"), (4, "b", "z", _minute(2880), 1, None, "Wednesday"),
    ]


def test_waiting_model_finds_what_waits_depend_on(spark, scratch):
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        activity, service = rng.choice(["scan", "talk"]), rng.uniform(0, 60)
        wait = (100 if activity == "scan" else 10) * (service < 30) + rng.choice([0, 0, 1, 900]) * (rng.random() < 0.2)
        rows.append((i, f"c{i % 700}", activity, float(wait), service, -1.0, -1.0, 1.0, 12.0, 0.0, 0.0))
    train = spark.createDataFrame(rows, EXAMPLES)
    model = fit_waiting_model(train)
    test = [(0, "x", "scan", 0.0, 10.0, *[0.0] * 6), (1, "x", "talk", 0.0, 10.0, *[0.0] * 6), (2, "x", "new", 0.0, 50.0, *[0.0] * 6), (3, "x", None, 0.0, None, *[None] * 6)]
    asked = spark.createDataFrame(test, EXAMPLES)
    before = sorted((r.line_no, r.prediction) for r in predict_waits(model, asked).collect())
    assert [p for _, p in before[:3]] == pytest.approx([100, 10, 0], abs=5)
    assert all(p is not None and p >= 0 for _, p in before)
    again = load_waiting_model(spark, save_waiting_model(spark, model, f"{scratch}/model"))
    assert sorted((r.line_no, r.prediction) for r in predict_waits(again, asked).collect()) == before
    assert fit_waiting_model(spark.createDataFrame([], EXAMPLES)) is None


def test_stays_of_open_cases_count_until_they_are_lost(spark):
    # (minutes, finished): a hand-computed curve
    stays = [(5, True), (5, False), (10, True), (10, True), (20, False), (30, True)]
    got = staying_curve(spark.createDataFrame(stays, "stay_min long, finished boolean")).orderBy("stay_min").collect()
    assert [tuple(r)[:3] for r in got] == [(5, 6, 1), (10, 4, 2), (30, 1, 1)]
    assert [r.share_staying for r in got] == pytest.approx([5 / 6, 5 / 12, 0])
    rows = [(1, "a", "in", _minute(0), _minute(9.99)), (2, "a", "out", _minute(5), _minute(6)), (3, "b", None, _minute(7), _minute(1))]
    stays = observed_stays(spark.createDataFrame(rows, EVENTS), ["out"])
    assert sorted(tuple(r) for r in stays.collect()) == [("a", 9, True), ("b", 0, False)]


def test_followers_at_any_distance(spark):
    rows = []
    rng = random.Random(3)
    cases = {f"c{i}": [rng.choice("abcd") for _ in range(rng.choice([2, 3, 9]))] for i in range(40)}
    expected: dict[tuple[str, str], list[float]] = {}
    for c, steps in cases.items():
        rows += [(c, a, i, _minute(i * i)) for i, a in enumerate(steps)]
        for s in set(steps):
            first = steps.index(s)
            for t in set(steps[first + 1 :]):
                expected.setdefault((s, t), []).append(float(steps.index(t, first + 1) ** 2 - first**2))
    got = eventual_followers(spark.createDataFrame(rows, "case_id string, activity string, seq int, start_ts timestamp")).collect()
    assert {(r.source, r.target): r.n_visits for r in got} == {k: len(v) for k, v in expected.items()}
    for r in got:
        times = sorted(expected[r.source, r.target])
        middle = (len(times) - 1) / 2
        assert r.median_min == pytest.approx((times[int(middle)] + times[int(middle + 0.5)]) / 2)
