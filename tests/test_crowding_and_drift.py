"""Crowding, readmissions, drift, unusual cases and waiting alerts, on rows made up for each test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from caseflow.operators.crowding import hourly_demand, waits_by_crowding
from caseflow.operators.discovery import sequenced_log
from caseflow.operators.drift import weekly_drift
from caseflow.operators.readmission import readmissions
from caseflow.operators.unusual import case_profile, unusual_scores
from caseflow.streaming.alerts import standing_alerts, start_waiting_alerts
from caseflow.streaming.sources import CARE_EVENT_SCHEMA

AT = dt.datetime(2024, 1, 1)
EVENTS = "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp"
PAIRS = "year_week string, case_id string, source string, target string"


def _minute(m: float) -> dt.datetime:
    return AT + dt.timedelta(minutes=m)


def test_demand_by_hour(spark):
    # nurse: one step over four hours, another in the second only, one that begins as it ends; a role without a name
    steps = [("nurse", 30, 200), ("nurse", 70, 80), ("nurse", 80, 120), (None, 60, 120), ("late", 0, 60)]
    rows = [(r, _minute(a), _minute(b)) for r, a, b in steps]
    got = hourly_demand(spark.createDataFrame(rows, "resource string, start_ts timestamp, end_ts timestamp")).collect()
    found = {(r.resource, int((r.hour_start - AT).total_seconds() // 3600)): (r.peak, r.staff_hours) for r in got}
    assert len(found) == len(got)
    assert found == {
        ("nurse", 0): (1, 0.5), ("nurse", 1): (2, pytest.approx(1 + 50 / 60)), ("nurse", 2): (1, 1.0),
        ("nurse", 3): (1, pytest.approx(20 / 60)), (None, 1): (1, 1.0), ("late", 0): (1, 1.0),
    }


def test_waits_grow_with_the_number_present(spark):
    visits = [(_minute(10 * i), _minute(100)) for i in range(5)]
    waits = [("a", "b", _minute(10 * i), 3.0 + 2 * (i + 1)) for i in range(5)] + [("a", "c", _minute(100), 7.0), ("a", "c", _minute(-1), 0.0)]
    got = waits_by_crowding(
        spark.createDataFrame(waits, "activity string, next_activity string, end_ts timestamp, waiting_min double"),
        spark.createDataFrame(visits, "visit_start timestamp, visit_end timestamp"),
    ).orderBy("next_activity").collect()
    assert tuple(got[0]) == ("a", "b", 5, pytest.approx(9), pytest.approx(3), pytest.approx(2))
    assert tuple(got[1]) == ("a", "c", 2, 3.5, 0.0, None)


def test_readmissions_count_from_the_latest_discharge(spark):
    day = 1440
    rows = [
        ("p", "long", 0, 40 * day), ("p", "inner", 2 * day, 3 * day), ("p", "soon", 70 * day, 71 * day), ("p", "later", 101 * day + 1, 102 * day),
        ("q", "x", 0, 10), ("q", "a", 0, 5), ("q", "a", 3, 5), ("q", "y", 5, 6),
    ]
    events = spark.createDataFrame([(p, c, _minute(a), _minute(b)) for p, c, a, b in rows], "patient string, case_id string, start_ts timestamp, end_ts timestamp")
    got = {(r.patient, r.case_id): (r.days_since_discharge, r.is_readmission) for r in readmissions(events).collect()}
    assert got == {
        ("p", "long"): (None, False), ("p", "inner"): (-38.0, False), ("p", "soon"): (30.0, True), ("p", "later"): (pytest.approx(30 + 1 / day), False),
        ("q", "a"): (None, False), ("q", "x"): (pytest.approx(-5 / day), False), ("q", "y"): (pytest.approx(-5 / day), False),
    }


def _weeks(rng: random.Random, weeks, steps, cases: int = 60):
    """Weeks of cases that each prefer a pair of their own, and one long case with a third of all pairs."""
    rows = []
    for w in weeks:
        for c in range(cases):
            liked = rng.choice(steps)
            rows += [(f"{w:03d}", f"{w}-{c}", *(liked if rng.random() < 0.5 else rng.choice(steps))) for _ in range(rng.randrange(1, 12))]
        liked = rng.choice(steps)
        rows += [(f"{w:03d}", "long", *(liked if rng.random() < 0.5 else rng.choice(steps))) for _ in range(cases * 3)]
    return rows


def test_drift_marks_changes_and_not_chance(spark):
    rng = random.Random(4)
    usual = [(a, b) for a in "abcde" for b in "abcde"]
    steady = _weeks(rng, range(80), usual)
    got = weekly_drift(spark.createDataFrame(steady, PAIRS)).orderBy("year_week").collect()
    assert len(got) == 80 and got[0].distance is None and not got[0].changed
    assert sum(r.changed for r in got) <= 2
    # from week 80 on, half of all pairs are new ones
    changed = steady + _weeks(rng, range(80, 85), usual + [("x", "y")] * 25)
    got = {r.year_week: r for r in weekly_drift(spark.createDataFrame(changed, PAIRS)).collect()}
    assert got["080"].changed and got["080"].distance > 0.3
    one = [("1", "c", "a", "b"), ("1", "c", "b", "a"), ("3", "d", "a", "b"), ("3", "e", "b", "a"), ("4", "f", "z", "z")]
    got = weekly_drift(spark.createDataFrame(one, PAIRS)).orderBy("year_week").collect()
    assert [tuple(r) for r in got] == [("1", 2, None, False), ("3", 2, 0.0, False), ("4", 1, 1.0, False)]
    assert weekly_drift(spark.createDataFrame([], PAIRS)).collect() == []


def test_weeks_without_a_common_pair_differ_even_with_one_large_case(spark):
    rows = []
    for week, step in (("1", "a"), ("2", "b")):
        rows += [(week, f"{week}-{c}", step, f"{step}{c}") for c in range(99)] + [(week, f"{week}-big", step, f"{step}{i}") for i in range(901)]
    got = weekly_drift(spark.createDataFrame(rows, PAIRS)).orderBy("year_week").collect()
    assert [(r.n_pairs, r.changed) for r in got] == [(1000, False), (1000, True)]


def _log(rng: random.Random, cases: int):
    rows = []
    for c in range(cases):
        at = rng.uniform(0, 500_000)
        for _ in range(rng.randrange(2, 12)):
            rows.append([f"c{c}", rng.choice("aaabbc"), at, at + rng.uniform(0, 60)])
            at += rng.expovariate(1 / 200)
    return rows


def test_cases_unlike_the_others_score_highest(spark):
    for seed in range(3):
        rng = random.Random(seed)
        rows = _log(rng, 100)
        spans = {}
        for c, _, a, b in rows:
            low, high, n = spans.get(c, (a, b, 0))
            spans[c] = min(low, a), max(high, b), n + 1
        events, span = 2 * max(n for _, _, n in spans.values()), 2 * max(high - low for low, high, _ in spans.values())
        rows += [["large", "a", i * span / (events - 1), i * span / (events - 1)] for i in range(events)]
        rows += [["same", a, s + 777, e + 777] for c, a, s, e in rows if c == "c5"]
        table = [(i, c, a, _minute(round(s)), _minute(round(e))) for i, (c, a, s, e) in enumerate(rows)]
        profile = case_profile(sequenced_log(spark.createDataFrame(table, EVENTS)))
        scores = {r.case_id: r.score for r in unusual_scores(profile).collect()}
        assert len(scores) == 102 and all(0 <= s <= 1 for s in scores.values())
        assert scores["same"] == scores["c5"]
        assert sum(s > scores["large"] for s in scores.values()) < 2
        renamed = [(len(table) - i, c[::-1] + "z", *rest) for i, c, *rest in reversed(table)]
        again = unusual_scores(case_profile(sequenced_log(spark.createDataFrame(renamed, EVENTS).repartition(5))))
        assert {r.case_id: r.score for r in again.collect()} == {c[::-1] + "z": s for c, s in scores.items()}
    assert unusual_scores(profile.where(F.lit(False))).collect() == []


def _land(spark, steps, folder):
    rows = [(i, c, a, _minute(s), _minute(e), None) for i, (c, a, s, e) in enumerate(steps)]
    spark.createDataFrame(rows, CARE_EVENT_SCHEMA).coalesce(1).write.parquet(folder)


def test_alerts_follow_late_steps_and_restarts(spark, scratch):
    def catch_up():
        start_waiting_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
        minutes = lambda t: None if t is None else (t - AT).total_seconds() / 60
        return sorted((r.case_id, minutes(r.waiting_since), minutes(r.next_start)) for r in standing_alerts(spark.read.parquet(f"{scratch}/out")).collect())

    _land(spark, [("a", "Triage", 0, 10), ("a", "Scan", 200, 210), ("b", "Triage", 100, 90), ("c", "Triage", 0, 300)], f"{scratch}/in/1")
    assert catch_up() == [("a", 10, 200), ("b", 100, None)]
    assert catch_up() == [("a", 10, 200), ("b", 100, None)]
    # a late step splits the first alert; the second visit had ended; the third now waits, as time has gone on
    _land(spark, [("a", "Talk", 80, 80), ("b", " Discharge", 101, 102), ("d", None, 361, 361)], f"{scratch}/in/2")
    assert catch_up() == [("a", 10, 80), ("a", 80, 200), ("a", 210, None), ("c", 300, None)]
    _land(spark, [("a", "Talk", 5, 199), ("a", "Discharge", 211, 211), ("c", "Talk", 360, 400), (None, "Talk", 9000, 9001)], f"{scratch}/in/3")
    assert catch_up() == []


def test_steps_landed_in_many_files_give_one_revision_of_a_visit(spark, scratch):
    # made-up steps of one visit, in three files
    for i in range(3):
        at = dt.datetime(2024, 1, 1, 2 * i)
        spark.createDataFrame([(i, "V1", "triage", at, at, "nurse")], CARE_EVENT_SCHEMA).write.parquet(f"{scratch}/in/{i}")
    start_waiting_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    revisions = spark.read.parquet(f"{scratch}/out")
    assert revisions.count() == 1 and standing_alerts(revisions).count() == 2
