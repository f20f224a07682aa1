"""Queries without reference SQL: checked against brute force, known answers or stated bounds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from caseflow.operators import conformance as conf
from caseflow.operators import discovery as disc
from caseflow.plans import discovery as dplans


def _log(spark, traces):
    base = dt.datetime(2024, 5, 1)
    rows, line = [], 0
    for c, trace in enumerate(traces):
        for i, act in enumerate(trace):
            line += 1
            start = base + dt.timedelta(hours=c, minutes=10 * i)
            rows.append((line, f"c{c}", act, start, start + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp")


def test_conformance_matches_brute_force(spark):
    rnd = random.Random(11)
    traces = [[rnd.choice("abcd") for _ in range(rnd.randrange(2, 8))] for _ in range(60)]
    seq = disc.sequenced_log(_log(spark, traces))
    allowed = {("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("a", "a")}
    edges = spark.createDataFrame(sorted(allowed), "source string, target string")
    ends = spark.createDataFrame([("start", "a"), ("start", "b"), ("end", "d")], "position string, activity string")
    got = {r["case_id"]: r for r in conf.conformance(seq, edges, ends).collect()}
    for c, trace in enumerate(traces):
        pairs = list(zip(trace, trace[1:]))
        dev = sum(1 for p in pairs if p not in allowed)
        r = got[f"c{c}"]
        assert (r["n_transitions"], r["n_deviations"]) == (len(pairs), dev)
        assert r["fitness"] == 1 - dev / len(pairs)
        assert r["start_allowed"] == (trace[0] in "ab")
        assert r["end_allowed"] == (trace[-1] == "d")


def test_next_activity_accuracy_on_a_deterministic_process(spark):
    # Each activity has one fixed successor except 'b', whose successor depends on the previous step.
    traces = [["a", "b", "c", "d"] for _ in range(120)] + [["x", "b", "y", "d"] for _ in range(120)]
    seq = disc.sequenced_log(_log(spark, traces))
    acc = {r["order"]: r for r in conf.next_activity_accuracy(seq).collect()}
    assert acc[2]["accuracy"] == 1.0
    assert acc[1]["accuracy"] < 1.0
    assert acc[0]["accuracy"] < acc[1]["accuracy"]
    assert acc[0]["n_train"] + acc[0]["n_val"] == 240 * 3


def test_approximate_quantiles_bracket_the_rank(spark, sf01):
    approx = {(r["dimension"], r["segment"]): r for r in dplans.wait_quantiles_approx(spark, sf01).collect()}
    segs = dplans.wait_segments(spark, sf01).where(F.col("waiting_min") > 0)
    values = {}
    for r in segs.select("dimension", "segment", "waiting_min").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(approx) == 7
    for key, row in approx.items():
        vals = values.get(key, [])
        assert row["n"] == len(vals)
        if not vals:
            assert row["median"] is None
            continue
        n = len(vals)
        for name, q in (("median", 0.5), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99)):
            v = row[name]
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n + 1
            assert at_or_below >= q * n - 0.01 * n - 1
