"""The skew-safe code paths agree with brute-force computations.

Small thresholds cut even short cases into slices.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import discovery as disc
from caseflow.operators import quantiles as qmod
from caseflow.operators import sequencing
from caseflow.operators.sequencing import sequence_cases


def _events(spark, seed: int = 7):
    """One hot case with many events, many small cases, ties on start and repeated rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows, line = [], 0
    for i in range(600):
        line += 1
        start = base + dt.timedelta(minutes=rnd.randrange(0, 5000))
        rows.append((line, "hot", rnd.choice("abcde"), start, start + dt.timedelta(minutes=rnd.randrange(-5, 60))))
    # Ties on start within the hot case, and a copy with identical content.
    tie = base + dt.timedelta(minutes=2500)
    for act in "xyz":
        line += 1
        rows.append((line, "hot", act, tie, tie + dt.timedelta(minutes=1)))
    rows.append((line + 1, "hot", "z", tie, tie + dt.timedelta(minutes=1)))
    line += 1
    for c in range(80):
        for _ in range(rnd.randrange(1, 6)):
            line += 1
            start = base + dt.timedelta(minutes=rnd.randrange(0, 3000))
            rows.append((line, f"c{c}", rnd.choice("abcde"), start, start + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp")


def _brute_force(events_rows):
    by_case = {}
    for r in events_rows:
        by_case.setdefault(r["case_id"], []).append(r)
    out = {}
    for case, evs in by_case.items():
        evs.sort(key=lambda r: (r["start_ts"], r["end_ts"], r["line_no"]))
        for i, r in enumerate(evs):
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            out[r["line_no"]] = (i + 1, len(evs), nxt["activity"] if nxt else None, nxt["start_ts"] if nxt else None)
    return out


@pytest.mark.parametrize("threshold", [1_000_000, 50, 7])
def test_sliced_sequencing_matches_brute_force(spark, threshold):
    events = _events(spark)
    expected = _brute_force(events.collect())
    seq = sequence_cases(events, hot_case_rows=threshold)
    got = {r["line_no"]: (r["seq"], r["case_size"], r["next_activity"], r["next_start_ts"]) for r in seq.collect()}
    assert got == expected


def test_sliced_sequencing_spreads_the_hot_case(spark):
    events = _events(spark)
    plan = sequence_cases(events, hot_case_rows=50)._jdf.queryExecution().executedPlan().toString()
    assert "_slice" in plan


def test_a_burst_of_events_is_cut_into_slices_of_like_size(spark):
    """9,000 of 10,000 events lie in one hour, 3,000 of them start at the same moment."""
    start = F.when(F.col("id") < 3000, F.lit(0)).when(F.col("id") < 9000, F.col("id") % 3600).otherwise(F.col("id") * 600)
    events = spark.range(10_000).select(
        F.col("id").alias("line_no"), F.lit("long").alias("case_id"), F.timestamp_seconds(start).alias("start_ts"),
    ).withColumn("end_ts", F.col("start_ts"))
    order = ("start_ts", "end_ts", "line_no")
    slices = sequencing._slices(events, events, "case_id", order, 500)
    sizes = sequencing.with_slices(events, slices, "case_id", order).groupBy("_day", "_slice").count().collect()
    assert sum(r["count"] for r in sizes) == 10_000
    assert max(r["count"] for r in sizes) <= 1000


def test_values_are_dealt_into_ranges_of_like_size(spark):
    """Nearly all values lie close together; no range holds much more than its share."""
    values = spark.range(20_000).select(F.lit(1).alias("g"), F.when(F.col("id") < 10, F.exp("id") * 1e6).otherwise(F.col("id") / 1e4).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        sizes = [r["count"] for r in qmod.value_counts(values, ["g"], "v").groupBy("_range").count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 20_000
    assert max(sizes) < 1000


def test_groups_with_a_null_key_keep_their_quantiles(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0)], "g string, v double")
    assert {tuple(r) for r in qmod.exact_quantiles(df, ["g"], "v", {"m": 0.5}).collect()} == {(None, 2, 1.5), ("a", 1, 5.0)}


def test_process_map_laws(spark):
    events = _events(spark)
    seq = disc.sequenced_log(events, hot_case_rows=50)
    rows = seq.count()
    cases = seq.select("case_id").distinct().count()
    freq = disc.dfg_frequency(seq).agg(F.sum("frequency")).first()[0]
    assert freq == rows - cases
    assert disc.start_activities(seq).agg(F.sum("n_cases")).first()[0] == cases
    assert disc.end_activities(seq).agg(F.sum("n_cases")).first()[0] == cases
    variants = disc.trace_variants(seq).collect()
    assert sum(v["n_cases"] for v in variants) == cases
    assert abs(sum(v["share"] for v in variants) - 1.0) < 1e-9
    hot = [v for v in variants if v["length"] == 604]
    assert len(hot) == 1 and hot[0]["n_cases"] == 1


def _values(spark, seed=3):
    rnd = random.Random(seed)
    rows = [("a", round(rnd.expovariate(1 / 50), 2)) for _ in range(3000)]
    rows += [("b", float(rnd.randrange(0, 5))) for _ in range(500)]
    rows += [("c", 42.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_match_numpy(spark):
    rows, df = _values(spark)
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in qmod.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_log_scale_quantiles(spark):
    rows, df = _values(spark)
    got = qmod.exact_quantiles(df, ["g"], "v", {"q1": 0.25}, transform=F.log1p)
    got = {r["g"]: r["q1"] for r in got.collect()}
    vals = np.log1p(np.array([v for k, v in rows if k == "a"]))
    assert got["a"] == pytest.approx(float(np.quantile(vals, 0.25)), rel=1e-12)


def test_ecdf_laws(spark):
    rows, df = _values(spark)
    ecdf = qmod.empirical_cdf(df, ["g"], "v").orderBy("g", "v").collect()
    for g in "abc":
        part = [r for r in ecdf if r["g"] == g]
        vals = [v for k, v in rows if k == g]
        assert part[-1]["ecdf"] == pytest.approx(1.0)
        assert all(x["ecdf"] < y["ecdf"] for x, y in zip(part, part[1:]))
        for r in part:
            assert r["n"] == len(vals)
            assert r["ecdf"] * r["n"] == pytest.approx(sum(1 for v in vals if v <= r["v"]))


def test_size_hint_gives_the_same_result(spark):
    events = _events(spark)
    expected = _brute_force(events.collect())
    # Made-up hint rows: every case over-counted, plus a case that has no events at all.
    extra = spark.createDataFrame([("hot",)] * 40 + [("c1",)] * 70 + [("ghost",)] * 90, "case_id string")
    hint = events.select("case_id").unionByName(extra)
    seq = sequence_cases(events, hot_case_rows=60, size_hint=hint)
    got = {r["line_no"]: (r["seq"], r["case_size"], r["next_activity"], r["next_start_ts"]) for r in seq.collect()}
    assert got == expected
