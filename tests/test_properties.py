"""Property tests: random small logs give brute-force results under any partitioning and slicing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseflow.operators import discovery as disc
from caseflow.operators.sequencing import sequence_cases

BASE = dt.datetime(2024, 1, 1)

event = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "hot"]),
    st.sampled_from(["a", "b", "c", ""]),
    st.integers(min_value=0, max_value=30),  # start minute (few values, so ties are common)
    st.integers(min_value=-3, max_value=10),  # length in minutes, negative allowed
)


def _frame(spark, evs, parts):
    rows = [
        (i, case, act, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=m + d))
        for i, (case, act, m, d) in enumerate(evs)
    ]
    df = spark.createDataFrame(rows, "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp")
    return df.repartition(parts)


def _expected(evs):
    by_case = {}
    for i, (case, act, m, d) in enumerate(evs):
        by_case.setdefault(case, []).append((m, m + d, i, act))
    out = {}
    for case, items in by_case.items():
        items.sort()
        for k, (m, _e, i, _a) in enumerate(items):
            nxt = items[k + 1] if k + 1 < len(items) else None
            out[i] = (k + 1, len(items), nxt[3] if nxt else None, nxt[0] if nxt else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=st.lists(event, min_size=1, max_size=60), parts=st.integers(1, 5), threshold=st.sampled_from([3, 10, 10**6]))
def test_sequencing_equals_brute_force(spark, evs, parts, threshold):
    seq = sequence_cases(_frame(spark, evs, parts), hot_case_rows=threshold)
    got = {
        r["line_no"]: (r["seq"], r["case_size"], r["next_activity"],
                       None if r["next_start_ts"] is None else int((r["next_start_ts"] - BASE).total_seconds() // 60))
        for r in seq.collect()
    }
    assert got == _expected(evs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=st.lists(event, min_size=1, max_size=60))
def test_process_map_is_partitioning_independent(spark, evs):
    one = {tuple(r) for r in disc.dfg_frequency(disc.sequenced_log(_frame(spark, evs, 1))).collect()}
    many = {tuple(r) for r in disc.dfg_frequency(disc.sequenced_log(_frame(spark, evs, 4), hot_case_rows=5)).collect()}
    assert one == many
    counts = {}
    for case, *_ in evs:
        counts[case] = counts.get(case, 0) + 1
    assert sum(r[2] for r in one) == sum(n - 1 for n in counts.values() if n >= 2)
