"""Streams and incremental maintenance: stop / restart, late lines, idempotent batches."""

from __future__ import annotations

import pytest

import datetime as dt
import random

from pyspark.sql import functions as F

from caseflow.operators import cleaning, features
from caseflow.operators import discovery as disc
from caseflow.operators import kpis
from caseflow.streaming import jobs
from caseflow.streaming import late_lines
from caseflow.streaming.incremental import latest_state, merged_batches
from caseflow.streaming.sources import RAW_LINE_SCHEMA


def _raw_rows(n_cases: int = 12, seed: int = 5):
    """Made-up raw lines; some arrive late (their line lands after later events), some are re-sent."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 6)
    rows, line = [], 0
    for c in range(n_cases):
        for e in range(rnd.randrange(1, 7)):
            line += 1
            start = base + dt.timedelta(days=c % 3, minutes=37 * e + rnd.randrange(0, 30))
            stop = start + dt.timedelta(minutes=rnd.randrange(-5, 50))
            start_txt = start.strftime("%Y-%m-%dT%H:%M:%SZ") if rnd.random() > 0.05 else "N/A"
            rows.append((line, "f.csv", base + dt.timedelta(hours=line), start_txt, stop.strftime("%Y-%m-%d %H:%M:%S"),
                         "p", f"case{c}", "1", rnd.choice(["Triage", "Chest X-ray", " Hemodialysis", None]),
                         None, None, None))
    rows.append(rows[3][:0] + (line + 1,) + rows[3][1:])  # a re-sent line
    return rows


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _batch_truth(spark, rows):
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA).select("line_no", "encounter", "start", "stop", "description")
    return raw


def _arrivals(rows):
    """Three landing files; the last one holds lines that belong between earlier events."""
    ordered = sorted(rows, key=lambda r: r[0])
    late = ordered[1::4]
    rest = [r for r in ordered if r not in late]
    half = len(rest) // 2
    return [rest[:half], rest[half:], late]


def test_incremental_ingest_survives_restarts(spark, scratch):
    rows = _raw_rows()
    landing, out, cp = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/cp"
    for i, part in enumerate(_arrivals(rows)):
        _land(spark, part, landing, f"batch{i}")
        # A fresh query each time: the job is stopped and restarted between arrivals.
        jobs.start_incremental_ingest(spark, landing, out, cp).awaitTermination()
    jobs.start_incremental_ingest(spark, landing, out, cp).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, cleaning.clean_events(_batch_truth(spark, rows)).collect()))
    assert got == want


def test_streaming_kpi_matches_batch(spark, scratch):
    rows = _raw_rows()
    landing, table, cp = f"{scratch}/landing", f"{scratch}/kpi", f"{scratch}/cp"
    for i, part in enumerate(_arrivals(rows)):
        _land(spark, part, landing, f"batch{i}")
        jobs.start_kpi_by_hour(spark, landing, table, cp).awaitTermination()
    got = {(r["shift_filter"], r["hour"]): (r["n_events"], round(r["mean_service_min"], 9))
           for r in spark.read.parquet(table).collect()}
    batch = kpis.mean_by_hour(kpis.raw_service_times(_batch_truth(spark, rows)), per_week=False)
    want = {(r["shift_filter"], r["hour"]): (r["n_events"], round(r["mean_service_min"], 9)) for r in batch.collect()}
    assert got == want


def test_streaming_process_map_with_late_lines(spark, scratch):
    rows = _raw_rows()
    landing, base = f"{scratch}/landing", f"{scratch}/dfg"
    for i, part in enumerate(_arrivals(rows)):
        _land(spark, part, landing, f"batch{i}")
        late_lines.start_streaming_dfg(spark, landing, base).awaitTermination()
    got = {(r["source"], r["target"]): r["frequency"] for r in latest_state(spark, f"{base}/edges").collect()}
    seq = disc.discovery_log(cleaning.clean_events(_batch_truth(spark, rows)))
    want = {(r["source"], r["target"]): r["frequency"] for r in disc.dfg_frequency(seq).collect()}
    assert got == want


def test_streaming_waits_with_late_lines(spark, scratch):
    rows = _raw_rows()
    landing, base = f"{scratch}/landing", f"{scratch}/waits"
    for i, part in enumerate(_arrivals(rows)):
        _land(spark, part, landing, f"batch{i}")
        late_lines.start_streaming_waits(spark, landing, base).awaitTermination()
    got = {tuple(r) for r in late_lines.wait_summary_from_counts(latest_state(spark, f"{base}/waits")).collect()}
    from caseflow.operators import waiting as wait

    seq = disc.discovery_log(cleaning.clean_events(_batch_truth(spark, rows)))
    segs = wait.wait_segments(wait.transitions(seq))
    day_night = [s for s in wait.SEGMENTS if s[0] == "time_of_day"]
    want = {tuple(r) for r in wait.wait_summary(segs, day_night).drop("dimension").collect()}
    assert got == want


def test_upsert_merges_are_idempotent_and_resume(spark, scratch):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    batch_col = F.floor(F.col("line_no") / 10).cast("long")
    base = f"{scratch}/upsert"
    first = late_lines.upsert_case_summary_batches(spark, raw, base, batch_col)
    again = late_lines.upsert_case_summary_batches(spark, raw, base, batch_col)
    want = sorted(map(tuple, features.case_summary(cleaning.clean_events(_batch_truth(spark, rows))).collect()))
    assert sorted(map(tuple, first.collect())) == want
    assert sorted(map(tuple, again.collect())) == want


def test_upsert_merges_later_days_into_the_summary(spark, scratch):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    day = F.floor(F.col("line_no") / 10).cast("long")
    for last in (1, 2, 100):
        table = late_lines.upsert_case_summary_batches(spark, raw.where(day <= last), f"{scratch}/days", day)
    want = features.case_summary(cleaning.clean_events(_batch_truth(spark, rows)))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))


def test_upsert_merges_lines_that_land_later_on_the_same_day_or_undated(spark, scratch):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    day = F.when(F.col("line_no") % 7 != 3, F.floor(F.col("line_no") / 10)).cast("long")  # some lines have none
    for landed in (5, 14, 17, 26, 10**6):  # most calls come in the middle of a day
        seen = raw.where(F.col("line_no") < landed)
        table = late_lines.upsert_case_summary_batches(spark, seen, f"{scratch}/parts", day)
        want = features.case_summary(cleaning.clean_events(seen))
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))


def test_a_long_case_is_written_by_several_tasks(spark, scratch):
    from caseflow.streaming.incremental import append_events

    events = spark.range(4000).select(F.col("id").alias("line_no"), F.lit("long stay").alias("case_id"))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small parts of a batch are written by one task
    spark.conf.set(joined, "false")
    try:
        append_events(events, f"{scratch}/events", 0)
    finally:
        spark.conf.unset(joined)
    written = spark.read.parquet(f"{scratch}/events")
    assert written.count() == 4000 and written.select("case_bucket").distinct().count() == 1
    assert written.select("_metadata.file_path").distinct().count() > 1


def test_streams_read_a_table_of_many_files(spark, sf001, scratch):
    """A table is a folder of parts at any real size; the stream reads all of them."""
    from caseflow.plans.ingest import clean_log
    from caseflow.streaming.jobs import incremental_ingest_stream

    spark.read.parquet(f"{sf001}/procedure_log.parquet").repartition(3).write.parquet(f"{scratch}/procedure_log.parquet")
    assert incremental_ingest_stream(spark, scratch).count() == clean_log(spark, sf001).count() > 0


def test_unreadable_state_is_not_an_empty_one(spark, scratch):
    from caseflow.streaming.incremental import latest_state

    assert latest_state(spark, f"{scratch}/none") is None
    spark.range(3).write.parquet(f"{scratch}/state/_versions")  # no JSON lines: a broken list of versions
    with pytest.raises(Exception):
        latest_state(spark, f"{scratch}/state")


def _land_apart(spark, landing):
    """Made-up lines that have landed as several files before the job first runs."""
    rows = _raw_rows()
    for i, part in enumerate(_arrivals(rows)):
        _land(spark, part, landing, f"batch{i}")
    return rows


def test_a_backlog_of_many_files_enters_the_process_map_in_one_merge(spark, scratch):
    rows = _land_apart(spark, f"{scratch}/landing")
    late_lines.start_streaming_dfg(spark, f"{scratch}/landing", f"{scratch}/dfg").awaitTermination()
    assert merged_batches(spark, f"{scratch}/dfg/edges") == [0]
    want = disc.dfg_frequency(disc.discovery_log(cleaning.clean_events(_batch_truth(spark, rows))))
    columns = ["source", "target", "frequency"]
    assert sorted(map(tuple, latest_state(spark, f"{scratch}/dfg/edges").select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))


def test_a_backlog_of_many_files_enters_the_wait_counts_in_one_merge(spark, scratch):
    rows = _land_apart(spark, f"{scratch}/landing")
    late_lines.start_streaming_waits(spark, f"{scratch}/landing", f"{scratch}/waits").awaitTermination()
    assert merged_batches(spark, f"{scratch}/waits/waits") == [0]
    want = late_lines.wait_contribution(cleaning.clean_events(_batch_truth(spark, rows)))
    assert sorted(map(tuple, latest_state(spark, f"{scratch}/waits/waits").collect())) == sorted(map(tuple, want.collect()))


def test_a_backlog_of_many_files_is_one_batch_of_the_hourly_figures(spark, scratch):
    _land_apart(spark, f"{scratch}/landing")
    query = jobs.start_kpi_by_hour(spark, f"{scratch}/landing", f"{scratch}/kpi", f"{scratch}/cp")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
