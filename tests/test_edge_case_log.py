"""A hand-checked raw export with ties, overlaps, shift boundaries, bad times and rule priority."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.operators import cleaning, features, kpis
from caseflow.operators import discovery as disc
from caseflow.operators import waiting as wait
from caseflow.plans.ingest import ingest_raw_export
from caseflow.sources.csv_logs import read_event_log, read_raw_export

# A small made-up raw export: ';'-separated, extra column, one bad start, a null case, a null description.
RAW_EXPORT = """ENCOUNTER;START;STOP;DESCRIPTION;EXTRA
c2;2024-01-15T05:59:00Z;2024-01-15T06:10:00Z; Fetal ultrasound ;x
c2;2024-01-15T06:00:00Z;2024-01-15T06:20:00Z;Chest X-ray;x
c2;2024-01-15T06:50:20Z;2024-01-15T07:00:00Z;;x
c1;2024-01-06T17:59:00Z;2024-01-06T18:00:00Z;PHQ-9;x
c1;2024-01-06T18:00:00Z;2024-01-06T18:30:00Z;Hemodialysis;x
c1;2024-01-07T00:30:00Z;2024-01-07T00:45:00Z;Triage;x
c3;2024-01-09T10:00:00Z;2024-01-09T10:00:00Z;Triage;x
c4;not-a-date;2024-01-09T10:00:00Z;Triage;x
;2024-01-09T10:00:00Z;2024-01-09T10:30:00Z;Triage;x
c5;2024-01-09T12:00:00Z;2024-01-09T11:00:00Z;Triage;x
"""


@pytest.fixture
def raw(spark, scratch):
    path = f"{scratch}/export.csv"
    with open(path, "w") as fh:
        fh.write(RAW_EXPORT)
    return read_raw_export(spark, path)


def test_cleaning_and_quarantine_cover_every_line(raw):
    clean = cleaning.clean_events(raw)
    assert clean.count() == 8
    reasons = sorted(r["reason"] for r in cleaning.quarantined_lines(raw).collect())
    assert reasons == ["bad_start", "missing_case"]
    unknown = clean.where(F.col("activity") == "UNKNOWN_ACTIVITY").count()
    assert unknown == 1


def test_an_export_with_quoted_line_breaks_is_ingested(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as out:  # made-up rows
        out.write('ENCOUNTER;START;STOP;DESCRIPTION;WARD\nc1;2024-01-15T05:59:00Z;2024-01-15T06:10:00Z;"Chest\nX-ray";w1\n')
    log = ingest_raw_export(spark, f"{scratch}/export.csv", f"{scratch}/log").collect()
    assert [(r["case_id"], r["activity"]) for r in log] == [("c1", "Chest\nX-ray")]
    assert read_event_log(spark, f"{scratch}/log", strict=True).count() == 1
    assert read_raw_export(spark, f"{scratch}/export.csv", all_columns=True).first()["WARD"] == "w1"


def test_each_export_is_read_by_its_own_header(spark, scratch):
    day = "2024-01-15T05:59:00Z"  # made-up rows
    for name, text in {
        "a": f"ENCOUNTER;START;STOP;DESCRIPTION\nc1;{day};{day};x\n", "b": f"\ufeffSTART;DESCRIPTION;STOP; ENCOUNTER ;WARD\n{day};y;{day};c2;w\n",
        "c": f"ENCOUNTER;START;STOP;DESCRIPTION\nc3;{day};{day};z\n",
    }.items():
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write(text)
    rows = read_raw_export(spark, scratch, all_columns=True).orderBy("line_no").collect()
    assert [(r.encounter, r.start, r.description, r.WARD) for r in rows] == [("c1", day, "x", None), ("c2", day, "y", "w"), ("c3", day, "z", None)]
    with open(f"{scratch}/d.csv", "w") as out:
        out.write("ENCOUNTER;START\nc4;now\n")
    with pytest.raises(ValueError, match="lacks columns"):
        read_raw_export(spark, scratch)


def test_cohort_is_in_file_order(raw):
    clean = cleaning.clean_events(raw)
    cohort = cleaning.first_cases(clean, 2)
    assert {r[0] for r in cohort.select("case_id").distinct().collect()} == {"c1", "c2"}
    one = cleaning.first_cases(clean, 1)
    assert {r[0] for r in one.select("case_id").distinct().collect()} == {"c2"}


def test_case_durations_and_vocabulary(raw):
    clean = cleaning.clean_events(raw)
    summary = {r["case_id"]: r["encounter_duration_minutes"] for r in features.case_summary(clean).collect()}
    assert summary == {"c1": pytest.approx(406.0), "c2": pytest.approx(61.0)}
    assert features.vocabulary(clean, 1) == ["Triage"]
    feats = {r["case_id"]: r["proc_counts"] for r in features.case_features(clean, ["Triage"]).collect()}
    assert feats["c2"] == {"Triage": 0}
    assert feats["c1"] == {"Triage": 1}


def test_service_minutes_by_weekday(raw):
    timed = raw.select(
        "line_no", F.col("encounter").alias("case_id"),
        cleaning.parse_timestamp("start").alias("start_ts"), cleaning.parse_timestamp("stop").alias("end_ts"),
    )
    kpi = kpis.service_times(timed)
    assert kpi.count() == 9
    means = {r["day_name"]: r["mean_service_min"] for r in kpis.mean_by_weekday(kpi).where("shift_filter = 'all'").collect()}
    assert means == {
        "Monday": pytest.approx(13.5555555, rel=1e-6), "Tuesday": pytest.approx(10.0),
        "Saturday": pytest.approx(15.5), "Sunday": pytest.approx(15.0),
    }
    totals = {(r["shift_filter"], r["week_filter"]): r["n_events"] for r in kpis.event_totals(kpi).collect()}
    for (shift, week), n in totals.items():
        if shift == "all":
            assert n == totals.get(("day", week), 0) + totals.get(("night", week), 0)


def test_transitions(raw):
    clean = cleaning.clean_events(raw)
    seq = disc.discovery_log(clean)
    trans = {(r["case_id"], r["activity"], r["next_activity"]): r for r in wait.transitions(seq).collect()}
    assert set(trans) == {
        ("c1", "mental/behavioral health", "renal/dialysis"),
        ("c1", "renal/dialysis", "triage"),
        ("c2", "pregnancy & fetal care", "imaging tests"),
        ("c2", "imaging tests", "unknown_activity"),
    }
    t = trans[("c1", "renal/dialysis", "triage")]
    assert (t["raw_gap_min"], t["waiting_min"], t["day_type"], t["time_of_day"]) == (360.0, 360.0, "weekend", "night")
    t = trans[("c2", "pregnancy & fetal care", "imaging tests")]
    assert (t["raw_gap_min"], t["waiting_min"], t["day_type"], t["time_of_day"]) == (-10.0, 0.0, "holiday", "night")
    t = trans[("c2", "imaging tests", "unknown_activity")]
    assert (t["raw_gap_min"], t["day_type"], t["time_of_day"]) == (30.33, "holiday", "day")
    perf = {(r["source"], r["target"]): r["mean_seconds"] for r in disc.dfg_performance(seq).collect()}
    assert perf[("renal/dialysis", "triage")] == 23400.0
    assert perf[("imaging tests", "unknown_activity")] == 3020.0
    summary = {r["segment"]: r for r in wait.wait_summary(wait.wait_segments(wait.transitions(seq))).collect()}
    assert summary["weekday"]["n"] == 0 and summary["weekday"]["median"] is None
    box = {(r["dimension"], r["segment"]) for r in wait.wait_box_stats(wait.wait_segments(wait.transitions(seq))).collect()}
    assert ("day_type", "weekday") not in box


def test_empty_input_gives_empty_results(spark):
    empty = spark.createDataFrame([], "line_no long, encounter string, start string, stop string, description string")
    assert cleaning.clean_events(empty).count() == 0
    assert kpis.event_totals(kpis.raw_service_times(empty)).count() == 0
    seq = disc.discovery_log(cleaning.clean_events(empty))
    assert disc.dfg_frequency(seq).count() == 0
    summary = wait.wait_summary(wait.wait_segments(wait.transitions(seq))).collect()
    assert len(summary) == 7 and all(r["n"] == 0 for r in summary)


def test_single_filters_agree_with_the_exploded_figures(raw):
    timed = raw.select(
        "line_no", F.col("encounter").alias("case_id"),
        cleaning.parse_timestamp("start").alias("start_ts"), cleaning.parse_timestamp("stop").alias("end_ts"),
    )
    kpi = kpis.service_times(timed)
    totals = {(r["shift_filter"], r["week_filter"]): r["n_events"] for r in kpis.event_totals(kpi).collect()}
    for shift in kpis.SHIFT_FILTERS:
        for week in [None, "2024 - Week 01"]:
            n = kpis.filter_week(kpis.filter_shift(kpi, shift), week).count()
            assert n == totals.get((shift, week or "all"), 0)
    ordered = kpis.order_by_weekday(kpis.mean_by_weekday(kpi).where("shift_filter = 'all'")).collect()
    assert [r["day_name"] for r in ordered] == ["Monday", "Tuesday", "Saturday", "Sunday"]
    with pytest.raises(ValueError):
        kpis.filter_shift(kpi, "evening")


def test_quarantine_job_writes_both_tables(spark, sf001, scratch):
    from caseflow.plans.ingest import quarantine_job

    out = quarantine_job(spark, sf001, f"{scratch}/q")
    raw = spark.read.parquet(f"{sf001}/procedure_log.parquet")
    kept = spark.read.parquet(f"{out}/events").select("line_no")
    dropped = spark.read.parquet(f"{out}/quarantine").select("line_no")
    assert kept.count() + dropped.count() == raw.count()
    assert kept.unionByName(dropped).distinct().count() == raw.count()
    counts = {r["reason"]: r["n_lines"] for r in spark.read.json(f"{out}/reason_counts").collect()}
    assert sum(counts.values()) == dropped.count()


def test_exports_held_as_text_keep_every_encounter(spark, scratch):
    """The files are made up: other column orders and line ends, quotes, short records, missing columns."""
    from caseflow.plans.ingest import ingest_csv_export
    from caseflow.sources.csv_logs import parse_exports

    day = "2024-01-02T10:00:00Z"
    many = "".join(f"{day};{day};c{i};x\n" for i in range(80))
    files = [
        (1, f"START;STOP;ENCOUNTER;DESCRIPTION\n{many}"),
        (2, f'\ufeffDESCRIPTION; ENCOUNTER ;WARD;START;STOP\r\n"a;""b""\\\r\nc";e1;w;{day};{day}\r\n\r\n"";e2;;{day};{day}\r\n;e3;w;{day}'),
        (3, f"START;ENCOUNTER;DESCRIPTION\n{day};e4;x"), (4, None), (5, "START;STOP;ENCOUNTER;DESCRIPTION"),
        (6, f"ENCOUNTER;START;STOP;DESCRIPTION\ne5;{day};{day}\n;{day};{day};x\ne6;N/A;{day};x\n"),
    ]
    table = spark.createDataFrame(files, "file_id long, content string")
    table.write.parquet(f"{scratch}/export_files.parquet")
    rows = sorted((r.file_id, r.case_id, r.activity) for r in ingest_csv_export(spark, scratch, f"{scratch}/out").collect())
    assert [r for r in rows if r[0] == 1] == sorted((1, f"c{i}", "x") for i in range(80))
    assert rows[80:] == [(2, "e1", 'a;"b"\\\r\nc'), (2, "e2", "UNKNOWN_ACTIVITY"), (6, "e5", "UNKNOWN_ACTIVITY")]
    assert read_event_log(spark, f"{scratch}/out/log").count() == len(rows)
    assert {r.file_id for r in spark.read.json(f"{scratch}/out/incomplete_files").collect()} == {3, 4}
    assert parse_exports(table.where("file_id = 2")).first().fields["WARD"] == "w"
