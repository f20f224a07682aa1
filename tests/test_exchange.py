"""Logs that leave the house: XES files, releases without identities, and how outputs are replaced."""

from __future__ import annotations

import datetime as dt
import glob
import os
from xml.etree import ElementTree

from pyspark.sql import functions as F

from caseflow.operators.release import SECRET_SETTING, release, session_secret
from caseflow.plans import ingest
from caseflow.sources.xes import read_xes, write_xes

UTC = dt.timezone.utc
AT = dt.datetime(2024, 2, 3, 4, 5, 6, 789012, UTC)
LOG = "case_id string, activity string, start_ts timestamp, end_ts timestamp, seq int, case_size long"

# labels made up to hold everything that XML changes or forbids
ODD_TEXT = ["a & b < c > \"d\" 'e'", " \tlead\r\nand trail  ", "&amp; &#10; ]]>", "Ängström – 𝄞", "", "null\x00bell\x07", "x" * 100_000]


def test_log_comes_back_from_xes(spark, scratch):
    rows = [(c, text, AT + dt.timedelta(minutes=i), AT, i, len(ODD_TEXT)) for c in ("1", "<case & \n\">") for i, text in enumerate(ODD_TEXT, 1)]
    path = write_xes(spark.createDataFrame(rows[::-1], LOG), f"{scratch}/log")
    got = sorted((r.case_id, r.seq, r.activity, r.start_ts, r.end_ts) for r in read_xes(spark, path).collect())
    plain = lambda ts: ts.astimezone(UTC).replace(tzinfo=None)
    expected = sorted((c, i, t.replace("\x00", "").replace("\x07", ""), plain(s), plain(e)) for c, t, s, e, i, _ in rows)
    assert got == expected
    traces = [t for f in glob.glob(f"{path}/part-*") for t in ElementTree.parse(f).getroot() if t.tag.endswith("trace")]
    assert len(traces) == 2  # well-formed files, and no trace is split


def test_foreign_xes(spark, scratch):
    with open(f"{scratch}/other.xes", "w") as file:
        file.write("""<log><global scope="event"><string key="concept:name" value="?"/></global>
          <trace><string key="concept:name" value="7"/><list key="l"><string key="concept:name" value="no"/></list>
            <event><string key="org:resource" value="r"/><string key="concept:name" value="a"/><date key="time:timestamp" value="2024-01-01T01:00:00+01:00"/></event>
            <event/></trace><trace/></log>""")
    rows = sorted(tuple(r) for r in read_xes(spark, f"{scratch}/other.xes").collect())
    assert rows == [("7", 1, "a", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)), ("7", 2, None, None, None)]


def test_files_are_read_by_several_tasks(spark, scratch):
    for i in range(12):
        with open(f"{scratch}/{i}.xes", "w") as file:
            file.write(f'<log><trace><string key="concept:name" value="{i}"/><event/></trace></log>')
    tasks = read_xes(spark, scratch).select("case_id", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 12 and len({r.task for r in tasks}) > 6


def test_nothing_to_export(spark, scratch):
    assert read_xes(spark, write_xes(spark.createDataFrame([], LOG), f"{scratch}/none")).collect() == []


def test_release_gives_nobody_away(spark):
    # patients and encounters are made up; p0 has an encounter of the same name
    rows = [(f"p{i % 6}", f"e{i}", "x-ray", AT, AT) for i in range(12)] + [("p0", "p0", "rare operation", AT, AT)] * 9
    rows += [(None, "e0", "x-ray", AT, AT), (f"p{1}", "e1", None, AT, AT)]
    events = spark.createDataFrame(rows, "patient string, case_id string, activity string, start_ts timestamp, end_ts timestamp")
    got = release(events, b"one").collect()
    assert len(got) == len(rows)
    assert {r.activity for r in got} == {"x-ray", "other"}
    assert sum(r.activity == "other" for r in got) == 10
    assert len({r.patient_key for r in got if r.patient_key}) == 6 and len({r.case_key for r in got}) == 13
    assert not {r.patient_key for r in got} & {r.case_key for r in got}
    ids = {v for row in rows for v in row[:2]} - {None}
    assert not any(i in str(v) for r in got for v in (r.patient_key, r.case_key) for i in ids if i != "e0" and len(i) > 2)
    assert sorted(map(str, got)) == sorted(map(str, release(events, b"one").collect()))
    assert not {r.case_key for r in got} & {r.case_key for r in release(events, b"two").collect()}


def test_secret_comes_from_the_session(spark):
    spark.conf.unset(SECRET_SETTING)
    made = session_secret(spark)
    assert session_secret(spark) == made and len(made) == 64
    spark.conf.set(SECRET_SETTING, "made up for this test")
    assert session_secret(spark) == b"made up for this test"
    spark.conf.unset(SECRET_SETTING)


def test_merged_log_holds_each_event_once(spark, data_root, scratch):
    """Both feeds of the odd tables, counted by hand; a second run leaves the first result readable."""
    odd = os.path.join(data_root, "odd")
    event = ("case_id", "activity", "start_ts", "end_ts")
    expected: dict[tuple, list[int]] = {}
    for i, feed in enumerate([ingest.clean_log(spark, odd), ingest.ingest_csv_export(spark, odd, f"{scratch}/exports")]):
        for row in feed.select(*event).collect():
            expected.setdefault(tuple(row), [0, 0])[i] += 1
    merged = ingest.merged_event_log(spark, odd, f"{scratch}/merged")
    ingest.merged_event_log(spark, odd, f"{scratch}/merged")
    rows = merged.collect()
    assert len(rows) == len(expected)
    assert {tuple(r[c] for c in event): [r.n_lines, r.n_records] for r in rows} == expected
