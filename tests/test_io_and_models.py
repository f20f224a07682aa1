"""Round trips through files, and what the duration model guarantees."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow.operators import features as feat
from caseflow.sources.csv_logs import read_event_log, write_event_log
from caseflow.sources.feature_tables import column_names, read_feature_table, write_feature_table

# Labels made up for the test: commas, quotes, semicolons, tabs, no-break spaces, accents, newlines.
ODD_LABELS = ['ECG, 12 "lead"', "a;b", "\tTriage ", "Échographie de contrôle", "two\nlines", "", "ecg, 12 lead"]


def _log(spark):
    base = dt.datetime(2024, 3, 1, 8, 0, 0, 123456)
    rows = [
        (i, f"case{i % 3}", label, base + dt.timedelta(minutes=10 * i), base + dt.timedelta(minutes=10 * i + 5))
        for i, label in enumerate(ODD_LABELS)
    ]
    return spark.createDataFrame(rows, "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp")


def test_event_log_csv_roundtrip_is_lossless(spark, scratch):
    log = _log(spark).withColumn("event_ts", F.col("start_ts"))
    write_event_log(log, f"{scratch}/log")
    back = read_event_log(spark, f"{scratch}/log", strict=True)
    cols = ["case_id", "activity", "start_ts", "end_ts", "event_ts"]
    got = Counter(map(tuple, back.select(*cols).collect()))
    assert got == Counter(map(tuple, log.select(*cols).collect()))


def test_strict_read_fails_on_bad_timestamp(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write('"case:concept:name","concept:name","start:timestamp","end:timestamp"\n')
        fh.write('"c1","a","2024-01-01T00:00:00Z","2024-01-01T01:00:00Z"\n')
        fh.write('"c1","b","not-a-date","2024-01-01T02:00:00Z"\n')
    with pytest.raises(Exception, match="unparsable"):
        read_event_log(spark, path, strict=True).collect()
    lenient = read_event_log(spark, path, strict=False)
    assert lenient.count() == 1


def test_feature_table_roundtrip_with_clashing_labels(spark, scratch):
    vocab = ["ECG, 12 lead", "ecg, 12 lead", "Vit. D level", "Vit_ D level", "Échographie"]
    names = column_names(vocab)
    assert len({n.lower() for n in names}) == len(vocab)
    assert names[0] == "proc_count__ECG, 12 lead" and names[2] == "proc_count__Vit. D level"
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, label in enumerate(vocab * 2):
        rows.append((i, f"c{i % 2}", label, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i + 30)))
    events = spark.createDataFrame(rows, "line_no long, case_id string, activity string, start_ts timestamp, end_ts timestamp")
    table = feat.case_features(events, vocab)
    write_feature_table(table, vocab, f"{scratch}/features")
    back = read_feature_table(spark, f"{scratch}/features")
    assert back.columns == table.columns
    def rows(df):
        return {r["case_id"]: (tuple(r[:-1]), r["proc_counts"]) for r in df.collect()}

    assert rows(back) == rows(table)


def test_missing_feature_table_raises(spark, scratch):
    with pytest.raises(Exception):
        read_feature_table(spark, f"{scratch}/absent").collect()


def test_split_by_time_four_days(spark):
    rows = [(f"c{i}", dt.datetime(2020, 1, 1 + i)) for i in range(4)]
    cases = spark.createDataFrame(rows, "case_id string, encounter_start timestamp")
    got = {r["case_id"]: r["is_validation"] for r in feat.split_by_time(cases, 0.25).collect()}
    assert got == {"c0": False, "c1": False, "c2": False, "c3": True}


def test_split_random_is_layout_independent(spark):
    ids = spark.range(0, 2000).select(F.concat(F.lit("case-"), F.col("id").cast("string")).alias("case_id"))
    a = {r[0]: r[1] for r in feat.split_random(ids.repartition(1)).collect()}
    b = {r[0]: r[1] for r in feat.split_random(ids.repartition(13)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.15 < share < 0.25


def test_mean_predictor_metrics(spark):
    rows = [("t1", 10.0, False), ("v1", 10.0, True), ("v2", 20.0, True)]
    df = spark.createDataFrame(rows, "case_id string, encounter_duration_minutes double, is_validation boolean")
    r = feat.mean_predictor_metrics(df).first()
    assert (r["n_train"], r["n_val"], r["mae"], r["r2"]) == (1, 2, 5.0, -1.0)
    constant = spark.createDataFrame([("t", 3.0, False), ("v", 5.0, True)], df.schema)
    assert feat.mean_predictor_metrics(constant).first()["r2"] is None


def test_validation_flag_follows_the_md5_rule(spark):
    import hashlib

    ids = [f"case-{i}" for i in range(500)] + ["42:abc", "Échographie", ""]
    df = spark.createDataFrame([(i,) for i in ids], "case_id string")
    got = {r[0]: r[1] for r in df.select("case_id", feat.validation_flag().alias("v")).collect()}
    for cid in ids:
        h = int(hashlib.md5(f"42:{cid}".encode()).hexdigest()[:8], 16)
        assert got[cid] == (h % 100 < 20)
