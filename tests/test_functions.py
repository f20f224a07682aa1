"""Column functions: timestamp rule, label rules, calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow.functions.calendar import holiday_entries, is_holiday_date, year_week
from caseflow.functions.labels import activity_category, trim_label
from caseflow.functions.numeric import round_half_even
from caseflow.functions.timestamps import parse_timestamp, parse_timestamp_strict

UTC = dt.timezone.utc


@pytest.mark.parametrize("text, expected", [
    ("2024-01-15T10:00:00Z", dt.datetime(2024, 1, 15, 10)),
    ("2024-01-15 10:00:00", dt.datetime(2024, 1, 15, 10)),
    ("2024-01-15T05:00:00-05:00", dt.datetime(2024, 1, 15, 10)),
    ("2024-01-15T11:00:00+01:00", dt.datetime(2024, 1, 15, 10)),
    ("2024-01-15T10:00:00.000Z", dt.datetime(2024, 1, 15, 10)),
    ("2024-01-15T10:00:00.5Z", dt.datetime(2024, 1, 15, 10, 0, 0, 500000)),
    ("2024-02-29T10:00:00Z", dt.datetime(2024, 2, 29, 10)),
    ("2024-02-30T10:00:00Z", None),
    ("2023-02-29 10:00:00", None),
    ("2024-01-15 24:00:00", None),
    ("13/01/2024 08:15", None),
    ("10:00:00", None),
    ("2024-01-15", None),
    ("2024", None),
    (" 2024-01-15T10:00:00Z", None),
    ("N/A", None),
    ("TBD", None),
    ("", None),
    (None, None),
])
def test_timestamp_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_timestamp("t").alias("v")).first()["v"]
    assert got == expected


def test_timestamp_rule_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-15 10:00:00",)], "t string")
        micros = df.select(F.unix_micros(parse_timestamp("t")).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 15, 10, tzinfo=UTC).timestamp()) * 1_000_000


def test_strict_parse_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-01-15T10:00:00Z",), ("not-a-date",)], "t string")
    with pytest.raises(Exception, match="unparsable"):
        df.select(parse_timestamp_strict("t")).collect()


# Label, expected category: one case per rule, priority, whole words, category names.
CATEGORY_CASES = [
    ("  Fetal ultrasound  ", "pregnancy & fetal care"),
    ("PHQ-9 screening", "mental/behavioral health"),
    ("AUDIT-C questionnaire", "substance/abuse screening"),
    ("Hemodialysis", "renal/dialysis"),
    ("Chemotherapy session", "oncology therapy"),
    ("12-lead ECG", "cardiology procedures/tests"),
    ("Chest X-ray", "imaging tests"),
    ("HIV antibody test", "lab tests / std panel"),
    ("Repeat imaging tests ordered", "imaging tests"),
    ("Chest X-rays", "chest x-rays"),
    ("Alpha-fetoprotein test", "alpha-fetoprotein test"),
    ("Shivering assessment", "shivering assessment"),
    (" Triage\t", "triage"),
    (None, "unknown_activity"),
    ("Consult. cardiology", "consult. cardiology"),
]


def test_category_rules(spark):
    df = spark.createDataFrame([(a,) for a, _ in CATEGORY_CASES], "d string")
    got = [r["c"] for r in df.select(activity_category("d").alias("c")).collect()]
    assert got == [c for _, c in CATEGORY_CASES]


def test_trim_keeps_case_and_inner_text(spark):
    df = spark.createDataFrame([(" ECG, 12 lead \t",), ("ecg, 12 lead",)], "d string")
    assert [r[0] for r in df.select(trim_label("d")).collect()] == ["ECG, 12 lead", "ecg, 12 lead"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (1015.2349999999999,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 0.14, 1015.24, -0.12, None]


def test_sunday_first_week_labels(spark):
    dates = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 9), dt.date(2024, 1, 15)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(year_week("d")).collect()]
    assert got == ["2024 - Week 00", "2024 - Week 01", "2024 - Week 01", "2024 - Week 02"]
    # Python's %U is the definition: check every day of several years.
    days = spark.range(0, 366 * 6).select(F.date_add(F.lit(dt.date(2019, 1, 1)), F.col("id").cast("int")).alias("d"))
    for r in days.select("d", year_week("d").alias("w")).collect():
        assert r["w"] == r["d"].strftime("%Y - Week %U")


def test_holiday_table_for_known_years(spark):
    years = spark.createDataFrame([(2023,), (2024,)], "y int")
    rows = years.select(F.explode(holiday_entries("y")).alias("h")).select("h.date", "h.name").collect()
    got = {(r["date"], r["name"]) for r in rows}
    assert (dt.date(2023, 1, 2), "New Year's Day (observed)") in got
    assert (dt.date(2024, 1, 15), "Martin Luther King Jr. Day") in got
    assert (dt.date(2024, 4, 15), "Patriots' Day") in got
    assert (dt.date(2024, 5, 27), "Memorial Day") in got
    assert (dt.date(2024, 11, 28), "Thanksgiving") in got
    assert (dt.date(2023, 11, 10), "Veterans Day (observed)") in got
    assert (dt.date(2024, 3, 17), "Evacuation Day") in got
    assert len(got) == len(rows)


def test_holiday_predicate_equals_table(spark):
    """The scalar predicate flags exactly the dates of the generated table, 1990-2060."""
    years = spark.range(1989, 2062).select(F.col("id").cast("int").alias("y"))
    table = {r[0] for r in years.select(F.explode(holiday_entries("y")).alias("h")).select("h.date").collect()}
    days = spark.range(0, 366 * 71).select(
        F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("d")
    ).where(F.year("d") <= 2060)
    flagged = {r[0] for r in days.where(is_holiday_date("d")).collect()}
    in_range = {d for d in table if dt.date(1990, 1, 1) <= d <= dt.date(2060, 12, 31)}
    assert flagged == in_range


def test_fast_label_functions_equal_their_regular_expressions(spark, sf01):
    """Native trim and substring rules agree with the regular-expression definitions."""
    from caseflow.functions.labels import DEFAULT_CATEGORY_RULES, TRIM_PATTERN, rule_condition, rule_pattern

    raw = spark.read.parquet(f"{sf01}/procedure_log.parquet").select("description").distinct()
    # Made-up labels probing the white-space set and the whole-word triggers.
    extra = spark.createDataFrame(
        [("　x ",), ("  y \u0085",), ("a​b",), ("\u001cz\u001f",), ("hiv-1",), ("shiv",), ("x-rays",)],
        "description string",
    )
    labels = raw.unionByName(extra).select("description", F.lower(F.col("description")).alias("l"))
    checks = [~trim_label("description").eqNullSafe(F.regexp_replace("description", TRIM_PATTERN, ""))]
    for category, triggers in DEFAULT_CATEGORY_RULES:
        fast = rule_condition(F.col("l"), category, triggers)
        slow = F.col("l").rlike(rule_pattern(triggers)) | F.col("l").contains(category)
        checks.append(~fast.eqNullSafe(slow))
    bad = labels.where(F.greatest(*[c.cast("int") for c in checks]) > 0)
    assert bad.count() == 0


def test_line_break_after_a_timestamp_and_sub_second_gaps(spark):
    from caseflow.functions.numeric import round_half_even
    from caseflow.functions.timestamps import parse_timestamp
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("2024-01-15 10:00:00\n", "2024-01-15 10:00:00", 0.30001 / 60, 1015.2369999999999)], "a string, b string, x double, y double").select(
        parse_timestamp("a").isNull(), parse_timestamp("b").isNotNull(), round_half_even(F.col("x")), round_half_even(F.col("y"))
    ).first()
    assert tuple(row) == (True, True, 0.01, 1015.24)
