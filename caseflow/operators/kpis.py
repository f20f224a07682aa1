"""Operational KPIs of the dashboard: service times by weekday, day and hour, per filter.

The dashboard lets a user pick a shift (all, day, night) and a week (all or
one ``YYYY - Week WW``).  Instead of recomputing per click, every figure is
computed for every filter choice at once: each event is exploded into the
shift filters it belongs to ('all' plus its own shift), and for week-level
figures into the week filters ('all' plus its own week).  That multiplies
rows by at most four before a partially aggregated ``groupBy``.

"Service time" is an event's own duration (end minus start), floored at 0;
it is not the wait between events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.calendar import (
    day_label, day_name, shift_of_hour, utc_date, utc_hour, weekday_no, year_week,
)
from caseflow.functions.numeric import floor_zero, minutes_between
from caseflow.functions.timestamps import parse_timestamp

DEFAULT_TARGET_MIN = 60.0


def service_times(timed: DataFrame, key_cols=("line_no", "case_id")) -> DataFrame:
    """Events with readable start and end: service minutes and calendar labels of the UTC start.

    Input has ``start_ts`` and ``end_ts``; rows missing either are dropped
    (null case or activity is allowed).
    """
    d = utc_date("start_ts")
    h = utc_hour("start_ts")
    return timed.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        *key_cols,
        floor_zero(minutes_between("start_ts", "end_ts")).alias("service_min"),
        d.alias("date"),
        h.alias("hour"),
        shift_of_hour(h).alias("shift"),
        day_name(d).alias("day_name"),
        day_label(d).alias("day_label"),
        year_week(d).alias("year_week"),
    )


def raw_service_times(raw: DataFrame) -> DataFrame:
    """The dashboard's event table from raw lines: no cohort, null case ids kept."""
    timed = raw.select(
        "line_no", F.col("encounter").alias("case_id"),
        parse_timestamp("start").alias("start_ts"), parse_timestamp("stop").alias("end_ts"),
    )
    return service_times(timed)


def _by_shift(kpi: DataFrame) -> DataFrame:
    return kpi.withColumn("shift_filter", F.explode(F.array(F.lit("all"), F.col("shift"))))


def _by_shift_and_week(kpi: DataFrame) -> DataFrame:
    return _by_shift(kpi).withColumn("week_filter", F.explode(F.array(F.lit("all"), F.col("year_week"))))


def weeks(kpi: DataFrame) -> DataFrame:
    """Distinct week labels offered under each shift filter, sorted (text order is time order).

    The result has at most three rows per week, so the final sort is small.
    """
    return _by_shift(kpi).select("shift_filter", "year_week").distinct().orderBy("shift_filter", "year_week")


def event_totals(kpi: DataFrame) -> DataFrame:
    """Events per (shift filter, week filter), including 'all' on either axis."""
    return _by_shift_and_week(kpi).groupBy("shift_filter", "week_filter").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def mean_by_weekday(kpi: DataFrame) -> DataFrame:
    """Mean service minutes by weekday over all weeks, per shift filter; ``weekday_no`` orders Monday first."""
    return _by_shift(kpi).groupBy("shift_filter", "day_name").agg(
        F.min(weekday_no("date")).alias("weekday_no"),
        F.count(F.lit(1)).alias("n_events"),
        F.avg("service_min").alias("mean_service_min"),
    )


def mean_by_day(kpi: DataFrame) -> DataFrame:
    """Mean service minutes per calendar day within each week, per shift filter."""
    return _by_shift(kpi).groupBy("shift_filter", "year_week", "day_label").agg(
        F.min("day_name").alias("day_name"),
        F.min(weekday_no("date")).alias("weekday_no"),
        F.count(F.lit(1)).alias("n_events"),
        F.avg("service_min").alias("mean_service_min"),
    )


def mean_by_hour(kpi: DataFrame, target_min: float = DEFAULT_TARGET_MIN, per_week: bool = True) -> DataFrame:
    """Mean service minutes by start hour per shift (and week) filter, flagged against a target."""
    exploded = _by_shift_and_week(kpi) if per_week else _by_shift(kpi)
    keys = ["shift_filter", "week_filter", "hour"] if per_week else ["shift_filter", "hour"]
    return exploded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("service_min").alias("mean_service_min")
    ).withColumn("over_target", F.col("mean_service_min") > F.lit(float(target_min)))


SHIFT_FILTERS = ("all", "day", "night")


def filter_shift(kpi: DataFrame, shift: str = "all") -> DataFrame:
    """Rows of one shift filter: ``all``, ``day`` (start hours 6 to 17) or ``night``."""
    if shift not in SHIFT_FILTERS:
        raise ValueError(f"shift must be one of {SHIFT_FILTERS}, not {shift!r}")
    return kpi if shift == "all" else kpi.where(F.col("shift") == shift)


def filter_week(kpi: DataFrame, week: str | None = None) -> DataFrame:
    """Rows of one week label such as ``2024 - Week 02``; ``None`` keeps every week."""
    return kpi if week is None else kpi.where(F.col("year_week") == week)


def order_by_weekday(df: DataFrame) -> DataFrame:
    """Order a per-day result Monday first (by ``weekday_no``), for display."""
    return df.orderBy("weekday_no", *[c for c in ("year_week", "day_label") if c in df.columns])
