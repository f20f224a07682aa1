"""Waiting-time analysis: transitions with calendar flags, segments and their statistics.

A transition is an event and its successor in the case.  Its gap runs from
this event's *end* to the next event's *start* (negative when events
overlap); the wait is the gap floored at zero.  Calendar flags follow this
event's start in UTC.  Three segmentations compare waits: time of day
(day / night), weekend (weekday / weekend, where a Monday holiday is a
weekday) and day type (holiday / weekend / weekday).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import (
    day_name, day_type, holiday_entries, is_holiday_date, is_weekend, shift_of_hour, utc_date, utc_hour,
)
from caseflow.functions.numeric import floor_zero, minutes_between, round_half_even
from caseflow.operators.quantiles import empirical_cdf, exact_quantiles, quantiles_from_counts, value_counts

# Every (dimension, segment) pair, in display order; summaries list each even when empty.
SEGMENTS = (
    ("time_of_day", "day"), ("time_of_day", "night"),
    ("weekend", "weekday"), ("weekend", "weekend"),
    ("day_type", "holiday"), ("day_type", "weekend"), ("day_type", "weekday"),
)

# Quantiles reported by the wait summaries.
SUMMARY_QUANTILES = {"median": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def holiday_calendar(events: DataFrame, ts_col: str = "start_ts") -> DataFrame:
    """Holidays ``(date, name)`` for every UTC year of ``ts_col`` in the log, plus the next year.

    The year range comes from one aggregate; the table holds about 20 rows a
    year, so it is safe to broadcast wherever it is joined.
    """
    years = events.agg(
        F.min(F.year(utc_date(ts_col))).alias("y0"), F.max(F.year(utc_date(ts_col))).alias("y1")
    ).where(F.col("y0").isNotNull())
    return (
        years.select(F.explode(F.sequence("y0", F.col("y1") + 1)).alias("year"))
        .select(F.explode(holiday_entries("year")).alias("h"))
        .select("h.date", "h.name")
        .distinct()
    )


def flag_dates(dates: DataFrame, calendar: DataFrame | None = None, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday``, ``is_weekend`` and ``day_type`` to a table holding a date column.

    Without ``calendar`` the built-in rules decide through a scalar
    predicate (no join, no extra pass).  A custom calendar table is reduced
    to its distinct dates and broadcast: a holiday table has a handful of
    rows per year.
    """
    if calendar is None:
        hol = is_holiday_date(date_col)
        flagged = dates
    else:
        holidays = calendar.select(F.col("date").alias("_hdate")).distinct().withColumn("_hol", F.lit(True))
        flagged = dates.join(F.broadcast(holidays), F.col(date_col) == F.col("_hdate"), "left")
        hol = F.coalesce(F.col("_hol"), F.lit(False))
    return flagged.select(
        *dates.columns,
        hol.alias("is_holiday"),
        is_weekend(date_col).alias("is_weekend"),
        day_type(hol, is_weekend(date_col)).alias("day_type"),
    )


def day_types_of_dates(events: DataFrame, calendar: DataFrame | None = None, ts_col: str = "start_ts") -> DataFrame:
    """One row per distinct UTC date of ``ts_col``: day name and calendar flags."""
    dates = events.select(utc_date(ts_col).alias("date")).distinct()
    return flag_dates(dates, calendar).select(
        "date", day_name("date").alias("day_name"), "is_holiday", "is_weekend", "day_type"
    )


def transitions(seq_log: DataFrame, calendar: DataFrame | None = None, tie_col: str = "line_no") -> DataFrame:
    """Every event that has a successor, with gap, floored wait and calendar flags of its start.

    ``calendar`` overrides the built-in holiday rules with a ``(date, name)`` table.
    """
    pairs = seq_log.where(F.col("seq") < F.col("case_size"))
    gap = round_half_even(minutes_between("end_ts", "next_start"), 2)
    base = pairs.select(
        tie_col, "case_id", "activity", "next_activity", "start_ts", "end_ts", "next_start",
        gap.alias("raw_gap_min"),
        floor_zero(gap).alias("waiting_min"),
        utc_date("start_ts").alias("date"),
        shift_of_hour(utc_hour("start_ts")).alias("time_of_day"),
    )
    return flag_dates(base, calendar).select(
        tie_col, "case_id", "activity", "next_activity", "start_ts", "end_ts", "next_start",
        "raw_gap_min", "waiting_min", "date", "is_holiday", "is_weekend", "day_type", "time_of_day",
    )


def wait_segments(trans: DataFrame, tie_col: str = "line_no") -> DataFrame:
    """Three rows per transition, one per segmentation: ``(tie, dimension, segment, waiting_min)``."""
    weekend = F.when(F.col("is_weekend"), F.lit("weekend")).otherwise(F.lit("weekday"))
    return trans.select(
        tie_col, "waiting_min",
        F.explode(F.array(
            F.struct(F.lit("time_of_day").alias("dimension"), F.col("time_of_day").alias("segment")),
            F.struct(F.lit("weekend").alias("dimension"), weekend.alias("segment")),
            F.struct(F.lit("day_type").alias("dimension"), F.col("day_type").alias("segment")),
        )).alias("s"),
    ).select(tie_col, "s.dimension", "s.segment", "waiting_min")


def _segment_frame(spark, segments=SEGMENTS) -> DataFrame:
    return spark.createDataFrame(list(segments), "dimension string, segment string")


def positive_waits(segs: DataFrame) -> DataFrame:
    """Only strictly positive, non-null waits enter distribution statistics."""
    return segs.where(F.col("waiting_min") > 0)


def wait_summary(segs: DataFrame, segments=SEGMENTS, digits: int = 2) -> DataFrame:
    """Count and quantiles of positive waits per listed segment; empty segments give n = 0 and nulls."""
    quant = exact_quantiles(
        positive_waits(segs), ["dimension", "segment"], "waiting_min", SUMMARY_QUANTILES
    )
    listed = _segment_frame(segs.sparkSession, segments)
    joined = listed.join(F.broadcast(quant), ["dimension", "segment"], "left")
    return joined.select(
        "dimension", "segment",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[round_half_even(F.col(q), digits).alias(q) for q in SUMMARY_QUANTILES],
    )


def approx_wait_summary(segs: DataFrame, segments=SEGMENTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (bounded-memory sketches) of positive waits; ``n`` stays exact.

    ``percentile_approx`` merges fixed-size sketches per segment, so memory
    does not grow with the log; the rank error is at most ``1/accuracy`` of n.
    """
    pos = positive_waits(segs)
    probs = list(SUMMARY_QUANTILES.values())
    agg = pos.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("waiting_min", probs, accuracy).alias("_q"),
    )
    listed = _segment_frame(segs.sparkSession, segments)
    joined = listed.join(F.broadcast(agg), ["dimension", "segment"], "left")
    return joined.select(
        "dimension", "segment", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[F.col("_q")[i].cast("double").alias(q) for i, q in enumerate(SUMMARY_QUANTILES)],
    )


def wait_box_stats(segs: DataFrame) -> DataFrame:
    """Box-plot statistics of ``y = ln(1 + wait)`` over positive waits, per non-empty segment.

    Everything comes from one table of per-value counts: quartiles
    interpolate between order statistics on the log scale, and the mean,
    whiskers and outlier count are count-weighted aggregates of the distinct
    values against the per-segment fences (broadcast, one row per segment).
    """
    keys = ["dimension", "segment"]
    vc = value_counts(positive_waits(segs), keys, "waiting_min")
    quart = quantiles_from_counts(
        vc, keys, "waiting_min", {"q1": 0.25, "median": 0.5, "q3": 0.75}, transform=F.log1p,
    )
    fences = quart.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"),
    )
    y = F.log1p("waiting_min")
    agg = vc.join(F.broadcast(fences), keys).groupBy(*keys).agg(
        (F.sum(F.col("_c") * y) / F.sum("_c")).alias("mean_y"),
        F.min(F.when(y >= F.col("_lf"), y)).alias("_lw"),
        F.max(F.when(y <= F.col("_uf"), y)).alias("_uw"),
        F.coalesce(F.sum(F.when((y < F.col("_lf")) | (y > F.col("_uf")), F.col("_c"))), F.lit(0)).alias("n_outliers"),
    )
    out = fences.join(agg, keys)
    return out.select(
        *keys, "n", "mean_y", "q1", "median", "q3",
        F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def wait_ecdf(segs: DataFrame) -> DataFrame:
    """ECDF of positive waits per segment: one row per distinct wait value."""
    return empirical_cdf(positive_waits(segs), ["dimension", "segment"], "waiting_min").select(
        "dimension", "segment", "waiting_min", "n", "ecdf"
    )


def edge_wait_by_day_type(trans: DataFrame) -> DataFrame:
    """Per edge and day type: transitions, mean and median wait (zeros included), positive waits.

    All four figures come from one table of per-value counts (waits are
    rounded to 0.01 minute, so it is much smaller than the transitions).
    """
    keys = ["activity", "next_activity", "day_type"]
    vc = value_counts(trans, keys, "waiting_min")
    stats = vc.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        (F.sum(F.col("_c") * F.col("waiting_min")) / F.sum("_c")).alias("mean_wait_min"),
        F.coalesce(F.sum(F.when(F.col("waiting_min") > 0, F.col("_c"))), F.lit(0)).alias("n_positive"),
    )
    med = quantiles_from_counts(vc, keys, "waiting_min", {"median_wait_min": 0.5}).drop("n")
    return stats.join(med, keys, "left").select(
        *keys, F.col("n").cast("long").alias("n"), "mean_wait_min", "median_wait_min",
        F.col("n_positive").cast("long").alias("n_positive"),
    )


def bottleneck_edges(trans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` edges with the highest mean wait (zeros included), ranked 1..k.

    Ties go by activity, then next activity, ascending.  Edge statistics are
    a partial aggregation; the ranking is a bounded top-k on the edge table.
    """
    edges = trans.groupBy("activity", "next_activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("waiting_min").alias("mean_wait_min"),
        F.max("waiting_min").alias("max_wait_min"),
    )
    top = edges.orderBy(F.desc("mean_wait_min"), "activity", "next_activity").limit(k)
    w = Window.orderBy(F.desc("mean_wait_min"), "activity", "next_activity")
    # The window runs over at most k rows, after the top-k.
    return top.select(
        F.row_number().over(w).alias("rank"), "activity", "next_activity", "n", "mean_wait_min", "max_wait_min"
    )
