"""Weeks in which the way cases move through the process changes.

A week is held against the last one before it that has any pairs, by the shares of
the pairs "this activity, then that one".  Pairs of one case aren't independent,
and one long case may give a large part of a week.  So the error of a share is
estimated from whole cases: a difference that only a few cases make isn't a change.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weeks of an unchanged process that may be marked, at most, as a share.
FALSE_ALARMS = 0.01
#: Two weeks of this size that have no pair in common differ, whatever their cases.
CLEAR_PAIRS, CLEAR_CASES = 1000, 100


def weekly_drift(pairs: DataFrame, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """``(year_week, n_pairs, distance, changed)`` for the weeks of ``pairs (year_week, case_id, source, target)``.

    ``distance`` is half the sum of the absolute differences of shares: 0 for equal
    weeks, 1 for weeks without a common pair.  ``changed`` is true if one share
    differs by more than chance explains, given how many different pairs are tested.
    The first week has no distance and isn't changed.
    """
    edge = ["year_week", "source", "target"]
    case = Window.partitionBy("year_week", "case_id")
    by_case = pairs.groupBy("year_week", "case_id", "source", "target").agg(F.count("*").cast("double").alias("x"))
    by_case = by_case.withColumns({
        "size": F.sum("x").over(case),
        "first": F.struct("source", "target") == F.min(F.struct("source", "target")).over(case),
    })
    # sums over cases of x, x * x and x * size; those of a whole week follow from its edges
    edges = by_case.groupBy(*edge).agg(
        F.sum("x").alias("n"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("size")).alias("xs"),
        F.count_if("first").alias("cases"),
    )
    in_order = Window.orderBy("year_week")  # one row for each week
    weeks = edges.groupBy("year_week").agg(
        F.sum("n").alias("total"), F.sum("xs").alias("ss"), F.sum("cases").alias("week_cases")
    ).withColumn("next_week", F.lead("year_week").over(in_order))
    figures = F.struct("n", "xx", "xs")
    sides = edges.join(weeks.select("year_week", "next_week"), "year_week").select("source", "target", F.inline(F.array(
        F.struct(F.col("year_week"), figures.alias("now"), F.lit(None).cast("struct<n:double,xx:double,xs:double>").alias("before")),
        F.struct(F.col("next_week").alias("year_week"), F.lit(None).cast("struct<n:double,xx:double,xs:double>").alias("now"), figures.alias("before")),
    ))).where("year_week is not null")
    compared = sides.groupBy(*edge).agg(*[
        F.coalesce(F.sum(f"{side}.{c}"), F.lit(0.0)).alias(f"{side}_{c}") for side in ("now", "before") for c in ("n", "xx", "xs")
    ])
    whole = weeks.select("year_week", *[F.struct("total", "ss", "week_cases").alias("now")]).withColumn("before", F.lag("now").over(in_order))
    both = compared.join(whole, "year_week")
    share = {side: F.col(f"{side}_n") / F.col(f"{side}.total") for side in ("now", "before")}
    common = (F.col("now_n") + F.col("before_n")) / (F.col("now.total") + F.col("before.total"))
    gap = share["now"] - share["before"]
    chance = _variance("now", common) + _variance("before", common)
    clear = F.lit(True)
    for side in ("now", "before"):
        clear = clear & (F.col(f"{side}.total") >= CLEAR_PAIRS) & (F.col(f"{side}.week_cases") >= CLEAR_CASES)
    return both.groupBy("year_week").agg(
        F.max("now.total").cast("long").alias("n_pairs"),
        F.when(F.max("before.total") > 0, F.least(F.sum(F.abs(gap)) / 2, F.lit(1.0))).alias("distance"),
        F.max(F.when(chance > 0, gap * gap / chance)).alias("_largest"), F.count("*").alias("_tested"),
        (F.max(clear) & (F.max(F.least("now_n", "before_n")) == 0)).alias("_apart"),
    ).select(
        "year_week", "n_pairs", "distance",
        # a normal variable lies beyond z with a chance of at most exp(-z * z / 2)
        F.coalesce((F.col("_largest") > 2 * (F.log("_tested") - math.log(false_alarms))) | F.col("_apart"), F.lit(False)).alias("changed"),
    )


def _variance(side: str, p: Column) -> Column:
    """Variance of a share, from how far each case is from having the share ``p``."""
    squares = F.col(f"{side}_xx") - 2 * p * F.col(f"{side}_xs") + p * p * F.col(f"{side}.ss")
    return F.greatest(squares, F.lit(0.0)) / (F.col(f"{side}.total") * F.col(f"{side}.total"))
