"""How long cases last when some are still open, and what follows what at any distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numeric import minutes_between
from caseflow.operators.quantiles import exact_quantiles

#: Steps that end an emergency visit; without one it was only followed up to its last step.
FINAL_STEPS = ("discharge", "admission to ward", "transfer to other hospital", "left without being seen")


def observed_stays(events: DataFrame, final_activities: Sequence[str]) -> DataFrame:
    """Per case: whole minutes from its first start to its last end, and whether one of ``final_activities`` ended it."""
    spans = events.groupBy("case_id").agg(
        F.min("start_ts").alias("_from"), F.max("end_ts").alias("_to"), F.max(F.col("activity").isin(*final_activities)).alias("finished")
    )
    minutes = F.greatest(F.floor(minutes_between("_from", "_to")), F.lit(0)).cast("long")
    return spans.select("case_id", minutes.alias("stay_min"), F.coalesce("finished", F.lit(False)).alias("finished"))


def staying_curve(stays: DataFrame) -> DataFrame:
    """The share of cases that last longer than each ``stay_min`` at which one finished (product-limit estimate).

    A case that isn't ``finished`` was only followed for its ``stay_min``: it counts
    among those at risk until then, and says nothing about later.  The
    windows run over one row for each distinct minute, whatever the number of cases.
    """
    counts = stays.groupBy("stay_min").agg(F.count("*").alias("_n"), F.count_if("finished").alias("finished"))
    down = Window.orderBy(F.desc("stay_min"))
    up = Window.orderBy("stay_min").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("at_risk", F.sum("_n").over(down)).where("finished > 0")
        .withColumn("share_staying", F.product(1 - F.col("finished") / F.col("at_risk")).over(up))
        .select("stay_min", "at_risk", "finished", "share_staying")
    )


def eventual_followers(seq_log: DataFrame) -> DataFrame:
    """Pairs of activities of which the second comes at any distance after the first in a case.

    ``n_visits`` counts cases, each once.  The times run from a case's first
    source to the first target after it.  A case is read once against its
    first events of each activity, so the work grows with its length times the
    number of its different activities, and not with pairs of events.
    """
    first = seq_log.groupBy("case_id", F.col("activity").alias("source")).agg(F.min(F.struct("seq", "start_ts")).alias("_first"))
    after = (
        seq_log.select("case_id", F.col("activity").alias("target"), F.struct("seq", "start_ts").alias("_event"))
        .join(first, "case_id").where(F.col("_event.seq") > F.col("_first.seq"))
        .groupBy("case_id", "source", "target").agg(F.min("_event").alias("_event"), F.first("_first").alias("_first"))
    )
    times = after.select("source", "target", minutes_between(F.col("_first.start_ts"), F.col("_event.start_ts")).alias("minutes"))
    found = exact_quantiles(times, ["source", "target"], "minutes", {"median_min": 0.5, "p90_min": 0.9})
    return found.select("source", "target", F.col("n").alias("n_visits"), "median_min", "p90_min")
