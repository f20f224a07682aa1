"""How many visits or steps run at the same time, and what that does to waits.

Everything that begins or ends is counted once, at its own instant.  Running
totals then say how much is going on, so a long stay costs no more than a short
one and no interval is joined with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def _turns(from_col: str, to_col: str):
    """The start of an interval as +1 and its end as -1, each at its microsecond."""
    return F.inline(F.array(
        F.struct(F.unix_micros(from_col).alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros(to_col).alias("at"), F.lit(-1).alias("change")),
    ))


def hourly_demand(steps: DataFrame, role_col: str = "resource") -> DataFrame:
    """Per role and hour in which one of its steps runs: the most at once (``peak``) and ``staff_hours``.

    ``steps`` need ``start_ts`` before ``end_ts``; the end itself no longer counts.
    Steps of one role are first added up by instant, which bounds what a window
    sees of an hour by its different instants.
    """
    changes = steps.select(role_col, _turns("start_ts", "end_ts")).groupBy(
        role_col, F.floor(F.col("at") / HOUR_MICROS).alias("_hour"), "at"
    ).agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(role_col, "_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = changes.withColumn("_running", F.sum("change").over(so_far)).groupBy(role_col, "_hour").agg(
        F.max("_running").alias("_top"), F.min("at").alias("_first"), F.sum("change").alias("_net"),
        F.sum(F.col("change") * ((F.col("_hour") + 1) * HOUR_MICROS - F.col("at"))).alias("_partial"),
    )
    by_hour = Window.partitionBy(role_col).orderBy("_hour")
    # the count at the start of the hour is part of it only if nothing changes at that very instant
    begins_as_it_was = F.when(F.col("_first") > F.col("_hour") * HOUR_MICROS, F.col("_start"))
    hours = hours.withColumn("_start", F.sum("_net").over(by_hour) - F.col("_net")).select(
        role_col, "_hour", F.lead("_hour").over(by_hour).alias("_next"), (F.col("_start") + F.col("_net")).alias("_stay"),
        F.greatest(F.col("_start") + F.col("_top"), begins_as_it_was).alias("_peak"),
        (F.col("_start") * HOUR_MICROS + F.col("_partial")).alias("_micros"),
    )
    own = F.array(F.struct(F.col("_hour").alias("h"), F.col("_peak").alias("peak"), F.col("_micros").alias("micros")))
    unchanged = F.when(
        (F.col("_stay") > 0) & (F.col("_next") > F.col("_hour") + 1),
        F.transform(
            F.sequence(F.col("_hour") + 1, F.col("_next") - 1),
            lambda h: F.struct(h.alias("h"), F.col("_stay").alias("peak"), (F.col("_stay") * HOUR_MICROS).alias("micros")),
        ),
    )
    every = F.concat(own, F.coalesce(unchanged, F.filter(own, lambda _: F.lit(False))))
    return hours.select(role_col, F.inline(every)).where("peak > 0").select(
        role_col, F.timestamp_micros(F.col("h") * HOUR_MICROS).alias("hour_start"), "peak",
        (F.col("micros") / HOUR_MICROS).alias("staff_hours"),
    )


def with_present(asked: DataFrame, at_col: str, stays: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """``asked`` with ``present``: the ``stays`` that have begun by ``at_col`` and end later.

    The windows run within a minute.  What earlier minutes leave behind comes
    from one row for each minute of the log.
    """
    asked = asked.select(F.struct("*").alias("_row"), F.unix_micros(at_col).alias("at"), F.lit(0).cast("long").alias("change"))
    turns = stays.select(_turns(from_col, to_col)).groupBy("at").agg(F.sum("change").alias("change"))
    both = asked.unionByName(turns, allowMissingColumns=True).withColumn("_minute", F.floor(F.col("at") / MINUTE_MICROS))
    minutes = both.groupBy("_minute").agg(F.sum("change").alias("_net")).select(
        "_minute", (F.sum("_net").over(Window.orderBy("_minute")) - F.col("_net")).alias("_before")
    )
    up_to_now = Window.partitionBy("_minute").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("_within", F.sum("change").over(up_to_now)).where("_row is not null").join(minutes, "_minute")
        .select("_row.*", (F.col("_before") + F.col("_within")).alias("present"))
    )


def waits_by_crowding(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    """Per edge: mean wait, mean number of visits present when it begins, and the minutes each further one adds.

    ``min_per_patient`` is the slope of the least-squares line; it is null where
    an edge has always met the same number of visits.
    """
    waits = transitions.select("activity", "next_activity", "end_ts", "waiting_min")
    return with_present(waits, "end_ts", visits, "visit_start", "visit_end").groupBy("activity", "next_activity").agg(
        F.count("*").alias("n"), F.avg("waiting_min").alias("mean_wait_min"), F.avg("present").alias("mean_present"),
        F.when(F.min("present") < F.max("present"), F.regr_slope("waiting_min", "present")).alias("min_per_patient"),
    )
