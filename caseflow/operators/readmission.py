"""Stays of each patient in order, and how soon one follows the discharge before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def readmissions(events: DataFrame, within_days: int = 30) -> DataFrame:
    """One row per stay, which is all ``events`` of one ``patient`` and ``case_id``.

    ``days_since_discharge`` runs from the latest end of all the patient's
    earlier stays: it is negative while one of them still runs, and null for
    the first stay.  Windows take the stays of a patient day by day and learn
    of earlier days by one row for each, so that no patient is too large.
    """
    stays = events.groupBy("patient", "case_id").agg(
        F.min("start_ts").alias("stay_start"), F.max("end_ts").alias("stay_end")
    ).withColumn("_day", F.floor(F.unix_micros("stay_start") / DAY_MICROS))
    before = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("patient").orderBy("_day").rowsBetween(*before)
    days = stays.groupBy("patient", "_day").agg(F.max("stay_end").alias("_end")).select(
        "patient", "_day", F.max("_end").over(by_day).alias("_earlier_days")
    )
    same_day = Window.partitionBy("patient", "_day").orderBy("stay_start", "case_id").rowsBetween(*before)
    since = F.unix_micros("stay_start") - F.unix_micros(F.greatest("_earlier_days", "_same_day"))
    return stays.withColumn("_same_day", F.max("stay_end").over(same_day)).join(days, ["patient", "_day"]).select(
        "patient", "case_id", "stay_start", "stay_end", (since / DAY_MICROS).alias("days_since_discharge"),
        F.coalesce(since.between(0, within_days * DAY_MICROS), F.lit(False)).alias("is_readmission"),
    )
