"""Alerts for patients whom nobody has attended to for too long, kept current while steps land.

The stream keeps, for each visit, the times in which a step ran.  Steps may come
in any order: whenever one lands, the visit's idle times are worked out again
and appended as its next revision, which replaces the former one.  So a late step
withdraws, shortens or splits an alert.  Whether a visit that is still open waits
too long depends on the clock of the log, the latest start of a step; that is
looked up when the alerts are read, and so needs no new step of the visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseflow.functions.labels import activity_category
from caseflow.operators.stays import FINAL_STEPS
from caseflow.sources.tables import landed_files
from caseflow.streaming.sources import CARE_EVENT_SCHEMA, landing_stream
from caseflow.workspace import job_dir, use_utc

MINUTE_MICROS = 60_000_000

_STATE = "revision long, begins array<long>, ends array<long>, finished boolean, latest_start long"
_REVISION = "case_id string, revision long, idle_from array<long>, idle_to array<long>, last_end long, finished boolean, latest_start long"


def merge_busy(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The times covered by at least one interval, in order; touching intervals become one."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    return begins[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(reach) - 1]])]


def _revise(after_micros: int):
    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        revision, begins, ends, finished, latest = state.get if state.exists else (0, [], [], False, None)
        begins, ends = np.array(begins, np.int64), np.array(ends, np.int64)
        for steps in batches:
            begins, ends = merge_busy(
                np.concatenate([begins, steps["begins"].to_numpy(np.int64)]), np.concatenate([ends, steps["ends"].to_numpy(np.int64)])
            )
            finished = finished or bool(steps["final"].any())
            newest = int(steps["begins"].max())
            latest = newest if latest is None else max(latest, newest)
        state.update((revision + 1, begins.tolist(), ends.tolist(), finished, latest))
        long = begins[1:] - ends[:-1] > after_micros
        yield pd.DataFrame({
            "case_id": [key[0]], "revision": [revision + 1], "idle_from": [ends[:-1][long].tolist()], "idle_to": [begins[1:][long].tolist()],
            "last_end": [int(ends[-1])], "finished": [finished], "latest_start": [latest],
        })

    return run


def start_waiting_alerts(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, after_min: int = 60,
    file_glob: str = "*.parquet", available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append a revision of the idle times of each visit whose steps land to ``table_dir``.

    The state lies in the checkpoint and the file sink takes each batch once, so
    a restart neither loses nor repeats a revision.  Steps without a visit, start
    or end are left out.
    """
    steps = landing_stream(spark, landing_dir, CARE_EVENT_SCHEMA, file_glob, max_files_per_trigger).where(
        "case_id is not null and start_ts is not null and end_ts is not null"
    )
    final = F.coalesce(activity_category("activity").isin(*FINAL_STEPS), F.lit(False))
    spans = steps.select(
        "case_id", F.unix_micros("start_ts").alias("begins"), F.unix_micros(F.greatest("start_ts", "end_ts")).alias("ends"), final.alias("final")
    )
    revisions = spans.groupBy("case_id").applyInPandasWithState(
        _revise(after_min * MINUTE_MICROS), _REVISION, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = revisions.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def standing_alerts(revisions: DataFrame, after_min: int = 60) -> DataFrame:
    """``(case_id, waiting_since, next_start)`` of the alerts that stand by now; ``next_start`` is null while a patient waits."""
    latest = revisions.groupBy("case_id").agg(
        F.max_by(F.struct("idle_from", "idle_to", "last_end", "finished"), "revision").alias("now")
    ).select("case_id", "now.*")
    clock = revisions.agg(F.max("latest_start")).scalar()
    still = F.when(
        ~F.col("finished") & (clock - F.col("last_end") > after_min * MINUTE_MICROS),
        F.array(F.struct(F.col("last_end").alias("idle_from"), F.lit(None).cast("long").alias("idle_to"))),
    )
    over = F.arrays_zip("idle_from", "idle_to")
    return latest.select("case_id", F.inline(F.when(still.isNotNull(), F.concat(over, still)).otherwise(over))).select(
        "case_id", F.timestamp_micros("idle_from").alias("waiting_since"), F.timestamp_micros("idle_to").alias("next_start")
    )


def waiting_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch the alerts up with every landed emergency step; returns those that stand."""
    use_utc(spark)
    base = job_dir(spark, data_dir, "waiting_alerts")
    start_waiting_alerts(spark, landed_files(data_dir, "care_events"), f"{base}/revisions", f"{base}/checkpoint").awaitTermination()
    return standing_alerts(spark.read.schema(_REVISION).parquet(f"{base}/revisions"))
