"""Cleaning of raw procedure lines into a typed event log.

A raw line becomes an event when it has a case (encounter), a readable start
and a readable stop.  A missing description becomes ``UNKNOWN_ACTIVITY`` and
never drops a line.  Re-sent lines, overlapping events, zero-length events and
events that end before they start are all kept: cleaning only removes what
cannot be placed on a time line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import UNKNOWN_ACTIVITY
from caseflow.functions.timestamps import parse_timestamp

EVENT_COLUMNS = ("line_no", "case_id", "activity", "start_ts", "end_ts")


def parse_times(raw: DataFrame) -> DataFrame:
    """Every line with ``start_ts`` / ``end_ts`` parsed leniently; no line is dropped."""
    return raw.select(
        "line_no",
        parse_timestamp("start").alias("start_ts"),
        parse_timestamp("stop").alias("end_ts"),
    )


def _typed(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        "line_no",
        F.col("encounter").alias("case_id"),
        F.coalesce(F.col("description"), F.lit(UNKNOWN_ACTIVITY)).alias("activity"),
        parse_timestamp("start").alias("start_ts"),
        parse_timestamp("stop").alias("end_ts"),
        *also,
    )


def clean_events(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Typed events ``(line_no, case_id, activity, start_ts, end_ts)`` of the placeable lines, and the columns ``also``."""
    return _typed(raw, also).where(
        F.col("case_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )


def rejection_reason() -> F.Column:
    """Why cleaning drops a raw line: the first of missing_case, bad_start, bad_stop; else null."""
    return (
        F.when(F.col("encounter").isNull(), F.lit("missing_case"))
        .when(parse_timestamp("start").isNull(), F.lit("bad_start"))
        .when(parse_timestamp("stop").isNull(), F.lit("bad_stop"))
    )


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, text exactly as sent, with the reason.

    Together with :func:`clean_events` this covers every line exactly once.
    """
    cols = ["line_no"] + (["source_file"] if "source_file" in raw.columns else [])
    return (
        raw.select(*cols, rejection_reason().alias("reason"), "start", "stop", "encounter", "description")
        .where(F.col("reason").isNotNull())
    )


def timestamp_validation_report(raw: DataFrame) -> DataFrame:
    """Per raw timestamp column: lines whose text is null, unreadable or parsed.

    One pass with conditional counts (partial aggregation, no shuffle of
    lines), then two output rows.
    """
    aggs = []
    for field in ("start", "stop"):
        text = F.col(field)
        parsed = parse_timestamp(field)
        aggs += [
            F.count_if(text.isNull()).alias(f"{field}_null"),
            F.count_if(text.isNotNull() & parsed.isNull()).alias(f"{field}_bad"),
            F.count_if(parsed.isNotNull()).alias(f"{field}_ok"),
        ]
    counts = raw.agg(*aggs)
    return counts.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"{field}_null").alias("n_null"),
                F.col(f"{field}_bad").alias("n_unparsable"),
                F.col(f"{field}_ok").alias("n_parsed"),
            )
            for field in ("start", "stop")
        ])).alias("r")
    ).select("r.*")


def first_cases(events: DataFrame, n: int = 50) -> DataFrame:
    """Every event of the ``n`` cases that appear first in file order.

    A case's position is its smallest ``line_no``.  The per-case minimum is a
    partially aggregated ``groupBy``; the top ``n`` is a bounded top-k; the
    cohort (at most ``n`` keys) is broadcast into a semi-join, so no event is
    shuffled.
    """
    cohort = (
        events.groupBy("case_id").agg(F.min("line_no").alias("_first"))
        .orderBy("_first", "case_id").limit(n).select("case_id")
    )
    return events.join(F.broadcast(cohort), "case_id", "left_semi").select(*events.columns)
