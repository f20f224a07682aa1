"""Process discovery: ordered case logs, directly-follows graphs, endpoints, variants.

Every operator here starts from a *sequenced* log: events with ``seq``
(1-based position in the case), ``case_size`` and the successor's
``next_activity`` / ``next_start``, as produced by :func:`sequenced_log`.
Graph edges and node counts are plain ``groupBy`` aggregations over that
log, so they combine partially before any shuffle and a hot case or a hot
edge never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import DEFAULT_CATEGORY_RULES, activity_category
from caseflow.functions.numeric import round_half_even, seconds_between
from caseflow.operators.sequencing import DEFAULT_HOT_CASE_ROWS, sequence_cases
from caseflow.workspace import saved


def with_categories(events: DataFrame, rules=DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Replace ``activity`` by its discovery category (trimmed, lowercased, collapsed)."""
    return events.withColumn("activity", activity_category("activity", rules))


def sequenced_log(
    events: DataFrame,
    tie_col: str = "line_no",
    min_events: int = 2,
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS,
    size_hint: DataFrame | None = None,
) -> DataFrame:
    """Events of cases with at least ``min_events`` events, ordered within the case.

    Order is ``start_ts``, ``end_ts``, then ``tie_col``.  Adds ``seq``,
    ``case_size``, ``next_activity``, ``next_start`` and ``prev_activity``.  The case-size filter
    reuses the window's count, so it costs no extra shuffle.  ``size_hint``
    is passed to :func:`caseflow.operators.sequencing.sequence_cases`.
    """
    seq = sequence_cases(
        events, order_cols=("start_ts", "end_ts", tie_col),
        lead_cols=("activity", "start_ts"), hot_case_rows=hot_case_rows, size_hint=size_hint, lag_cols=("activity",),
    )
    return seq.withColumnRenamed("next_start_ts", "next_start").where(F.col("case_size") >= min_events)


def discovery_log(
    events: DataFrame, tie_col: str = "line_no", rules=DEFAULT_CATEGORY_RULES,
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS, size_hint: DataFrame | None = None,
) -> DataFrame:
    """Clean events with collapsed labels, cases of two or more events, and their positions."""
    return sequenced_log(
        with_categories(events, rules), tie_col=tie_col, hot_case_rows=hot_case_rows, size_hint=size_hint
    )


def _pairs(seq_log: DataFrame) -> DataFrame:
    return seq_log.where(F.col("seq") < F.col("case_size"))


def dfg_frequency(seq_log: DataFrame) -> DataFrame:
    """Directly-follows pairs ``(source, target)`` with their number of occurrences."""
    return (
        _pairs(seq_log)
        .groupBy(F.col("activity").alias("source"), F.col("next_activity").alias("target"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def dfg_performance(seq_log: DataFrame) -> DataFrame:
    """Per edge: frequency and mean start-to-start time in seconds and in rounded minutes."""
    return (
        _pairs(seq_log)
        .groupBy(F.col("activity").alias("source"), F.col("next_activity").alias("target"))
        .agg(F.count(F.lit(1)).alias("frequency"),
             F.avg(seconds_between("start_ts", "next_start")).alias("mean_seconds"))
        .withColumn("mean_minutes", round_half_even(F.col("mean_seconds") / 60.0, 2))
    )


def start_activities(seq_log: DataFrame) -> DataFrame:
    """Cases counted by the activity of their first event."""
    return seq_log.where(F.col("seq") == 1).groupBy("activity").agg(F.count(F.lit(1)).alias("n_cases"))


def end_activities(seq_log: DataFrame) -> DataFrame:
    """Cases counted by the activity of their last event in (start, end, tie) order."""
    return (
        seq_log.where(F.col("seq") == F.col("case_size"))
        .groupBy("activity").agg(F.count(F.lit(1)).alias("n_cases"))
    )


def endpoints(seq_log: DataFrame) -> DataFrame:
    """Start and end activities in one table: ``(position, activity, n_cases)``, one pass."""
    pos = F.explode(F.array(
        F.when(F.col("seq") == 1, F.lit("start")),
        F.when(F.col("seq") == F.col("case_size"), F.lit("end")),
    ))
    return (
        seq_log.where((F.col("seq") == 1) | (F.col("seq") == F.col("case_size")))
        .select(pos.alias("position"), "activity")
        .where(F.col("position").isNotNull())
        .groupBy("position", "activity").agg(F.count(F.lit(1)).alias("n_cases"))
    )


def activity_node_counts(seq_log: DataFrame) -> DataFrame:
    """Per activity: events and distinct cases having it."""
    return seq_log.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("case_id").alias("n_cases")
    )


def successors(seq_log: DataFrame, tie_col: str = "line_no") -> DataFrame:
    """Every event with the activity and start of the next event of its case (null at the end)."""
    return seq_log.select(
        tie_col, "case_id", "activity", "start_ts", "end_ts", "seq", "next_activity", "next_start"
    )


def trace_variants(seq_log: DataFrame) -> DataFrame:
    """Distinct activity sequences with the number and share of cases following each.

    Cases are grouped by a fingerprint of their sequence: the length and two
    independent 64-bit hash sums over ``(seq, activity)``.  A sum is
    order-free to compute yet identifies the sequence, because each element
    is hashed with its position; it aggregates partially, so a long case is
    never gathered in one task to be compared.  Only one representative case
    per variant is materialised as an array, the output itself.
    """
    h1 = F.xxhash64(F.lit("v1"), "seq", "activity").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("v2"), "seq", "activity").cast("decimal(20,0)")
    prints = seq_log.groupBy("case_id").agg(
        F.first("case_size").alias("length"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    # One row per variant, written so that its size tells Spark how best to join it with the log.
    variants = saved(prints.groupBy("length", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("n_cases"), F.min("case_id").alias("_rep")
    ), "variants")
    # One-row total, joined on a constant key (a broadcast of a single row).
    total = variants.agg(F.sum("n_cases").alias("_total")).withColumn("_k", F.lit(1))
    rep_events = seq_log.join(variants.select(F.col("_rep").alias("case_id")), "case_id", "left_semi")
    arrays = rep_events.groupBy("case_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("seq", "activity"))), lambda e: e["activity"]
        ).alias("variant")
    )
    return (
        variants.join(arrays, variants["_rep"] == arrays["case_id"])
        .withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
        .select(
            "variant", F.col("length").cast("int").alias("length"), "n_cases",
            (F.col("n_cases") / F.col("_total")).alias("share"),
        )
    )
