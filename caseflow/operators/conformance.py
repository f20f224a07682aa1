"""Conformance of cases against a reference process model, and next-activity prediction.

Reference model: a directly-follows graph with allowed start and end
activities.  By default it is discovered from the log itself and filtered
for noise: an edge is allowed when it carries at least ``min_edge_share`` of
its source activity's outgoing transitions, and a start (end) activity when
it begins (ends) at least ``min_endpoint_share`` of the cases.  A case's
deviation is the share of its transitions outside the model, plus flags for
a disallowed start or end.

Next-activity model: a second-order Markov predictor.  For each
``(previous, current)`` activity pair it predicts the most frequent
successor seen in training, backing off to the current activity alone and
then to the overall most frequent successor.  It is fitted with
aggregations only, so it trains on a whole log at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.features import validation_flag
from caseflow.workspace import ensure_checkpoint_dir


def discover_reference_model(seq_log: DataFrame, min_edge_share: float = 0.05,
                             min_endpoint_share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Allowed edges ``(source, target)`` and allowed endpoints ``(position, activity)``."""
    pairs = seq_log.where(F.col("seq") < F.col("case_size"))
    edges = pairs.groupBy(F.col("activity").alias("source"), F.col("next_activity").alias("target")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    out_total = F.sum("_n").over(Window.partitionBy("source"))
    allowed_edges = (
        edges.withColumn("_out", out_total)
        .where(F.col("_n") >= F.lit(min_edge_share) * F.col("_out")).select("source", "target")
    )
    ends = seq_log.where((F.col("seq") == 1) | (F.col("seq") == F.col("case_size"))).select(
        F.explode(F.array(
            F.when(F.col("seq") == 1, F.lit("start")), F.when(F.col("seq") == F.col("case_size"), F.lit("end"))
        )).alias("position"), "activity",
    ).where(F.col("position").isNotNull())
    counts = ends.groupBy("position", "activity").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy("position"))
    allowed_ends = (
        counts.withColumn("_total", total)
        .where(F.col("_n") >= F.lit(min_endpoint_share) * F.col("_total")).select("position", "activity")
    )
    return allowed_edges, allowed_ends


def conformance(seq_log: DataFrame, allowed_edges: DataFrame, allowed_ends: DataFrame) -> DataFrame:
    """Per case: transitions, transitions outside the model, fitness, and start / end conformance.

    The model may come from :func:`discover_reference_model` or be given, as
    an intended process to hold the log against.  The per-case figures are one
    partially aggregated ``groupBy``, so a long case never gathers in one task.
    """
    edges = allowed_edges.withColumn("_ok_edge", F.lit(True))
    # Allowed endpoints need at least ``min_endpoint_share`` of the cases each,
    # so there are at most 1 / share of them per position: safe to broadcast.
    flagged = (
        seq_log.join(
            edges,
            (F.col("activity") == F.col("source")) & (F.col("next_activity") == F.col("target")), "left",
        )
        .join(F.broadcast(allowed_ends.where(F.col("position") == "start").select(
            F.col("activity").alias("_sa"), F.lit(True).alias("_ok_start"))),
            (F.col("seq") == 1) & (F.col("activity") == F.col("_sa")), "left")
        .join(F.broadcast(allowed_ends.where(F.col("position") == "end").select(
            F.col("activity").alias("_ea"), F.lit(True).alias("_ok_end"))),
            (F.col("seq") == F.col("case_size")) & (F.col("activity") == F.col("_ea")), "left")
    )
    is_pair = F.col("seq") < F.col("case_size")
    per_case = flagged.groupBy("case_id").agg(
        F.count_if(is_pair).alias("n_transitions"),
        F.count_if(is_pair & F.col("_ok_edge").isNull()).alias("n_deviations"),
        F.max(F.when(F.col("seq") == 1, F.coalesce(F.col("_ok_start"), F.lit(False)))).alias("start_allowed"),
        F.max(F.when(F.col("seq") == F.col("case_size"), F.coalesce(F.col("_ok_end"), F.lit(False)))).alias("end_allowed"),
    )
    return per_case.withColumn(
        "fitness",
        F.when(F.col("n_transitions") > 0, 1 - F.col("n_deviations") / F.col("n_transitions")),
    )


def _most_frequent(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The successor seen most often after each ``keys``; ties go to the last by name."""
    each = counts.groupBy(*keys, "next_activity").agg(F.sum("_n").alias("_n"))
    return each.groupBy(*keys).agg(F.max_by("next_activity", F.struct("_n", "next_activity")).alias("_pred"))


def next_activity_accuracy(seq_log: DataFrame, seed: int = 42, validation_percent: int = 20) -> DataFrame:
    """Fit the Markov predictor on training cases and score it on held-out cases.

    One row per model order: ``order`` 0 (most frequent successor overall),
    1 (given the current activity) and 2 (given the previous and current
    activity, with back-off); ``n_train`` / ``n_val`` transitions and the
    held-out ``accuracy``.  The log is read once, for the number of times each
    (previous, current, next) activity occurs; all else comes from that table.
    """
    ensure_checkpoint_dir(seq_log.sparkSession)
    labelled = seq_log.where(F.col("seq") < F.col("case_size")).groupBy(
        validation_flag("case_id", seed, validation_percent).alias("is_validation"),
        F.coalesce("prev_activity", F.lit("<start>")).alias("prev_activity"), "activity", "next_activity",
    ).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    train = labelled.where(~F.col("is_validation"))
    val = labelled.where(F.col("is_validation"))
    first = _most_frequent(train.withColumn("_all", F.lit(1)), ["_all"]).select(F.col("_pred").alias("p0"))
    one = _most_frequent(train, ["activity"]).withColumnRenamed("_pred", "p1")
    two = _most_frequent(train, ["prev_activity", "activity"]).withColumnRenamed("_pred", "p2")
    scored = (
        val.withColumn("_k", F.lit(1)).join(F.broadcast(first.withColumn("_k", F.lit(1))), "_k", "left")
        .join(one, "activity", "left").join(two, ["prev_activity", "activity"], "left")
    )
    p0 = F.col("p0")
    p1 = F.coalesce("p1", "p0")
    p2 = F.coalesce("p2", "p1", "p0")
    n_train = train.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_train"))
    acc = scored.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_val"), *[
        (F.sum(F.when(p == F.col("next_activity"), F.col("_n")).otherwise(0)) / F.sum("_n")).alias(f"a{order}")
        for order, p in enumerate((p0, p1, p2))
    ])
    both = n_train.withColumn("_k", F.lit(1)).join(acc.withColumn("_k", F.lit(1)), "_k")
    return both.select(
        F.explode(F.array(*[
            F.struct(F.lit(o).alias("order"), F.col("n_train"), F.col("n_val"), F.col(f"a{o}").alias("accuracy"))
            for o in (0, 1, 2)
        ])).alias("r")
    ).select("r.*")
