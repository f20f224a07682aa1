"""Per-case features for duration models, and the splits and metrics around them.

The feature stage sees labels trimmed of surrounding Unicode white space but
otherwise as sent (case, punctuation and inner spaces kept, no collapse).
The vocabulary is the top-K labels by event count, ties by label in binary
order; K is small, so the vocabulary is the only thing collected to the
driver, and it then drives a broadcast filter and fixed per-label counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import day_name, utc_date
from caseflow.functions.labels import trim_label
from caseflow.functions.numeric import minutes_between
from caseflow.operators.quantiles import exact_quantiles, ranked_values
from caseflow.operators.sequencing import DEFAULT_HOT_CASE_ROWS, sequence_cases

DEFAULT_TOP_K = 50


def case_summary(events: DataFrame, keep_positive: bool = True) -> DataFrame:
    """Per case: first start, last end, events, duration in minutes and hours.

    A partially aggregated ``groupBy``: a huge case folds into one row per
    map task before the shuffle.  Cases of zero or negative duration are
    dropped when ``keep_positive``.
    """
    return with_durations(case_spans(events), keep_positive)


def case_spans(events: DataFrame) -> DataFrame:
    """Per case: first start, last end and events.  Spans of parts of a log merge by min, max and sum."""
    return events.groupBy("case_id").agg(
        F.min("start_ts").alias("encounter_start"),
        F.max("end_ts").alias("encounter_end"),
        F.count(F.lit(1)).alias("event_count"),
    )


def with_durations(spans: DataFrame, keep_positive: bool = True) -> DataFrame:
    """Case spans with their duration in minutes and hours."""
    out = spans.withColumn("encounter_duration_minutes", minutes_between("encounter_start", "encounter_end"))
    out = out.withColumn("total_hours", F.col("encounter_duration_minutes") / 60.0)
    if keep_positive:
        out = out.where(F.col("encounter_duration_minutes") > 0)
    return out


def feature_labels(events: DataFrame) -> DataFrame:
    """Events with ``activity`` trimmed the way the feature stage sees it."""
    return events.withColumn("activity", trim_label("activity"))


def activity_counts(events: DataFrame) -> DataFrame:
    """Events per trimmed label."""
    return feature_labels(events).groupBy("activity").agg(F.count(F.lit(1)).alias("n"))


def top_activities(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent trimmed labels with ``rank`` 1..k (ties by label, binary order)."""
    counts = activity_counts(events)
    top = counts.orderBy(F.desc("n"), "activity").limit(k)
    # The ranking window runs over at most k rows, after the top-k.
    w = Window.orderBy(F.desc("n"), "activity")
    return top.select(F.row_number().over(w).alias("rank"), "activity", "n")


def vocabulary(events: DataFrame, k: int = DEFAULT_TOP_K) -> list[str]:
    """The top-``k`` labels as a Python list, in rank order (at most ``k`` values)."""
    return [r["activity"] for r in top_activities(events, k).orderBy("rank").collect()]


def activity_count_matrix(events: DataFrame, vocab: list[str]) -> DataFrame:
    """Long-form counts ``(case_id, activity, n)`` for labels of the vocabulary; absent pairs mean 0."""
    labelled = feature_labels(events)
    vocab_df = labelled.sparkSession.createDataFrame([(v,) for v in vocab], "activity string")
    return (
        labelled.join(F.broadcast(vocab_df), "activity", "left_semi")
        .groupBy("case_id", "activity").agg(F.count(F.lit(1)).alias("n"))
    )


def case_features(events: DataFrame, vocab: list[str], keep_positive: bool = True) -> DataFrame:
    """Case summary plus ``proc_counts``: a map from every vocabulary label to the case's count (0 if none).

    One aggregation does it all: the per-label counts are conditional counts
    in the same ``groupBy`` as the summary, so no pivot and no join are needed.
    """
    labelled = feature_labels(events)
    counts = [F.count_if(F.col("activity") == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(vocab)]
    agg = labelled.groupBy("case_id").agg(
        F.min("start_ts").alias("encounter_start"),
        F.max("end_ts").alias("encounter_end"),
        F.count(F.lit(1)).alias("event_count"),
        *counts,
    )
    minutes = minutes_between("encounter_start", "encounter_end")
    if vocab:
        proc = F.map_from_arrays(
            F.array(*[F.lit(v) for v in vocab]), F.array(*[F.col(f"_c{i}") for i in range(len(vocab))])
        )
    else:
        proc = F.create_map().cast("map<string,bigint>")
    out = agg.select(
        "case_id", "encounter_start", "encounter_end", "event_count",
        minutes.alias("encounter_duration_minutes"), (minutes / 60.0).alias("total_hours"),
        proc.alias("proc_counts"),
    )
    if keep_positive:
        out = out.where(F.col("encounter_duration_minutes") > 0)
    return out


def validation_flag(case_id: F.Column | str = "case_id", seed: int = 42, validation_percent: int = 20) -> F.Column:
    """True for validation cases: ``md5('<seed>:<case_id>')`` prefix mod 100 below the share.

    The first 8 hex digits of the MD5 are read as an unsigned integer, so
    the assignment depends only on the case id and the seed; as a column it
    needs no join wherever case ids are at hand.
    """
    cid = F.col(case_id) if isinstance(case_id, str) else case_id
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), cid)), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100)) < validation_percent


def split_random(cases: DataFrame, seed: int = 42, validation_percent: int = 20) -> DataFrame:
    """Layout-independent 80/20 style split: ``(case_id, is_validation)`` per case."""
    return cases.select("case_id", validation_flag("case_id", seed, validation_percent).alias("is_validation"))


def split_by_time(cases: DataFrame, validation_fraction: float = 0.2) -> DataFrame:
    """Chronological split: cases starting after the cutoff validate.

    The cutoff is the smallest start ``t`` with at least ``1 - f`` of the
    cases starting at or before ``t``: an exact lower quantile of the start
    times, found with the distributed rank machinery (no single-task sort).
    """
    starts = cases.select(F.unix_micros("encounter_start").alias("_t"), F.lit(1).alias("_g"))
    ranked = ranked_values(starts, ["_g"], "_t")
    need = F.ceil(F.lit(1.0 - validation_fraction) * F.col("_n") - F.lit(1e-9))
    cutoff = ranked.where(F.col("_cum") >= need).groupBy("_g").agg(F.min("_t").alias("_cut"))
    return (
        cases.withColumn("_g", F.lit(1)).join(F.broadcast(cutoff), "_g", "left")
        .select(
            "case_id", "encounter_start",
            F.coalesce(F.unix_micros("encounter_start") > F.col("_cut"), F.lit(False)).alias("is_validation"),
        )
    )


def mean_predictor_metrics(labelled: DataFrame, target: str = "encounter_duration_minutes") -> DataFrame:
    """MAE and R-squared of predicting the training mean for every validation case.

    Input rows carry ``is_validation`` and the target.  Counts and the two
    means are scalars from one aggregation; the errors are a second
    aggregation over the validation rows with those scalars as literals.
    R-squared is null when the validation variance is zero, and both
    metrics are null without validation cases.
    """
    y = F.col(target)
    val = F.col("is_validation")
    stats = labelled.agg(
        F.count_if(~val).alias("n_train"), F.count_if(val).alias("n_val"),
        F.avg(F.when(~val, y)).alias("p"), F.avg(F.when(val, y)).alias("mv"),
    ).first()
    p = F.lit(stats["p"]).cast("double")
    mv = F.lit(stats["mv"]).cast("double")
    errs = labelled.where(val).agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) ** 2).alias("_sse"),
        F.sum((y - mv) ** 2).alias("_sst"),
    )
    return errs.select(
        F.lit(stats["n_train"]).cast("long").alias("n_train"),
        F.lit(stats["n_val"]).cast("long").alias("n_val"),
        F.when(F.lit(stats["n_val"]) > 0, F.col("mae")).alias("mae"),
        F.when((F.lit(stats["n_val"]) > 0) & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def procedure_count_columns(procedures: F.Column, vocab: list[str]) -> list[F.Column]:
    """Per vocabulary label, how many elements of a list match it after trimming (case kept).

    Higher-order functions on each row's own list: no explode, no shuffle.
    A null list gives null counts.
    """
    trimmed = F.transform(procedures, lambda e: trim_label(e))

    def matches(label: str):
        # A one-argument lambda: Spark passes (element, index) to two-argument ones.
        return lambda e: e == F.lit(label)

    return [F.size(F.filter(trimmed, matches(v))).cast("long") for v in vocab]


def encode_procedure_lists(requests: DataFrame, vocab: list[str]) -> DataFrame:
    """Long-form counts ``(request_id, activity, n)`` of trimmed list elements in the vocabulary.

    Counts come from higher-order functions over each row's list, then only
    the non-zero entries are exploded; requests never move between tasks.
    Null elements and unknown labels drop out; null or empty lists give no rows.
    """
    if not vocab:
        return requests.sparkSession.createDataFrame([], "request_id bigint, activity string, n bigint")
    counts = procedure_count_columns(F.col("procedures"), vocab)
    as_map = F.map_from_arrays(F.array(*[F.lit(v) for v in vocab]), F.array(*counts))
    return (
        requests.where(F.size("procedures") > 0)
        .select("request_id", F.explode(F.map_filter(as_map, lambda k, n: n > 0)).alias("activity", "n"))
    )


def duration_outliers(
    cases: DataFrame, value: str, keep_cols: list[str], whisker: float = 1.5
) -> DataFrame:
    """Cases whose ``value`` exceeds the upper fence ``q3 + whisker * (q3 - q1)`` of all cases.

    Quartiles are exact (distributed ranks); the one-row fence is broadcast.
    """
    q = exact_quantiles(
        cases.withColumn("_g", F.lit(1)), ["_g"], value, {"q1": 0.25, "q3": 0.75}
    ).select("_g", (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    return (
        cases.withColumn("_g", F.lit(1)).join(F.broadcast(q), "_g")
        .where(F.col(value) > F.col("upper_fence"))
        .select(*keep_cols, value, "upper_fence")
    )


def event_features(events: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS, size_hint: DataFrame | None = None) -> DataFrame:
    """One row per event: its trimmed label, place in the case, minutes since the start before it, and weekday.

    Only what came before an event counts, so its features stay as they are
    when the case goes on.
    """
    ordered = sequence_cases(
        feature_labels(events), lead_cols=(), lag_cols=("start_ts",), hot_case_rows=hot_case_rows, size_hint=size_hint
    )
    return ordered.select(
        "line_no", "case_id", "activity", "start_ts", "seq",
        minutes_between("prev_start_ts", "start_ts").alias("minutes_since_previous"), day_name(utc_date("start_ts")).alias("day_name"),
    )
