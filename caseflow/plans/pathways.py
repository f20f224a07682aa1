"""The intended process against the real one, and what an event's past says about what comes next.

Functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.calendar import utc_date, year_week
from caseflow.functions.labels import activity_category
from caseflow.operators.alignment import align
from caseflow.operators.cleaning import clean_events
from caseflow.operators.discovery import with_categories
from caseflow.operators.drift import weekly_drift
from caseflow.operators.features import event_features, validation_flag
from caseflow.operators.models import prediction_metrics
from caseflow.operators.readmission import readmissions as stays_after_discharge
from caseflow.operators.sequencing import sequence_cases
from caseflow.operators.unusual import case_profile, unusual_scores
from caseflow.operators.waiting_model import (
    TARGET, WaitingModel, case_error, fit_waiting_model, load_waiting_model, predict_waits, save_waiting_model, waiting_examples,
)
from caseflow.plans.discovery import case_size_hint, sequenced
from caseflow.plans.ingest import clean_log
from caseflow.sources.tables import RAW_COLUMNS, read_procedure_log, read_table
from caseflow.versions import new_version, publish
from caseflow.workspace import job_dir, saved, use_utc


def pathway_alignment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each encounter is from the intended process, as the fewest edits that make it follow the rules.

    Writes and publishes two tables: ``cases``, which is returned, and
    ``deviations``, every edit of one cheapest set.
    """
    use_utc(spark)
    rules = read_table(spark, data_dir, "pathway_rules").select(
        *[F.when(F.col(c).isNotNull(), activity_category(c)).alias(c) for c in ("activity", "next_activity")]
    )
    cases, deviations = align(sequenced(spark, data_dir), rules)
    base = out_dir or job_dir(spark, data_dir, "pathway_alignment")
    version = new_version(base)
    cases.write.parquet(f"{version}/cases")
    deviations.write.parquet(f"{version}/deviations")
    publish(spark, base, version)
    return spark.read.parquet(f"{version}/cases")


def build_event_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and publish a feature table with a row for each event of the clean log, known when it starts."""
    use_utc(spark)
    base = out_dir or job_dir(spark, data_dir, "event_features")
    version = new_version(base)
    event_features(clean_log(spark, data_dir), size_hint=case_size_hint(spark, data_dir)).write.parquet(version)
    return spark.read.parquet(publish(spark, base, version))


def train_waiting_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn how long patients wait after an activity; returns true and predicted waits of the validation cases.

    A seeded fifth of the cases validates.  The saved model is loaded again to
    predict them, and it is published with a ``report`` of its errors and of
    that of always guessing the median wait.
    """
    use_utc(spark)
    events = with_categories(clean_log(spark, data_dir))
    ordered = sequence_cases(events, lead_cols=("start_ts",), lag_cols=("start_ts", "end_ts"), size_hint=case_size_hint(spark, data_dir))
    examples = saved(waiting_examples(ordered).withColumn("is_validation", validation_flag()), "waiting-examples")
    held, train = examples.where("is_validation"), examples.where("not is_validation")
    model = fit_waiting_model(train)
    if model is None:  # nothing to learn from: no wait is known
        model = WaitingModel(0.0, [])
    base = out_dir or job_dir(spark, data_dir, "waiting_models")
    version = new_version(base)
    model = load_waiting_model(spark, save_waiting_model(spark, model, version))
    predicted = saved(predict_waits(model, held), "waiting-predictions")
    report = prediction_metrics(predicted, train.count(), TARGET).crossJoin(case_error(predicted, model.guess))  # one row each
    report.coalesce(1).write.json(f"{version}/report")
    publish(spark, base, version)
    return predicted.select("line_no", "case_id", TARGET, F.col("prediction").alias("predicted_min"))


def process_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each week's directly-follows pairs differ from those of the week before, and whether by more than chance."""
    pairs = sequenced(spark, data_dir).where("seq < case_size")
    return weekly_drift(pairs.select(
        year_week(utc_date("start_ts")).alias("year_week"), "case_id", F.col("activity").alias("source"), F.col("next_activity").alias("target")
    ))


def unusual_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A score from 0 to 1 for every encounter of two or more events: how unlike the others its timing and path are."""
    return unusual_scores(saved(case_profile(sequenced(spark, data_dir)), "case-profiles"))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stays of every patient, and which of them begin within 30 days of a discharge."""
    use_utc(spark)
    lines = read_procedure_log(spark, data_dir).select(*RAW_COLUMNS, "patient")
    return stays_after_discharge(clean_events(lines, also=["patient"]))
