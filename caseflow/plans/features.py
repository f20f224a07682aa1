"""Feature jobs: case summaries, label vocabulary, count matrix and the feature table.

Functions take ``(spark, data_dir)``.  Over the whole clean log unless the
name says cohort: the project's own feature job works on the processed
50-case cohort log, read back leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import features as feat
from caseflow.plans.ingest import clean_log, ingest_clean_log
from caseflow.versions import current_version, new_version, publish
from caseflow.workspace import job_dir, use_utc
from caseflow.sources.csv_logs import read_event_log
from caseflow.sources.feature_tables import read_feature_table, write_feature_table
from caseflow.sources.tables import read_scoring_requests

TOP_K = feat.DEFAULT_TOP_K


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-case start, end, events and positive duration over the whole clean log."""
    return feat.case_summary(clean_log(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per trimmed procedure label."""
    return feat.activity_counts(clean_log(spark, data_dir))


def top_activities(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent trimmed labels."""
    return feat.top_activities(clean_log(spark, data_dir), k)


def activity_count_matrix(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Case-by-label counts over the top-``k`` vocabulary, long form."""
    events = clean_log(spark, data_dir)
    return feat.activity_count_matrix(events, feat.vocabulary(events, k))


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed cohort log as the feature stage reads it: written, then read leniently."""
    path = new_version(job_dir(spark, data_dir, "processed_log_for_features"))
    ingest_clean_log(spark, data_dir, path)
    return read_event_log(spark, path, strict=False)


def build_case_features(
    spark: SparkSession, data_dir: str, out_path: str | None = None, k: int = TOP_K
) -> DataFrame:
    """The feature job: cohort summary plus zero-filled top-``k`` counts, written as Parquet.

    Without ``out_path`` the table is published as the newest of the job's, see
    :func:`feature_table_path`.  Returns the features with counts as a ``map<label, count>``.
    """
    use_utc(spark)
    events = cohort_events(spark, data_dir)
    vocab = feat.vocabulary(events, k)
    features = feat.case_features(events, vocab)
    if out_path:
        write_feature_table(features, vocab, out_path)
    else:
        base = job_dir(spark, data_dir, "features")
        publish(spark, base, write_feature_table(features, vocab, new_version(base)))
    return features


def feature_table_path(spark: SparkSession, data_dir: str) -> str | None:
    """Where the newest feature table of the job lies; None before its first run."""
    return current_version(spark, job_dir(spark, data_dir, "features"))


def feature_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and read it back, counts gathered by label."""
    path = new_version(job_dir(spark, data_dir, "features_roundtrip"))
    build_case_features(spark, data_dir, path)
    return read_feature_table(spark, path)


def split_random(spark: SparkSession, data_dir: str, seed: int = 42, validation_percent: int = 20) -> DataFrame:
    """Seeded, layout-independent training / validation assignment of the summarised cases."""
    return feat.split_random(case_summary(spark, data_dir), seed, validation_percent)


def split_by_time(spark: SparkSession, data_dir: str, validation_fraction: float = 0.2) -> DataFrame:
    """Chronological split: the newest share of cases validates."""
    return feat.split_by_time(case_summary(spark, data_dir), validation_fraction)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R-squared of the training-mean predictor on the validation cases."""
    labelled = case_summary(spark, data_dir).withColumn("is_validation", feat.validation_flag())
    return feat.mean_predictor_metrics(labelled)


def encode_procedures(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Submitted procedure lists as counts over the feature vocabulary, long form."""
    use_utc(spark)
    vocab = feat.vocabulary(clean_log(spark, data_dir), k)
    return feat.encode_procedure_lists(read_scoring_requests(spark, data_dir), vocab)


def case_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose duration exceeds the upper box-plot fence of all encounters."""
    return feat.duration_outliers(
        case_summary(spark, data_dir), "encounter_duration_minutes", ["case_id", "event_count"]
    )


def full_log_features(spark: SparkSession, data_dir: str, k: int = TOP_K) -> tuple[DataFrame, list[str]]:
    """Features of every case of the clean log (no cohort) and the vocabulary used."""
    events = clean_log(spark, data_dir)
    vocab = feat.vocabulary(events, k)
    return feat.case_features(events, vocab), vocab


def with_split(features: DataFrame, seed: int = 42, validation_percent: int = 20) -> DataFrame:
    """Features with the ``is_validation`` flag of :func:`caseflow.operators.features.validation_flag`."""
    return features.withColumn("is_validation", feat.validation_flag("case_id", seed, validation_percent))


