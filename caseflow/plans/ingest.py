"""Ingestion jobs: raw procedure lines to a clean, typed event log.

Functions take ``(spark, data_dir)``; ``data_dir`` holds ``procedure_log``
and, for raw exports, ``export_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.labels import activity_category, discovery_label
from caseflow.operators import cleaning
from caseflow.versions import new_version, publish
from caseflow.workspace import job_dir, use_utc
from caseflow.sources.csv_logs import incomplete_exports, parse_exports, read_event_log, read_raw_export, write_event_log
from caseflow.sources.tables import raw_lines, read_procedure_log, read_table

COHORT_SIZE = 50


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return raw_lines(read_procedure_log(spark, data_dir))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placeable raw line as a typed event; nothing trimmed, lowercased or deduplicated."""
    return cleaning.clean_events(_raw(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and stop of every line parsed leniently (bad text becomes null)."""
    return cleaning.parse_times(_raw(spark, data_dir))


def timestamp_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, unreadable and parsed counts per raw timestamp column."""
    return cleaning.timestamp_validation_report(_raw(spark, data_dir))


def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Split the raw log into a clean event table and a quarantine table, and count reasons.

    Writes ``events`` (kept lines), ``quarantine`` (dropped lines with their
    reason, text as sent) and ``reason_counts`` under ``out_dir``; the two
    tables cover every raw line exactly once.  Returns ``out_dir``.
    """
    use_utc(spark)
    out_dir = out_dir or job_dir(spark, data_dir, "quarantine")
    raw = read_procedure_log(spark, data_dir).select(
        "line_no", "source_file", "encounter", "start", "stop", "description"
    )
    cleaning.quarantined_lines(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cleaning.clean_events(raw).write.mode("overwrite").parquet(f"{out_dir}/events")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    counts = quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))
    counts.coalesce(1).write.mode("overwrite").json(f"{out_dir}/reason_counts")
    return out_dir


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return the quarantined lines, each with its reason."""
    out_dir = quarantine_job(spark, data_dir)
    return spark.read.parquet(f"{out_dir}/quarantine")


def first_cases(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE) -> DataFrame:
    """Every clean event of the first ``n`` cases in file order."""
    return cleaning.first_cases(clean_log(spark, data_dir), n)


def processed_cohort(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE) -> DataFrame:
    """The processed log rows: cohort events with ``event_ts`` = start, keeping ``line_no`` for ordering."""
    return first_cases(spark, data_dir, n).withColumn("event_ts", F.col("start_ts"))


def ingest_clean_log(
    spark: SparkSession, data_dir: str, out_path: str | None = None, n: int = COHORT_SIZE
) -> DataFrame:
    """The ingestion job: clean the raw log, keep the first ``n`` cases, write the processed log.

    The log is written as CSV with header under its exchange names, ordered
    by case, start, end and file order, replacing earlier output.  Returns
    the rows written.
    """
    out_path = out_path or job_dir(spark, data_dir, "processed_log")
    log = processed_cohort(spark, data_dir, n)
    write_event_log(log, out_path)
    return log.select("case_id", "activity", "start_ts", "end_ts", "event_ts")


def ingest_raw_export(spark: SparkSession, export_path: str, out_path: str, n: int | None = None) -> DataFrame:
    """The ingestion job over a raw ``;``-separated CSV export: every case, or the first ``n``."""
    log = cleaning.clean_events(read_raw_export(spark, export_path))
    if n is not None:
        log = cleaning.first_cases(log, n)
    log = log.withColumn("event_ts", F.col("start_ts"))
    write_event_log(log, out_path)
    return log.select("case_id", "activity", "start_ts", "end_ts", "event_ts")


def ingest_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the raw exports in table ``export_files`` into the clean event log of every encounter.

    Writes the processed log to ``log`` and the files that lack a needed column
    to ``incomplete_files`` under ``out_dir``, replacing earlier output.
    Returns the rows of the log, each with its ``file_id``.
    """
    use_utc(spark)
    out_dir = out_dir or job_dir(spark, data_dir, "csv_exports")
    files = read_table(spark, data_dir, "export_files")
    log = cleaning.clean_events(parse_exports(files))
    write_event_log(log.withColumn("event_ts", F.col("start_ts")), f"{out_dir}/log")
    incomplete_exports(files).write.mode("overwrite").json(f"{out_dir}/incomplete_files")
    return log.select("line_no.file_id", "case_id", "activity", "start_ts", "end_ts")


def merged_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the line feed and the exports of ``export_files`` together: every event once, and how often each sent it.

    Rows that agree in case, activity, start and end are one event.  The merged
    log is published in place of the former one.
    """
    use_utc(spark)
    event = ["case_id", "activity", "start_ts", "end_ts"]
    lines = clean_log(spark, data_dir).select(*event, F.lit(1).alias("line"), F.lit(0).alias("record"))
    exports = cleaning.clean_events(parse_exports(read_table(spark, data_dir, "export_files")))
    records = exports.select(*event, F.lit(0).alias("line"), F.lit(1).alias("record"))
    merged = lines.unionByName(records).groupBy(*event).agg(F.sum("line").alias("n_lines"), F.sum("record").alias("n_records"))
    base = out_dir or job_dir(spark, data_dir, "merged_event_log")
    version = new_version(base)
    merged.write.parquet(version)
    return spark.read.parquet(publish(spark, base, version))


def event_log_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the processed log and read it back with strict timestamp parsing."""
    out_path = out_path or job_dir(spark, data_dir, "processed_log_roundtrip")
    ingest_clean_log(spark, data_dir, out_path)
    return read_event_log(spark, out_path, strict=True)


def activity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw description with its normalised label and discovery category."""
    raw = _raw(spark, data_dir)
    labels = raw.select("description").distinct()
    return labels.select(
        "description",
        discovery_label("description").alias("label"),
        activity_category("description").alias("category"),
    )
