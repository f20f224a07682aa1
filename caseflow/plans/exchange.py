"""Jobs that hand the event log to others: to process-mining tools, and to analysts without identities.

Functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.labels import activity_category
from caseflow.operators.cleaning import clean_events
from caseflow.operators.release import release, session_secret
from caseflow.operators.sequencing import sequence_cases
from caseflow.plans.discovery import case_size_hint
from caseflow.plans.ingest import clean_log
from caseflow.sources.tables import RAW_COLUMNS, read_procedure_log
from caseflow.sources.xes import read_xes, write_xes
from caseflow.versions import new_version, publish
from caseflow.workspace import job_dir, use_utc


def export_xes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean log as XES, publish the files in place of the former ones, and return what they hold."""
    use_utc(spark)
    base = out_dir or job_dir(spark, data_dir, "xes")
    ordered = sequence_cases(clean_log(spark, data_dir), lead_cols=(), size_hint=case_size_hint(spark, data_dir))
    return read_xes(spark, publish(spark, base, write_xes(ordered, new_version(base))))


def pseudonymised_log(spark: SparkSession, data_dir: str, least_patients: int = 5) -> DataFrame:
    """The clean log with pseudonyms for patients and encounters, and without rare activities.

    The secret behind the pseudonyms comes from the session's settings, see
    :func:`caseflow.operators.release.session_secret`.
    """
    use_utc(spark)
    lines = read_procedure_log(spark, data_dir).select(*RAW_COLUMNS, "patient")
    events = clean_events(lines, also=["patient"]).withColumn("activity", activity_category("activity"))
    return release(events, session_secret(spark), least_patients)
