"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of landed procedure lines, as exported by the source feed.
RAW_LINE_SCHEMA = (
    "line_no bigint, source_file string, received_at timestamp, start string, stop string, "
    "patient string, encounter string, code string, description string, base_cost double, "
    "reason_code string, reason_description string"
)

# Schema of logged emergency steps.
CARE_EVENT_SCHEMA = (
    "event_seq bigint, case_id string, activity string, start_ts timestamp, end_ts timestamp, resource string"
)

# Schema of submitted scoring requests.
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, case_id string, channel string, procedures array<string>"
)


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of rows from Parquet files appearing in ``landing_dir`` (oldest files first).

    Files may sit in sub-folders (one folder per drop); ``file_glob`` filters file names.
    """
    reader = (
        spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def raw_line_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw procedure lines as a stream."""
    return landing_stream(spark, landing_dir, RAW_LINE_SCHEMA, file_glob, max_files_per_trigger)
