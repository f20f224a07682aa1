"""Table access by name inside a data folder, and the raw procedure feed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw procedure columns the pipeline reads, by their names in the landing table.
RAW_COLUMNS = ("line_no", "encounter", "start", "stop", "description")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table; a missing table raises instead of returning no rows."""
    return spark.read.parquet(table_path(data_dir, name))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path isn't there, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def landed_files(data_dir: str, name: str) -> str:
    """Pattern of table ``name`` as a landing place: file streams take one file or a folder of parts by it."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_procedure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed procedure lines, one row per line, text kept as sent."""
    return read_table(spark, data_dir, "procedure_log")


def read_care_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emergency-department flow log, already typed."""
    return read_table(spark, data_dir, "care_events")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure lists submitted for a duration estimate."""
    return read_table(spark, data_dir, "scoring_requests")


def raw_lines(procedure_log: DataFrame) -> DataFrame:
    """The four raw columns the event log is made of, plus the line position."""
    return procedure_log.select(*RAW_COLUMNS)


def care_events_as_log(care_events: DataFrame) -> DataFrame:
    """Emergency steps in the event-log shape: ``event_seq`` orders ties like a line number."""
    return care_events.select(
        "event_seq", "case_id", "activity",
        F.col("start_ts").cast("timestamp").alias("start_ts"),
        F.col("end_ts").cast("timestamp").alias("end_ts"),
    )
