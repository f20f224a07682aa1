"""The operations dashboard's figures, for every shift and week filter at once.

Input is every raw procedure line whose start and stop parse (no cohort,
null case ids kept).  Functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import kpis
from caseflow.versions import current_version, new_version, publish
from caseflow.workspace import job_dir, use_utc
from caseflow.sources.tables import raw_lines, read_procedure_log


def kpi_service_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable raw line with service minutes and calendar labels."""
    use_utc(spark)
    return kpis.raw_service_times(raw_lines(read_procedure_log(spark, data_dir)))


def kpi_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week choices per shift filter."""
    return kpis.weeks(kpi_service_times(spark, data_dir))


def kpi_event_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per shift and week filter."""
    return kpis.event_totals(kpi_service_times(spark, data_dir))


def kpi_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean service minutes by weekday, per shift filter."""
    return kpis.mean_by_weekday(kpi_service_times(spark, data_dir))


def kpi_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean service minutes per day within each week, per shift filter."""
    return kpis.mean_by_day(kpi_service_times(spark, data_dir))


def kpi_by_hour(spark: SparkSession, data_dir: str, target_min: float = kpis.DEFAULT_TARGET_MIN) -> DataFrame:
    """Mean service minutes by hour per shift and week filter, against a target."""
    return kpis.mean_by_hour(kpi_service_times(spark, data_dir), target_min)


SNAPSHOT_TABLES = ("weeks", "event_totals", "by_weekday", "by_day", "by_hour")


def kpi_dashboard_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precompute every dashboard figure and replace the previous snapshot as a whole.

    The readable lines are materialised once (a Parquet stage table in the
    snapshot folder, which also cuts lineage), and the five figure tables are
    computed from it.  The new snapshot is written to a fresh version folder
    and then published by a numbered pointer, so readers find the former one until
    it is complete.  Returns the event totals of the new snapshot.
    """
    base = out_dir or job_dir(spark, data_dir, "kpi_snapshot")
    version = new_version(base)
    kpi_service_times(spark, data_dir).write.mode("overwrite").parquet(f"{version}/service_times")
    kpi = spark.read.parquet(f"{version}/service_times")
    figures = {
        "weeks": kpis.weeks(kpi),
        "event_totals": kpis.event_totals(kpi),
        "by_weekday": kpis.mean_by_weekday(kpi),
        "by_day": kpis.mean_by_day(kpi),
        "by_hour": kpis.mean_by_hour(kpi),
    }
    for name, df in figures.items():
        df.write.mode("overwrite").parquet(f"{version}/{name}")
    publish(spark, base, version)
    return spark.read.parquet(f"{version}/event_totals")


def current_snapshot(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one figure table of the published snapshot under ``base``."""
    return spark.read.parquet(f"{current_version(spark, base)}/{table}")
