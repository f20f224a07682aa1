"""Process discovery and KPIs over the emergency-department flow log (``care_events``).

Steps are already typed; ``event_seq`` (export order) breaks ties like a
line number.  The same operators as for procedure logs apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.calendar import utc_hour
from caseflow.functions.numeric import floor_zero, minutes_between
from caseflow.operators import discovery as disc
from caseflow.operators import kpis
from caseflow.operators import waiting as wait
from caseflow.operators.crowding import hourly_demand, waits_by_crowding
from caseflow.operators.features import duration_outliers
from caseflow.operators.stays import eventual_followers as followers_at_any_distance
from caseflow.operators.stays import FINAL_STEPS, observed_stays, staying_curve
from caseflow.workspace import use_utc
from caseflow.sources.tables import care_events_as_log, read_care_events, table_path

TIE = "event_seq"


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return care_events_as_log(read_care_events(spark, data_dir))


def _placed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir).where(
        F.col("case_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )


def sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeable steps with categories, visits of 2+ steps, ordered, with successors."""
    hint = spark.read.parquet(table_path(data_dir, "care_events")).select("case_id")
    return disc.discovery_log(_placed_steps(spark, data_dir), tie_col=TIE, size_hint=hint)


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery input of emergency visits with positions within each visit."""
    return sequenced(spark, data_dir).select(TIE, "case_id", "activity", "start_ts", "end_ts", "seq")


def visit_dfg_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each step directly follows another in a visit."""
    return disc.dfg_frequency(sequenced(spark, data_dir))


def visit_dfg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean start-to-start time per step-to-step edge."""
    return disc.dfg_performance(sequenced(spark, data_dir))


def visit_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits counted by first and by last step."""
    return disc.endpoints(sequenced(spark, data_dir))


def _transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = sequenced(spark, data_dir)
    return wait.transitions(seq, tie_col=TIE)


def visit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step-to-step transition with gap, floored wait and calendar flags."""
    return _transitions(spark, data_dir)


def visit_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-wait quantiles of visits for all seven calendar segments."""
    return wait.wait_summary(wait.wait_segments(_transitions(spark, data_dir), TIE))


def visit_bottleneck_edges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The emergency transitions with the longest mean wait."""
    return wait.bottleneck_edges(_transitions(spark, data_dir), k)


def visit_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per visit; visits of zero or negative duration are omitted."""
    steps = _placed_steps(spark, data_dir)
    out = steps.groupBy("case_id").agg(
        F.min("start_ts").alias("visit_start"),
        F.max("end_ts").alias("visit_end"),
        F.count(F.lit(1)).alias("step_count"),
    ).withColumn("duration_minutes", minutes_between("visit_start", "visit_end"))
    return out.where(F.col("duration_minutes") > 0)


def visit_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose length of stay exceeds the upper box-plot fence of all visits."""
    return duration_outliers(visit_case_summary(spark, data_dir), "duration_minutes", ["case_id", "step_count"])


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct step sequences of visits and how many visits follow each."""
    return disc.trace_variants(sequenced(spark, data_dir))


def visit_kpi_by_hour(spark: SparkSession, data_dir: str, target_min: float = kpis.DEFAULT_TARGET_MIN) -> DataFrame:
    """Mean step duration by start hour per shift filter, flagged against a target."""
    kpi = kpis.service_times(_steps(spark, data_dir), key_cols=(TIE, "case_id"))
    return kpis.mean_by_hour(kpi, target_min, per_week=False)


def visit_wait_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of log-scaled positive waits of visits per calendar segment."""
    return wait.wait_box_stats(wait.wait_segments(_transitions(spark, data_dir), TIE))


def visit_wait_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECDF of positive waits of visits per calendar segment."""
    return wait.wait_ecdf(wait.wait_segments(_transitions(spark, data_dir), TIE))


def visit_edge_wait_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median wait per visit edge and day type."""
    return wait.edge_wait_by_day_type(_transitions(spark, data_dir))


def resource_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and mean service minutes of each staff role in each hour of the day (UTC)."""
    use_utc(spark)
    steps = read_care_events(spark, data_dir).where("start_ts is not null and end_ts is not null")
    return steps.groupBy("resource", utc_hour("start_ts").alias("hour")).agg(
        F.count("*").alias("n_steps"), F.avg(floor_zero(minutes_between("start_ts", "end_ts"))).alias("mean_service_min")
    )


def hourly_visit_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, departures and patients present in every hour from the first visit to the last.

    Each arrival and departure is counted once in its own hour; who is present
    follows from the running totals, so a long stay costs no more than a short one.
    """
    hour_us = 3_600_000_000
    hour = lambda ts: F.floor(F.unix_micros(ts) / F.lit(hour_us)).cast("long")
    visits = visit_case_summary(spark, data_dir).select("visit_start", "visit_end")
    turns = visits.select(F.explode(F.array(
        F.struct(hour(F.col("visit_start")).alias("h"), F.lit(1).alias("sign"), F.unix_micros("visit_start").alias("at")),
        F.struct(hour(F.col("visit_end")).alias("h"), F.lit(-1).alias("sign"), F.unix_micros("visit_end").alias("at")),
    )).alias("t")).select("t.*")
    counts = turns.groupBy("h").agg(
        F.count_if(F.col("sign") == 1).alias("arrivals"), F.count_if(F.col("sign") == -1).alias("departures"),
        F.sum(F.col("sign") * ((F.col("h") + 1) * hour_us - F.col("at"))).alias("partial"),
    )
    hours = counts.agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("h"))
    # one row for each hour of the log's time span, however many visits there are
    earlier = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hours.join(counts, "h", "left").na.fill(0)
        .withColumn("present_at_start", F.coalesce(F.sum(F.col("arrivals") - F.col("departures")).over(earlier), F.lit(0)))
        .select(
            F.timestamp_micros(F.col("h") * hour_us).alias("hour_start"), "arrivals", "departures", "present_at_start",
            (F.col("present_at_start") + F.col("partial") / hour_us).alias("mean_present"),
        )
    )


def staff_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most steps of each role at once, and the staff hours they take, in every hour in which one runs.

    Steps logged twice count once; those that don't take any time aren't counted.
    """
    use_utc(spark)
    columns = ["case_id", "activity", "start_ts", "end_ts", "resource"]
    steps = read_care_events(spark, data_dir).select(*columns).where("start_ts < end_ts").distinct()
    return hourly_demand(steps, "resource")


def wait_by_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wait of each edge changes with the number of visits in the department when it begins."""
    return waits_by_crowding(_transitions(spark, data_dir), visit_case_summary(spark, data_dir))


def stay_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a visit lasts longer than a given number of minutes, open visits included."""
    return staying_curve(observed_stays(disc.with_categories(_placed_steps(spark, data_dir)), FINAL_STEPS))


def eventual_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how soon one step of a visit is followed by another at any distance."""
    return followers_at_any_distance(sequenced(spark, data_dir))
