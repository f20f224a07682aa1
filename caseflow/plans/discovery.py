"""Process discovery and waiting analysis over the hospital procedure log.

The discovery input is every clean event (no cohort) with labels collapsed
into categories, restricted to cases with two or more events and ordered by
start, end and line number.  Functions take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import discovery as disc
from caseflow.operators import waiting as wait
from caseflow.plans.ingest import clean_log
from caseflow.sources.tables import table_path

TIE = "line_no"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_log(spark, data_dir)


def case_size_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per encounter: an upper bound of clean events per case, from one column."""
    return spark.read.parquet(table_path(data_dir, "procedure_log")).select(F.col("encounter").alias("case_id"))


def sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with categories, ordered per case, with successor columns."""
    return disc.discovery_log(_events(spark, data_dir), tie_col=TIE, size_hint=case_size_hint(spark, data_dir))


def discovery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovery input rows with their 1-based position ``seq`` in the case."""
    return sequenced(spark, data_dir).select(TIE, "case_id", "activity", "start_ts", "end_ts", "seq")


def dfg_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each activity directly follows another within a case."""
    return disc.dfg_frequency(sequenced(spark, data_dir))


def dfg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean start-to-start time per directly-follows edge."""
    return disc.dfg_performance(sequenced(spark, data_dir))


def start_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases counted by their first activity."""
    return disc.start_activities(sequenced(spark, data_dir))


def end_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases counted by their last activity."""
    return disc.end_activities(sequenced(spark, data_dir))


def event_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discovery event with the next activity and start of its case."""
    return disc.successors(sequenced(spark, data_dir), TIE)


def dfg_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and cases per collapsed activity among cases of two or more events."""
    return disc.activity_node_counts(sequenced(spark, data_dir))


def procedure_trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category sequences of encounters and how many cases follow each."""
    return disc.trace_variants(sequenced(spark, data_dir))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """US federal and Massachusetts holidays for the years of the clean log, plus the next."""
    return wait.holiday_calendar(_events(spark, data_dir))


def day_type_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday, weekend or weekday label of every UTC start date of the clean log."""
    events = _events(spark, data_dir)
    return wait.day_types_of_dates(events)


def _transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait.transitions(sequenced(spark, data_dir), tie_col=TIE)


def waiting_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transition with gap, floored wait and calendar flags of its start."""
    return _transitions(spark, data_dir)


def wait_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transition's wait under the three calendar segmentations."""
    return wait.wait_segments(_transitions(spark, data_dir), TIE)


def wait_summary_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quantiles of positive waits for day and night transitions."""
    segs = wait.wait_segments(_transitions(spark, data_dir), TIE)
    day_night = [s for s in wait.SEGMENTS if s[0] == "time_of_day"]
    return wait.wait_summary(segs, day_night).drop("dimension")


def wait_summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-wait quantiles for all seven calendar segments."""
    return wait.wait_summary(wait.wait_segments(_transitions(spark, data_dir), TIE))


def wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based wait quantiles per segment with exact counts, for very large logs."""
    return wait.approx_wait_summary(wait.wait_segments(_transitions(spark, data_dir), TIE))


def wait_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of log-scaled positive waits per non-empty segment."""
    return wait.wait_box_stats(wait.wait_segments(_transitions(spark, data_dir), TIE))


def wait_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECDF of positive waits per non-empty segment."""
    return wait.wait_ecdf(wait.wait_segments(_transitions(spark, data_dir), TIE))


def edge_wait_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median wait per edge and day type."""
    return wait.edge_wait_by_day_type(_transitions(spark, data_dir))


def bottleneck_edges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` edges with the longest mean wait."""
    return wait.bottleneck_edges(_transitions(spark, data_dir), k)


def conformance_check(
    spark: SparkSession, data_dir: str, model: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Per encounter: how far its transitions deviate from a process model.

    ``model`` gives the intended process as allowed edges ``(source, target)``
    and endpoints ``(position, activity)``; without it, the log's own filtered
    model is used.  The ordered log is checkpointed, so it is ordered once.
    """
    from caseflow.operators.conformance import conformance, discover_reference_model
    from caseflow.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    seq = sequenced(spark, data_dir).select("case_id", "activity", "next_activity", "seq", "case_size").checkpoint()
    edges, ends = model or discover_reference_model(seq)
    return conformance(seq, edges, ends)


def next_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of predicting each encounter's next activity from its history."""
    from caseflow.operators.conformance import next_activity_accuracy

    return next_activity_accuracy(sequenced(spark, data_dir))


# Columns of the transition report returned by the discovery job.
REPORT_COLUMNS = (
    "case_id", "activity", "next_activity", "start_ts", "end_ts", "next_start",
    "raw_gap_min", "waiting_min", "date", "is_holiday", "is_weekend", "day_type",
)


def discover_process(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The discovery job over the processed cohort log; returns the transition report rows.

    Reads the processed log written by the ingestion job with strict
    timestamp parsing, collapses labels, keeps cases of two or more events
    and pairs consecutive events.  The sequenced log is checkpointed once
    (lineage cut in the shared checkpoint folder) and feeds every output:
    the transition report (CSV) and, as Parquet tables, the frequency and
    performance process maps, start and end activities, the day/night wait
    summary, and box and ECDF statistics for the three segmentations.
    """
    from caseflow.plans.ingest import ingest_clean_log
    from caseflow.sources.csv_logs import read_event_log, write_transition_report
    from caseflow.workspace import ensure_checkpoint_dir, job_dir, use_utc

    use_utc(spark)
    out = out_dir or job_dir(spark, data_dir, "discovery")
    log_path = f"{out}/processed_log"
    ingest_clean_log(spark, data_dir, log_path)
    log = read_event_log(spark, log_path, strict=True, with_position=True)
    events = log.select("line_no", "case_id", "activity", "start_ts", "end_ts")
    ensure_checkpoint_dir(spark)
    seq = disc.discovery_log(events, tie_col="line_no").checkpoint(eager=True)
    trans = wait.transitions(seq, tie_col="line_no")
    write_transition_report(trans, f"{out}/waiting_transitions")
    segs = wait.wait_segments(trans, "line_no")
    day_night = [s for s in wait.SEGMENTS if s[0] == "time_of_day"]
    side = {
        "dfg_frequency": disc.dfg_frequency(seq),
        "dfg_performance": disc.dfg_performance(seq),
        "start_activities": disc.start_activities(seq),
        "end_activities": disc.end_activities(seq),
        "wait_summary_day_night": wait.wait_summary(segs, day_night).drop("dimension"),
        "wait_box_stats": wait.wait_box_stats(segs),
        "wait_ecdf": wait.wait_ecdf(segs),
    }
    for name, df in side.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return trans.select(*REPORT_COLUMNS)
