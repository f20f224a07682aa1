"""Streams whose results depend on event order within a case, with late lines allowed.

Each micro-batch of cleaned lines goes through
:mod:`caseflow.streaming.incremental`: only the cases it touches are
recomputed, and the additive result tables are corrected by the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators import cleaning
from caseflow.operators import discovery as disc
from caseflow.operators import waiting as wait
from caseflow.operators.features import case_spans, with_durations
from caseflow.operators.quantiles import quantiles_from_counts, with_ranges
from caseflow.functions.numeric import round_half_even
from caseflow.sources.tables import RAW_COLUMNS, landed_files, read_procedure_log
from caseflow.streaming.incremental import commit_state, latest_state, merge_additive, merged_batches
from caseflow.streaming.sources import raw_line_stream
from caseflow.workspace import ensure_checkpoint_dir, job_dir, use_utc


def edge_contribution(events: DataFrame) -> DataFrame:
    """Directly-follows counts of the given cases' events."""
    return disc.dfg_frequency(disc.discovery_log(events))


def wait_contribution(events: DataFrame) -> DataFrame:
    """Counts of positive waits per (day/night segment, wait value) of the given cases."""
    trans = wait.transitions(disc.discovery_log(events))
    return (
        trans.where(F.col("waiting_min") > 0)
        .groupBy(F.col("time_of_day").alias("segment"), "waiting_min")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _start(spark, landing_dir, base, file_glob, handler, available_now, max_files) -> StreamingQuery:
    stream = raw_line_stream(spark, landing_dir, file_glob, max_files).select(*RAW_COLUMNS)
    writer = (
        cleaning.clean_events(stream).writeStream
        .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_streaming_dfg(spark: SparkSession, landing_dir: str, base: str, file_glob: str = "*.parquet",
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the frequency process map current under ``base``; late lines correct earlier pairs."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_additive(spark, batch, batch_id, f"{base}/events", f"{base}/edges",
                       edge_contribution, ["source", "target"], "frequency")

    return _start(spark, landing_dir, base, file_glob, handler, available_now, max_files_per_trigger)


def start_streaming_waits(spark: SparkSession, landing_dir: str, base: str, file_glob: str = "*.parquet",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep day/night positive-wait counts current; a late line can split an earlier transition."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_additive(spark, batch, batch_id, f"{base}/events", f"{base}/waits",
                       wait_contribution, ["segment", "waiting_min"], "_c")

    return _start(spark, landing_dir, base, file_glob, handler, available_now, max_files_per_trigger)


def streaming_dfg_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch the streamed process map up with every landed line; returns the edge table."""
    use_utc(spark)
    base = job_dir(spark, data_dir, "streaming_dfg")
    start_streaming_dfg(spark, landed_files(data_dir, "procedure_log"), base).awaitTermination()
    state = latest_state(spark, f"{base}/edges")
    return state.select("source", "target", F.col("frequency").cast("long").alias("frequency"))


def wait_summary_from_counts(counts: DataFrame) -> DataFrame:
    """Day and night rows of n and rounded quantiles from a (segment, waiting_min, _c) count table."""
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = with_ranges(counts, ["segment"], "waiting_min").checkpoint()
    q = quantiles_from_counts(ranged, ["segment"], "waiting_min", wait.SUMMARY_QUANTILES)
    segments = counts.sparkSession.createDataFrame([("day",), ("night",)], "segment string")
    return segments.join(F.broadcast(q), "segment", "left").select(
        "segment", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[round_half_even(F.col(c), 2).alias(c) for c in wait.SUMMARY_QUANTILES],
    )


def streaming_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch the streamed day/night wait counts up; returns the two summary rows."""
    use_utc(spark)
    base = job_dir(spark, data_dir, "streaming_waits")
    start_streaming_waits(spark, landed_files(data_dir, "procedure_log"), base).awaitTermination()
    return wait_summary_from_counts(latest_state(spark, f"{base}/waits"))


def upsert_case_summary_batches(
    spark: SparkSession, raw: DataFrame, base: str, batch_col: F.Column,
) -> DataFrame:
    """Merge the lines that arrived since the last call into a case-summary table; returns the table.

    ``batch_col`` assigns each raw line its batch number, increasing with
    arrival.  A batch has ended once a line of a later one is there; all ended
    batches that aren't merged yet are merged together: first start, last end
    and number of events of a case don't depend on how its lines are divided, so
    a backlog of many days costs one pass, and no merged line is read again.
    The newest batch, to which lines may still come, and lines without a batch
    number are never merged, but added to what each call returns.

    The table keeps cases whose duration isn't positive, since later lines
    may lengthen them; they are left out of what is returned.  A merge that
    fails leaves the last committed version in place, and one repeated
    without new batches changes nothing.
    """
    state_dir = f"{base}/ended"
    merged = latest_state(spark, state_dir)
    lines = raw.withColumn("_batch", batch_col)
    if merged is not None:
        lines = lines.where(F.col("_batch").isNull() | (F.col("_batch") > merged_batches(spark, state_dir)[-1]))
    newest = [r["_batch"] for r in lines.select("_batch").dropna().distinct().orderBy(F.desc("_batch")).limit(2).collect()]
    open_ = F.col("_batch").isNull() | (F.col("_batch") == newest[0]) if newest else F.lit(True)
    if len(newest) == 2:
        merged = commit_state(spark, _with_lines(merged, lines.where(~open_)), state_dir, newest[1])
    return with_durations(_with_lines(merged, lines.where(open_)))


def _with_lines(merged: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Case spans of the merged table and more raw lines."""
    spans = case_spans(cleaning.clean_events(lines.select(*RAW_COLUMNS)))
    if merged is None:
        return spans
    return merged.unionByName(spans).groupBy("case_id").agg(
        F.min("encounter_start").alias("encounter_start"),
        F.max("encounter_end").alias("encounter_end"),
        F.sum("event_count").alias("event_count"),
    )


def upsert_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the case summary current by merging arrivals by UTC day of ``received_at``."""
    use_utc(spark)
    raw = read_procedure_log(spark, data_dir).select(*RAW_COLUMNS, "received_at")
    day = F.datediff(F.col("received_at").cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return upsert_case_summary_batches(spark, raw, job_dir(spark, data_dir, "upsert_case_summary"), day)
