"""Streaming jobs over landed raw lines and requests.

Each ``start_*`` function starts a query and returns the ``StreamingQuery``;
``available_now`` processes everything landed so far and stops, which is
how a scheduled job catches up.  The ``(spark, data_dir)`` functions run a
job over the tables of ``data_dir`` until caught up and return the result
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators import cleaning, kpis
from caseflow.sources.tables import RAW_COLUMNS, landed_files
from caseflow.streaming.sources import REQUEST_SCHEMA, landing_stream, raw_line_stream
from caseflow.workspace import job_dir, use_utc


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_incremental_ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    file_glob: str = "*.parquet", available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean landed lines and append the kept ones to a Parquet event table.

    The file sink commits each micro-batch through its own log together with
    the checkpoint, so after a stop and restart every line appears exactly
    once.  Late lines are appended when they land; written rows never change.
    """
    stream = raw_line_stream(spark, landing_dir, file_glob, max_files_per_trigger).select(*RAW_COLUMNS)
    writer = (
        cleaning.clean_events(stream).writeStream.format("parquet")
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch the event table up with every landed procedure line; returns the event table."""
    use_utc(spark)
    base = job_dir(spark, data_dir, "incremental_ingest")
    q = start_incremental_ingest(
        spark, landed_files(data_dir, "procedure_log"), f"{base}/events", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/events")


def start_kpi_by_hour(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    file_glob: str = "*.parquet", available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``(shift_filter, hour) -> n_events, mean_service_min`` current as lines land.

    A streaming aggregation whose running counts and means live in the state
    store of the checkpoint; each micro-batch replaces the small result
    table with the complete, current figures.
    """
    stream = raw_line_stream(spark, landing_dir, file_glob, max_files_per_trigger).select(*RAW_COLUMNS)
    kpi = kpis.raw_service_times(stream)
    agg = (
        kpi.withColumn("shift_filter", F.explode(F.array(F.lit("all"), F.col("shift"))))
        .groupBy("shift_filter", "hour")
        .agg(F.count(F.lit(1)).alias("n_events"), F.avg("service_min").alias("mean_service_min"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def streaming_kpi_by_hour(spark: SparkSession, data_dir: str, target_min: float = kpis.DEFAULT_TARGET_MIN) -> DataFrame:
    """Catch the hourly service-time KPI up with every landed line; flagged against the target."""
    use_utc(spark)
    base = job_dir(spark, data_dir, "streaming_kpi_by_hour")
    q = start_kpi_by_hour(spark, landed_files(data_dir, "procedure_log"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table").withColumn(
        "over_target", F.col("mean_service_min") > F.lit(float(target_min))
    )


def start_request_scoring(
    spark: SparkSession, landing_dir: str, model_path: str, table_dir: str, checkpoint_dir: str,
    file_glob: str = "*.parquet", available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score procedure lists as requests land, with one saved model for the whole run.

    The model is loaded once when the query starts; scoring is stateless,
    and the file sink with its checkpoint keeps every request exactly once.
    """
    from caseflow.plans.models import score_requests

    stream = landing_stream(spark, landing_dir, REQUEST_SCHEMA, file_glob, max_files_per_trigger)
    scores = score_requests(spark, stream, model_path)
    writer = (
        scores.writeStream.format("parquet").option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed request with the latest saved duration model; returns the score table."""
    from caseflow.plans.models import latest_model_path, train_duration_model_job

    use_utc(spark)
    model_path = latest_model_path(spark, data_dir)
    if model_path is None:
        _, model_path = train_duration_model_job(spark, data_dir)
    # scores of one model never mix with those of another: each has its own table and checkpoint
    base = job_dir(spark, data_dir, f"streaming_scores/{model_path.rsplit('/', 1)[-1]}")
    q = start_request_scoring(
        spark, landed_files(data_dir, "scoring_requests"), model_path, f"{base}/scores", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/scores")
