"""Incrementally maintained per-case results, for logs where late lines rewrite history.

A line that lands late can fall between two events of its case that were
already paired, so a directly-follows count or a wait computed earlier
changes.  Results are therefore kept as *additive* tables recomputed only for
the cases a batch touches:

* every batch's clean events are appended to an event table partitioned by
  batch and by a hash bucket of the case, so the events of the touched
  cases are read from their buckets only;
* a batch's change is ``contribution(events of touched cases, up to this
  batch) - contribution(same cases, before this batch)``, where the
  contribution is a count table computed with the ordinary batch operators;
* the new state is the previous state plus that change, written as a new
  version; a small append-only version log names the committed versions.

A batch recomputed after a failure reads the same inputs (the previous
version and the events of earlier batches) and overwrites its own event
partition and state version, so re-running a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.tables import is_missing

CASE_BUCKETS = 64
BUCKET_PARTS = 8


def merged_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Numbers of the committed state versions, each that of the batch merged last."""
    try:
        rows = spark.read.json(f"{state_dir}/_versions").select("version").distinct().collect()
    except AnalysisException as error:
        if not is_missing(error):  # an unreadable state isn't an empty one
            raise
        return []  # no version committed yet
    return sorted(r["version"] for r in rows)


def previous_version(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    """The newest committed state version older than ``batch_id``."""
    older = [v for v in merged_batches(spark, state_dir) if v < batch_id]
    return older[-1] if older else None


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The newest committed state table, or None before the first batch."""
    versions = merged_batches(spark, state_dir)
    return spark.read.parquet(f"{state_dir}/v={versions[-1]}") if versions else None


def commit_state(spark: SparkSession, state: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Write a new version of the state, name it as committed, and return it as written."""
    state.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
    spark.createDataFrame([(batch_id,)], "version long").coalesce(1).write.mode("append").json(
        f"{state_dir}/_versions"
    )
    return spark.read.parquet(f"{state_dir}/v={batch_id}")


def append_events(batch_events: DataFrame, events_dir: str, batch_id: int) -> None:
    """Write a batch's clean events into its own partition (replacing it on a re-run)."""
    bucketed = batch_events.withColumn("case_bucket", F.pmod(F.xxhash64("case_id"), F.lit(CASE_BUCKETS)).cast("int"))
    # Cluster by bucket first so each bucket folder gets a few files per batch, not one per task; several,
    # so that a case with a large part of the batch isn't written by one task.
    (bucketed.repartition("case_bucket", F.pmod(F.xxhash64("line_no"), F.lit(BUCKET_PARTS)))
        .write.mode("overwrite").partitionBy("case_bucket").parquet(f"{events_dir}/batch_id={batch_id}"))


def touched_events(spark: SparkSession, events_dir: str, batch_events: DataFrame, batch_id: int,
                   include_batch: bool) -> DataFrame:
    """Events of the cases touched by this batch, from all earlier batches (and this one if asked)."""
    touched = batch_events.select("case_id").distinct()
    buckets = [r["b"] for r in touched.select(
        F.pmod(F.xxhash64("case_id"), F.lit(CASE_BUCKETS)).cast("int").alias("b")
    ).distinct().collect()]
    # with its schema given, a history without a placeable line yet reads as empty
    schema = T.StructType([*batch_events.schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("case_bucket", T.IntegerType())])
    events = spark.read.schema(schema).parquet(events_dir)
    upper = F.col("batch_id") <= batch_id if include_batch else F.col("batch_id") < batch_id
    # The touched keys filter a scan pruned to their buckets.
    return (
        events.where(upper & F.col("case_bucket").isin(buckets))
        .join(touched, "case_id", "left_semi")
        .drop("batch_id", "case_bucket")
    )


def merge_additive(
    spark: SparkSession,
    batch_events: DataFrame,
    batch_id: int,
    events_dir: str,
    state_dir: str,
    contribution: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Apply one batch to an additive count table ``(keys, count_col)``; returns the new state.

    The batch is read several times, each time from its own partition of the
    event table, so it may be as large as a backlog of the whole log.  The first
    batch has no history: its own events are all there is to count.
    """
    keys = list(keys)
    append_events(batch_events, events_dir, batch_id)
    batch = spark.read.schema(batch_events.schema).parquet(f"{events_dir}/batch_id={batch_id}")
    prev = previous_version(spark, state_dir, batch_id)
    if prev is None:
        return commit_state(spark, contribution(batch), state_dir, batch_id)
    before = touched_events(spark, events_dir, batch, batch_id, include_batch=False)
    after = touched_events(spark, events_dir, batch, batch_id, include_batch=True)
    delta = contribution(after).unionByName(
        contribution(before).withColumn(count_col, -F.col(count_col))
    )
    parts = spark.read.parquet(f"{state_dir}/v={prev}").unionByName(delta)
    state = parts.groupBy(*keys).agg(F.sum(count_col).alias(count_col)).where(F.col(count_col) != 0)
    return commit_state(spark, state, state_dir, batch_id)
