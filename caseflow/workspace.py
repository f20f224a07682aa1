"""Where jobs put what they write: below the cluster's shared checkpoint folder.

The folder comes from the session setting ``spark.checkpoint.dir`` (or the
context's checkpoint directory).  Only when neither is set in a local
session, as in tests, a fresh folder is created and registered as the
checkpoint directory, so lineage cuts and job outputs share one place; on a
cluster an unset folder is an error, never a machine-local fallback.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTING = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the checkpoint folder
        configured = spark.conf.get(_SESSION_SETTING, None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage") from None
        return configured.rstrip("/")
    configured = spark.conf.get(_SESSION_SETTING, None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage: jobs checkpoint and write there"
            )
        # A local session with nothing configured: a fresh folder on this machine is shared enough.
        configured = tempfile.mkdtemp(prefix="caseflow-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns it."""
    return work_dir(spark)


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable output folder for ``job`` run over the tables of ``data_dir``.

    The package version is part of the path, so stream checkpoints, states
    and models written by another version are never picked up.
    """
    from caseflow import __version__

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/caseflow-{__version__}/{tag}/{job}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a folder of its own below the work folder, and read it from there.

    Unlike a checkpoint, the table's size is then known when a join with it is planned.
    """
    path = f"{work_dir(df.sparkSession)}/caseflow-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_utc(spark: SparkSession) -> None:
    """Show and write timestamps in UTC; all calendar logic is already zone-independent."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
