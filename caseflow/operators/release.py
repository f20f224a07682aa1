"""Release of an event log without the identities of patients."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting that holds the secret; Spark hides settings with such a name in its logs.
SECRET_SETTING = "spark.caseflow.pseudonym.secret"
OTHER = "other"


def session_secret(spark: SparkSession) -> bytes:
    """The secret of this session's settings.

    Releases agree in their pseudonyms if they are made with the same secret.
    Where none is set, one is made up for this session: its releases agree
    with each other and with no later one.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_SETTING, secret)
    return secret.encode()


def pseudonym(ids: Column, secret: bytes, kind: str) -> Column:
    """128 bits of a keyed hash of each id, null for null.  ``kind`` keeps equal ids of different kinds apart."""

    def keyed(values: pd.Series) -> pd.Series:
        known = {v: hmac.digest(secret, f"{kind}:{v}".encode("utf-8", "surrogatepass"), hashlib.sha256).hex()[:32] for v in values.dropna().unique()}
        return values.map(known)

    return F.pandas_udf(keyed, "string")(ids)


def release(events: DataFrame, secret: bytes, least_patients: int = 5) -> DataFrame:
    """``events (patient, case_id, activity, start_ts, end_ts)`` with pseudonyms for patients and cases.

    An activity that fewer than ``least_patients`` different patients have is
    released as ``other``, so a rare procedure or a note in a label gives nobody
    away.  Every row stays; nothing else of the log is released.
    """
    common = (
        events.select("activity", "patient").distinct().groupBy("activity").agg(F.count("patient").alias("_patients"))
        .where(F.col("_patients") >= least_patients).select("activity", F.lit(True).alias("_common"))
    )
    return events.join(common, "activity", "left").select(
        pseudonym(F.col("patient"), secret, "patient").alias("patient_key"), pseudonym(F.col("case_id"), secret, "case").alias("case_key"),
        F.when(F.col("_common"), F.col("activity")).otherwise(OTHER).alias("activity"), "start_ts", "end_ts",
    )
