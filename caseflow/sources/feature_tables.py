"""The feature table on disk: one Parquet column per vocabulary label, recoverable by label.

In memory a case's procedure counts are a ``map<label, count>``.  On disk
each label gets its own column ``proc_count__<label>``; names that would
clash (labels differing only in case) get a ``__<rank>`` suffix.
The label is kept in each column's metadata, and the vocabulary, in rank
order, is stored beside the data in ``_vocabulary`` (Spark ignores folders
starting with ``_`` when reading the table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "proc_count__"
BASE_COLUMNS = (
    "case_id", "encounter_start", "encounter_end", "event_count", "encounter_duration_minutes", "total_hours",
)


def column_names(vocab: list[str]) -> list[str]:
    """Column names of the labels, unique without regard to case."""
    seen: set[str] = set()
    names = []
    for rank, label in enumerate(vocab, start=1):
        name = PREFIX + label
        while name.lower() in seen:
            name = f"{name}__{rank}"
        seen.add(name.lower())
        names.append(name)
    return names


def write_feature_table(features: DataFrame, vocab: list[str], path: str) -> str:
    """Write the case features as Parquet, one count column per label, replacing ``path``."""
    names = column_names(vocab)
    cols = [F.col(c) for c in BASE_COLUMNS] + [
        F.coalesce(F.col("proc_counts")[label], F.lit(0).cast("long")).alias(name, metadata={"label": label})
        for label, name in zip(vocab, names)
    ]
    features.select(*cols).write.mode("overwrite").parquet(path)
    spark = features.sparkSession
    spark.createDataFrame(
        [(i, label, name) for i, (label, name) in enumerate(zip(vocab, names), start=1)],
        "rank int, label string, column string",
    ).coalesce(1).write.mode("overwrite").json(f"{path}/_vocabulary")
    return path


def read_vocabulary(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(label, column)`` pairs of a feature table, in rank order."""
    rows = spark.read.json(f"{path}/_vocabulary").orderBy("rank").collect()
    return [(r["label"], r["column"]) for r in rows]


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table; a missing table raises.  Counts are gathered back into ``proc_counts``."""
    table = spark.read.parquet(path)
    vocab = read_vocabulary(spark, path)
    if vocab:
        proc = F.map_from_arrays(
            F.array(*[F.lit(label) for label, _ in vocab]),
            F.array(*[F.col("`" + col.replace("`", "``") + "`") for _, col in vocab]),
        )
    else:
        proc = F.create_map().cast("map<string,bigint>")
    return table.select(*BASE_COLUMNS, proc.alias("proc_counts"))
