"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes what a stage returns and reads it again as the next one's ``docs``, so
a lost executor never sends a later stage back to the start.

All but the last stage return the columns that they were given, whatever their
names.  A null text goes with the first stage, as it is in no language.  Rows
without ``doc_id`` and rows that share one are documents of their own; rows that
are alike in id and text are copies of one document.  An empty table passes
through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import jobs, language_id
from caseflow.llm.decontamination import find_leaks
from caseflow.llm.near_duplicates import near_duplicates
from caseflow.llm.packing import pack, token_pieces
from caseflow.llm.repeated_passages import without_repeats
from caseflow.llm.shared import Scratch

#: A benchmark item of fewer words stands in too many texts to say anything about them.
LEAST_ITEM_WORDS = 4
#: A text whose best language is less likely than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages of the labelled ones; texts without letters go."""
    model = language_id.train(docs)
    found = language_id.identify(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("row.*")


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key``: the ``doc_id``, or where that is null or shared, a large number made from id and text."""
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1 or doc_id is null").select(F.col("doc_id").alias("_id"), F.lit(True).alias("_shared"))
    made = F.xxhash64("doc_id", "text").bitwiseAND(2**62 - 1).bitwiseOR(F.lit(2**62))
    keyed = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return keyed.select(*docs.columns, F.when(F.col("_shared"), made).otherwise(F.col("doc_id").cast("long")).alias("_key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    keyed = _with_keys(docs)
    kept = near_duplicates(spark, _by_key(keyed)).where("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; those that had nothing else go."""
    cut = without_repeats(spark, docs)
    emptied = F.coalesce((F.col("text") == "") & (F.col("n_chars") > 0), F.lit(False))
    return cut.where(~emptied).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    telling = benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_ITEM_WORDS)
    # made from the row alone and joined with a saved table of few rows, so no text is shuffled
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(_by_key(keyed), telling).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(Scratch(spark, "benchmarks").save(leaks, "leaks"), "_key", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return pack(spark, token_pieces(docs, jobs.token_ranks()))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("passages", passages_once),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        done = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
        scratch.drop(docs)
        docs = done
    return docs
