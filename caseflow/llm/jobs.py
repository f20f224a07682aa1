"""Jobs that apply the text operators to the tables of a data folder.

Each takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import language_id, personal_data, toxicity
from caseflow.llm.decontamination import find_leaks
from caseflow.llm.language_model import score_held_out
from caseflow.llm.main_text import extract_main_text
from caseflow.llm.near_duplicates import NearDuplicates, near_duplicates
from caseflow.llm.neighbours import nearest_neighbours
from caseflow.llm.packing import pack, token_pieces
from caseflow.llm.repeated_passages import repeated_passages
from caseflow.llm.shared import Scratch
from caseflow.llm.warc import normalise, read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(spark, token_pieces(_table(spark, data_dir, "documents"), token_ranks()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies of each document, by pairs of words at 80 % similarity."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"), NearDuplicates(shingle=2))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from normalised WARC archives."""
    scratch = Scratch(spark, "page-archives")
    written = write_archives(spark, _table(spark, data_dir, "pages"), scratch.path("streams"))
    return read_archives(normalise(spark, written, scratch.path("records")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def _remainder(divisor: int, held: int):
    """Whether a document is held out: by the CRC-32 of its id's text."""
    return lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % divisor == held, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the others; one in seven is held out of it."""
    return score_held_out(spark, _table(spark, data_dir, "documents"), _remainder(7, 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; one in four takes no part in learning."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(4, 2)(F.col("doc_id")))
    model = language_id.train(documents.where("not held_out"))
    return language_id.identify(documents.select("doc_id", "held_out", "text"), model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; one in four takes no part in learning."""
    documents = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(4, 2)(F.col("doc_id")))
    labels = _table(spark, data_dir, "labels").where(~_remainder(4, 2)(F.col("doc_id")))
    lexicon = toxicity.learn(documents, labels)
    return toxicity.score_toxicity(documents.select("doc_id", "held_out", "text"), lexicon)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with changed values too."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for each fiftieth one."""
    return nearest_neighbours(spark, _table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(spark, _table(spark, data_dir, "documents"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of what patterns find, and all spans."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"), personal_data.train())
    fixed = F.filter("spans", lambda s: s.by_pattern)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("fixed", fixed).select(
        "doc_id", *map(count, personal_data.PATTERN_KINDS), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
