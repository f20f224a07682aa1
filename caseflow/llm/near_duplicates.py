"""Near-duplicate texts by MinHash, banding and exact confirmation.

1. Each text becomes the set of its distinct word shingles.  Texts with equal
   sets are one *class*, so thousands of copies cost one signature.
2. Many universal hash functions give the minima of each class; runs of
   minima (bands) that agree put classes into a bucket.
3. In each bucket one member, another one in each band, is compared with all
   others: first by signature, then on the full sets.  Alternating stars join
   the confirmed links to components.
4. Where a bucket still holds several components, those outside its largest
   one are compared with all members in blocks, so that a link is found even
   if it never touched a chosen member.

Compared texts travel in blocks of bounded size, whatever the size of a
bucket, and no pairs are written but confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.shared import Scratch, run_bounds, runs
from caseflow.llm.words import Words, cut_words, shingles


@dataclass(frozen=True)
class NearDuplicates:
    """How texts are compared: they match with Jaccard similarity of at least ``percent`` / 100.

    With 40 bands of 6 minima a pair at 80 % shares no bucket once in 190,000
    cases, a closer pair far less often.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    block: int = 512
    seed: int = 11

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        n = self.bands * self.rows
        return rng.integers(0, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, n, np.uint32)


def text_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's set begins.

    A text of fewer words than a shingle has its whole sequence as its one
    shingle; a text without words has none.
    """
    found, at = shingles(words, size)
    text = words.text[at]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            whole[has] = whole[has] * np.uint64(0x9FB21C651E98DF25) + words.hash[words.bounds[short[has]] + k]
        found = np.concatenate([found, whole * np.uint64(2) + np.uint64(1)])
        text = np.concatenate([text, short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(words.n + 1))


def _sketch(how: NearDuplicates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, plus = how.hashes()
        for batch in batches:
            ids = batch.column(0)
            for words in cut_words(batch.column(1)):
                sets, bounds = text_sets(words, how.shingle)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                starts = bounds[full]
                x = (sets >> np.uint64(32)).astype(np.uint32)
                minima = np.zeros((len(full), len(times)), np.uint32)
                total = np.zeros((words.n, 2), np.int64)
                if len(full):
                    for j in range(len(times)):
                        minima[:, j] = np.minimum.reduceat(x * times[j] + plus[j], starts)
                    # sums over the set name it: equal sets have equal sums in any order
                    total[full, 0] = np.add.reduceat(sets, starts).view(np.int64)
                    other = (sets ^ (sets >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                    total[full, 1] = np.add.reduceat(other ^ (other >> np.uint64(32)), starts).view(np.int64)
                signature = np.zeros(words.n, object)
                signature[:] = None
                for i, row in zip(full, minima):
                    signature[i] = row.tobytes()
                yield pa.record_batch({
                    "doc_id": ids.slice(words.first, words.n), "n_shingles": size.astype(np.int64),
                    "set_a": total[:, 0], "set_b": total[:, 1], "minima": pa.array(signature, pa.binary()),
                })

    return run


def _bands(how: NearDuplicates):
    """Class and minima -> class, keys of its bands, one byte of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(how.seed + 1).integers(0, 2**63, how.rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, how.bands, how.rows)
            keys = (minima.astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)
            keys ^= keys >> np.uint64(31)
            keys = keys * np.uint64(0x94D049BB133111EB) + np.arange(how.bands, dtype=np.uint64)
            small = (minima.reshape(n, -1) >> np.uint32(24)).astype(np.uint8)
            yield pa.record_batch({
                "member": batch.column(0),
                "keys": pa.ListArray.from_arrays(np.arange(0, n * how.bands + 1, how.bands, dtype=np.int32), keys.view(np.int64).ravel()),
                "signature": pa.array([row.tobytes() for row in small], pa.binary()),
            })

    return run


def _similar(a: np.ndarray, b: np.ndarray, how: NearDuplicates) -> np.ndarray:
    """Signatures agree as often as similar sets' do, less five standard deviations."""
    p = how.percent / 100
    return (a == b).mean(axis=-1) >= p - 5 * (p * (1 - p) / (how.bands * how.rows)) ** 0.5


def _signature_check(how: NearDuplicates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("signature", "other_signature")
                )
                yield batch.select(["pivot", "member"]).filter(pa.array(_similar(a, b, how)))

    return run


def _confirm(how: NearDuplicates):
    """Blocks (sorted by block) of texts on two sides -> links between texts of different components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "block"):
            left = table.column("left").to_numpy()
            member, component = table.column("member").to_numpy(), table.column("component").to_numpy()
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(left), -1)
            sets: list[np.ndarray] = []
            for words in cut_words(table.column("text")):
                found, bounds = text_sets(words, how.shingle)
                sets.extend(found[bounds[i] : bounds[i + 1]] for i in range(words.n))
            links = []
            begins = run_bounds(table.column("block").to_numpy())
            for i, j in zip(begins[:-1], begins[1:]):
                rights = np.arange(i, j)[~left[i:j]]
                for x in np.arange(i, j)[left[i:j]]:
                    near = rights[component[rights] != component[x]]
                    near = near[_similar(signature[near], signature[x], how)]
                    size = np.array([len(sets[y]) for y in near])
                    low, high = np.minimum(size, len(sets[x])), np.maximum(size, len(sets[x]))
                    near = near[100 * low >= how.percent * high]
                    if not len(near):
                        continue
                    size = np.array([len(sets[y]) for y in near])
                    every = np.concatenate([sets[y] for y in near])
                    at = np.searchsorted(sets[x], every)
                    at[at == len(sets[x])] = 0
                    shared = np.add.reduceat((sets[x][at] == every).astype(np.int64), np.cumsum(size) - size)
                    hit = near[100 * shared >= how.percent * (size + len(sets[x]) - shared)]
                    # one link to each other component is all that the components need
                    _, once = np.unique(component[hit], return_index=True)
                    links.extend((member[x], member[y]) for y in hit[once])
            yield pa.record_batch({
                "a": pa.array([int(a) for a, _ in links], pa.int64()), "b": pa.array([int(b) for _, b in links], pa.int64())
            })

    return run


def _with_texts(blocks: DataFrame, texts: DataFrame, how: NearDuplicates) -> DataFrame:
    return (
        blocks.join(texts, "member")
        .select("block", "left", "member", "component", "signature", "text")
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(_confirm(how), "a long, b long")
    )


def near_duplicates(spark: SparkSession, documents: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that a row reaches through
    texts of at least the wanted similarity; that row alone is ``kept``.
    Words are compared without regard to the case of A-Z.  A null or empty
    text, or one of white space, has no shingles and is a component of its
    own.  Rows that repeat a ``doc_id`` are separate rows with the same id: each
    gets the component of its own text.  ``doc_id`` must not be null.
    An empty table gives an empty result.
    """
    scratch = Scratch(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketched = scratch.save(
        documents.mapInArrow(_sketch(how), "doc_id long, n_shingles long, set_a long, set_b long, minima binary"), "sketches"
    )
    name = ["set_a", "set_b", "n_shingles"]
    classes = sketched.where("n_shingles > 0").groupBy(*name).agg(F.min_by("minima", "doc_id").alias("minima"), F.min("doc_id").alias("member"))
    signed = scratch.save(
        classes.select("member", "minima").mapInArrow(_bands(how), "member long, keys array<long>, signature binary"), "signatures"
    )
    bucketed = signed.select("member", F.explode("keys").alias("key"))
    # one member of each bucket, by a draw of its band's own, meets all others
    draw = F.struct(F.xxhash64("member", "key").alias("draw"), "member")
    pivots = bucketed.groupBy("key").agg(F.min(draw).member.alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    signatures = signed.select("member", "signature")
    pairs = bucketed.join(pivots, "key").where("member <> pivot").select("pivot", "member").distinct()
    pairs = scratch.save(
        pairs.join(signatures, "member")
        .join(signatures.select(F.col("member").alias("pivot"), F.col("signature").alias("other_signature")), "pivot")
        .mapInArrow(_signature_check(how), "pivot long, member long"), "pairs",
    )
    # a text of a doc_id that repeats is that of the class's member only if its set is the same; any such row will do
    texts = documents.withColumnRenamed("doc_id", "member")
    members = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / how.block).alias("blocks"))
    sided = pairs.join(members, "pivot").select(
        F.xxhash64("pivot", F.pmod(F.xxhash64("member"), "blocks")).alias("block"), F.lit(False).alias("left"), "member"
    ).union(
        members.select("pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"))
        .select(F.xxhash64("pivot", "i").alias("block"), F.lit(True).alias("left"), F.col("pivot").alias("member"))
    )
    links = scratch.save(
        _with_texts(sided.join(signatures, "member").withColumn("component", F.col("member")), texts, how), "links"
    )
    found = connected_components(links, scratch)

    # what no chosen member has met: members outside the largest component of their bucket
    placed = bucketed.join(found.withColumnRenamed("node", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    shares = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    open_ = shares.groupBy("key").agg(F.max(F.struct("n", "component")).component.alias("largest"), F.sum("n").alias("members"), F.max("n").alias("most"))
    open_ = open_.where("members > greatest(most, 2)").select(
        "key", "largest", F.ceil((F.col("members") - F.col("most")) / how.block).alias("lefts"), F.ceil(F.col("members") / how.block).alias("rights")
    )
    held = scratch.save(placed.join(open_, "key"), "open-buckets")
    span = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sided = (
        held.where("component <> largest").withColumn("j", span("rights"))
        .select(F.xxhash64("key", F.pmod(F.xxhash64("member"), "lefts"), "j").alias("block"), F.lit(True).alias("left"), "member", "component")
        .union(
            held.withColumn("i", span("lefts"))
            .select(F.xxhash64("key", "i", F.pmod(F.xxhash64("member"), "rights")).alias("block"), F.lit(False).alias("left"), "member", "component")
        )
    )
    more = scratch.save(_with_texts(sided.join(signatures, "member"), texts, how), "links")
    found = scratch.save(connected_components(links.union(more), scratch), "components")
    scratch.drop(held, pairs, links, more, signed)
    return (
        sketched.join(classes.select(*name, "member"), name, "left")
        .join(found.withColumnRenamed("node", "member"), "member", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "member", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
