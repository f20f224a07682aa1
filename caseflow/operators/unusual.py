"""Cases whose timing and path are unusual together, found by an isolation forest.

A tree splits a small sample of cases at random values of random features until
each is alone.  Cases unlike the others are alone after few splits.  The forest
is fitted on a bounded sample and then scores every case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.workspace import saved

FEATURES = ("minutes", "events", "mean_wait", "longest_wait", "mean_rarity", "rarest")
#: Information of a transition is summed in whole millionths of a bit, so that the order of rows doesn't matter.
RARITY_UNITS = 1e6


@dataclass(frozen=True)
class IsolationForest:
    """Shape of the forest; its trees draw from at most ``sample`` cases."""

    trees: int = 200
    per_tree: int = 256
    sample: int = 20_000
    seed: int = 11


def case_profile(seq_log: DataFrame) -> DataFrame:
    """Per case: duration, events, waits (logarithms) and how rare its transitions are in the log (bits).

    Cases of the same activities at the same distances in time have the same
    profile, to the last digit: all sums are of whole numbers.
    """
    pairs = seq_log.where("seq < case_size").groupBy("activity", "next_activity").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(F.lit(0)))  # one row for each different pair
    rarity = saved(pairs.select("activity", "next_activity", F.round(-F.log2(share) * RARITY_UNITS).cast("long").alias("bits")), "rarity")
    wait = F.greatest(F.unix_micros("next_start") - F.unix_micros("end_ts"), F.lit(0))
    cases = seq_log.join(rarity, ["activity", "next_activity"], "left").groupBy("case_id").agg(
        (F.max(F.unix_micros("end_ts")) - F.min(F.unix_micros("start_ts"))).alias("span"), F.count("*").alias("n"),
        F.sum(wait).alias("waited"), F.max(wait).alias("longest"), F.sum("bits").alias("bits"), F.max("bits").alias("rarest"),
    )
    steps, minute = F.col("n") - 1, 6e7
    return cases.select(
        "case_id", (F.greatest("span", F.lit(0)) / minute).alias("minutes"), F.col("n").cast("double").alias("events"),
        F.log1p(F.col("waited") / minute / steps).alias("mean_wait"), F.log1p(F.col("longest") / minute).alias("longest_wait"),
        (F.round(F.col("bits") / steps) / RARITY_UNITS).alias("mean_rarity"), (F.col("rarest") / RARITY_UNITS).alias("rarest"),
    )


def _expected_depth(n: float) -> float:
    """Mean depth at which one of ``n`` rows is alone in a tree of random splits."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def _grow(rows: np.ndarray, rng: np.random.Generator, deepest: int) -> np.ndarray:
    """A tree as rows ``(feature, threshold, left, right, depth)``; a leaf has feature -1."""
    nodes, waiting = [None], [(0, rows, 0)]
    while waiting:
        at, own, depth = waiting.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        able = np.flatnonzero(high > low)
        if depth == deepest or not len(able):
            nodes[at] = (-1, 0.0, at, at, depth + _expected_depth(len(own)))
            continue
        feature = rng.choice(able)
        threshold = low[feature] + (high[feature] - low[feature]) * rng.random()
        threshold = min(threshold, np.nextafter(high[feature], low[feature]))  # both sides get a row
        right = own[:, feature] > threshold
        nodes[at] = (feature, threshold, len(nodes), len(nodes) + 1, 0.0)
        waiting += [(len(nodes), own[~right], depth + 1), (len(nodes) + 1, own[right], depth + 1)]
        nodes += [None, None]
    return np.array(nodes)


def fit(profile: DataFrame, how: IsolationForest = IsolationForest()) -> tuple[list[np.ndarray], float]:
    """The trees, and the depth at which a case is neither usual nor unusual.

    The sample is drawn by a hash of the features, where equal cases weigh as many
    as they are, and not by case ids.  The cases that are largest in a feature are
    in every tree, as otherwise nothing would tell them from the next ones.
    """
    columns = [F.col(c) for c in FEATURES]
    kinds = saved(profile.groupBy(*FEATURES).agg(F.count("*").alias("n")), "profiles")
    luck = (F.pmod(F.xxhash64(*FEATURES, F.lit(how.seed)), F.lit(2**40)) + 0.5) / 2.0**40
    drawn = kinds.orderBy(-F.log(luck) / F.col("n"), *FEATURES).limit(how.sample).toPandas()
    if drawn.empty:
        return [], 1.0
    largest = kinds.agg(*[F.max(F.struct(F.col(c).alias("_top"), *columns)).alias(c) for c in FEATURES]).first()
    extreme = np.unique(np.array([list(top)[1:] for top in largest], float), axis=0)
    rows, weight = drawn[list(FEATURES)].to_numpy(float), drawn["n"].to_numpy(float)
    # drawing has used the weights up where the sample isn't the whole table
    chance = np.ones(len(rows)) if len(rows) == how.sample else weight
    rng = np.random.default_rng(how.seed)
    size = int(min(how.per_tree, weight.sum()))
    deepest = int(np.ceil(np.log2(max(size, 2)))) + 2
    trees = [
        _grow(np.concatenate([rows[rng.choice(len(rows), size, p=chance / chance.sum())], extreme]), rng, deepest)
        for _ in range(how.trees)
    ]
    return trees, max(_expected_depth(size), 1.0)


def unusual_scores(profile: DataFrame, how: IsolationForest = IsolationForest()) -> DataFrame:
    """``(case_id, score)`` of every case: near 1 for cases unlike all others, about 0.5 or less for usual ones."""
    trees, middle = fit(profile, how)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, depth = batch[list(FEATURES)].to_numpy(float), np.zeros(len(batch))
            each = np.arange(len(batch))
            for tree in trees:
                feature, links = tree[:, 0].astype(int), tree[:, 2:4].astype(int)
                node = np.zeros(len(batch), int)
                while (feature[node] >= 0).any():
                    node = links[node, (rows[each, feature[node]] > tree[node, 1]).astype(int)]
                depth += tree[node, 4]
            yield pd.DataFrame({"case_id": batch["case_id"], "score": 2.0 ** (-depth / max(len(trees), 1) / middle)})

    return profile.mapInPandas(score, "case_id string, score double")
