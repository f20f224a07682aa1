"""Prediction of the wait that follows an event, from what is known when the event ends.

Waits are very uneven, and a third of them are zero, so the model aims at the
median: trees are boosted for absolute error.  Each tree separates the events
whose wait was guessed too short from those guessed too long, and each of its
leaves then moves the guess by the median error of its events.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.calendar import is_holiday_date, is_weekend, utc_date, utc_hour
from caseflow.functions.numeric import floor_zero, minutes_between, round_half_even

TARGET = "waiting_min"
#: The most frequent activities each have a predictor of their own.
COMMON_ACTIVITIES = 20
_PAST = ("service_min", "since_previous_min", "previous_wait_min", "place", "hour", "weekend", "holiday")


@dataclass
class WaitingModel:
    """``guess`` is the median wait; ``trees`` are boosted one after the other, each with the step of every leaf."""

    guess: float
    activities: list[str]
    trees: list[tuple[DecisionTreeRegressionModel, list[float]]] = field(default_factory=list)


def waiting_examples(seq_log: DataFrame) -> DataFrame:
    """Events that have a successor, with the wait after them and what was known by their end.

    ``seq_log`` has ``prev_start_ts`` and ``prev_end_ts`` beside the columns of an
    ordered log.  Nothing but the target comes from the next event.
    """
    minutes = lambda a, b: F.coalesce(minutes_between(a, b), F.lit(-1.0))  # no event before: -1
    date = utc_date("start_ts")
    return seq_log.where(F.col("seq") < F.col("case_size")).select(
        "line_no", "case_id", "activity", floor_zero(round_half_even(minutes_between("end_ts", "next_start_ts"), 2)).alias(TARGET),
        minutes_between("start_ts", "end_ts").alias("service_min"), minutes("prev_start_ts", "start_ts").alias("since_previous_min"),
        F.greatest(minutes("prev_end_ts", "start_ts"), F.lit(-1.0)).alias("previous_wait_min"), F.col("seq").cast("double").alias("place"),
        utc_hour("start_ts").cast("double").alias("hour"), is_weekend(date).cast("double").alias("weekend"),
        is_holiday_date(date).cast("double").alias("holiday"),
    )


def _with_features(examples: DataFrame, activities: list[str]) -> DataFrame:
    flags = [(F.col("activity") == a).cast("double").alias(f"_is{i}") for i, a in enumerate(activities)]
    columns = [*_PAST, *(f"_is{i}" for i in range(len(activities)))]
    assembler = VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="keep")
    return assembler.transform(examples.select("*", *flags)).drop(*columns[len(_PAST) :])


def _moved(rows: DataFrame, tree: DecisionTreeRegressionModel, steps: list[float]) -> DataFrame:
    """Move the guess of each row by the step of the leaf it falls in."""
    step = F.element_at(F.array(*map(F.lit, steps)), F.col("_leaf").cast("int") + 1)
    return tree.transform(rows).withColumn("_guess", F.col("_guess") + step).drop("_leaf", "_side")


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def fit_waiting_model(train: DataFrame, trees: int = 4, depth: int = 4, least_events: int = 50, seed: int = 42) -> WaitingModel | None:
    """Fit to the rows of :func:`waiting_examples`; None without any.

    Every pass is an aggregation over the whole table, and medians come from
    sketches of a fixed size.
    """
    counts = train.groupBy("activity").count().orderBy(F.desc("count"), "activity").limit(COMMON_ACTIVITIES)
    model = WaitingModel(0.0, [r["activity"] for r in counts.collect()])
    middle = train.agg(_median(TARGET)).first()[0]
    if middle is None:
        return None
    model.guess = float(middle)
    rows = _with_features(train, model.activities).select(TARGET, "_features", F.lit(model.guess).alias("_guess"))
    error = F.col(TARGET) - F.col("_guess")
    learner = DecisionTreeRegressor(
        featuresCol="_features", labelCol="_over", predictionCol="_side", leafCol="_leaf", maxDepth=depth, minInstancesPerNode=least_events, seed=seed
    )
    for _ in range(trees):
        tree = learner.fit(rows.withColumn("_over", F.signum(error)))
        moves = {int(r[0]): float(r[1]) for r in tree.transform(rows).groupBy("_leaf").agg(_median(error)).collect()}
        steps = [moves.get(i, 0.0) for i in range(tree.numNodes // 2 + 1)]
        model.trees.append((tree, steps))
        rows = _moved(rows, tree, steps)
    return model


def predict_waits(model: WaitingModel, examples: DataFrame) -> DataFrame:
    """``examples`` with ``prediction``, the expected wait in minutes, never null or negative."""
    rows = _with_features(examples, model.activities).withColumn("_guess", F.lit(model.guess))
    for tree, steps in model.trees:
        rows = _moved(rows, tree, steps)
    return rows.withColumn("prediction", F.greatest("_guess", F.lit(0.0))).drop("_guess", "_features")


def save_waiting_model(spark: SparkSession, model: WaitingModel, path: str) -> str:
    for i, (tree, _) in enumerate(model.trees):
        tree.save(f"{path}/tree{i}")
    about = {"guess": model.guess, "activities": model.activities, "steps": [steps for _, steps in model.trees]}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/model")
    return path


def load_waiting_model(spark: SparkSession, path: str) -> WaitingModel:
    about = json.loads(spark.read.text(f"{path}/model").first()[0])
    trees = [(DecisionTreeRegressionModel.load(f"{path}/tree{i}"), steps) for i, steps in enumerate(about["steps"])]
    return WaitingModel(about["guess"], about["activities"], trees)


def case_error(predictions: DataFrame, guess: float) -> DataFrame:
    """Mean absolute error within each case, averaged over cases: of the predictions and of one ``guess`` for all."""
    error = lambda p: F.avg(F.abs(F.col(TARGET) - p))
    return predictions.groupBy("case_id").agg(error(F.col("prediction")).alias("a"), error(F.lit(guess)).alias("b")).agg(
        F.avg("a").alias("case_mae"), F.avg("b").alias("median_case_mae")
    )
