"""Exact quantiles and empirical distributions per group, without one-task groups.

``percentile`` keeps every value of a group in one aggregation buffer, and a
window ``partitionBy(group).orderBy(value)`` sorts a whole group in one task;
a segment such as "all daytime waits" can hold a large share of a log.  Here
the work is spread instead:

1. :func:`value_counts` counts each distinct value per group (partial
   aggregation: duplicates and hot groups collapse before the shuffle), deals
   the counts by ranges of (group, value) and checkpoints them with the number
   of their range.  Spark takes the range bounds from the values themselves,
   so ranges are of like size whatever the distribution.
2. A window per group and range accumulates the counts; the totals of the
   ranges, a small table, say how many values lie before each range.
3. A distinct value thus knows the ranks it covers, and the order statistics
   of a quantile are picked by a partially aggregated ``groupBy``.

Quantiles interpolate linearly at position ``q * (n - 1)`` between the sorted
values, like NumPy's default, Spark's ``percentile`` and DuckDB's
``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.workspace import ensure_checkpoint_dir


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys, value, _c, _range)``: occurrences of each distinct non-null value per group.

    The checkpoint cuts the lineage, so the input is computed once however
    many statistics follow, and it fixes which range a value is in.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return with_ranges(counts, keys, value).checkpoint(eager=True)


def with_ranges(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Counts dealt by ranges of (group, value) of like size, with the range's number as ``_range``."""
    return counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())


def ranked_counts(vc: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank distinct values: adds ``_n`` (group size) and ``_cum`` (values <= it) to a value-count table."""
    # As one struct the keys also match where some of them are null.
    grouped = vc.select(F.struct(*keys).alias("_group"), value, "_c", "_range")
    group = Window.partitionBy("_group")
    totals = grouped.groupBy("_group", "_range").agg(F.sum("_c").alias("_in")).select(
        "_group", "_range",
        (F.sum("_in").over(group.orderBy("_range")) - F.col("_in")).alias("_before"),
        F.sum("_in").over(group).alias("_n"),
    )
    within = F.sum("_c").over(
        Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    )
    return grouped.withColumn("_cum", within).join(totals, ["_group", "_range"]).select(
        "_group.*", value, "_c", "_n", (F.col("_before") + F.col("_cum")).alias("_cum")
    )


def ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Ranked distinct values of ``df`` (see :func:`ranked_counts`)."""
    return ranked_counts(value_counts(df, keys, value), keys, value)


def empirical_cdf(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: ``n`` values in the group, ``ecdf`` share of values <= it."""
    return ranked_values(df, keys, value).select(
        *keys, value, F.col("_n").alias("n"), (F.col("_cum") / F.col("_n")).alias("ecdf")
    )


def quantiles_from_counts(
    vc: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per group: ``n`` and one column per named probability, from a value-count table.

    ``transform`` (monotone non-decreasing, such as ``log1p``) is applied to
    the order statistics before interpolating, which gives the quantiles of
    the transformed values.
    """
    stat = F.col(value).cast("double")
    if transform is not None:
        stat = transform(stat)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_cum") - F.col("_c") <= rank) & (rank < F.col("_cum")), stat))

    position = {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs.items()}
    found = ranked_counts(vc, keys, value).groupBy(*keys, "_n").agg(*[
        side for name, at in position.items()
        for side in (value_at(F.floor(at)).alias(f"_low_{name}"), value_at(F.ceil(at)).alias(f"_high_{name}"))
    ])
    return found.select(*keys, F.col("_n").alias("n"), *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (at - F.floor(at))).alias(name)
        for name, at in position.items()
    ])


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``df`` (see :func:`quantiles_from_counts`)."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, value, probs, transform)
