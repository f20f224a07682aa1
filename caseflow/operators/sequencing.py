"""Ordering events within their case: position, case size and neighbours.

The position of an event and the events beside it are window computations over
the events of a case in order.  A window handles its partition in one task, and
one long-stay case may hold a large share of a log, so the windows run per
*slice*: long cases are cut at chosen events, every other case is one slice.

1. One scan of the case column finds the cases of more than ``hot_case_rows``
   events.
2. Their events are sampled by a hash of the tie-breaking column, per day.
   Every so many samples there is a cut, so slices hold about
   ``hot_case_rows`` events however unevenly the events lie in time.  Cuts are
   full sort keys: events that start together can be cut apart too.  The table
   of slices is written to the work folder, as its size on disk tells Spark
   how best to join it.
3. Windows run per ``(case, day, slice)``.
4. Slices of long cases are counted, and each passes its size and its first and
   last event on to the others of its case.  Other cases have no part in this.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.workspace import saved

DEFAULT_HOT_CASE_ROWS = 1_000_000
#: Sampled events per slice.  With 64, slices differ in size by about an eighth.
SAMPLES_PER_SLICE = 64
DAY_MICROS = 86_400_000_000
SLICE = ["_day", "_slice"]


def sequence_cases(
    events: DataFrame,
    case_col: str = "case_id",
    order_cols: Sequence[str] = ("start_ts", "end_ts", "line_no"),
    lead_cols: Sequence[str] = ("activity", "start_ts"),
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS,
    size_hint: DataFrame | None = None,
    lag_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``seq`` (1-based position in the case), ``case_size``, ``next_<c>`` and ``prev_<c>`` columns.

    ``order_cols`` must totally order the events of a case (end it with a
    unique column); its first column must be a timestamp.  ``next_<c>`` is
    null on the last event of a case, ``prev_<c>`` on the first.

    ``size_hint`` is an optional DataFrame with ``case_col`` having at least
    as many rows per case as ``events`` (for example the raw lines before
    cleaning).  Long cases are then found from a scan of that one column
    instead of the full event pipeline; an over-counted case is at worst
    sliced when it need not be, which never changes the result.
    """
    counted = events if size_hint is None else size_hint
    slices = saved(_slices(events, counted, case_col, order_cols, hot_case_rows), "slices")
    sliced = with_slices(events, slices, case_col, order_cols)

    keys = [case_col, *SLICE]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    out = sliced.withColumns({
        "seq": F.row_number().over(w),
        "case_size": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        **{f"next_{c}": F.lead(c).over(w) for c in lead_cols},
        **{f"prev_{c}": F.lag(c).over(w) for c in lag_cols},
    })
    context = _slice_context(sliced, keys, case_col, order_cols, lead_cols, lag_cols)
    at_start, at_end = F.col("seq") == 1, F.col("seq") == F.col("case_size")
    return out.join(context, keys, "left").withColumns({
        "seq": (F.col("seq") + F.coalesce("_before", F.lit(0))).cast("int"),
        "case_size": F.coalesce("_total", "case_size"),
        **{f"next_{c}": F.when(at_end, F.col(f"_following.{c}")).otherwise(F.col(f"next_{c}")) for c in lead_cols},
        **{f"prev_{c}": F.when(at_start, F.col(f"_preceding.{c}")).otherwise(F.col(f"prev_{c}")) for c in lag_cols},
    }).drop(*SLICE, "_before", "_total", "_following", "_preceding")


def _day(order_cols: Sequence[str]):
    """Days since the epoch, before all others where the time is missing, as nulls sort first."""
    return F.coalesce(F.floor(F.unix_micros(order_cols[0]) / DAY_MICROS), F.lit(-(2**40)))


def _slices(events, counted, case_col, order_cols, hot_case_rows) -> DataFrame:
    """``(_case, _on, _slice, _from, _to)``: the slices of every day of every long case.

    The first slice of a day has no lower bound that counts, the last no upper one.
    """
    every = max(1, hot_case_rows // SAMPLES_PER_SLICE)
    apart = math.ceil(hot_case_rows / every)
    long_cases = counted.groupBy(case_col).count().where(F.col("count") > hot_case_rows).select(case_col)
    sampled = F.pmod(F.xxhash64(order_cols[-1]), F.lit(every)) == 0
    days = (
        events.join(long_cases, case_col, "left_semi")
        .groupBy(F.col(case_col).alias("_case"), _day(order_cols).alias("_on"))
        .agg(F.sort_array(F.collect_list(F.when(sampled, F.struct(*order_cols)))).alias("_samples"))
    )
    cuts = F.filter("_samples", lambda _, i: i % apart == 0)
    starts = days.select("_case", "_on", F.posexplode_outer(cuts).alias("_slice", "_from"))
    following = F.lead("_from").over(Window.partitionBy("_case", "_on").orderBy("_slice"))
    return starts.select("_case", "_on", F.coalesce("_slice", F.lit(0)).alias("_slice"), "_from", following.alias("_to"))


def with_slices(events: DataFrame, slices: DataFrame, case_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Events with the ``_day`` and ``_slice`` they fall in; both are null for cases that aren't cut."""
    key = F.struct(*order_cols)
    here = (
        (F.col(case_col) == F.col("_case")) & (_day(order_cols) == F.col("_on"))
        & ((F.col("_slice") == 0) | (key >= F.col("_from"))) & (F.col("_to").isNull() | (key < F.col("_to")))
    )
    return events.join(slices, here, "left").withColumnRenamed("_on", "_day").drop("_case", "_from", "_to")


def _slice_context(sliced, keys, case_col, order_cols, lead_cols, lag_cols) -> DataFrame:
    """Per slice of a long case: events before it, events of the case, and the events next to it."""
    order = F.struct(*order_cols)
    sizes = sliced.where(F.col("_slice").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(*(lead_cols or order_cols)), order).alias("_first"),
        F.max_by(F.struct(*(lag_cols or order_cols)), order).alias("_last"),
    )
    case = Window.partitionBy(case_col)
    w = case.orderBy(*SLICE)
    return sizes.select(
        *keys,
        (F.sum("_n").over(w) - F.col("_n")).alias("_before"),
        F.sum("_n").over(case).alias("_total"),
        F.lead("_first").over(w).alias("_following"),
        F.lag("_last").over(w).alias("_preceding"),
    )
