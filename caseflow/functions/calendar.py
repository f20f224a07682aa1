"""Calendar labels computed from UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The day shift covers start hours 6 to 17 (06:00 to 17:59 UTC); the rest is night.
DAY_SHIFT_FIRST_HOUR = 6
DAY_SHIFT_LAST_HOUR = 17

# English day names, Monday first; index + 1 is the display order (1 = Monday .. 7 = Sunday).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of the instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def weekday_no(date: Column | str) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def day_name(date: Column | str) -> Column:
    """English day name of a date, ``Monday`` .. ``Sunday``."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, weekday_no(date))


def day_label(date: Column | str) -> Column:
    """Display label of a date, such as ``Monday, 15-01``."""
    d = _col(date)
    return F.format_string("%s, %02d-%02d", day_name(d), F.dayofmonth(d), F.month(d))


def is_weekend(date: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.weekday(_col(date)) >= 5


def shift_of_hour(hour: Column | str) -> Column:
    """``day`` for hours 6 to 17, otherwise ``night`` (null hour gives null)."""
    h = _col(hour)
    return F.when(h.between(DAY_SHIFT_FIRST_HOUR, DAY_SHIFT_LAST_HOUR), F.lit("day")).when(
        h.isNotNull(), F.lit("night")
    )


def day_type(is_holiday: Column | str, weekend: Column | str) -> Column:
    """``holiday`` outranks ``weekend``, which outranks ``weekday``."""
    return (
        F.when(_col(is_holiday), F.lit("holiday"))
        .when(_col(weekend), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )


def sunday_week_of_year(date: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(date)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def year_week(date: Column | str) -> Column:
    """Week label such as ``2024 - Week 02`` (Sunday-first weeks, 00 to 53)."""
    d = _col(date)
    return F.format_string("%d - Week %02d", F.year(d), sunday_week_of_year(d))


# --- holidays ------------------------------------------------------------------

# US federal holidays plus the two Massachusetts state holidays, as rules:
# (name, month, kind, day or n, weekday, gets observed days, first year).
# kind "fixed" is a day of the month, "nth" the n-th given weekday of the
# month, "last" the last given weekday.  Weekdays use next_day abbreviations.
# Only the five fixed-date federal holidays get observed days.
HOLIDAY_RULES = (
    ("New Year's Day", 1, "fixed", 1, None, True, None),
    ("Martin Luther King Jr. Day", 1, "nth", 3, "MO", False, None),
    ("Washington's Birthday", 2, "nth", 3, "MO", False, None),
    ("Evacuation Day", 3, "fixed", 17, None, False, None),
    ("Patriots' Day", 4, "nth", 3, "MO", False, None),
    ("Memorial Day", 5, "last", None, "MO", False, None),
    ("Juneteenth National Independence Day", 6, "fixed", 19, None, True, 2021),
    ("Independence Day", 7, "fixed", 4, None, True, None),
    ("Labor Day", 9, "nth", 1, "MO", False, None),
    ("Columbus Day", 10, "nth", 2, "MO", False, None),
    ("Veterans Day", 11, "fixed", 11, None, True, None),
    ("Thanksgiving", 11, "nth", 4, "TH", False, None),
    ("Christmas Day", 12, "fixed", 25, None, True, None),
)


def _nth_weekday(year: Column, month: int, n: int, dow: str) -> Column:
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), dow), 7 * (n - 1))


def _last_weekday(year: Column, month: int, dow: str) -> Column:
    first_next = F.make_date(year + F.lit(1) if month == 12 else year, F.lit(1 if month == 12 else month + 1), F.lit(1))
    return F.next_day(F.date_sub(first_next, 8), dow)


def holiday_entries(year: Column | str) -> Column:
    """Array of ``struct(date, name)`` holidays generated for one year.

    Fixed-date federal holidays falling on a Saturday add the Friday before,
    on a Sunday the Monday after, named ``<name> (observed)``; an observed
    New Year's Day can fall on 31 December of the previous year.
    """
    y = _col(year)
    entries = []
    for name, month, kind, arg, dow, observed, first_year in HOLIDAY_RULES:
        if kind == "fixed":
            d = F.make_date(y, F.lit(month), F.lit(arg))
        elif kind == "nth":
            d = _nth_weekday(y, month, arg, dow)
        else:
            d = _last_weekday(y, month, dow)
        valid = F.lit(True) if first_year is None else (y >= first_year)
        entries.append(F.when(valid, F.struct(d.alias("date"), F.lit(name).alias("name"))))
        if observed:
            wd = F.weekday(d)
            obs = F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_add(d, 1))
            entries.append(
                F.when(valid & obs.isNotNull(),
                       F.struct(obs.alias("date"), F.lit(f"{name} (observed)").alias("name")))
            )
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


# Weekday index (Spark ``weekday``: 0 = Monday) of the next_day abbreviations used in the rules.
_WEEKDAY_INDEX = {"MO": 0, "TU": 1, "WE": 2, "TH": 3, "FR": 4, "SA": 5, "SU": 6}


def _rule_matches(d: Column, month: int, kind: str, arg, dow: str | None) -> Column:
    day = F.dayofmonth(d)
    same_month = F.month(d) == month
    if kind == "fixed":
        return same_month & (day == arg)
    is_dow = F.weekday(d) == _WEEKDAY_INDEX[dow]
    if kind == "nth":
        return same_month & is_dow & day.between(7 * (arg - 1) + 1, 7 * arg)
    return same_month & is_dow & (day > F.dayofmonth(F.last_day(d)) - 7)


def is_holiday_date(date: Column | str) -> Column:
    """True when the date is in the holiday calendar of :data:`HOLIDAY_RULES`, observed days included.

    A scalar predicate equivalent to looking the date up in
    :func:`holiday_entries` of its own and the next year: no table, no
    join and no pass over the data to find the years.
    """
    d = _col(date)
    wd = F.weekday(d)
    conds = []
    for _name, month, kind, arg, dow, observed, first_year in HOLIDAY_RULES:
        hit = _rule_matches(d, month, kind, arg, dow)
        conds.append(hit if first_year is None else hit & (F.year(d) >= first_year))
        if observed:
            # The Friday before a Saturday holiday, the Monday after a Sunday one.
            friday_before = (wd == 4) & _rule_matches(F.date_add(d, 1), month, "fixed", arg, None)
            monday_after = (wd == 0) & _rule_matches(F.date_sub(d, 1), month, "fixed", arg, None)
            obs = friday_before | monday_after
            if first_year is not None:
                obs = obs & (F.year(F.date_add(d, 1)) >= first_year)
            conds.append(obs)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
