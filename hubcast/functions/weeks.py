"""Week and date arithmetic as Spark column expressions.

Feeds label weeks as ``YYYY-Www`` text or ``YYYYww`` integers; truth is keyed
by the Sunday that ends the week and snapshots by a Friday.  Everything here
is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_PATTERN = r"^(\d{4})-W(\d{2})$"

FRIDAY = 4  # weekday() numbering: Monday = 0 ... Sunday = 6


def _year(text: Column) -> Column:
    return F.regexp_extract(text, WEEK_PATTERN, 1).try_cast("int")


def _week(text: Column) -> Column:
    return F.regexp_extract(text, WEEK_PATTERN, 2).try_cast("int")


def _parsed(text: Column) -> Column:
    return text.rlike(WEEK_PATTERN)


def iso_week_sunday(text: Column, max_week: int = 53) -> Column:
    """Sunday ending ISO week ``w`` of ISO year ``Y`` for text ``YYYY-Www``.

    Week 1 is the week holding 4 January.  Unparseable text or a week above
    ``max_week`` gives NULL.
    """
    y, w = _year(text), _week(text)
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    sunday = F.date_add(jan4, (w * 7 - 1 - F.weekday(jan4)).cast("int"))
    return F.when(_parsed(text) & (w <= max_week), sunday)


def monday_week_sunday(text: Column, max_week: int = 53) -> Column:
    """Sunday ending week ``w`` when weeks count from the first Monday of ``Y``.

    Days before that Monday form week 0 (the ``%W`` convention).
    """
    y, w = _year(text), _week(text)
    first_monday = F.next_day(F.make_date(y - 1, F.lit(12), F.lit(31)), "Mon")
    sunday = F.date_add(first_monday, (w * 7 - 1).cast("int"))
    return F.when(_parsed(text) & (w <= max_week), sunday)


def valid_iso_week(text: Column) -> Column:
    """True when ``text`` is ``YYYY-Www`` with a week that exists in that ISO year."""
    y, w = _year(text), _week(text)
    weeks_in_year = F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))
    return F.coalesce(_parsed(text) & (w >= 1) & (w <= weeks_in_year), F.lit(False))


def isoyw_text(isoyw: Column) -> Column:
    """``202341`` -> ``'2023-W41'``."""
    s = isoyw.cast("string")
    return F.when(isoyw.isNotNull(), F.concat(F.substring(s, 1, 4), F.lit("-W"), F.substring(s, 5, 2)))


def last_weekday_on_or_before(d: Column, weekday: int = FRIDAY) -> Column:
    """The latest date with the given weekday (Monday = 0) on or before ``d``."""
    return F.date_sub(d, F.pmod(F.weekday(d) - weekday, F.lit(7)).cast("int"))


def nearest_weekday(d: Column, weekday: int = FRIDAY) -> Column:
    """The nearest date with the given weekday: up to three days back, or forward."""
    shift = F.pmod(F.lit(weekday + 3) - F.weekday(d), F.lit(7)) - 3
    return F.date_add(d, shift.cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_true_text(flag: Column) -> Column:
    """Flags stored as text in mixed case and padding: trimmed, case-insensitive ``true``."""
    return F.coalesce(F.lower(F.trim(flag.cast("string"))) == "true", F.lit(False))
