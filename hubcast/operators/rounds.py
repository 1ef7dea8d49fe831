"""Round calendar: the current round and rolling the calendar forward."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubcast.functions.weeks import is_true_text
from hubcast.sources.hub_tables import small

CALENDAR_COLUMNS = ["origin_date", "horizon", "submission_round", "is_latest", "target_end_date"]


def current_origins(calendar: DataFrame) -> DataFrame:
    """Origin dates flagged latest (trimmed, case-insensitive ``true``)."""
    return calendar.where(is_true_text(F.col("is_latest"))).select("origin_date").distinct()


def current_round(df: DataFrame, calendar: DataFrame, horizons=None) -> DataFrame:
    """Rows of ``df`` whose ``origin_date`` is the current round; optionally some horizons.

    The calendar is a fixed-size dimension and flags one round, so its current
    origins are listed and applied as a literal filter that reaches the scan
    of ``df``.
    """
    out = df.where(F.col("origin_date").isin([row[0] for row in current_origins(calendar).collect()]))
    if horizons is not None:
        out = out.where(F.col("horizon").isin(list(horizons)))
    return out.select(*df.columns)


def _flag(b) -> "F.Column":
    return F.when(b, F.lit("True")).otherwise(F.lit("False"))


def append_rounds(calendar: DataFrame, steps, keys=()) -> DataFrame:
    """Append ``steps`` weekly rounds after the current one and move the flag to the last.

    ``steps`` is an int column expression; each new round copies the current
    round's horizons with both dates shifted by 7 days per step.  ``keys``
    name columns that hold several calendars in one table (one per hub, say):
    each calendar's own flagged round is rolled forward.
    """
    keys = list(keys)
    is_current = is_true_text(F.col("is_latest"))
    n = F.coalesce(steps.cast("int"), F.lit(0))
    current = calendar.where(is_current)
    added = current.select(
        *keys, "horizon", "origin_date", "target_end_date", "submission_round",
        F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("k"), n.alias("n"),
    ).where(F.col("k") <= F.col("n")).select(
        *keys,
        F.date_add("origin_date", F.col("k") * 7).alias("origin_date"),
        "horizon",
        (F.col("submission_round") + F.col("k")).cast("int").alias("submission_round"),
        _flag(F.col("k") == F.col("n")).alias("is_latest"),
        F.date_add("target_end_date", F.col("k") * 7).alias("target_end_date"),
    )
    kept = calendar.select(
        *keys, "origin_date", "horizon", "submission_round",
        _flag(is_current & (n == 0)).alias("is_latest"),
        "target_end_date",
    )
    return kept.unionByName(added).select(*keys, *CALENDAR_COLUMNS)


def advance_round(calendar: DataFrame, keys=()) -> DataFrame:
    """The calendar with one more round, one week after the current one (per calendar of ``keys``)."""
    return append_rounds(calendar, F.lit(1), keys)


def advance_rounds_until(calendar: DataFrame, until: dt.date | str = "2025-07-30", keys=()) -> DataFrame:
    """Roll forward week by week while the next origin is on or before ``until``.

    The number of weeks is computed once from the current origin, so all new
    rounds are appended in a single step.  With ``keys``, each calendar counts
    from its own current origin.
    """
    until_date = F.lit(str(until)).cast("date")
    if not keys:
        latest = calendar.where(is_true_text(F.col("is_latest"))).agg(F.max("origin_date")).scalar()
        weeks = F.floor(F.datediff(until_date, F.lit(latest)) / 7)
        return append_rounds(calendar, F.greatest(weeks, F.lit(0)))
    keys = list(keys)
    latest = (calendar.where(is_true_text(F.col("is_latest"))).groupBy(*keys)
              .agg(F.max("origin_date").alias("_latest")))
    # One row per calendar: a fixed-size dimension, checked before it is broadcast.
    with_latest = calendar.join(small(latest), keys, "left")
    weeks = F.floor(F.datediff(until_date, F.col("_latest")) / 7)
    return append_rounds(with_latest, F.greatest(weeks, F.lit(0)), keys)
