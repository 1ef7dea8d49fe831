"""Truth tables: latest snapshots, evaluation truth, merges and revision history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubcast.session import cut_lineage

# Which source a target is evaluated against.
EVALUATION_SOURCES = {
    "ILI incidence": "sentinel_feed",
    "ARI incidence": "sentinel_feed",
    "hospital admissions": "severity_feed",
}

# All sources in order of preference.
TRUTH_SOURCES = ["sentinel_feed", "casecount_feed", "severity_feed"]

SNAPSHOT_KEY = ["data_source", "target"]


def present(value) -> "F.Column":
    """Value is neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def nan_to_null(value) -> "F.Column":
    return F.when(~F.isnan(value), value)


def latest_snapshots(truth: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Rows of the newest snapshot per (data_source, target): each source's latest file.

    With ``as_of``, the newest one that existed on that day, or the oldest one if all are
    younger: the values with the fewest later revisions.  The dates are found first and
    reach the scan as a filter, so older snapshots are not read.
    """
    day = F.col("snapshot_date")
    chosen = F.max(day) if as_of is None else F.coalesce(F.max(F.when(day <= F.lit(as_of), day)), F.min(day))
    chosen = cut_lineage(truth.groupBy(*SNAPSHOT_KEY).agg(chosen.alias("snapshot_date")))
    dates = [row[0] for row in chosen.select("snapshot_date").distinct().collect()]
    return truth.where(day.isin(dates)).join(chosen, SNAPSHOT_KEY + ["snapshot_date"], "left_semi")


def evaluation_truth(truth: DataFrame, sources: dict[str, str | list[str]] | list[str] | None = None) -> DataFrame:
    """One observed value per (target, location, truth_date), with its ``data_source``, for scoring and the baseline.

    ``sources`` names the truth source of each target, or several in order of preference; a plain list holds for all targets.
    Each is read from its latest snapshot.  The first source that has a value for a key gives it, so a source added at the end changes
    no existing value.  NULL and NaN values do not count; of several values in one source the largest does.
    """
    source = F.col("data_source")
    if isinstance(sources, list | tuple):
        wanted, place = source.isin(list(sources)), F.array_position(F.array(*map(F.lit, sources)), source)
    else:
        wanted, place = F.lit(False), F.lit(None)
        for target, names in (sources or EVALUATION_SOURCES).items():
            names = [names] if isinstance(names, str) else list(names)
            here = (F.col("target") == target) & source.isin(names)
            wanted, place = wanted | here, F.when(here, F.array_position(F.array(*map(F.lit, names)), source)).otherwise(place)
    value = F.col("value")
    first = F.min(F.struct(place.alias("place"), (-value).alias("largest"), value.alias("value"), F.col("year_week"), source))
    return (
        latest_snapshots(truth.where(wanted))
        .where(present(value))
        .groupBy("target", "location", "truth_date")
        .agg(first.alias("first"))
        .select("target", "location", "truth_date", "first.value", "first.year_week", "first.data_source")
    )


def merge_truth_sources(truth: DataFrame, sources=None, targets=None) -> DataFrame:
    """Union of every (source, target)'s latest file with its source name.

    Nothing is deduplicated.  Raises when the merged table has no rows.
    """
    df = truth
    if sources is not None:
        df = df.where(F.col("data_source").isin(list(sources)))
    if targets is not None:
        df = df.where(F.col("target").isin(list(targets)))
    out = latest_snapshots(df).select(
        "target", "location", "truth_date", "year_week", "value", "data_source"
    )
    if out.isEmpty():
        raise ValueError("merged truth is empty")
    return out


TRUTH_KEY = ["data_source", "target", "location", "truth_date"]


def snapshot_values(truth: DataFrame) -> DataFrame:
    """One row per key and snapshot: exact repeats once, differing values keep the largest.

    NULL and NaN count as NULL; a key whose only values are missing stays NULL.
    """
    return truth.groupBy(*TRUTH_KEY, "snapshot_date").agg(
        F.max(nan_to_null(F.col("value"))).alias("value"),
        F.max("year_week").alias("year_week"),
    )


def current_truth(truth: DataFrame) -> DataFrame:
    """The current truth after merging all snapshots in date order.

    Each key takes its row from the newest snapshot holding it; keys absent
    from later snapshots keep their older value.  Within a snapshot the largest
    value wins and a missing value only when no value is present.  One
    ``max_by`` aggregate does it, which is partial on the map side (no hot key
    lands in one task) and also runs as streaming state.
    """
    value = nan_to_null(F.col("value"))
    order = F.struct(F.col("snapshot_date"), value.isNotNull(), value)
    row = F.struct(F.col("year_week"), value.alias("value"), F.col("snapshot_date"))
    return truth.groupBy(*TRUTH_KEY).agg(F.max_by(row, order).alias("row")).select(
        *TRUTH_KEY, "row.year_week", "row.value", F.col("row.snapshot_date").alias("as_of_snapshot")
    )


def truth_revision_history(truth: DataFrame) -> DataFrame:
    """How each truth value moved across snapshots: first/last value and change count."""
    per_snapshot = snapshot_values(truth)
    order = Window.partitionBy(*TRUTH_KEY).orderBy("snapshot_date")
    changed = per_snapshot.withColumn(
        "changed", (~F.lag("value").over(order).eqNullSafe(F.col("value"))) & (F.row_number().over(order) > 1)
    )
    return changed.groupBy(*TRUTH_KEY).agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.min_by("value", "snapshot_date").alias("first_value"),
        F.max_by("value", "snapshot_date").alias("last_value"),
        F.count("*").cast("int").alias("n_snapshots"),
        F.count_if("changed").cast("int").alias("n_changes"),
    )


def nowcast(truth: DataFrame) -> DataFrame:
    """The newest reported value of each key, raised by how much earlier reports grew from the same delay on.

    The delay of a value is the whole weeks from its date to its snapshot.  Per source and target, values that are ``k`` weeks old in one
    snapshot and ``k + 1`` in another give the growth at delay ``k``, summed over all places and dates; a sum that is not positive, or
    no such pair, means no growth.  ``factor`` multiplies the growths from the value's own delay on.  Missing and infinite
    values do not count.
    """
    value, key = F.col("value"), [*TRUTH_KEY, "snapshot_date"]
    finite = present(value) & (F.abs(value) < float("inf"))
    delay = F.floor(F.date_diff("snapshot_date", "truth_date") / 7).cast("int").alias("delay")

    def reported(rows: DataFrame) -> DataFrame:
        return rows.where(finite).groupBy(*key).agg(F.max(value).alias("reported")).select(*key, delay, "reported")

    # Several snapshots of one week hold values of the same delay; each of them pairs with each of the next week.
    aged = reported(truth).groupBy(*TRUTH_KEY, "delay").agg(F.sum("reported").alias("total"), F.count("*").alias("n"))
    later = F.lead(F.struct("delay", "total", "n")).over(Window.partitionBy(*TRUTH_KEY).orderBy("delay"))
    grown = aged.withColumn("next", later).withColumn("next", F.when(F.col("next.delay") == F.col("delay") + 1, F.col("next")))
    before, after = F.sum(F.col("total") * F.col("next.n")), F.sum(F.col("next.total") * F.col("n"))
    growth = grown.groupBy(*SNAPSHOT_KEY, "delay").agg(F.when((before > 0) & (after > 0), after / before).otherwise(1.0).alias("growth"))
    older = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("delay"))  # one row per week of delay
    factors = growth.select(*SNAPSHOT_KEY, "delay", F.product("growth").over(older).alias("factor"))
    return (reported(latest_snapshots(truth)).join(factors, [*SNAPSHOT_KEY, "delay"])
            .select(*key, "delay", "reported", "factor", (F.col("reported") * F.col("factor")).alias("nowcast")))
