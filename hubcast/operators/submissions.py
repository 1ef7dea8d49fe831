"""Forecast submissions: current file versions, ensemble eligibility, extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubcast.session import cut_lineage
from hubcast.sources.hub_tables import partitions_for, small

ELIGIBLE_DESIGNATIONS = ("primary", "secondary")
UNIT_OF_FILE = ["file_path", "origin_date", "target", "horizon", "location"]


def newest_uploads(forecasts: DataFrame) -> DataFrame:
    """Rows of each file's newest upload, repeats not yet removed.

    Uploads are (file, time) pairs, found by a partial aggregate; a window
    over each file's few uploads marks the superseded ones.  Rows are then
    dropped with an anti join against the superseded uploads, which are
    resubmissions only and so usually few: after their count is checked they
    are broadcast and the forecast rows are not shuffled at all.  With many
    resubmissions the anti join shuffles instead.  The superseded uploads are
    checkpointed once, so their size check and the join share one scan.
    """
    uploads = forecasts.select("file_path", "submitted_at").distinct()
    latest = F.max("submitted_at").over(Window.partitionBy("file_path"))
    superseded = cut_lineage(
        uploads.withColumn("_latest", latest)
        .where(F.col("submitted_at") < F.col("_latest"))
        .select("file_path", "submitted_at")
    )
    return forecasts.join(small(superseded), ["file_path", "submitted_at"], "left_anti").select(*forecasts.columns)


def current_submissions(forecasts: DataFrame, cluster_by: list[str] | None = None, keep=None) -> DataFrame:
    """Rows of each file's latest upload only, each distinct row once.

    The newest ``submitted_at`` per ``file_path`` is a partial aggregate (one
    row per file), so no file is gathered into one task; a left-semi join keeps
    the matching rows and ``dropDuplicates`` removes re-pushed copies.

    ``keep`` filters the current rows (the newest upload is still found over
    all rows of a file).  ``cluster_by`` names keys that later stages group or
    window by: the rows
    are hash-partitioned by them once, and the de-duplication and every later
    aggregate over a superset of these keys reuse that partitioning instead of
    shuffling again.  The number of partitions follows the number of rows, so
    a task's memory does not grow with the table.
    """
    kept = newest_uploads(forecasts)
    if keep is not None:
        kept, forecasts = kept.where(keep), forecasts.where(keep)
    return kept.repartition(partitions_for(forecasts), *(cluster_by or UNIT_OF_FILE)).dropDuplicates()


def normalised_metadata(metadata: DataFrame) -> DataFrame:
    """Registry rows with ``model_id`` = team-model and a trimmed lower-case designation."""
    return metadata.select(
        "file_name",
        F.when(
            F.col("team_abbr").isNotNull() & F.col("model_abbr").isNotNull(),
            F.concat_ws("-", "team_abbr", "model_abbr"),
        ).alias("model_id"),
        F.lower(F.trim("team_model_designation")).alias("designation"),
        "team_abbr",
        "model_abbr",
        "model_contributors",
    )


def eligible_models(metadata: DataFrame) -> DataFrame:
    """Distinct ``model_id`` of models designated primary or secondary."""
    meta = normalised_metadata(metadata)
    return (
        meta.where(F.col("model_id").isNotNull() & F.col("designation").isin(*ELIGIBLE_DESIGNATIONS))
        .select("model_id")
        .distinct()
    )


def eligible_forecasts(forecasts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Forecast rows of models an ensemble may use; rows unchanged."""
    return forecasts.join(small(eligible_models(metadata)), "model_id", "left_semi")


def latest_origin(forecasts: DataFrame) -> DataFrame:
    """Rows of the largest non-null ``origin_date``; ties and repeats stay.

    The largest date is found first (one small aggregate job) and applied as
    a literal filter, which reaches the Parquet scan: only row groups (or
    ``origin_date`` partitions) of that round are read by what follows.
    """
    newest = forecasts.agg(F.max("origin_date")).first()[0]
    if newest is None:
        return forecasts.where(F.lit(False))
    return forecasts.where(F.col("origin_date") == F.lit(newest))


def plausible_value(value, cap: float) -> "F.Column":
    return F.coalesce((~F.isnan(value)) & (value <= F.lit(cap)), F.lit(False))


def drop_extreme_forecasts(forecasts: DataFrame, cap: float = 30000.0, by: tuple[str, ...] = ("model_id", "location")) -> DataFrame:
    """Drop whole groups (of one model and location, unless ``by`` says otherwise) holding a missing, NaN or above-cap value.

    Groups with such a value are usually few: they are found once and, after
    their count is checked, broadcast, so the other rows are not shuffled.
    """
    extreme = cut_lineage(forecasts.where(~plausible_value(F.col("value"), cap)).select(*by).distinct())
    extreme = small(extreme.select(*[F.col(name).alias(f"_{name}") for name in by]))
    return forecasts.join(extreme, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in by], "left_anti")
