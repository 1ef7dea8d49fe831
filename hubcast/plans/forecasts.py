"""Jobs over forecast submissions: current versions, rounds and ensembles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.operators import ensemble, rounds, submissions
from hubcast.session import run_folder
from hubcast.sources.hub_tables import table
from hubcast.sources.model_output import write_model_output
from hubcast.sources.submission_store import SubmissionStore


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_output")


def current_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of every file, upserted into a submission store and read back."""
    return SubmissionStore(spark, run_folder(spark, "submissions")).upsert(_forecasts(spark, folder))


def eligible_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows of models designated primary or secondary: the models an ensemble may use."""
    return submissions.eligible_forecasts(_forecasts(spark, folder), table(spark, folder, "model_metadata"))


def latest_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows of the largest origin date present."""
    return submissions.latest_origin(_forecasts(spark, folder))


def drop_extreme_forecasts(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Forecast rows without the model-location groups holding a missing or implausible value."""
    return submissions.drop_extreme_forecasts(_forecasts(spark, folder), **options)


def current_round(spark: SparkSession, folder: str, horizons=None) -> DataFrame:
    """Forecast rows of the round the calendar flags latest, optionally of some horizons."""
    return rounds.current_round(_forecasts(spark, folder), table(spark, folder, "round_calendar"), horizons)


def _store_calendar(calendar: DataFrame, job: str) -> DataFrame:
    path = run_folder(calendar.sparkSession, job)
    calendar.write.mode("overwrite").parquet(path)
    return calendar.sparkSession.read.parquet(path)


def advance_round(spark: SparkSession, folder: str) -> DataFrame:
    """Append the next round and store the new calendar in place of the old one."""
    return _store_calendar(rounds.advance_round(table(spark, folder, "round_calendar")), "round_calendar")


def advance_rounds_until(spark: SparkSession, folder: str, until: str = "2025-07-30") -> DataFrame:
    """The calendar rolled forward week by week until its latest origin reaches ``until``."""
    return rounds.advance_rounds_until(table(spark, folder, "round_calendar"), until)


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return ensemble.member_rows(_forecasts(spark, folder), table(spark, folder, "model_metadata"))


def ensemble_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Median ensemble, written as model ``hub-ensemble`` with its membership document."""
    members = _members(spark, folder)
    built = ensemble.aggregate_members(members, "median")
    root = run_folder(spark, "ensemble")
    written = write_model_output(built.withColumn("model_id", F.lit("hub-ensemble")), os.path.join(root, "model-output"))
    _write_membership(ensemble.ensemble_members(members), os.path.join(root, "ensemble-members"))
    return written.select(*ensemble.ENSEMBLE_COLUMNS)


def _write_membership(table: DataFrame, path: str) -> None:
    """The nested membership document as JSON lines, one per target.

    The document has one row per target, so it is written as a single file.
    """
    ensemble.membership_document(table).coalesce(1).write.mode("overwrite").json(path)


def ensemble_mean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The ensemble that averages member values instead of taking their median."""
    return ensemble.aggregate_members(_members(spark, folder), "mean")


def approx_ensemble_median(spark: SparkSession, folder: str) -> DataFrame:
    """The median ensemble computed approximately, with a bounded rank error per group."""
    return ensemble.aggregate_members(_members(spark, folder), "approx_median")


def ensemble_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member models per target, location and horizon; the nested document is written beside it."""
    root = run_folder(spark, "ensemble_members")
    table = ensemble.ensemble_members(_members(spark, folder))
    table.write.mode("overwrite").parquet(os.path.join(root, "table"))
    stored = spark.read.parquet(os.path.join(root, "table"))
    _write_membership(stored, os.path.join(root, "document"))
    return stored


def ensemble_membership_document(spark: SparkSession, folder: str) -> DataFrame:
    """The membership as one nested document per target: countries, horizons, member models."""
    return ensemble.membership_document(ensemble.ensemble_members(_members(spark, folder)))
