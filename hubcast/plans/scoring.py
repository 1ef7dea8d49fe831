"""Scoring jobs over the submission and truth tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.operators import scoring
from hubcast.operators.ensemble import ensemble_forecast as build_ensemble
from hubcast.operators.ensemble import method_backtest, past_member_rows, past_weights, weighted_ensemble
from hubcast.operators.scenarios import scenario_evaluation
from hubcast.operators.submissions import current_submissions
from hubcast.operators.truth import TRUTH_SOURCES, evaluation_truth
from hubcast.session import cut_lineage, run_folder
from hubcast.sources.hub_tables import table


def _inputs(spark: SparkSession, folder: str):
    return table(spark, folder, "model_output"), table(spark, folder, "target_truth")


def join_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile rows of current submissions paired with the observed truth of their target, location and date."""
    forecasts, truth = _inputs(spark, folder)
    return scoring.join_truth(forecasts, truth)


def weighted_interval_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted interval score, its parts and the median's absolute error of every forecast unit."""
    return scoring.weighted_interval_score(join_truth(spark, folder))


def scores_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unit scores in the published long form: team and model split, one row per metric."""
    return scoring.scores_long(weighted_interval_score(spark, folder))


def relative_skill(spark: SparkSession, folder: str, baseline: str = scoring.BASELINE_MODEL) -> DataFrame:
    """Each model's score against the baseline model's in the same contest, as a log2 ratio."""
    return scoring.relative_skill(scores_long(spark, folder), baseline)


def count_models(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct models competing in each contest."""
    return (
        scoring.count_models(relative_skill(spark, folder))
        .select(*scoring.CONTEST, "n_models")
        .dropDuplicates(scoring.CONTEST)
    )


def rank_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each model within its contest, lowest score first."""
    return scoring.rank_models(relative_skill(spark, folder)).select(
        *scoring.TASK, "team_id", "model_id", "metric", "rank"
    )


def rank_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's score scaled within its contest to between 0 and 1, 1 for the best."""
    return scoring.rank_score(relative_skill(spark, folder)).select(
        *scoring.TASK, "team_id", "model_id", "metric", "rank_score"
    )


def publish_scores(board: DataFrame, root: str) -> DataFrame:
    """Write the latest score table and a snapshot named by the largest origin."""
    latest = os.path.join(root, "latest")
    board.write.mode("overwrite").parquet(latest)
    written = board.sparkSession.read.parquet(latest)
    newest = written.agg(F.max("origin_date")).first()[0]
    if newest is not None:
        written.write.mode("overwrite").parquet(os.path.join(root, "snapshots", f"{newest}-forecast_scores"))
    return written


def leaderboard(spark: SparkSession, folder: str, baseline: str = scoring.BASELINE_MODEL, sources=None, root: str | None = None) -> DataFrame:
    """Score table of every model, written as latest table and dated snapshot below ``root``, where a later run replaces them.

    ``sources`` names the truth source of each target, or several in order of preference.
    """
    forecasts, truth = _inputs(spark, folder)
    board = scoring.leaderboard(forecasts, truth, baseline, sources=sources)
    return publish_scores(board, root or run_folder(spark, "leaderboard"))


def multi_source_leaderboard(spark: SparkSession, folder: str, sources: list[str] = TRUTH_SOURCES, baseline: str = scoring.BASELINE_MODEL,
                             root: str | None = None) -> DataFrame:
    """The score table against the first of several truth sources that has a value, stored like :func:`leaderboard`'s."""
    forecasts, truth = _inputs(spark, folder)
    return publish_scores(scoring.multi_source_leaderboard(forecasts, truth, sources, baseline), root or run_folder(spark, "multi_source_leaderboard"))


def pairwise_skill(spark: SparkSession, folder: str, baseline: str = scoring.BASELINE_MODEL) -> DataFrame:
    """Skill of each model against all others, each pair compared on what both forecast."""
    return scoring.pairwise_skill(weighted_interval_score(spark, folder), baseline)


def ensemble_method_backtest(spark: SparkSession, folder: str, baseline: str = scoring.BASELINE_MODEL) -> DataFrame:
    """Scores of the median and the mean ensemble over all past rounds, per target and horizon."""
    forecasts, truth = _inputs(spark, folder)
    members = past_member_rows(forecasts, table(spark, folder, "model_metadata"))
    rows = current_submissions(forecasts, keep=(F.col("output_type") == "quantile") & (F.col("model_id") == baseline))
    return method_backtest(members, rows, evaluation_truth(truth))


def trained_ensemble_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ensemble of every round with weights learned from the scores known by then; ``root`` gets the ``weights`` of each round and target."""
    members = cut_lineage(past_member_rows(table(spark, folder, "model_output"), table(spark, folder, "model_metadata")))
    path = os.path.join(root or run_folder(spark, "trained_ensemble"), "weights")
    past_weights(members, weighted_interval_score(spark, folder)).write.mode("overwrite").parquet(path)
    return weighted_ensemble(members, spark.read.parquet(path))


def scenario_evaluation_job(spark: SparkSession, folder: str, target: str = "inc hosp", pop_group: str = "total", truth_target: str = "hospital admissions") -> DataFrame:
    """Per round and model, which scenario came closest to what then happened."""
    observed = evaluation_truth(table(spark, folder, "target_truth")).where(F.col("target") == truth_target)
    projections = table(spark, folder, "scenario_output").where((F.col("target") == target) & (F.col("pop_group") == pop_group))
    return scenario_evaluation(projections, observed.select("location", "truth_date", F.col("value").alias("truth")))


def score_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard rows of the hub ensemble scored next to the submitted models.

    The ensemble exists for one origin, and contests never span origins, so
    only that origin's contests are scored.
    """
    forecasts, truth = _inputs(spark, folder)
    metadata = table(spark, folder, "model_metadata")
    ensemble = build_ensemble(forecasts, metadata)
    newest_upload = forecasts.agg(F.max("submitted_at")).scalar()
    rows = ensemble.withColumn("submitted_at", newest_upload).select(
        F.lit("hub-ensemble").alias("model_id"),
        F.concat(F.lit("model-output/hub-ensemble/"), F.col("origin_date").cast("string"),
                 F.lit("-hub-ensemble.csv")).alias("file_path"),
        "origin_date", "target", "horizon", "target_end_date", "location",
        "output_type", "output_type_id", "value", "submitted_at",
    )
    # One round of ensemble rows, used three times below: computed once.
    rows = cut_lineage(rows)
    origins = [r[0] for r in rows.select("origin_date").distinct().collect()]
    board = scoring.leaderboard(forecasts.unionByName(rows), truth, keep=F.col("origin_date").isin(origins))
    return board.where((F.col("team_id") == "hub") & (F.col("model_id") == "ensemble"))


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model's central 50% and 95% intervals hold the truth, per target and horizon."""
    return scoring.interval_coverage(join_truth(spark, folder))


def model_skill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard summarised per model, target and metric."""
    forecasts, truth = _inputs(spark, folder)
    return scoring.model_skill_summary(scoring.leaderboard(forecasts, truth))
