"""Truth jobs: surveillance feeds to published truth, truth merges and history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.functions.weeks import last_weekday_on_or_before, nearest_weekday
from hubcast.operators import surveillance as sv
from hubcast.operators import truth as tr
from hubcast.session import run_folder
from hubcast.sources.hub_tables import table
from hubcast.sources.sinks import publish_snapshot

AS_OF = "2025-06-06"
JOB_COLUMNS = ["target", "location", "truth_date", "year_week", "value", "snapshot_date"]


def _publish(rows: DataFrame, source: str, job: str) -> DataFrame:
    root = run_folder(rows.sparkSession, job)
    latest = publish_snapshot(rows.withColumn("data_source", F.lit(source)), os.path.join(root, "target-data"))
    return latest.where(F.col("data_source") == source).select(*JOB_COLUMNS)


def syndromic_truth_job(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """ILI and ARI incidence truth from the syndromic feed, published under the last Friday."""
    rates, locations = table(spark, folder, "surv_rates"), table(spark, folder, "hub_locations")
    snapshot = last_weekday_on_or_before(F.lit(as_of).cast("date"))
    rows = sv.syndromic_incidence(rates, locations).withColumn("snapshot_date", snapshot)
    out = _publish(rows, "sentinel_feed", "syndromic_truth")
    root = run_folder(spark, "syndromic_truth_unmatched")
    sv.unmatched_countries(rates, locations).write.mode("overwrite").parquet(root)
    return out


def hospital_truth_job(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """COVID-19 hospital admissions truth from the severity feed."""
    rows = sv.hospital_admissions(table(spark, folder, "surv_rates"), table(spark, folder, "hub_locations"))
    rows = rows.withColumn("snapshot_date", last_weekday_on_or_before(F.lit(as_of).cast("date")))
    return _publish(rows, "severity_feed", "hospital_truth")


def casecount_truth_job(spark: SparkSession, folder: str, as_of: str = AS_OF, week_min: int = 202330) -> DataFrame:
    """Incidence from case counts, published only for targets with a new latest week."""
    counts, locations = table(spark, folder, "case_counts"), table(spark, folder, "hub_locations")
    rows = sv.incidence_from_counts(counts, locations, week_min)
    rows = rows.withColumn("snapshot_date", nearest_weekday(F.lit(as_of).cast("date")))
    fresh = sv.detect_new_data(rows, table(spark, folder, "target_truth"), week_min=None)
    fresh = fresh.where("updated").select("target")
    rows = rows.join(F.broadcast(fresh), "target", "left_semi")
    if rows.isEmpty():
        return rows.select(*JOB_COLUMNS)
    return _publish(rows, "casecount_feed", "casecount_truth")


def detect_new_data(spark: SparkSession, folder: str, week_min: str = "2023-W30") -> DataFrame:
    """Per target: does the case-count feed bring a latest week other than the published truth's?"""
    incoming = sv.casecount_incoming(table(spark, folder, "case_counts"))
    return sv.detect_new_data(incoming, table(spark, folder, "target_truth"), week_min)


def harmonize_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's raw country names and codes mapped to hub locations, with row counts."""
    return sv.harmonize_locations(
        table(spark, folder, "surv_rates"), table(spark, folder, "virology_reports"),
        table(spark, folder, "case_counts"), table(spark, folder, "hub_locations"),
    )


def align_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct feed week label with the Sunday ending it under the ISO and Monday-based conventions."""
    texts = (
        table(spark, folder, "surv_rates").select(F.col("yearweek").alias("year_week"))
        .unionByName(table(spark, folder, "virology_reports").select(F.col("yearweek").alias("year_week")))
        .unionByName(table(spark, folder, "target_truth").select("year_week"))
    )
    return sv.align_weeks(texts)


def indicator_by_age(spark: SparkSession, folder: str, indicator: str = "ILIconsultationrate",
                     pathogen: str | None = None, scale: bool = True, convention: str = "iso") -> DataFrame:
    """One indicator of the rate or severity feed for every age band, with hub codes and week end dates."""
    return sv.indicator_by_age(table(spark, folder, "surv_rates"), table(spark, folder, "hub_locations"),
                               indicator, pathogen, scale, convention)


def influenza_positivity(spark: SparkSession, folder: str, pathogen: str = "Influenza", subtype: str = "total") -> DataFrame:
    """Test positivity per network, country and week; of influenza unless another pathogen is named."""
    return sv.positivity(table(spark, folder, "virology_reports"), pathogen, subtype)


def ili_plus(spark: SparkSession, folder: str, convention: str = "iso") -> DataFrame:
    """ILI rate times influenza positivity per country, week and age band."""
    return sv.ili_plus(table(spark, folder, "surv_rates"), table(spark, folder, "virology_reports"),
                       table(spark, folder, "hub_locations"), convention)


def population_by_age(spark: SparkSession, folder: str, year: int = 2024, factor: int = 1000) -> DataFrame:
    """Population by age band for hub countries in one year, in persons."""
    return sv.population_by_age(table(spark, folder, "pop_estimates"), table(spark, folder, "hub_locations"),
                                year, factor)


def incidence_from_wide_counts(spark: SparkSession, folder: str, week_min: int = 202330) -> DataFrame:
    """Incidence per 100,000 from the wide form of the case-count feed."""
    wide = sv.wide_counts(table(spark, folder, "case_counts"))
    return sv.incidence_from_wide_counts(wide, table(spark, folder, "hub_locations"), week_min)


def read_surveillance_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rate feed; rows with a reason are also written to a quarantine table."""
    rows = sv.feed_quality(table(spark, folder, "surv_rates"), table(spark, folder, "hub_locations"))
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(run_folder(spark, "feed_quarantine"))
    return rows


def merge_truth_sources(spark: SparkSession, folder: str, sources=None, targets=None) -> DataFrame:
    """The latest truth of every source stacked into one table with its source name."""
    return tr.merge_truth_sources(table(spark, folder, "target_truth"), sources, targets)


def publish_truth_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's latest truth stored as a dated partition and as the latest copy."""
    newest = tr.latest_snapshots(table(spark, folder, "target_truth"))
    latest = publish_snapshot(newest, os.path.join(run_folder(spark, "truth_snapshot"), "target-data"))
    return latest.select("target", "location", "truth_date", "year_week", "value", "data_source")


def upsert_truth_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One current truth table maintained by merging snapshots in date order, resumably."""
    from hubcast.streaming.truth import upsert_snapshots_in_order

    return upsert_snapshots_in_order(spark, table(spark, folder, "target_truth"), run_folder(spark, "truth_upsert"))


def truth_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each published truth value was revised across snapshots."""
    return tr.truth_revision_history(table(spark, folder, "target_truth"))


def influenza_burden_job(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Weekly influenza cases per country and age band, for the calibration of scenario models."""
    return sv.influenza_burden(ili_plus(spark, folder), population_by_age(spark, folder, year))


def nowcast_truth_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest truth corrected for late reporting, so that forecasts start from a realistic level."""
    return tr.nowcast(table(spark, folder, "target_truth"))
