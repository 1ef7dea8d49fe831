"""Source and sink jobs: scans with path columns, registry, exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hubcast.operators.submissions import current_submissions
from hubcast.session import run_folder
from hubcast.sources import model_output as mo
from hubcast.sources.hub_tables import table, table_files
from hubcast.sources.metadata import model_registry
from hubcast.sources.sinks import write_by_key, write_chunked


def read_model_output(spark: SparkSession, folder: str) -> DataFrame:
    """All forecast rows with team, model and round taken from each file's path."""
    return mo.with_path_columns(table(spark, folder, "model_output"))


def write_model_output(spark: SparkSession, folder: str) -> DataFrame:
    """Current submissions written as the hub folder layout and read back."""
    rows = current_submissions(table(spark, folder, "model_output"))
    return mo.write_model_output(rows, os.path.join(run_folder(spark, "model_output"), "model-output"))


def read_model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata documents as a model registry with model_id, designation and parse status."""
    return model_registry(table(spark, folder, "model_metadata"))


def write_chunked_export(spark: SparkSession, folder: str, max_records: int = 20000) -> DataFrame:
    """Forecast rows exported as CSV parts of bounded size with headers; returns the manifest of parts."""
    return write_chunked(table(spark, folder, "model_output"), run_folder(spark, "export"), max_records)


def write_by_location(spark: SparkSession, folder: str, isolate: str = "administered_doses") -> DataFrame:
    """Scenario rows exported as one part per location, administered doses in parts of their own."""
    return write_by_key(table(spark, folder, "scenario_output"), run_folder(spark, "by_location"),
                        key="location", isolate=("target", isolate))


def stream_forecast_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows streamed into the submission store; returns the store's current rows."""
    from hubcast.streaming.intake import stream_forecast_intake as run

    source, pattern = table_files(spark, folder, "model_output")
    return run(spark, source, run_folder(spark, "intake"), pattern=pattern)


def stream_truth_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Truth snapshots streamed into the current value per key; returns the final current table."""
    from hubcast.streaming.truth import stream_truth_snapshots as run

    source, pattern = table_files(spark, folder, "target_truth")
    return run(spark, source, run_folder(spark, "truth_stream"), pattern=pattern)
