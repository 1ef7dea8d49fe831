"""Forecast intake: submission rows streamed into the partitioned submission store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hubcast.sources.submission_store import SubmissionStore
from hubcast.streaming.common import run_available, stream_source


def stream_forecast_intake(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet",
        files_per_batch: int | None = None) -> DataFrame:
    """Upsert streamed uploads into the store and return its current version of every file.

    Each micro-batch is merged into the store partitioned by model and origin
    (:class:`SubmissionStore`): a newer upload of a file replaces its rows and
    an older upload arriving late changes nothing.  The upsert is idempotent,
    so a batch replayed after a restart from the checkpoint leaves the store
    as it was.
    """
    store = SubmissionStore(spark, os.path.join(root, "store"))
    rows = stream_source(spark, source, pattern, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    run_available(
        rows.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(upsert)
    )
    return store.read()
