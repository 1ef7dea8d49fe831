"""Truth snapshots merged into one current table, as a stream or in date order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.operators.truth import current_truth
from hubcast.session import cut_lineage, list_folders, path_exists
from hubcast.sources.hub_tables import small
from hubcast.streaming.common import run_available, stream_source

CURRENT_COLUMNS = ["data_source", "target", "location", "truth_date", "year_week", "value", "as_of_snapshot"]


PARTS = ["data_source", "target", "truth_year"]
STORED = ("location string, truth_date date, year_week string, value double, as_of_snapshot date, "
          "data_source string, target string, truth_year int")


def merge_current_truth(truth: DataFrame, path: str) -> None:
    """Merge snapshot rows into the current table at ``path``, one folder per source, target and year.

    Only the folders that ``truth`` has rows for are read and replaced.  The newest snapshot that holds a key wins, so an older one that arrives
    late changes nothing, and merging a snapshot twice leaves the table as it was.
    """
    spark = truth.sparkSession
    rows = truth.withColumnRenamed("snapshot_date", "as_of_snapshot").withColumn("truth_year", F.year("truth_date"))
    if path_exists(spark, path):
        touched = small(rows.select(*PARTS).distinct())
        stored = spark.read.schema(STORED).parquet(path).join(touched, PARTS, "left_semi")
        rows = rows.select(*stored.columns).unionByName(stored)
    merged = current_truth(rows.withColumnRenamed("as_of_snapshot", "snapshot_date")).withColumn("truth_year", F.year("truth_date"))
    # The write replaces folders that this result reads, so it is made first.
    cut_lineage(merged).hint("rebalance", *PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(path)


def stream_truth_snapshots(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet",
        files_per_batch: int | None = None) -> DataFrame:
    """The current value per key below ``root``, brought up to date with each micro-batch of snapshots by :func:`merge_current_truth`.

    The stream keeps no state beside this table and its own progress.
    """
    path = os.path.join(root, "current")
    snapshots = stream_source(spark, source, pattern, files_per_batch)
    run_available(snapshots.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
                  .foreachBatch(lambda batch, _: merge_current_truth(batch, path)))
    current = spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)
    return current.select(*CURRENT_COLUMNS)


def upsert_snapshots_in_order(spark: SparkSession, truth: DataFrame, root: str,
                              batch_size: int | None = None) -> DataFrame:
    """Merge snapshots into the stored table in date order, resumable.

    Each merge writes a new version of the stored table together with the
    list of snapshot dates it holds.  A restarted run continues from the newest
    complete version with the snapshots not merged yet, and merging a snapshot
    twice changes nothing.

    Upserting snapshots one after another equals one ``max_by`` over snapshot
    date of the stored rows and all of them, so by default a run merges every
    pending snapshot in one step and rewrites the table once, not once per
    snapshot.  ``batch_size`` merges that many snapshots per version instead.
    """
    versions = os.path.join(root, "versions")

    def complete(d):
        return all(path_exists(spark, os.path.join(versions, d, part, "_SUCCESS")) for part in ("table", "merged"))

    done = [d for d in list_folders(spark, versions) if complete(d)]
    stored, merged = None, set()
    if done:
        stored = spark.read.parquet(os.path.join(versions, done[-1], "table"))
        merged = {r[0] for r in spark.read.parquet(os.path.join(versions, done[-1], "merged")).collect()}
    # The snapshot calendar is one date per published week: small enough to list.
    dates = [r[0] for r in truth.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    pending = [d for d in dates if d not in merged]
    step = batch_size or max(len(pending), 1)
    columns = ["data_source", "target", "location", "truth_date", "year_week", "value", "snapshot_date"]
    for n, first in enumerate(range(0, len(pending), step), start=len(done) + 1):
        days = pending[first:first + step]
        rows = truth.where(F.col("snapshot_date").isin(days)).select(*columns)
        if stored is not None:
            rows = stored.withColumnRenamed("as_of_snapshot", "snapshot_date").select(*columns).unionByName(rows)
        path = os.path.join(versions, f"v={n:06d}")
        current_truth(rows).select(*CURRENT_COLUMNS).write.mode("overwrite").parquet(os.path.join(path, "table"))
        merged.update(days)
        spark.createDataFrame([(d,) for d in sorted(merged)], "snapshot_date date").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(path, "merged"))
        stored = spark.read.parquet(os.path.join(path, "table"))
    if stored is None:
        return current_truth(truth).select(*CURRENT_COLUMNS)
    return stored.select(*CURRENT_COLUMNS)
