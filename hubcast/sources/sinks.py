"""Table sinks: dated truth snapshots, size-bounded exports, exports by key."""

from __future__ import annotations

import operator
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TRUTH_STORE_COLUMNS = ["target", "location", "truth_date", "year_week", "value"]
# Given when reading, so that names in partition folders keep their type.
TRUTH_STORE_SCHEMA = "target string, location string, truth_date date, year_week string, value double, data_source string, snapshot_date date"


def publish_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Store truth rows as dated snapshot partitions and refresh the latest copy.

    ``df`` carries ``data_source``, ``target`` and ``snapshot_date``.  Writing
    replaces only the (source, target, date) partitions present in ``df``;
    older snapshots stay.  The latest copy is the newest partition per source
    and target, rewritten only for the pairs just published.  Both writes
    rebalance by their partition columns, so AQE splits a large partition over
    several tasks.  Returns the latest copy.
    """
    spark = df.sparkSession
    snapshots, latest = os.path.join(root, "snapshots"), os.path.join(root, "latest")
    (
        df.select(*TRUTH_STORE_COLUMNS, "data_source", "snapshot_date")
        .hint("rebalance", "data_source", "target", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_source", "target", "snapshot_date")
        .parquet(snapshots)
    )
    stored = read_snapshots(spark, snapshots)
    newest = stored.where(_newest_partitions(df, stored))
    (
        newest.select(*TRUTH_STORE_COLUMNS, "data_source", "snapshot_date")
        .hint("rebalance", "data_source", "target")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_source", "target")
        .parquet(latest)
    )
    return read_latest(spark, latest)


def _newest_partitions(df: DataFrame, stored: DataFrame) -> "F.Column":
    """Predicate selecting the newest stored snapshot partition of each pair ``df`` touches.

    Pairs are (source, target): a handful per feed.  Their newest dates are
    read from partition columns only, and the returned literal predicate
    prunes the read of the latest copy to one partition per pair instead of
    every snapshot ever stored.
    """
    pairs = [(r[0], r[1]) for r in df.select("data_source", "target").distinct().collect()]

    def pair(source, target):
        return F.col("data_source").eqNullSafe(F.lit(source)) & F.col("target").eqNullSafe(F.lit(target))

    if not pairs:
        return F.lit(False)
    touched = reduce(operator.or_, [pair(a, b) for a, b in pairs])
    dates = stored.where(touched).groupBy("data_source", "target").agg(F.max("snapshot_date")).collect()
    keep = [pair(a, b) & (F.col("snapshot_date") == F.lit(d)) for a, b, d in dates]
    return reduce(operator.or_, keep, F.lit(False))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRUTH_STORE_SCHEMA).option("basePath", path).parquet(path).select(*TRUTH_STORE_COLUMNS, "data_source", "snapshot_date")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRUTH_STORE_SCHEMA).parquet(path).select(*TRUTH_STORE_COLUMNS, "data_source", "snapshot_date")


def write_chunked(df: DataFrame, path: str, max_records: int = 20000, fmt: str = "csv") -> DataFrame:
    """Parts of at most ``max_records`` rows (gzipped CSV with a header, or Parquet); returns the manifest.

    Each task writes its rows into as many parts as it needs, so nothing is
    shuffled; the manifest counts the rows of every part read back.
    """
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    options = {"header": True, "compression": "gzip", **keep_spaces} if fmt == "csv" else {}
    df.write.mode("overwrite").options(maxRecordsPerFile=max_records, **options).format(fmt).save(path)
    written = df.sparkSession.read.schema(df.schema).options(**options).format(fmt).load(path)
    return written.groupBy(F.col("_metadata.file_path").alias("part_path")).agg(F.count("*").alias("n_rows"))


def write_by_key(df: DataFrame, path: str, key: str = "location", isolate: tuple[str, str] | None = None,
                 max_records: int = 500_000) -> DataFrame:
    """One folder of parts per key value; rows matching ``isolate`` go to a chunk of their own.

    ``isolate`` is ``(column, value)``.  A rebalance by chunk keeps each chunk
    together while AQE splits a hot one over several tasks.  Returns the row
    count per chunk read back from the written parts.
    """
    chunk = F.col(key)
    if isolate is not None:
        col, value = isolate
        chunk = F.when(F.col(col) == value, F.lit(value)).otherwise(chunk)
    keyed = df.withColumn("chunk", chunk)
    (
        keyed.hint("rebalance", "chunk")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("chunk")
        .parquet(path)
    )
    # With its type given, a key such as 01 is read back as written.
    back = df.sparkSession.read.schema("chunk string").parquet(path)
    return back.groupBy("chunk").agg(F.count("*").alias("n_rows"))
