"""Loading the hub's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.session import list_folders

# Tables whose size does not grow with the data: safe to broadcast once their
# row count is checked.
DIMENSIONS = ("hub_locations", "round_calendar", "round_tasks", "model_metadata")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a stream finds table ``name``, be it stored as one file or as a folder of parts."""
    stored = f"{name}.parquet"
    return (f"{folder.rstrip('/')}/{stored}", "*") if stored in list_folders(spark, folder) else (folder, stored)


ROWS_PER_TASK = 200_000
SCAN_MB = 16


def read_in_small_splits(spark: SparkSession) -> None:
    """Let each task of this session's scans read ``SCAN_MB`` of files at most, unless the session has a limit of its own.

    A task that deals rows out to many partitions sorts all rows of its split in memory.  Forecast rows take about 25
    times their stored size there, so Spark's usual splits of 128 MB would need more than 3 GB for each task.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, f"{SCAN_MB}m")


def partitions_for(df: DataFrame) -> int:
    """How many partitions hold the rows of ``df`` so that a task gets about ``ROWS_PER_TASK`` of them.

    Forecast rows compress to a tenth of their size or less, so partitions that are merged by their size in a shuffle
    hold millions of rows, which a task then keeps in memory once for every aggregate, sort and window.
    The tasks that deal the rows out read small splits for the same reason.
    """
    read_in_small_splits(df.sparkSession)
    return max(df.count() // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)


def small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    A side that turns out larger than ``max_rows`` is returned without the hint
    and the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
