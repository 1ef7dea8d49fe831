"""The pending ledger maintained from the change log read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.operators.ledger import LEDGER_COLUMNS, route_changes
from hubcast.session import path_exists
from hubcast.streaming.common import run_available, stream_source


def stream_change_ledger(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet",
        files_per_batch: int | None = None, profile: str = "forecast") -> DataFrame:
    """Routed changes added to the ledger stored below ``root``, each (route, path) once.

    Each micro-batch adds what the stored routes do not hold yet, so a change seen again, late or after a restart,
    adds nothing.  The stream keeps no state beside the ledger itself and its own progress.
    """
    path = os.path.join(root, "ledger")
    schema = ", ".join(f"{name} string" for name in LEDGER_COLUMNS)

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = route_changes(batch, profile).where(F.col("route") != "discarded").select(*LEDGER_COLUMNS).dropDuplicates(["route", "path"])
        if path_exists(spark, path):
            routes = [row[0] for row in rows.select("route").distinct().collect()]  # a handful, read from their own folders
            stored = spark.read.schema(schema).parquet(path).where(F.col("route").isin(routes))
            rows = rows.join(stored, ["route", "path"], "left_anti").select(*LEDGER_COLUMNS)
        rows.hint("rebalance", "route").write.mode("append").partitionBy("route").parquet(path)

    changes = stream_source(spark, source, pattern, files_per_batch)
    run_available(changes.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(add))
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*LEDGER_COLUMNS)
