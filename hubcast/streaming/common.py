"""Running a stream to completion over what its source holds now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``pattern``, read as a stream.

    The schema is taken from the files already there; new files arriving in
    the folder are picked up by later micro-batches.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait for it to drain the source."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
