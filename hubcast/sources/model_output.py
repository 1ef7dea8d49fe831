"""Forecast submissions: path-derived columns on scan, hub layout on write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubcast.functions.paths import file_name, path_folder, split_first_dash
from hubcast.sources.hub_files import decoded_path, read_csv_lines

FORECAST_SCHEMA = T.StructType([
    T.StructField("origin_date", T.DateType()),
    T.StructField("target", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("target_end_date", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("output_type", T.StringType()),
    T.StructField("output_type_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

WRITTEN_COLUMNS = ["model_id"] + FORECAST_SCHEMA.fieldNames()


def with_path_columns(forecasts: DataFrame) -> DataFrame:
    """Team, model and round from ``model-output/<team>-<model>/<round>-...``; typed level.

    ``path_matches`` tells whether the folder and file name agree with the
    row's ``model_id`` and ``origin_date``.  The folder and the file name's
    head are extracted once per row in a first projection; the columns
    derived from them reuse those values instead of repeating the extraction.
    """
    parts = forecasts.select(
        "*",
        path_folder(F.col("file_path")).alias("_folder"),
        F.substring(file_name(F.col("file_path")), 1, 10).alias("_head"),
    )
    head = F.col("_head")
    parts = parts.select(
        "*", F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd")).alias("file_round"))
    team, model = split_first_dash(F.col("_folder"))
    level = F.trim("output_type_id").try_cast("decimal(9,6)")
    return parts.select(
        team.alias("team"),
        model.alias("model"),
        "file_round",
        "origin_date", "target", "horizon", "target_end_date", "location", "output_type",
        level.alias("level"),
        "value",
        F.coalesce((F.col("_folder") == F.col("model_id")) & (F.col("file_round") == F.col("origin_date")),
                   F.lit(False))
        .alias("path_matches"),
    )


def read_hub_folder(spark: SparkSession, root: str, fmt: str = "auto") -> DataFrame:
    """Scan the submissions below ``root``, in the hub's layout or in that of :func:`write_model_output`.

    A hub keeps ``<model_id>/<file>``; there the model comes from the folder.  In folders named ``model_id=`` and ``origin_date=`` both come
    from these.  ``fmt`` is ``csv``, ``parquet`` or ``auto`` (both, as a hub accepts either).  Hub writers order CSV columns differently, so each
    line is read by its own file's header.  Parquet carries its column names; its
    files must agree on column types, as a hub's schema has them, except that
    ``horizon`` may be stored as a 32- or a 64-bit integer.
    """
    if fmt not in ("csv", "parquet", "auto"):
        raise ValueError(f"unknown format {fmt!r}")
    parts = []
    if fmt in ("parquet", "auto"):
        # Writers store horizon as 32- or 64-bit integers: read the wider type, keep the table's.
        wide = T.StructType([T.StructField(f.name, T.LongType() if f.name == "horizon" else f.dataType)
                             for f in FORECAST_SCHEMA.fields])
        files = spark.read.schema(wide).options(pathGlobFilter="*.parquet", recursiveFileLookup=True).parquet(root)
        parts.append(files.select(F.col("_metadata.file_path").alias("path"), "*").withColumn("horizon", F.col("horizon").cast("int")))
    if fmt in ("csv", "auto"):
        parts.append(read_csv_lines(spark, root))
    rows = reduce(DataFrame.unionByName, parts)
    path = decoded_path(F.col("path"))
    filed = F.regexp_extract(path, r"/origin_date=(\d{4}-\d{2}-\d{2})/", 1).try_cast("date")
    return rows.select(
        F.regexp_extract(path, r"/(?:model_id=)?([^/]+?)(?:/origin_date=[^/]*)?/[^/]+$", 1).alias("model_id"),
        F.col("path").alias("file_path"),
        *[F.coalesce(name, filed).alias(name) if name == "origin_date" else name for name in FORECAST_SCHEMA.fieldNames()],
    )


def write_model_output(df: DataFrame, root: str, fmt: str = "csv") -> DataFrame:
    """Write rows as one folder per ``model_id`` and one file set per ``origin_date``.

    Only the (model, origin) partitions present in ``df`` are replaced; others
    stay.  A NULL level is written as an empty field.  A rebalance by the
    partition columns keeps each (model, origin) in few files, while AQE splits
    a hot one over several tasks instead of writing it from one.  Returns the
    read-back.
    """
    (
        df.select(*WRITTEN_COLUMNS)
        .hint("rebalance", "model_id", "origin_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .partitionBy("model_id", "origin_date")
        .format(fmt)
        .save(root)
    )
    return read_written(df.sparkSession, root, fmt)


def read_written(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Read a folder written by :func:`write_model_output` with its partition columns."""
    schema = T.StructType(
        [f for f in FORECAST_SCHEMA.fields if f.name != "origin_date"]
        + [T.StructField("model_id", T.StringType()), T.StructField("origin_date", T.DateType())]
    )
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return reader.format(fmt).load(root).select(*WRITTEN_COLUMNS)
