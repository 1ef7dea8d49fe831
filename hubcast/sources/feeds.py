"""Raw surveillance and population feeds: CSV files, plain or gzip, as typed tables.

Each feed is read with its header, columns are picked by name (case does not
matter, so ``COUNTRY_CODE`` reads as ``country_code``) and cast with
``try_cast``, so a malformed value becomes NULL instead of failing the scan.
Gzip files are decompressed by Spark from their extension, so a compressed
file must end in ``.gz``.  Text such as the location code ``NA`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubcast.session import cut_lineage, first_byte

# Columns of each feed table and their types.
FEEDS: dict[str, dict[str, str]] = {
    "surv_rates": {
        "survtype": "string", "countryname": "string", "yearweek": "string", "indicator": "string",
        "age": "string", "value": "double", "pathogen": "string", "pathogentype": "string",
    },
    "virology_reports": {
        "countryname": "string", "yearweek": "string", "pathogen": "string", "pathogensubtype": "string",
        "indicator": "string", "value": "double",
    },
    "case_counts": {
        "country_code": "string", "isoyw": "int", "iso_weekstartdate": "date", "agegroup_code": "string",
        "case_info": "string", "reported_cases": "double", "pop_cov": "double",
    },
    "pop_estimates": {"iso2_code": "string", "pop_year": "int", "age_grp": "string", "pop_total": "double"},
}
# Header names of the published population file where they differ from the table's.
HEADER_NAMES = {"pop_estimates": {"pop_year": "Time", "age_grp": "AgeGrp", "pop_total": "PopTotal"}}


def read_feed(spark: SparkSession, path: str, feed: str, network: str | None = None) -> DataFrame:
    """Read one feed's CSV file(s) at ``path`` into the feed table's columns and types.

    ``virology_reports`` files are one per network: ``network`` names it and
    ``line_no`` numbers the data lines of each file from 1, so that repeated
    keys can keep their earliest line.
    """
    columns = FEEDS[feed]
    # Padding is kept: names with stray spaces are normalised by the operators that match them.
    raw = spark.read.options(header=True, inferSchema=False, mode="PERMISSIVE", ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False).csv(path)
    _refuse_hidden_gzip(spark, raw.inputFiles())
    present = {c.lower(): c for c in raw.columns}
    picked, missing = [], []
    for name, kind in columns.items():
        header = next((present[h.lower()] for h in (name, HEADER_NAMES.get(feed, {}).get(name, name))
                       if h.lower() in present), None)
        if header is None:
            missing.append(name)
        else:
            picked.append(F.col(f"`{header}`").try_cast(kind).alias(name))
    if missing:
        raise ValueError(f"{path}: feed {feed} lacks columns {missing}")
    if feed != "virology_reports":
        return raw.select(*picked)
    if network is None:
        raise ValueError("virology_reports needs the network its file belongs to")
    numbered = with_line_numbers(raw, picked)
    return numbered.select(F.lit(network).alias("network"), "line_no", *columns)


def _refuse_hidden_gzip(spark: SparkSession, files: list[str]) -> None:
    """Fail on gzip content in a file not named ``.gz``: Spark would read its bytes as text.

    Such content starts with the control character 0x1F, which no feed's text holds, so one byte of each file is read.
    """
    for file in files:
        if not file.endswith(".gz") and first_byte(spark, file) == 0x1F:
            raise ValueError(f"{file} is gzip-compressed; name it with a .gz extension")


def with_line_numbers(raw: DataFrame, picked: list) -> DataFrame:
    """The ``picked`` columns of a file scan and ``line_no``, each row's 1-based position in its file.

    Rows of one file split keep the file's order, so a row's position is the
    number of rows in the file's earlier splits plus its place in its split.
    Only one row per split is aggregated and windowed; no file is gathered
    into one task.  The scan is materialised first so that the row ids the
    count and the numbering see are the same.
    """
    rows = cut_lineage(raw.select(
        *picked,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    ))
    splits = rows.groupBy("_file", "_start").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    kept = [c for c in rows.columns if not c.startswith("_")]
    return rows.join(splits, ["_file", "_start"]).select(*kept, line.cast("long").alias("line_no"))
