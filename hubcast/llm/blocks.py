"""Blocks of texts that look up what the whole corpus knows about their entries.

A task numbers the distinct entries of each block of texts it reads (words, pairs of ids) and writes the
texts as numbers.  Totals over the corpus come back to a block as rows of one number each.  So an entry
travels once per block instead of once per occurrence, and no task holds a table of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubcast.session import cut_lineage, run_folder

_ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in so many bits


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared work folder and read back, so that readers of a few columns read only those."""
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_id(number: int) -> int:
    """An id for the ``number``-th block of this task that no other task of the stage uses."""
    return (TaskContext.get().partitionId() << 32) + number


def with_known(texts: DataFrame, known: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """``use`` of the rows of each ``block`` and of what is known about its entries."""
    return texts.groupBy("block").cogroup(known.withColumnRenamed("block", "owner").groupBy("owner")).applyInArrow(use, schema)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts them from 1 without gaps; fixed by a checkpoint."""
    fixed = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = fixed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (fixed.withColumn("_part", part).join(F.broadcast(starts), "_part")  # one row per partition
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1).drop("_part", "_start", "_at"))
