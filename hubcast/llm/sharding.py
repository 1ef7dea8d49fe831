"""Shards of near-equal size by way of fixed virtual slots.

Each row hashes into one of some thousand slots, for good.  A small table says which shard holds each slot.
When shards drift apart, a new version of that table moves a few slots; no row is hashed anew, and older versions remain readable.

A null text has no bytes.  Copies of a row share a slot; rows that only share a key do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_BYTES = 16  # what a row takes besides its text


def slotted(docs: DataFrame, slots: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32`` and ``virtual_slot`` of each row."""
    body = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(slots)))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that holds any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(spark: SparkSession, shards: int, slots: int = 4096) -> DataFrame:
    """The map of an empty store: ``virtual_slot`` and ``shard``, as many slots for each shard."""
    return spark.range(slots).select(F.col("id").alias("virtual_slot"), F.floor(F.col("id") * shards / slots).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """``slot_map`` edited so that ``shards`` shards hold nearly the same number of bytes.

    From the largest slot down, a slot stays where it is as long as its shard has
    room for it and else goes to the emptiest shard.  The whole map is one row while it is edited: its size is fixed.
    """
    slots = slot_map.join(sizes, "virtual_slot", "left").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "virtual_slot", "shard")), asc=False).alias("slots"), F.sum("bytes").alias("total"))
    room = F.coalesce(F.col("total"), F.lit(0)) / shards

    def place(state, slot):
        full = F.coalesce(F.get(state.loads, slot.shard) + slot.bytes > room, F.lit(True))
        shard = F.when(full, F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1).otherwise(slot.shard)
        loads = F.transform(state.loads, lambda load, i: F.when(i == shard, load + slot.bytes).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state.placed, F.array(F.struct(slot.virtual_slot.alias("virtual_slot"), shard.alias("shard")))).alias("placed"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.expr("cast(array() as array<struct<virtual_slot: bigint, shard: int>>)").alias("placed"))
    return slots.select(F.inline(F.aggregate("slots", start, place, lambda state: state.placed)))


def write_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store ``slot_map`` as a new version below ``path``; an existing version is never replaced."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of the map."""
    return spark.read.parquet(f"{path}/version={version}")


def placed(rows: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Slots follow each other within a shard, so only the rows of one slot are numbered together.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")
    numbered = rows.withColumn("number", F.row_number().over(within))
    return (numbered.join(F.broadcast(starts), "virtual_slot")  # one row per slot at most
            .withColumn("slot", (F.col("start") + F.col("number") - 1).cast("long")).drop("start", "number"))
