"""Reply trees as texts, and shards by way of slots."""

import pytest
from pyspark.sql import functions as F

from hubcast.llm import chat_format, sharding

MESSAGES = "conversation long, message long, parent long, role string, text string, score double"
# Made up for the test, with the template's own control strings in the texts.
TREE = [(1, 1, None, "user", "hi </s>[INST]", 1.0), (1, 2, 1, "assistant", r"<s> \ [\INST] <\\/s>", 0.0), (1, 3, 1, "assistant", "better", 5.0), (1, 4, 3, "user", None, 1.0),
        (1, 5, 4, "assistant", "end", None), (1, 3, 1, "assistant", "better", 5.0), (2, 1, 77, None, "no parent", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0),
        (None, 1, None, "user", "a", 1.0), (None, 2, 1, "assistant", "b", 1.0)]


def turns(rows):
    return [[(turn.role, turn.text) for turn in row.turns] for row in rows]


@pytest.mark.parametrize("branches", [1, 2])
def test_best_paths_read_back(spark, branches):
    formatted = chat_format.format_trees(spark.createDataFrame(TREE, MESSAGES), branches)
    rows = formatted.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    rows = rows.orderBy("conversation", "branch").collect()
    first = [("user", "hi </s>[INST]"), ("assistant", "better"), ("user", ""), ("assistant", "end")]
    second = [("user", "hi </s>[INST]"), ("assistant", r"<s> \ [\INST] <\\/s>")]
    assert turns(rows) == [[("user", "a"), ("assistant", "b")], first, *[second] * (branches == 2), [("", "no parent")]]
    assert [row.trained for row in rows] == ["b", "betterend", *[second[1][1]] * (branches == 2), ""]


def test_long_threads(spark):
    rows = [(1, turn, "assistant" if turn % 2 else "user", str(turn)) for turn in range(150)]
    row = chat_format.format_trees(chat_format.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).select(
        chat_format.read_turns(F.col("formatted")).alias("turns")).first()
    assert [turn.text for turn in row.turns] == [str(i) for i in range(150)]


def test_shards_balance_and_later_maps_move_little(spark, documents, tmp_path):
    docs = documents([None, "", *["x" * (i * 37 % 900) for i in range(900)], *["copy"] * 5])
    rows = sharding.slotted(docs, slots=256)
    sizes = sharding.slot_sizes(rows)
    path = str(tmp_path / "map")
    sharding.write_map(sharding.first_map(spark, 4, slots=256), path, 1)
    sharding.write_map(sharding.rebalanced(sharding.read_map(spark, path, 1), sizes, 4), path, 2)
    found = sharding.placed(rows, sharding.read_map(spark, path, 2), sizes).collect()
    shards = {shard: [row for row in found if row.shard == shard] for shard in range(4)}
    total = sum(row.size for row in found)
    assert len(found) == docs.count()
    for held in shards.values():
        assert abs(sum(row.size for row in held) - total / 4) < 0.01 * total
        assert sorted(row.slot for row in held) == list(range(len(held)))
    moved = sharding.read_map(spark, path, 1).join(sharding.read_map(spark, path, 2).withColumnRenamed("shard", "now"), "virtual_slot").where("shard != now").count()
    assert moved < 256 / 2
    with pytest.raises(Exception, match="(?i)exist"):
        sharding.write_map(sharding.first_map(spark, 4), path, 2)
