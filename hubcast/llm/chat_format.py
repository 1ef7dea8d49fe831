"""Reply trees as training conversations.

Messages that answer each other form trees.  Each path from a root to a leaf is a
possible conversation; the paths of a tree are ranked by the scores of their messages,
and the best ones are each written as one text.  Self-joins double the length of the
known path to the root each time, so a thread of a thousand replies takes ten joins.

In the text, every turn reads ``<s>role[INST]text[/INST]</s>``.  Where a role or text holds one of these
control strings, a backslash after its first character makes it harmless; reading the
text back removes that backslash.

Null roles, texts and scores count as empty or 0.  A message whose parent is not there
is a root.  Messages that answer each other in a circle have no root and are left out.  Of
repeated rows of one message, the first in the order of role and text counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubcast.session import cut_lineage

_CONTROL = r"(\\*/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text behind an escaped one."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1$2")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each conversation.

    ``messages`` holds ``conversation``, ``message``, ``parent`` and ``score``.  Returns ``conversation``,
    ``branch`` (1 is the best), ``message`` and ``depth``; equal scores are ranked by message.
    """
    def at(side: str, column: str) -> Column:
        return F.col(f"a.conversation").eqNullSafe(F.col(f"{side}.conversation")) & (F.col(f"a.{column}") == F.col(f"{side}.message"))

    known = messages.select("conversation", "message")
    paths = cut_lineage(messages.alias("a").join(known.alias("p"), at("p", "parent"), "left").select(
        "a.conversation", "a.message", F.col("p.message").alias("up"), F.coalesce("a.score", F.lit(0.0)).cast("double").alias("score"), F.lit(1).alias("depth")))
    parents = paths.where("up is not null").select("conversation", F.col("up").alias("message")).distinct()
    levels, left = [], None
    while True:
        before, left = left, paths.where("up is not null").count()
        if left in (0, before):  # done, or only circles are left
            break
        open_paths = paths.where("up is not null")  # the others have reached their root
        levels.append(open_paths.select("conversation", "message", "up"))
        longer = open_paths.alias("a").join(paths.alias("p"), at("p", "up"), "left").select(
            "a.conversation", "a.message", "p.up", (F.col("a.score") + F.coalesce("p.score", F.lit(0.0))).alias("score"),
            (F.col("a.depth") + F.coalesce("p.depth", F.lit(0))).alias("depth"))
        paths = cut_lineage(paths.where("up is null").union(longer))
    whole = paths.where("up is null")
    leaves = whole.alias("a").join(parents.alias("p"), at("p", "message"), "left_anti")
    ranked = leaves.withColumn("branch", F.row_number().over(Window.partitionBy("conversation").orderBy(F.desc(F.col("score") / F.col("depth")), "message")))
    chosen = ranked.where(F.col("branch") <= branches).select("conversation", "branch", "message")
    # From each leaf, jumps of all lengths together reach every message above it once.
    for level in reversed(levels):
        chosen = (chosen.alias("a").join(level.alias("p"), at("p", "message"), "left")
                  .select("a.conversation", "a.branch", F.explode(F.array_compact(F.array("a.message", "p.up"))).alias("message")))
    return chosen.alias("a").join(whole.alias("p"), at("p", "message")).select("a.conversation", "a.branch", "a.message", "p.depth")


def format_trees(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen path: ``conversation``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` holds ``conversation``, ``message``, ``parent``, ``role``, ``text`` and ``score``.  The loss spans are start and end, in
    code points of ``formatted``, of the texts that a model is to learn from.
    """
    rows = messages.groupBy("conversation", "message").agg(F.min(F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "parent", "score")).alias("row"))
    rows = cut_lineage(rows.select("conversation", "message", "row.*"))
    turns = best_paths(rows, branches).alias("a").join(
        rows.alias("p"), F.col("a.conversation").eqNullSafe(F.col("p.conversation")) & (F.col("a.message") == F.col("p.message"))).select(
        "a.conversation", "branch", "depth", "role", F.concat(F.lit("<s>"), escaped(F.col("role")), F.lit("[INST]")).alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit("[/INST]</s>")))
    path = Window.partitionBy("conversation", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(path), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    return (turns.withColumn("span", span).groupBy("conversation", "branch")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
            .select("conversation", "branch", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    turns = F.array_remove(F.split(formatted, "</s>"), "")
    part = lambda turn, i: F.element_at(F.split(turn, r"<s>|\[/?INST\]"), i)
    return F.transform(turns, lambda turn: F.struct(unescaped(part(turn, 2)).alias("role"), unescaped(part(turn, 3)).alias("text")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order."""
    return F.array_join(F.transform(loss_spans, lambda span: unescaped(F.substring(formatted, span.start + 1, span.end - span.start))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of conversations that are kept as turns (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before it.

    Rows of the same turn follow each other in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("message", F.row_number().over(order)).select(
        F.col("conv_id").alias("conversation"), "message", (F.col("message") - 1).alias("parent"), "role", "text", F.lit(None).cast("double").alias("score"))
