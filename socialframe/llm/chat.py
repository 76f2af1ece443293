"""Format conversations, given as reply trees, as training texts with a loss mask.

A tree has rows ``conv_id, node_id, parent_id, role, text, score``. Every path
from a root to a leaf is a possible conversation; the best-scored paths of
each tree are formatted, one text each:

    <|im_start|>role
    text<|im_end|>

Texts may contain anything: wherever ``<`` or ``[`` would begin one of the
control strings of common chat templates, a backslash is put behind it, and
one is taken off again when a formatted text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe.llm.common import saved

START, END = "<|im_start|>", "<|im_end|>\n"
#: What makes a control string after its first character: <|im_end|>, </s>, [/INST], <<SYS>> and the like.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """``text`` with no control string left in it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def linear_tree(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees with one branch.

    Turns follow each other by ``turn`` (null first), equal turns by role and
    text, so repeated rows are separate turns in a fixed order.
    """
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    return conversations.select("conv_id", at.alias("node_id"), F.nullif(at - 1, F.lit(0)).alias("parent_id"),
                                "role", "text", F.lit(0.0).alias("score"))


def ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """For steps of 1, 2, 4 and so on, who stands so far above each node of ``nodes``, and the scores on the way.

    Columns are ``conv_id, node_id, up, passed``. Self-joins double the step until no node has so far an ancestor, or
    until only nodes below a cycle have. A parent that isn't there makes its children roots.
    """
    there = nodes.select("conv_id", F.col("node_id").alias("up"), F.col("score").alias("passed"))
    tables = [saved(nodes.select("conv_id", "node_id", F.col("parent_id").alias("up")).join(there, ["conv_id", "up"])
                    .select("conv_id", "node_id", "up", "passed"), "ancestors")]
    total = nodes.count()
    while 2 ** (len(tables) - 1) <= total and not tables[-1].isEmpty():
        one = tables[-1]
        two = one.select("conv_id", F.col("node_id").alias("up"), F.col("up").alias("far"), F.col("passed").alias("more"))
        tables.append(saved(one.join(two, ["conv_id", "up"]).select(
            "conv_id", "node_id", F.col("far").alias("up"), (F.col("passed") + F.col("more")).alias("passed")), "ancestors"))
    return tables


def best_leaves(nodes: DataFrame, above: list[DataFrame], branches: int) -> DataFrame:
    """``conv_id, leaf`` of the ``branches`` paths of each tree with the highest mean score.

    Every leaf climbs to its root in steps of halving length and adds up the scores, so it stays one row
    however long its path is. Nodes below a cycle belong to no path.
    """
    on = ["conv_id", "node_id"]
    leaves = (nodes.join(above[0].select("conv_id", F.col("up").alias("node_id")), on, "left_anti")
              .join(above[-1], on, "left_anti")  # who still has an ancestor after as many steps as there are nodes
              .select("conv_id", F.col("node_id").alias("leaf"), "node_id", F.col("score").alias("total"), F.lit(1).cast("bigint").alias("n")))
    for k in reversed(range(len(above) - 1)):
        leaves = leaves.join(above[k], on, "left").select(
            "conv_id", "leaf", F.coalesce("up", "node_id").alias("node_id"), (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total"),
            (F.col("n") + F.when(F.col("up").isNull(), 0).otherwise(2 ** k)).alias("n"))
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("n")), "leaf")
    return leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select("conv_id", "leaf")


def reply_paths(leaves: DataFrame, above: list[DataFrame]) -> DataFrame:
    """All nodes from the root to each of ``leaves``: ``conv_id, leaf, node_id, back``, ``back`` steps above the leaf.

    Going through the tables from the longest step to the shortest, each path grows by the ancestors at that step of
    all that it holds, so every row is produced once.
    """
    paths = saved(leaves.select("conv_id", "leaf", F.col("leaf").alias("node_id"), F.lit(0).cast("bigint").alias("back")), "paths")
    for k in reversed(range(len(above) - 1)):
        further = paths.join(above[k], ["conv_id", "node_id"]).select(
            "conv_id", "leaf", F.col("up").alias("node_id"), (F.col("back") + 2 ** k).alias("back"))
        paths = saved(paths.unionByName(further), "paths")
    return paths


def format_trees(tree: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` paths of each tree with the highest mean score, as texts with a loss mask.

    Returns ``conv_id, leaf, formatted, loss``; ``loss`` lists the ``start``
    and ``length`` (in characters of ``formatted``) of the assistant texts.
    Equal scores go by the leaf's id. Null texts and roles are empty, null
    scores 0, and line breaks in a role are blanks. Of rows that share a
    node_id, the least (by parent, role, text) stands for all.
    """
    one = tree.groupBy("conv_id", "node_id").agg(F.min(F.struct(
        "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m")).select("conv_id", "node_id", "m.*")
    one = saved(one, "chat")
    above = ancestor_tables(one)
    paths = reply_paths(best_leaves(one, above, branches), above)
    head = F.concat(F.lit(START), escape(F.regexp_replace("role", r"\n", " ")), F.lit("\n"))
    turns = (paths.join(one, ["conv_id", "node_id"])
             .select("conv_id", "leaf", (-F.col("back")).alias("at"), F.length(head).alias("skip"),
                     F.length(escape(F.col("text"))).alias("length"),
                     F.concat(head, escape(F.col("text")), F.lit(END)).alias("turn"), (F.col("role") == "assistant").alias("lossy")))
    before = Window.partitionBy("conv_id", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("skip"))
    grouped = turns.groupBy("conv_id", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("at", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("lossy"), F.struct("start", "length")))).alias("loss"))
    return grouped.select("conv_id", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, r"<\|im_start\|>"), ""), turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, joined and unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the results back and return sizes and digests of what they say."""
    made = format_trees(linear_tree(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss")).alias("lossy"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length("lossy").cast("bigint").alias("loss_chars"), F.sha2("lossy", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
