"""Turn reply trees into conversations for chat training.

Messages name the message that they answer, so one question can have many
answers and the thread is a tree. Iterative self-joins follow the replies from every
last message to the first; each round doubles the distance, so long threads take few
rounds. The branches of a tree are ranked by their mean score, and each chosen path is
formatted as one conversation.

The format is ``<|turn|>role<|text|>text<|end|>`` and a line feed for each turn. Inside
roles and texts ``<|`` becomes ``<\\|`` and ``<\\|`` becomes ``<\\\\|`` and so on, so no
text can end its own turn, and taking one backslash away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stages import stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def thread(rows: DataFrame) -> DataFrame:
    """Rows of plain conversations (conv_id, turn, role, text) as messages that answer each other.

    A conversation follows turn (null first), then role and text. Every row counts, repeated ones too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    name = lambda n: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), n.cast("string"))
    return rows.withColumn("at", at).select(
        name(F.col("at")).alias("message_id"),
        F.when(F.col("at") > 1, name(F.col("at") - 1)).alias("parent_id"),
        "conv_id",
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _jumps(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """From each message to the one 1, 2, 4, ... before it, and the messages that lead into a circle.

    Every table leaves out the messages that are nearer to their first. Once a table
    is as large as the one before, all of its messages are on the way into a circle.
    """
    jumps = links.where("parent_id is not null").select("message_id", "parent_id")
    jumps = stage(jumps.join(links.select(F.col("message_id").alias("parent_id")), "parent_id", "left_semi"), "jumps")
    tables, before, left = [], None, jumps.count()
    while left and left != before:
        tables.append(jumps)
        over = jumps.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("top"))
        jumps = stage(jumps.join(over, "parent_id").select("message_id", F.col("top").alias("parent_id")), "jumps")
        before, left = left, jumps.count()
    return tables, jumps.select("message_id")


def _paths(links: DataFrame) -> DataFrame:
    """Each last message (leaf) with every message before it and the distance (back)."""
    tables, circling = _jumps(links)
    answered = links.select(F.col("parent_id").alias("message_id")).distinct()
    leaves = links.join(answered, "message_id", "left_anti").join(circling, "message_id", "left_anti")
    paths = leaves.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("back"))
    for i, jumps in enumerate(tables):
        further = paths.join(jumps, "message_id").select("leaf", F.col("parent_id").alias("message_id"), (F.col("back") + 2**i).alias("back"))
        paths = stage(paths.union(further), "paths")
    return paths


def format_threads(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """Format the ``branches`` best paths of each reply tree.

    ``messages`` has message_id (unique), parent_id (null or unknown: first of a
    tree), conv_id, role, text and score (null: 0). Returns a row per path: conv_id,
    leaf, conversation (the formatted text) and loss_spans, the start and length in code
    points of each text whose role is ``learn``. Null roles and texts are empty.
    Messages that answer each other in a circle have no first message; they and all
    answers to them give no path. Equal scores go to the smaller message_id.
    """
    links = messages.select("message_id", "parent_id")
    steps = _paths(links).join(messages.select("message_id", "conv_id", F.coalesce("score", F.lit(0.0)).alias("score")), "message_id")
    ranked = steps.groupBy("leaf").agg(F.avg("score").alias("score"), F.max_by(F.struct("message_id", "conv_id"), "back").alias("first"))
    best = Window.partitionBy("first.message_id").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= branches).select("leaf", F.col("first.conv_id").alias("conv_id"))

    turns = steps.select("leaf", "message_id", "back").join(chosen, "leaf").join(messages.select("message_id", "role", "text"), "message_id")
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turn = F.struct((-F.col("back")).alias("place"), head.alias("head"), escape(F.col("text")).alias("text"), F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"))
    paths = turns.groupBy("leaf", "conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    spans = "array<struct<start:int,length:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("out"))

    def step(state: Column, t: Column) -> Column:
        begin, length = state["at"] + F.length(t["head"]), F.length(t["text"])
        one = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"), F.when(t["learn"], F.concat(state["out"], one)).otherwise(state["out"]).alias("out"))

    return paths.select(
        "conv_id",
        "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("conversation"),
        F.aggregate("turns", start, step, lambda state: state["out"]).alias("loss_spans"),
    )


def read_turns(conversation: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    turns = F.split(conversation, r"<\|end\|>\n", -1)
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(F.substring(t, len(TURN) + 1, F.length(t)), r"<\|text\|>", -1))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def learned_texts(conversation: Column, spans: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(spans, lambda s: unescape(F.substring(conversation, s["start"] + 1, s["length"])))
