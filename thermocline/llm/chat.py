"""Format threads of messages as training conversations.  Spark functions only.

Messages form reply trees.  Self-joins that double their reach collect the way
from every leaf up to its root; the best branches become one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Reversibly free of ``<|``: a backslash goes in between, others double."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``message`` and ``up``, the steps from the leaf, for
    every message on the way from each leaf to its root.

    A message whose parent is missing is a root.  Threads that reply in a
    circle have no root and are left out.
    """
    nodes = messages.select("tree", "message", "parent")
    parents = nodes.select(F.col("tree").alias("t"), F.col("message").alias("m"))
    same = lambda a, b: F.col("tree").eqNullSafe(F.col("t")) & (F.col(a) == F.col(b))
    jumps = written(nodes.join(parents, same("parent", "m"), "left_semi").select("tree", "message", F.col("parent").alias("to")), "jumps")
    replied = jumps.select(F.col("tree").alias("t"), F.col("to").alias("m")).distinct()
    leaves = nodes.join(replied, same("message", "m"), "left_anti")
    paths = written(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("up")), "paths")
    reach, total = 1, nodes.count()
    while not jumps.isEmpty():
        ahead = jumps.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("to").alias("next"))
        if reach > total:
            endless = paths.join(ahead, same("message", "m")).select(F.col("tree").alias("t"), F.col("leaf").alias("m")).distinct()
            return paths.join(endless, same("leaf", "m"), "left_anti")
        further = paths.join(ahead, same("message", "m")).select("tree", "leaf", F.col("next").alias("message"), (F.col("up") + reach).alias("up"))
        paths = written(paths.unionByName(further), "paths")
        jumps = written(jumps.join(ahead, same("to", "m")).select("tree", "message", F.col("next").alias("to")), "jumps")
        reach *= 2
    return paths


def format_threads(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row for each of the ``branches`` best leaves of every tree: ``tree``,
    ``leaf``, ``score`` (the mean over the branch), ``formatted`` and ``turns``.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``,
    ``score``, ``role`` and ``text``; NULL scores are 0, NULL roles and texts
    empty.  Of equal scores the smaller leaf ranks first.  ``turns`` holds, in
    code points, where each turn starts in ``formatted`` and where text of
    ``trained_role``, the text under the loss mask, starts and stops (else NULL).
    """
    paths = leaf_paths(messages)
    own = messages.select(
        F.col("tree").alias("t"), F.col("message").alias("m"), F.coalesce("score", F.lit(0.0)).alias("score"),
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<\\n>")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    on_path = F.col("tree").eqNullSafe(F.col("t")) & (F.col("message") == F.col("m"))
    scored = paths.join(own.select("t", "m", "score"), on_path).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    best = (
        scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
        .where(F.col("rank") <= branches).select(F.col("tree").alias("bt"), F.col("leaf").alias("bl"), F.col("score").alias("branch_score")))
    chosen = paths.join(best, F.col("tree").eqNullSafe(F.col("bt")) & (F.col("leaf") == F.col("bl"))).join(own, on_path)
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    pieces = chosen.select(
        "tree", "leaf", "branch_score", (-F.col("up")).alias("at"), F.concat(head, "text", F.lit(END + "\n")).alias("piece"),
        F.length(head).alias("head"), F.length("text").alias("size"), (F.col("role") == trained_role).alias("trained"))
    before = Window.partitionBy("tree", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))
    first = F.when(F.col("trained"), F.col("start") + F.col("head"))
    turn = F.struct("at", "piece", F.struct("start", first.alias("loss_start"), (first + F.col("size")).alias("loss_stop")).alias("turn"))
    return (
        placed.groupBy("tree", "leaf").agg(F.first("branch_score").alias("score"), F.sort_array(F.collect_list(turn)).alias("all"))
        .select("tree", "leaf", "score", F.array_join("all.piece", "").alias("formatted"), F.col("all.turn").alias("turns")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds what ``formatted`` and ``turns`` say: ``said``, the role and text of
    every turn, and ``learned``, the texts under the loss mask."""
    pieces = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.size("turns"))
    role = lambda p: F.replace(F.substring_index(p, "\n", 1), F.lit("<\\n>"), F.lit("\n"))
    text = lambda p: F.substring_index(F.substr(p, F.instr(p, "\n") + 1), END, 1)
    masked = F.filter(F.arrays_zip(F.col("pieces"), F.col("turns")), lambda x: x["turns"]["loss_start"].isNotNull())

    def learned(x: Column) -> Column:
        turn = x["turns"]
        skip = (turn["loss_start"] - turn["start"] - len(START) + 1).cast("int")
        return unescape(F.substr(x["pieces"], skip, (turn["loss_stop"] - turn["loss_start"]).cast("int")))

    return formatted.withColumn("pieces", pieces).select(
        *formatted.columns, F.transform("pieces", lambda p: F.struct(unescape(role(p)).alias("role"), unescape(text(p)).alias("text"))).alias("said"),
        F.transform(masked, learned).alias("learned"))


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Each conversation as a tree with one branch, by turn; rows with equal
    turns follow each other by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("tree"), place.alias("message"), (place - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reads the result back: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (role and text, a line break after each),
    ``loss_chars`` and ``loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``."""
    back = read_back(format_threads(written(conversation_messages(conversations), "messages")))
    lines = F.transform("said", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select(
        F.col("tree").alias("conv_id"), F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
