"""Conversations from reply trees, written in one chat template and read back.

Every leaf of a tree ends one branch.  Self-joins that double their reach list
the messages of each branch, branches are ranked by their mean score, and each
chosen one becomes a formatted conversation whose assistant texts bear loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdrop.llm.common import stage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What may open a control string in this or other common templates.  Inside texts
# one backslash more follows the bracket, so none can be taken for a real one.
_CONTROL = r"(\||/?s>|/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each replying to
    the one before.  Turns that are null come last; equal turns go by role and text,
    and repeated rows stay turns of their own."""
    order = "partition by conv_id order by turn nulls last, role, text"
    return turns.selectExpr(
        "conv_id as tree_id", f"cast(row_number() over ({order}) as long) as message_id",
        "role", "text", "cast(null as double) as score").selectExpr(
        "*", "nullif(message_id - 1, 0) as parent_id")


def branches(messages: DataFrame) -> DataFrame:
    """tree_id, leaf, message_id and height (steps up from the leaf) for each root-to-leaf path.

    Raises ValueError when replies form a cycle.
    """
    links = messages.where("message_id is not null").groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"))
    known = links.select("tree_id", F.col("message_id").alias("parent_id"))
    up = stage(links.join(known, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("above")), "replies")
    leaves = links.join(up.select("tree_id", F.col("above").alias("message_id")),
                        ["tree_id", "message_id"], "left_anti")
    paths = stage(leaves.selectExpr("tree_id", "message_id as leaf", "message_id", "0L as height"),
                  "paths")
    if up.count() and not paths.head(1):
        raise ValueError("replies form a cycle")
    reach, most = 1, links.count()
    while up.head(1):
        if reach > most:
            raise ValueError("replies form a cycle")
        higher = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("above").alias("message_id"),
            (F.col("height") + reach).alias("height"))
        paths = stage(paths.union(higher), "paths")
        next_up = up.select("tree_id", F.col("message_id").alias("above"),
                            F.col("above").alias("top"))
        up = stage(up.join(next_up, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("top").alias("above")), "replies")
        reach *= 2
    return paths


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """tree_id, leaf, formatted and loss_spans for the `best` branches of each tree.

    messages holds tree_id, message_id, parent_id, role, text and score.  A message
    whose parent is null or unknown is a root.  Branches rank by mean score, nulls
    as 0, then by leaf.  A null role or text counts as empty; rows repeating a
    message_id in a tree follow one another; messages without an id are left out.
    loss_spans gives start and length, in code points, of each assistant text.
    """
    paths = branches(messages)
    texts = messages.selectExpr("tree_id", "message_id", "coalesce(role, '') as role",
                                "coalesce(text, '') as text", "coalesce(score, 0D) as score")
    turns = paths.join(texts, ["tree_id", "message_id"])
    ranked = turns.groupBy("tree_id", "leaf").agg(F.avg("score").alias("mean")).selectExpr(
        "*", "row_number() over (partition by tree_id order by mean desc, leaf) as place")
    chosen = ranked.where(F.col("place") <= best).select("tree_id", "leaf")
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    written = turns.join(chosen, ["tree_id", "leaf"]).select(
        "tree_id", "leaf", F.struct(
            (-F.col("height")).alias("depth"), "role", opening.alias("opening"),
            escape(F.col("text")).alias("body")).alias("turn"))
    whole = written.groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    piece = f"concat(t.opening, t.body, '{END}')"
    return whole.selectExpr(
        "tree_id", "leaf", f"array_join(transform(turns, t -> {piece}), '') as formatted",
        f"""aggregate(turns,
              named_struct('at', 0L, 'spans', cast(array() as array<struct<start: bigint, length: bigint>>)),
              (s, t) -> named_struct(
                  'at', s.at + length({piece}),
                  'spans', if(t.role = 'assistant', concat(s.spans, array(named_struct(
                      'start', s.at + length(t.opening), 'length', cast(length(t.body) as bigint)))),
                      s.spans)),
              s -> s.spans) as loss_spans""")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The same rows with turns (role and text) and loss_texts, taken from the formatted text."""
    turn = F.split("formatted", r"<\|turn\|>")
    return formatted.withColumns({
        "turns": F.transform(F.slice(turn, 2, F.size(turn)), lambda t: F.struct(
            unescape(F.split_part(t, F.lit(TEXT), F.lit(1))).alias("role"),
            unescape(F.replace(F.split_part(t, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit("")))
            .alias("text"))),
        "loss_texts": F.transform("loss_spans", lambda s: unescape(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations, read them back, and digest turns and loss texts."""
    read = read_conversations(format_branches(reply_chains(turns)))
    loss = F.array_join("loss_texts", "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.expr("transform(turns, t -> concat(t.role, '\n', t.text, '\n'))"), ""),
               256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
