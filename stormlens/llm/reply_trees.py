"""Formats conversations out of trees of replies.

Every message may have several replies.  Joining the messages with themselves finds each
message's ancestors and the total score of the path from the root down to it; the distance
covered doubles with every join, so the number of joins grows with the logarithm of the
longest path.  Leaves rank by the score of their path, and each path chosen becomes one
conversation: a string with marked turns, of which the assistant's texts are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.llm.tables import written

# A turn is "### <Role>: <text></turn>\n".  In roles and texts a backslash goes before each
# backslash, "#", "<" and ":", so that no mark can occur inside them.
OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
_SPECIAL = r"([\\#<:])"
# Possessive repeats (*+) take no stack for each character, so turns may have any length.
_TURN = r"(?s)### ((?:\\.|[^\\:])*+): ((?:\\.|[^\\<])*+)</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _SPECIAL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``node``, ``parent`` (null at a root) and ``score``; a node
    occurs once in its tree.  Returns ``tree``, ``branch`` (1 for the best), ``node`` and
    ``depth`` (0 at the root).  A path's score is the sum over its messages, null counting
    as 0; equal paths rank by their leaf.  Messages whose chain of parents does not end at a
    root (a missing parent or a loop) lie on no path.  Messages without a tree are one tree.
    """
    # A struct around a null is not null itself, so joins match it.
    nodes = messages.select(F.struct("tree").alias("tree"), "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    jumps = [written(nodes.select("tree", "node", F.col("parent").alias("above"), "total", F.lit(0).alias("depth")))]
    while True:
        jump, span = jumps[-1], 1 << (len(jumps) - 1)
        upper = jump.select("tree", F.col("node").alias("above"), F.col("above").alias("next"),
                            F.col("total").alias("more"), F.col("depth").alias("steps"))
        # Only chains that have not ended yet take part; one long path costs the others nothing.
        longer = jump.where("above is not null").join(upper, ["tree", "above"], "left").select(
            "tree", "node", F.col("next").alias("above"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("steps") + span).alias("depth"))
        jumps.append(written(jump.where("above is null").union(longer)))
        open_chains = jumps[-1].where("above is not null").count()
        if not open_chains or 2 * span > jumps[0].count():
            break
    ends = jumps[-1].where("above is null and depth is not null")
    replied = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    rank = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    chosen = (ends.join(replied, ["tree", "node"], "left_anti")
              .withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
              .select("tree", "branch", "node"))
    # From the leaf up: whoever is on a path brings in the message 2**k above, for each k.
    for jump in jumps[-2::-1]:
        above = chosen.join(jump.where("above is not null"), ["tree", "node"]).select(
            "tree", "branch", F.col("above").alias("node"))
        chosen = written(chosen.union(above).distinct())
    return chosen.join(ends.select("tree", "node", "depth"), ["tree", "node"]).select(
        "tree.tree", "branch", "node", "depth")


def format_conversations(turns: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys`` with ``formatted`` and ``loss_spans``.

    ``turns`` has ``depth`` (order within a conversation), ``role`` and ``text``; nulls count
    as empty.  ``loss_spans`` are the start and length, in characters of ``formatted``, of the
    (escaped) texts of the assistant, which alone count towards the training loss.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turn = F.struct("depth", F.concat(F.lit(OPEN), role, F.lit(ROLE_END)).alias("head"), text.alias("body"),
                    F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"))
    gathered = turns.groupBy(*keys).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(acc: Column, t: Column) -> Column:
        begin, length = acc["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct((begin + length + len(CLOSE)).alias("at"),
                        F.when(t["trained"], F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return gathered.select(
        *keys,
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("turns", start, add)["spans"].alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation as an array of (``role``, ``text``)."""
    turns = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.transform(turns, lambda t: F.struct(unescape(F.regexp_extract(t, _TURN, 1)).alias("role"),
                                                 unescape(F.regexp_extract(t, _TURN, 2)).alias("text")))


def trained_text(formatted: str | Column, spans: str | Column) -> Column:
    """All text under the loss mask, without escapes."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by number, null
    first; rows of the same number by role and text.  Adds ``tree``, ``node`` and ``parent``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations (``conv_id``, ``turn``, ``role``, ``text``) and reads them back.

    Returns, for each, digests of the turns and of the text under the loss mask as found in
    the formatted string.  Turns without a ``conv_id`` are one conversation.
    """
    messages = written(linear_replies(turns))
    paths = reply_paths(messages).withColumnsRenamed({"tree": "_tree", "node": "_node"})
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("node") == F.col("_node"))
    chosen = paths.join(messages.select("tree", "node", "role", "text"), same)
    formatted = format_conversations(chosen, ["tree", "branch"])
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_turns("formatted"))
            .withColumn("trained", trained_text("formatted", "loss_spans"))
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
