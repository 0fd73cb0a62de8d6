"""Formatting reply trees as training conversations.

Messages name the message they answer, so a conversation is a tree, and each path
from its first message to a leaf is one possible conversation. Paths are found by
self-joins that double the distance they look back with every round: a path of a
thousand turns takes ten. Branches are ranked by the mean score of their messages,
and the best ones are written out.

In the output every turn is marked, and text that looks like a marker is escaped,
so that no message can fake a turn and everything can be read back. The loss mask
lists where assistant texts stand; only these are to be learnt.

Defined cases: a NULL text is empty and a NULL role is an empty role; a message
whose parent is missing starts a tree, and so does each of several messages that
answer one another in a circle; of equally good branches the one with the
smallest leaf id comes first; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm import words as w

TURN, END = "<|turn|>", "<|end|>"
LEARNT_ROLE = "assistant"

#: What chat formats use as markers, cut after the first character; an escaped one has backslashes there.
MARKERS = r"(\|[a-z_]+\||/?s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARKERS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARKERS, "$1$2$3")


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: leaf, message, and the distance between them.

    ``messages`` has unique ``message_id`` and ``parent_id``.
    """
    ids = messages.select("message_id", "parent_id")
    parents = ids.where("parent_id is not null").select(F.col("parent_id").alias("message_id")).distinct()
    reached = ids.join(parents, "message_id", "left_anti").select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("distance"))
    known = ids.select(F.col("message_id").alias("parent_id"))
    jumps = w.stored(ids.join(known, "parent_id", "left_semi").select("message_id", F.col("parent_id").alias("above")), "reply-jumps")
    levels, total = [], ids.count()
    while not jumps.isEmpty():
        if 1 << len(levels) > total:
            # No path is that long: what is still reached lies on a circle.
            circle = jumps.select(F.col("above").alias("message_id")).distinct().withColumn("_cut", F.lit(True))
            return branches(ids.join(circle, "message_id", "left").select("message_id", F.when(F.col("_cut").isNull(), F.col("parent_id")).alias("parent_id")))
        levels.append(jumps)
        jumps = w.stored(jumps.join(jumps.select(F.col("message_id").alias("above"), F.col("above").alias("next")), "above")
                         .select("message_id", F.col("next").alias("above")), "reply-jumps")
    for level, above in enumerate(levels):
        further = reached.join(above, "message_id").select("leaf", F.col("above").alias("message_id"), (F.col("distance") + (1 << level)).alias("distance"))
        reached = w.stored(reached.unionAll(further), "reply-paths")
    return reached


def format_conversations(messages: DataFrame, per_conversation: int | None = None) -> DataFrame:
    """One row per chosen branch: conv_id, leaf, score, formatted, loss_spans.

    ``messages``: conv_id, message_id, parent_id, role, text, score. Without
    ``per_conversation`` every branch is kept. Spans are (start, end) in code points.
    """
    content = messages.select("message_id", "conv_id", "score", F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
                              escape(F.coalesce("text", F.lit(""))).alias("text"))
    paths = branches(messages)
    scores = paths.join(content.select("message_id", "conv_id", "score"), "message_id").groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    chosen = scores if per_conversation is None else scores.withColumn("rank", rank).where(F.col("rank") <= per_conversation).drop("rank")
    turns = (paths.join(chosen, "leaf").join(content.select("message_id", "role", "text"), "message_id")
             .groupBy("conv_id", "leaf", "score")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", "text"))).alias("turns")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit("\n"), t["text"], F.lit(END))), "")

    def mask(seen: Column, t: Column) -> Column:
        start = seen["at"] + len(TURN) + F.length(t["role"]) + 1
        end = start + F.length(t["text"])
        return F.struct((end + len(END)).alias("at"), F.when(t["role"] == LEARNT_ROLE, F.concat(
            seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(seen["spans"]).alias("spans"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return turns.select("conv_id", "leaf", "score", written.alias("formatted"), F.reduce("turns", begin, mask, lambda seen: seen["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before: array of (role, text)."""
    parts = F.filter(F.split(formatted, F.lit(r"<\|end\|>")), lambda x: x != "")
    bare = F.transform(parts, lambda x: F.substring(x, F.lit(len(TURN) + 1), F.length(x)))
    return F.transform(bare, lambda x: F.struct(F.url_decode(F.substring_index(x, "\n", 1)).alias("role"),
                                                unescape(F.substring(x, F.instr(x, "\n") + 1, F.length(x))).alias("text")))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before, without anything between."""
    return F.array_join(F.transform(loss_spans, lambda x: unescape(F.substring(formatted, x["start"] + 1, x["end"] - x["start"]))), "")
