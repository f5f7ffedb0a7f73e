"""Chat transcripts for training, from reply trees.

Messages name the message they answer. Every path from the first message to one
without an answer is a possible conversation. Paths are found by self-joins that
double the distance they span each time, ranked by the scores of their messages,
and the chosen ones are written in a template with the spans to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell import storage

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Text that holds no control string: one more backslash after each `<` that backslashes and a `|` follow."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations: each turn answers the one before it.

    Turns are ordered by `turn`, null turns last; turns that share a number keep
    all their rows, ordered by role and text.
    """
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return (turns.select(F.col("conv_id").alias("tree"), "turn", "role", "text")
            .withColumn("message", F.row_number().over(order).cast("long"))
            .select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def reply_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, leaf, rank, place, message): the messages on the best root-to-leaf paths of every tree, place 0 the leaf.

    Paths are ranked by mean message score, then length, then the leaf's number.
    """
    folder = storage.scratch_folder(messages.sparkSession, "reply_paths")
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known")).distinct()
    first = storage.stage(
        nodes.join(known, ["tree", "parent"], "left")
        .select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).alias("length")),
        f"{folder}/jump0")
    limit = first.count().bit_length() + 1  # a chain that is longer runs in a circle
    jumps, ended = [first.where("up is not null")], first.where("up is null")
    while len(jumps) <= limit and not jumps[-1].isEmpty():
        upper = jumps[-1].union(ended).select(
            "tree", F.col("message").alias("up"), F.col("up").alias("next"),
            F.col("score").alias("more"), F.col("length").alias("further"))
        longer = storage.stage(
            jumps[-1].join(upper, ["tree", "up"])
            .select("tree", "message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
                    (F.col("length") + F.col("further")).alias("length")),
            f"{folder}/jump{len(jumps)}")
        ended = ended.union(longer.where("up is null"))
        jumps.append(longer.where("up is not null"))
    answered = jumps[0].select("tree", F.col("up").alias("message")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "message")
    leaves = (ended.join(answered, ["tree", "message"], "left_anti")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree))
    paths = leaves.select("tree", F.col("message").alias("leaf"), "rank", F.lit(0).alias("place"), "message")
    for k in reversed(range(len(jumps) - 1)):
        up = jumps[k].select("tree", "message", "up")
        both = F.array(F.struct("place", "message"),
                       F.struct((F.col("place") + (1 << k)).alias("place"), F.col("up").alias("message")))
        paths = (paths.join(up, ["tree", "message"], "left").select("tree", "leaf", "rank", F.inline(both))
                 .where("message is not null"))
    return paths


def format_conversations(messages: DataFrame, per_tree: int = 1, learn: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, n_turns, text, loss_spans) for the best reply paths of every tree.

    `messages` has tree, message (unique in its tree), parent, role, text and
    score. The text is ChatML: for each turn the start mark, the role, a line
    break, the text, the end mark and a line break. Control strings inside texts
    and roles are escaped so that `read_conversation` gives back every turn.
    loss_spans are the (start, length) in code points of the texts whose role is
    `learn`.

    Null texts and roles count as empty, null scores as zero. A message whose
    parent is null or missing starts a path; messages that answer each other in
    a circle belong to none, nor do messages without a tree. An empty table gives an empty result. Other columns
    are not read.
    """
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = (reply_paths(messages, per_tree).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
             .select("tree", "leaf", "rank", (-F.col("place")).alias("at"), F.length(head).alias("head"),
                     F.length(body).alias("body"), F.concat(head, body, F.lit(END + "\n")).alias("piece"),
                     F.col("role").eqNullSafe(learn).alias("learn")))
    before = Window.partitionBy("tree", "leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("head"))
    span = F.when(F.col("learn"), F.struct(F.col("start"), F.col("body").alias("length")))
    return (turns.groupBy("tree", "leaf").agg(
        F.first("rank").alias("rank"), F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
        .select("tree", "leaf", "rank", "n_turns", F.array_join("pieces.piece", "").alias("text"), "loss_spans"))


def read_conversation(text: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        _unescape_role(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1, F.lit(2**31 - 1))).alias("text")))


def learned_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(text, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's size and digests, read back from its formatted text.

    conv_id, n_turns, turns_sha256 (over role and text of each turn, a line break
    after each), loss_chars and loss_sha256 (text under the loss mask) and
    formatted_chars.
    """
    done = format_conversations(turns_as_replies(turns))
    done = done.select("tree", "text", read_conversation(F.col("text")).alias("turns"),
                       learned_text(F.col("text"), F.col("loss_spans")).alias("learned"))
    both = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(both, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
