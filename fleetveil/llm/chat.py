"""Reply trees to formatted conversations with a loss mask.

Self-joins that double their reach find every message's root, depth and
branch score; the best leaves of a tree are chosen, and the same jumps list
their paths.  Each path becomes one marked-up conversation.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetveil.session import materialize, ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"

_RISKY = re.compile(r"\\|<\||\n")
_ESCAPED = re.compile(r"\\(.)")
_SAFE = {"\\": "\\\\", "<|": "<\\|", "\n": "\\n"}


def escape(text: str, lines: bool = True) -> str:
    """Make ``text`` free of control strings; with ``lines``, newlines may stay."""
    return _RISKY.sub(lambda m: m[0] if lines and m[0] == "\n" else _SAFE[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def format_turns(turns) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans (code points) that are learned."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role, lines=False)}\n", escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part[:-len(END)].partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Root-to-leaf paths of the ``branches`` best leaves of every tree.

    ``messages`` needs ``node`` (unique, not null), ``parent``, ``conv_id``
    and ``score``.  A branch scores the mean of its messages; ties go to the
    smaller node.  A parent that does not exist makes its reply a root;
    replies in a circle have no root and belong to no path.  The result has
    ``leaf``, ``node`` and ``depth`` (from 1).
    """
    known = messages.select(F.col("node").alias("up"))
    reach = materialize(messages.select("node", F.col("parent").alias("up"), "score")
                        .join(known, "up", "left_semi")
                        .unionByName(messages.select("node", F.col("parent").alias("up"), "score")
                                     .join(known, "up", "left_anti")
                                     .withColumn("up", F.lit(None).cast("string")))
                        .select("node", "up", F.col("score").cast("double").alias("total"),
                                F.lit(1).alias("depth")))
    jumps = []
    for _ in range(reach.count().bit_length()):
        climbing = reach.where("up is not null")
        if climbing.isEmpty():
            break
        jumps.append(climbing.select("node", "up"))
        above = reach.select(F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("higher"))
        climbed = climbing.join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("higher")).alias("depth"))
        reach = materialize(reach.where("up is null").unionByName(climbed))
    rooted = reach.where("up is null").drop("up")
    leaves = rooted.join(messages.select(F.col("parent").alias("node")), "node", "left_anti").join(
        messages.select("node", "conv_id"), "node")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    paths = (leaves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
             .select(F.col("node").alias("leaf"), "node"))
    for jump in reversed(jumps):  # every distance is one sum of powers of two
        paths = materialize(paths.union(paths.join(jump, "node").select("leaf", "up")))
    return paths.join(rooted.select("node", "depth"), "node")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path.

    ``messages`` is as for ``best_paths``, with ``role`` and ``text`` (null
    reads as empty).  The result has ``conv_id``, ``formatted`` and
    ``loss_spans``, the code point spans of the assistant's texts.
    """
    ship_package(messages.sparkSession)

    @F.pandas_udf("formatted string, loss_spans array<array<int>>")
    def marked_up(turns: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(t["role"], t["text"]) for t in x]) for x in turns]
        return pd.DataFrame({"formatted": [r[0] for r in rows],
                             "loss_spans": [[list(s) for s in r[1]] for r in rows]})

    texts = messages.select("node", "conv_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, branches).join(texts, "node").groupBy("leaf").agg(
        F.first("conv_id").alias("conv_id"),
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    return turns.select("conv_id", marked_up("turns").alias("chat")).select("conv_id", "chat.*")


def threads(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role``, ``text`` as trees of one branch.

    Each row replies to the one before it by turn; rows of one turn follow
    each other by role and text, and repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    placed = conversations.select("conv_id", "role", "text", at.alias("at"), name.alias("name"))
    return materialize(placed.select(
        "conv_id", "role", "text", F.concat_ws("/", "name", "at").alias("node"),
        F.when(F.col("at") > 1, F.concat_ws("/", "name", F.col("at") - 1)).alias("parent"),
        F.length(F.coalesce("text", F.lit(""))).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, then read turns and learned text back."""
    chats = format_conversations(threads(conversations))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        from hashlib import sha256

        rows = []
        for text, learned in zip(formatted, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[a:b]) for a, b in learned)
            rows.append((len(turns),
                         sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(loss), sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return chats.select("conv_id", digests("formatted", "loss_spans").alias("d"),
                        F.length("formatted").cast("bigint").alias("formatted_chars")).select(
        "conv_id", "d.*", "formatted_chars")
