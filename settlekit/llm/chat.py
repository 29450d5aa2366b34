"""Chat training text from reply trees: pick the best branch of each tree and write it as one conversation."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.llm.storage import settled

TURN = re.compile(r"<turn ([^<>\n]*)>\n(.*?)</turn>\n", re.DOTALL)
# The template's own marks begin with "<turn" or "</turn". In texts a backslash is put after the "<",
# one more if there are some already, so that taking one away restores the text.
MARK_IN_TEXT = re.compile(r"<(\\*/?turn)")
ESCAPED_MARK = re.compile(r"<\\(\\*/?turn)")


def format_turns(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Write (role, text) turns as one text; returns it with the spans to train on, in characters."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"<turn {quote(role, safe=' ')}>\n", MARK_IN_TEXT.sub(r"<\\\1", text)
        if role == learned_role:
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        size += sum(map(len, parts[-3:]))
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text written by ``format_turns``."""
    return [(unquote(role), unescape(body)) for role, body in TURN.findall(formatted)]


def unescape(body: str) -> str:
    return ESCAPED_MARK.sub(r"<\1", body)


def replies_by_turn(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as messages that each answer the row before.

    Rows are ordered by turn, ones without turn last, equal turns by role and text; all stay.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def _node(message: str) -> Column:
    return F.when(F.col(message).isNotNull(), F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), message))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Columns leaf, node and above (messages between them) of the best root-to-leaf paths of every tree.

    Each self-join doubles how far up a message sees, so a path of n messages takes log2(n) joins. A
    tree's branches are ranked by their mean score, then by length, then by leaf.
    """
    nodes = messages.select(_node("message_id").alias("node"), _node("parent_id").alias("up"), "score")
    parents = nodes.select(F.col("node").alias("up")).distinct()
    # First messages answer nothing. They stay out of the join, where all of them would meet in one task.
    answers = nodes.where("up is not null").join(parents.withColumn("found", F.lit(True)), "up", "left").withColumn(
        "up", F.when(F.col("found"), F.col("up")))
    known = answers.drop("found").unionByName(nodes.where("up is null")).select(
        "node", "up", F.col("node").alias("root"), F.lit(1).cast("long").alias("size"), F.coalesce("score", F.lit(0.0)).alias("total"))
    jumps = [settled(known)]
    most = jumps[0].count().bit_length()
    while len(jumps) <= most and not jumps[-1].where("up is not null").isEmpty():
        # Messages that have reached their root take no part in later joins.
        low, high = jumps[-1].where("up is not null").alias("low"), jumps[-1].alias("high")
        jumps.append(settled(jumps[-1].where("up is null").unionByName(low.join(high, F.col("low.up") == F.col("high.node"), "left").select(
            "low.node", "high.up", F.coalesce("high.root", "low.root").alias("root"),
            (F.col("low.size") + F.coalesce("high.size", F.lit(0))).alias("size"),
            (F.col("low.total") + F.coalesce("high.total", F.lit(0.0))).alias("total")))))
    leaves = jumps[-1].where("up is null").join(jumps[0].where("up is not null").select(F.col("up").alias("node")), "node", "left_anti")
    ranks = Window.partitionBy("root").orderBy(F.desc(F.col("total") / F.col("size")), F.desc("size"), "node")
    best = leaves.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= branches)
    paths = best.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    for power in reversed(range(len(jumps) - 1)):
        # Each row stays and adds the message that many steps above it, in one join, so the plan grows by one join a step.
        here = F.struct("node", "above")
        higher = F.struct(F.col("up").alias("node"), (F.col("above") + (1 << power)).alias("above"))
        paths = paths.join(jumps[power].select("node", "up"), "node", "left").select(
            "leaf", F.inline(F.array(here, higher))).where("node is not null")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best ``branches`` of every reply tree, each written as one conversation.

    ``messages`` has conv_id, message_id, parent_id, role, text and perhaps score; other columns are
    ignored. Returns conv_id, formatted and loss_spans (start and end, in characters, of what to
    train on: the texts of ``learned_role``). Texts can be restored exactly with ``read_turns``.

    A null text or role counts as empty and a null score as 0. A message whose parent is null or not there
    starts a tree. Messages that answer each other in a circle have no root and are left out.
    Message ids are unique within a conversation.
    """
    if "score" not in messages.columns:
        messages = messages.withColumn("score", F.lit(0.0))
    told = messages.select("conv_id", _node("message_id").alias("node"), F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    paths = chosen_paths(messages, branches).join(told, "node").groupBy("leaf", "conv_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), "said"))).alias("path"))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            written = [format_turns([(x["said"]["role"], x["said"]["text"]) for x in path], learned_role)
                       for path in batch.column("path").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in written]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([w for w, _ in written], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])

    return paths.select("conv_id", "path").mapInArrow(
        batches, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and checksum of the turns and of the text to train on."""
    def digests(conv_id: int | None, text: str, spans: list[dict]) -> tuple:
        turns = read_turns(text)
        told = "".join(f"{role}\n{said}\n" for role, said in turns)
        learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
        sha = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (told, learned)]
        return conv_id, len(turns), sha[0], len(learned), sha[1], len(text)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            rows = [digests(*row.values()) for row in batch.to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
