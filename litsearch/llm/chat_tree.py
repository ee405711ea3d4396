"""Chat training data as a prefix tree: turns that conversations share are emitted once.

A node of the tree is a turn after a certain history. All nodes are laid out depth-first in one
stream of tokens. A node's tokens may attend to their own node and to the intervals of its
ancestors, and their positions count on from the history, as if the conversation stood alone.

Conversations sorted by their path of node ids come in depth-first order, and each one adds the
nodes that none before it has. So the order needs one sort of narrow rows and no walk over trees,
and a first turn that a third of all conversations share is just a node like any other.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsearch.llm.storage import stored
from litsearch.llm.tokens import read_encoding, tokenizer_path

#: The template: TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts of this template's control strings and common ones of others: <s> </s> [INST] [/INST].
_PLAIN = re.compile(r"([<\[])(!*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])!(!*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` without control strings: each gets an exclamation mark after its first character."""
    return _PLAIN.sub(r"\1!\2\3", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _paths(turns: Column) -> Column:
    """Node ids of a conversation's turns: each a digest of the turn and all before it."""

    @F.arrow_udf("array<long>")
    def run(rows: pa.Array) -> pa.Array:
        out = []
        for conversation in rows.to_pylist():
            path, state = [], b""
            for turn in conversation:
                role, text = turn["role"].encode(), turn["text"].encode()
                state = blake2b(state + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                path.append(int.from_bytes(state[:8], "big", signed=True))
            out.append(path)
        return pa.array(out, pa.list_(pa.int64()))

    return run(turns)


def _tokens(role: Column, text: Column, tokenizer: str) -> Column:
    """ids of a formatted turn, and from where to where the loss counts: an assistant's text."""

    @F.arrow_udf("struct<ids: array<int>, loss_from: int, loss_to: int>")
    def run(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encode = read_encoding(tokenizer_path(tokenizer)).encode_ordinary
        out = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            head, body = encode(f"{TURN}{escape(role)}{TEXT}"), encode(escape(text))
            end = len(head) + len(body)
            out.append({"ids": head + body + encode(END), "loss_from": len(head) if role == "assistant" else end, "loss_to": end})
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("loss_from", pa.int32()), ("loss_to", pa.int32())])
        return pa.array(out, kind)

    return run(role, text)


def _attention(nodes: Column) -> Column:
    """For each node of a path (start, tokens, owned): its position and its ancestors' intervals,
    neighbouring ones joined; null where another conversation emits the node."""

    @F.arrow_udf("array<struct<node: long, position: long, attends: array<struct<start: long, end: long>>>>")
    def run(rows: pa.Array) -> pa.Array:
        interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kind = pa.list_(pa.struct([("node", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(interval))]))
        out = []
        for path in rows.to_pylist():
            spans, position, found = [], 0, []
            for node in path:
                if node["owned"]:
                    found.append({"node": node["node"], "position": position, "attends": [dict(s) for s in spans]})
                position += node["tokens"]
                if spans and spans[-1]["end"] == node["start"]:
                    spans[-1]["end"] += node["tokens"]
                else:
                    spans.append({"start": node["start"], "end": node["start"] + node["tokens"]})
            out.append(found)
        return pa.array(out, kind)

    return run(nodes)


def prefix_tree(conversations: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The token stream and the conversations' paths through it.

    ``conversations`` holds conv_id, turn, role and text, in any order; other columns are not read.
    Turns with the same number are ordered by role and text, and repeated rows are turns of their own.
    Null roles and texts count as empty; a null conv_id is a conversation of its own.

    Stream, a row for each node: node, depth (from 0), start (its place in the stream), ids,
    loss_from and loss_to (the ids under the loss), position (of its first id) and attends (the
    stream intervals of its ancestors). Members: conv_id and path, its nodes in order.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    grouped = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    pathed = stored(grouped.withColumn("path", _paths(F.col("turns"))), "chat-paths")
    leaf = F.element_at("path", -1)
    # Equal conversations are one from here on. The running id after the sort keeps their order.
    leaves = pathed.select("path", leaf.alias("leaf")).dropDuplicates(["leaf"]).orderBy("path")
    leaves = stored(leaves.withColumn("rank", F.monotonically_increasing_id()), "chat-order")

    steps = leaves.select("rank", F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("rank").alias("rank"), F.first("depth").alias("depth"))
    first = pathed.dropDuplicates(["path"]).join(leaves.select("leaf", "rank"), leaf == F.col("leaf")).select(
        "rank", F.posexplode(F.arrays_zip("path", "turns")).alias("depth", "at"))
    turns = first.select("rank", "depth", F.col("at.path").alias("node"), "at.turns.role", "at.turns.text")
    emitted = turns.join(owners, ["node", "rank", "depth"]).withColumn("t", _tokens(F.col("role"), F.col("text"), tokenizer))
    emitted = stored(emitted.select("rank", "depth", "node", "t.*", F.size("t.ids").cast("long").alias("tokens")), "chat-nodes")

    # A running sum in two steps: within each sorted part, and over the parts' totals.
    part = F.shiftright("rank", 33).alias("part")
    parts = emitted.groupBy(part).agg(F.sum("tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("rank", "depth")) - F.col("tokens")
    placed = emitted.select("node", "rank", "depth", "tokens", part).withColumn("within", within).join(before, "part")
    placed = stored(placed.select("node", F.col("rank").alias("owner"), "tokens", (F.col("within") + F.col("before")).alias("start")), "chat-places")

    seen = steps.join(placed, "node").groupBy("rank").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "node", "start", "tokens", (F.col("owner") == F.col("rank")).alias("owned")))).alias("nodes"))
    attention = seen.select(F.explode(_attention(F.col("nodes"))).alias("a")).select("a.*")
    stream = emitted.join(placed.select("node", "start"), "node").join(attention, "node").select(
        "node", "depth", "start", "ids", "loss_from", "loss_to", "position", "attends")
    return stream, pathed.select("conv_id", "path")


def read_back(stream: DataFrame, members: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, turns) from the output alone: turns holds role, text, loss (text under the loss) and
    formatted (characters of the formatted turn), in order."""

    @F.arrow_udf("struct<role: string, text: string, loss: string, formatted: int>")
    def run(ids: pa.Array, loss_from: pa.Array, loss_to: pa.Array) -> pa.Array:
        decode = read_encoding(tokenizer_path(tokenizer)).decode_bytes
        out = []
        for own, a, b in zip(ids.to_pylist(), loss_from.to_pylist(), loss_to.to_pylist()):
            formatted = decode(own).decode()
            role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition(TEXT)
            out.append({"role": unescape(role), "text": unescape(text), "loss": unescape(decode(own[a:b]).decode()), "formatted": len(formatted)})
        return pa.array(out, pa.struct([("role", pa.string()), ("text", pa.string()), ("loss", pa.string()), ("formatted", pa.int32())]))

    read = stream.select("node", run("ids", "loss_from", "loss_to").alias("turn"))
    leaf = F.element_at("path", -1).alias("leaf")
    paths = members.select(leaf, "path").dropDuplicates(["leaf"]).select("leaf", F.posexplode("path").alias("depth", "node"))
    turns = paths.join(read, "node").groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "turn"))).alias("turns"))
    return members.select("conv_id", leaf).join(turns, "leaf").select("conv_id", F.col("turns.turn").alias("turns"))
