"""Conversations as training tokens, with turns that several conversations begin with held once.

A turn is written as ``<turn ROLE>``, a new line, its text and ``</turn>``.  All conversations make
up one stream of tokens: trees of turns, depth first.  A conversation adds a branch to it, the
turns that no earlier one begins with, and finds the turns before them in earlier branches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctflow.llm.common import stored

#: A mark of the template, or a text's end, with all backslashes in front.
MARK = re.compile(r"(?<!\\)(\\*)(</?turn|\Z)")
END = re.compile(r"(?<!\\)(?:\\\\)*</turn>\n")


def escaped(text: str) -> str:
    """Put a backslash before marks of the template; backslashes that stand there already are doubled."""
    return MARK.sub(lambda m: 2 * m[1] + ("\\" + m[2] if m[2] else ""), text)


def unescaped(text: str) -> str:
    return MARK.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text as written, and what follows."""
    return f"<turn {quote(role)}>\n", escaped(text), "</turn>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, at = [], 0
    for end in END.finditer(formatted):
        role, text = formatted[at + len("<turn "):end.end() - len("</turn>\n")].split(">\n", 1)
        turns.append((unquote(role), unescaped(text)))
        at = end.end()
    return turns


@lru_cache(maxsize=1)
def tokenizer(tokenizer_json: str) -> Tokenizer:
    made = Tokenizer.from_str(tokenizer_json)
    # Texts may hold the names of special tokens; there they are text.
    made.encode_special_tokens = True
    return made


def turn_tokens(turns: DataFrame, tokenizer_json: str, learned: str) -> DataFrame:
    """Turn ``turns`` (_conv, _turn, _role, _text) into _conv, _turn, _key (equal for equal turns), tokens,
    size, and the tokens to learn from: from, to."""
    names = ["_conv", "_turn", "_key", "tokens", "size", "from", "to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_json).encode
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rows = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = turn_parts(role or "", text or "")
                before, own, after = (encode(part, add_special_tokens=False).ids for part in parts)
                start, end = len(before), len(before) + len(own)
                key = blake2b("".join(parts).encode(), digest_size=16).hexdigest()
                rows.append((conv, turn, key, before + own + after, end + len(after), start, end if role == learned else start))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    return turns.mapInArrow(run, "_conv long, _turn long, _key string, tokens array<int>, size int, from int, to int")


def steps_of(paths: DataFrame) -> DataFrame:
    """Turn ``paths`` (_branch, keys, sizes) into a row for each turn: _branch, _node (the same where all turns
    up to this one are), position (tokens before it) and size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for branch, keys, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                path, at = blake2b(digest_size=16), 0
                for key, size in zip(keys, sizes):
                    path.update(key.encode())
                    rows.append((branch, path.digest(), at, size))
                    at += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64()))], names=["_branch", "_node", "position", "size"])

    return paths.select("_branch", "keys", "sizes").mapInArrow(run, "_branch long, _node binary, position long, size long")


def stream_starts(own: DataFrame) -> DataFrame:
    """Give each branch (_branch, size) its place in the stream: _branch, start.

    Branches were numbered by partition and place in it; sums over whole partitions come first.
    """
    rows = own.withColumn("_part", F.shiftright("_branch", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.sum("size").alias("_all")).select("_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_branch").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, "_part")
    return placed.select("_branch", (F.col("_before") + F.col("_inside")).alias("start"))


def format_conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, tokenizer_json: str, learned: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """Write conversations as one stream of tokens: return its branches and where conversations are.

    Branches: tree (where its tree starts), start, tokens, position_ids (places within a conversation),
    ancestors and loss.  Token i of a branch stands at start + i.  It may attend to the tokens
    before it in its branch and to those in ``ancestors``, intervals (start, end) of the stream in
    order.  ``loss`` has the intervals of texts of the role ``learned``.  Conversations: the id and
    start of the branch that ends with the last turn; equal conversations share it.

    ``tokenizer_json`` is the content of a tokenizer's file that keeps all bytes.  Turns go by number, nulls
    first, equal numbers by content; repeated rows are repeated turns.  Null roles and texts are
    empty.  Rows without an id are one conversation.  A conversation must fit a task; a tree need
    not.  Other columns may have any names.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("_conv"), F.col(turn_col).cast("long").alias("_turn"), F.col(role_col).alias("_role"), F.col(text_col).alias("_text"))
    tokens = stored(turn_tokens(rows, tokenizer_json, learned), "chat-turns")

    path = F.sort_array(F.collect_list(F.struct("_turn", "_key", "size")))
    paths = tokens.groupBy("_conv").agg(path.alias("p")).select("_conv", F.col("p._key").alias("keys"), F.col("p.size").alias("sizes"))
    paths = stored(paths.withColumn("_path", F.md5(F.array_join("keys", ""))), "chat-paths")
    # In this order, conversations that begin alike are neighbours, and a whole one comes before those that go on.
    distinct = paths.groupBy("_path", "keys", "sizes").agg(F.min(F.struct("_conv")).alias("_from"))
    ordered = stored(distinct.orderBy("keys").withColumn("_branch", F.monotonically_increasing_id()), "chat-order")

    # A turn belongs to the first branch that has it; a branch owns its last turns.
    steps = stored(steps_of(ordered), "chat-steps")
    owners = steps.groupBy("_node").agg(F.min("_branch").alias("_owner"))
    spans = stored(steps.join(owners, "_node").groupBy("_branch", "_owner").agg(F.min("position").alias("position"), F.sum("size").alias("size"), F.count("*").cast("int").alias("_turns")), "chat-spans")
    own = spans.where("_branch = _owner").drop("_owner")
    starts = stored(stream_starts(own), "chat-starts")
    interval = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    shared = spans.where("_branch <> _owner").select(F.col("_branch").alias("_of"), F.col("_owner").alias("_branch"), "size").join(starts, "_branch")
    shared = shared.groupBy(F.col("_of").alias("_branch")).agg(F.sort_array(F.collect_list(interval)).alias("ancestors"))

    places = own.join(starts, "_branch").join(shared, "_branch", "left").join(ordered.select("_branch", "_from._conv"), "_branch")
    content = F.sort_array(F.collect_list(F.struct("_turn", "_key", "tokens", "size", "from", "to")))
    content = tokens.join(places.select(F.col("_conv").alias("_source"), "_branch"), F.col("_conv").eqNullSafe(F.col("_source"))).groupBy("_branch").agg(content.alias("_content"))
    whole = content.join(places.drop("_conv"), "_branch").withColumn("_content", F.slice("_content", F.size("_content") - F.col("_turns") + 1, F.col("_turns")))
    # Where each turn's text is, counted from the branch's start.
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("loss"))
    loss = F.aggregate("_content", nothing, lambda done, t: F.struct(
        (done["at"] + t["size"]).alias("at"),
        F.when(t["to"] > t["from"], F.concat(done["loss"], F.array(F.struct((F.col("start") + done["at"] + t["from"]).alias("start"), (F.col("start") + done["at"] + t["to"]).alias("end"))))).otherwise(done["loss"]).alias("loss"),
    ))["loss"]
    branches = whole.withColumn("ancestors", F.coalesce("ancestors", F.array().cast("array<struct<start:bigint,end:bigint>>"))).select(
        F.coalesce(F.get("ancestors", F.lit(0))["start"], F.col("start")).alias("tree"), "start", F.flatten("_content.tokens").alias("tokens"),
        F.sequence("position", F.col("position") + F.col("size") - 1).alias("position_ids"), "ancestors", loss.alias("loss"),
    )
    ends = ordered.select("_path", "_branch").join(starts, "_branch")
    return branches, paths.select("_conv", "_path").join(ends, "_path").select(F.col("_conv").alias(conv_col), "start")


def read_conversations(branches: DataFrame, conversations: DataFrame, conv_col: str, tokenizer_json: str) -> DataFrame:
    """Read conversations back from the stream: id, formatted (all that its tokens say), turns (role, text), and
    learned (what stands in each interval to learn from)."""
    end = (F.col("start") + F.size("tokens")).alias("end")
    pieces = F.concat("ancestors", F.array(F.struct("start", end)))
    asked = conversations.select(F.col(conv_col).alias("_conv"), "start").join(branches.select("start", pieces.alias("_pieces")), "start")
    asked = asked.select("_conv", F.explode("_pieces").alias("_piece")).select("_conv", F.col("_piece.start").alias("start"), F.col("_piece.end").alias("_end"))
    inside = F.filter("loss", lambda span: span["end"] <= F.col("_end"))
    spans = F.transform(inside, lambda span: F.struct((span["start"] - F.col("start")).cast("int").alias("from"), (span["end"] - F.col("start")).cast("int").alias("to")))
    pieces = asked.join(branches.select("start", "tokens", "loss"), "start").select("_conv", F.struct("start", F.slice("tokens", F.lit(1), (F.col("_end") - F.col("start")).cast("int")).alias("tokens"), spans.alias("loss")).alias("p"))
    whole = pieces.groupBy("_conv").agg(F.sort_array(F.collect_list("p")).alias("p")).select("_conv", "p.tokens", "p.loss")
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(tokenizer_json).decode
        for batch in (some.slice(at, 200) for some in batches for at in range(0, some.num_rows, 200)):
            texts, turns, learned = [], [], []
            for tokens, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                texts.append(decode([i for piece in tokens for i in piece], skip_special_tokens=False))
                turns.append([{"role": role, "text": text} for role, text in read_turns(texts[-1])])
                learned.append([unescaped(decode(piece[s["from"]:s["to"]], skip_special_tokens=False)) for piece, spans in zip(tokens, loss) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string()))], names=["_conv", "formatted", "turns", "learned"])

    return whole.mapInArrow(run, "_conv long, formatted string, turns array<struct<role: string, text: string>>, learned array<string>").withColumnRenamed("_conv", conv_col)
