"""Conversations written as tokens and read back."""

import json
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from made_up import prose

from acctflow.llm.chat_format import escaped, format_conversations, read_conversations, read_turns, turn_parts


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


PIECES = st.lists(st.sampled_from(["\\", "<turn", "</turn>", "</turn>\n", ">", "<", "/", "\n", "user", " é", "<|endoftext|>"]), max_size=12).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_marks_within_texts_are_text(turns):
    assert read_turns("".join(part for turn in turns for part in turn_parts(*turn))) == turns


def test_ordinary_backslashes_stay():
    assert escaped(r"\frac{a}{b} \\ <turns \n") == r"\frac{a}{b} \\ \<turns \n"


# Chat turns made up for the test: shared beginnings, whole copies, one that another goes on from, and odd rows.
def chats():
    rng, out = random.Random(4), {}
    for i in range(60):
        n = rng.randint(1, 6)
        same = rng.randint(0, n)
        out[i] = [(["user", "assistant"][k % 2], prose(rng.randint(0, 1) if k < same else 1000 * i + k, 8)) for k in range(n)]
    out |= {100: out[7], 101: out[7] + [("user", "more")], 102: [("assistant", ""), ("assistant", "</turn>\n\\")], 103: [("sys>\n", "<turn user>")], None: [("user", "no id")]}
    return out


def test_each_conversation_is_read_back_from_tokens_held_once(spark, tokenizer_json):
    wanted = chats()
    rows = [(c, k, role, text, "x") for c, turns in wanted.items() for k, (role, text) in enumerate(turns)]
    rows += [(104, None, None, None, "x"), (104, 1, "assistant", "b", "x"), (104, 1, "assistant", "b", "x")]
    wanted[104] = [("", ""), ("assistant", "b"), ("assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size string").repartition(6)
    branches, places = format_conversations(turns, "conv_id", "turn", "role", "text", tokenizer_json)
    read = {r["conv_id"]: r for r in read_conversations(branches, places, "conv_id", tokenizer_json).collect()}
    assert {c: [tuple(t) for t in r["turns"]] for c, r in read.items()} == wanted
    for c, r in read.items():
        assert r["learned"] == [text for role, text in wanted[c] if role == "assistant" and text]

    # The stream has no gap, and as many branches as there are different conversations.
    stream, at = sorted(branches.collect(), key=lambda r: r["start"]), 0
    assert len(stream) == len({json.dumps(t) for t in wanted.values()})
    for b in stream:
        assert b["start"] == at and len(b["position_ids"]) == len(b["tokens"])
        # All tokens before a branch in its conversations are those of its ancestors.
        assert b["position_ids"][0] == sum(end - start for start, end in b["ancestors"])
        assert all(b["tree"] <= start < end <= b["start"] for start, end in b["ancestors"])
        at += len(b["tokens"])
    # A turn is held once wherever all turns before it are the same.
    held = sum(len(read_turns(text)) for text in texts_of(stream, tokenizer_json))
    assert held == len({json.dumps(t[:k + 1]) for t in wanted.values() for k in range(len(t))})


def texts_of(stream, tokenizer_json):
    from acctflow.llm.chat_format import tokenizer
    return [tokenizer(tokenizer_json).decode(b["tokens"], skip_special_tokens=False) for b in stream]


def test_no_conversations(spark, tokenizer_json):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    branches, places = format_conversations(none, "conv_id", "turn", "role", "text", tokenizer_json)
    assert branches.count() == 0 and read_conversations(branches, places, "conv_id", tokenizer_json).count() == 0
