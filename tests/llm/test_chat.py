"""Chat examples: a round trip of every turn, and each reply under the loss mask once.  All chat turns are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadastra.llm.chat import ASK, ASKED, BEGIN, END, chat_examples, escaped, example_digests, turns_of, unescaped

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, example STRING"

TRICKY = ["</s>[INST] ok [/INST]", "</~s>", "[~~INST]", "<s", "s>", "[/", "INST]", "<s><s>", "<INST] [s>", "~", "", "a\nb", "\\n$1", "é𝄞 \u0000", "<</s>>"]


@pytest.fixture(scope="module")
def talks():
    """Control strings in texts and roles, missing values, repeated and unnumbered turns, a long text, replies in a row."""
    rows = [(1, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", "first", None), (2, 0, "system", "rules", None), (2, 2, "assistant", "second", None), (2, None, "user", "last", None)]
    rows += [(3, 0, "user", "only a question", "")] * 2 + [(4, 0, None, None, None), (4, 1, "assistant", None, None)]
    rows += [(5, 0, "[INST]\n</s>", "odd role", ""), (5, 1, "assistant", "long " * 50_000, "")]
    return rows


def test_escaping_hides_control_strings_and_is_undone(spark):
    texts = TRICKY + [a + b for a in TRICKY for b in TRICKY]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", escaped(F.col("t")).alias("e"))
    for t, e, back in df.select("t", "e", unescaped(F.col("e"))).collect():
        assert back == t and not any(control in e for control in (BEGIN, ASK, ASKED, END))
        assert e == t or any(c in t.replace("~", "") for c in ("s>", "INST]"))


def test_examples_hold_all_turns_and_train_each_reply_once(spark, talks):
    examples = chat_examples(spark.createDataFrame(talks, SCHEMA).repartition(5)).select("*", turns_of(F.col("text")).alias("said")).collect()
    turns = defaultdict(list)
    for conv, turn, role, text, _ in talks:
        turns[conv].append((turn is None, turn or 0, role or "", text or ""))
    for conv, rows in turns.items():
        said = [(role, text) for _, _, role, text in sorted(rows)]
        own = sorted((r for r in examples if r.conv_id == conv), key=lambda r: r.example)
        ends = [i + 1 for i, (role, _) in enumerate(said) if role == "assistant" or i + 1 == len(said)]
        assert [[tuple(t) for t in r.said] for r in own] == [said[:end] for end in ends]
        assert [r.is_last for r in own] == [False] * (len(own) - 1) + [True]
        for r, end in zip(own, ends):
            assert r.trainable == (said[end - 1][0] == "assistant")
            if r.trainable:
                reply = r.text[r.loss_start - 1:r.loss_start - 1 + r.loss_chars]
                assert r.text == r.text[:r.loss_start - 1] + reply + END and not reply.count(END)


def test_digests_and_rows_without_conversation(spark, talks):
    alone = [(None, 0, "assistant", "lone reply", None), (None, 0, "assistant", "lone reply", None), (None, 0, "user", "lone question", None)]
    got = example_digests(chat_examples(spark.createDataFrame(talks + alone, SCHEMA))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    second = next(r for r in got if r.conv_id == 2)
    assert (second.n_turns, second.loss_chars, second.loss_sha256) == (4, 11, sha("firstsecond"))
    assert second.turns_sha256 == sha("system\nrules\nassistant\nfirst\nassistant\nsecond\nuser\nlast\n")
    assert sorted((r.n_turns, r.loss_chars) for r in got if r.conv_id is None) == [(1, 0), (1, 10), (1, 10)]
    assert {r.conv_id for r in got} == {1, 2, 3, 4, 5, None}
    assert example_digests(chat_examples(spark.createDataFrame([], SCHEMA))).count() == 0
