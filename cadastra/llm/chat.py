"""Chat conversations as training examples: one for every assistant reply.

An example is the conversation up to and including one assistant reply; only
that reply is under the loss mask, so a reply is trained once however many
later turns have it as context.  The turns after the last reply make an
example of their own without a loss, so the formatted text holds the whole
conversation; leave it out of a training run with ``trainable``.

The template:

    <s>[INST]user\\nquestion[/INST]answer</s>[INST]user\\n...

A turn of another role than assistant stands between ``[INST]`` and
``[/INST]`` and begins with its role, percent-encoded, and a line feed; a
reply ends with ``</s>``.  Where a text holds one of these control strings, a
``~`` is put into it after its bracket and slash (``</s>`` becomes ``</~s>``,
``</~s>`` becomes ``</~~s>``), and taken out again by ``unescaped``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN, ASK, ASKED, END = "<s>", "[INST]", "[/INST]", "</s>"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[]/?)(~*+)(s>|INST\])", "$1~$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[]/?)~(~*+)(s>|INST\])", "$1$2$3")


def formatted_turn(turn: Column) -> Column:
    asked = F.concat(F.lit(ASK), F.url_encode(turn["role"]), F.lit("\n"), escaped(turn["text"]), F.lit(ASKED))
    return F.when(turn["role"] == ASSISTANT, F.concat(escaped(turn["text"]), F.lit(END))).otherwise(asked)


def chat_examples(turns: DataFrame) -> DataFrame:
    """One example for every assistant reply of every conversation, and one for turns that no reply follows.

    ``turns`` has a row (conv_id, turn, role, text) for every turn; other
    columns may have any name and are not read.  The result has the columns
    conv_id, example (from 1), is_last, trainable, text, loss_start (from 1,
    in code points) and loss_chars; the reply is
    ``substring(text, loss_start, loss_chars)``, still escaped.

    Turns stand in the order of their numbers, a missing number last, equal
    numbers by role and text; repeated rows are repeated turns.  A missing
    text or role is empty.  A row without conv_id is a conversation of its own.
    An empty table gives no examples.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    number = F.col("turn").cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        number.isNull().alias("unnumbered"), number.alias("turn"), text("role").alias("role"), text("text").alias("text")).alias("said"))
    together = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    talks = together.union(rows.where("conv_id IS NULL").select("conv_id", F.array("said").alias("said")))

    # Each turn's last code point in the formatted conversation; an example is the text up to the end of its reply.
    parts = talks.select("conv_id", F.transform("said", lambda t: F.struct((t["role"] == ASSISTANT).alias("reply"), formatted_turn(t).alias("text"))).alias("parts"))
    start = F.struct(F.lit(len(BEGIN)).alias("end"), F.lit(0).alias("chars"), F.lit(False).alias("reply"))
    ends = F.aggregate("parts", F.array(start), lambda done, part: F.concat(done, F.array(F.struct(
        (F.element_at(done, -1)["end"] + F.length(part["text"])).alias("end"), F.length(part["text"]).alias("chars"), part["reply"].alias("reply")))))
    whole = F.concat(F.lit(BEGIN), F.array_join(F.transform("parts", lambda p: p["text"]), ""))
    laid = parts.select("conv_id", whole.alias("whole"), ends.alias("ends"))
    wanted = laid.select("conv_id", "whole", F.size("ends").alias("n"), F.posexplode(F.filter(
        F.transform("ends", lambda e, i: F.struct(e["end"].alias("end"), e["chars"].alias("chars"), e["reply"].alias("reply"), (i + 1 == F.size("ends")).alias("is_last"))),
        lambda e: e["reply"] | e["is_last"])).alias("at", "e"))
    reply_chars = F.when(F.col("e.reply"), F.col("e.chars") - len(END)).otherwise(0)
    return wanted.select(
        "conv_id", (F.col("at") + 1).alias("example"), F.col("e.is_last").alias("is_last"), F.col("e.reply").alias("trainable"),
        F.substring("whole", F.lit(1), F.col("e.end")).alias("text"),
        F.when(F.col("e.reply"), F.col("e.end") - F.col("e.chars") + 1).alias("loss_start"), reply_chars.cast("long").alias("loss_chars"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, in order: an array of (role, text)."""
    body = F.substring(text, F.lit(len(BEGIN) + 1), F.length(text))
    marked = F.filter(F.split(body, r"(?<=\[/INST\]|</s>)"), lambda part: part != "")

    def read(part: Column) -> Column:
        line_end = F.instr(part, "\n")
        asked = F.struct(F.url_decode(F.substring(part, F.lit(len(ASK) + 1), line_end - len(ASK) - 1)).alias("role"),
                         unescaped(F.substring(part, line_end + 1, F.length(part) - line_end - len(ASKED))).alias("text"))
        reply = F.struct(F.lit(ASSISTANT).alias("role"), unescaped(F.substring(part, F.lit(1), F.length(part) - len(END))).alias("text"))
        return F.when(F.endswith(part, F.lit(END)), reply).otherwise(asked)

    return F.transform(marked, read)


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for every
    turn), loss_chars, loss_sha256 (everything under the loss mask, joined) and
    formatted_chars of all examples together.  Only the last example is read
    for the turns; it holds them all.
    """
    said = F.when(F.col("is_last"), turns_of(F.col("text")))
    lines = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.when(F.col("trainable"), unescaped(F.expr("substring(text, loss_start, loss_chars)")))
    read = examples.select("conv_id", "example", said.alias("said"), loss.alias("loss"), F.length("text").cast("long").alias("chars"))
    read = read.select("conv_id", "example", F.size("said").cast("long").alias("n_turns"), F.when(F.col("said").isNotNull(), F.sha2(lines, 256)).alias("turns"), "loss", "chars")

    def digest(rows: DataFrame, n_turns: Column, turns: Column, replies: Column, chars: Column) -> DataFrame:
        joined = rows.select("conv_id", n_turns.alias("n_turns"), turns.alias("turns_sha256"), replies.alias("replies"), chars.alias("formatted_chars"))
        return joined.select("conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
                             F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")

    found = read.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns").alias("turns"), F.sum("chars").alias("chars"),
        F.sort_array(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss")))).alias("losses"))
    together = digest(found, F.col("n_turns"), F.col("turns"), F.array_join(F.transform("losses", lambda x: x["loss"]), ""), F.col("chars"))
    alone = digest(read.where("conv_id IS NULL"), F.col("n_turns"), F.col("turns"), F.coalesce("loss", F.lit("")), F.col("chars"))
    return together.union(alone)
