"""Training examples from conversations: one for each assistant turn.

Every assistant turn becomes an example of its own.  Its context is the whole
conversation before it, and only the reply itself is trainable.  Turns are
written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Control strings inside a text are broken up by a private-use character, so that
no tokenizer takes them for marks, and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import prepare

START, END = "<|im_start|>", "<|im_end|>\n"
BREAK = "\ue000"
# Strings that mark turns or texts in common chat templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")

_CONTROL = "|".join(rf"\Q{s[0]}\E(?=\Q{s[1:]}\E)" for s in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """``text`` with its control strings broken up; null reads as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit(BREAK), F.lit(BREAK * 2))
    return F.regexp_replace(doubled, _CONTROL, f"$0{BREAK}")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"{BREAK}({BREAK}?)", "$1")


def expand(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: (conv_id, example, text, loss_start, loss_end).

    ``turns`` has conv_id, turn, role and text; they are ordered by turn, equal
    ones by role and text.  ``example`` counts a conversation's examples from
    0.  The characters of ``text`` from ``loss_start`` up to ``loss_end`` are
    trainable.  Turns after the last reply are kept in a further example with
    nothing to train on, as is a conversation without replies.  A null role or
    text reads as empty, a null turn comes first, and rows without a conv_id
    form one conversation.  An example holds its whole context, so the output
    grows with the square of a conversation's length.
    """
    prepare(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head, body = F.concat(F.lit(START), escape(role), F.lit("\n")), escape(text)  # once for each turn, not for each example
    turn = F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), body.alias("body"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))))
    rows = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last, before = F.element_at("turns", F.col("end")), F.slice("turns", F.lit(1), F.col("end") - 1)
    context = F.array_join(F.transform(before, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    written = F.concat(context, last["head"], last["body"], F.lit(END))
    after = F.char_length(written).cast("long") - len(END)
    reply = F.when(last["role"] == "assistant", F.char_length(last["body"])).otherwise(0)
    return rows.select("conv_id", "example", written.alias("text"), (after - F.char_length(last["body"])).alias("loss_start"),
                       (after - F.char_length(last["body"]) + reply).alias("loss_end"))


def summarize(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts and masks.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (of all trainable text,
    unescaped) and formatted_chars (of all its examples).
    """
    trained = F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    whole = examples.withColumn("trained", unescape(trained)).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("last"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "").alias("trained"))
    plain = unescape(F.replace(F.replace("last", F.lit(START), F.lit("")), F.lit(END), F.lit("\n")))
    return whole.select(
        "conv_id", F.regexp_count("last", F.lit(rf"\Q{START}\E")).cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
