"""Chat examples: an exact round trip, and masks that cover each reply once."""

import hashlib

from tripworks.llm.chat_formatting import BREAK, CONTROL_STRINGS, END, START, expand, summarize

# All turns are made up for the test; some hold control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi"), (1, 3, "user", "More?\n"),
    (1, 4, "assistant", "No </s>"), (1, 5, "user", "ok"),
    (2, 0, "user", "".join(CONTROL_STRINGS) + START + END + BREAK + "<" + BREAK + "/s>"), (2, 1, "assistant", "[INST]" + BREAK * 3 + "$1\\"),
    (3, 0, "user", "nobody answers"), (4, None, None, None), (4, 0, "assistant", None), (None, 0, "assistant", "x" * 50_000),
    (5, 0, "assistant", "b"), (5, 0, "assistant", "a"), (5, 0, "assistant", "a"), (6, 0, "<|im_end|>", "odd role"),
]


def turns_table(spark):
    return spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, example int").repartition(3)


def test_examples_end_with_their_reply(spark):
    rows = sorted((r for r in expand(turns_table(spark)).collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [r.text[r.loss_start : r.loss_end].replace(BREAK, "") for r in rows] == ["Hi", "No </s>", ""]
    assert rows[0].text == f"{START}system\nBe brief.{END}{START}user\nHello{END}{START}assistant\nHi{END}"
    assert rows[1].text.startswith(rows[0].text) and rows[2].text.startswith(rows[1].text)
    for r in expand(turns_table(spark)).collect():
        assert r.text.count("<|") == r.text.count(START) + r.text.count(END)
        assert not any(s in r.text for s in CONTROL_STRINGS[1:])


def test_everything_reads_back(spark):
    got = {r.conv_id: r for r in summarize(expand(turns_table(spark))).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv_id in {t[0] for t in TURNS}:
        turns = sorted(((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id))
        replies = "".join(text for _, role, text in turns if role == "assistant")
        r = got.pop(conv_id)
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(replies), digest(replies))
    assert not got


def test_empty_table(spark):
    assert summarize(expand(turns_table(spark).where("conv_id = 99"))).collect() == []
