"""Quality measures against a plain count, and the verdicts on clean and junk texts."""

import base64
import random
import re

from tripworks.llm.quality_rules import measure


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {w for w in windows if windows.count(w) > 1}
    repeats = len({j for i, w in enumerate(windows) if w in seen for j in range(i, i + 5)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats,
            len(words) < 10 or 100 * repeats > 20 * len(words))


def prose(r, n):
    """Made-up prose: random syllables, so that it compresses like ordinary text."""
    syllables = [a + b for a in "bdfglmnprst" for b in ("a", "e", "i", "or", "un", "est", "ié")]
    return " ".join("".join(r.choices(syllables, k=r.randrange(1, 4))) + r.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def test_measures_and_verdicts(spark):
    r = random.Random(6)
    clean = [prose(r, n) for n in (12, 60, 200, 900, 5_000)]
    noise = [base64.b85encode(r.randbytes(3_000)).decode(), " ".join(base64.b64encode(r.randbytes(9)).decode() for _ in range(400))]
    loops = [("buy now and save\n" * 90), " ".join(f"{w} {w} {w} {w}" for w in prose(r, 20).split()) * 12,
             prose(r, 900) + " again" * 900 + prose(r, 900)]
    odd = [None, "", " \n\t", "a", "a b c d e a b c d e\n\n \nx\nx\n x", "é\x85ü <b>#1</b> | 漢字\x1c$", "x" * 100_000]
    texts = [*clean, *noise, *loops, *odd]
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean").repartition(3)
    rows = {x.doc_id: x for x in measure(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        x = rows[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words, x.base_failed) == counted(text), text
        assert x.kept == (i < len(clean)), (i, x)


def test_empty_table(spark):
    assert measure(spark.createDataFrame([], "doc_id long, text string")).collect() == []
