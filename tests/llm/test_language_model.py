"""Cross-entropy difference: a plain recomputation, and held-out documents ranked by their style."""

import random
import re
from collections import Counter
from math import log2

import pyarrow as pa
import pytest

from tripworks.llm import language_model
from tripworks.llm.language_model import PAIRED, SMOOTHING, UNSEEN, score

TOKEN = re.compile(r"[぀-鿿]|[!-/:-@\[-`{-~]|[^\s!-/:-@\[-`{-~぀-鿿]+")


def made_up(r, syllables, n, gap=" "):
    return gap.join("".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(n))


def plain_losses(texts, target):
    """Losses of every text under models of all the others, from dictionaries."""
    tokens = [[*TOKEN.findall((t or "").lower()), None] for t in texts]
    out = []
    for i, mine in enumerate(tokens):
        losses = []
        for fitted in (target, range(len(texts))):
            words, pairs = Counter(), Counter()
            for j in fitted:
                if j != i and len(tokens[j]) > 1:
                    words.update(tokens[j])
                    pairs.update(zip([None, *tokens[j]], tokens[j]))
            n = words.total()
            bits = 0.0
            for before, word in zip([None, *mine], mine):
                shorter = (words[word] + SMOOTHING * UNSEEN) / (n + SMOOTHING)
                trust = PAIRED * words[before] / (words[before] + SMOOTHING)
                follows = pairs[before, word] / words[before] if words[before] else 0
                bits -= log2(trust * follows + (1 - trust) * shorter)
            losses.append(bits / len(mine))
        out.append(losses if len(mine) > 1 else [None, None])
    return out


@pytest.mark.parametrize("block_bytes", [1, 16 << 20])
def test_equals_a_plain_recomputation(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    r = random.Random(3)
    texts = [made_up(r, ["ta", "Ki", "mor, ", "ёж", "λό", "漢字", "."], r.randrange(1, 40)) for _ in range(60)]
    texts += [None, "", " \n", "once", texts[0], texts[0]]
    target = [*range(0, 60, 3), 60, 64]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {x.doc_id: x for x in score(df, spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()}
    assert len(got) == len(texts)
    for i, (in_target, in_corpus) in enumerate(plain_losses(texts, target)):
        assert got[i].target_loss == (in_target if in_target is None else pytest.approx(in_target))
        assert got[i].corpus_loss == (in_corpus if in_corpus is None else pytest.approx(in_corpus))


@pytest.mark.parametrize("styles,gap", [
    ((["ta", "ki", "mor", "ten", "al"], ["ush", "gro", "wem", "ib", "ta"]), " "),
    ((["λο", "γος", "και", "το"], ["ρει", "παν", "τα", "το"]), " "),
    ((list("山川日月水火木"), list("人心手口目耳木")), ""),
])
def test_held_out_documents_are_told_apart(spark, styles, gap):
    r = random.Random(11)
    rows = [(i, made_up(r, styles[i % 2], r.randrange(20, 200), gap), 0.0) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, difference double").repartition(4)
    fitted = spark.createDataFrame([(i,) for i in [*range(0, 300, 2), None, 0, 99_999]], "doc_id long")
    got = {x.doc_id: x for x in score(df, fitted).collect()}
    assert len(got) == len(rows)
    right = sum((got[i].difference < 0) == (i % 2 == 0) for i in range(300, 600))  # none of them was fitted on
    assert right >= 297
    assert got[0].difference == pytest.approx(got[0].target_loss - got[0].corpus_loss)


def test_odd_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "abc"), (4, "é" * 30_000), (4, "a")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    got = score(rows, nobody).collect()
    assert len(got) == 5 and sum(x.difference is None for x in got) == 2
    assert score(rows.where("doc_id = 9"), nobody).collect() == []


def test_counts_return_to_a_block_without_its_ngrams():
    r = random.Random(5)
    texts = [made_up(r, ["ta", "ki", "mor", "ten", "al", "ush"], 2000) for _ in range(4)]
    rows = pa.record_batch({"text": texts, "target": [True, False] * 2, "block": [0, 0, 1, 1]})
    sent = pa.Table.from_batches(language_model._count(iter([rows]), 3)).sort_by("share")
    back = pa.Table.from_batches(language_model._sum(iter(sent.to_batches())))
    ngrams = [len({*t, *zip(["", *t], [*t, ""])}) for t in (" ".join(texts[i : i + 2]).split() for i in (0, 2))]
    assert sum(back["own_n"].to_pylist()) == 2 * 4 * 2001
    assert sum(map(len, back["n"].to_pylist() + back["t"].to_pylist())) < 5 * sum(ngrams)
