"""Packing: every token once, sequences gapless and nearly full, ids as the tokenizer library gives them."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np

from tripworks.llm.packing import deal, difference, pack


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_token_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(1)
    texts = [None, "", "end", "<|endoftext|> \n  a", "b <|endoftext|><|endoftext|>c <|endoftext", "word " * 5_000]  # made up, with odd rows
    texts += [" ".join(r.choices(["alpha", "Beta.\n", "  x", "größer", "12"], k=r.randrange(1, 900))) for _ in range(700)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(2)
    pieces = pack(df, ranks_path()).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        piece = np.frombuffer(bytes(p.ids), "<i4").tolist()
        assert len(piece) == p.length > 0
        ids[p.doc_id][p.start] = piece
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(library.encode(texts[p.doc_id] or "", add_special_tokens=False).ids) + 1
    for i, text in enumerate(texts):
        joined = []
        for start in sorted(ids[i]):
            assert start == len(joined)
            joined += ids[i][start]
        assert joined == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for found in sequences.values():
        filled = 0
        for offset, length in sorted(found):
            assert offset == filled
            filled += length
        assert filled <= 1024
    assert sum(p.length for p in pieces) > 0.98 * 1024 * len(sequences)


def test_differencing_is_close_to_the_best_split():
    r = random.Random(2)
    for _ in range(40):
        lengths = [r.randrange(1, 50) for _ in range(7)]
        windows, fullest = difference(lengths, 3)
        loads = np.bincount(windows, lengths, 3)
        assert loads.max() == fullest and loads.sum() == sum(lengths)
        best = min(max(np.bincount(s, lengths, 3)) for s in product(range(3), repeat=7))
        assert fullest <= 4 / 3 * best
    assert deal([10, 10, 10], 15).tolist() != [0, 0, 1] and len(set(deal([10, 10, 10], 15).tolist())) == 3


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), ranks_path()).collect() == []
