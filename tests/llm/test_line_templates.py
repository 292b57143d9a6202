"""Recurring line templates go; prose, short lines, rare lines and copies stay."""

import random

from tripworks.llm import line_templates
from tripworks.llm.line_templates import drop_recurring_lines


def made_up_documents():
    r = random.Random(12)
    word = lambda: "".join(r.choices("abcdefghij", k=r.randrange(2, 8)))
    prose = lambda: [" ".join(word() for _ in range(r.randrange(6, 15))) for _ in range(6)]
    rows, want = [], {}
    for i in range(60):
        lines = prose()
        kept = "\n".join(lines)
        if i % 2:  # a field without digits, one with
            lines.insert(r.randrange(6), f"Posted by {word()} in section {i} on this site today")
        lines.insert(3, "Read more")
        rows.append((i, "\n".join(lines)))
        want[i] = (i % 2, sorted([*kept.split("\n"), "Read more"]))
    few = "this line is found in nine documents only"
    for i in range(100, 109):
        text = "\n".join([few, *prose()])
        rows.append((i, text))
        want[i] = (0, sorted(text.split("\n")))
    copy = "\n".join(prose())
    for i in range(200, 230):
        rows.append((i, copy + f"\nedition {word()}"))
        want[i] = (0, sorted(rows[-1][1].split("\n")))
    return rows, want


def test_templates_with_fields_are_dropped(spark):
    rows, want = made_up_documents()
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, n_lines string").repartition(3)
    got = drop_recurring_lines(df).select("row.doc_id", "row.n_lines", "text", "n_dropped").toDF("doc_id", "own", "text", "n").collect()
    assert len(got) == len(rows)
    for x in got:
        assert x.own == "s"
        assert (x.n, sorted(x.text.split("\n"))) == want[x.doc_id], x.doc_id


def test_sentences_with_a_common_opening_stay(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    texts = [f"It was {word()} again\nThere is a {word()} {word()}\n{word()} {word()} {word()} {word()} {word()}" for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(x.text for x in drop_recurring_lines(df).collect()) == sorted(texts)


def test_all_templates_of_a_leaf_are_found(spark):
    """Lines with the same opening and length: three that recur word for word, two with a name in them."""
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    forms = ["All rights reserved by the owners of this page", "All rights reserved for every reader in this country",
             "All rights reserved until the end of next year", "All rights belong to {} and may be sold",
             "All rights went from {} to the public domain"]
    assert {len(f.split()) for f in forms} == {9}
    own = [" ".join(word() for _ in range(12)) for _ in range(100)]
    rows = [(i, own[i] + "\n" + forms[i % 5].format(word())) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x.text for x in drop_recurring_lines(df).select("row.doc_id", "text").collect()}
    assert got == dict(enumerate(own))


def test_short_pages_lose_boilerplate_and_edited_copies_stay(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    line = lambda n: " ".join(word() for _ in range(n))
    head, foot = line(9), line(12)
    own = [line(5 if i < 20 else 60) for i in range(40)]  # the first twenty pages are mostly boilerplate
    rows, want = [(i, f"{head}\n{x}\n{foot}") for i, x in enumerate(own)], dict(enumerate(own))
    page = [line(12) for _ in range(8)]
    for i in range(100, 160):
        edited = [line(12) if at == i % 8 else x for at, x in enumerate(page)]
        rows.append((i, "\n".join([head, *edited])))
        want[i] = "\n".join(edited)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {x.doc_id: x.text for x in drop_recurring_lines(df).select("row.doc_id", "text").collect()} == want


def test_a_header_over_a_few_words_goes(spark):
    r = random.Random(8)
    line = lambda n: " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))
    head, paragraph = line(12), line(60).split()
    own = [line(5) for _ in range(200)]
    rows, want = [(i, f"{head}\n{x}") for i, x in enumerate(own)], dict(enumerate(own))
    for i in range(300, 340):  # copies of one paragraph, each with another word changed
        want[i] = " ".join([*paragraph[: i - 290], line(1), *paragraph[i - 289 :]])
        rows.append((i, want[i]))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {x.doc_id: x.text for x in drop_recurring_lines(df).select("row.doc_id", "text").collect()} == want


def test_odd_rows_and_empty_table(spark):
    texts = [None, "", " \n\n\t", "1 2 3 4 5", "a b c d e " * 5_000, "\n", "x\r\ny z w v\r"]
    df = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    got = drop_recurring_lines(df, min_documents=3)
    assert sorted((str(x.text) for x in got.collect())) == sorted(map(str, texts * 2))
    assert drop_recurring_lines(df.where("doc_id = 99")).collect() == []


def test_only_documents_with_lines_that_few_have_are_shuffled(spark, monkeypatch):
    rows, want = made_up_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found, rewrite = [], line_templates.rewrite

    def counted(docs, findings, *rest):
        found.append(findings.count())
        return rewrite(docs, findings, *rest)

    monkeypatch.setattr(line_templates, "rewrite", counted)
    for known in (line_templates.KNOWN_LINES, 0):
        monkeypatch.setattr(line_templates, "KNOWN_LINES", known)
        got = {x.doc_id: (x.n_dropped, sorted(x.text.split("\n"))) for x in drop_recurring_lines(df).select("row.doc_id", "text", "n_dropped").collect()}
        assert got == want
    assert found == [0, 30]
