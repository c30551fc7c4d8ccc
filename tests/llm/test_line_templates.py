"""Recurring lines against counting in plain Python, and generalised fields."""

import re
from collections import defaultdict

from pricemart.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id bigint, text string, line string, hash string"


def test_recurring_lines_go(spark):
    # Made-up pages with a footer that holds a date, and a line with a name in it.
    names = ["ann", "bob", "cid", "dee", "eve", "flo", "gus", "hal"]
    rows = [
        (i, f"own words number{'x' * i} stand here alone\nPage printed on 2024-01-{i:02d} at noon\nThis entry was posted by {name} in the archive\n\nshort", "x", None)
        for i, name in enumerate(names, 1)
    ]
    rows += [(50, "rare line that only two texts have", None, None), (51, "rare line that only two texts have\nmore", None, None)]
    rows += [(60, None, None, None), (61, "", None, None), (62, "Page printed on 1 at noon", None, None)]
    copies = [(i, "copied text that fills many rows but is one text", None, None) for i in range(100, 140)]
    found = {r.id: r for r in drop_recurring_lines(spark.createDataFrame(rows + copies, SCHEMA), min_texts=5).collect()}
    for i in range(1, 9):
        assert found[i].text == f"own words number{'x' * i} stand here alone\n\nshort"
        assert (found[i].n_lines, found[i].n_dropped) == (5, 2)
    assert found[50].text == rows[8][1] and found[51].n_dropped == 0
    assert (found[60].text, found[60].n_lines, found[61].text, found[62].text) == (None, 0, "", "")
    assert found[100].n_dropped == 0 and len(found) == len(rows) + len(copies)


def test_exact_templates_match_plain_counts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    mask = lambda line: re.sub(r"(?a)(?<!\S)(?=\S*\d)\S+", "<*>", line.strip(" "))
    texts = defaultdict(set)
    for r in docs.collect():
        for line in r.text.split("\n"):
            texts[mask(line)].add(r.text)
    recurring = {line for line, held in texts.items() if len(held) >= 3 and len(re.findall(r"(?a)\S+", line)) >= 4}
    found = {r.id: r.text for r in drop_recurring_lines(docs, min_texts=3).collect()}
    assert recurring
    for r in docs.collect():
        left = {mask(line) for line in found[r.doc_id].split("\n")}
        assert not left & recurring


def test_unrelated_lines_do_not_hide_templates(spark):
    # Made-up pages: two templates and other lines, all of nine words with the same start.
    names = ["ann", "bob", "cid", "dee", "eve", "flo", "gus", "hal"]
    kinds = ["This entry was posted by {} in the archive", "This entry was last changed when {} came home"]
    rows = [(i * 10 + k, kind.format(name), None, None) for i, name in enumerate(names) for k, kind in enumerate(kinds)]
    others = [(i + 500, "This entry was " + " ".join(f"{name}{'x' * n}" for n in range(6)), None, None) for i, name in enumerate(names)]
    # One text with many lines of a kind isn't many texts.
    others.append((900, "\n".join(f"You can see the {name} from our old house" for name in names), None, None))
    found = {r.id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows + others, SCHEMA), min_texts=5).collect()}
    assert all(found[r[0]] == "" for r in rows)
    assert all(found[r[0]] == r[1] for r in others)


def test_passages_of_few_texts_go(spark):
    # Made-up passages that two and three texts share.
    passage, sentence = " ".join(f"word{'x' * n}" for n in range(50)), "a sentence that three texts share"
    rows = [(i, f"own words of text {'x' * i}\n{passage if i < 3 else sentence}", None, None) for i in range(1, 6)]
    rows.append((6, "a sentence that only one text has", None, None))
    found = {r.id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"own words of text {'x' * i}" for i in range(1, 6)} | {6: rows[-1][1]}


def test_short_lines_go_and_lines_without_letters_stay(spark):
    # Made-up pages with a short footer, a row of numbers, and names that hold a digit.
    rows = [(i, f"own{'x' * i} words\nAll rights reserved.\nPage {i}\n\n1 2 3 {i}\n---\nB{i}\nMenu", None, None) for i in range(1, 26)]
    found = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: r.text for r in found} == {i: f"own{'x' * i} words\n\n1 2 3 {i}\n---\nB{i}" for i in range(1, 26)}


def test_empty_table(spark):
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0
