"""Licence phrases and notices against plain Python."""

import re

from pricemart.llm.license_scan import CONTAINMENT, PHRASES, TEMPLATES, scan_licenses, templates_by_length

SCHEMA = "doc_id bigint, text string, row string, words string"


def _expected(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = word.findall(text)
    starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    best = {}
    for length, templates in templates_by_length().items():
        for block in [words[i : i + 2 * length] for i in range(0, len(words), length // 2)]:
            for label, template in templates:
                share = len(set(block) & set(template)) / len(template)
                if share >= CONTAINMENT - 1e-9:
                    best[label] = max(share, best.get(label, 0))
    places, base = [i for i, _ in starts], {label for _, label in starts}
    score = 1.0 if starts else max(best.values(), default=0.0)
    return (len(words), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(best))), score)


def test_matches_plain_scan(spark):
    # Made-up texts around real notices, whole, cut and mixed up.
    texts = [None, "", "no notice here", "CC BY-NC 4.0", "cc\nby, cc -- BY cc by", "ccby cc byé écc by", "All Rights  Reserved. all rights reserved"]
    for _, template in TEMPLATES:
        words = template.split()
        texts += [template.title(), "before\n" + " ".join(reversed(words)) + " and more\nafter"]
        texts += [" ".join(words[n:]) for n in range(1, 6)] + [" ".join(w for w in words for _ in range(2))]
        texts += ["\n".join([" ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])])]
    texts += ["under the license of the work and or a use in source " * 500, "all rights reserved", "all rights reserved"]
    found = scan_licenses(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:-1] == _expected(texts[r.id])[:-1], texts[r.id]
        assert abs(r.score - _expected(texts[r.id])[-1]) < 1e-9


def test_wrapped_notices_are_found(spark):
    # The usual layout of two licence files, also as a comment, after made-up words.
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    texts = {label: [before + sign + notice.replace("\n", "\n" + sign) for before in ("", "word " * 30 + "\n", "a b\n\n") for sign in ("", " * ")] for label, notice in (("mit", mit), ("bsd", bsd))}
    texts["mit"].append("\n".join(mit.split()))
    rows = [(i, text, label, None) for i, (label, text) in enumerate((label, text) for label, held in texts.items() for text in held)]
    found = {r.id: r.labels for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: label for i, _, label, _ in rows}


def test_scattered_words_are_no_notice(spark):
    # Made-up text on one line: every template's words in turn, far apart from each other.
    lines = [" ".join(f"{word} {'other ' * 50}" for word in template.split()) for _, template in TEMPLATES]
    lines.append("She works under the dean at MIT and has held a driving license for years " + "and more " * 900)
    found = scan_licenses(spark.createDataFrame([(i, line, None, None) for i, line in enumerate(lines)], SCHEMA)).collect()
    assert {(r.labels, r.score) for r in found} == {("", 0.0)} and len(found) == len(lines)
    # The same long line with a real notice in it.
    (one,) = scan_licenses(spark.createDataFrame([(1, f"{lines[-1]} released under the MIT license {lines[-1]}", None, None)], SCHEMA)).collect()
    assert (one.labels, one.score) == ("mit", 1.0)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
