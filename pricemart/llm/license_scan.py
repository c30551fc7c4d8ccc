"""Licence notices in texts, by phrase and by similarity to known notices.

Besides fixed phrases, every block of a text is held against notice templates
as a set of words: a block carries a template when it has enough of its words.
Blocks are overlapping runs of words across line breaks, so that a notice is
seen whole however it is wrapped. They are at most four times as long as the
template, so its words don't count where they are scattered over a long line.
Words are ordered from rare to common over the whole corpus. A matching block
must then have one of a template's first few words, which selects the pairs to
look at; how far along both orders that word stands bounds what the rest can
add. No match is lost, and no text is compared with all templates.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import ascii_lower, stored

#: Phrases and the label of each; the words must stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices of common licences, a label and its wording each.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Share of a template's words that a block must have.
CONTAINMENT = 0.8

#: What parts words in a lower-case text: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A word and what parts it from the next.
WORD = r"(?:[^\x00-\x2F\x3A-\x60\x7B-\x7F]++[\x00-\x2F\x3A-\x60\x7B-\x7F]*+)"


def templates_by_length() -> dict[int, list[tuple[str, list[str]]]]:
    """The templates, each a label and its distinct words, by the number of words
    of the longest one in their class. Each class reaches to twice the length of
    the one before."""
    classes: dict[int, list[tuple[str, str]]] = {}
    for label, text in TEMPLATES:
        classes.setdefault((len(text.split()) - 1).bit_length(), []).append((label, text))
    return {max(len(text.split()) for _, text in held): [(label, sorted(set(text.split()))) for label, text in held] for held in classes.values()}


def _runs(text: Column, length: int) -> Column:
    """Runs of twice `length` words, one after every half `length`. A stretch half
    as long again as `length` is whole in one of them."""
    step = max(length // 2, 1)
    return F.regexp_extract_all(text, F.lit(rf"(?=({WORD}{{1,{2 * length}}}+)){WORD}{{1,{step}}}+"), F.lit(1))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _phrase_starts(words: Column) -> Column:
    """(`at`, `label`) of every place where a phrase's words stand, from word 0."""
    places = F.sequence(F.lit(0), F.size(words) - 1)

    def starts(phrase: str, label: str) -> Column:
        here = lambda i: reduce(Column.__and__, [F.get(words, i + n).eqNullSafe(F.lit(word)) for n, word in enumerate(phrase.split())])
        return F.transform(F.filter(places, here), lambda i: F.struct(i.cast("bigint").alias("at"), F.lit(label).alias("label")))

    return F.concat(*[starts(phrase, label) for phrase, label in PHRASES.items()])


def scan_licenses(docs: DataFrame, containment: float = CONTAINMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every text.

    Returns one row per input row: `id`, `n_words`, `n_base` (places of
    phrases), `first_word` and `last_word` (their least and greatest start,
    null without any), `base_labels` and `labels` (distinct, sorted, joined by
    commas; empty without any) and `score` (1 with a phrase, else the largest
    share of a template's words in a block, if it reaches `containment`, else
    0). A null text counts as empty. Repeated rows are scanned each."""
    spark = docs.sparkSession
    classes = templates_by_length()
    templates = [(length, label, words, ceil(containment * len(words) - 1e-9)) for length, held in classes.items() for label, words in held]
    vocabulary = _strings(sorted({w for _, _, words, _ in templates for w in words} | {w for phrase in PHRASES for w in phrase.split()}))

    # One pass over the texts keeps, of each block, its words that templates
    # have. Texts that lack them as a whole aren't looked at block by block.
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))
    rows = rows.select("id", "text", F.split("text", BETWEEN_WORDS).alias("words"))
    rows = rows.select("id", "text", "words", F.array_intersect("words", vocabulary).alias("known"))
    has = lambda words, need: F.size(F.array_intersect("known", _strings(words))) >= need
    has_phrase = reduce(Column.__or__, [has(sorted(set(phrase.split())), len(set(phrase.split()))) for phrase in PHRASES])

    def blocks_of(length: int) -> Column:
        own = [(words, need) for of, _, words, need in templates if of == length]
        known, least = _strings(sorted({w for words, _ in own for w in words})), min(need for _, need in own)
        blocks = F.transform(_runs(F.col("text"), length), lambda block: F.array_intersect(F.split(block, BETWEEN_WORDS), known))
        blocks = F.array_distinct(F.filter(blocks, lambda block: F.size(block) >= least))
        blocks = F.transform(blocks, lambda block: F.struct(F.lit(length).alias("length"), block.alias("words")))
        return F.when(reduce(Column.__or__, [has(words, need) for words, need in own]), blocks)

    # A text that begins or ends between words is cut into an empty string there.
    outer = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when((F.element_at("words", -1) == "") & (F.size("words") > 1), 1).otherwise(0)
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        (F.size("words") - outer).cast("bigint").alias("n_words"),
        F.when(has_phrase, F.array_remove("words", "")).alias("words"),
        F.flatten(F.array_compact(F.array(*[blocks_of(length) for length in classes]))).alias("held"),
    )
    starts = F.when(F.col("words").isNotNull(), _phrase_starts(F.col("words"))).alias("starts")
    rows = stored(rows.select("row", "id", "n_words", starts, "held"), "license-words")

    blocks = rows.select("row", F.inline("held"))
    # As many rows as the templates have words.
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}
    rare_first = lambda words: sorted(words, key=lambda w: (frequency.get(w, 0), w))
    order = _strings(rare_first({w for _, _, words, _ in templates for w in words}))
    index = [
        F.struct(F.lit(length).alias("length"), F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(label).alias("label"), F.lit(need).alias("need"), _strings(words).alias("template"))
        for length, label, words, need in templates
        for at, word in enumerate(rare_first(words)[: len(words) - need + 1])
    ]
    index = spark.range(1).select(F.inline(F.array(*index)))

    entries = blocks.select("row", "length", F.array_intersect(order, F.col("words")).alias("words"))
    entries = entries.select("row", "length", "words", F.posexplode("words").alias("place", "word"))
    pairs = entries.join(F.broadcast(index), ["length", "word"]).where(1 + F.least(F.size("template") - F.col("at"), F.size("words") - F.col("place")) - 1 >= F.col("need"))
    overlap = F.size(F.array_intersect("words", "template"))
    matches = pairs.where(overlap >= F.col("need")).groupBy("row").agg(F.collect_set("label").alias("found"), F.max(overlap / F.size("template")).alias("share"))

    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.coalesce("starts", F.array().cast("array<struct<at: bigint, label: string>>"))
    return rows.withColumn("starts", starts).join(matches, "row", "left").select(
        "id",
        "n_words",
        F.size("starts").cast("bigint").alias("n_base"),
        F.array_min("starts.at").alias("first_word"),
        F.array_max("starts.at").alias("last_word"),
        joined(F.col("starts.label")).alias("base_labels"),
        joined(F.concat("starts.label", F.coalesce("found", _strings([])))).alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
