"""Boilerplate lines by log templates.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, with tokens that hold a digit as wildcards. The
rest of a line is cut into segments, and lines of a leaf that share two of them
form a group, so a leaf can hold many templates and unrelated lines don't hide
them. In a group, positions at which most lines agree are the template's fixed
fields, and the others are variable. A line goes when its template recurs in
enough different texts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import maybe_among, stored

WILDCARD = "<*>"

#: Leading tokens that choose a leaf.
DEPTH = 3

#: Lines without letters are never dropped: blank lines, numbers and list marks recur in any text.
LETTER = r"\p{L}"

#: Lines of so many tokens are passages: they recur from two different texts on.
PASSAGE_TOKENS = 50

#: Parts of a line after its leading tokens.
SEGMENTS = 4

#: Share of a line's positions that must be fixed fields, and of a group's lines that must agree on one.
FIXED_SHARE, AGREEMENT = 0.6, 0.5

#: Lines with fewer tokens may be headings or short sentences of many texts.
SHORT_TOKENS = 4

#: Texts that short lines must be in, at least, and lines that surely share their leading tokens only.
LOOSE_TEXTS = 20


def _masked(line: Column) -> Column:
    """The line with every token that holds a digit as a wildcard, if that leaves any letters."""
    line = F.btrim(line, F.lit(" \r"))
    worded = line.rlike(r"\d") & line.rlike(rf"(?<!\S)(?=[^\s\d]*{LETTER})[^\s\d]+(?!\S)")
    return F.when(worded, F.regexp_replace(line, r"(?<!\S)(?=\S*\d)\S+", WILDCARD)).otherwise(line)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_masked(line))


def _groups(leaf: Column, words: Column, need: Column) -> Column:
    """(`group`, `need`) of every group a line is in: one for each two segments, and its leaf."""
    rest = F.size(words) - DEPTH
    cuts = [F.floor(rest * i / SEGMENTS).cast("int") for i in range(SEGMENTS + 1)]
    sizes = [b - a for a, b in zip(cuts, cuts[1:])]
    parts = [F.xxhash64(F.slice(words, a + DEPTH + 1, size)) for a, size in zip(cuts, sizes)]
    group = lambda key, need: F.struct(key.alias("group"), need.cast("int").alias("need"))
    pairs = [
        F.when((sizes[i] > 0) & (sizes[j] > 0), group(F.xxhash64(leaf, F.lit(i), F.lit(j), parts[i], parts[j]), need))
        for i, j in combinations(range(SEGMENTS), 2)
    ]
    return F.array_compact(F.array(group(leaf, F.greatest(need, F.lit(LOOSE_TEXTS))), *pairs))


def _needed(tokens: Column, min_texts: int) -> Column:
    """How many different texts a line of so many tokens must recur in."""
    return F.when(tokens >= PASSAGE_TOKENS, min(min_texts, 2)).when(tokens < SHORT_TOKENS, max(min_texts, LOOSE_TEXTS)).otherwise(min_texts)


def recurring_lines(docs: DataFrame, min_texts: int, text_column: str = "text") -> DataFrame:
    """(`line`) hashes of the masked lines whose template recurs in at least
    `min_texts` different texts, or two for passages and `LOOSE_TEXTS` for
    short lines. Copies of one text count once."""
    texts = docs.where(F.col(text_column).isNotNull()).select(F.xxhash64(text_column).alias("source"), F.explode(F.split(text_column, "\n")).alias("line"))
    lines = texts.select("source", _masked(F.col("line")).alias("masked"))
    start = F.regexp_extract("masked", rf"^(?:\S+\s+){{{DEPTH - 1}}}\S+", 0)
    lines = lines.select("source", "masked", F.regexp_count("masked", F.lit(r"\S+")).alias("tokens"), start.alias("start")).where(F.col("masked").rlike(LETTER))
    placed = stored(lines.select("source", F.xxhash64("masked").alias("line"), F.xxhash64("tokens", "start").alias("leaf"), _needed(F.col("tokens"), min_texts).alias("need"), (F.col("tokens") < SHORT_TOKENS).alias("short")), "line-leaves")
    spread = stored(placed.groupBy("leaf", "line", "need", "short").agg(F.count_distinct("source").alias("texts")), "line-spread")
    same = spread.where(F.col("texts") >= F.col("need")).select("line")

    # Leaves where different lines together reach the number: find what groups of them have in common.
    # Those of short lines hold one wording each, or lines without a common start.
    leaves = spread.where(~F.col("short")).groupBy("leaf", "need").agg(F.count("*").alias("variants"), F.sum("texts").alias("texts")).where((F.col("variants") > 1) & (F.col("texts") >= F.col("need")))
    open_lines = stored(spread.join(leaves.select("leaf"), "leaf"), "line-variants")
    worded = maybe_among(lines.select(F.xxhash64("masked").alias("line"), "masked"), "line", open_lines)
    # Not a semi-join: Spark would move that one before the filter.
    worded = worded.join(open_lines.select("line"), "line").dropDuplicates(["line"])
    worded = stored(worded.select("line", F.split("masked", r"\s+").alias("words")), "line-words")
    members = open_lines.join(worded, "line").select("line", "texts", F.inline(_groups(F.col("leaf"), F.col("words"), F.col("need"))))
    members = stored(members, "line-groups")
    groups = members.groupBy("group", "need").agg(F.count("*").alias("variants"), F.sum("texts").alias("texts")).where((F.col("variants") > 1) & (F.col("texts") >= F.col("need")))
    members = members.select("group", "line").join(groups.select("group", "need", "variants"), "group")
    # A template is the set of its fixed fields, each a hash of its place and token. A group's
    # fields are counted where its lines are first; only counts are dealt out, and no line is.
    fields = F.transform("words", lambda word, place: F.xxhash64(place, word))
    members = stored(members.join(worded.select("line", fields.alias("fields")), "line"), "line-fields")
    agreed = members.select("group", "variants", F.explode("fields").alias("field")).groupBy("group", "variants", "field").agg(F.count("*").alias("n"))
    templates = agreed.where(F.col("n") > F.col("variants") * AGREEMENT).groupBy("group").agg(F.collect_list("field").alias("template"))
    equal = F.size(F.array_intersect("fields", "template"))
    fits = members.join(templates, "group").where(equal >= F.size("fields") * FIXED_SHARE)
    fits = stored(fits.select("group", "line", "need"), "line-fits")
    # A text with several lines of a group counts once.
    held = fits.join(placed.select("source", "line").distinct(), "line").select("group", "need", "source").distinct()
    general = held.groupBy("group", "need").agg(F.count("*").alias("texts")).where(F.col("texts") >= F.col("need"))
    return same.unionByName(fits.join(general, "group", "left_semi").select("line")).distinct()


def drop_recurring_lines(docs: DataFrame, min_texts: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without its boilerplate lines.

    Returns one row per input row: `id`, `text`, `n_lines` and `n_dropped`. A
    null text stays null, with no lines. Repeated rows are cleaned alike. A
    text of boilerplate only becomes empty."""
    recurring = stored(recurring_lines(docs, min_texts, text_column), "line-templates")
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    text_hash = F.xxhash64("text")
    held = rows.select(text_hash.alias("hash"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))).alias("line"))
    held = held.join(recurring, "line", "left_semi").groupBy("hash").agg(F.collect_set("line").alias("dropped"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, lambda line: ~F.array_contains("dropped", _line_hash(line))))
    cleaned = rows.withColumn("hash", text_hash).join(held, "hash", "left").select("id", lines.alias("lines"), kept.alias("kept"))
    n_lines, n_kept = (F.when(F.col(c).isNotNull(), F.size(c)).otherwise(0) for c in ("lines", "kept"))
    return cleaned.select("id", F.array_join("kept", "\n").alias("text"), n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped"))
