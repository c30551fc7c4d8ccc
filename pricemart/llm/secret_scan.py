"""Secrets in texts, by fixed patterns and by what a literal is assigned to.

Source code and configuration are read as assignments: a target name on the left
and, on the right, literals and other names. Names stand for what was assigned to
them, so a literal that reaches `db_password` by way of a constant is judged by
that name. A literal's score is how sensitive the most telling of its names is,
times how much the literal itself looks like a secret rather than a word, a
placeholder or a reference.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import pieces

#: Kinds of findings. The first three are fixed patterns, with the fewest characters of each.
ASSIGN, ACCESS, HEX, LITERAL = KINDS = ("assign", "access", "hex", "literal")
ASSIGN_PATTERN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_CHARS = 8
#: Runs are taken whole, so a run that is too short holds no match.
ACCESS_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

#: How surely a word in a name speaks of a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "secrets": 1.0, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "token": 0.9, "bearer": 0.9, "pass": 0.8, "authorization": 0.8, "auth": 0.7,
}
#: Words that make a `key` behind them a secret.
KEY_OWNERS = {"access", "account", "api", "auth", "encryption", "license", "master", "private", "secret", "shared", "signing", "ssh", "storage"}
#: Last words of names that describe a secret but don't hold it.
ABOUT = {
    "class", "count", "endpoint", "expires", "expiry", "field", "file", "format", "header", "hint", "id", "label", "length", "limit", "max",
    "min", "name", "path", "pattern", "placeholder", "policy", "prompt", "regex", "size", "timeout", "ttl", "type", "uri", "url",
}
#: Values that stand in for a secret.
PLACEHOLDER = re.compile(r"(.)\1*|<.*>|\{.*\}|\[.*\]|%.*%|.*(?:example|change.?me|placeholder|redacted|dummy|your[-_ ]).*|none|null|true|false|undefined|password|secret", re.I | re.S)

NAME = r"[^\W\d][\w$-]*+(?:(?:\.|->|::)[^\W\d][\w$-]*+)*+"
TARGET = re.compile(
    rf"""(?<![\w$.-]) -{{0,2}}+ (?:"(?P<double>[^"\n]++)" | '(?P<single>[^'\n]++)' | (?P<plain>{NAME})) \]?+ [ \t]*+
    (?: :[ \t]*+[^\W\d][\w.]*+(?:\[[\w., ]*+\])?+[ \t]*+(?==[^=]) )?+    # a type between name and sign
    (?: => | := | =(?![=~>]) | :(?![:/=]) ) [ \t]*+""",
    re.X,
)
ELEMENT = re.compile(rf"<(?P<name>{NAME})>(?P<value>[^<>\n]++)</")
ATTRIBUTES = re.compile(r"""\b(?:key|name)="(?P<name>[^"\n]++)"\s++value="(?P<value>[^"\n]++)\"""")
OPTION = re.compile(rf"(?<!\S)--(?P<name>{NAME})[ ](?P<value>[^\s\"'-]\S*+)")
OPERAND = re.compile(r'''"""(?P<long>.*?)"""|"(?P<double>(?:\\.|[^"\\\n])*+)"|'(?P<single>(?:\\.|[^'\\\n])*+)'|`(?P<back>[^`]*+)`|(?P<bare>[^\s"'`,;(){}<>\[\]|$:=]++=*+)(?![(\[])|\$\{?(?P<reference>\w++)\}?''', re.S)
JOINED = re.compile(r"""[ \t]*+(?:(?:\+|\.\.?|&)\s*+|\\\n\s*+|(?=["']))""")
REFERENCE = re.compile(r"\$\{?([^\W\d]\w*+)\}?")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


def name_score(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    words = [w.lower() for w in WORDS.findall(name)]
    score = max((SENSITIVE.get(w, 0.0) for w in words), default=0.0)
    if any(b in ("key", "keys") and a in KEY_OWNERS for a, b in zip(words, words[1:])):
        score = 1.0
    return score * 0.2 if words and words[-1] in ABOUT else score


def literal_score(text: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: long, varied and no
    plain word. Without quotes it must mix letters and digits."""
    if len(text) < 6 or PLACEHOLDER.fullmatch(text):
        return 0.0
    bits = -sum(n * math.log2(n / len(text)) for n in Counter(text).values())
    score = min(1.0, bits / 20)
    letters, digits = re.search(r"[^\W\d]", text), re.search(r"\d", text)
    if not quoted and not (letters and digits and len(text) >= ASSIGN_CHARS):
        return 0.0
    if re.search(r"\s", text):
        return score * 0.3
    return score if digits or re.search(r"[^\w.-]", text) or re.search(r"[a-z][A-Z]", text) else score * 0.5


def assignments(text: str) -> list[tuple[int, str, list[tuple[int, int, bool]], list[str]]]:
    """(place, target name, literals as start, end and whether quoted, names used)
    of every assignment in a text, in order."""
    found = []
    for target in TARGET.finditer(text):
        literals, names, at = [], [], target.end()
        while operand := OPERAND.match(text, at):
            kind, at = operand.lastgroup, operand.end()
            value = operand[kind]
            if kind == "reference" or kind == "bare" and re.fullmatch(NAME, value):
                names.append(value)
            if kind != "reference":
                literals.append((*operand.span(kind), kind != "bare"))
                names += REFERENCE.findall(value)
            joined = JOINED.match(text, at)
            if not joined:
                break
            at = joined.end()
        found.append((target.start(), target[target.lastgroup], literals, names))
    for pattern in (ELEMENT, ATTRIBUTES, OPTION):
        found += [(m.start(), m["name"], [(*m.span("value"), pattern is ATTRIBUTES)], REFERENCE.findall(m["value"])) for m in pattern.finditer(text)]
    return sorted(found, key=lambda a: a[0])


def _last_part(name: str) -> str:
    return re.split(r"\.|->|::", name)[-1]


def assigned_secrets(text: str, least: float) -> list[tuple[int, int, str, float]]:
    """(start, end, target name, score) of the literals that score at least `least`.

    Sensitivity spreads from each name to what it was made of, the most sensitive
    names first, so every assignment is visited once. A name stands for its last
    assignment before the use, or else for its first one after it."""
    known = assignments(text)
    places = defaultdict(list)
    for i, (_, name, _, _) in enumerate(known):
        places[_last_part(name)].append(i)
    scores = [name_score(name) for _, name, _, _ in known]
    best: dict[tuple[int, int], tuple[float, str]] = {}
    seen = set()
    for first in sorted(range(len(known)), key=lambda i: -scores[i]):
        score, target, waiting = scores[first], known[first][1], [first]
        if score < least:
            break
        while waiting:
            i = waiting.pop()
            if i in seen:
                continue
            seen.add(i)
            _, _, literals, names = known[i]
            for start, end, quoted in literals:
                value = REFERENCE.sub("", text[start:end])
                # A bare name that was assigned elsewhere is no literal.
                if quoted or value not in places:
                    own = score * literal_score(value, quoted)
                    if own >= least and own > best.get((start, end), (0.0, ""))[0]:
                        best[start, end] = own, target
            for name in names:
                if uses := places.get(_last_part(name)):
                    before = bisect_left(uses, i)
                    waiting.append(uses[before - 1] if before else uses[-1] if uses[0] == i else uses[0])
    return [(start, end, name, score) for (start, end), (score, name) in best.items()]


def find_secrets(text: str, least: float) -> list[tuple[str, int, int, str | None, float]]:
    """(kind, start, end, name, score) of all findings in a text, by start and kind."""
    lower, found = text.lower(), []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(ASSIGN, *m.span(), m[1], 1.0) for m in ASSIGN_PATTERN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    found += [(kind, *m.span(), None, 1.0) for kind, pattern in ((ACCESS, ACCESS_PATTERN), (HEX, HEX_PATTERN)) for m in pattern.finditer(text)]
    if "key" in lower or any(word in lower for word in SENSITIVE):
        found += [(LITERAL, *rest) for rest in assigned_secrets(text, least)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


FINDINGS = "array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>"


def scan_secrets(docs: DataFrame, least: float = 0.6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns one row per input row: `id` and `findings`, by start. `start` and
    `end` count characters, the end excluded. Kinds `assign`, `access` and `hex`
    are fixed patterns; `literal` is a value assigned to a sensitive `name`, with a
    score from `least` to 1, and may lie inside another finding. A null text
    counts as empty and has none. Repeated rows are scanned each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])
        names = [field.name for field in span]
        for batch in pieces(batches, "text"):
            found = [[dict(zip(names, f, strict=True)) for f in find_secrets(text.as_py(), least)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "findings"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, f"id bigint, findings {FINDINGS}")
