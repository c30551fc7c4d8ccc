"""Language-model scores from a bigram trie with Elias-Fano coded levels.

The corpus is cut into blocks of documents. Each block sends its distinct words
to the shards of the vocabulary and its distinct word pairs to the shards of
the trie, with how often they occur in training documents, and gets counts and
probabilities back; so a shard sees each entry once per block, and neither the
vocabulary nor the trie has to fit on one machine.

A shard of the trie holds whole contexts. One level has the contexts, one
points at where each context's words begin, and one has these words, each
offset by the last value of the context before it, which makes the level
monotone and lets a word be searched within its context. All three are stored
as Elias-Fano codes in memory-mapped files, with two bytes for a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import pieces, stored
from pricemart.llm.word_hashes import word_hashes

#: Bytes of text in a block, and tokens of the corpus for each shard, about.
BLOCK_BYTES, SHARD_TOKENS = 12 << 20, 4_000_000

#: Bytes of text whose words are hashed at a time.
HASHED_BYTES = 1 << 20

#: Probabilities are stored as steps of this many powers of ten, down to 10**-65.
STEP, ZERO = 0.001, 65_535

END = np.uint64(0x5851F42D4C957F2D)  # stands after the last word of every text


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers as compressed bytes; `rising` ones by their differences."""
    import zstandard

    values = values.astype("uint64")
    values = np.diff(values, prepend=np.uint64(0)) if rising else values
    return zstandard.ZstdCompressor(level=1).compress(values.view("uint8").reshape(-1, 8).T.tobytes())


def unpack(data: bytes, rising: bool = False) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "uint8")
    values = np.ascontiguousarray(planes.reshape(8, -1).T).view("uint64").ravel()
    return np.cumsum(values, dtype="uint64") if rising else values


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that is gone once it is closed."""
    import tempfile

    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A rising sequence: low bytes as they are, the rest in unary."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        spread = int(values[-1]) // max(self.size, 1) if self.size else 0
        # Few enough low bits are left to the unary part for it to stay about as long as the sequence.
        self.low_type = next(t for t, most in (("uint8", 1 << 10), ("uint16", 1 << 18), ("uint32", 1 << 64)) if spread < most)
        self.low_bits = np.uint64(np.dtype(self.low_type).itemsize * 8)
        self.low = mapped(values.astype(self.low_type))
        high = (values >> self.low_bits).astype("int64")
        bits = np.zeros((int(high[-1]) if self.size else 0) + self.size + 1, "uint8")
        bits[high + np.arange(self.size)] = 1
        self.bits, self.n_bits = mapped(np.packbits(bits)), len(bits)
        # Where the values with each high part begin.
        zeros = np.flatnonzero(np.unpackbits(self.bits, count=self.n_bits) == 0)
        self.begins = np.append(0, zeros - np.arange(len(zeros)))

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value the place of the first that is not less, and whether it is equal."""
        high = (wanted >> self.low_bits).astype("int64")
        inside = high < len(self.begins) - 1
        high = np.where(inside, high, 0)
        low = np.where(inside, self.begins[high], self.size)
        last = np.where(inside, self.begins[high + 1], self.size) if len(self.begins) > 1 else low
        end, rest = last.copy(), wanted.astype(self.low_type)
        while (going := low < last).any():
            middle = (low + last) // 2
            less = going & (self.low[np.minimum(middle, self.size - 1)] < rest)
            low, last = np.where(less, middle + 1, low), np.where(going & ~less, middle, last)
        found = low < end
        found[found] = self.low[low[found]] == rest[found]
        return low, found

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        high = np.searchsorted(self.begins, places, side="right") - 1
        return high.astype("uint64") << self.low_bits | self.low[places].astype("uint64")


def to_code(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.rint(-np.log10(p) / STEP), 0, ZERO - 1), ZERO).astype("uint16")


def from_code(code: np.ndarray) -> np.ndarray:
    return np.where(code < ZERO, 10.0 ** (code.astype("float64") * -STEP), 0.0)


class Trie:
    """Smoothed probabilities of the words after each context.

    Built from rising pairs (context << 32 | word) and their counts. What a
    context has seen `n` times with `t` different words leaves t / (n + t) for
    words it has not seen."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        context = pairs >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(pairs) else np.empty(0, "int64")
        sizes = np.diff(np.append(starts, len(pairs)))
        total = (np.add.reduceat(counts, starts) if len(starts) else counts[:0]) + sizes
        share = counts / np.repeat(total, sizes)
        self.contexts = EliasFano(context[starts])
        self.rest = mapped(to_code(1 - np.add.reduceat(share, starts)) if len(starts) else np.empty(0, "uint16"))
        owner = np.repeat(np.arange(len(starts)), sizes)
        words = pairs & np.uint64(0xFFFFFFFF)
        pointers = np.append(starts, len(pairs))
        self.pointers = EliasFano(pointers.astype("uint64"))
        lasts = np.zeros(len(starts) + 1, "uint64")
        lasts[1:] = words[pointers[1:] - 1] + np.uint64(1)
        self.words = EliasFano(words + np.cumsum(lasts)[owner])
        self.codes = mapped(to_code(share))

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each pair's own probability, and of what its context leaves to others."""
        at, known = self.contexts.successor(pairs >> np.uint64(32))
        own, rest = np.full(len(pairs), ZERO, "uint16"), np.zeros(len(pairs), "uint16")
        at = at[known]
        rest[known] = self.rest[at]
        begin, end = self.pointers.at(at).astype("int64"), self.pointers.at(at + 1).astype("int64")
        # A context adds to its words one more than the last value before it.
        offset = np.where(begin > 0, self.words.at(np.maximum(begin, 1) - 1) + np.uint64(1), np.uint64(0))
        place, equal = self.words.successor((pairs[known] & np.uint64(0xFFFFFFFF)) + offset)
        equal &= place < end
        own[np.flatnonzero(known)[equal]] = self.codes[place[equal]]
        return own, rest


def _dealt(block: int, keys: np.ndarray, shard: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[dict]:
    """A block's rising keys and their counts, a row for each shard."""
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in range(shards):
        part = order[ends[s] : ends[s + 1]]
        if len(part):
            yield {"shard": s, "block": block, "keys": pack(keys[part], True), "counts": pack(counts[part])}


DEALT = "shard int, block bigint, keys binary, counts binary"
ANSWER = "block bigint, shard int, a binary, b binary, n_distinct bigint, n_once bigint"


def _batch(rows: list[dict], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)


def _answers(table: pa.Table, answer: Callable) -> pa.Table:
    """Merge what all blocks sent to a shard and answer each of them."""
    sent = [unpack(k, True) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()]).astype("int64")
    keys, inverse = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(inverse, counts, len(keys)).astype("int64")
    look_up = answer(keys, total, table.column("shard")[0].as_py())
    ends, out = np.cumsum([0, *map(len, sent)]), []
    for i, (block, own) in enumerate(zip(table.column("block").to_pylist(), sent, strict=True)):
        a, b = look_up(own, inverse[ends[i] : ends[i + 1]])
        first = i == 0
        out.append((block, table.column("shard")[0].as_py(), pack(a), pack(b), int((total > 0).sum()) * first, int((total == 1).sum()) * first))
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], ["block", "shard", "a", "b", "n_distinct", "n_once"])


def _gathered(answers: pa.Table, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shards' answers in the order of the block's keys."""
    out = np.zeros((2, len(shard)), "int64")
    for s, a, b in zip(*[answers.column(c).to_pylist() for c in ("shard", "a", "b")], strict=True):
        out[:, shard == s] = unpack(a), unpack(b)
    return out[0], out[1]


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a bigram model of the documents that are not `held_out`.

    Words stand between ASCII white space, A-Z in lower case; every text has an
    end token after them. Returns one row per input row: `id`, `held_out`,
    `n_tokens`, `n_known` (tokens that training documents have), `train_tokens`,
    `base_score` (add-half unigram model) and `score`, both as log10 of the
    text's probability. A null text counts as empty: it has its end only. Null
    in `held_out` counts as true. An empty table gives no rows."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, "text", BLOCK_BYTES):
            hashed = [word_hashes(part.column("text")) for part in pieces(iter([batch]), "text", HASHED_BYTES)]
            words, sizes = (np.concatenate(x) for x in zip(*hashed, strict=True))
            words = np.insert(words, np.cumsum(sizes), END)
            sizes = sizes + 1
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            vocabulary, tokens = np.unique(words, return_inverse=True)
            counts = np.bincount(tokens, np.repeat(~held, sizes), len(vocabulary))
            row = {"block": block, "ids": batch.column("id").to_pylist(), "held": held.tolist(), "sizes": pack(sizes), "tokens": pack(tokens)}
            row |= {"vocabulary": pack(vocabulary, True), "counts": pack(counts), "trained": int(sizes[~held].sum()), "n": int(sizes.sum())}
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4, pa.int64(), pa.int64()]
            yield _batch([row], list(row), types)
            block += 1

    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    layout = "block bigint, ids array<bigint>, held array<boolean>, sizes binary, tokens binary, vocabulary binary, counts binary, trained bigint, n bigint"
    blocks = stored(rows.mapInArrow(cut, layout), "ngram-blocks")
    n_train, n_all = blocks.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = n_all // SHARD_TOKENS + 1
    by_word = lambda words: (words % np.uint64(shards)).astype("int64")
    by_context = lambda pairs: ((pairs >> np.uint64(32)) % np.uint64(shards)).astype("int64")
    dealt_types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]

    def words_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                words = unpack(r["vocabulary"], True)
                yield _batch(list(_dealt(r["block"], words, by_word(words), unpack(r["counts"]), shards)), ["shard", "block", "keys", "counts"], dealt_types)

    def word_answers(table: pa.Table) -> pa.Table:
        def answer(words: np.ndarray, total: np.ndarray, shard: int) -> Callable:
            if len(words) * shards >= 1 << 32:
                raise OverflowError("more different words than a pair of 32-bit numbers can hold")
            numbers = np.where(total > 0, np.arange(len(words)) * shards + shard + 1, 0)  # 0: not in training
            return lambda own, at: (numbers[at], total[at])

        return _answers(table, answer)

    found = blocks.select("block", "vocabulary", "counts").mapInArrow(words_out, DEALT).groupBy("shard").applyInArrow(word_answers, ANSWER)
    found = stored(found, "ngram-words")
    n_distinct, n_once = found.agg(F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_once"), F.lit(0))).first()

    def known_tokens(block: dict, words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pair of context and word, count, place in its text) of every token of a block."""
        numbers, counts = _gathered(words, by_word(unpack(block["vocabulary"], True)))
        tokens, sizes = unpack(block["tokens"]).astype("int64"), unpack(block["sizes"]).astype("int64")
        number = numbers[tokens].astype("uint64")
        end = number[np.cumsum(sizes)[0] - 1]
        return np.append(end, number[:-1]) << np.uint64(32) | number, counts[tokens], sizes

    def pairs_out(left: pa.Table, right: pa.Table) -> pa.Table:
        (block,) = left.to_pylist()
        pairs, _, sizes = known_tokens(block, right)
        keys, inverse = np.unique(pairs, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(~np.array(block["held"]), sizes), len(keys))
        keep = keys >> np.uint64(32) > 0
        counts[keys & np.uint64(0xFFFFFFFF) == 0] = 0
        sent = list(_dealt(block["block"], keys[keep], by_context(keys[keep]), counts[keep], shards))
        return pa.Table.from_batches([_batch(sent, ["shard", "block", "keys", "counts"], dealt_types)])

    def pair_answers(table: pa.Table) -> pa.Table:
        def answer(pairs: np.ndarray, total: np.ndarray, shard: int) -> Callable:
            trie = Trie(pairs[total > 0], total[total > 0])
            return lambda own, at: trie.look_up(own)

        return _answers(table, answer)

    tokens = blocks.select("block", "ids", "held", "sizes", "tokens", "vocabulary")
    pairs = tokens.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(pairs_out, DEALT)
    scored_pairs = pairs.groupBy("shard").applyInArrow(pair_answers, ANSWER)

    def scores(left: pa.Table, right: pa.Table) -> pa.Table:
        (block,) = left.to_pylist()
        is_pair = right.column("pairs")
        pairs, counts, sizes = known_tokens(block, right.filter(pa.compute.invert(is_pair)))
        keys, inverse = np.unique(pairs, return_inverse=True)
        shard = np.where(keys >> np.uint64(32) > 0, by_context(keys), -1)
        own, rest = _gathered(right.filter(is_pair), shard)
        own[shard < 0] = ZERO
        unseen = (n_once + 0.5) / (n_train + 1)
        single = np.where(counts > 0, (1 - unseen) * counts / max(n_train, 1), unseen)
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        base = np.log10((counts + 0.5) / (n_train + 0.5 * (n_distinct + 1)))
        score = np.log10(from_code(own)[inverse] + from_code(rest)[inverse] * single)
        columns = [pa.array(block["ids"], pa.int64()), pa.array(block["held"]), pa.array(sizes), pa.array(total((counts > 0).astype("int64")))]
        columns += [pa.array(np.full(len(sizes), n_train)), pa.array(total(base)), pa.array(total(score))]
        return pa.table(columns, ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = found.withColumn("pairs", F.lit(False)).unionByName(scored_pairs.withColumn("pairs", F.lit(True)))
    result = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return tokens.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores, result)
