"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read directly: its pieces, scores and normaliser settings
rebuild the same tokenizer for the tokenizers library, which encodes many
texts at once in several threads. No piece has a word mark inside, so a text's
tokens are those of its words one after the other. Each distinct word is
remembered by the Python worker and compared with what the SentencePiece library gives;
where the two differ, SentencePiece's answer is used and counted.
"""

from __future__ import annotations

import gc
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.llm.common import pieces, shared_in_worker

MARK = "▁"  # stands for a space in the pieces

# Values of the model file's enumerations.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

#: Distinct words remembered in a Python worker, and encoded at a time.
CACHE_WORDS, BATCH_WORDS = 500_000, 4_000

#: Words that are encoded as one text, which costs far less than one by one.
RUN_WORDS = 40


@dataclass
class SentencePieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True
    escape_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(data: bytes) -> SentencePieceModel:
    """The parts of a SentencePiece model file that encoding depends on."""
    model = SentencePieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: struct.pack("<f", 0.0), 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trained = dict(_fields(value))
            model.kind, model.byte_fallback = trained.get(3, UNIGRAM), bool(trained.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.single_spaces, model.escape_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
    return model


def build_tokenizer(model: SentencePieceModel):
    """The same tokenizer for the tokenizers library: (tokenizer, normaliser of whole texts)."""
    from tokenizers import Regex, Tokenizer, models, normalizers

    ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.kind == BPE:
        usable = {text for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [
            (-score, i, text[:cut], text[cut:])
            for i, (text, score, kind) in enumerate(model.pieces)
            if kind in (NORMAL, USER_DEFINED)
            for cut in range(1, len(text))
            if text[:cut] in usable and text[cut:] in usable
        ]
        merges.sort(key=lambda m: (m[0], m[1], ids[m[2]], ids[m[3]]))
        core = models.BPE(ids, [m[2:] for m in merges], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([p[:2] for p in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.single_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    return Tokenizer(core), normalizers.Sequence(steps).normalize_str if steps else lambda text: text


class Codec:
    """Encodes and decodes texts with one SentencePiece model."""

    def __init__(self, data: bytes, threads: int = 2):
        import os

        import sentencepiece

        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))  # read by the tokenizers library when it first runs
        self.model = read_model(data)
        self.tokenizer, self.normalize = build_tokenizer(self.model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.cache: dict[str, bytes] = {}  # tokens as 32-bit numbers
        self.corrected = 0
        spans_words = any(MARK in text.lstrip(MARK) for text, _, _ in self.model.pieces)
        self.words = re.compile("(?s).+" if spans_words else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.starts_word = np.array([text.startswith(MARK) for text, _, _ in self.model.pieces])
        self.joins_words = not spans_words and self.model.dummy_prefix and self.model.escape_spaces
        byte = lambda text: bytes([int(text[3:5], 16)])
        self.bytes = [
            byte(t) if kind == BYTE else b"" if kind == CONTROL else b" \xe2\x81\x87 " if kind == UNKNOWN else t.replace(MARK, " ").encode()
            for t, _, kind in self.model.pieces
        ]

    def marked(self, text: str) -> str:
        """A normalised text as it is cut into pieces."""
        text = " " + text if text and self.model.dummy_prefix else text
        return text.replace(" ", MARK) if self.model.escape_spaces else text

    def learn(self, words: set[str]) -> None:
        """Encode words that are new, many at a time, and verify each."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        fresh = [w for w in words if w not in self.cache]
        if self.joins_words:
            single = [w for w in fresh if w[0] == MARK and w[1:2] not in ("", MARK)]
            for i in range(0, len(single), BATCH_WORDS):
                self.learn_joined(single[i : i + BATCH_WORDS])
            fresh = [w for w in fresh if w not in self.cache]
        for i in range(0, len(fresh), BATCH_WORDS):
            batch = fresh[i : i + BATCH_WORDS]
            # The library puts the first mark before a text itself.
            bare = [w[1:] if self.model.dummy_prefix and w[0] == MARK else "" for w in batch]
            checks = iter(self.original.encode([b for b in bare if b], num_threads=1))
            for word, b, found in zip(batch, bare, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True):
                ids = found.ids
                if b and (right := next(checks)) != ids:
                    ids, self.corrected = right, self.corrected + 1
                self.cache[word] = struct.pack(f"={len(ids)}i", *ids)

    def learn_joined(self, words: list[str]) -> None:
        """Encode words with one mark each, many to a text, and verify the texts.
        Each mark starts a piece, so the tokens fall apart into those of the words.
        If any token differs from SentencePiece's, none of the words is learnt."""
        runs = ["".join(words[i : i + RUN_WORDS]) for i in range(0, len(words), RUN_WORDS)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        if found != self.original.encode([run[1:].replace(MARK, " ") for run in runs], num_threads=1):
            return
        ids = np.fromiter(chain.from_iterable(found), "int32")
        starts = np.flatnonzero(self.starts_word[ids])
        if len(starts) == len(words):
            data, bounds = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.cache.update(zip(words, (data[a:b] for a, b in pairwise(bounds)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.encode_normalized([self.normalize(text) for text in texts])

    def encode_normalized(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.words.findall(self.marked(text)) for text in texts]
        self.learn(set().union(*cut))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "int32") for words in cut]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, np.asarray(ids, "int32").tolist())).decode(errors="replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def shared_codec(model: bytes) -> Codec:
    """One codec, and the words it remembers, for all tasks of a Python worker:
    building one takes half a second, and each leaves its worker larger."""

    def build() -> Codec:
        codec = Codec(model)
        gc.freeze()  # the model's pieces stay; collections need not visit them
        return codec

    return shared_in_worker("codec", model, build)


def encode_documents(docs: DataFrame, model: bytes, carry: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """Encode every text with a SentencePiece model (the bytes of its file).

    Returns the columns in `carry`, `token_ids`, `n_tokens`, and `restored`:
    whether decoding the tokens gives the normalised text back. A null text
    counts as empty; an empty one has no tokens and is restored."""
    out = docs.select(*[F.col(f"`{c}`") for c in carry]).schema
    out = out.add("token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", T.IntegerType()).add("restored", T.BooleanType())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "__text", 1 << 20):
            codec = shared_codec(model)
            texts = [codec.normalize(text) for text in batch.column("__text").to_pylist()]
            ids = codec.encode_normalized(texts)
            sizes = np.array([len(x) for x in ids], "int32")
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
            flat = np.concatenate(ids)
            same = [codec.decode(x) == t for x, t in zip(ids, texts, strict=True)]
            columns = [batch.column(c) for c in range(batch.num_columns - 1)]
            columns += [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(sizes), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, [*carry, "token_ids", "n_tokens", "restored"])

    rows = docs.select(*[F.col(f"`{c}`") for c in carry], F.coalesce(F.col(text_column), F.lit("")).alias("__text"))
    return rows.mapInArrow(encoded, out)


def decode_documents(tokens: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """(`id`, `text`) of encoded documents; a null list of tokens gives a null text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model)
        for batch in batches:
            texts = [None if x is None else codec.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return tokens.select(F.col(id_column).cast("bigint").alias("id"), F.col(ids_column).alias("ids")).mapInArrow(decoded, "id bigint, text string")
