"""Token counts and SentencePiece codes against the libraries themselves."""

import os
import random
import struct

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pricemart.llm import common, token_counts
from pricemart.llm.sentencepiece_codec import BYTE, CONTROL, NORMAL, UNKNOWN, Codec, decode_documents, encode_documents, read_model

# Made-up texts with odd spaces, signs, scripts and special strings.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "Don't STOP\nnow\t12345 <|endoftext|> x<|startoftext|>y",
    "é ñ ß 漢字かな 😀 ́x   \x1c control \x00 zero",
    "aaaaaaaaaaaaaaaaaaaaaaa bbbb !!!!!!!!!! ???",
    "▁ mark▁inside <unk> <s> </s>",
    "word " * 3000,
]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_token_counts_match_library(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 400)
    data = common.tokenizer_file("word_bpe_49k.json").decode()
    texts = [*TEXTS, "x" * 5000, "ab12" * 900 + " end"]
    library = Tokenizer.from_str(data)
    found = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(_frame(spark, texts), data).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)), i


def test_chunks_realign(spark):
    tokenizer = Tokenizer.from_str(common.tokenizer_file("word_bpe_49k.json").decode())
    dice = random.Random(5)
    for _ in range(60):
        text = "".join(dice.choice(["the ", "it's ", "12", " \n", "é", "xyz" * dice.randrange(30), "!", "<|endoftext|>"]) for _ in range(200))
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(tokenizer, text, chunk=50, overlap=8) == whole


def test_sentencepiece_parity_and_round_trip(spark):
    data = common.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    coded = encode_documents(_frame(spark, TEXTS), data)
    for r in coded.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.token_ids == library.encode(text), text
        assert r.n_tokens == len(r.token_ids)
        assert r.restored or "▁" in text  # the mark itself reads back as a space
    back = {r.id: r.text for r in decode_documents(coded, data).collect()}
    assert back[4] == TEXTS[4] and back[5] == TEXTS[5] and back[0] == ""


def _message(*fields):
    out = b""
    for number, value in fields:
        if isinstance(value, bytes):
            out += bytes([number << 3 | 2, len(value)]) + value
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        else:
            key = number << 3
            out += (bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])) + bytes([value])
    return out


@pytest.mark.parametrize("fallback", [0, 1])
def test_unigram_model_matches_library(fallback):
    # A made-up unigram vocabulary, written in the model file's own format.
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)] if fallback else []
    pieces += [(t, s, NORMAL) for t, s in [("▁", -3.0), ("a", -4.0), ("b", -4.1), ("ab", -5.0), ("▁ab", -4.5), ("ba", -6.0), ("bab", -7.3)]]
    data = b"".join(_message((1, _message((1, t.encode()), (2, s), (3, k)))) for t, s, k in pieces)
    data += _message((2, _message((3, 1), (35, fallback)))) + _message((3, _message((1, b"identity"), (3, 1), (4, 0), (5, 1))))
    assert len(read_model(data).pieces) == len(pieces)
    codec, library = Codec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ["abba bab ab", "babab  a", "", "ab b"] + ["xyz ab é"] * fallback
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)
    assert codec.corrected == 0


def test_tokenizer_folder_is_a_parameter():
    assert common.tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


def test_words_are_learnt_many_to_a_text():
    data = common.tokenizer_file("piece_bpe_32k.model")
    codec, library = Codec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    # Made-up words, some with bytes that have no piece of their own.
    words = [f"▁{w}" for w in ("the", "aaaa", "line\nbreak", "漢字", "😀", "thedre", "12345", "<unk>", "\x1c")] + [f"▁word{i}" for i in range(200)]
    codec.learn_joined(words)
    assert {w: list(struct.unpack(f"={len(t) // 4}i", t)) for w, t in codec.cache.items()} == {w: library.encode(w[1:]) for w in words}
