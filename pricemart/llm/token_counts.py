"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks with the place of every token.
Where two neighbours overlap, both have tokens that begin at the same places;
behind white space such a place is a boundary that no token, normalisation or
merge reaches across, so the counts of the left chunk up to it and of the
right chunk from it on add up to the count of the whole. If an overlap has no
such place, it is widened. Ordinary texts are shorter than a chunk; their
words are encoded once in a Python worker and looked up after that.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import pieces, shared_in_worker

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CHUNK_CHARS, OVERLAP_CHARS = 32_768, 512

#: Distinct words remembered in a Python worker, and encoded at a time.
CACHE_WORDS, BATCH_WORDS = 500_000, 10_000

SPACE = " \t\n\v\f\r"


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, from overlapping chunks."""
    import numpy as np

    def starts(begin: int, end: int):
        found = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([begin + a for a, _ in found], "int64")

    begin, end, total = 0, chunk, 0
    left, counted_to = starts(begin, end), 0
    while end < len(text):
        back = max(end - overlap, begin)
        right = starts(back, back + chunk + overlap)
        common = [p for p in np.intersect1d(left, right).tolist() if p > max(back, counted_to) and text[p - 1] in SPACE]
        if common:
            cut = common[len(common) // 2]
            total += int(((left >= counted_to) & (left < cut)).sum())
            begin, counted_to, left, end = back, cut, right, back + chunk + overlap
        elif back > begin:
            overlap *= 2
        else:  # one stretch without a boundary: its chunk grows until there is one
            end += chunk
            chunk *= 2
            left = starts(begin, end)
    return total + int((left >= counted_to).sum())


def shared_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, dict[bytes, int]]:
    """One tokenizer, and the counts of words seen, for all tasks of a Python worker."""
    from tokenizers import Tokenizer

    return shared_in_worker("tokenizer", tokenizer_json, lambda: (Tokenizer.from_str(tokenizer_json), {}))


def count_tokens(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(`id`, `n_bytes`, `n_tokens`) of every whole text, as the tokenizers
    library counts them with this tokenizer, without added special tokens. The
    tokenizer must drop white space. A null text counts as empty."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ.setdefault("RAYON_NUM_THREADS", "1")  # the tasks run side by side already
        for batch in pieces(batches, "text", 2 << 20):
            tokenizer, known = shared_tokenizer(tokenizer_json)
            texts = batch.column("text").to_pylist()
            short = [t.split() if len(t) <= CHUNK_CHARS else None for t in texts]
            words = {w for ws in short if ws for w in ws}
            if len(known) > CACHE_WORDS:
                known.clear()
            fresh = [w for w in words if w not in known]
            for i in range(0, len(fresh), BATCH_WORDS):
                batch_words = fresh[i : i + BATCH_WORDS]
                found = tokenizer.encode_batch_fast([w.decode() for w in batch_words], add_special_tokens=False)
                known.update(zip(batch_words, map(len, found), strict=True))
            counts = [
                count_in_chunks(tokenizer, text.decode()) if ws is None else sum(map(known.__getitem__, ws))
                for text, ws in zip(texts, short, strict=True)
            ]
            columns = [batch.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(counted, "id bigint, n_bytes bigint, n_tokens bigint")
