"""Text quality from compression against labelled examples.

Two zstandard dictionaries are trained, one on good and one on bad texts. A
text resembles the side whose dictionary makes it smaller; the difference,
normalised by size, and the size itself are calibrated to a probability by a
logistic fit on labelled texts that the dictionaries have not seen. Texts are
compressed in short windows, so that a long text can't become its own
dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import pieces

#: Labelled rows used to fit, at most: enough for two dictionaries, and small
#: enough for one machine. Their texts are used whole.
SAMPLE_ROWS = 10_000
WINDOW_BYTES = 1024
DICTIONARY_BYTES = 112_640


@dataclass(frozen=True)
class CompressionModel:
    good: bytes | None
    bad: bytes | None
    weights: tuple[float, ...]


def _windows(text: bytes) -> list[bytes]:
    return [text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [w for text in texts for w in _windows(text)]).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _features(model: CompressionModel):
    """The function from a text's bytes to (size difference, size per byte)."""
    import zstandard

    def compressor(data: bytes):
        return zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(data)).compress

    good, bad = compressor(model.good), compressor(model.bad)

    def features(text: bytes) -> tuple[float, float]:
        a = b = 0
        for window in _windows(text):
            a += len(good(window))
            b += len(bad(window))
        return (b - a) / max(a, b, 1), min(a, b) / max(len(text), 1)

    return features


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly regularised logistic regression, by Newton steps."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 1e-3 * w)
    return tuple(map(float, w))


def fit_compression_model(labelled: DataFrame, text_column: str = "text", label_column: str = "good") -> CompressionModel:
    """Fit on `labelled` (a text and 0 or 1 each), SAMPLE_ROWS rows at most. Every
    second row of a label trains its dictionary, the others calibrate. With one
    label only, every text gets that label's share."""
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isin(0, 1)).limit(SAMPLE_ROWS)
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for label, text in sorted(rows.select(F.col(label_column).cast("int"), text_column).collect()):
        if text:
            texts[label].append(text.encode())
    if min(map(len, texts.values())) < 4:
        share = (len(texts[1]) + 1) / (len(texts[0]) + len(texts[1]) + 2)
        return CompressionModel(None, None, (float(np.log(share / (1 - share))), 0.0, 0.0))
    model = CompressionModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), ())
    unseen = [(t, label) for label in (0, 1) for t in texts[label][1::2]]
    features = _features(model)
    weights = _logistic(np.array([features(t) for t, _ in unseen]), np.array([label for _, label in unseen]))
    return CompressionModel(model.good, model.bad, weights)


def _scorer(model: CompressionModel):
    """The function from a column of texts (binary) to their scores."""
    features = _features(model) if model.good else lambda text: (0.0, 0.0)

    def score(texts: pa.Array) -> np.ndarray:
        x = np.array([(1.0, *features(t or b"")) for t in texts.to_pylist()])
        return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))

    return score


def score_quality(docs: DataFrame, model: CompressionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(`id`, `score`): how likely each whole text is good, from 0 to 1. A null
    text counts as empty; an empty one gets the score of the fit's zero point."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score(batch.column("text")))], ["id", "score"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(scored, "id bigint, score double")


def keep_quality(docs: DataFrame, model: CompressionModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns, that score at least `threshold`; see `score_quality`."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in pieces(batches, text_column):
            yield batch.filter(pa.array(score(batch.column(text_column).cast(pa.binary())) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
