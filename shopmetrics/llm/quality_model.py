"""A text quality classifier over learned word and character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are read in slices of this many characters, cut at a blank where there is one.
SLICE = 1 << 20
SPREAD = np.cumprod(np.full(1024, 0x9E3779B1, np.uint32))


def _slices(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + SLICE
        if end < len(text):
            blank = text.rfind(" ", start, end)
            end = blank if blank > start else end
        yield text[start:end]
        start = end


def feature_ids(text: str, bits: int) -> np.ndarray:
    """Hash the text's words and its 3- and 4-letter groups within words to ``2**bits`` ids.

    A group may take in the blank before or after its word. Any white space
    counts as a blank.
    """
    letters = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    letters[blank] = 32
    hashes = []
    for n in (3, 4):
        size = max(len(letters) - n + 1, 0)
        group, inner = np.full(size, n, np.uint32), np.ones(size, bool)
        for i in range(n):
            group += letters[i : i + size] * SPREAD[i + 8]
            if 0 < i < n - 1:
                inner &= ~blank[i : i + size]
        hashes.append(group[inner])
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    if len(starts):
        place = np.arange(len(letters)) - np.repeat([0, *starts], np.diff([0, *starts, len(letters)]))
        hashes.append(np.add.reduceat(np.where(blank, 0, letters) * SPREAD[place & 1023], starts, dtype=np.uint32))
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> 15)) * np.uint32(0x85EBCA6B)
    return mixed >> np.uint32(32 - bits)


def train(texts: list[str], labels: np.ndarray, bits: int, dims: int, epochs: int, rate: float, seed: int):
    """Fit by stochastic gradient descent; returns one weight per feature id and a bias.

    Each feature id has a vector of ``dims`` numbers. A document is the mean
    of its features' vectors, and a softmax layer turns that into the chances
    of the two labels. As the layer is linear, a vector's product with the
    difference of the two outputs is all that scoring needs later.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << bits, dims)).astype(np.float32)
    out, bias = np.zeros((2, dims), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        ids = [feature_ids(part, bits) for part in _slices(text)]
        ids, counts = np.unique(np.concatenate(ids or [np.empty(0, np.uint32)]), return_counts=True)
        docs.append((ids, (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            ids, share = docs[i]
            mean = share @ vectors[ids]
            scores = out @ mean + bias
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            pace = np.float32(rate * (1 - step / steps))
            back = error @ out
            out -= pace * np.outer(error, mean)
            bias -= pace * error * np.float32(0.1)
            vectors[ids] -= pace * np.outer(share, back)
            step += 1
    return vectors @ (out[1] - out[0]), float(bias[1] - bias[0])


class QualityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.bits = len(weights).bit_length() - 1

    def score(self, text: str | None) -> float:
        """How likely the label 1 is, from 0 to 1; without text, what the bias says."""
        total, count = 0.0, 0
        for part in _slices(text or ""):
            ids = feature_ids(part, self.bits)
            total, count = total + float(self.weights[ids].sum(dtype=np.float64)), count + len(ids)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -30, 30))))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 6000,
    bits: int = 18,
    dims: int = 8,
    epochs: int = 8,
    rate: float = 2.0,
    seed: int = 7,
) -> QualityModel:
    """Learn quality from the whole texts of labelled documents.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are
    left out. At most ``sample`` labelled documents are used, chosen by a hash
    of their id, so that one task can hold them; it returns the fitted weights.
    Without any labelled document every score is one half.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(
            row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)))
        )
        if found:
            weights, bias = train([r[1] for r in found], np.array([r[2] for r in found]), bits, dims, epochs, rate, seed)
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    fitted = rows.select("doc_id", "text", "quality").repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << bits, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], "<f4"), fitted["bias"])


def quality_score(df: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The model's score of each whole text. A null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score(F.coalesce(df[text_col], F.lit("")))
