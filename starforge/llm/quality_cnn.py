"""Document quality by a small convolutional network over bytes, trained and run in numpy.

Filters of four bytes slide over every position of the document.  Each chunk keeps every filter's
largest response; the chunks' mean feeds one logistic unit.  Neighbouring chunks overlap by three
bytes, so no window is lost and the whole text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import held_out, labelled_sample, read_table, slices

WIDTH = 4
FILTERS = 16
CHUNK = 512
MAX_TEXTS_PER_CLASS = 700
MAX_TRAINING_CHUNKS = 5_000


@dataclass
class ByteFilters:
    """``taps[k][byte]`` is what byte k of a window adds to each filter."""

    taps: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of a window as one lookup each, by the number its two bytes form."""
        def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (second[:, None, :] + first[None, :, :]).reshape(65_536, -1)
        t = self.taps.astype(np.float32)
        return joined(t[0], t[1]), joined(t[2], t[3]) + self.shift.astype(np.float32)


def chunks_of(data: bytes) -> list[bytes]:
    """Overlapping chunks with at least one window each; short texts are padded with zero bytes."""
    data = data.ljust(WIDTH, b"\0")
    return [data[i:i + CHUNK + WIDTH - 1] for i in range(0, len(data) - WIDTH + 1, CHUNK)]


def responses(data: bytes, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Largest response of every filter in each chunk of the text, not below zero."""
    raw = np.frombuffer(data.ljust(WIDTH, b"\0"), np.uint8)
    pairs = raw[:-1].astype(np.int32) | raw[1:].astype(np.int32) << 8
    starts = np.arange(0, len(raw) - WIDTH + 1, CHUNK)
    out = np.empty((len(starts), low.shape[1]), np.float32)
    block = 64 * CHUNK
    for first in range(0, len(raw) - WIDTH + 1, block):
        last = min(first + block, len(raw) - WIDTH + 1)
        window = low[pairs[first:last]]
        window += high[pairs[first + 2:last + 2]]
        own = np.arange(0, last - first, CHUNK)
        out[first // CHUNK:first // CHUNK + len(own)] = np.maximum.reduceat(window, own, axis=0)
    return np.maximum(out, 0)


def quality_of(texts: list[str], model: ByteFilters,
               tables: tuple[np.ndarray, np.ndarray] | None = None) -> list[float]:
    """Probability that each text is good."""
    low, high = tables or model.pair_tables()
    out = []
    for text in texts:
        pooled = responses(text.encode(), low, high).mean(axis=0)
        out.append(float(1 / (1 + np.exp(-(pooled @ model.weights + model.bias)))))
    return out


def fit_quality(good: list[str], bad: list[str], epochs: int = 16, seed: int = 7) -> ByteFilters:
    """Train on single chunks by gradient descent with Adam steps.

    Half of the chunks are cut to a random length in each pass, so that short texts are judged as
    well as long ones.  Both classes weigh the same.  Without texts of both, the model says one
    half.
    """
    rng = np.random.default_rng(seed)
    taps = rng.normal(0, 0.3, (WIDTH, 256, FILTERS))
    shift, weights, bias = np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0
    if not good or not bad:
        return ByteFilters(taps, shift, np.zeros(FILTERS), 0.0)
    parts, labels = [], []
    for value, texts in ((1.0, good), (0.0, bad)):
        own = [c for t in texts for c in chunks_of(t.encode())]
        picked = rng.permutation(len(own))[:MAX_TRAINING_CHUNKS // 2]
        parts += [own[i] for i in picked]
        labels += [value] * len(picked)
    windows = np.array([len(p) - WIDTH + 1 for p in parts])
    data = np.frombuffer(b"".join(p.ljust(CHUNK + WIDTH - 1, b"\0") for p in parts),
                         np.uint8).reshape(len(parts), -1)
    label = np.array(labels)
    importance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    state = [taps, shift, weights, np.array([bias])]
    first, second, step = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 256)):
            taps, shift, weights, offset = state
            low, high = ByteFilters(taps, shift, weights, 0.0).pair_tables()
            raw = data[rows].astype(np.int32)
            pairs = raw[:, :-1] | raw[:, 1:] << 8
            window = low[pairs[:, :-2]] + high[pairs[:, 2:]]
            cut = np.exp(rng.uniform(np.log(8), np.log(CHUNK), len(rows))).astype(int)
            cut = np.where(rng.random(len(rows)) < 0.5, cut, CHUNK)
            window[np.arange(CHUNK) >= np.minimum(cut, windows[rows])[:, None]] = -np.inf
            at = window.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(window, at[:, None, :], 1)[:, 0, :], 0)
            chance = 1 / (1 + np.exp(-(pooled @ weights + offset[0])))
            error = (chance - label[rows]) * importance[rows] / len(rows)
            back = error[:, None] * weights * (pooled > 0)
            grads = [np.zeros_like(taps), back.sum(axis=0), pooled.T @ error + 1e-3 * weights,
                     np.array([error.sum()])]
            filters = np.broadcast_to(np.arange(FILTERS), at.shape)
            for k in range(WIDTH):
                seen = np.take_along_axis(raw, at + k, 1)
                np.add.at(grads[0][k], (seen, filters), back)
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                state[i] = state[i] - 0.02 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    taps, shift, weights, offset = state
    return ByteFilters(taps, shift, weights, float(offset[0]))


def score_quality(docs: DataFrame, model: ByteFilters, text: str = "text",
                  into: str = "quality_score") -> DataFrame:
    """Add the probability ``into`` that each text is good; other columns stay in the JVM.

    Null and empty texts are scored as one window of zero bytes.  A column already named
    ``into`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = model.pair_tables()
        for batch in batches:
            texts = batch.fillna("").tolist()
            found: list[float] = []
            for start, end in slices([len(t) for t in texts]):
                found += quality_of(texts[start:end], model, tables)
            yield pd.Series(found, dtype=float)

    return docs.withColumn(into, score.asNondeterministic()(F.col(text)))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ByteFilters:
    """Fit on at most MAX_TEXTS_PER_CLASS texts of each class outside the held-out quarter."""
    most = MAX_TEXTS_PER_CLASS
    sample = labelled_sample(docs, labels, "quality", {1: most, 0: most},
                             lambda doc_id: ~held_out(doc_id, 4, 2))
    return fit_quality(sample[1], sample[0])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_from_labels(docs, read_table(spark, folder, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
