"""Text quality by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.staging import documents, text_or_empty
from vitrine.session import ship_with_tasks

CHUNK, OVERLAP = 512, 128
CHUNKS_AT_ONCE = 256


@dataclass
class ByteNetwork:
    """Filters over `width` neighbouring bytes, pooled by chunk and combined.

    `filters` (width, 256, n) holds each filter's response to a byte at each
    place, `shift` (n) its bias; `weights` (n) and `bias` turn the mean of the
    chunks' strongest responses into the probability of good quality.
    """

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of each chunk."""
        width = len(self.filters)
        places = chunks.shape[1] - width + 1
        total = self.filters[0][chunks[:, :places]]
        for j in range(1, width):
            total += self.filters[j][chunks[:, j:j + places]]
        return total

    def score(self, text: bytes) -> float:
        """The probability for a whole text, a bounded number of chunks at a time."""
        pooled, n = np.zeros(len(self.shift)), 0
        for chunks in chunked(text):
            pooled += np.maximum(self.responses(chunks).max(1) + self.shift, 0).sum(0)
            n += len(chunks)
        return float(1 / (1 + np.exp(-np.clip(pooled / n @ self.weights + self.bias, -30, 30))))


def chunked(text: bytes) -> Iterator[np.ndarray]:
    """All of a text as rows of 512 bytes that overlap by 128; short texts are filled up with zeros."""
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(text) - OVERLAP) // step))
    for k in range(0, n, CHUNKS_AT_ONCE):
        rows = min(CHUNKS_AT_ONCE, n - k)
        if k + rows == n and n > 1:  # the last chunk ends with the text, and may begin before its block
            begin = min(k * step, len(text) - CHUNK)
            part = np.frombuffer(text[begin:], np.uint8)
            starts = np.minimum(k * step - begin + np.arange(rows) * step, len(part) - CHUNK)
        else:
            part = np.frombuffer(text[k * step:(k + rows) * step + OVERLAP], np.uint8)
            part = np.pad(part, (0, max(0, rows * step + OVERLAP - len(part))))
            starts = np.arange(rows) * step
        yield part[starts[:, None] + np.arange(CHUNK)]


def train(texts: list[bytes], labels: np.ndarray, filters: int = 12, width: int = 4, epochs: int = 6, seed: int = 3) -> ByteNetwork:
    """Learn a network from labelled texts by gradient steps (Adam) on the log loss.

    Classes weigh the same in total. Without both classes the network gives
    the share of label 1 for every text.
    """
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.1, (width, 256, filters)).astype(np.float32), np.zeros(filters),
                      random.normal(0, 0.5, filters), 0.0)
    good = labels.mean() if len(labels) else 1.0
    if good in (0.0, 1.0):
        net.weights[:] = 0
        net.bias = 30.0 if good else -30.0
        return net
    importance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    state = [[np.zeros_like(x, float), np.zeros_like(x, float)] for x in (net.filters, net.shift, net.weights, np.zeros(1))]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 32)):
            chunks = [np.concatenate(list(chunked(texts[i]))) for i in batch]
            owner = np.repeat(np.arange(len(batch)), [len(c) for c in chunks])
            size = np.bincount(owner)
            chunks = np.concatenate(chunks)
            responses = net.responses(chunks)
            where = responses.argmax(1)
            top = np.take_along_axis(responses, where[:, None], 1)[:, 0] + net.shift
            active = np.maximum(top, 0)
            pooled = np.stack([np.bincount(owner, active[:, f], len(batch)) for f in range(filters)], 1) / size[:, None]
            chance = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30)))
            slope = (chance - labels[batch]) * importance[batch] / len(batch)
            back = (slope / size)[owner][:, None] * net.weights * (top > 0)
            gradient = np.zeros(net.filters.shape)
            for j in range(width):
                np.add.at(gradient[j], (chunks[np.arange(len(chunks))[:, None], where + j], np.arange(filters)), back)
            step += 1
            moves = []
            for (mean, square), g in zip(state, (gradient, back.sum(0), slope @ pooled, np.array([slope.sum()]))):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                moves.append(0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            net.filters -= moves[0].astype(np.float32)
            net.shift -= moves[1]
            net.weights -= moves[2]
            net.bias -= moves[3][0]
    return net


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is kept for measuring and never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 32768) -> ByteNetwork:
    """Train on at most `sample` labelled documents of at most `longest` characters.

    Both bounds limit what the driver holds while it learns; they do not limit
    what is scored. Held-out documents and null labels are left out. The same
    tables give the same sample.
    """
    known = labels.filter(F.col("quality").isNotNull() & ~held_out()).select(F.col("doc_id").alias("_id"), F.col("quality").alias("_good"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "_good").limit(sample)
    texts = docs.select(F.col("doc_id"), text_or_empty().alias("text")).filter(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        F.col("text").cast("binary").alias("text"), F.col("_good").cast("int"), "doc_id").limit(2 * sample).collect()
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    return train([bytes(r[0]) for r in rows], np.array([r[1] for r in rows], float))


def scored(text: Column, net: ByteNetwork) -> Column:
    """The probability of good quality of a text column, over whole texts."""
    ship_with_tasks(__name__)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score(bytes(t)) for t in texts], dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score, by a network learnt from the labelled ones."""
    docs = documents(spark, folder)
    net = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = docs.select("doc_id", held_out().alias("held_out"), scored(F.col("text"), net).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
