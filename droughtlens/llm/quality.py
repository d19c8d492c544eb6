"""Text quality from random-indexing word vectors and a small network.

Every word owns a fixed sparse random vector. A word's meaning vector is the sum of the
random vectors of its neighbours over the whole corpus, so words used alike end up alike.
A document is pooled from its words' vectors; a two-layer network turns the pooled
features into the probability of good quality, calibrated by a temperature.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droughtlens.llm.rows import map_texts, text_slices

# Words are hashed into this many rows of the vector table.
BUCKETS = 1 << 14
DIMENSIONS = 32
# Labelled documents that the network is fitted on, at most, and its size.
TRAINING_ROWS = 20_000
HIDDEN = 32

# Words and runs of signs, in their own case: shouting and stray signs tell quality.
TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class Buckets(dict):
    """Bucket of each word, remembered for words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket


def tokenized(texts: list[str], buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of all texts, and where each text ends."""
    words = [list(map(buckets.__getitem__, TOKENS.findall(x))) for x in texts]
    return np.array([b for x in words for b in x], np.int64), np.cumsum([len(x) for x in words])


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each bucket's random vector."""
    draw = np.random.default_rng(11)
    return draw.integers(0, DIMENSIONS, (2, BUCKETS)), draw.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit meaning vectors of all buckets, from every word of every document.

    Each task sums what its documents add; the sums meet in one aggregate per bucket.
    The result has a fixed size (2 MB), whatever the corpus.
    """
    columns = [f"d{k}" for k in range(DIMENSIONS)]

    def run(batches):
        (places, signs), buckets = random_index(), Buckets()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                found, ends = tokenized([x or "" for x in batch.column(0)[start:stop].to_pylist()], buckets)
                if len(found) < 2:
                    continue
                together = np.ones(len(found) - 1, bool)
                together[ends[(ends > 0) & (ends < len(found))] - 1] = False  # no neighbours across documents
                a, b = found[:-1][together], found[1:][together]
                for word, near in ((a, b), (b, a)):
                    for place, sign in zip(places, signs, strict=True):
                        total += np.bincount(word * DIMENSIONS + place[near], sign[near], len(total))
        table = total.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *(pa.array(table[used, k]) for k in range(DIMENSIONS))],
            names=["bucket", *columns])

    schema = "bucket int, " + ", ".join(f"{c} long" for c in columns)
    summed = docs.select(text).mapInArrow(run, schema).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns])
    rows = np.array([tuple(r) for r in summed.collect()], float).reshape(-1, DIMENSIONS + 1)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[rows[:, 0].astype(int)] = rows[:, 1:] / np.maximum(np.linalg.norm(rows[:, 1:], axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(texts: list[str], vectors: np.ndarray, buckets: Buckets) -> np.ndarray:
    """Features of each text: mean and spread of its word vectors, and how alike neighbours are."""
    found, ends = tokenized(texts, buckets)
    out = np.zeros((len(texts), 3 * DIMENSIONS + 1), np.float32)
    start = 0
    for k, end in enumerate(ends.tolist()):
        if end > start:
            v = vectors[found[start:end]]
            mean = v.mean(axis=0)
            out[k, :DIMENSIONS] = mean
            out[k, DIMENSIONS:2 * DIMENSIONS] = np.einsum("ij,ij->j", v, v) / len(v) - mean**2
            out[k, 2 * DIMENSIONS:-1] = np.einsum("ij,ij->j", v[1:], v[:-1]) / max(1, len(v) - 1)
            out[k, -1] = np.log1p(end - start)
        start = end
    return out


@dataclass
class Network:
    """One hidden layer, standardised inputs and a temperature on the output."""

    center: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.center) / self.scale, -8, 8)
        return np.tanh(np.column_stack([z, np.ones(len(z))]) @ self.first)

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = self.hidden(x)
        return np.column_stack([h, np.ones(len(h))]) @ self.second

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 3) -> Network:
    """Fit on four fifths of the rows by Adam; choose the temperature on the rest.

    Without any row every score is 0.5; with one class only, scores lean to that class.
    """
    draw, width = np.random.default_rng(seed), x.shape[1]
    net = Network(np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    if not len(y):
        return net
    order = draw.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    net.center, net.scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
    net.first = draw.normal(0, width**-0.5, (width + 1, HIDDEN))
    moments = [np.zeros_like(w) for w in (net.first, net.second) for _ in range(2)]
    step = 0
    z = np.column_stack([np.clip((x - net.center) / net.scale, -8, 8), np.ones(len(x))])
    for _ in range(epochs):
        for part in np.array_split(draw.permutation(used), -(-len(used) // 128)):
            step += 1
            h = np.tanh(z[part] @ net.first)
            wide = np.column_stack([h, np.ones(len(h))])
            error = (1 / (1 + np.exp(-np.clip(wide @ net.second, -500, 500))) - y[part]) / len(part)
            slopes = (z[part].T @ (np.outer(error, net.second[:-1]) * (1 - h**2)) + 1e-4 * net.first,
                      wide.T @ error + 1e-4 * net.second)
            for k, (weights, slope) in enumerate(zip((net.first, net.second), slopes, strict=True)):
                m, v = moments[2 * k], moments[2 * k + 1]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weights -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        raw = net.logits(x[held])
        signed = np.where(y[held] > 0, -raw, raw)
        grid = np.geomspace(0.25, 8, 60)
        net.temperature = float(grid[np.argmin([np.logaddexp(0, signed / t).mean() for t in grid])])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str = "doc_id", text: str = "text",
                label: str = "quality", training_rows: int = TRAINING_ROWS) -> Network:
    """Network fitted on up to ``training_rows`` labelled documents, picked by a hash of their key."""
    picked = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64(key), key).limit(training_rows)
    )
    sample = docs.select(key, text).join(picked, key).select(text, "_label")
    held = docs.sparkSession.sparkContext.broadcast(vectors)

    def make():
        buckets = Buckets()
        return lambda texts: {"_features": pooled(texts, held.value, buckets).tolist()}

    rows = map_texts(sample, text, make, "_features array<float>").select("_features", "_label").toArrow()
    x = np.array(rows.column("_features").to_pylist(), float).reshape(-1, 3 * DIMENSIONS + 1)
    y = rows.column("_label").to_numpy().astype(float)
    order = np.lexsort([*x.T[:4], y])  # rows come in any order; the fit must not depend on it
    return fit_network(x[order], y[order])


def with_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is of good quality.

    Only the texts are read for a score. Null and empty texts are scored like any other,
    as texts without words. Repeated rows get equal scores.
    """
    vectors = word_vectors(docs, text)
    net = fit_quality(docs, labels, vectors, key, text, label, training_rows)
    held = docs.sparkSession.sparkContext.broadcast((vectors, net))

    def make():
        (table, network), buckets = held.value, Buckets()
        return lambda texts: {"score": network.scores(pooled(texts, table, buckets))}

    return map_texts(docs, text, make, "score double")


def held_out(key: str = "doc_id") -> Column:
    """Every third document by checksum of its key is kept from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document, learnt from the labels that are not held out."""
    scored = with_quality(docs.select("doc_id", "text"), labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
