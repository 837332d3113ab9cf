"""A byte-level convolutional network that tells good documents from bad ones.

Learned filters slide over the raw bytes of overlapping chunks that cover the
whole document.  Each chunk keeps every filter's strongest response; the mean
and the maximum over the chunks feed one logistic output.  Fitting takes a
bounded sample of labelled documents; scoring runs inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH, CHUNK, STRIDE, BLOCK = 5, 512, 448, 1024


def chunked(text: bytes) -> np.ndarray:
    """Overlapping chunks of a text as rows of bytes, padded with zeros; at least one."""
    n = 1 + max(0, -(-(len(text) - CHUNK) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + CHUNK + WIDTH - 1, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, dtype=np.uint8)[:len(padded)]
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::STRIDE]


@dataclass
class ByteNetwork:
    """filters (byte position, byte value, filter), their biases, and the output's weights and bias."""

    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Filter responses at each position of each chunk."""
        found = self.filters[0][chunks[:, :CHUNK]]
        for k in range(1, WIDTH):
            found += self.filters[k][chunks[:, k:k + CHUNK]]
        return found

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.concatenate([np.maximum(self.responses(chunks[at:at + BLOCK]).max(axis=1) + self.biases, 0)
                               for at in range(0, len(chunks), BLOCK)])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        parts = [chunked(t) for t in texts]
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        pooled = self.pooled(parts[0] if len(parts) == 1 else np.concatenate(parts))
        mean = np.add.reduceat(pooled, starts) / np.array([len(p) for p in parts])[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(pooled, starts)], axis=1)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))


def fit_network(texts: list[bytes], labels: list[int], n_filters: int = 12, steps: int = 500, batch: int = 32,
                chunks_per_text: int = 4, rate: float = 0.02, decay: float = 1e-4, seed: int = 0) -> ByteNetwork:
    """Fit by Adam on log loss. Each step sees some chunks of each text, drawn anew over its whole length."""
    draw, target = np.random.default_rng(seed), np.array(labels, dtype=np.float32)
    share = float(np.clip(target.mean(), 0.01, 0.99)) if len(target) else 0.5
    net = ByteNetwork(draw.normal(0, 0.1, (WIDTH, 256, n_filters)).astype(np.float32), np.zeros(n_filters, np.float32),
                      draw.normal(0, 0.1, 2 * n_filters).astype(np.float32), float(np.log(share / (1 - share))))
    if len(set(labels)) < 2:
        net.weights[:] = 0
        return net
    groups = [np.flatnonzero(target == y) for y in (0, 1)]
    values = [net.filters, net.biases, net.weights, np.array([net.offset], np.float32)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(g, batch // 2) for g in groups])
        weight = np.where(target[rows] == 1, share, 1 - share) * 2  # both classes are drawn equally often
        picked = []
        for r in rows:
            found = chunked(texts[r])
            picked.append(found[draw.choice(len(found), min(len(found), chunks_per_text), replace=False)])
        sizes = np.array([len(p) for p in picked])
        starts, owner, chunks = np.cumsum([0, *sizes])[:-1], np.repeat(np.arange(len(rows)), sizes), np.concatenate(picked)
        answers = net.responses(chunks)
        at = answers.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0] + values[1], 0)
        mean, top = np.add.reduceat(pooled, starts) / sizes[:, None], np.maximum.reduceat(pooled, starts)
        features = np.concatenate([mean, top], axis=1)
        error = (1 / (1 + np.exp(-np.clip(features @ values[2] + values[3][0], -30, 30))) - target[rows]) * weight / len(rows)
        to_mean, to_top = np.split(error[:, None] * values[2][None], 2, axis=1)
        back = to_mean[owner] / sizes[owner][:, None] + to_top[owner] * (pooled == top[owner])
        back *= pooled > 0
        steepest = np.zeros_like(net.filters)
        which = np.broadcast_to(np.arange(n_filters), at.shape)
        for k in range(WIDTH):
            np.add.at(steepest[k], (chunks[np.arange(len(chunks))[:, None], at + k], which), back)
        slopes = [steepest + decay * values[0], back.sum(axis=0), features.T @ error + decay * values[2],
                  np.array([error.sum()])]
        for v, g, a, b in zip(values, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            v -= (rate * min(1, 2 - 2 * step / steps) * (a / (1 - 0.9 ** step))
                  / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    net.offset = float(values[3][0])
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                    sample_rows: int = 3000, longest: int = 100_000) -> tuple[list[bytes], list[int]]:
    """At most ``sample_rows`` labelled texts of up to ``longest`` characters, the same ones on every run."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = (docs.select(F.col(f"`{key}`").alias("id"), body.alias("body")).where(F.length("body") <= longest)
            .join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("labelled", "body", "label").limit(2 * sample_rows)
            .collect())
    rows.sort()
    return [r["body"].encode() for r in rows], [r["label"] for r in rows]


def with_quality_score(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a document is good; null and empty texts are scored as an empty chunk.

    Only the text is looked at.  An existing column ``into`` is replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, size = [], 0
            for value in batch:
                texts.append(value.as_py() or b"")
                size += len(texts[-1])
                if size > 1 << 20:
                    yield pa.array(network.scores(texts).astype(float))
                    texts, size = [], 0
            if texts:
                yield pa.array(network.scores(texts).astype(float))

    return docs.withColumn(into, score(F.col(f"`{text}`").cast("string").cast("binary")))
