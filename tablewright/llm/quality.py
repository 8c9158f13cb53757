"""Text quality from raw bytes: a small convolutional network that reads whole documents
in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.samples import labelled_sample, learn_all, sigmoid, step
from tablewright.tables import read_table

DIM, FILTERS, HIDDEN = 8, 32, 16
#: A filter sees two neighbouring groups of this many bytes.
GROUP = 4
#: Bytes of half a chunk; each chunk shares one half with the next.
HALF = 256
#: Bytes of text whose scores are worked out together.
BLOCK = 1 << 20


def halves(text: bytes | None) -> np.ndarray:
    """The text's bytes in rows of half a chunk, zeros after the end."""
    text = text or b""
    rows = len(text) // HALF + 1  # so at least one zero ends each text
    return np.frombuffer(text.ljust(rows * HALF, b"\0"), np.uint8).reshape(rows, HALF)


class ByteNet:
    """Byte embeddings, filters with max pooling over each chunk, a hidden layer for
    each chunk, then the mean and the maximum over all chunks in one probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.bytes = rng.normal(0, 1, (256, DIM)).astype(np.float32)
        self.near, self.far = draw(GROUP * DIM, FILTERS), draw(GROUP * DIM, FILTERS)
        self.hidden, self.shift = draw(FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32)
        self.out, self.bias = draw(2 * HIDDEN, 1)[:, 0], np.zeros(1, np.float32)
        self.seen = [np.zeros_like(w) for w in self.weights]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.bytes, self.near, self.far, self.hidden, self.shift, self.out, self.bias]

    def _filters(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded groups, and what each filter gives at each group and the next one.
        The last group of a row stands alone."""
        x = self.bytes[rows].reshape(len(rows), HALF // GROUP, GROUP * DIM)
        y = x @ self.near
        y[:, :-1] += x[:, 1:] @ self.far
        return x, y

    def _document(self, pooled: np.ndarray, sizes: np.ndarray) -> tuple:
        """Chunk i joins half i and half i + 1 of its text.  Returns what the gradient
        needs; last the vector of each text."""
        ends = np.cumsum(sizes)
        starts, last = ends - sizes, np.isin(np.arange(len(pooled)), ends - 1)
        following = np.where(last[:, None], -np.inf, np.roll(pooled, -1, axis=0)).astype(np.float32)
        chunks = np.maximum(np.maximum(pooled, following), 0)
        hidden = np.maximum(chunks @ self.hidden + self.shift, 0)
        top = np.maximum.reduceat(hidden, starts)
        return following, chunks, hidden, top, np.hstack((np.add.reduceat(hidden, starts) / sizes[:, None], top))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each text, read whole; null counts as empty."""
        sizes = np.array([len(x or b"") for x in texts])
        out, block = np.empty(len(texts)), np.cumsum(sizes) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                rows = np.concatenate([halves(x) for x in texts[a:b]])
                pooled = np.concatenate([self._filters(rows[i:i + 64])[1].max(axis=1) for i in range(0, len(rows), 64)])
                out[a:b] = sigmoid(self._document(pooled, sizes[a:b] // HALF + 1)[-1] @ self.out + self.bias)
        return out

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 700, batch: int = 48, rate: float = 0.03,
            seed: int = 7) -> ByteNet:
        """Gradient steps on small batches, each with as many texts of either label."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
        if not all(map(len, by_label)):  # one label at most: its share is all there is to learn
            self.out[:] = 0
            self.bias[:] = 4 * np.sign(len(by_label[1]) - len(by_label[0]))
            return self
        for _ in range(steps):
            chosen = np.concatenate([rng.choice(x, batch // 2) for x in by_label])
            self._step([texts[i] for i in chosen], labels[chosen], rate)
        return self

    def learn(self, texts: list[bytes], labels: np.ndarray, batch: int = 48, rate: float = 0.03) -> None:
        """One more pass over texts; those of the rarer label come as often as the others."""
        by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
        if all(map(len, by_label)):  # texts of one label alone would only shift the bias
            order = np.column_stack([np.resize(x, max(map(len, by_label))) for x in by_label]).ravel()
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                self._step([texts[i] for i in chosen], labels[chosen], rate)

    def _step(self, texts: list[bytes], labels: np.ndarray, rate: float) -> None:
        for w, s, g in zip(self.weights, self.seen, self._gradient([halves(x) for x in texts], labels)):
            step(w, s, g, rate)

    def _gradient(self, parts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        rows, sizes = np.concatenate(parts), np.array([len(x) for x in parts])
        x, y = self._filters(rows)
        best = y.argmax(axis=1)
        pooled = np.take_along_axis(y, best[:, None], axis=1)[:, 0]
        following, chunks, hidden, top, doc = self._document(pooled, sizes)
        slope = ((sigmoid(doc @ self.out + self.bias) - labels) / len(labels)).astype(np.float32)
        to_doc = slope[:, None] * self.out
        to_hidden = np.repeat(to_doc[:, :HIDDEN] / sizes[:, None], sizes, axis=0)
        to_hidden += np.repeat(to_doc[:, HIDDEN:], sizes, axis=0) * (hidden == np.repeat(top, sizes, axis=0))
        to_hidden *= hidden > 0
        to_chunks = to_hidden @ self.hidden.T * (chunks > 0)
        own = pooled >= following
        to_pooled = to_chunks * own
        to_pooled[1:] += (to_chunks * ~own)[:-1]
        # Only the group where a filter gave most has a part in the gradient.
        at, groups = np.arange(len(rows))[:, None], rows.reshape(len(rows), -1, GROUP)
        to_bytes, to_filters = np.zeros_like(self.bytes), []
        for filters, place in ((self.near, best), (self.far, best + 1)):
            inside = to_pooled * (place < groups.shape[1])
            place = np.minimum(place, groups.shape[1] - 1)
            to_filters.append(np.einsum("rfd,rf->df", x[at, place], inside, optimize=True))
            codes = groups[at, place].ravel()
            share = inside[:, :, None] * filters.T
            for d in range(DIM):
                to_bytes[:, d] += np.bincount(codes, share[:, :, d::DIM].ravel(), 256)
        return [to_bytes, *to_filters, chunks.T @ to_hidden, to_hidden.sum(axis=0), doc.T @ slope, slope.sum(keepdims=True)]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> ByteNet:
    """A network fitted to ``labels`` (doc_id, quality 0 or 1) on all documents that have
    one, read whole.  The first ``max_rows`` are learnt on the driver; if there are more,
    Spark's tasks go on with all of them."""
    rows = labelled_sample(docs, labels, "quality", max_rows)
    model = ByteNet().fit([r[0] for r in rows], np.array([r[1] for r in rows]))
    return learn_all(model, docs, labels, "quality") if len(rows) == max_rows else model


def with_quality(docs: DataFrame, model: ByteNet) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a text is good, from all its
    bytes.  Null and empty texts are scored alike.  A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("quality_score", score.asNondeterministic()(F.col("text").cast("binary")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` whose quality score is at least ``least``."""
    return with_quality(docs, fit_quality(docs, labels)).where(F.col("quality_score") >= least).select(docs.columns)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document.  One in five is held out: its label is never learnt."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
