"""Toxicity of texts: a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.samples import labelled_sample, learn_all, sigmoid, step
from tablewright.llm.text import plain_words
from tablewright.tables import read_table

#: Rows of the embedding table, numbers in each, and filters of each width.
BUCKETS, DIM, FILTERS = 1 << 15, 8, 8
WIDTHS = (1, 2, 3)
#: Words whose filters are worked out together.
BLOCK = 100_000


def buckets(word: bytes) -> tuple[int, int, int]:
    """Where a word's embedding is found: by the whole word and by how it begins, so
    that inflected forms share what is learnt."""
    return tuple(crc32(x) % (BUCKETS - 1) + 1 for x in (word, word[:4] + b"-", word[:5] + b"-"))


class WordNet:
    """Sums of hashed embeddings, filters over one, two and three words, the maximum of
    each over the whole text, and a probability."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32)
        self.table[0] = 0  # between texts
        self.filters = [rng.normal(0, (w * DIM) ** -0.5, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.bias = np.full(1, -2, np.float32)
        self.seen = [np.zeros_like(w) for w in self.weights]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.table, *self.filters, self.out, self.bias]

    def _pieces(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
        """Texts in pieces that share as many words as a filter needs."""
        more = max(WIDTHS) - 1
        for i, text in enumerate(texts):
            words = plain_words(text)
            for at in range(0, max(1, len(words) - more), BLOCK):
                yield i, words[at:at + BLOCK + more]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each text, read whole; null counts as empty."""
        top = np.full((len(texts), len(self.out)), -np.inf, np.float32)
        held, size = [], 0
        for piece in self._pieces(texts):
            held.append(piece)
            size += len(piece[1])
            if size >= BLOCK:
                self._pool(held, top)
                held, size = [], 0
        if held:
            self._pool(held, top)
        return sigmoid(np.maximum(top, 0) @ self.out + self.bias)

    def _pool(self, pieces: list[tuple[int, list[bytes]]], top: np.ndarray) -> None:
        number: dict[bytes, int] = {}
        words = np.fromiter((number.setdefault(w, len(number) + 1) for _, x in pieces for w in x), np.int64)
        vectors = np.zeros((len(number) + 1, DIM), np.float32)
        if number:
            vectors[1:] = self.table[np.array([buckets(w) for w in number])].sum(axis=1)
        # Blanks after each piece keep filters from reaching into the next one.
        sizes = np.array([len(x) for _, x in pieces])
        pad = max(WIDTHS)
        starts = np.cumsum([0, *(sizes[:-1] + pad)])
        line = np.zeros(sizes.sum() + pad * len(pieces), np.int64)
        line[np.arange(len(words)) + np.repeat(np.arange(len(pieces)) * pad, sizes)] = words
        spans = np.column_stack((starts, starts + sizes + 1)).ravel()[:-1]
        rows = np.array([i for i, _ in pieces])
        for k, filters in enumerate(self.filters):
            given = (vectors @ filters[0])[line]
            for i in range(1, len(filters)):
                given[:-i] += (vectors @ filters[i])[line[i:]]
            np.maximum.at(top[:, k * FILTERS:(k + 1) * FILTERS], rows, np.maximum.reduceat(given, spans)[::2])

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.1,
            seed: int = 7) -> WordNet:
        """Epochs over all texts in small batches, with more epochs over few texts."""
        rng = np.random.default_rng(seed)
        known: dict[bytes, tuple] = {}
        lines = [self._line(x, known) for x in texts]
        steps = max(len(texts) * epochs // batch, 300)
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(steps * batch // max(1, len(texts)) + 1)]) if texts else []
        for at in range(0, steps * batch if texts else 0, batch):
            self._step([lines[i] for i in order[at:at + batch]], labels[order[at:at + batch]], rate)
        return self

    def learn(self, texts: list[bytes], labels: np.ndarray, batch: int = 32, rate: float = 0.1) -> None:
        """One more pass over texts, in their order."""
        known: dict[bytes, tuple] = {}
        for at in range(0, len(texts), batch):
            self._step([self._line(x, known) for x in texts[at:at + batch]], labels[at:at + batch], rate)

    @staticmethod
    def _line(text: bytes, known: dict[bytes, tuple]) -> np.ndarray:
        return np.array([known.get(w) or known.setdefault(w, buckets(w)) for w in plain_words(text)] + [(0, 0, 0)] * 2, np.int32)

    def _step(self, lines: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        seen = self.seen
        sizes = np.array([len(x) for x in lines])
        line = np.concatenate(lines)
        starts = np.cumsum(sizes) - sizes
        vectors = self.table[line].sum(axis=1)
        tops, places = [], []
        for filters in self.filters:
            given = vectors @ filters[0]
            for i in range(1, len(filters)):
                given[:-i] += vectors[i:] @ filters[i]
            ends = np.maximum(starts + sizes - 2, starts + 1)
            places.append(np.array([a + given[a:b].argmax(axis=0) for a, b in zip(starts, ends)]))
            tops.append(np.take_along_axis(given, places[-1], axis=0))
        top = np.maximum(np.hstack(tops), 0)
        slope = ((sigmoid(top @ self.out + self.bias) - labels) / len(labels)).astype(np.float32)
        back = np.where(top > 0, slope[:, None] * self.out, 0)
        rows, parts = [], []
        for k, filters in enumerate(self.filters):
            own, change = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(filters)
            for i in range(len(filters)):
                place = np.minimum(places[k] + i, len(line) - 1)
                change[i] = np.einsum("bfd,bf->df", vectors[place], own)
                rows.append(line[place].reshape(-1, 3))
                parts.append((own[:, :, None] * filters[i].T).reshape(-1, DIM))
            step(filters, seen[k + 1], change, rate)
        step(self.out, seen[-2], top.T @ slope, rate)
        step(self.bias, seen[-1], slope.sum(keepdims=True), rate)
        rows, at = np.unique(np.concatenate(rows).ravel(), return_inverse=True)
        change = np.zeros((len(rows), DIM), np.float32)
        np.add.at(change, at, np.repeat(np.concatenate(parts), 3, axis=0))
        change[rows == 0] = 0
        seen[0][rows] += change * change
        self.table[rows] -= rate * change / np.sqrt(seen[0][rows] + 1e-8)


#: The thresholds to choose from.
STEPS = np.round(np.linspace(0.05, 0.95, 19), 2)


def language_thresholds(scores: np.ndarray, labels: np.ndarray, langs: list[str | None], default: float = 0.3,
                        prior: int = 20, counts: np.ndarray | int = 1) -> dict[str | None, float]:
    """For each language, the score at which fewest texts are misjudged.  ``prior``
    imagined texts on either side of ``default`` keep a language with few examples near
    it.  ``counts`` says how many texts each score stands for."""
    found, langs, counts = {}, np.array(langs, object), np.broadcast_to(counts, len(scores))
    for lang in set(langs):
        own = np.array([x == lang for x in langs])
        wrong = [(((scores[own] >= t) != labels[own]) * counts[own]).sum() + prior * abs(t - default) for t in STEPS]
        found[lang] = float(STEPS[int(np.argmin(wrong))])
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> tuple[WordNet, dict[str | None, float]]:
    """A network fitted to ``labels`` (doc_id, toxic 0 or 1) on all documents that have one,
    read whole, and each language's threshold, found on a fifth of them that the network
    doesn't learn.  The first ``max_rows`` are learnt on the driver; if there are more,
    Spark's tasks go on with all of them."""
    rows = labelled_sample(docs, labels, "toxic", max_rows, "lang")
    texts, marks = [r[0] for r in rows], np.array([r[1] for r in rows], np.float64)
    more = len(rows) == max_rows
    kept = np.array([crc32(str(r[-1]).encode()) % 5 == 0 for r in rows]) if more else np.arange(len(rows)) % 5 == 0
    model = WordNet().fit([x for x, k in zip(texts, kept) if not k], marks[~kept])
    if not more:
        scores = model.score([x for x, k in zip(texts, kept) if k])
        return model, language_thresholds(scores, marks[kept], [r[2] for r, k in zip(rows, kept) if k])
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_all(model, docs, labels.where(~fifth), "toxic")
    judged = (with_toxicity(docs.where("text is not null").where(fifth), model, {})
              .join(labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    reached = F.array_max(F.filter(F.array(*map(F.lit, STEPS.tolist())), lambda t: F.col("toxicity") >= t))
    found = judged.groupBy("lang", "label", F.coalesce(reached, F.lit(0.0)).alias("score")).count().collect()  # 40 rows a language
    scores, marks, counts = (np.array([r[c] for r in found], np.float64) for c in ("score", "label", "count"))
    return model, language_thresholds(scores, marks, [r.lang for r in found], counts=counts)


def with_toxicity(docs: DataFrame, model: WordNet, thresholds: dict[str | None, float], default: float = 0.3) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic from all its
    words, and ``toxic``, whether it reaches the threshold of the document's language
    (``default`` for a language without one).  Null and empty texts are scored alike.
    Columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    least = F.lit(default)
    for lang, threshold in thresholds.items():
        least = F.when(F.col("lang").eqNullSafe(F.lit(lang)), threshold).otherwise(least)
    return (docs.withColumn("toxicity", score.asNondeterministic()(F.col("text").cast("binary")))
            .withColumn("toxic", F.col("toxicity") >= least))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document.  One in four is held out: its label is never learnt."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model, thresholds = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return with_toxicity(docs, model, thresholds).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic")
