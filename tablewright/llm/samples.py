"""Training classifiers on labelled texts: a first model from a bounded number of them on
the driver, then every partition goes on with all of its own."""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, *extra: str) -> list:
    """At most ``max_rows`` rows (whole text as bytes, label, extra columns, doc_id) of
    documents with a label, always the same ones: those whose hashed doc_id is smallest.
    Rows without text, id or label are left out."""
    chosen = (labels.where(f"doc_id is not null and {label} is not null").select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    rows = (docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"), *extra)
            .join(F.broadcast(chosen), "doc_id")  # at most max_rows small rows
            .orderBy(F.xxhash64("doc_id"), "label", "text").limit(max_rows).select("text", "label", *extra, "doc_id"))
    return sorted((tuple(r) for r in rows.collect()), key=lambda r: (r[-1], r[0], r[1]))


def learn_all(model, docs: DataFrame, labels: DataFrame, label: str):
    """``model`` after one more pass over every document with a label.  Each partition
    goes on from the same model with its own rows, and each weight moves by the mean of
    the moves made to it, so that a word seen in one partition only is learnt in full.

    A model has ``weights``, a list of arrays, and ``learn(texts, labels)``."""
    rows = (docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(labels.where(f"{label} is not null").select("doc_id", F.col(label).cast("int").alias("label"))
                  .hint("merge"), "doc_id")  # labels grow with the documents; a task's rows don't depend on the files' layout
            .select("text", "label"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = deepcopy(shared.value), 0
        for batch in batches:
            own.learn(batch.column("text").to_pylist(), batch.column("label").to_numpy())
            n += batch.num_rows
        if n:
            moves = np.concatenate([(a - b).ravel() for a, b in zip(own.weights, shared.value.weights)])
            yield pa.RecordBatch.from_pydict({"n": [n], "moves": [moves.astype("<f4").tobytes()]})

    def add(total: tuple, row) -> tuple:
        moves = np.frombuffer(row.moves, "<f4")
        return total[0] + row.n * moves.astype(np.float64), total[1] + row.n * (moves != 0)

    moved, by = (rows.mapInArrow(learn, "n long, moves binary").rdd
                 .treeAggregate((0.0, 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1])))
    model, at = deepcopy(model), 0
    mean = np.broadcast_to(moved / np.maximum(by, 1), sum(w.size for w in model.weights))
    for w in model.weights:
        w += mean[at:at + w.size].reshape(w.shape).astype(w.dtype)
        at += w.size
    return model


def step(weights: np.ndarray, seen: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """One Adagrad step in place; ``seen`` sums the squared gradients so far."""
    seen += gradient * gradient
    weights -= rate * gradient / np.sqrt(seen + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
