"""Benchmark decontamination: one automaton over all word windows of the test items
reads each document once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import plain_words
from tablewright.tables import read_table

#: The words of plain_words in a text as it stands.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = "n_words long, n_hit long, items array<string>, starts array<int>, ends array<int>"


class ItemWindows:
    """All windows of ``size`` consecutive words of test items in one automaton over word
    numbers; an item of fewer words is one window.  It takes about 80 bytes of memory for
    each byte of text."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.numbers: dict[bytes, int] = {}  # from 1; 0 stands for words of no item
        self.machine = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.lengths, self.items = array("I"), []  # by window
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text))
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                window = ids[i:i + size]
                at = self.machine.get(window, -1)
                if at < 0:
                    self.machine.add_word(window, len(self.items))
                    self.lengths.append(len(window))
                    self.items.append([item])
                elif self.items[at][-1] != item:
                    self.items[at].append(item)
        self.machine.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, list[str]]]:
        """First word, number of words and items of every window that occurs."""
        if not words or not self.items:
            return []
        numbers = tuple(map(self.numbers.get, words, repeat(0)))
        return [(end + 1 - self.lengths[at], self.lengths[at], self.items[at]) for end, at in self.machine.iter(numbers)]


def resolve(text: bytes | None, n_words: int, found: list) -> tuple[int, int, list[str], list[int], list[int]]:
    """Words, words inside a window, items found, and the character spans of those
    words in the text as it stands (neighbouring words joined)."""
    if not found:
        return n_words, 0, [], [], []
    steps = np.zeros(n_words + 1, np.int64)
    for start, count, _ in found:
        steps[start] += 1
        steps[start + count] -= 1
    hit = np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    spans = [m.span() for m in WORD.finditer(text.decode())]
    return (n_words, int(hit.sum()), sorted({x for *_, items in found for x in items}),
            [spans[i][0] for i in edges[::2]], [spans[i - 1][1] for i in edges[1::2]])


def find_items(docs: DataFrame, items: DataFrame, size: int = 10, max_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with a column ``found``: n_words, n_hit, items (ids as text) and the
    character spans (starts, ends) of the words that lie in a window of an item.

    Case and punctuation don't matter.  Null and empty texts have no words; repeated
    items count once; items without id or words are never found.  An existing column
    ``found`` is replaced.  The items' texts go to every task.  Up to ``max_bytes`` of them
    form one automaton, built once a task.  For a larger test set, automata of about that
    size take turns over each batch of documents, and only one is in memory at a time."""
    sc = docs.sparkSession.sparkContext
    known = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).distinct()
    n = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_bytes + 1
    parts = [sc.broadcast([(r.item, bytes(r.text)) for r in known.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()])
             for k in range(n)]

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = ItemWindows(parts[0].value, size) if n == 1 else None
        for texts in batches:
            words = [plain_words(x) for x in texts]
            hits = [[] for _ in words]
            for part in parts:
                windows = machine or ItemWindows(part.value, size)
                for own, x in zip(hits, words):
                    own += windows.find(x)
                del windows
            yield pd.DataFrame([resolve(text, len(x), own) for text, x, own in zip(texts, words, hits)],
                               columns=["n_words", "n_hit", "items", "starts", "ends"])

    return docs.withColumn("found", found.asNondeterministic()(F.col("text").cast("binary")))


def without_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any window of an item."""
    return find_items(docs, items, size).where("found.n_hit = 0").select(docs.columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words repeat a benchmark item, and which
    items: n_words, n_hit, n_items, a digest of the item ids, and where the words are."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_items(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.starts", "found.ends")
