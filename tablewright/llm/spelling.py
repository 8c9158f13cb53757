"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

One edit changes at most two letter counts by one each.  So the near words of a word lie
close to it in a k-d tree over letter counts, one tree for each word length; the order of
the letters is looked at only for those."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.kdtree import Tree
from tablewright.session import checkpoint_dir

RUNS = r"([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Counted letters; letters whose code points are equal modulo this share a count.
LETTERS = 32
#: Words of one length that a task searches in one tree; more are divided among cells.
CELL = 50_000
#: Words by which the borders of the cells are chosen.  They decide where a word is looked for, not what is found.
SAMPLE = 200_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run) for every run of Latin letters in the texts, A-Z lower-cased."""
    plain = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit(RUNS), F.lit(1))).alias("run"))


def code_points(words: list[str]) -> np.ndarray:
    """One row for each word of one length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), LETTERS), np.int16 if points.shape[1] < 1 << 14 else np.int32)
    rows = np.arange(len(points))
    for column in points.T:
        out[rows, column % LETTERS] += 1
    return out


def one_edit(short: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the rows differ by exactly one replaced code point or, where ``other``
    is longer by one, by one inserted."""
    if short.shape[1] == other.shape[1]:
        return (short != other).sum(axis=1) == 1
    same_head = np.cumprod(short == other[:, :-1], axis=1).sum(axis=1)
    same_tail = np.cumprod((short == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_head + same_tail >= short.shape[1]


def _cells(words: DataFrame) -> dict[int, Tree]:
    """For each length with over ``CELL`` words, a tree whose leaves are its cells."""
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    large = {length for length, n in sizes.items() if n > CELL}
    if not large:
        return {}
    rows = (words.where(F.length("word").isin(large)).select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect())
    trees = {}
    for length in large:
        known = [r.word for r in rows if len(r.word) == length]
        if known:
            counts = letter_counts(code_points(known))
            trees[length] = Tree(counts, max(1, CELL * len(known) // sizes[length]), fills=True)
    return trees


def _routes(tree: Tree | None, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the rows that may have a neighbour within ``radius`` in it."""
    return tree.leaves(counts, radius) if tree else iter([(0, np.arange(len(counts)))])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n; each word once) that
    differ by exactly one inserted, deleted or replaced code point, in both directions."""
    cells = words.sparkSession.sparkContext.broadcast(_cells(words))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every word at home in a tree of its own length, and as a visitor in all cells
        of that length and the next that may hold a near word."""
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(code_points(part["word"].tolist()))
                names, often = part["word"].to_numpy(object), part["n"].to_numpy()
                for to, radius, home in ((length, 0, True), (length, 2, False), (length + 1, 1, False)):
                    for cell, rows in _routes(cells.value.get(to), counts, radius):
                        yield pd.DataFrame({"word": names[rows], "n": often[rows], "length": to, "cell": cell, "home": home})

    def search(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        length = keys[0]
        home, found = group[group["home"]], [(np.empty(0, object), np.empty(0, object), np.empty(0, np.int64))]
        if len(home):
            points = code_points(home["word"].tolist())
            tree = Tree(letter_counts(points))
            names, often = home["word"].to_numpy(object), home["n"].to_numpy()
            for size, guests in group[~group["home"]].groupby(group["word"].str.len()):
                own = code_points(guests["word"].tolist())
                for q, p in tree.near(letter_counts(own), 2 if size == length else 1):
                    good = one_edit(own[q], points[p])
                    (word, n), b = (guests[x].to_numpy(kind)[q[good]] for x, kind in (("word", object), ("n", np.int64))), p[good]
                    found.append((word, names[b], often[b]))
                    if size != length:  # pairs of one length are met from both sides
                        found.append((names[b], word, n))
        return pd.DataFrame({name: pd.Series(np.concatenate(x), dtype=x[0].dtype) for name, x in zip(("word", "near", "near_n"), zip(*found))})

    return (words.select("word", "n").mapInPandas(route, "word string, n long, length int, cell long, home boolean")
            .groupBy("length", "cell").applyInPandas(search, "word string, near string, near_n long"))


def spelling_groups(runs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct ``run`` of at least
    ``least_length`` code points that occurs ``least_count`` times.

    A word's form is its most frequent near word (ties: the first in code-point order),
    if that is at least ``ratio`` times as frequent.  The root is where following the
    forms ends, the word itself if it has none.  Null runs are no words."""
    checkpoint_dir(runs.sparkSession)
    words = (runs.where(F.length("run") >= least_length).groupBy(F.col("run").alias("word"))
             .agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint())
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.n") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.n")).alias("form_n")).checkpoint()
    # Counts at least double along the forms, so steps that double end after a few rounds.
    roots, left = forms.select("word", F.coalesce("form", "word").alias("root")), True
    while left:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(on, "root").select("word", "next", (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        left = bool(further.where("moved").take(1))
        roots = further.select("word", F.col("next").alias("root"))
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
