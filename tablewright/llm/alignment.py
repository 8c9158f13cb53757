"""How two tokenizers cut the same text, token against token.

No token of either reaches over a blank between two words, so a text is cut there into
windows, each read by the tokenizers as it would be within the text.  The same windows come
back throughout a corpus, so each is tokenised and aligned once and remembered."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.packing import Encoder
from tablewright.session import checkpoint_dir
from tablewright.tables import read_table

#: A blank where no token of one part depends on the other.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Token ids that the remembered windows may hold together before they are forgotten.
REMEMBERED = 6_000_000
#: Tokens from which a window keeps counts of its links.
MANY_TOKENS = 128
#: Bytes of alignments that a task gathers before it hands them on.
BATCH = 4 << 20
#: Rows of the pair table that are sent to every executor (16 bytes each); a larger one is joined by shuffle.
BROADCAST_ROWS = 4_000_000


class ByteLevel:
    """A byte-level BPE file.  It reads a text with a blank before it."""

    by_word = True

    def __init__(self, path: str):
        self.encoding = Encoder(path).fast
        self.tokens = [b""] * self.encoding.n_vocab
        for word, i in self.encoding._mergeable_ranks.items():
            self.tokens[i] = word

    def __call__(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)

    def each(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + x) for x in texts]


class Pieces:
    """A sentence-piece model, which puts the blank there by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = [bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode()
                       for i, x in enumerate(names)]
        # Merge ranks are whole numbers.  Models with probabilities weigh a text as a whole.
        self.by_word = (all(self.model.get_score(i).is_integer() for i in range(len(names)))
                        and not any(b" " in x.lstrip(b" ") for x in self.tokens))

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)

    def each(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def tokenizer(path: str) -> ByteLevel | Pieces:
    return (ByteLevel if path.endswith(".json") else Pieces)(path)


class Windows(dict):
    """What is known of each window: tokens of both, groups, the groups as text, and the
    linked pairs with repeats; None if a tokenizer alters it.  Of very many links only
    counts are kept."""

    def __init__(self, first: ByteLevel | Pieces, second: ByteLevel | Pieces):
        super().__init__()
        self.encoders, self.tokens = (first, second), (first.tokens, second.tokens)
        self.held, self.counted = 0, {}

    def learn(self, windows: list[str]) -> None:
        first, second = self.encoders
        for window, a, b in zip(windows, first.each(windows), second.each(windows)):
            self.held += len(a) + len(b)
            self[window] = self._align(window, a, b)

    def _align(self, window: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        (own, other), width = self.tokens, len(self.tokens[1])
        words, others = [own[x] for x in a], [other[y] for y in b]
        if not b"".join(words) == b"".join(others) == b" " + window.encode():
            return None
        if words == others:  # cut alike: each token is a group with its counterpart
            groups, text = len(a), ";".join([f"{x}|{y}" for x, y in zip(a, b)])
            pairs = array("q", [x * width + y for x, y in zip(a, b)]).tobytes()
        else:
            cut = self._cut(a, b, words, others)
            groups, text = len(cut), ";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in cut])
            if len(a) + len(b) < MANY_TOKENS:
                pairs = array("q", [x * width + y for xs, ys in cut for x in xs for y in ys]).tobytes()
            else:
                pairs = b""
                self.counted[window] = links = Counter()
                for xs, ys in cut:
                    for (x, n), (y, m) in product(Counter(xs).items(), Counter(ys).items()):
                        links[x * width + y] += n * m
        return len(a), len(b), groups, text, pairs

    @staticmethod
    def _cut(a: list[int], b: list[int], words: list[bytes], others: list[bytes]) -> list[tuple[list[int], list[int]]]:
        """Groups between shared ends: the side that is behind takes its next token."""
        groups = []
        i = k = from_i = from_k = ahead = 0
        while i < len(a) or k < len(b):
            if ahead <= 0:
                ahead += len(words[i])
                i += 1
            else:
                ahead -= len(others[k])
                k += 1
            if not ahead:
                groups.append((a[from_i:i], b[from_k:k]))
                from_i, from_k = i, k
        return groups


class Aligner:
    def __init__(self, first: ByteLevel | Pieces, second: ByteLevel | Pieces):
        self.by_word = first.by_word and second.by_word
        self.windows = Windows(first, second)

    def __call__(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both, groups, links, the groups as text, each linked pair and how
        often it is linked, most frequent pairs first."""
        none = 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return none
        if self.windows.held > REMEMBERED:
            self.windows = Windows(*self.windows.encoders)
        w = self.windows
        windows = BETWEEN_WORDS.split(text) if self.by_word else [text]
        if new := [x for x in dict.fromkeys(windows) if x not in w]:
            w.learn(new)
        found = [w[x] for x in windows]
        if None in found:
            return none  # one of them changed the text, so places in it can't be compared
        n_a, n_b, groups, texts, linked = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(linked), np.int64), return_counts=True)
        if w.counted:
            links = Counter(dict(zip(pairs.tolist(), times.tolist())))
            for x in filter(w.counted.__contains__, windows):
                links.update(w.counted[x])
            pairs, times = (np.fromiter(x, np.int64, len(links)) for x in (links, links.values()))
        order = np.argsort(-times, kind="stable")
        return sum(n_a), sum(n_b), sum(groups), int(times.sum()), ";".join(texts), pairs[order], times[order]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), kind))


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) for each row of ``docs``.

    ``first`` and ``second`` are tokenizer files, byte-level BPE (.json) or sentence-piece,
    that every executor can read at that path.  Tokens whose bytes lie between the same
    two shared ends form a group, written as ``a1,a2|b1``; groups are joined by ``;``.
    Every token of the first in a group is linked to every one of the second.  ``pairs``
    holds each linked pair of ids once, as first id * size of the second vocabulary +
    second id, and ``times`` how often it is linked; pairs past the end of ``times`` are
    linked once.  Null and empty texts have no tokens, and neither have texts that one of
    the tokenizers alters.  Repeated rows are aligned each time."""
    docs = docs.select("doc_id", "text")
    small = len(tokenizer(first).tokens) * len(tokenizer(second).tokens) < 2**31
    key, pair = docs.schema["doc_id"].dataType.simpleString(), "int" if small else "long"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer(first), tokenizer(second))
        for batch in batches:
            ids, start, size, rows = batch.column("doc_id"), 0, 0, []
            for at, text in enumerate(batch.column("text"), 1):
                rows.append(aligner(text.as_py()))
                size += len(rows[-1][4]) + 8 * len(rows[-1][5])
                if size > BATCH or at == len(batch):
                    *counts, groups, pairs, times = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(start, at - start), *(pa.array(x, pa.int64()) for x in counts), pa.array(groups, pa.string()),
                         _lists(pairs, pa.int32() if small else pa.int64()), _lists([x[x > 1] for x in times], pa.int32())],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                    start, size, rows = at, 0, []

    return docs.mapInArrow(align, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  f"pairs array<{pair}>, times array<int>")


def pair_support(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, documents, best) over the whole corpus: how many rows link the pair, and
    whether no other pair of its first id is linked in more.  ``width`` is the size of the
    second vocabulary."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("token", F.floor(F.col("pair") / width)).checkpoint()
    most = counts.groupBy("token").agg(F.max("documents").alias("most"))
    return counts.join(most, "token").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the tokens of a byte-level and a sentence-piece vocabulary match in every
    document: groups and links, how many links are their first token's most usual one in
    the corpus (n_best), and the corpus-wide support of all links (count_sum)."""
    checkpoint_dir(spark)
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = (align_tokens(read_table(spark, sf_dir, "documents"), first, second)
               .select(F.monotonically_increasing_id().alias("row"), *counts, digest.alias("groups_sha256"), "pairs", "times").checkpoint())
    support = pair_support(aligned, len(tokenizer(second).tokens)).checkpoint()
    if support.count() <= BROADCAST_ROWS:
        support = F.broadcast(support)
    times = F.coalesce(F.get("times", F.col("at")), F.lit(1)).cast("long")
    links = (aligned.select("row", "times", F.posexplode("pairs").alias("at", "pair")).select("row", "pair", times.alias("times"))
             .join(support, "pair").groupBy("row")
             .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return aligned.join(links, "row", "left").select(
        *counts, *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")), "groups_sha256")
