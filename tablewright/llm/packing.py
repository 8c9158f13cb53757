"""Packing tokenized documents into training windows of one length with almost no
padding, in one pass with a bounded number of open windows."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.session import checkpoint_dir
from tablewright.tables import read_table

#: How byte-level vocabularies cut a text into parts before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends each document.
END = 1
#: sequence_id: the partition that made the window, shifted by this, plus its number there.
SHIFT = 32
#: Added to the partition for windows made of leftovers.
MERGED = 1 << 28

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of a byte-level BPE tokenizer file, several times faster than the
    file's own library, which only reads texts that hold a special token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [x["content"] for x in spec["added_tokens"]]
        # These vocabularies write bytes as characters: printable ones as themselves,
        # the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted({*range(256)} - {*shown})
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.own = Tokenizer.from_file(path)

    def __call__(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special):
            return np.array(self.own.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=())


class Window:
    def __init__(self):
        self.used, self.pieces = 0, []

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        self.pieces.append((doc, start, ids, total, self.used))
        self.used += len(ids)


def place(docs: Iterator, length: int, n_open: int, gap: int) -> Iterator[Window]:
    """Full windows as they close, then the open ones.  ``docs``: (id, ids).

    Whole windows are cut off long documents first.  The rest goes where it leaves
    least room.  If it fits nowhere, the fullest window closes; where that would pad
    more than ``gap``, the head of the rest fills it up."""
    windows = [Window() for _ in range(n_open)]
    for doc, ids in docs:
        at, total = 0, len(ids)
        while total - at >= length:
            (full := Window()).add(doc, at, ids[at:at + length], total)
            at += length
            yield full
        while at < total:
            left = total - at
            best = max((w for w in windows if w.used + left <= length), key=lambda w: w.used, default=None)
            if best:
                best.add(doc, at, ids[at:], total)
                break
            fullest = max(windows, key=lambda w: w.used)
            room = length - fullest.used
            if room > gap:
                fullest.add(doc, at, ids[at:at + room], total)
                at += room
            windows.remove(fullest)
            windows.append(Window())
            yield fullest
    yield from (w for w in windows if w.used)


def _rows(window: Window, number: int, is_open: bool, keep_ids: bool) -> Iterator[tuple]:
    for doc, start, ids, total, offset in window.pieces:
        raw = np.ascontiguousarray(ids, "<u4").tobytes()
        yield doc, start, len(ids), zlib.crc32(raw), total, number, offset, raw if keep_ids or is_open else None, is_open


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, n_open: int = 32, gap: int = 8,
         merge: int = 64, keep_ids: bool = False) -> DataFrame:
    """Pieces of documents in windows of ``length`` tokens: (doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset), where start counts the document's
    tokens before the piece and offset those before it in its window.  With ``keep_ids``,
    ``ids`` holds the piece's tokens, as little-endian unsigned 32-bit numbers.

    Every document ends with token 1, so null and empty texts are one token; repeated
    rows are packed each time.  A partition keeps ``n_open`` windows open.  Those left
    at its end meet those of about ``merge`` partitions and are cut into full windows;
    what remains there forms windows whose lengths are powers of two, which need no
    padding.  ``tokenizer`` is a byte-level BPE file that every executor can read at
    that path."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    wanted = f"doc_id {key}, {PIECES}, ids binary, is_open boolean"

    def schema_of(table) -> pa.Schema:
        return pa.schema([("doc_id", table.schema.field("doc_id").type), *((x.split()[0], pa.int64()) for x in PIECES.split(", ")),
                          ("ids", pa.binary()), ("is_open", pa.bool_())])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema, out = Encoder(tokenizer), None, []

        def ids() -> Iterator:
            nonlocal schema
            for batch in batches:
                schema = schema or schema_of(batch)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    yield doc, np.append(encode(text.as_py() or ""), np.uint32(END))

        number = TaskContext.get().partitionId() << SHIFT
        for number, window in enumerate(place(ids(), length, n_open, gap), number):
            out += _rows(window, number, length - window.used > gap, keep_ids)
            if len(out) >= 5000:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    def rest(table: pa.Table) -> pa.Table:
        """All leftovers of a group, one after the other, cut at each window's end."""
        schema = schema_of(table)
        number = MERGED + table.column("part")[0].as_py() << SHIFT
        left, out = sum(table.column("length").to_pylist()), []
        window, room = Window(), 0
        for row in table.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
            ids, at = np.frombuffer(row["ids"], "<u4"), 0
            while at < len(ids):
                if not room:
                    out += _rows(window, number, False, keep_ids)
                    number += 1
                    room = length if left >= length else 1 << left.bit_length() - 1
                    left -= room
                    window = Window()
                part = ids[at:at + room]
                window.add(row["doc_id"], row["start"] + at, part, row["doc_tokens"])
                at += len(part)
                room -= len(part)
        out += _rows(window, number, False, keep_ids)
        return pa.Table.from_batches([_batch(out, schema)])

    made = docs.mapInArrow(first, wanted).checkpoint()
    open_ = made.where("is_open").withColumn("part", (F.shiftright("sequence_id", SHIFT) / merge).cast("long"))
    merged = open_.groupBy("part").applyInArrow(rest, wanted)
    return made.where("not is_open").union(merged).drop("is_open", *([] if keep_ids else ["ids"]))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training windows."""
    return pack(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
