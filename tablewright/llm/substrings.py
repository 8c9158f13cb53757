"""Passages that repeat across documents, found by content-defined chunks: a gear rolling
hash cuts wherever the same bytes stand, so that insertions shift no later cut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablewright.tables import read_table

#: One random number for each byte value.
GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)
#: Bytes that the rolling hash looks back on.
MEMORY = 16
#: A cut has the smallest hash this far to either side; chunks are longer than this.
REACH = 24


def cuts(text: bytes) -> np.ndarray:
    """Places where chunks begin, and the end.  Each depends on nothing but the bytes
    around it: ``MEMORY`` + ``REACH`` before and ``REACH`` after."""
    h = GEAR[np.frombuffer(text, np.uint8)]
    width = 1
    while width < MEMORY:  # the sum of gears, each shifted once more than the next
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    if len(h) <= 2 * REACH + 1:
        return np.array([0, len(text)])
    least, width, span = h, 1, 2 * REACH + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(h) - span + 1], least[span - width:])
    found = np.flatnonzero(h[REACH:-REACH] == least) + REACH
    found = found[np.diff(found, prepend=-REACH) > REACH]  # of equal hashes close by, the first
    return np.concatenate(([0], found, [len(text)]))


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, length, digest) of every chunk, places in bytes of UTF-8."""
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows, starts, sizes, digests = batch.slice(at, 200), [], [], [], []
                for i, text in enumerate(part.column("text")):
                    text = text.as_py() or b""
                    places = cuts(text) if text else np.zeros(1, np.int64)
                    rows.append(np.full(len(places) - 1, i))
                    starts.append(places[:-1])
                    sizes.append(np.diff(places))
                    ends = places.tolist()
                    digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(starts), pa.int32()),
                     pa.array(np.concatenate(sizes), pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "start", "length", "digest"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, length int, digest binary")


def repeated_passages(docs: DataFrame, least: int = 100) -> DataFrame:
    """Passages made of chunks that occur more than once: (doc_id, start, length, copies,
    kept), places in bytes of UTF-8.

    Neighbouring repeated chunks of one text are joined; where they come to under
    ``least`` bytes, they are left out.  ``copies`` is the largest number of times a chunk of it occurs.  The
    first occurrence by doc_id and place is ``kept``: only passages without a kept chunk
    can go without loss, so a passage is cut where kept chunks begin or end.  Null and
    empty texts have no passages; a row repeated in full repeats all of its text, in
    copies of one place, which are reported once.

    Chunks are counted before the shuffle.  They are cut a second time for the join,
    which costs less than storing them."""
    seen = (chunks(docs).groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
            .where("copies > 1"))
    line = W.partitionBy("doc_id").orderBy("start")
    places = (chunks(docs).join(seen, "digest").withColumn("last", F.lag("start").over(line))
              .where("last is null or last != start"))  # else another copy of the row
    again = F.row_number().over(W.partitionBy("doc_id", "digest").orderBy("start")) > 1
    kept = F.col("doc_id").eqNullSafe(F.col("first_doc")) & ~again
    follows = F.lag(F.col("start") + F.col("length")).over(line) == F.col("start")
    alike = F.lag("kept").over(line) == F.col("kept")
    return (places.withColumn("kept", kept)
            .withColumns({"apart": F.when(follows, 0).otherwise(1), "begins": F.when(follows & alike, 0).otherwise(1)})
            .withColumns({"run": F.sum("apart").over(line), "passage": F.sum("begins").over(line)})
            .withColumn("whole", F.sum("length").over(W.partitionBy("doc_id", "run")))
            .where(F.col("whole") >= least)
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.sum("length").cast("int").alias("length"), F.max("copies").alias("copies"), F.first("kept").alias("kept"))
            .drop("passage"))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents repeat passages of other documents or of their own."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))
