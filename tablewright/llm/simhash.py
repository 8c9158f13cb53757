"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked exactly at a
small bit distance by comparing tiles of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.graph import connected_components
from tablewright.llm.text import lower_words
from tablewright.session import checkpoint_dir
from tablewright.tables import read_table

SEED = 42
#: Bits of each of the four parts whose population counts name a tile.
PART = 16
#: Fingerprints of one tile that are held against the others at a time.
TILE_ROWS = 4096


def simhash(text: bytes | None, size: int) -> int:
    """Bit i is set if it is set in over half of the shingle hashes.  A text of fewer
    words is one shingle; no words give zero."""
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(x), SEED) for x in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[at:at + 255 * 256].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in range(0, len(bits), 255):  # a byte holds the count of 255 rows
            ones += bits[part:part + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, size) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def _links(held: np.ndarray, ids: np.ndarray, other: np.ndarray, other_ids: np.ndarray,
           distance: int) -> Iterator[np.ndarray]:
    """Edges that connect all fingerprints within the distance, not all such pairs:
    each block of rows links every column to its first row and that row to the others."""
    for at in range(0, len(held), 256):
        near = np.bitwise_count(held[at:at + 256, None] ^ other[None, :]) <= distance
        row, col = np.nonzero(near)
        if not len(row):
            continue
        found, first = np.unique(col, return_index=True)
        lead = np.empty(len(other), np.int64)
        lead[found] = row[first]
        yield np.column_stack((other_ids[found], ids[at + row[first]]))
        rows = np.unique(row * 256 + lead[col])
        yield np.column_stack((ids[at + rows // 256], ids[at + rows % 256]))


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (a, b) between ids that connect all fingerprints at most ``distance``
    bits apart.  ``prints``: (print, id), each fingerprint once.

    The population counts of a fingerprint's four parts name its tile.  A differing
    bit changes one count by one, so tiles whose counts differ by more than the
    distance in all are never brought together; the others are compared bit by bit.
    Large tiles are held in slices, which every partner visits."""
    parts = 64 // PART
    counts = [F.bit_count(F.shiftrightunsigned("print", PART * i).bitwiseAND((1 << PART) - 1)) for i in range(parts)]
    base = PART + 1 + 2 * distance  # room for counts below 0 and above PART
    moves = [m for m in product(range(-distance, distance + 1), repeat=parts) if sum(map(abs, m)) <= distance]
    steps = sorted({sum(x * base**i for i, x in enumerate(m)) for m in moves})
    tile = sum(((c + distance) * base**i for i, c in enumerate(counts)), F.lit(0))
    prints = prints.where("id is not null").select("print", "id", tile.cast("int").alias("tile"))
    # At most 17^4 tiles, whatever the number of fingerprints.
    slices = F.broadcast(prints.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("slices")))
    home = prints.join(slices, "tile").select(
        "tile", F.pmod(F.xxhash64("print"), "slices").cast("int").alias("slice"), F.lit(0).alias("visits"), "print", "id")
    visits = (prints.select(F.explode(F.array(*(F.col("tile") + s for s in steps if s >= 0))).alias("to"), "tile", "print", "id")
              .join(slices.withColumnRenamed("tile", "to"), "to")
              .where("to != tile or slices > 1")
              .select(F.col("to").alias("tile"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                      F.lit(1).alias("visits"), "print", "id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, ids = None, [], []
        for batch in batches:
            keys = batch["tile"].to_numpy(np.int64) << 32 | batch["slice"].to_numpy(np.int64) << 1 | batch["visits"].to_numpy(np.int64)
            prints_, ids_ = batch["print"].to_numpy().view(np.uint64), batch["id"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                now, new, new_ids = keys[a] >> 1, prints_[a:b], ids_[a:b]
                if now != key:
                    key, held, ids = now, new[:0], ids_[:0]
                if not keys[a] & 1:
                    held, ids = np.concatenate((held, new)), np.concatenate((ids, new_ids))
                out += _links(held, ids, new, new_ids, distance)
            links = np.concatenate(out) if out else np.empty((0, 2), np.int64)
            links = links[links[:, 0] != links[:, 1]]
            yield pd.DataFrame({"a": links.max(axis=1), "b": links.min(axis=1)}).drop_duplicates()

    return (home.union(visits).repartition("tile", "slice").sortWithinPartitions("tile", "slice", "visits")
            .mapInPandas(compare, "a long, b long").distinct())


def linked_prints(rows: DataFrame, distance: int) -> DataFrame:
    """(print, component, component_id) for each fingerprint of ``rows`` (doc_id, print):
    its component, named by one of its fingerprints, and the smallest doc_id in that."""
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(near_links(prints.select("print", F.col("print").alias("id")), distance))
    found = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("component"))
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(smallest, "component").select("print", "component", "component_id")


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, print, component_id) for each row of ``docs``: documents whose
    fingerprints are linked, directly or through others, share the smallest doc_id.

    Null and empty texts have fingerprint zero and are linked like any other; rows
    repeated in full stay repeated, and different texts with one doc_id are told apart.
    The component is null if none of its rows has a doc_id."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), size).alias("print")).checkpoint()
    return rows.join(linked_prints(rows, distance), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays, one with the
    smallest doc_id, whether ids are missing or repeated."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), fingerprint(F.col("text"), size).alias("print"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    keys = rows.select("doc.doc_id", "print", "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    chosen = keys.join(linked_prints(keys, distance), "print").groupBy("component").agg(first.alias("first")).select("first.row")
    return rows.join(chosen, "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
