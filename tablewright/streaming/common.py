"""Reading a landing folder as a stream and draining it into a sink."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import delete_path, file_names, path_exists


def read_landing(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def maintain(stream: DataFrame, sink: str, checkpoint: str, name: str, merge: Callable[[], None],
             every: str | None = None) -> None:
    """Append a stream to a Parquet sink with exactly-once commits, and ``merge`` what each
    micro-batch committed while the stream goes on, so that the tables that follow from the
    sink are kept current.  Ends when everything available is processed; with ``every``,
    such as '10 seconds', it looks for new rows that often until it is stopped."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint).queryName(name)
             .trigger(**({"processingTime": every} if every else {"availableNow": True})).start())
    try:
        while not query.awaitTermination(1):
            merge()
    finally:
        query.stop()
    merge()


LISTED = "state int, file string, layers array<int>"


def stored_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables under ``root`` as last brought up to date; none before the first time.
    Tables kept in layers come as the rows of all layers."""
    if not path_exists(spark, root + "/merged"):
        return {}
    last = spark.read.schema(LISTED).parquet(root + "/merged").orderBy(F.desc("state")).first()
    return _layers(spark, root, names, last.layers or [last.state])


def _layers(spark: SparkSession, root: str, names: list[str], states: list[int]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(*(f"{root}/state-{n}/{name}" for n in states)) for name in names} if states else {}


def _committed(spark: SparkSession, sink: str) -> list[list[str]]:
    """The files of each micro-batch that the sink has committed, in order."""
    if not file_names(spark, sink + "/_spark_metadata"):
        return []
    # Spark's table readers pass over this folder, so its few lines are read as plain files.
    log = {int(os.path.basename(name).removesuffix(".compact")): text.splitlines()[1:]
           for name, text in spark.sparkContext.wholeTextFiles(sink + "/_spark_metadata/*").collect()}
    seen, batches = set(), []
    for _, lines in sorted(log.items()):
        batches.append([p for p in (json.loads(line)["path"] for line in lines) if p not in seen])
        seen.update(batches[-1])
    return batches


def merge_new_rows(spark: SparkSession, sink: str, schema: T.StructType, root: str, names: list[str],
                   merge: Callable[[dict[str, DataFrame], DataFrame, DataFrame], dict[str, DataFrame]],
                   layered: bool = False, appended: bool = False) -> None:
    """Bring the tables ``names`` under ``root`` up to date with the sink, one micro-batch
    after the other: ``merge`` gets the tables as stored, the new rows, and all rows
    received up to and with these.

    Each state of the tables has a folder of its own.  Listing the files that it took in,
    written last and as one file, makes it the current one; so after a crash the next run
    merges the same files again into the state before.  Of the states made by one call, only
    the last two stay, the earlier one for readers that still use it.

    ``layered`` is for merges that may be done in any grouping, such as the latest row of
    each key.  A micro-batch is then merged only with layers that took in no more
    micro-batches than it and those merged with it did, and the rest of the table stays as
    it is.  So a row is written again once for each doubling, not for each micro-batch.
    Readers merge the few layers that there are.

    ``appended`` is for merges that only add rows.  ``merge`` gets the rows of all layers then,
    and none is written again."""
    held, state, layers, made = set(), 0, [], []
    if path_exists(spark, root + "/merged"):
        rows = spark.read.schema(LISTED).parquet(root + "/merged").collect()
        held, last = {r.file for r in rows}, max(rows, key=lambda r: r.state)
        state, layers = last.state, last.layers or [last.state]
    received = []
    for files in _committed(spark, sink):
        received += files
        new = [f for f in files if f not in held]
        if not new:
            continue
        state += 1
        before, layers, joined = layers, list(layers), []
        # A layer is named by its last state, and begins after the layer before it.
        while layers and not appended and (not layered or layers[-1] - ([0] + layers)[-2] <= state - layers[-1]):
            joined.append(layers.pop())
        tables = merge(_layers(spark, root, names, layers if appended else joined), *(spark.read.schema(schema).parquet(*x) for x in (new, received)))
        for name in names:
            tables[name].write.mode("overwrite").parquet(f"{root}/state-{state}/{name}")
        layers.append(state)
        spark.createDataFrame([(state, f, layers) for f in new], LISTED).coalesce(1).write.mode("append").parquet(root + "/merged")
        made.append(state)
        for old in set(made) - {*before, *layers}:
            delete_path(spark, f"{root}/state-{old}")
            made.remove(old)
