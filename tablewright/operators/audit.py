"""The audit log: one record per changed row with the row before and after as
JSON, appended with increasing ``log_id`` and one time per transaction, and
replayable onto the starting table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.images import JSON_OPTIONS
from ..session import path_exists
from .keys import dense_sequence

LOG_COLUMNS = ["log_id", "operation", "old_data", "new_data", "date_time"]


def audit_records(changes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(keep..., operation, old_data, new_data): images as JSON objects of the
    whole row, NULL fields as null; INSERT has no old image, DELETE no new."""
    op = F.col("operation")
    return changes.select(
        *(keep or []), op,
        F.when(op.isin("UPDATE", "DELETE"), F.to_json("old", JSON_OPTIONS)).alias("old_data"),
        F.when(op.isin("INSERT", "UPDATE"), F.to_json("new", JSON_OPTIONS)).alias("new_data"))


def number_records(records: DataFrame, order: list[Column | str], start: int = 1,
                   at: Column | None = None) -> DataFrame:
    """Log rows with log_id start, start+1, ... in ``order`` and ``date_time``
    (default: the current local time, read once for the whole statement)."""
    numbered = dense_sequence(records, order, "log_id", start)
    when = at if at is not None else F.localtimestamp()
    return numbered.withColumn("date_time", when.cast(T.TimestampNTZType()))


def append_audit(records: DataFrame, log_path: str, order: list[Column | str],
                 batch: str, at: Column | None = None) -> DataFrame:
    """Append the records of one or more transactions, told apart by ``batch``, to the log
    stored at ``log_path``, with ids that continue from the highest one given.  ``order``
    keeps a transaction's records together.

    A transaction written again replaces its own records and keeps their ids and time,
    whatever was appended since, unless it now has more or fewer records: then it comes
    anew at the end.  The records go to a new folder first.  One file that lists their
    transactions then makes them current, all at once, so a job that stops before leaves
    the log as it was.  Returns the records of these transactions."""
    spark, listing = records.sparkSession, f"{log_path}/transactions"
    numbered = number_records(records, order, 1, at)
    version = 1
    if path_exists(spark, listing):
        known = spark.read.parquet(listing)
        last = known.agg(F.max("version"), F.max(F.col("first_id") + F.col("n"))).first()
        version = (last[0] or 0) + 1
        sizes = numbered.groupBy(batch).agg(F.min("log_id").alias("_begin"), F.count(F.lit(1)).alias("n"))
        same = sizes.join(_current_transactions(known, batch), [batch, "n"]).select(batch, "_begin", "first_id", "_time")
        again = numbered.join(same, batch).withColumns({
            "log_id": F.col("first_id") + F.col("log_id") - F.col("_begin"), "date_time": F.col("_time")})
        fresh = number_records(numbered.join(same, batch, "left_anti").drop("log_id", "date_time"),
                               order, last[1] or 1, at)
        numbered = fresh.select(*LOG_COLUMNS, batch).unionByName(again.select(*LOG_COLUMNS, batch))
    run = "r" + uuid.uuid4().hex[:12]
    folder = f"{log_path}/records/run={run}"
    numbered.select(*LOG_COLUMNS, batch).write.parquet(folder)
    written = spark.read.schema(numbered.select(*LOG_COLUMNS, batch).schema).parquet(folder)
    (written.groupBy(batch).agg(F.min("log_id").alias("first_id"), F.count(F.lit(1)).alias("n"),
                                F.min("date_time").alias("date_time"))
     .withColumns({"run": F.lit(run), "version": F.lit(version)})
     .repartition(1).write.mode("append").parquet(listing))
    return written.select(*LOG_COLUMNS)


def _current_transactions(known: DataFrame, batch: str) -> DataFrame:
    """The last listing of each transaction: (batch, first_id, n, _time, run)."""
    return (known.groupBy(batch).agg(F.max_by(F.struct("first_id", "n", F.col("date_time").alias("_time"), "run"),
                                              "version").alias("t")).select(batch, "t.*"))


def stored_audit(spark: SparkSession, log_path: str, batch: str) -> DataFrame:
    """The whole log that ``append_audit`` keeps at ``log_path``, without records that a
    later writing of their transaction replaced."""
    current = _current_transactions(spark.read.parquet(f"{log_path}/transactions"), batch)
    return (spark.read.parquet(f"{log_path}/records").join(current.select(batch, "run"), [batch, "run"], "left_semi")
            .select(*LOG_COLUMNS))


def replay(start: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Rebuild a table from its starting rows and its audit log, applying
    records in log_id order: INSERT appends new_data, UPDATE replaces the row
    with old_data's key, DELETE removes it.  Set-based: a key's final state is
    its last record.  Rows without a key are told apart by their values alone:
    each record adds its new row and takes away one equal to its old row."""
    schema = start.schema
    cols = start.columns
    parsed = log.select("log_id", "operation",
                        F.from_json("old_data", schema).alias("old"),
                        F.from_json("new_data", schema).alias("new"))
    parsed = parsed.withColumn("_tw_key", F.coalesce(F.col(f"new.{key}"), F.col(f"old.{key}")))
    keyed = parsed.filter(F.col("_tw_key").isNotNull() &
                          ~((F.col("operation") == "INSERT") & F.col(f"new.{key}").isNull()))
    last = (keyed.groupBy("_tw_key")
            .agg(F.max_by(F.struct("operation", "new"), F.col("log_id")).alias("l")))
    survivors = last.filter(F.col("l.operation") != "DELETE").select("l.new.*")
    untouched = start.join(last.select(F.col("_tw_key").alias(key)), key, "left_anti")
    added = parsed.filter((F.col("operation") != "DELETE") & F.col(f"new.{key}").isNull()).select("new.*")
    removed = parsed.filter((F.col("operation") != "INSERT") & F.col(f"old.{key}").isNull()).select("old.*")
    keyless = (untouched.filter(F.col(key).isNull()).select(*cols).union(added.select(*cols))
               .exceptAll(removed.select(*cols)))
    return (untouched.filter(F.col(key).isNotNull()).select(*cols)
            .unionByName(survivors.select(*cols)).unionByName(keyless))
