"""Streams of renter update lines: the renter table and its audit log kept
current as update files arrive, each file applied once, in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import mutate as M
from ..operators.audit import LOG_COLUMNS, audit_records, number_records
from ..plans import renters as RN
from ..session import checkpoint_dir
from ..tables import RENTER_COLUMNS
from .common import maintain, merge_new_rows, read_landing, stored_tables

#: The starting renters (micro_batch 0) and each micro-batch's lines that changed one, the records of
#: these changes, and the time from which a micro-batch replaces what those before it wrote.
TABLES = ["renter_accounts", "customer_audit_log", "replaced_since"]
LINE = ["batch_id", "line_no", "first_arrival"]
#: Up to this many keys are sent to every task, instead of moving the table that they are looked up in.
FEW_KEYS = 1_000_000


def stream_update_lines(spark: SparkSession, landing: str, schema: T.StructType, accounts: DataFrame, root: str,
                        files_per_batch: int | None = None) -> None:
    """Append arriving update lines to ``root/update_lines`` exactly once, and after
    each micro-batch bring the renter table and its audit log up to date with all lines received.

    Nothing marks the end of an update file: a later line can get its file rejected, or
    move it before others.  So a micro-batch applies anew all files from the earliest one on
    that it has lines of, and what was written for these before no longer counts.  Earlier
    files keep their rows, records and log ids.  Records carry the time their file arrived,
    and the same lines give the same log ids."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    checkpoint_dir(spark)

    def apply(stored: dict[str, DataFrame], new: DataFrame, received: DataFrame) -> dict[str, DataFrame]:
        files = received.groupBy("batch_id").agg(_time(F.min("arrived_at")).alias("since"))
        since = files.join(F.broadcast(new.select("batch_id").distinct()), "batch_id").agg(F.min("since")).first()[0] or ""
        again = files.where(F.col("since") >= since).select("batch_id")
        _, accepted, _ = RN.apply_update_files(accounts, received.join(F.broadcast(again), "batch_id", "left_semi"))
        lines = accepted.select(*LINE, *RENTER_COLUMNS).checkpoint()
        keys = lines.select(RN.KEY).dropna().distinct()
        keys = F.broadcast(keys) if lines.count() <= FEW_KEYS else keys
        state, last_id, applied = 1, 0, lines
        if stored:
            state = stored["replaced_since"].agg(F.max("micro_batch")).first()[0] + 1
            last_id = _current(stored, "customer_audit_log", "date_time", since).agg(F.max("log_id")).first()[0] or 0
            # The line that left each renter as these files find it.
            before = (_current(stored, "renter_accounts", "first_arrival", since).join(keys, RN.KEY, "left_semi")
                      .groupBy(RN.KEY).agg(F.max_by(F.struct(*lines.columns), M.batch_order()).alias("r")).select("r.*"))
            applied = lines.unionByName(before)
        changes = M.batch_changes(accounts.join(keys, RN.KEY, "left_semi"), applied, RN.KEY, RENTER_COLUMNS, with_images=True)
        log = number_records(audit_records(changes.where(_time("first_arrival") >= since), LINE),
                             ["first_arrival", "batch_id", "line_no"], last_id + 1, at=F.col("first_arrival"))
        rows = lines.withColumn("micro_batch", F.lit(state))
        if not stored:
            rows = rows.unionByName(accounts.withColumn("micro_batch", F.lit(0)), allowMissingColumns=True)
        return {"renter_accounts": rows, "customer_audit_log": log.select(*LOG_COLUMNS, F.lit(state).alias("micro_batch")),
                "replaced_since": spark.range(0, 1, 1, 1).select(F.lit(state).alias("micro_batch"), F.lit(since).alias("since"))}

    maintain(stream, root + "/update_lines", root + "/_checkpoint_lines", "update_lines",
             lambda: merge_new_rows(spark, root + "/update_lines", schema, root + "/tables", TABLES, apply, False, True))


def _time(column: Column | str) -> Column:
    """A time as text of the same order; files without one come first."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def _current(stored: dict[str, DataFrame], table: str, time: str, before: str | None = None) -> DataFrame:
    """Rows of a table that no later micro-batch replaced, of files that arrived before a time."""
    later = Window.orderBy("micro_batch").rowsBetween(1, Window.unboundedFollowing)  # one row a micro-batch
    until = stored["replaced_since"].select("micro_batch", F.min("since").over(later).alias("until"))
    rows = stored[table].join(F.broadcast(until), "micro_batch").where(F.col("until").isNull() | (_time(time) < F.col("until")))
    return (rows if before is None else rows.where(_time(time) < before)).drop("micro_batch", "until")


def renter_table(spark: SparkSession, root: str) -> DataFrame:
    """The renter table after every received file, applied in arrival order
    with files repeating a key rejected whole."""
    stored = stored_tables(spark, root + "/tables", TABLES)
    return M.apply_batches(stored["renter_accounts"].where("micro_batch = 0"), _current(stored, "renter_accounts", "first_arrival"),
                           RN.KEY, RENTER_COLUMNS)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit log of every received file: records in application order with
    log_id 1, 2, ..."""
    return _current(stored_tables(spark, root + "/tables", TABLES), "customer_audit_log", "date_time")
