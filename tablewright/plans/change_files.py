"""Renter change files, which insert, update and delete renters: the renter table and
audit log after them, and the full history of every renter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import mutate as M
from ..operators.audit import append_audit, audit_records
from ..session import checkpoint_dir, job_dir
from ..tables import RENTER_COLUMNS, RENTER_VALUE_COLUMNS, read_table
from .renters import KEY, stored_log


def accepted_change_lines(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of accepted files with ``first_arrival`` and ``deletes``, lines of rejected files).
    Lines delivered twice count once; a file naming a renter on two lines is rejected."""
    lines = changes.dropDuplicates(["batch_id", "line_no"]).withColumn(
        "deletes", F.lower(F.trim("action")).eqNullSafe("delete"))
    verdicts = M.batch_verdicts(lines, KEY, "batch_id", "arrived_at")
    rejected = verdicts.filter(F.col("verdict") == "rejected")
    return M.accepted_lines(lines, verdicts, "batch_id"), lines.join(rejected, "batch_id", "left_semi")


def renter_change_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the change files in order of arrival.  Writes the renter table and the lines
    of rejected files, and appends to the stored audit log.  Returns one record per changed
    row: (batch_id, line_no, operation, old_data, new_data)."""
    checkpoint_dir(spark)
    accounts = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    accepted, rejected = accepted_change_lines(read_table(spark, base_dir, "renter_changes"))
    accepted = accepted.checkpoint()  # feeds both the table and the log
    root = job_dir(spark, "renter_change_files")
    rejected.write.mode("overwrite").parquet(root + "/rejected_lines")
    M.apply_batches(accounts, accepted, KEY, RENTER_COLUMNS, deletes="deletes") \
        .write.mode("overwrite").parquet(root + "/renter_accounts")
    changes = M.batch_changes(accounts, accepted, KEY, RENTER_COLUMNS, with_images=True, deletes="deletes")
    records = audit_records(changes, ["batch_id", "line_no", "first_arrival"]).checkpoint()
    append_audit(records, stored_log(spark, base_dir, "renter_change_files"),
                 ["first_arrival", "batch_id", "line_no"], "batch_id")
    return records.drop("first_arrival")


def row_versions(start: DataFrame, changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Every version of each keyed row with the time it held: (key, version_no, values...,
    valid_from, valid_to).  ``changes`` is a change set with images, ``first_arrival`` and
    ``batch_id``; an update that alters nothing starts no version.

    Versions are numbered and ended within a month first, then carried over from month to
    month, so no task holds all versions of a row that changes with every file."""
    began = changes.filter((F.col("operation") != "UPDATE") | ~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce(f"new.{key}", f"old.{key}").alias(key), F.col("first_arrival").alias("at"), "batch_id",
        (F.col("operation") != "DELETE").alias("starts"), *(F.col(f"new.{c}").alias(c) for c in values))
    stored = start.select(key, F.lit(None).cast(began.schema["at"].dataType).alias("at"),
                          F.lit(None).cast("bigint").alias("batch_id"), F.lit(True).alias("starts"), *values)
    # Stored rows come before every change: their month is the earliest there can be.
    events = (stored.unionByName(began).filter(F.col(key).isNotNull())
              .withColumn("month", F.coalesce(F.trunc("at", "month"), F.lit("0001-01-01").cast("date"))))
    started = F.col("starts").cast("int")
    inside = Window.partitionBy(key, "month").orderBy("at", "batch_id")
    months = Window.partitionBy(key).orderBy("month")
    carried = (events.groupBy(key, "month").agg(F.sum(started).alias("n"), F.min("at").alias("first"))
               .select(key, "month", F.lead("first").over(months).alias("next_month"),
                       (F.sum("n").over(months) - F.col("n")).alias("earlier")))
    numbered = (events.withColumn("nth", F.sum(started).over(inside))
                .withColumn("next", F.lead("at").over(inside)).join(carried, [key, "month"]))
    return numbered.filter("starts").select(
        key, (F.col("earlier") + F.col("nth")).cast("int").alias("version_no"), *values,
        F.col("at").alias("valid_from"), F.coalesce("next", "next_month").alias("valid_to"))


def renter_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each renter under the change files, with the time it held; a
    version without ``valid_to`` still holds.  Renters without an id are left out."""
    accounts = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    accepted, _ = accepted_change_lines(read_table(spark, base_dir, "renter_changes"))
    changes = M.batch_changes(accounts, accepted, KEY, RENTER_COLUMNS, with_images=True, deletes="deletes")
    path = job_dir(spark, "renter_history") + "/renter_history"
    row_versions(accounts, changes, KEY, RENTER_VALUE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
