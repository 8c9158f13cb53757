"""Upserts into tables of the session's catalogue, whose first column is their key.

A table made by ``create_keyed_table`` is partitioned by its hashed key, so that an upsert
reads and rewrites only the partitions that hold a key of its rows.  Other tables are
rewritten whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .mutate import bind_by_position, upsert

#: The partition column, and the table property that says how many partitions there are.
PART, PARTS = "key_part", "tablewright.key_parts"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _part(columns: list[str], parts: int) -> Column:
    """The partition of a row; rows without a key are spread by all their values."""
    key = F.col(columns[0])
    return F.pmod(F.when(key.isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64(key)), F.lit(parts)).cast("int")


def create_keyed_table(rows: DataFrame, table: str, parts: int) -> None:
    """Save rows as a new table of ``parts`` partitions.  A few hundred megabytes in each
    keep both the number of files and the cost of a small upsert low."""
    (rows.withColumn(PART, _part(rows.columns, parts)).repartition(PART)
     .write.partitionBy(PART).format("parquet").saveAsTable(table))
    rows.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PARTS}' = '{parts}')")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns of a table without the one it is partitioned by."""
    return [c for c in spark.table(table).columns if c != PART]


def upsert_table(source: DataFrame, table: str) -> DataFrame:
    """Upsert rows, bound by position, into a table; returns the change set.  A repeated key
    raises ``ConstraintViolation`` and leaves the table as it was."""
    spark = source.sparkSession
    checkpoint_dir(spark)
    target, columns = spark.table(table), table_columns(spark, table)
    if PART not in target.columns:
        change = upsert(target, source, columns[0])
        changes, after = change.changes.checkpoint(), change.table.checkpoint()  # the write replaces what they read
        after.write.insertInto(table, overwrite=True)
        return changes
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{PARTS}')").first()["value"])
    part = _part(columns, parts)
    source = bind_by_position(source, target.select(*columns)).checkpoint()
    touched = [r[0] for r in source.select(part).distinct().collect()]  # at most one number a partition
    change = upsert(target.where(F.col(PART).isin(touched)).select(*columns), source, columns[0])
    changes = change.changes.checkpoint()
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")  # the partitions written replace their own old rows only
    try:
        change.table.withColumn(PART, part).repartition(PART).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)
    return changes
