"""CSV files on storage imported as tables: one file, or every '.csv' entry
of a folder, all-or-nothing per call, written to a table store where a
re-import of a name replaces the whole table.  A file may be of any size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import append_audit, audit_records
from ..operators.constraints import ConstraintViolation
from ..operators.stored import table_columns, upsert_table
from ..sources.csvrecords import columns_by_position, csv_records, read_csv_records, record_cells, summarize
from ..sources.csvtext import bad_id
from .uploads import folder_import_status, store_tables


def import_csv_path(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Import a CSV file, or each '.csv' file of a folder, as tables named after
    the files.  Every entry is validated first; only when all import cleanly
    and no two share a table name are the tables written to ``store`` (each
    replacing any earlier table of its name).  Returns one status row per
    entry: (file_name, table_name, status, row_count, schema)."""
    files, records = read_csv_records(spark, path)
    summary = summarize(files, records).withColumn("call", F.lit(path))
    status = folder_import_status(summary, ["call"])
    if store is not None:
        imported = summary.join(status.filter(F.col("status") == "imported").select("file_id"), "file_id", "left_semi")
        store_tables(imported, store, cells=record_cells(records, imported))
    return status.select("file_name", "table_name", "status", "row_count", "schema")


def upsert_csv_path(spark: SparkSession, path: str, table: str, log: str | None = None) -> DataFrame | None:
    """Upsert one CSV file into a table of the session's catalogue, whose first column is
    its key; fields bind by position.  The file is validated first, and one that fails or
    is wider than the table raises ``ConstraintViolation``.  If there is no such table,
    nothing is written and the result is None, else the change set.  A table made by
    ``create_keyed_table`` is rewritten only where the file touches it.  With ``log``, the
    changes are appended to the audit log kept there, as one transaction."""
    listed, records = read_csv_records(spark, path)
    files = summarize(listed, records).select("reason", F.size("names").alias("width")).take(2)
    if len(files) != 1 or files[0].reason:
        raise ConstraintViolation(f"{path}: {files[0].reason if len(files) == 1 else 'not one file'}")
    if not spark.catalog.tableExists(table):
        return None
    columns = table_columns(spark, table)
    if files[0].width > len(columns):
        raise ConstraintViolation(f"{path} has more columns than {table}")
    rows = columns_by_position(records, [(c, "string" if n else "bigint") for n, c in enumerate(columns)])
    changes = upsert_table(rows.drop("file_id", "record_no"), table)
    if log is not None:
        records = audit_records(changes).withColumn("transaction", F.lit(f"{table} {uuid.uuid4()}"))
        append_audit(records, log, ["new_data"], "transaction")
    return changes


def load_csv_like(spark: SparkSession, path: str, layout: list[tuple[str, str]]) -> DataFrame:
    """Stage CSV files (a file, or a folder's '.csv' files) under a fixed
    layout of (name, 'bigint' | 'string') fields bound by position, skipping
    each header unread; a file that does not fit the layout gives no rows.
    Returns (file_id, record_no, layout columns...)."""
    _, records = read_csv_records(spark, path)
    ids = [i for i, (_, t) in enumerate(layout) if t == "bigint"]
    misfit = F.col("error").isNotNull() | (F.size("fields") != len(layout))
    for i in ids:
        misfit |= F.coalesce(bad_id(F.get("fields", F.lit(i))), F.lit(False))
    rows = columns_by_position(records, layout)
    broken = records.where("record_no > 0 or error is not null").where(misfit).select("file_id")
    repeated = rows.groupBy("file_id", layout[ids[0]][0]).count().dropna().where("count > 1").select("file_id")
    return rows.join(broken.union(repeated).distinct(), "file_id", "left_anti")


def load_movie_files(spark: SparkSession, files: DataFrame, layout: list[tuple[str, str]], out: str) -> DataFrame:
    """Load each of ``files`` (file_id, file_name, path and columns to keep) as movie rows,
    whatever its size.  A file that breaks a rule of the import, or whose header isn't the
    names of ``layout``, gives no rows.  The rows are written to ``out``; returns them:
    (kept columns..., record_no, layout columns...)."""
    records = csv_records(files).checkpoint()
    good = summarize(files, records).where("ok").where(F.col("names") == F.array(*(F.lit(n) for n, _ in layout)))
    keep = [c for c in files.columns if c not in ("file_id", "file_name", "path")]
    rows = columns_by_position(records, layout).join(F.broadcast(good.select("file_id", *keep)), "file_id")  # one row a file
    rows.select(*keep, "record_no", *(n for n, _ in layout)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
