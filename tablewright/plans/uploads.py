"""Jobs over the drop box of uploaded CSV files: header conforming, file and
folder imports with full-refresh semantics, re-imports in time order, staging
under a fixed rental layout, renter upserts from uploaded files and
incremental catalogue loads into existing dimensions.

Imported tables have per-file schemas, so their records are stored in long
form, one row per cell, beside a list of the tables with their columns and
source file.  ``stored_table`` gives one of them back with typed columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import malformed, strict_date
from ..operators import mutate as M
from ..operators import normalize as N
from ..operators.audit import audit_records
from ..operators.keys import dense_sequence
from ..session import checkpoint_dir, job_dir, path_exists, written_after
from ..sources.csvtext import (fixed_layout_records, header_columns, import_summary,
                               imported_cells, loaded_value)
from ..tables import (CATALOG_COLUMNS, RENTAL_COLUMNS, RENTAL_STATUS_DEFAULT, RENTAL_STATUSES,
                      RENTER_COLUMNS, read_table)
from . import catalog as CAT
from .rentals import load_rentals, rental_records_load, rental_table_path, stored_rentals
from .renters import KEY

#: The renter columns that the sites' own tables are read for.
SITE_RENTER_COLUMNS = RENTER_COLUMNS[:8]

# The declared rental extract layout staged by position.
RENTAL_EXTRACT_LAYOUT = [("rental_id", "bigint"), ("customer_id", "bigint"), ("movie_id", "bigint"),
                         ("rental_date", "string"), ("due_date", "string"),
                         ("return_date", "string"), ("status", "string")]


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_files")


def store_tables(summary: DataFrame, path: str, within: list[str] | None = None,
                 cells: DataFrame | None = None) -> None:
    """Store clean files as tables, each named after its file; ``within`` are columns that
    set tables of one name apart.  A table's earlier rows and columns are replaced, also by
    a file without records; other tables are left alone.

    The records (``cells``, if not those in ``summary``) go to a new folder first.  One
    file that lists the tables with their columns and that folder then makes them current,
    all at once; a job that stops before leaves the old tables as they were."""
    spark, keys = summary.sparkSession, [*(within or []), "table_name"]
    listing = f"{path}/tables"
    last = spark.read.parquet(listing).agg(F.max("version")).first()[0] if path_exists(spark, listing) else None
    version = (last or 0) + 1
    folder = f"cells-{version}-{uuid.uuid4().hex[:12]}"
    # Sorted, so that Parquet's statistics skip other tables.
    cells = imported_cells(summary, within) if cells is None else cells
    cells.sortWithinPartitions(*keys, "record_no", "column_no").write.parquet(f"{path}/{folder}")
    (summary.filter("ok").select(*keys, "file_id", "row_count", "names", "types", F.lit(version).alias("version"), F.lit(folder).alias("cells"))
     .coalesce(1).write.mode("append").parquet(listing))


def stored_table(spark: SparkSession, path: str, table_name: str, **within: str) -> DataFrame:
    """One stored table: record_no and its columns, ids as bigint and the rest as text.  A
    column of the table's own that is named record_no takes the place of the number.
    Its filters are pushed into the Parquet scans."""
    chosen = F.col("table_name") == table_name
    for column, value in within.items():
        chosen &= F.col(column) == value
    table = spark.read.parquet(f"{path}/tables").filter(chosen).orderBy(F.desc("version")).first()
    if table is None:
        raise ValueError(f"no table {table_name} in {path}")
    number = [] if "record_no" in table.names else ["record_no"]
    columns = [*((n, "int") for n in number), *zip(table.names, table.types)]
    if not table.row_count:
        return spark.range(0).select(*(F.lit(None).cast(t).alias(n) for n, t in columns))
    cells = spark.read.parquet(f"{path}/{table.cells}").filter(chosen & (F.col("file_id") == table.file_id))
    numbers = range(1, len(table.names) + 1)
    return (cells.groupBy("record_no").pivot("column_no", list(numbers)).agg(F.first("value"))
            .select(*number, *(F.col(f"`{i}`").cast(t).alias(n) for i, n, t in zip(numbers, table.names, table.types))))


def conform_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's header turned into clean column names and types, flagging
    empty and colliding names: (file_id, column_no, raw_name, column_name,
    column_type, valid)."""
    return header_columns(_files(spark, base_dir))


def csv_import_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every uploaded file as a table named after it; files breaking a
    rule (bad or repeated header names, ragged rows, non-integer or repeated
    ids) load nothing.  Writes the imported tables, where the last import of a
    name wins, and returns one row per record and column of each clean file."""
    summary = import_summary(_files(spark, base_dir))
    last = summary.filter("ok").groupBy("table_name").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id"))
    stored = summary.join(last.select("file_id"), "file_id", "left_semi")
    store_tables(stored, job_dir(spark, "csv_import_file") + "/store")
    return imported_cells(summary)


def folder_import_status(summary: DataFrame, entries_of: list[str]) -> DataFrame:
    """Per entry of an import call (``entries_of`` names the call's key):
    status 'imported', 'failed', 'collision' or 'blocked'.  Only per-file
    summaries (no bodies) are shuffled, grouped by folder."""
    per_name = Window.partitionBy(*entries_of, "table_name")
    per_folder = Window.partitionBy(*entries_of)
    s = summary.select(*entries_of, "file_id", "file_name", "table_name", "ok", "row_count",
                       "schema", F.count(F.lit(1)).over(per_name).alias("_same"))
    s = s.withColumn("_bad", ~F.col("ok") | (F.col("_same") > 1))
    s = s.withColumn("_folder_bad", F.max(F.col("_bad").cast("int")).over(per_folder) > 0)
    status = (F.when(~F.col("ok"), F.lit("failed"))
              .when(F.col("_same") > 1, F.lit("collision"))
              .when(F.col("_folder_bad"), F.lit("blocked"))
              .otherwise(F.lit("imported")))
    return s.select(*entries_of, "file_id", "file_name", "table_name", status.alias("status"),
                    F.when(status == "imported", F.col("row_count")).alias("row_count"),
                    F.when(F.col("ok"), F.col("schema")).alias("schema"))


def csv_import_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import each '.csv' entry of every upload folder (not recursive) as its
    own table, all-or-nothing per folder: every entry is validated before any
    table is written, and a valid folder fully replaces each named table.
    Returns (folder, file_name, table_name, status, row_count, schema)."""
    files = _files(spark, base_dir).filter(F.col("file_name").endswith(".csv"))
    summary = import_summary(files)
    status = folder_import_status(summary, ["folder"])
    imported = status.filter(F.col("status") == "imported").select("file_id")
    store_tables(summary.join(imported, "file_id", "left_semi"), job_dir(spark, "csv_import_dir") + "/store",
                 ["folder"])
    return status.select("folder", "file_name", "table_name", "status", "row_count", "schema")


def last_imports(files: DataFrame) -> DataFrame:
    """Import summaries of the files that each site's tables end up holding, when the
    '.csv' files of its drop folders (archives excluded) are imported in modification
    order and a failing file changes nothing."""
    drops = (files.filter(F.col("file_name").endswith(".csv") & ~F.col("folder").endswith("/archive"))
             .withColumn("site", F.split("folder", "/").getItem(1)))
    summary = import_summary(drops).filter("ok")
    last = summary.groupBy("site", "table_name").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id"))
    return summary.join(last.select("file_id"), "file_id", "left_semi")


def csv_reimport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, import the files of its drop folders one by one: a clean file
    replaces the whole table of its name.  Returns which file each (site,
    table_name) ends up holding, with row_count and schema; the final tables
    are written."""
    held = last_imports(_files(spark, base_dir))
    store_tables(held, job_dir(spark, "csv_reimport") + "/store", ["site"])
    return held.select("site", "table_name", "file_id", "row_count", "schema")


def site_renter_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renter tables (first column customer_id) that the sites' imports leave
    behind, as one list: site, table_name and the renter columns, matched by
    name.  A column that a table lacks is NULL.  The tables are written."""
    held = last_imports(_files(spark, base_dir))
    store_tables(held, job_dir(spark, "site_renter_tables") + "/store", ["site"])
    # A name that isn't there has position 0, so it reads the field at -1: NULL.
    by_name = {c: (F.array_position("names", c) - 1).cast("int") for c in SITE_RENTER_COLUMNS}
    rows = record_columns(held.filter(F.get("names", F.lit(0)) == KEY), by_name, ["site", "table_name"])
    return rows.drop("record_no").withColumn(KEY, F.col(KEY).cast("bigint"))


def csv_load_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every uploaded file under the declared rental extract layout,
    fields bound by position, header skipped unread; files that do not fit
    give no rows."""
    return fixed_layout_records(_files(spark, base_dir), RENTAL_EXTRACT_LAYOUT)


def record_columns(summary: DataFrame, columns: dict[str, Column], keep: list[str]) -> DataFrame:
    """Records of clean files as rows, picking fields by 0-based position
    columns (NULL when the record is shorter); values as loaded.  One
    generator per file, no shuffle."""
    recs = summary.filter("ok").select(*keep, "names", "types",
                                       F.posexplode("records").alias("i", "rec"))
    picked = [loaded_value(F.get(F.col("rec"), pos), F.get(F.col("types"), pos)).alias(name)
              for name, pos in columns.items()]
    return recs.select(*keep, (F.col("i") + 1).cast("int").alias("record_no"), *picked)


def lines_for_table(summary: DataFrame, columns: list[str]) -> DataFrame:
    """Records of clean files meant for a table, which is those whose header starts with
    its key (the first of ``columns``) and isn't longer than the table.  Fields bind by
    position; missing trailing columns are NULL.  Each file is a batch of its time."""
    good = summary.filter(F.col("ok") & (F.get("names", F.lit(0)) == columns[0])
                          & (F.size("names") <= len(columns)))
    rows = record_columns(good, {c: F.lit(i) for i, c in enumerate(columns)}, ["file_id", "modified_at"])
    return rows.select(F.col("file_id").alias("batch_id"), F.col("record_no").alias("line_no"),
                       F.col("modified_at").alias("first_arrival"),
                       F.col(columns[0]).cast("bigint").alias(columns[0]), *columns[1:])


def _upsert_renters(spark: SparkSession, accounts: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write the renter table after the files' lines, and an audit record of every row they
    change; returns the records."""
    changes = M.batch_changes(accounts, lines, KEY, RENTER_COLUMNS, with_images=True)
    audit_records(changes, ["batch_id", "line_no"]).write.mode("overwrite").parquet(root + "/renter_changes")
    M.apply_batches(accounts, lines, KEY, RENTER_COLUMNS).write.mode("overwrite").parquet(root + "/renter_accounts")
    return spark.read.parquet(root + "/renter_changes")


def upsert_upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert each uploaded renter file (header starting with customer_id, at
    most ten columns) into the renter table by position, in modification
    order; files that fail import (which includes repeated ids) change
    nothing.  Writes the table and the audit records of every changed row."""
    accounts = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    lines = lines_for_table(import_summary(_files(spark, base_dir)), RENTER_COLUMNS)
    root = job_dir(spark, "upsert_upload_files")
    _upsert_renters(spark, accounts, lines, root)
    return spark.read.parquet(root + "/renter_accounts")


def upsert_named_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every uploaded file, in modification order, into the table that its first
    column names: customers or movies.  Returns (file_id, target, status, inserted,
    updated); a file is 'invalid' if it fails import or is wider than its table, and one
    whose table doesn't exist ('no_target') writes nothing.  Writes both tables and an
    audit record of every changed customers row."""
    accounts = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    movies = read_table(spark, base_dir, "movie_catalog").select(*CATALOG_COLUMNS)
    summary = import_summary(_files(spark, base_dir))
    root = job_dir(spark, "upsert_named_tables")
    renter_changes = _upsert_renters(spark, accounts, lines_for_table(summary, RENTER_COLUMNS), root)
    movie_lines = lines_for_table(summary, CATALOG_COLUMNS)
    M.apply_batches(movies, movie_lines, "movie_id", CATALOG_COLUMNS) \
        .write.mode("overwrite").parquet(root + "/movie_catalog")
    # Only the keys tell an insert from an update.
    movie_changes = M.batch_changes(movies.select("movie_id"), movie_lines.drop(*CATALOG_COLUMNS[1:]),
                                    "movie_id", ["movie_id"])
    counts = (renter_changes.select("batch_id", "operation").unionByName(movie_changes.select("batch_id", "operation"))
              .groupBy(F.col("batch_id").alias("file_id"))
              .agg(F.count_if(F.col("operation") == "INSERT").alias("inserted"),
                   F.count_if(F.col("operation") == "UPDATE").alias("updated")))
    first = F.get("names", F.lit(0))
    table = F.when(first == KEY, F.lit("customers")).when(first == "movie_id", F.lit("movies"))
    width = F.when(first == KEY, len(RENTER_COLUMNS)).when(first == "movie_id", len(CATALOG_COLUMNS))
    status = (F.when(~F.col("ok") | (F.size("names") > width), F.lit("invalid"))
              .when(table.isNull(), F.lit("no_target")).otherwise(F.lit("applied")))
    return (summary.select("file_id", table.alias("target"), status.alias("status")).join(counts, "file_id", "left")
            .select("file_id", F.when(F.col("status") == "applied", F.col("target")).alias("target"), "status",
                    F.coalesce("inserted", F.lit(0)).alias("inserted"), F.coalesce("updated", F.lit(0)).alias("updated")))


def store_rentals_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert the rentals of the stores' extract files into the rental table: each gets the
    next serial rental_id whatever its file says, and status 'rented' if it has none.
    Rows breaking a constraint go to a quarantine that names it.  Returns the inserted rows:
    (file_id, record_no, rental columns...).

    The table is loaded first only if that was not done since its inputs changed.  The rows
    are appended beside those it holds; a rerun replaces its own rows and no others."""
    checkpoint_dir(spark)
    dates = {c: strict_date(F.trim(c)) for c in ("rental_date", "due_date", "return_date")}
    staged = csv_load_like(spark, base_dir)
    typed = staged.withColumn("broken", F.coalesce(
        *(F.when(malformed(c, d), F.lit(f"{c} date")) for c, d in dates.items()))).withColumns(
        dates | {"status": F.coalesce(F.nullif("status", F.lit("")), F.lit(RENTAL_STATUS_DEFAULT))})
    typed = typed.withColumn("broken", F.coalesce(
        "broken", F.when(~F.col("status").isin(RENTAL_STATUSES), F.lit("status domain")))).checkpoint()
    fit, rejected = load_rentals(typed, read_table(spark, base_dir, "renter_accounts"),
                                 read_table(spark, base_dir, "movie_catalog"), ["file_id", "record_no"], "broken")
    path = rental_table_path(spark, base_dir)
    if not written_after(spark, path, [f"{base_dir.rstrip('/')}/{t}.parquet" for t in
                                       ("rental_ledger", "renter_accounts", "movie_catalog")]):
        rental_records_load(spark, base_dir)
    high = stored_rentals(spark, base_dir).filter(F.col("added_by") != "stores").agg(F.max("rental_id")).first()[0] or 0
    place = ["file_id", "record_no"]
    added = dense_sequence(fit.drop("rental_id"), place, "rental_id", high + 1).select(*place, *RENTAL_COLUMNS)
    rejected.write.mode("overwrite").parquet(job_dir(spark, "store_rentals_insert") + "/movie_rental_quarantine")
    added.select(*RENTAL_COLUMNS).write.mode("overwrite").parquet(path + "/added_by=stores")
    return added


def catalog_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload movies from clean uploaded extracts (with genre and director
    columns) into the existing dimensions built from the catalogue: only new
    names are added, with ids above every existing id of their kind; existing
    rows never change.  New bridge rows are appended.  Returns the new
    dimension rows (kind, item_name, item_id)."""
    existing = N.build_dimension(N.bridge_pairs(read_table(spark, base_dir, "movie_catalog"),
                                                "movie_id", CAT.LISTS))
    summary = import_summary(_files(spark, base_dir)).filter(
        F.col("ok") & F.array_contains("names", "genre") & F.array_contains("names", "director"))
    pos = {c: (F.array_position("names", c) - 1).cast("int") for c in ["movie_id", "genre", "director"]}
    rows = record_columns(summary, pos, ["file_id"]).withColumn(
        "movie_id", F.col("movie_id").cast("bigint")).withColumn(
        "_row", F.struct("file_id", "record_no"))
    items = N.bridge_pairs(rows, "_row", CAT.LISTS)
    grown = N.build_dimension(items, existing)
    fresh = grown.join(existing.select("kind", "item_name"), ["kind", "item_name"], "left_anti")
    bridges = (items.join(rows.select("_row", "movie_id"), "_row").join(grown, ["kind", "item_name"]).filter(F.col("movie_id").isNotNull())
               .select("movie_id", "kind", "item_id").distinct())
    linked = (N.bridge_pairs(read_table(spark, base_dir, "movie_catalog"), "movie_id", CAT.LISTS)
              .join(existing, ["kind", "item_name"]).select("movie_id", "kind", "item_id"))
    bridges = bridges.join(linked, ["movie_id", "kind", "item_id"], "left_anti")
    root = job_dir(spark, "catalog_incremental_load")
    fresh.write.mode("overwrite").parquet(root + "/new_dimension_rows")
    bridges.write.mode("overwrite").parquet(root + "/new_bridge_rows")
    return spark.read.parquet(root + "/new_dimension_rows")
