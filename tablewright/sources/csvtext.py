"""CSV files held as text in a table cell (one row per uploaded file), imported
as tables the way a bulk loader would: header names cleaned into columns,
columns whose name contains 'id' loaded as unique bigints, everything else as
text, and a file that breaks any rule rejected whole.

Splitting one file's text into records is the only step Spark's functions
cannot express (quoted fields may hold commas, doubled quotes and line
breaks), so it runs in Python using the standard library CSV reader, one cell at
a time, and hands its records on before they pile up.  Every check after that (names, ragged rows,
integer ids, repeated ids) is a higher-order array expression on the parsed
cell, so a file is validated inside the task that holds it, with no shuffle."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import INTEGER_TEXT
from ..functions.names import clean_column_name, clean_table_name, column_type
from ..session import checkpoint_dir

# Ship this module's code with the UDF so that Python workers need not import
# the package (their import path is the executor's, not the caller's).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("error", T.StringType()),
])

BOM = "﻿"


def parse_csv_py(body: str | None) -> tuple[list | None, list | None, str | None]:
    """(header, records, error) of one CSV text: comma separated, '"' quoting
    with doubled quotes, LF or CRLF; a leading byte-order mark is dropped.
    Unquoted empty fields are None, quoted empty fields ''.  A blank line is a
    record with one empty field."""
    if body is None:
        return None, None, "no body"
    csv.field_size_limit(2**31 - 1)  # the reader's default refuses long fields
    if body.startswith(BOM):
        body = body[len(BOM):]
    try:
        rows = [r if r else [None] for r in
                csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL)]
    except csv.Error as e:
        return None, None, f"malformed csv: {e}"
    if '"' in body and _unterminated_quote(body):
        return None, None, "unterminated quoted field"
    if not rows:
        return None, None, "no header"
    header = ["" if f is None else f for f in rows[0]]
    return header, rows[1:], None


def header_py(body: str | None) -> list | None:
    """The first record alone, whatever follows it."""
    if body is None:
        return None
    csv.field_size_limit(2**31 - 1)
    try:
        first = next(csv.reader(io.StringIO(body.removeprefix(BOM), newline="")), None)
    except csv.Error:
        return None
    return first or ([""] if first == [] else None)


def _unterminated_quote(body: str) -> bool:
    """True when a quoted field is still open at the end of the text.  The
    lenient reader above keeps text after a closing quote (as a bulk loader
    does), so strict mode is used only to find this one error."""
    try:
        for _ in csv.reader(io.StringIO(body, newline=""), strict=True):
            pass
    except csv.Error as e:
        return "unexpected end of data" in str(e)
    return False


#: Characters of text whose records a Python worker holds at once, if one file isn't longer.
HELD = 1 << 20

ARROW_PARSED = pa.struct([("header", pa.list_(pa.string())), ("records", pa.list_(pa.list_(pa.string()))), ("error", pa.string())])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column ``body`` parsed into ``p``.  A batch may hold thousands of files, whose
    records take many times the room of their text, so it leaves in pieces."""
    for batch in batches:
        bodies, kept = batch.column("body"), batch.drop_columns(["body"])
        start, size, parsed = 0, 0, []
        for n, body in enumerate(bodies, 1):
            text = body.as_py()
            parsed.append(dict(zip(("header", "records", "error"), parse_csv_py(text))))
            size += len(text or "")
            if size >= HELD or n == len(bodies):
                piece = kept.slice(start, n - start)
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(parsed, ARROW_PARSED)], [*kept.schema.names, "p"])
                start, size, parsed = n, 0, []


def parse_csv_text(files: DataFrame) -> DataFrame:
    """``files`` with ``p``, the parsed text, in place of their ``body``."""
    kept = files.drop("body")
    return files.mapInArrow(_parse_batches, T.StructType([*kept.schema.fields, T.StructField("p", PARSED)]))


@F.pandas_udf(T.ArrayType(T.StringType()))
def parse_header(bodies: pd.Series) -> pd.Series:
    return bodies.map(header_py)


def _int_value(v: Column) -> Column:
    """bigint of an id field: NULL for empty, else the integer (blanks allowed)."""
    return F.when(v.rlike(INTEGER_TEXT), F.btrim(v, F.lit(" \t")).try_cast("bigint"))


def bad_id(v: Column) -> Column:
    """True for an id field that is neither empty nor an integer."""
    return v.isNotNull() & (v != "") & _int_value(v).isNull()


def import_summary(files: DataFrame) -> DataFrame:
    """Per file: parsed header and records, cleaned names and types, the
    import verdict ``ok`` with a ``reason`` when it fails, ``row_count`` and the
    ``schema`` text ('name type' pairs joined by ', ').  ``files`` needs
    file_id, file_name and body; other columns are kept.

    The result is checkpointed to the shared checkpoint folder: it is read by
    several consumers (cells, statuses, merges), and a filter on ``ok`` would
    otherwise be pushed below the projections and re-derive the header names
    inside every per-record check."""
    keep = [c for c in files.columns if c != "body"]
    p = parse_csv_text(files)
    names = F.transform(F.col("p.header"), lambda x: clean_column_name(x))
    p = p.select(*keep, F.col("p.header").alias("raw_names"), names.alias("names"),
                 F.col("p.records").alias("records"), F.col("p.error").alias("error"))
    types = F.transform("names", lambda n: column_type(n))
    p = p.select("*", types.alias("types"))
    ncols = F.size("names")
    id_idx = F.filter(F.sequence(F.lit(0), F.greatest(ncols - 1, F.lit(0))),
                      lambda i: (i < ncols) & (F.get(F.col("types"), i) == "bigint"))
    p = p.select("*", id_idx.alias("id_idx"))
    ids = F.col("id_idx")

    def repeated(i: Column) -> Column:
        vals = F.filter(F.transform("records", lambda r: _int_value(F.get(r, i))),
                        lambda x: x.isNotNull())
        return F.size(vals) != F.size(F.array_distinct(vals))

    flags = p.select(
        "*",
        F.exists("names", lambda n: (n == "") | (F.size(F.filter("names", lambda m: m == n)) > 1))
        .alias("_bad_name"),
        F.exists("records", lambda r: F.size(r) != F.size("names")).alias("_ragged"),
        F.exists("records", lambda r: F.exists(ids, lambda i: bad_id(F.get(r, i))))
        .alias("_bad_int"),
        F.exists(ids, repeated).alias("_repeated"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("_bad_name"), F.lit("empty or repeated column name"))
              .when(F.col("_ragged"), F.lit("ragged row"))
              .when(F.col("_bad_int"), F.lit("id value is not an integer"))
              .when(F.col("_repeated"), F.lit("repeated id value")))
    flags = flags.select("*", reason.alias("reason"))
    schema = F.array_join(F.transform(F.arrays_zip("names", "types"),
                                      lambda z: F.concat_ws(" ", z["names"], z["types"])), ", ")
    checkpoint_dir(files.sparkSession)
    return flags.select(*keep, clean_table_name(F.col("file_name")).alias("table_name"),
                        "raw_names", "names", "types", "records",
                        "reason", F.col("reason").isNull().alias("ok"),
                        F.size("records").cast("bigint").alias("row_count"),
                        schema.alias("schema")).checkpoint(eager=True)


def loaded_value(v: Column, typ: Column) -> Column:
    """The loaded text of a field: bigint fields in plain decimal, text as is."""
    return F.when(typ == "bigint", _int_value(v).cast("string")).otherwise(v)


def imported_cells(summary: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data record and column of each clean file:
    (keep..., file_id, table_name, record_no, column_no, column_name,
    column_type, value)."""
    keep = keep or []
    ok = summary.filter("ok")
    recs = ok.select(*keep, "file_id", "table_name", "names", "types",
                     F.posexplode("records").alias("rec_i", "rec"))
    cells = recs.select(*keep, "file_id", "table_name", (F.col("rec_i") + 1).cast("int").alias("record_no"),
                        F.posexplode(F.arrays_zip("names", "types", "rec")).alias("col_i", "z"))
    return cells.select(*keep, "file_id", "table_name", "record_no",
                        (F.col("col_i") + 1).cast("int").alias("column_no"),
                        F.col("z.names").alias("column_name"), F.col("z.types").alias("column_type"),
                        loaded_value(F.col("z.rec"), F.col("z.types")).alias("value"))


def header_columns(files: DataFrame) -> DataFrame:
    """One row per header field of every file, also of files that fail later on: (file_id, column_no, raw_name, column_name,
    column_type, valid); valid is false for an empty name or one repeated in
    the same header."""
    heads = files.select("file_id", parse_header("body").alias("raw_names"))
    heads = heads.withColumn("names", F.transform("raw_names", lambda x: clean_column_name(x)))
    heads = heads.withColumn("types", F.transform("names", lambda n: column_type(n)))
    rows = heads.select(
        "file_id", "names", F.posexplode(F.arrays_zip("raw_names", "names", "types")).alias("i", "z"))
    return rows.select(
        "file_id", (F.col("i") + 1).cast("int").alias("column_no"),
        F.col("z.raw_names").alias("raw_name"), F.col("z.names").alias("column_name"),
        F.col("z.types").alias("column_type"),
        ((F.col("z.names") != "") &
         (F.size(F.filter("names", lambda m: m == F.col("z.names"))) == 1)).alias("valid"))


def fixed_layout_records(files: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Stage files under a fixed declared layout, binding fields by position
    and skipping the header record unread.  A file loads only if every record
    has the layout's field count, bigint fields are empty or integers, and the
    first bigint column (the key) does not repeat; else it gives no rows.
    Returns (file_id, record_no, layout columns...)."""
    keep = [c for c in files.columns if c != "body"]
    p = parse_csv_text(files).select(
        *keep, F.col("p.records").alias("records"), F.col("p.error").alias("error"))
    n = len(layout)
    int_pos = [i for i, (_, t) in enumerate(layout) if t == "bigint"]
    ragged = F.exists("records", lambda r: F.size(r) != n)
    bad_int = F.exists("records", lambda r: _any(bad_id(F.get(r, F.lit(i))) for i in int_pos))
    key = int_pos[0]
    keys = F.filter(F.transform("records", lambda r: _int_value(F.get(r, F.lit(key)))),
                    lambda x: x.isNotNull())
    ok = F.col("error").isNull() & ~ragged & ~bad_int & (F.size(keys) == F.size(F.array_distinct(keys)))
    good = p.filter(ok).select("file_id", F.posexplode("records").alias("i", "r"))
    cols = []
    for j, (name, typ) in enumerate(layout):
        v = F.get(F.col("r"), F.lit(j))
        cols.append((_int_value(v) if typ == "bigint" else v).alias(name))
    return good.select("file_id", (F.col("i") + 1).cast("int").alias("record_no"), *cols)


def _any(conds):
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
