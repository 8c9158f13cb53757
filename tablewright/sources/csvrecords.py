"""CSV files of any size, read by many tasks each.

A line break may stand inside a quoted field, so a task that starts somewhere in a file
can't tell by itself where a record begins.  The number of quotes before that place can:
it is odd inside a quoted field.  So the quotes of each part are counted first, which
takes one pass of Spark's own line reader, and then every part is parsed on its own.  The
record that a border cuts is put together from its pieces afterwards."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import clean_column_name, clean_table_name, column_type
from ..session import checkpoint_dir
from .csvfiles import full_path, glob_escape, listed_csv_files
from .csvtext import BOM, bad_id, loaded_value

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED = "file_id long, part long, nth long, fields array<string>, piece string, begins boolean, error string"


def _plain_path(path: Column, encoded: bool = True) -> Column:
    """A path in one form, whether a file system names it or (encoded) Spark's reader."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))) if encoded else path
    return F.regexp_replace(decoded, r"^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def _rows(text: str) -> tuple[list[list], str | None]:
    """Records of a text, None for an unquoted empty field, and what is wrong with it."""
    try:
        return [r or [None] for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)], None
    except csv.Error as e:
        return [], f"malformed csv: {e}"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (file_id, part, inside, value) to records.  The lines of a part follow one
    another; ``inside`` says whether it starts within a quoted field."""
    csv.field_size_limit(2**31 - 1)
    place, held, last, quoted, cut_off, nth, out = None, [], 0, False, False, 0, []  # last: where the latest record begins

    def add(fields=None, piece=None, begins=True, error=None):
        nonlocal nth
        out.append((*place, nth, fields, piece, begins, error))
        nth += begins

    def finish(lines: list[str]) -> None:
        """Records of lines that end where a record ends, or the end of one begun before."""
        if cut_off:
            add(piece="\n".join(lines), begins=False)
        elif lines:
            rows, error = _rows("\n".join(lines) + "\n")
            for fields in rows:
                add(fields)
            if error:
                add(error=error)

    def end_part() -> None:
        if held and quoted and not cut_off:
            finish(held[:last])
            add(piece="\n".join(held[last:]))
        elif held:
            finish(held)

    for batch in batches:
        for file_id, part, inside, line in zip(*(batch.column(c).to_pylist() for c in ("file_id", "part", "inside", "value"))):
            if (file_id, part) != place:
                end_part()
                place, held, quoted, cut_off, nth = (file_id, part), [], inside, inside, 0
                line = line.removeprefix(BOM) if part == 0 else line
            if held and not quoted and (cut_off or len(held) >= 1000):
                finish(held)
                held, cut_off = [], False
            last = last if quoted else len(held)
            held.append(line)
            quoted ^= line.count('"') & 1
        if out:
            yield pa.RecordBatch.from_arrays(_columns(out), SCHEMA.names)
            out.clear()
    end_part()
    if out:
        yield pa.RecordBatch.from_arrays(_columns(out), SCHEMA.names)


SCHEMA = pa.schema([("file_id", pa.int64()), ("part", pa.int64()), ("nth", pa.int64()), ("fields", pa.list_(pa.string())),
                    ("piece", pa.string()), ("begins", pa.bool_()), ("error", pa.string())])


def _columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array(x, f.type) for x, f in zip(zip(*rows), SCHEMA)]


def _parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for records put together from pieces."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            rows, error = _rows(row["piece"])
            error = "unterminated quoted field" if row["piece"].count('"') % 2 else error
            out.append((row["file_id"], row["part"], row["nth"], None if error else rows[0], None, True, error))
        if out:
            yield pa.RecordBatch.from_arrays(_columns(out), SCHEMA.names)


def csv_records(files: DataFrame) -> DataFrame:
    """(file_id, record_no, fields, error) for every record of ``files`` (file_id, path),
    the header being record 0.

    The rules are those of the reader for texts in a table, but for one: a quote always
    opens or closes a quoted field, so quotes inside unquoted fields must come in pairs
    if the file has line breaks inside fields.  A record must fit into a task; a file need
    not.  A file without any line gives no record."""
    spark = files.sparkSession
    checkpoint_dir(spark)
    paths = [(r.file_id, full_path(spark, r.path)) for r in files.select("file_id", "path").collect()]
    if not paths:
        return spark.createDataFrame([], "file_id long, record_no long, fields array<string>, error string")
    named = spark.createDataFrame(paths, "file_id long, path string").select("file_id", _plain_path(F.col("path"), False).alias("path"))
    lines = (spark.read.option("lineSep", "\n").text([glob_escape(p) for _, p in paths])
             .select(_plain_path(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
             .join(F.broadcast(named), "path"))  # one row a file
    quotes = lines.groupBy("file_id", "part").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("file_id", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One row for each part that a task reads, and a join that leaves the lines in order.
    parsed = (lines.join(F.broadcast(inside), ["file_id", "part"]).select("file_id", "part", "inside", "value")
              .mapInArrow(_parse, PARSED).checkpoint())
    pieces = parsed.where("piece is not null")
    order = Window.partitionBy("file_id").orderBy("part", "begins")
    joined = (pieces.withColumn("record", F.sum(F.col("begins").cast("int")).over(order))
              .groupBy("file_id", "record")
              .agg(F.min(F.struct("part", (~F.col("begins")).alias("later"), "nth")).alias("first"),
                   F.array_sort(F.collect_list(F.struct("part", "begins", "piece"))).alias("pieces"))
              .select("file_id", "first.part", "first.nth", F.array_join(F.transform("pieces", lambda p: p["piece"]), "\n").alias("piece"))
              .mapInArrow(_parse_joined, PARSED))
    offsets = parsed.groupBy("file_id", "part").agg(F.count_if("begins").alias("n")).select(
        "file_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return (parsed.where("piece is null").unionByName(joined).join(F.broadcast(offsets), ["file_id", "part"])
            .select("file_id", (F.col("earlier") + F.col("nth")).alias("record_no"), "fields", "error"))


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The CSV files that ``path`` stands for (file_id, file_name, path), and their
    checkpointed records."""
    files = listed_csv_files(spark, path)
    return files, csv_records(files).checkpoint()


def summarize(files: DataFrame, records: DataFrame) -> DataFrame:
    """Import verdict of each file: the columns of ``files``, table_name, names, types, ok,
    reason, row_count and schema, by the same rules as for texts in a table.  Only ids are
    shuffled, to find repeated ones."""
    header = records.where("record_no = 0").select("file_id", F.transform("fields", lambda x: clean_column_name(F.coalesce(x, F.lit("")))).alias("names"))
    # One row a file, made once: the names would otherwise be worked out again for every record.
    header = header.withColumn("types", F.transform("names", lambda n: column_type(n))).checkpoint()
    data = records.where("record_no > 0 or error is not null").join(F.broadcast(header), "file_id", "left")
    ids = F.filter(F.transform("types", lambda t, i: F.when(t == "bigint", i)), lambda i: i.isNotNull())
    checked = data.withColumn("ids", ids)
    broken = checked.groupBy("file_id").agg(
        F.count("*").alias("row_count"), F.max("error").alias("error"),
        F.bool_or(F.size("fields") != F.size("names")).alias("ragged"),
        F.bool_or(F.exists("ids", lambda i: bad_id(F.get("fields", i)))).alias("bad_int"))
    repeated = (checked.select("file_id", F.explode("ids").alias("i"), "fields")
                .select("file_id", "i", loaded_value(F.get("fields", F.col("i")), F.lit("bigint")).alias("id"))
                .where("id is not null").groupBy("file_id", "i", "id").count().where("count > 1")
                .select("file_id", F.lit(True).alias("repeated")).distinct())
    s = files.join(F.broadcast(header), "file_id", "left").join(F.broadcast(broken), "file_id", "left").join(repeated, "file_id", "left")
    reason = F.coalesce(
        F.col("error"), F.when(F.col("names").isNull(), "no header"),
        F.when(F.exists("names", lambda n: n == "") | (F.size(F.array_distinct("names")) < F.size("names")), "empty or repeated column name"),
        F.when(F.col("ragged"), "ragged row"), F.when(F.col("bad_int"), "id value is not an integer"),
        F.when(F.col("repeated"), "repeated id value"))
    schema = F.array_join(F.zip_with("names", "types", lambda n, t: F.concat_ws(" ", n, t)), ", ")
    return s.select(*files.columns, clean_table_name(F.col("file_name")).alias("table_name"), "names", "types", reason.alias("reason"),
                    reason.isNull().alias("ok"), F.coalesce("row_count", F.lit(0)).alias("row_count"), schema.alias("schema")).checkpoint()


def record_cells(records: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per data record and column of the files in ``summary``: (file_id,
    table_name, record_no, column_no, column_name, column_type, value)."""
    rows = records.where("record_no > 0").join(F.broadcast(summary.select("file_id", "table_name", "names", "types")), "file_id")
    cells = rows.select("file_id", "table_name", "record_no", F.posexplode(F.arrays_zip("names", "types", "fields")).alias("i", "z"))
    return cells.select("file_id", "table_name", "record_no", (F.col("i") + 1).alias("column_no"), F.col("z.names").alias("column_name"),
                        F.col("z.types").alias("column_type"), loaded_value(F.col("z.fields"), F.col("z.types")).alias("value"))


def columns_by_position(records: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """(file_id, record_no, layout columns...) of data records, fields bound by position;
    missing trailing ones are NULL."""
    return records.where("record_no > 0").select("file_id", "record_no", *(
        loaded_value(F.get("fields", F.lit(i)), F.lit(t)).cast(t).alias(n) for i, (n, t) in enumerate(layout)))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The CSV file at ``path``, or the '.csv' files in that folder, under an explicit schema,
    each read by many tasks.  A malformed record or value is an error."""
    records = csv_records(listed_csv_files(spark, path))
    fits = F.col("error").isNull() & (F.size("fields") == len(schema))
    sound = records.where(F.when(fits, True).otherwise(F.raise_error(F.coalesce("error", F.lit("ragged row"))).cast("boolean")))
    return columns_by_position(sound, [(f.name, f.dataType.simpleString()) for f in schema]).drop("file_id", "record_no")
