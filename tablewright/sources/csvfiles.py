"""CSV files with a header, written and read so that every value survives.

Spark's CSV defaults alter data: doubled quotes are read as backslash escapes,
padding is trimmed on write, and both NULL and '' read back as NULL.  The
options below keep NULL as an empty unquoted field and '' as a quoted empty
field, double quotes, keep blanks and line breaks inside values."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import job_dir

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n", "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}

# nullValue is a character that never occurs in text, so that only an unquoted
# empty field reads as NULL and a quoted empty field reads as ''.
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "nullValue": "\u0000", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST", "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8", "enforceSchema": "true",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header under folder ``path``.  The write is
    parallel, also if one file is asked for instead of one per partition."""
    if single_file:
        export_single_files(df, path)
    else:
        df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def export_single_files(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write one CSV file with a header under folder ``path``, or with ``by`` one in the
    folder of each value of that column.  Its records are in the order of ``df``'s
    partitions.

    Each task writes the records that it has, and these parts are then joined: on a local or
    mounted file system by tasks that each copy a part to its place in the file, elsewhere by
    the file system itself.  Storage that can't join files gets each file from one task."""
    spark = df.sparkSession
    folder, fs = _fs(spark, path)
    local = fs.getUri().getScheme() == "file"

    def write(rows: DataFrame, mode: str, **options: str) -> list[tuple[str, str, int]]:
        writer = rows.write.mode(mode).options(**WRITE_OPTIONS | options)
        (writer.partitionBy(by) if by else writer).csv(path)
        found, files = fs.listFiles(folder, True), []
        while found.hasNext():
            status = found.next()
            if status.getPath().getName().endswith(".csv"):
                files.append((status.getPath().getParent().toString(), status.getPath().getName(), status.getLen()))
        return files

    if not local and not fs.hasPathCapability(folder, "fs.capability.paths.concat"):
        write(df.repartition(by).sortWithinPartitions(by) if by else df.repartition(1), "overwrite")
        return
    names = [c for c in df.columns if c != by]
    places = df.select(by).distinct() if by else spark.range(0, 1, 1, 1)
    headers = write(places.select(*([by] if by else []), *(F.lit(c).alias(c) for c in names)), "overwrite", header="false")
    parts = sorted(set(write(df, "append", header="false")) - set(headers), key=lambda part: (len(part[1]), part[1]))
    joined = {place: [(name, size)] for place, name, size in headers}
    for place, name, size in parts:
        joined[place].append((name, size))
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    whole = f"whole-{uuid.uuid4().hex}.csv"
    if local:
        copies = []
        for place, files in joined.items():
            at, place = 0, new_path(place).toUri().getPath()
            for name, size in files:
                copies.append((f"{place}/{name}", f"{place}/{whole}", at))
                at += size
        spark.sparkContext.parallelize(copies, len(copies)).foreach(_copier())
    for place, files in joined.items():
        sources = spark.sparkContext._gateway.new_array(new_path, len(files))
        for n, (name, _) in enumerate(files):
            sources[n] = new_path(place, name)
        if not local:
            target = new_path(place, whole)
            fs.create(target).close()
            fs.concat(target, sources)
        for source in sources:
            fs.delete(source, False)


def _copier():
    def copy(part: tuple[str, str, int]) -> None:
        """Copy a file to its place in another, which tasks fill at the same time."""
        source, target, at = part
        with open(source, "rb") as f, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(at)
            shutil.copyfileobj(f, out, 1 << 20)
    return copy


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``export_csv`` (or any RFC 4180 file with a
    header) under an explicit schema.  Quoted line breaks make each file one
    read task; ``csvrecords.read_large_csv`` reads a large file by many."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's name before it."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def list_csv_entries(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(file name, full path) of the files an import call covers: the file
    itself whatever its extension, or, for a folder, its files whose names end
    in '.csv' (case-sensitive, not recursive).  Only names are listed on the
    driver; contents are read by the executors."""
    p, fs = _fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isFile():
        return [(p.getName(), p.toString())]
    return sorted((s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(".csv"))


def glob_escape(path: str) -> str:
    return "".join("\\" + ch if ch in "[]{}*?\\" else ch for ch in path)


def listed_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_id, file_name, path) of the files that an import of ``path`` covers."""
    files = [(i, name, _readable(spark, name, full)) for i, (name, full) in enumerate(list_csv_entries(spark, path), 1)]
    return spark.createDataFrame(files, "file_id bigint, file_name string, path string")


def _readable(spark: SparkSession, name: str, full: str) -> str:
    """A path that Spark can read a file by.  Its sources pass over names starting
    with '_' or '.', so such a file is copied under another name beside the job outputs."""
    if not name.startswith(("_", ".")):
        return full
    plain = f"{uuid.uuid4().hex}.csv"
    source, fs = _fs(spark, full)
    target, target_fs = _fs(spark, f"{job_dir(spark, 'renamed_csv_files')}/{plain}")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source, target_fs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return target.toString()
