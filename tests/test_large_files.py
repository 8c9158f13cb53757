"""CSV files cut into many parts, against the standard library's reader over whole texts."""

import csv
import glob
import io
import random

import pyarrow as pa
import pytest

from tablewright.plans import rentals
from tablewright.plans.files import import_csv_path, load_csv_like, upsert_csv_path
from tablewright.plans.uploads import stored_table, store_tables
from tablewright.sources import csvfiles, csvtext
from tablewright.sources.csvrecords import read_csv_records, read_large_csv, summarize

from .conftest import data_dir


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of at most 300 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def text(rows, end="\n"):
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set('",\n\r') else v
    return end.join(",".join(map(field, r)) for r in rows)


def records(n, seed=1):
    rng = random.Random(seed)
    odd = [None, "", "a,b", 'say "hi"', "two\nlines", "\n\n", '"\n"', "é ", "x" * 700, "a\n" * 400, '","', "plain"]
    return [["film id", "title", "plot"]] + [[str(i), rng.choice(odd), rng.choice(odd)] for i in range(1, n + 1)]


@pytest.mark.parametrize("end, last", [("\n", ""), ("\n", "\n"), ("\r\n", "\r\n")])
def test_records_of_a_file_in_parts(spark, small_parts, tmp_path, end, last):
    body = "﻿" + text(records(150), end) + last
    (tmp_path / "film list.csv").write_bytes(body.encode())
    (tmp_path / "b.csv").write_text("id\n5\n")
    files, found = read_csv_records(spark, str(tmp_path))
    ids = {r.file_name: r.file_id for r in files.collect()}
    rows = found.where(f"file_id = {ids['film list.csv']}").orderBy("record_no").collect()
    want = list(csv.reader(io.StringIO(body[1:], newline=""), quoting=csv.QUOTE_NOTNULL))
    assert [r.fields for r in rows] == want == records(150)
    assert [r.record_no for r in rows] == list(range(151))
    summary = {r.file_name: r for r in summarize(files, found).collect()}
    assert summary["film list.csv"].ok and summary["film list.csv"].row_count == 150
    assert summary["b.csv"].schema == "id bigint"


def test_verdicts_over_all_parts(spark, small_parts, tmp_path):
    rows = records(120)
    bodies = {"again": rows + [["7", None, None]], "ragged": rows + [["200", None]], "letters": rows + [["x", None, None]],
              "open": rows + [['201', None, None]], "header": rows[:1], "none": None, "names": [["a", "A"]] + [["1", "2"]]}
    for name, body in bodies.items():
        (tmp_path / f"{name}.csv").write_text(text(body) + ('\n202,"never closed\n' if name == "open" else "\n") if body else "")
    got = {r.table_name: (r.reason, r.row_count) for r in summarize(*read_csv_records(spark, str(tmp_path))).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "again": "repeated id value", "ragged": "ragged row", "letters": "id value is not an integer", "open": "unterminated quoted field",
        "header": None, "none": "no header", "names": "empty or repeated column name"}
    assert got["header"][1] == 0


def test_jobs_read_files_in_parts(spark, small_parts, tmp_path):
    rows = records(90)
    (tmp_path / "films.csv").write_text(text(rows) + "\n")
    store = f"{tmp_path}/store"
    assert [r.status for r in import_csv_path(spark, f"{tmp_path}/films.csv", store).collect()] == ["imported"]
    want = {(i, int(r[0]), *r[1:]) for i, r in enumerate(rows) if i}
    assert {tuple(r) for r in stored_table(spark, store, "films").collect()} == want
    layout = [("film_id", "bigint"), ("title", "string"), ("plot", "string")]
    assert {tuple(r)[1:] for r in load_csv_like(spark, str(tmp_path), layout).collect()} == want
    spark.createDataFrame([(1, "a", "b"), (500, "c", "d")], "film_id bigint, title string, plot string") \
        .write.option("path", f"{tmp_path}/kept").saveAsTable("kept_films")
    assert upsert_csv_path(spark, f"{tmp_path}/films.csv", "kept_films").count() == 90
    assert {tuple(r) for r in spark.table("kept_films").collect()} == {r[1:] for r in want} | {(500, "c", "d")}


def test_a_stopped_import_leaves_the_old_table(spark, tmp_path, monkeypatch):
    (tmp_path / "t.csv").write_text("record_no,a\n8,old\n")
    store = f"{tmp_path}/store"
    import_csv_path(spark, f"{tmp_path}/t.csv", store).collect()
    (tmp_path / "t.csv").write_text("id,b,c\n1,new,er\n")
    summary = summarize(*read_csv_records(spark, f"{tmp_path}/t.csv"))
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(type(summary), "coalesce", lambda *_: (_ for _ in ()).throw(OSError("stopped between the writes")))
        store_tables(summary, store, cells=spark.createDataFrame([(1, "t", 1, 1, "id", "bigint", "1")],
                     "file_id long, table_name string, record_no long, column_no int, column_name string, column_type string, value string"))
    table = stored_table(spark, store, "t")
    assert table.columns == ["record_no", "a"] and [tuple(r) for r in table.collect()] == [("8", "old")]


def test_parsed_texts_leave_in_pieces():
    """Thousands of files in one batch don't pile up as parsed records."""
    bodies = [f"id,note\n{n},x\n" + ",\n" * (csvtext.HELD // 10) for n in range(20)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"file_id": list(range(22)), "body": bodies, "folder": ["f"] * 22})
    pieces = list(csvtext._parse_batches([batch]))
    assert [i for p in pieces for i in p.column("file_id").to_pylist()] == list(range(22))
    assert max(sum(len(bodies[i] or "") for i in p.column("file_id").to_pylist()) for p in pieces) < 2 * csvtext.HELD
    assert pieces[0].column("p")[0].as_py()["records"][0] == ["0", "x"] and pieces[-1].column("p")[-1].as_py()["error"] == "no header"


class OtherStorage:
    """A local folder that passes for storage which joins files by itself, or can't."""

    def __init__(self, fs, joins):
        self.fs, self.joins = fs.getRawFileSystem(), joins

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def getUri(self):
        return self.fs.getUri().create("other:/")

    def hasPathCapability(self, *_):
        return self.joins


@pytest.mark.parametrize("storage", ["local", "joins", "plain"])
def test_single_files_written_and_read_by_many_tasks(spark, small_parts, tmp_path, monkeypatch, storage):
    if storage != "local":
        find = csvfiles._fs
        monkeypatch.setattr(csvfiles, "_fs", lambda *x: (find(*x)[0], OtherStorage(find(*x)[1], storage == "joins")))
    odd = [None, "", "a,b", 'say "hi"', "two\nlines", "a\rb", "\r\n", " x ", "\\", "é"]
    want = [(n // 100, n, odd[n % 10]) for n in range(300)]
    rows = spark.createDataFrame(want, "day int, n int, note string").repartitionByRange(7, "n").sortWithinPartitions("n")
    csvfiles.export_single_files(rows, f"{tmp_path}/days", "day")
    for day in range(3):
        [path] = glob.glob(f"{tmp_path}/days/day={day}/*.csv")
        with open(path, newline="") as f:
            assert list(csv.reader(f, quoting=csv.QUOTE_NOTNULL)) == [["n", "note"], *([str(n), v] for d, n, v in want if d == day)]
    if storage == "local":
        csvfiles.export_csv(rows, f"{tmp_path}/all", single_file=True)
        assert len(glob.glob(f"{tmp_path}/all/*.csv")) == 1
        found = read_large_csv(spark, f"{tmp_path}/all", rows.schema)
        assert found.rdd.getNumPartitions() > 5 and sorted(map(tuple, found.collect()), key=lambda r: r[1]) == want


def test_report_file_is_read_by_many_tasks(spark, small_parts):
    assert rentals.rental_detail_export(spark, data_dir("sf0.001")).rdd.getNumPartitions() > 5
