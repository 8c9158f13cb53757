"""Importing CSV files from storage: listing rules, validation and the table
store's full-refresh semantics, on files written here (made-up contents)."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablewright.operators.constraints import ConstraintViolation
from tablewright.plans.files import import_csv_path, upsert_csv_path
from tablewright.plans.uploads import stored_table


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_folder_listing_and_statuses(spark):
    d = tempfile.mkdtemp(prefix="csvdir-")
    os.mkdir(os.path.join(d, "sub"))
    _write(d, "a.csv", 'Customer ID,"Full Name"\n1,"x, y"\n2,"line\nbreak"\n')
    _write(d, "B.CSV", "id\n9\n")
    _write(d, "n.txt", "id\n8\n")
    _write(os.path.join(d, "sub"), "c.csv", "id\n7\n")
    _write(d, "br[1].csv", "id\n5\n")
    out = {r.file_name: r for r in import_csv_path(spark, d).collect()}
    assert set(out) == {"a.csv", "br[1].csv"}
    assert out["a.csv"].status == "imported" and out["a.csv"].row_count == 2
    assert out["a.csv"].schema == "customer_id bigint, full_name string"
    assert out["br[1].csv"].table_name == "br_1_"


def test_folder_is_all_or_nothing(spark):
    d = tempfile.mkdtemp(prefix="csvdir-")
    _write(d, "good.csv", "id\n1\n")
    _write(d, "bad.csv", "id\n1\n1\n")
    _write(d, "_hidden.csv", "id\n3\n")
    _write(d, "empty.csv", "")
    out = {r.file_name: r.status for r in import_csv_path(spark, d).collect()}
    assert out == {"good.csv": "blocked", "bad.csv": "failed", "_hidden.csv": "blocked",
                   "empty.csv": "failed"}


def test_reimport_replaces_table(spark):
    d1, d2 = tempfile.mkdtemp(prefix="csv1-"), tempfile.mkdtemp(prefix="csv2-")
    store = tempfile.mkdtemp(prefix="store-") + "/tables"
    _write(d1, "t.csv", "id,a\n1,x\n2,y\n")
    _write(d2, "t.csv", "id,b,c\n5,p,q\n")
    import_csv_path(spark, os.path.join(d1, "t.csv"), store).collect()
    import_csv_path(spark, os.path.join(d2, "t.csv"), store).collect()
    table = stored_table(spark, store, "t")
    assert table.columns == ["record_no", "id", "b", "c"]
    assert [tuple(r) for r in table.collect()] == [(1, 5, "p", "q")]
    _write(d1, "t.csv", "id,d\n")
    import_csv_path(spark, os.path.join(d1, "t.csv"), store).collect()
    table = stored_table(spark, store, "t")
    assert table.dtypes == [("record_no", "int"), ("id", "bigint"), ("d", "string")] and not table.count()


def test_load_csv_like_binds_by_position(spark):
    from tablewright.plans.files import load_csv_like
    d = tempfile.mkdtemp(prefix="csvdir-")
    _write(d, "r.csv", "whatever,header\n1, 2 ,x\n,3,\"\"\n")
    _write(d, "bad.csv", "a,b\n1,x,y\n")
    rows = load_csv_like(spark, d, [("rental_id", "bigint"), ("movie_id", "bigint"),
                                    ("status", "string")]).collect()
    assert sorted((r.record_no, r.rental_id, r.movie_id, r.status) for r in rows) == \
        [(1, 1, 2, "x"), (2, None, 3, "")]


def test_conform_and_cast_columns(spark):
    from pyspark.sql import types as T
    from tablewright.operators.typed import cast_columns, conform_columns
    df = spark.createDataFrame([(" 7", "A", "2024-1-2", "x")],
                               '`Customer ID` string, `"Full Name"` string, released string, y string')
    c = conform_columns(df)
    assert c.columns == ["customer_id", "full_name", "released", "y"]
    assert c.schema["customer_id"].dataType == T.LongType() and c.collect()[0][0] == 7
    schema = T.StructType([T.StructField("year", T.IntegerType()),
                           T.StructField("release_date", T.DateType())])
    typed = cast_columns(df.withColumnRenamed("y", "year"), schema, {"release_date": "released"})
    row = typed.collect()[0]
    assert row.year is None and str(row.release_date) == "2024-01-02"
    assert row._violations == ["year"]


def test_any_csv_file_name(spark):
    d, store = tempfile.mkdtemp(prefix="csvdir-"), tempfile.mkdtemp(prefix="store-") + "/tables"
    names = ["a+b.csv", "_x.csv", ".y.csv", "50% é.csv"]
    for n, name in enumerate(names):
        _write(d, name, f"id\n{n}\n")
    assert {r.file_name: r.status for r in import_csv_path(spark, d, store).collect()} == dict.fromkeys(names, "imported")
    assert [tuple(r) for r in stored_table(spark, store, "_x").collect()] == [(1, 1)]


def test_upsert_csv_path(spark):
    d = tempfile.mkdtemp(prefix="csvdir-")
    path = os.path.join(d, "in.csv")
    _write(d, "in.csv", "id,name\n2,new\n3,\n,\"\"\n")
    assert upsert_csv_path(spark, path, "no_such_table") is None
    spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, name string, city string") \
        .write.option("path", d + "/people").saveAsTable("people")
    changes = upsert_csv_path(spark, path, "people").collect()
    assert sorted(r.operation for r in changes) == ["INSERT", "INSERT", "UPDATE"]
    want = {(1, "a", "x"), (2, "new", None), (3, None, None), (None, "", None)}
    assert {tuple(r) for r in spark.table("people").collect()} == want
    _write(d, "in.csv", "id,name\n2,new\n2,again\n")
    with pytest.raises(ConstraintViolation):
        upsert_csv_path(spark, path, "people")
    assert {tuple(r) for r in spark.table("people").collect()} == want
