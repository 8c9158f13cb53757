"""Upserts into stored tables: only partitions that hold a touched key are rewritten."""

from __future__ import annotations

import os

import pytest

from tablewright.operators.audit import replay, stored_audit
from tablewright.operators.constraints import ConstraintViolation
from tablewright.operators.stored import PART, create_keyed_table, table_columns, upsert_table
from tablewright.plans.files import upsert_csv_path

from .conftest import rows_of

PEOPLE = "id bigint, name string, city string"


def _files(spark, table):
    return set(spark.table(table).inputFiles())


def test_small_upsert_leaves_other_files(spark, tmp_path):
    rows = [(i, f"n{i}", "x") for i in range(500)] + [(None, "nobody", None)] * 2
    create_keyed_table(spark.createDataFrame(rows, PEOPLE), "keyed_people", 16)
    before, mode = _files(spark, "keyed_people"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    changes = upsert_table(spark.createDataFrame([(7, "seven"), (900, "new"), (None, "n")], "k int, v string"), "keyed_people")
    assert sorted(r.operation for r in changes.collect()) == ["INSERT", "INSERT", "UPDATE"]
    spark.catalog.refreshTable("keyed_people")
    after = _files(spark, "keyed_people")
    assert 13 <= len(before & after) < 16 and len(after) == 16
    want = [r for r in rows if r[0] != 7] + [(7, "seven", None), (900, "new", None), (None, "n", None)]
    assert rows_of(spark.table("keyed_people").drop(PART)) == rows_of(spark.createDataFrame(want, PEOPLE))
    assert table_columns(spark, "keyed_people") == ["id", "name", "city"]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    with pytest.raises(ConstraintViolation):
        upsert_table(spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), "keyed_people")
    assert _files(spark, "keyed_people") == after
    assert upsert_table(spark.createDataFrame([], "k int, v string"), "keyed_people").isEmpty()
    assert _files(spark, "keyed_people") == after


def test_log_of_uploaded_files_rebuilds_the_table(spark, tmp_path):
    start = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], PEOPLE)
    create_keyed_table(start, "logged_people", 4)
    path, log = str(tmp_path / "in.csv"), str(tmp_path / "log")
    for text in ("id,name\n2,B\n3,c\n", "id,name,city\n3,C,z\n,n,\n"):
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        upsert_csv_path(spark, path, "logged_people", log)
    records = stored_audit(spark, log, "transaction")
    assert sorted(r.log_id for r in records.collect()) == [1, 2, 3, 4] and os.path.exists(log)
    assert rows_of(replay(start, records, "id")) == rows_of(spark.table("logged_people").drop(PART))
