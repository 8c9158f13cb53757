"""Operator rules on small rows built here, including odd ones (NULLs, empty
strings, repeats).  Names, e-mails and files below are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.casts import strict_date, strict_int
from tablewright.functions.lists import list_items
from tablewright.operators import audit as A
from tablewright.operators import constraints as C
from tablewright.operators import mutate as M
from tablewright.operators import normalize as N
from tablewright.operators.keys import dense_sequence, next_keys
from tablewright.sources.csvfiles import export_csv, read_csv
from tablewright.sources.csvtext import import_summary, imported_cells, parse_csv_py
from tablewright.tables import MOVIE_RENTAL

from .conftest import rows_of

KV = "k bigint, v string"


def test_upsert_rules(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], KV)
    source = spark.createDataFrame([(1, "a"), (2, None), (4, "d"), (None, "m")], KV)
    m = M.upsert(target, source, "k")
    assert rows_of(m.table) == rows_of(spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (4, "d"), (None, "n"), (None, "m")], KV))
    ops = sorted(r.operation for r in m.changes.collect())
    assert ops == ["INSERT", "INSERT", "UPDATE", "UPDATE"]


def test_upsert_rejects_repeated_source_key(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    source = spark.createDataFrame([(1, "x"), (1, "y")], KV)
    with pytest.raises(C.ConstraintViolation):
        M.upsert(target, source, "k")


def test_upsert_twice_is_upsert_once(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    source = spark.createDataFrame([(2, "z"), (5, "e")], KV)
    once = M.upsert(target, source, "k").table
    twice = M.upsert(once, source, "k").table
    assert rows_of(once) == rows_of(twice)


def test_batches_apply_in_arrival_order(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    lines = spark.createDataFrame(
        [(10, 1, "2024-01-02", 1, "late"), (20, 1, "2024-01-01", 1, "early"),
         (20, 2, "2024-01-01", 7, "new"), (10, 2, "2024-01-02", 7, "again"),
         (30, 1, "2024-01-03", 9, "x"), (30, 2, "2024-01-03", 9, "y")],
        "batch_id bigint, line_no int, arrived string, k bigint, v string"
    ).withColumn("arrived_at", F.col("arrived").cast("timestamp_ntz")).drop("arrived")
    verdicts = M.batch_verdicts(lines, "k", "batch_id", "arrived_at")
    assert {r.batch_id: r.verdict for r in verdicts.collect()} == {10: "accepted", 20: "accepted",
                                                                   30: "rejected"}
    accepted = M.accepted_lines(lines, verdicts, "batch_id")
    table = M.apply_batches(target, accepted, "k", ["k", "v"])
    assert rows_of(table) == [(1, "late"), (7, "again")]
    ops = {(r.batch_id, r.line_no): r.operation for r in
           M.batch_changes(target, accepted, "k", ["k", "v"]).collect()}
    assert ops == {(20, 1): "UPDATE", (20, 2): "INSERT", (10, 1): "UPDATE", (10, 2): "UPDATE"}


def test_audit_insert_then_delete(spark):
    # Fifteen made-up customers inserted without ids, then those aged '53' deleted.
    schema = "customer_id bigint, customer_name string, age string"
    empty = spark.createDataFrame([], schema)
    rows = spark.createDataFrame([(f"Name {i}", str(20 + i)) for i in range(14)] + [("Name X", "53")],
                                 "customer_name string, age string")
    ins = M.insert(empty, rows)
    dele = M.delete(ins.table, F.col("age") == "53")
    assert dele.table.count() == 14
    records = A.audit_records(ins.changes).unionByName(A.audit_records(dele.changes))
    log = A.number_records(records, ["operation", "new_data", "old_data"]).collect()
    assert len(log) == 16 and sorted(r.log_id for r in log) == list(range(1, 17))
    for r in log:
        image = json.loads(r.new_data or r.old_data)
        assert "customer_id" in image and image["customer_id"] is None
    assert [r.operation for r in log].count("DELETE") == 1


def test_replay_rebuilds_table(spark, tmp_path):
    start = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    up = M.upsert(start, spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], KV), "k")
    de = M.delete(up.table, F.col("k") == 1)
    records = (A.audit_records(up.changes.withColumn("step", F.lit(1)), ["step"])
               .unionByName(A.audit_records(de.changes.withColumn("step", F.lit(2)), ["step"])))
    log = A.append_audit(records, str(tmp_path / "log"), ["step", "operation", "new_data"], "step")
    assert rows_of(A.replay(start, log, "k")) == rows_of(de.table)


def test_list_items_edge_cases(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a, a"), (4, "a,,b"), (5, " x ,y,")],
                               "id int, cell string")
    got = {r.id: r.items for r in df.select("id", list_items("cell").alias("items")).collect()}
    assert got == {1: None, 2: None, 3: ["a", "a"], 4: ["a", "", "b"], 5: ["x", "y", ""]}
    pairs = N.bridge_pairs(df.withColumnRenamed("cell", "genre"), "id", ["genre"])
    counts = {}
    for r in pairs.collect():
        counts[r.id] = counts.get(r.id, 0) + 1
    assert counts == {3: 1, 4: 3, 5: 3}


def test_strict_casts(spark):
    df = spark.createDataFrame([(" 41",), ("41.0",), ("-3",), ("+7",), ("",), (None,), ("x",),
                                ("99999999999",)], "v string")
    assert [r[0] for r in df.select(strict_int("v")).collect()] == [41, None, -3, 7, None, None,
                                                                    None, None]
    d = spark.createDataFrame([("2023-2-3",), ("2/3/2023",), ("2023-02-30",), ("N/A",), ("",),
                               ("1999",), ("2023-02-03 x",)], "v string")
    got = [str(r[0]) if r[0] else None for r in d.select(strict_date("v")).collect()]
    assert got == ["2023-02-03", "2023-02-03", None, None, None, None, None]


def test_status_default_and_domain(spark):
    rows = spark.createDataFrame([(1, 1, 1, None, None)],
                                 "rental_id bigint, customer_id bigint, movie_id bigint, "
                                 "rental_date date, due_date date")
    out = C.apply_defaults(rows, MOVIE_RENTAL).collect()[0]
    assert out.status == "rented" and out.return_date is None
    explicit = C.apply_defaults(rows.withColumn("status", F.lit(None).cast("string")), MOVIE_RENTAL)
    assert explicit.collect()[0].status is None
    st = spark.createDataFrame([("rented",), (None,), ("stolen",), ("Returned",)], "status string")
    assert sorted(r.status for r in C.domain_violations(st, "status", ["rented", "returned",
                                                                        "late", "lost"]).collect()) \
        == ["Returned", "stolen"]


def test_constraint_checks(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, None), (4, None), (None, " A@x")],
                               "id bigint, email string")
    assert rows_of(C.unique_violations(df, ["email"])) == [("a@x", 2)]
    keys = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a bigint, b string")
    assert rows_of(C.key_violations(keys, ["a", "b"])) == [(1, "x", 2, "repeated"),
                                                          (2, None, 1, "null")]
    lengths = spark.createDataFrame([(1, "abc   "), (2, "abcd")], "id bigint, v string")
    assert rows_of(C.length_violations(lengths, {"v": 3}, ["id"])) == [(2, "v", 4)]


def test_delete_cascade_and_restrict(spark):
    movies = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    bridge = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "movie_id bigint, genre_id int")
    rentals = spark.createDataFrame([(2, 100)], "movie_id bigint, rental_id bigint")
    doomed = movies
    refused = C.blocked_deletes(doomed, rentals, ["movie_id"])
    assert rows_of(refused) == [(2,)]
    deleted = doomed.join(refused, "movie_id", "left_anti")
    assert rows_of(bridge.join(deleted, "movie_id", "left_anti")) == [(2, 10)]


def test_keys_continue_and_ignore_partitioning(spark):
    names = spark.createDataFrame([("b",), ("a",), ("c",)], "name string").repartition(3)
    first = dense_sequence(names, ["name"], "id")
    assert rows_of(first) == [("a", 1), ("b", 2), ("c", 3)]
    more = spark.createDataFrame([("e",), ("d",)], "name string")
    assert rows_of(next_keys(more, first, "id", ["name"])) == [("d", 4), ("e", 5)]


def test_dimension_law(spark):
    df = spark.createDataFrame([(1, "Drama, Comedy", "Ann"), (2, "Comedy", "Bo, Ann")],
                               "movie_id bigint, genre string, director string")
    pairs = N.bridge_pairs(df, "movie_id", ["genre", "director"])
    dim = N.build_dimension(pairs)
    again = N.build_dimension(pairs, dim)
    assert rows_of(again) == rows_of(dim)


def test_header_cleaning_and_file_checks(spark):
    # Made-up uploaded files: clean, repeated id, untidy header, ragged, id over text.
    files = spark.createDataFrame([
        (1, "Q1 sales - EU.csv", 'Customer ID,"Full Name",Zip-Code\n1,"A, B",01\n2,"",\n'),
        (2, "dup.csv", "id,name\n1,a\n1,b\n"),
        (3, "B.CSV", "﻿a b,a-b\n1,2\n"),
        (4, "ragged.txt", "x,y\n1\n"),
        (5, "video.csv", "video,n\ntrailer.mp4,1\n"),
        (6, "empty ids.csv", "row_id,n\n,1\n,2\n"),
    ], "file_id bigint, file_name string, body string")
    s = {r.file_id: r for r in import_summary(files).collect()}
    assert s[1].ok and s[1].table_name == "q1_sales___eu"
    assert s[1].names == ["customer_id", "full_name", "zip_code"]
    assert s[1].types == ["bigint", "string", "string"]
    assert [s[i].ok for i in (2, 3, 4, 5, 6)] == [False, False, False, False, True]
    assert s[3].table_name == "b_csv"
    cells = {(r.file_id, r.record_no, r.column_no): r.value for r in
             imported_cells(import_summary(files)).collect()}
    assert cells[(1, 1, 2)] == "A, B" and cells[(1, 2, 2)] == "" and cells[(1, 2, 3)] is None


def test_csv_text_parser():
    header, records, error = parse_csv_py('a,b\r\n"x""y","line\nbreak"\n,""\n')
    assert error is None and header == ["a", "b"]
    assert records == [['x"y', "line\nbreak"], [None, ""]]
    # Deliberately broken CSV made up for the test: a quote left open at the end.
    assert parse_csv_py('a,b\n1,"open\n')[2] == "unterminated quoted field"
    assert parse_csv_py('a,b\n1,"x"y\n')[1] == [["1", "xy"]]


def test_csv_export_round_trip_odd_values(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    values = [None, "", 'x"y', "a,b", "  padded  ", "line\nbreak", "cr\r\nlf", "é", "x" * 5000]
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out.csv")
    export_csv(df, path)
    assert rows_of(read_csv(spark, path, schema)) == rows_of(df)


def test_enforce_all_names_failed_checks(spark):
    ok = spark.createDataFrame([(1,)], "a bigint").filter("a > 5")
    bad = spark.createDataFrame([(1,), (1,)], "a bigint")
    C.enforce_all({"fine": ok})
    with pytest.raises(C.ConstraintViolation, match="dup key"):
        C.enforce_all({"fine": ok, "dup key": C.key_violations(bad, ["a"])})


def test_rewritten_batch_keeps_its_ids(spark, tmp_path):
    log = str(tmp_path / "log")

    def append(batch, names):
        rows = spark.createDataFrame([(batch, "INSERT", None, n) for n in names],
                                     "step bigint, operation string, old_data string, new_data string")
        return {r.new_data: r.log_id for r in A.append_audit(rows, log, ["step", "new_data"], "step").collect()}

    assert append(1, ["a", "b"]) == {"a": 1, "b": 2}
    assert append(2, ["c"]) == {"c": 3}
    assert append(1, ["a", "x"]) == {"a": 1, "x": 2}
    assert append(1, ["a", "x", "y"]) == {"a": 4, "x": 5, "y": 6}
    stored = A.stored_audit(spark, log, "step").collect()
    assert {r.new_data: r.log_id for r in stored} == {"c": 3, "a": 4, "x": 5, "y": 6} and len(stored) == 4


def test_times_never_run_back_when_a_transaction_is_written_again(spark, tmp_path):
    log = str(tmp_path / "log")

    def append(*batches):
        rows = spark.createDataFrame([(b, "INSERT", None, f"{b}{n}") for b in batches for n in "ab"],
                                     "step bigint, operation string, old_data string, new_data string")
        A.append_audit(rows, log, ["step", "new_data"], "step")
        return sorted((r.log_id, r.date_time, r.new_data) for r in A.stored_audit(spark, log, "step").collect())

    append(1)
    before = append(2, 3)
    assert [r[0] for r in before] == [1, 2, 3, 4, 5, 6] and len({r[1] for r in before}) == 2
    assert append(1) == before and append(3) == before
    grown = append(2, 4)
    assert grown[:6] == before and [r[0] for r in grown[6:]] == [7, 8]
    assert [r[1] for r in grown] == sorted(r[1] for r in grown)


def test_stopped_append_leaves_the_log_as_it_was(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = spark.createDataFrame([(1, "INSERT", None, "a")],
                                 "step bigint, operation string, old_data string, new_data string")
    A.append_audit(rows, log, ["step"], "step")
    before = rows_of(A.stored_audit(spark, log, "step"))
    # Records written, but the job ended before it listed their transaction.
    spark.read.parquet(log + "/records").drop("run").write.parquet(log + "/records/run=rstopped")
    assert rows_of(A.stored_audit(spark, log, "step")) == before


def test_replay_deletes_rows_without_key(spark, tmp_path):
    start = spark.createDataFrame([(1, "a"), (None, "n"), (None, "n"), (None, "m")], KV)
    gone = M.delete(start, F.col("v") == "m")
    log = A.number_records(A.audit_records(gone.changes), ["old_data"])
    assert rows_of(A.replay(start, log, "k")) == rows_of(gone.table)


def test_insert_fills_defaults_and_serials(spark):
    target = spark.createDataFrame([(7, "a", "late")], "id bigint, name string, status string")
    rows = spark.createDataFrame([("c",), ("b",)], "name string")
    done = M.insert(target, rows, defaults={"status": F.lit("rented")}, serial="id")
    assert rows_of(done.table) == [(7, "a", "late"), (8, "b", "rented"), (9, "c", "rented")]
    assert done.changes.count() == 2


def test_profiles_of_an_empty_table(spark):
    from tablewright.operators.profile import approx_column_profile, column_profile
    empty = spark.createDataFrame([], "a bigint, b string")
    assert sorted(map(tuple, column_profile(empty).collect())) == [("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None)]
    assert sorted(map(tuple, approx_column_profile(empty).collect())) == [("a", 0, 0, 0.0), ("b", 0, 0, 0.0)]
