"""Stored tables of the streaming jobs after each micro-batch, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewright.session import job_dir, path_exists
from tablewright.streaming import catalog as SC
from tablewright.streaming import ledger as SL
from tablewright.streaming import renters as SR
from tablewright.streaming.common import _committed, merge_new_rows, read_landing, stored_tables
from tablewright.tables import RENTER_COLUMNS, read_table

from .conftest import data_dir


def test_names_keep_their_ids_and_rows_merge_once(spark):
    root = job_dir(spark, "names", fresh=True)
    schema = read_table(spark, data_dir("sf0.001"), "movie_catalog").select("movie_id", "genre", "director").schema

    def arrive(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(root + "/landing")
        SC.stream_catalog_pairs(spark, root + "/landing", schema, root)
        return {(r.movie_id, r.item_name): r.item_id for r in SC.bridges(spark, root).collect()}

    assert arrive((1, "Noir, Western", None)) == {(1, "Noir"): 1, (1, "Western"): 2}
    grown = arrive((2, "Action,Western", ""), (1, "Noir", None))
    assert grown == {(1, "Noir"): 1, (1, "Western"): 2, (2, "Action"): 3, (2, "Western"): 2}
    SC.stream_catalog_pairs(spark, root + "/landing", schema, root)  # nothing new: nothing is written
    assert spark.read.parquet(root + "/tables/merged").select("state").distinct().count() == 2
    assert arrive((3, None, None)) == grown


def test_late_ledger_row_does_not_reopen_a_rental(spark):
    root = job_dir(spark, "ledger", fresh=True)
    schema = read_table(spark, data_dir("sf0.001"), "rental_ledger").schema
    day = dt.date(2025, 1, 1)

    def arrive(entry, status, returned=None):
        row = dict(entry_id=entry, rental_id=7, customer_id=1, movie_id=1, rental_date=day, due_date=day,
                   return_date=returned, status=status, recorded_at=dt.datetime(2025, 1, entry))
        spark.createDataFrame([tuple(row[f.name] for f in schema)], schema).write.mode("append").parquet(root + "/landing")
        SL.stream_rental_rows(spark, root + "/landing", schema, root)
        return [(r.status, r.return_date) for r in SL.current_rentals(spark, root).collect()]

    assert arrive(1, "rented") == [("rented", None)]
    assert arrive(2, "Returned ", day) == [("returned", day)]
    assert arrive(3, "late") == [("returned", day)]


def test_rows_are_not_written_again_with_each_micro_batch(spark):
    root, written = job_dir(spark, "layers", fresh=True), []
    for n in range(16):
        spark.createDataFrame([(n % 15, n)], "k int, v int").coalesce(1).write.mode("append").parquet(root + "/landing")
    schema = spark.read.parquet(root + "/landing").schema

    def merge(stored, new, _):
        rows = (stored["t"].unionByName(new) if stored else new).groupBy("k").agg(F.max("v").alias("v")).localCheckpoint()
        written.append(rows.count())
        return {"t": rows}

    run = lambda: merge_new_rows(spark, root + "/sink", schema, root, ["t"], merge, layered=True)
    for batches in (5, 16):  # the second run goes on from the stored layers
        stream = read_landing(spark, root + "/landing", schema, 1)
        query = stream.writeStream.format("parquet").option("path", root + "/sink").option("checkpointLocation", root + "/c").start()
        while len(_committed(spark, root + "/sink")) < batches:
            query.awaitTermination(1)
        query.stop()
        run()
    rows = stored_tables(spark, root, ["t"])["t"].groupBy("k").agg(F.max("v")).collect()
    assert sorted(map(tuple, rows)) == [(0, 15), *((n, n) for n in range(1, 15))]
    assert len(written) == 16 and sum(written) < 50  # 135 if the table were written each time


def test_log_and_table_follow_each_micro_batch(spark, monkeypatch):
    root = job_dir(spark, "lines", fresh=True)
    schema = read_table(spark, data_dir("sf0.001"), "renter_updates").schema
    accounts = read_table(spark, data_dir("sf0.001"), "renter_accounts").select(*RENTER_COLUMNS).limit(0)
    seen, write = [], SR.merge_new_rows

    def merge(*args):
        write(*args)
        if path_exists(spark, root + "/tables/merged"):
            seen.append((SR.renter_table(spark, root).count(), SR.audit_log(spark, root).count()))

    monkeypatch.setattr(SR, "merge_new_rows", merge)
    for batch, lines in enumerate([[1, 2], [2, 3], [4], [4]]):  # the last file repeats a line's key of the one before
        rows = [dict(batch_id=min(batch, 2), line_no=n + 10 * batch, file_name="f", arrived_at=dt.datetime(2025, 1, batch + 1), customer_id=c) for n, c in enumerate(lines)]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(root + "/landing")
    SR.stream_update_lines(spark, root + "/landing", schema, accounts, root, 1)
    states = spark.read.parquet(root + "/tables/merged").groupBy("state").count().collect()
    assert sorted(tuple(r) for r in states) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert seen[-1] == (3, 4) and set(seen) <= {(2, 2), (3, 4), (4, 5)}



def _arriving(spark, name, files):
    """Streams made-up lines (batch_id, day, customer_id, city), one file a micro-batch, and returns where to."""
    root, line = job_dir(spark, name, fresh=True), 0
    schema = read_table(spark, data_dir("sf0.001"), "renter_updates").schema
    accounts = spark.createDataFrame([(c, "kept", *[None] * 8) for c in (1, 2, 99)], read_table(spark, data_dir("sf0.001"), "renter_accounts").select(*RENTER_COLUMNS).schema)
    for lines in files:
        rows = []
        for batch, day, customer, city in lines:
            line += 1
            rows.append(dict(batch_id=batch, line_no=line, file_name="f", arrived_at=dt.datetime(2025, 1, day), customer_id=customer, city=city))
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(root + "/landing")
    SR.stream_update_lines(spark, root + "/landing", schema, accounts, root, 1)
    return root


def test_renters_are_not_written_again_with_each_micro_batch(spark):
    root = _arriving(spark, "appended", [[(n, n, n % 3, f"c{n}")] for n in range(1, 7)])
    assert spark.read.parquet(root + "/tables/state-*/renter_accounts").count() == 3 + 6
    assert {(r.customer_id, r.city) for r in SR.renter_table(spark, root).collect()} == {(0, "c6"), (1, "c4"), (2, "c5"), (99, None)}


def test_log_over_late_lines_is_the_same_in_any_micro_batches(spark):
    # File 2 comes before 1 by its last line, file 3 is rejected late, and file 5 has lines in two micro-batches.
    lines = [[(1, 5, 1, "a"), (1, 5, 7, "b")], [(2, 6, 1, "c"), (3, 7, 7, "d")], [(2, 2, 8, "e")], [(4, 9, 7, "f"), (4, 9, None, "g")],
             [(3, 8, 7, "h")], [(5, 10, 1, "i")], [(5, 11, 2, "j")]]
    found = []
    for name, files in (("late", lines), ("once", [[x for f in lines for x in f]])):
        root = _arriving(spark, name, files)
        found.append((sorted(map(tuple, SR.audit_log(spark, root).collect())), sorted(map(str, SR.renter_table(spark, root).collect()))))
    assert found[0] == found[1] and [r[0] for r in found[0][0]] == list(range(1, 9))
    # The last micro-batch logs the fifth file again, and no file before it.
    assert spark.read.parquet(f"{job_dir(spark, 'late')}/*/tables/state-7/customer_audit_log").count() == 2
