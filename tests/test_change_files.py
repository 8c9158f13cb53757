"""Renter change files against applying them one at a time in plain Python, and movie
deliveries against SQL."""

from __future__ import annotations

import json

import pytest

from tablewright.operators.audit import replay
from tablewright.plans import change_files as P
from tablewright.plans import reloads as R
from tablewright.operators.audit import stored_audit
from tablewright.plans.renters import stored_log
from tablewright.session import job_dir
from tablewright.tables import CATALOG_COLUMNS, RENTER_COLUMNS, read_table

from .conftest import assert_matches_sql, data_dir, duck, rows_of, sql_rows

FOLDERS = ["sf0.01", "odd"]


def applied_one_by_one(folder: str):
    """(records, history, final table): records are (batch, line, operation, old, new)."""
    con, cols = duck(data_dir(folder)), ", ".join(RENTER_COLUMNS)
    keyed, nulls, history, records = {}, [], {}, []
    for row in con.execute(f"SELECT {cols} FROM renter_accounts").fetchall():
        if row[0] is None:
            nulls.append(row)
        else:
            keyed[row[0]] = row
            history[row[0]] = [[row, None, None]]
    batches = {}
    for line in con.execute(f"SELECT DISTINCT batch_id, line_no, arrived_at, action, {cols} FROM renter_changes").fetchall():
        batches.setdefault(line[0], []).append(line)
    for batch, lines in sorted(batches.items(), key=lambda b: (min(x[2] for x in b[1]), b[0])):
        at, named = min(x[2] for x in lines), [x[4] for x in lines if x[4] is not None]
        if len(named) != len(set(named)):
            continue
        for line in lines:
            new, key = line[4:], line[4]
            old = keyed.get(key)
            if (line[3] or "").strip(" ").lower() == "delete":
                if old is None:
                    continue
                del keyed[key]
                history[key][-1][2] = at
                records.append((batch, line[1], "DELETE", old, None))
                continue
            records.append((batch, line[1], "UPDATE" if old else "INSERT", old, new))
            if key is None:
                nulls.append(new)
                continue
            keyed[key] = new
            if old != new:
                versions = history.setdefault(key, [])
                if old:
                    versions[-1][2] = at
                versions.append([new, at, None])
    return records, history, [*keyed.values(), *nulls]


def _image(text):
    return None if text is None else tuple(json.loads(text)[c] for c in RENTER_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_files_match_one_by_one(spark, folder):
    records, _, table = applied_one_by_one(folder)
    for _ in range(2):  # a second run leaves the same table and log
        got = P.renter_change_files(spark, data_dir(folder)).collect()
        assert sorted(map(repr, records)) == sorted(
            repr((r.batch_id, r.line_no, r.operation, _image(r.old_data), _image(r.new_data))) for r in got)
    written = spark.read.parquet(job_dir(spark, "renter_change_files") + "/renter_accounts")
    assert sorted(map(repr, table)) == sorted(repr(tuple(r)) for r in written.collect())
    log = stored_audit(spark, stored_log(spark, data_dir(folder), "renter_change_files"), "batch_id")
    assert sorted(r.log_id for r in log.collect()) == list(range(1, len(records) + 1))
    start = read_table(spark, data_dir(folder), "renter_accounts").select(*RENTER_COLUMNS)
    assert rows_of(replay(start, log, "customer_id")) == rows_of(written)


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_matches_one_by_one(spark, folder):
    _, history, _ = applied_one_by_one(folder)
    want = [(key, n, *row[1:], start, end) for key, versions in history.items()
            for n, (row, start, end) in enumerate(versions, 1)]
    got = [tuple(r) for r in P.renter_history(spark, data_dir(folder)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_change_log(spark, folder):
    log = R.catalog_change_log(spark, data_dir(folder))
    assert_matches_sql(log.select("delivered_on", "movie_id", "operation"), data_dir(folder), R.RELOADED_MOVIES_SQL)
    con = duck(data_dir(folder))
    delivered = {(r[0], r[1]): r[1:] for r in con.execute(
        f"SELECT delivered_on, {', '.join(CATALOG_COLUMNS)} FROM movie_reloads").fetchall()}
    for r in log.collect():
        assert (r.old_data is None) == (r.operation == "INSERT")
        if r.operation == "DELETE":
            assert r.new_data is None
        else:
            assert tuple(json.loads(r.new_data).values()) == delivered[r.delivered_on, r.movie_id]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_reload_sync(spark, folder):
    changes = R.catalog_reload_sync(spark, data_dir(folder))
    assert_matches_sql(changes.select("delivered_on", "movie_id", "kind", "item_name", "change"),
                       data_dir(folder), R.RELOADED_PAIRS_SQL)
    rows = changes.select("kind", "item_name", "item_id").distinct().collect()
    assert len(rows) == len({r[:2] for r in rows}) == len({(r.kind, r.item_id) for r in rows})
    root = job_dir(spark, "catalog_reload_sync")
    movies = {r[0] for r in spark.read.parquet(root + "/movie").select("movie_id").collect()}
    assert movies == {r[0] for r in sql_rows(data_dir(folder), f"""WITH {R._STATES_SQL}
        SELECT movie_id FROM states WHERE state = (SELECT max(state) FROM states)""")}
    for kind in ("genre", "director"):
        bridge, names = (spark.read.parquet(f"{root}/{t}") for t in (f"movie_{kind}", kind))
        assert {r.movie_id for r in bridge.collect()} <= movies
        assert bridge.join(names, f"{kind}_id", "left_anti").isEmpty()
