"""Renter jobs against DuckDB statements and against a brute-force,
batch-by-batch application of the update files in plain Python."""

from __future__ import annotations

import json

import pytest

from tablewright.plans import renters as P
from tablewright.session import job_dir
from tablewright.tables import RENTER_COLUMNS

from .conftest import _key, assert_matches_sql, data_dir, duck, rows_of

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (P.check_unique, P.EMAIL_CLASHES_SQL),
    (P.check_length, P.OVERLONG_VALUES_SQL),
    (P.delete_where, P.RENTERS_WITHOUT_AGE_53_SQL),
    (P.update_where, P.SEGMENT_FIX_SQL),
    (P.update_batch_validation, P.UPDATE_BATCH_VERDICTS_SQL),
    (P.upsert_csv, P.UPSERTED_RENTERS_SQL),
    (P.upsert, P.UPSERT_OPERATIONS_SQL),
    (P.audit_as_of, P.RENTERS_AS_OF_SQL),
    (P.insert_ignore, P.FIRST_SEEN_RENTERS_SQL),
    (P.insert_rows, P.NULL_KEY_INSERTS_SQL),
    (P.snapshot_change_set, P.SNAPSHOT_CHANGES_SQL),
    (P.audit_replay, P.UPSERTED_RENTERS_SQL),
    (P.renter_dedupe_candidates, P.RENTER_DEDUPE_CANDIDATES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


def brute_force(folder: str):
    """Apply update files one at a time, exactly as described: returns the final
    table, the change records (batch, line, op, old, new) in application order."""
    con = duck(data_dir(folder))
    table = [dict(zip(RENTER_COLUMNS, r)) for r in
             con.execute(f"SELECT {', '.join(RENTER_COLUMNS)} FROM renter_accounts").fetchall()]
    lines = con.execute(f"SELECT batch_id, line_no, arrived_at, {', '.join(RENTER_COLUMNS)} "
                        "FROM renter_updates").fetchall()
    batches = {}
    for ln in lines:
        batches.setdefault(ln[0], []).append(ln)
    order = sorted(batches, key=lambda b: (min(x[2] for x in batches[b]), b))
    changes = []
    index = {t["customer_id"]: i for i, t in enumerate(table)}
    for b in order:
        keys = [x[3] for x in batches[b] if x[3] is not None]
        if len(keys) != len(set(keys)):
            continue
        for ln in sorted(batches[b], key=lambda x: x[1]):
            row = dict(zip(RENTER_COLUMNS, ln[3:]))
            hit = index.get(row["customer_id"]) if row["customer_id"] is not None else None
            if hit is None:
                if row["customer_id"] is not None:
                    index[row["customer_id"]] = len(table)
                table.append(row)
                changes.append((b, ln[1], "INSERT", None, row))
            else:
                changes.append((b, ln[1], "UPDATE", table[hit], row))
                table[hit] = row
    return table, changes


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_matches_brute_force(spark, folder):
    table, changes = brute_force(folder)
    got = rows_of(P.upsert_csv(spark, data_dir(folder)))
    want = sorted((tuple(r[c] for c in RENTER_COLUMNS) for r in table), key=_key)
    assert got == want
    got_ops = sorted((r.batch_id, r.line_no, r.operation) for r in
                     P.upsert(spark, data_dir(folder)).collect())
    assert got_ops == sorted((c[0], c[1], c[2]) for c in changes)


def _parsed(s):
    return None if s is None else json.loads(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_images_match_brute_force(spark, folder):
    _, changes = brute_force(folder)
    got = sorted((r.batch_id, r.line_no, r.operation, json.dumps(_parsed(r.old_data), sort_keys=True),
                  json.dumps(_parsed(r.new_data), sort_keys=True))
                 for r in P.audit_changes(spark, data_dir(folder)).collect())
    want = sorted((b, ln, op, json.dumps(old, sort_keys=True) if old else "null",
                   json.dumps(new, sort_keys=True)) for b, ln, op, old, new in changes)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_log_follows_application_order(spark, folder):
    _, changes = brute_force(folder)
    log = P.audit_log_append(spark, data_dir(folder)).orderBy("log_id").collect()
    assert [r.log_id for r in log] == list(range(1, len(changes) + 1))
    assert [(r.operation, _parsed(r.new_data)) for r in log] == \
        [(op, new) for _, _, op, _, new in changes]
    assert len({r.date_time for r in log}) == (1 if log else 0)


def test_renter_delete_audit(spark):
    log = P.renter_delete_audit(spark, data_dir("sf0.01")).orderBy("log_id").collect()
    con = duck(data_dir("sf0.01"))
    ids = [r[0] for r in con.execute(
        "SELECT customer_id FROM renter_accounts WHERE age = '53' ORDER BY customer_id").fetchall()]
    assert [_parsed(r.old_data)["customer_id"] for r in log] == ids
    assert all(r.operation == "DELETE" and r.new_data is None for r in log)
    assert [r.log_id for r in log] == list(range(1, len(ids) + 1))


def test_column_profile(spark):
    got = {r.column_name: r for r in P.column_profile(spark, data_dir("odd")).collect()}
    con = duck(data_dir("odd"))
    for c in RENTER_COLUMNS:
        rows, nulls, distinct, maxlen = con.execute(
            f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), "
            f"max(length(CAST({c} AS VARCHAR))) FROM renter_accounts").fetchone()
        empties = 0 if c == "customer_id" else con.execute(
            f"SELECT count(*) FROM renter_accounts WHERE {c} = ''").fetchone()[0]
        r = got[c]
        assert (r.rows, r.nulls, r.empties, r.distinct_values, r.max_length) == \
            (rows, nulls, empties, distinct, maxlen)


@pytest.mark.parametrize("folder", FOLDERS)
def test_warehouse_build(spark, folder):
    from tablewright.plans import warehouse as W
    out = W.rental_warehouse_build(spark, data_dir(folder))
    assert_matches_sql(out, data_dir(folder), W.WAREHOUSE_REPORT_SQL)
    root = job_dir(spark, "rental_warehouse_build")
    renters, broken = spark.read.parquet(root + "/customer"), spark.read.parquet(root + "/broken_values")
    want = {(str(r.customer_id), "customer_name") for r in renters.collect()
            if r.customer_name is None or len(r.customer_name.rstrip(" ")) > 100}
    assert {(r.key, r.column_name) for r in broken.filter("table_name = 'customer'").collect()
            if r.column_name == "customer_name"} == {(None if k == "None" else k, c) for k, c in want}
    emails = [r.email for r in renters.collect() if r.email is not None]
    assert broken.filter("constraint = 'unique' AND column_name = 'email'").count() == \
        sum(emails.count(e) > 1 for e in emails)
    again = W.rental_warehouse_build(spark, data_dir(folder))
    assert rows_of(again) == rows_of(out)
