"""Uploaded files applied to the tables they belong to, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from tablewright.plans import uploads as P
from tablewright.plans.rentals import rental_records_load, stored_rentals
from tablewright.session import job_dir
from tablewright.tables import CATALOG_COLUMNS, RENTAL_STATUSES, RENTER_COLUMNS

from .conftest import data_dir, duck, rows_of
from .test_uploads import files, import_file, table_name

FOLDERS = ["sf0.01", "odd"]


def by_time(folder):
    return sorted(files(folder), key=lambda f: (f[3], f[0]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_named_tables(spark, folder):
    con = duck(data_dir(folder))
    tables = {"customer_id": ("customers", "renter_accounts", RENTER_COLUMNS),
              "movie_id": ("movies", "movie_catalog", CATALOG_COLUMNS)}
    keyed, nulls, want = {}, {}, []
    for key, (_, source, cols) in tables.items():
        rows = con.execute(f"SELECT {', '.join(cols)} FROM {source}").fetchall()
        keyed[key], nulls[key] = {r[0]: r for r in rows if r[0] is not None}, [r for r in rows if r[0] is None]
    for fid, _, _, _, body in by_time(folder):
        clean = import_file(body)
        key = clean[0][0] if clean else None
        if clean is None or key in tables and len(clean[0]) > len(tables[key][2]):
            want.append((fid, None, "invalid", 0, 0))
        elif key not in tables:
            want.append((fid, None, "no_target", 0, 0))
        else:
            updated = 0
            for record in clean[2]:
                row = (record[0] and int(record[0]), *record[1:], *[None] * (len(tables[key][2]) - len(record)))
                if row[0] is None:
                    nulls[key].append(row)
                else:
                    updated += row[0] in keyed[key]
                    keyed[key][row[0]] = row
            want.append((fid, tables[key][0], "applied", len(clean[2]) - updated, updated))
    assert sorted(tuple(r) for r in P.upsert_named_tables(spark, data_dir(folder)).collect()) == sorted(want)
    root = job_dir(spark, "upsert_named_tables")
    for key, (_, source, _) in tables.items():
        stored = spark.read.parquet(f"{root}/{source}").collect()
        assert Counter(map(tuple, stored)) == Counter([*keyed[key].values(), *nulls[key]])
    assert spark.read.parquet(root + "/renter_changes").count() == sum(w[3] + w[4] for w in want if w[1] == "customers")


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_renter_tables(spark, folder):
    held = {}
    for _, place, name, _, body in by_time(folder):
        if name.endswith(".csv") and not place.endswith("/archive") and import_file(body):
            held[place.split("/")[1], table_name(name)] = import_file(body)
    want = Counter()
    for place, (names, _, records) in held.items():
        if names[0] == "customer_id":
            for record in records:
                row = dict(zip(names, record))
                want[(*place, row["customer_id"] and int(row["customer_id"]),
                      *(row.get(c) for c in P.SITE_RENTER_COLUMNS[1:]))] += 1
    assert Counter(map(tuple, P.site_renter_tables(spark, data_dir(folder)).collect())) == want


def real_date(text):
    """A date, None for none, or False for text that is no date."""
    if text is None:
        return None
    found = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text.strip(" "))
    parts = found and found.groups()
    if not found and (found := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text.strip(" "))):
        parts = found[3], found[1], found[2]
    try:
        return dt.date(*map(int, parts)) if parts else False
    except ValueError:
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_rentals_insert(spark, folder):
    con = duck(data_dir(folder))
    renters = {r[0] for r in con.execute("SELECT customer_id FROM renter_accounts").fetchall()}
    movies = {r[0] for r in con.execute("SELECT movie_id FROM movie_catalog").fetchall()}
    want = []
    for r in P.csv_load_like(spark, data_dir(folder)).collect():
        dates, status = [real_date(r[c]) for c in ("rental_date", "due_date", "return_date")], r.status or "rented"
        if (False not in dates and None not in dates[:2] and r.customer_id in renters - {None}
                and r.movie_id in movies - {None} and status in RENTAL_STATUSES):
            want.append((r.file_id, r.record_no, r.customer_id, r.movie_id, *dates, status))
    before = rental_records_load(spark, data_dir(folder))
    high, n = max((r.rental_id for r in before.collect()), default=0), before.count()
    added = P.store_rentals_insert(spark, data_dir(folder))
    assert rows_of(added.drop("rental_id")) == rows_of(spark.createDataFrame(want, added.drop("rental_id").schema))
    assert sorted(r.rental_id for r in added.collect()) == list(range(high + 1, high + 1 + len(want)))
    assert stored_rentals(spark, data_dir(folder)).count() == n + len(want)
    # Again: the loaded rows stay in the same files, and the stores' rows come once.
    again = P.store_rentals_insert(spark, data_dir(folder))
    assert rows_of(again) == rows_of(added) and before.count() == n
    assert stored_rentals(spark, data_dir(folder)).count() == n + len(want)
    rejected = spark.read.parquet(job_dir(spark, "store_rentals_insert") + "/movie_rental_quarantine")
    assert rejected.count() == P.csv_load_like(spark, data_dir(folder)).count() - len(want)
    assert rejected.filter("reason IS NULL").isEmpty()
