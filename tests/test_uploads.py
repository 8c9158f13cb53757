"""Upload-file imports against an independent plain-Python reading of the same
rules: a hand-written CSV state machine and the import checks applied file by
file."""

from __future__ import annotations

import re

import pytest

from tablewright.plans import uploads as P

from .conftest import _key, data_dir, duck, rows_of

FOLDERS = ["sf0.01", "odd"]
INT = re.compile(r"^[ \t]*[+-]?[0-9]+[ \t]*$")


def parse(body: str):
    """Records of a CSV text; unquoted empty fields are None."""
    if body.startswith("﻿"):
        body = body[1:]
    records, record, field, quoted, in_quotes, i = [], [], "", False, False, 0
    started = False
    while i < len(body):
        ch = body[i]
        started = True
        if in_quotes:
            if ch == '"':
                if i + 1 < len(body) and body[i + 1] == '"':
                    field += '"'
                    i += 1
                else:
                    in_quotes = False
            else:
                field += ch
        elif ch == '"':
            in_quotes, quoted = True, True
        elif ch == ",":
            record.append(field if (field or quoted) else None)
            field, quoted = "", False
        elif ch in "\r\n":
            if ch == "\r" and i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
            record.append(field if (field or quoted) else None)
            records.append(record)
            record, field, quoted, started = [], "", False, False
        else:
            field += ch
        i += 1
    if started:
        record.append(field if (field or quoted) else None)
        records.append(record)
    return records


def clean(name: str) -> str:
    return re.sub("[^a-z0-9_]", "_", name.strip(" \t\r\n\"").lower())


def table_name(file_name: str) -> str:
    stem = file_name[:-4] if file_name.endswith(".csv") else file_name
    return re.sub("[^a-z0-9_]", "_", stem.lower())


def import_file(body: str):
    """(names, types, records) of a clean file, or None when it fails."""
    recs = parse(body)
    if not recs:
        return None
    names = [clean(h or "") for h in recs[0]]
    types = ["bigint" if "id" in n else "string" for n in names]
    if any(n == "" or names.count(n) > 1 for n in names):
        return None
    data = recs[1:]
    if any(len(r) != len(names) for r in data):
        return None
    out = []
    for r in data:
        row = []
        for v, t in zip(r, types):
            if t == "bigint":
                if v is None or v == "":
                    row.append(None)
                elif INT.match(v) and -2**63 <= int(v.strip(" \t")) < 2**63:
                    row.append(str(int(v.strip(" \t"))))
                else:
                    return None
            else:
                row.append(v)
        out.append(row)
    for j, t in enumerate(types):
        if t == "bigint":
            vals = [r[j] for r in out if r[j] is not None]
            if len(vals) != len(set(vals)):
                return None
    return names, types, out


def files(folder):
    con = duck(data_dir(folder))
    return con.execute("SELECT file_id, folder, file_name, modified_at, body FROM upload_files").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_import_file(spark, folder):
    want = []
    for fid, _, fname, _, body in files(folder):
        got = import_file(body)
        if got is None:
            continue
        names, types, recs = got
        for i, r in enumerate(recs):
            for j, v in enumerate(r):
                want.append((fid, table_name(fname), i + 1, j + 1, names[j], types[j], v))
    assert rows_of(P.csv_import_file(spark, data_dir(folder))) == sorted(want, key=_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_columns(spark, folder):
    want = []
    for fid, _, _, _, body in files(folder):
        recs = parse(body)
        if not recs:
            continue
        raw = [h or "" for h in recs[0]]
        names = [clean(h) for h in raw]
        for j, (r, n) in enumerate(zip(raw, names)):
            want.append((fid, j + 1, r, n, "bigint" if "id" in n else "string",
                         n != "" and names.count(n) == 1))
    assert rows_of(P.conform_columns(spark, data_dir(folder))) == sorted(want, key=_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_import_dir(spark, folder):
    by_folder = {}
    for fid, fold, fname, _, body in files(folder):
        if fname.endswith(".csv"):
            by_folder.setdefault(fold, []).append((fname, import_file(body)))
    want = []
    for fold, entries in by_folder.items():
        names = [table_name(f) for f, _ in entries]
        valid = all(r is not None for _, r in entries) and len(set(names)) == len(names)
        for (fname, r), tn in zip(entries, names):
            if r is None:
                status = "failed"
            elif names.count(tn) > 1:
                status = "collision"
            else:
                status = "imported" if valid else "blocked"
            schema = None if r is None else ", ".join(f"{n} {t}" for n, t in zip(r[0], r[1]))
            want.append((fold, fname, tn, status, len(r[2]) if status == "imported" else None, schema))
    assert rows_of(P.csv_import_dir(spark, data_dir(folder))) == sorted(want, key=_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_reimport(spark, folder):
    final = {}
    rows = sorted(files(folder), key=lambda f: (f[3], f[0]))
    for fid, fold, fname, _, body in rows:
        if not fname.endswith(".csv") or fold.endswith("/archive"):
            continue
        r = import_file(body)
        if r is None:
            continue
        site = fold.split("/")[1]
        final[(site, table_name(fname))] = (fid, len(r[2]), ", ".join(f"{n} {t}" for n, t in zip(r[0], r[1])))
    want = sorted(((s, t) + v for (s, t), v in final.items()), key=_key)
    assert rows_of(P.csv_reimport(spark, data_dir(folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_load_like(spark, folder):
    want = []
    for fid, _, _, _, body in files(folder):
        recs = parse(body)[1:]
        ok = all(len(r) == 7 for r in recs)
        ok = ok and all(v is None or v == "" or INT.match(v) for r in recs for v in r[:3])
        if not ok:
            continue
        keys = [int(r[0]) for r in recs if r[0] not in (None, "")]
        if len(keys) != len(set(keys)):
            continue
        for i, r in enumerate(recs):
            ints = [None if v in (None, "") else int(v.strip(" \t")) for v in r[:3]]
            want.append((fid, i + 1, *ints, *r[3:]))
    assert rows_of(P.csv_load_like(spark, data_dir(folder))) == sorted(want, key=_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_upload_files(spark, folder):
    con = duck(data_dir(folder))
    cols = ["customer_id", "customer_name", "gender", "segment", "country", "city", "state",
            "age", "phone", "email"]
    table = [list(r) for r in con.execute(f"SELECT {', '.join(cols)} FROM renter_accounts").fetchall()]
    index = {r[0]: i for i, r in enumerate(table)}
    for fid, _, _, _, body in sorted(files(folder), key=lambda f: (f[3], f[0])):
        r = import_file(body)
        if r is None or not r[0] or r[0][0] != "customer_id" or len(r[0]) > 10:
            continue
        for rec in r[2]:
            row = (rec + [None] * 10)[:10]
            row[0] = None if row[0] is None else int(row[0])
            if row[0] is not None and row[0] in index:
                table[index[row[0]]] = row
            else:
                if row[0] is not None:
                    index[row[0]] = len(table)
                table.append(row)
    want = sorted((tuple(r) for r in table), key=_key)
    assert rows_of(P.upsert_upload_files(spark, data_dir(folder))) == want


def _items(cell):
    if cell is None or cell == "":
        return []
    return [x.strip(" ") for x in cell.split(",")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_incremental_load(spark, folder):
    con = duck(data_dir(folder))
    existing = {"genre": set(), "director": set()}
    for g, d in con.execute("SELECT genre, director FROM movie_catalog").fetchall():
        existing["genre"].update(_items(g))
        existing["director"].update(_items(d))
    new = {"genre": set(), "director": set()}
    for _, _, _, _, body in files(folder):
        r = import_file(body)
        if r is None or "genre" not in r[0] or "director" not in r[0]:
            continue
        gi, di = r[0].index("genre"), r[0].index("director")
        for rec in r[2]:
            new["genre"].update(x for x in _items(rec[gi]) if x not in existing["genre"])
            new["director"].update(x for x in _items(rec[di]) if x not in existing["director"])
    got = P.catalog_incremental_load(spark, data_dir(folder)).collect()
    assert sorted((r.kind, r.item_name) for r in got) == sorted(
        (k, n) for k, v in new.items() for n in v)
    for kind in new:
        ids = [r.item_id for r in got if r.kind == kind]
        assert len(ids) == len(set(ids))
        assert all(i > len(existing[kind]) for i in ids)


def test_stored_table_round_trip(spark):
    # Made-up renter file imported into the store and read back.
    files = spark.createDataFrame(
        [(1, "f", "a.csv", None, "customer_id,name\n5,x\n6,\n")],
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, body string")
    from tablewright.sources.csvtext import import_summary
    import tempfile
    path = tempfile.mkdtemp(prefix="wide-") + "/t"
    P.store_tables(import_summary(files), path, ["folder"])
    table = P.stored_table(spark, path, "a", folder="f")
    assert table.dtypes == [("record_no", "int"), ("customer_id", "bigint"), ("name", "string")]
    assert sorted(tuple(r) for r in table.collect()) == [(1, 5, "x"), (2, 6, None)]


def test_long_field_and_open_quote(spark):
    long = "x" * 3_000_000
    files = spark.createDataFrame(
        [(1, "a.csv", f'id,note\n1,"{long}"\n'), (2, "b.csv", 'id,note\n1,"never closed\n')],
        "file_id bigint, file_name string, body string")
    from tablewright.sources.csvtext import header_columns, import_summary, imported_cells
    cells = imported_cells(import_summary(files)).collect()
    assert {(r.file_id, r.column_name, r.value) for r in cells} == {(1, "id", "1"), (1, "note", long)}
    assert {(r.file_id, r.column_name) for r in header_columns(files).collect()} == {
        (f, c) for f in (1, 2) for c in ("id", "note")}
