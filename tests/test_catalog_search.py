"""Dependency, key and name-variant searches against brute force in plain
Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations

import pytest

from tablewright.operators import normalize as N
from tablewright.plans import catalog as P
from tablewright.tables import CATALOG_COLUMNS

from .conftest import data_dir, duck

FOLDERS = ["sf0.001", "odd"]


def _items(cell):
    if cell is None or cell == "":
        return []
    return [x.strip(" ") for x in cell.split(",")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_discover_dependencies(spark, folder):
    rows = duck(data_dir(folder)).execute(
        f"SELECT {', '.join(CATALOG_COLUMNS)} FROM movie_catalog").fetchall()
    idx = {c: i for i, c in enumerate(CATALOG_COLUMNS)}

    def holds(lhs, a):
        seen = {}
        for r in rows:
            k = tuple(r[idx[c]] for c in lhs)
            if seen.setdefault(k, r[idx[a]]) != r[idx[a]]:
                return False
        return True

    want = set()
    for k in (1, 2):
        for lhs in combinations(CATALOG_COLUMNS, k):
            for a in CATALOG_COLUMNS:
                if a in lhs or not holds(lhs, a):
                    continue
                if k == 2 and any(holds((c,), a) for c in lhs):
                    continue
                want.add((",".join(lhs), a))
    got = {(r.lhs, r.rhs) for r in P.discover_dependencies(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_candidate_keys(spark, folder):
    cols = ["movie_id", "title", "year", "genre", "director", "released"]
    fnf = {tuple(r) for r in P.first_normal_form(spark, data_dir(folder)).select(*cols).collect()}
    keys = {}
    for k in (1, 2, 3):
        for s in combinations(range(len(cols)), k):
            proj = {tuple(r[i] for i in s) for r in fnf}
            if len(proj) == len(fnf):
                keys[s] = any(r[i] is None for r in fnf for i in s)
    minimal = {s: v for s, v in keys.items() if not any(set(t) < set(s) for t in keys)}
    want = {(",".join(cols[i] for i in s), v) for s, v in minimal.items()}
    got = {(r.columns, r.has_nulls) for r in P.candidate_keys(spark, data_dir(folder)).collect()}
    assert got == want


def test_searches_over_many_partitions(spark):
    """Conflicts between rows of different partitions count too, and an empty table has a result."""
    rows = [(i, i % 50, (i % 50) * 2 if i != 777 else -1, None if i % 3 else "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d string").repartition(40, "a")
    found = {tuple(r) for r in N.functional_dependencies(df, df.columns).collect()}
    # Row 777 is alone with its c, but not with its b.
    assert found == {("a", "b"), ("a", "c"), ("a", "d"), ("c", "b")}
    assert [tuple(r) for r in N.candidate_keys(df.unionByName(df), df.columns).collect()] == [("a", False)]
    none = df.limit(0)
    assert N.functional_dependencies(none, df.columns).count() == 12
    assert sorted(tuple(r) for r in N.candidate_keys(none, df.columns).collect()) == [(c, False) for c in "abcd"]


def _fold(s):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).casefold())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_director_name_variants(spark, folder):
    rows = duck(data_dir(folder)).execute("SELECT movie_id, director FROM movie_catalog").fetchall()
    movies = {}
    for mid, cell in rows:
        for item in set(_items(cell)):
            movies.setdefault(item, set()).add(mid)
    groups = {}
    for item in movies:
        groups.setdefault(_fold(item), set()).add(item)
    want = {(f, n, len(movies[n])) for f, names in groups.items() if len(names) > 1 for n in names}
    got = {(r.folded, r.director_name, r.movies)
           for r in P.director_name_variants(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_director_merge_plan(spark, folder):
    rows = duck(data_dir(folder)).execute("SELECT movie_id, director FROM movie_catalog").fetchall()
    movies = {}
    for mid, cell in rows:
        for item in set(_items(cell)):
            movies.setdefault(item, set()).add(mid)
    groups = {}
    for item in movies:
        groups.setdefault(_fold(item), set()).add(item)
    want = set()
    for names in groups.values():
        if len(names) < 2:
            continue
        canon = min(names, key=lambda n: (-len(movies[n]), n.encode("utf-8")))
        for n in names - {canon}:
            want.update((m, n, canon) for m in movies[n])
    got = {tuple(r) for r in P.director_merge_plan(spark, data_dir(folder)).collect()}
    assert got == want


def test_dimension_grows_without_changing_ids(spark):
    from pyspark.sql import functions as F
    catalog = spark.read.parquet(data_dir("sf0.01") + "/movie_catalog.parquet")
    # The catalogue as it stood earlier: the movies that arrived first.
    median = catalog.approxQuantile("movie_id", [0.5], 0.0)[0]
    first = N.build_dimension(N.bridge_pairs(catalog.filter(F.col("movie_id") <= median),
                                             "movie_id", ["genre", "director"]))
    grown = N.build_dimension(N.bridge_pairs(catalog, "movie_id", ["genre", "director"]), first)
    old = {(r.kind, r.item_name): r.item_id for r in first.collect()}
    new = {(r.kind, r.item_name): r.item_id for r in grown.collect()}
    assert all(new[k] == v for k, v in old.items())
    for kind in ("genre", "director"):
        high = max((v for (k, _), v in old.items() if k == kind), default=0)
        added = sorted(v for (k, n), v in new.items() if k == kind and (k, n) not in old)
        assert added == list(range(high + 1, high + 1 + len(added)))
