"""Normalization of a flat table with multi-valued list cells into entity,
dimension and bridge tables, and the dependency checks behind the design.

List cells are split, trimmed and de-duplicated inside each row (no shuffle);
only the dimension build (distinct names) and the dependency searches
aggregate across rows, always with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import malformed, strict_date, strict_int
from ..functions.lists import list_items, rollup, tagged_items
from .keys import next_keys

# Rows that the dependency searches compare with one another inside a partition.
SEARCH_BLOCK = 10_000


def explode_lists(df: DataFrame, key: str, lists: list[str]) -> DataFrame:
    """Lateral join of each row to its list items, all lists in one pass:
    (key, list, position, item), position 1-based, repeats kept."""
    tagged = tagged_items({c: list_items(c) for c in lists})
    return (df.select(key, F.explode(tagged).alias("t"))
            .select(key, "t.list", "t.position", "t.item"))


def distinct_items(df: DataFrame, key: str, lists: list[str]) -> DataFrame:
    """Distinct trimmed items per list with the number of distinct keys holding
    each.  Items are made distinct inside each row first, so the aggregate
    counts rows; this relies on ``key`` being unique per row."""
    per_row = df.select(key, *[F.array_distinct(list_items(c)).alias(c) for c in lists])
    tagged = tagged_items({c: F.col(c) for c in lists})
    return (per_row.select(key, F.explode(tagged).alias("t"))
            .groupBy(F.col("t.list").alias("list"), F.col("t.item").alias("item"))
            .agg(F.count(F.lit(1)).alias("movies")))


def bridge_pairs(df: DataFrame, key: str, lists: list[str], key_unique: bool = True) -> DataFrame:
    """Distinct (key, kind, item_name) pairs; a repeated item in a cell collapses.
    Items are de-duplicated inside each row, so with a unique key no shuffle is
    needed; otherwise a final distinct merges rows sharing a key."""
    per_row = df.select(key, *[F.array_distinct(list_items(c)).alias(c) for c in lists])
    pairs = (per_row.select(key, F.explode(_kind_pairs(lists)).alias("t"))
             .select(key, F.col("t.kind"), F.col("t.item_name")))
    return pairs if key_unique else pairs.distinct()


def with_pair_set(df: DataFrame, lists: list[str], name: str) -> DataFrame:
    """The row's distinct ``struct(kind, item_name)`` pairs as one array column in place
    of its list cells; empty if it has none."""
    return (df.withColumns({c: F.array_distinct(list_items(c)) for c in lists})
            .withColumn(name, _kind_pairs(lists)).drop(*lists))


def _kind_pairs(lists: list[str]) -> Column:
    """One array of the items of several array columns, each with its column's name."""
    parts = [F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), _kind_pair(c))
             for c in lists]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _kind_pair(kind: str):
    def pair(x: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), x.alias("item_name"))
    return pair


def build_dimension(pairs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(kind, item_name, item_id) for every distinct name; names already in
    ``existing`` keep their ids and new names get ids above the highest id of
    their kind.  New ids follow name order (by code point)."""
    names = pairs.select("kind", "item_name").distinct()
    if existing is not None:
        names = names.join(existing.select("kind", "item_name"), ["kind", "item_name"], "left_anti")
    fresh = next_keys(names, existing, "item_id", ["item_name"], within=["kind"], type_name="int")
    if existing is None:
        return fresh
    return existing.select("kind", "item_name", "item_id").unionByName(fresh)


def resolve_pairs(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bridge pairs with their dimension key: (key..., kind, item_name, item_id)."""
    return pairs.join(dimension, ["kind", "item_name"], "inner")


def lookup_keys(items: DataFrame, dimension: DataFrame, item_col: str = "item",
                name_col: str = "item_name", key_col: str = "item_id") -> DataFrame:
    """Replace each (trimmed) item by its dimension key; items without an exactly
    equal dimension name drop out."""
    dim = dimension.select(F.col(name_col).alias("_tw_name"), F.col(key_col).alias(key_col))
    return items.join(dim, F.col(item_col) == F.col("_tw_name"), "inner").drop("_tw_name")


def first_normal_form(df: DataFrame, lists: list[str], keep: list[str]) -> DataFrame:
    """One row per combination of a row's list items (a cross product inside the
    row); a row without items in a list keeps a NULL there.  Repeats are kept."""
    out = df.select(*keep, *[list_items(c).alias(c) for c in lists])
    for c in lists:
        out = out.withColumn(c, F.explode_outer(c))
    return out


def rollups_from_catalog(df: DataFrame, key: str, lists: dict[str, str]) -> DataFrame:
    """Per row: each list's distinct names sorted by code point and joined with
    ', ' (NULL when empty).  Valid when ``key`` is unique per row, which makes
    the roll-up a per-row expression instead of a group-by."""
    return df.select(key, *[rollup(list_items(c)).alias(out) for c, out in lists.items()])


def rollups_from_bridge(resolved: DataFrame, key: str, kind: str, out: str) -> DataFrame:
    """The same roll-up from stored bridge rows: group by key, sorted distinct
    names.  The group holds one movie's names, so it is bounded by a cell."""
    return (resolved.filter(F.col("kind") == kind).groupBy(key)
            .agg(F.array_join(F.array_sort(F.collect_set("item_name")), ", ").alias(out)))


def typed_movies(catalog: DataFrame) -> DataFrame:
    """The declared movie columns with strict casts, plus malformed flags:
    movie_id, title, year int, rating, runtime, release_date date,
    _bad_year, _bad_released."""
    year = strict_int("year")
    released = strict_date("released")
    return catalog.select(
        "movie_id", "title", year.alias("year"), "rating", "runtime",
        released.alias("release_date"),
        malformed("year", year).alias("_bad_year"),
        malformed("released", released).alias("_bad_released"))


def cast_violations(catalog: DataFrame) -> DataFrame:
    """(movie_id, column_name, raw_value) for every non-null value that fails
    its cast into the declared movie table."""
    checks = F.filter(F.array(
        F.when(malformed("year", strict_int("year")),
               F.struct(F.lit("year").alias("column_name"), F.col("year").alias("raw_value"))),
        F.when(malformed("released", strict_date("released")),
               F.struct(F.lit("released").alias("column_name"),
                        F.col("released").alias("raw_value")))), lambda x: x.isNotNull())
    return (catalog.select("movie_id", F.explode(checks).alias("v"))
            .select("movie_id", "v.column_name", "v.raw_value"))


def dependency_violations(df: DataFrame, lhs: list[str], rhs: str) -> DataFrame:
    """LHS values (non-null) that map to two or more RHS values, NULL counting as
    one value: (lhs..., values)."""
    return (df.dropna(subset=lhs).groupBy(*lhs)
            .agg((F.count_distinct(rhs) + F.max(F.col(rhs).isNull().cast("int")))
                 .alias("values"))
            .filter(F.col("values") > 1))


def _value_codes(df: DataFrame, columns: list[str]) -> tuple[list[Column], bool]:
    """Compact exact stand-ins for column values in wide searches.

    A 64-bit hash per value is used when it is injective on that column
    (checked with exact distinct counts, one aggregation for all columns); NULL
    then becomes a per-column sentinel below every code of that column, so
    codes are never NULL and "all values agree" is ``min = max``.  If a hash
    collides the values are used as text instead, NULL kept (second result
    False)."""
    hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))) for c in columns]
    stats = df.agg(*[F.count_distinct(c).alias(f"v{i}") for i, c in enumerate(columns)],
                   *[F.count_distinct(h).alias(f"h{i}") for i, h in enumerate(hashed)],
                   *[F.min(h).alias(f"m{i}") for i, h in enumerate(hashed)]).collect()[0]
    low = -(1 << 63)
    if all(stats[f"v{i}"] == stats[f"h{i}"] and (stats[f"m{i}"] is None or stats[f"m{i}"] > low)
           for i in range(len(columns))):
        return [F.coalesce(h, F.lit((stats[f"m{i}"] or 0) - 1)) for i, h in enumerate(hashed)], True
    return [F.col(c).cast("string") for c in columns], False


def _undisproved(df: DataFrame, columns: list[str],
                 lhs_sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], set[str]]:
    """For each candidate X, the columns A for which no block of rows has two rows that
    agree on X and differ in A.  Every partition looks at its own rows, block by block, and
    only drops what they disprove, so nothing but a few pairs (X, A) is shuffled and only
    what is left needs a test over the whole table."""
    places = [[columns.index(c) for c in s] for s in lhs_sets]

    def disprove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = {x: [a for a in range(len(columns)) if a not in place] for x, place in enumerate(places)}
        out = []
        for batch in batches:
            for start in range(0, batch.num_rows, SEARCH_BLOCK):
                block = batch.slice(start, SEARCH_BLOCK)
                codes = np.column_stack([pc.dictionary_encode(c, null_encoding="encode").indices.to_numpy()
                                         for c in block.columns]).astype(np.int64)
                for x in [x for x, rest in left.items() if rest]:
                    key = codes[:, places[x][0]]
                    for p in places[x][1:]:
                        key = key * len(codes) + codes[:, p]
                    order = np.argsort(key)
                    alike = np.flatnonzero(key[order[1:]] == key[order[:-1]])
                    differs = (codes[order[alike]] != codes[order[alike + 1]]).any(axis=0)
                    out += [(x, a) for a in left[x] if differs[a]]
                    left[x] = [a for a in left[x] if not differs[a]]
        yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in out], pa.int32()) for i in (0, 1)], ["x", "a"])

    left = {s: set(columns) - set(s) for s in lhs_sets}
    for r in df.select(*columns).mapInArrow(disprove, "x int, a int").distinct().collect():
        left[lhs_sets[r.x]].discard(columns[r.a])
    return left


def _dependencies_held(coded: DataFrame, wanted: dict[tuple[str, ...], set[str]],
                       never_null: bool) -> dict[tuple[str, ...], set[str]]:
    """Which of the ``wanted`` columns A each candidate X determines.  Each row is
    expanded once into one row per X (its codes as the grouping key), then one
    aggregation computes, per (X, value) group and column A, whether all A
    values agree: min = max and no mix of NULL and non-NULL.  Only one verdict
    row per X reaches the driver.  In a table without rows X determines every A."""
    lhs_sets = [s for s in wanted if wanted[s]]
    if not lhs_sets:
        return {}
    width = max(map(len, lhs_sets))
    columns = [c for c in coded.columns if any(c in wanted[s] for s in lhs_sets)]
    key_type = coded.schema[0].dataType.simpleString()
    entries = []
    for i, s in enumerate(lhs_sets):
        keys = [F.col(c) for c in s] + [F.lit(None).cast(key_type)] * (width - len(s))
        entries.append(F.struct(F.lit(i).alias("x"),
                                *[k.alias(f"k{j}") for j, k in enumerate(keys)]))
    expanded = (coded.select(*columns, F.explode(F.array(*entries)).alias("_x"))
                .select("_x.*", *columns))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
        if not never_null:
            aggs.append(F.count(c).alias(f"{c}__cnt"))
    groups = expanded.groupBy("x", *[f"k{j}" for j in range(width)]).agg(*aggs)
    if never_null:
        agree = [(F.col(f"{c}__min") == F.col(f"{c}__max")).alias(c) for c in columns]
    else:
        agree = [((F.col(f"{c}__cnt") == 0) |
                  ((F.col(f"{c}__cnt") == F.col("_n")) &
                   (F.col(f"{c}__min") == F.col(f"{c}__max")))).alias(c) for c in columns]
    holds = groups.select("x", *agree).groupBy("x").agg(*[F.bool_and(c).alias(c) for c in columns])
    verdicts = {lhs_sets[r["x"]]: r for r in holds.collect()}
    return {s: {c for c in wanted[s] if s not in verdicts or verdicts[s][c]} for s in lhs_sets}


def functional_dependencies(df: DataFrame, columns: list[str], max_lhs: int = 2) -> DataFrame:
    """Every minimal X -> A with 1 or 2 columns in X (NULL equal to NULL).  A table
    without rows has every A -> B.

    Most candidates are disproved inside the partitions.  The values of the columns
    left are replaced by exact compact codes for the tests over the whole table: of
    single columns first, then of pairs, for what neither of their columns determines."""
    sets = [s for k in range(1, max_lhs + 1) for s in combinations(columns, k)]
    left = _undisproved(df, columns, sets)
    used = [c for c in columns if any(rest and (c in s or c in rest) for s, rest in left.items())]
    if not used:
        return df.sparkSession.createDataFrame([], "lhs string, rhs string")
    codes, never_null = _value_codes(df, used)
    coded = df.select(*[code.alias(c) for code, c in zip(codes, used)])
    held = _dependencies_held(coded, {s: left[s] for s in sets if len(s) == 1}, never_null)
    pairs = {s: left[s] - held.get((s[0],), set()) - held.get((s[1],), set()) for s in sets if len(s) == 2}
    held |= _dependencies_held(coded, pairs, never_null)
    found = [(",".join(s), a) for s in sets for a in columns if a in held.get(s, ())]
    return df.sparkSession.createDataFrame(found, "lhs string, rhs string")


def _null_safe_text(c: str) -> Column:
    return F.col(c).cast("string")


def candidate_keys(df: DataFrame, columns: list[str], max_size: int = 3) -> DataFrame:
    """Minimal column sets (up to ``max_size``) on which no two distinct rows
    agree (NULL equal to NULL), with has_nulls when a row has NULL in the set.
    Sets disproved inside a partition are dropped first; one expansion and one
    aggregation over the distinct rows test the others.  In a table without rows
    every column is a key."""
    sets = [s for k in range(1, max_size + 1) for s in combinations(columns, k)]
    left = _undisproved(df, columns, sets)
    sets = [s for s in sets if len(left[s]) + len(s) == len(columns)]
    if not sets:
        return df.sparkSession.createDataFrame([], "columns string, has_nulls boolean")
    rows = df.select(*columns).distinct()
    entries = []
    for i, s in enumerate(sets):
        keys = [_null_safe_text(c) for c in s] + [F.lit(None).cast("string")] * (max_size - len(s))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in s])
        entries.append(F.struct(F.lit(i).alias("x"), any_null.alias("has_null"),
                                *[k.alias(f"k{j}") for j, k in enumerate(keys)]))
    expanded = rows.select(F.explode(F.array(*entries)).alias("_x")).select("_x.*")
    per_value = (expanded.groupBy("x", *[f"k{j}" for j in range(max_size)])
                 .agg(F.count(F.lit(1)).alias("n"), F.max("has_null").alias("has_null")))
    verdict = (per_value.groupBy("x")
               .agg(F.max("n").alias("max_n"), F.max("has_null").alias("has_nulls"))
               .collect())  # one row per candidate set
    is_key = {sets[r["x"]]: bool(r["has_nulls"]) for r in verdict if r["max_n"] <= 1} if verdict \
        else dict.fromkeys(sets, False)
    minimal = [s for s in sets if s in is_key
               and not any(set(t) < set(s) for t in is_key)]
    spark = df.sparkSession
    return spark.createDataFrame([(",".join(s), is_key[s]) for s in minimal],
                                 "columns string, has_nulls boolean")
