"""Movie catalogue jobs: the flat movie file split into movie, genre, director
and bridge tables, the casts into the declared movie table, list-cell checks,
dependency searches behind the normal-form design, and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import malformed, strict_date, strict_int
from ..functions.lists import list_items
from ..functions.text import fold_name
from ..operators import constraints as C
from ..operators import mutate as M
from ..operators import normalize as N
from ..session import checkpoint_dir, job_dir
from ..sources.csvfiles import export_csv, read_csv
from ..tables import CATALOG_COLUMNS, MOVIE, read_table

LISTS = ["genre", "director"]

# DuckDB: the trimmed items of a comma-separated list cell (NULL for NULL or '').
_ITEMS_SQL = "list_transform(string_split(nullif({c}, ''), ','), lambda x: trim(x, ' '))"


def _items_sql(c: str) -> str:
    return _ITEMS_SQL.format(c=c)


LIST_ITEMS_SQL = f"""
WITH l AS (
  SELECT movie_id, 'genre' AS list, {_items_sql('genre')} AS items FROM movie_catalog
  UNION ALL
  SELECT movie_id, 'director' AS list, {_items_sql('director')} AS items FROM movie_catalog)
SELECT movie_id, list, CAST(unnest(generate_series(1, len(items))) AS INTEGER) AS position,
       unnest(items) AS item
FROM l WHERE items IS NOT NULL
"""

DISTINCT_LIST_ITEMS_SQL = f"""
SELECT list, item, count(DISTINCT movie_id) AS movies FROM ({LIST_ITEMS_SQL}) GROUP BY list, item
"""

BRIDGE_PAIRS_SQL = f"""
SELECT DISTINCT movie_id, list AS kind, item AS item_name FROM ({LIST_ITEMS_SQL})
"""

DIMENSION_BY_NAME_SQL = f"""
SELECT kind, item_name,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY item_name) AS INTEGER) AS item_id
FROM (SELECT DISTINCT kind, item_name FROM ({BRIDGE_PAIRS_SQL}))
"""

NORMALIZED_BRIDGES_SQL = f"""
SELECT b.movie_id, b.kind, b.item_name, d.item_id
FROM ({BRIDGE_PAIRS_SQL}) b JOIN ({DIMENSION_BY_NAME_SQL}) d USING (kind, item_name)
"""

TYPED_MOVIES_SQL = r"""
SELECT movie_id, title,
  CASE WHEN regexp_matches(year, '^[ \t]*[+-]?[0-9]+[ \t]*$')
       THEN TRY_CAST(trim(replace(year, chr(9), ' ')) AS INTEGER) END AS year,
  rating, runtime,
  CASE WHEN regexp_matches(released, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
       THEN TRY_CAST(split_part(released, '-', 1) || '-' || lpad(split_part(released, '-', 2), 2, '0')
                     || '-' || lpad(split_part(released, '-', 3), 2, '0') AS DATE)
       WHEN regexp_matches(released, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
       THEN TRY_CAST(split_part(released, '/', 3) || '-' || lpad(split_part(released, '/', 1), 2, '0')
                     || '-' || lpad(split_part(released, '/', 2), 2, '0') AS DATE) END AS release_date
FROM movie_catalog
"""

CAST_FAILURES_SQL = f"""
WITH t AS (SELECT c.movie_id, c.year AS raw_year, c.released AS raw_released, t.year, t.release_date
           FROM movie_catalog c JOIN ({TYPED_MOVIES_SQL}) t USING (movie_id))
SELECT movie_id, 'year' AS column_name, raw_year AS raw_value FROM t
WHERE raw_year IS NOT NULL AND year IS NULL
UNION ALL
SELECT movie_id, 'released', raw_released FROM t
WHERE raw_released IS NOT NULL AND release_date IS NULL
"""

APPENDED_MOVIES_SQL = f"""
SELECT t.* FROM ({TYPED_MOVIES_SQL}) t
WHERE t.title IS NOT NULL
  AND t.movie_id NOT IN (SELECT movie_id FROM ({CAST_FAILURES_SQL}))
"""

GENRE_KEY_LOOKUP_SQL = f"""
WITH items AS (SELECT * FROM ({LIST_ITEMS_SQL}) WHERE list = 'genre'),
dim AS (
  SELECT item, CAST(row_number() OVER (ORDER BY item) AS INTEGER) AS item_id
  FROM (SELECT DISTINCT i.item FROM items i JOIN movie_catalog c USING (movie_id)
        WHERE c.type = 'movie'))
SELECT i.movie_id, i.position, i.item, d.item_id FROM items i JOIN dim d USING (item)
"""

FIRST_NORMAL_FORM_SQL = f"""
WITH c AS (SELECT movie_id, title, year, released,
                  {_items_sql('genre')} AS g, {_items_sql('director')} AS d FROM movie_catalog),
g AS (SELECT movie_id, title, year, released, d,
             unnest(CASE WHEN len(g) > 0 THEN g ELSE [NULL] END) AS genre FROM c)
SELECT movie_id, title, year, genre,
       unnest(CASE WHEN len(d) > 0 THEN d ELSE [NULL] END) AS director, released
FROM g
"""

MOVIE_ROLLUPS_SQL = f"""
WITH r AS (
  SELECT movie_id,
         list_sort(list_distinct({_items_sql('genre')})) AS g,
         list_sort(list_distinct({_items_sql('director')})) AS d
  FROM movie_catalog)
SELECT movie_id,
       CASE WHEN len(g) > 0 THEN array_to_string(g, ', ') END AS genre_names,
       CASE WHEN len(d) > 0 THEN array_to_string(d, ', ') END AS director_names
FROM r WHERE len(g) > 0 OR len(d) > 0
"""

LIST_ITEM_ANOMALIES_SQL = f"""
WITH items AS ({LIST_ITEMS_SQL}),
variants AS (SELECT list, lower(item) AS li FROM (SELECT DISTINCT list, item FROM items)
             GROUP BY list, lower(item) HAVING count(*) > 1),
flagged AS (
  SELECT i.movie_id, i.list, i.position, i.item,
    CASE WHEN i.item = '' THEN 'empty'
         WHEN EXISTS (SELECT 1 FROM items j WHERE j.movie_id = i.movie_id AND j.list = i.list
                      AND j.position < i.position AND j.item = i.item) THEN 'repeat'
         WHEN v.li IS NOT NULL THEN 'case_variant' END AS kind
  FROM items i LEFT JOIN variants v ON v.list = i.list AND v.li = lower(i.item))
SELECT * FROM flagged WHERE kind IS NOT NULL
"""

TITLE_YEAR_CONFLICTS_SQL = """
SELECT title, count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS years
FROM movie_catalog WHERE title IS NOT NULL GROUP BY title
HAVING count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) >= 2
"""

EPISODE_CASCADE_SQL = f"""
SELECT 'movie' AS table_name, movie_id, CAST(NULL AS VARCHAR) AS item_name
FROM movie_catalog WHERE type = 'episode'
UNION ALL
SELECT 'movie_' || kind, movie_id, item_name FROM ({BRIDGE_PAIRS_SQL})
WHERE movie_id IN (SELECT movie_id FROM movie_catalog WHERE type = 'episode')
"""


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_catalog")


def normalize_tables(catalog: DataFrame, existing: dict[str, DataFrame] | None = None
                     ) -> dict[str, DataFrame]:
    """The normalized rental-catalogue tables from the flat file.

    Returns ``movie`` (every movie, NULL where a value failed its cast),
    ``movie_quarantine`` (those values, and missing titles), ``genre`` and
    ``director`` (dimension keys; existing keys are kept) and the
    ``movie_genre`` / ``movie_director`` bridges, plus ``pairs`` (the bridges
    resolved to names and keys)."""
    movie = N.typed_movies(catalog).drop("_bad_year", "_bad_released")
    quarantine = N.cast_violations(catalog).unionByName(catalog.filter(F.col("title").isNull()).select(
        "movie_id", F.lit("title").alias("column_name"), F.col("title").alias("raw_value")))
    pairs = N.bridge_pairs(catalog, "movie_id", LISTS)
    existing_dim = None
    if existing:
        existing_dim = (existing["genre"].select(F.lit("genre").alias("kind"),
                                                 F.col("genre_name").alias("item_name"),
                                                 F.col("genre_id").alias("item_id"))
                        .unionByName(existing["director"].select(
                            F.lit("director").alias("kind"),
                            F.col("director_name").alias("item_name"),
                            F.col("director_id").alias("item_id"))))
    dimension = N.build_dimension(pairs, existing_dim)
    resolved = N.resolve_pairs(pairs, dimension)
    out = {"movie": movie, "movie_quarantine": quarantine, "pairs": resolved}
    for kind in LISTS:
        dim = dimension.filter(F.col("kind") == kind)
        out[kind] = dim.select(F.col("item_id").alias(f"{kind}_id"),
                               F.col("item_name").alias(f"{kind}_name"))
        out[f"movie_{kind}"] = (resolved.filter(F.col("kind") == kind)
                                .select("movie_id", F.col("item_id").alias(f"{kind}_id")))
    return out


def stored_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``normalize_tables`` with its keyed pairs kept, and the dimensions and bridges taken
    from them, for callers that check the tables before they write them."""
    pairs = tables["pairs"].checkpoint(eager=True)
    out = tables | {"pairs": pairs}
    for kind in LISTS:
        of_kind = pairs.filter(F.col("kind") == kind)
        out[kind] = of_kind.select(F.col("item_id").alias(f"{kind}_id"), F.col("item_name").alias(f"{kind}_name")).distinct()
        out[f"movie_{kind}"] = of_kind.select("movie_id", F.col("item_id").alias(f"{kind}_id"))
    return out


def normalized_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys and foreign keys of the normalized tables."""
    checks = {}
    for kind in LISTS:
        checks[f"{kind} key"] = C.key_violations(tables[kind], [f"{kind}_id"])
        checks[f"movie_{kind} key"] = C.key_violations(tables[f"movie_{kind}"],
                                                       ["movie_id", f"{kind}_id"])
        checks[f"movie_{kind} references {kind}"] = C.orphans(
            tables[f"movie_{kind}"], tables[kind], [f"{kind}_id"], [f"{kind}_id"])
        checks[f"movie_{kind} references movie"] = C.orphans(
            tables[f"movie_{kind}"], tables["movie"], ["movie_id"], ["movie_id"])
    checks["genre name unique"] = C.unique_violations(tables["genre"], ["genre_name"])
    checks["movie key"] = C.key_violations(tables["movie"], ["movie_id"])
    return checks


def validate_normalized(tables: dict[str, DataFrame]) -> None:
    """All checks of ``normalized_checks`` in one job, before writing."""
    C.enforce_all(normalized_checks(tables))


def write_tables(tables: dict[str, DataFrame], root: str, names: list[str]) -> dict[str, str]:
    paths = {}
    for name in names:
        paths[name] = f"{root}/{name}"
        tables[name].write.mode("overwrite").parquet(paths[name])
    return paths


def normalize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the flat movie file into movie, genre, director, movie_genre and
    movie_director tables with surrogate keys; validate keys and foreign keys;
    write them (values failing their casts go to movie_quarantine).  Returns the
    bridge rows resolved to names: (movie_id, kind, item_name, item_id)."""
    tables = stored_keys(normalize_tables(_catalog(spark, base_dir)))
    validate_normalized(tables)
    root = job_dir(spark, "normalize_catalog")
    write_tables(tables, root, ["movie", "movie_quarantine", "genre", "director",
                                "movie_genre", "movie_director"])
    return tables["pairs"].select("movie_id", "kind", "item_name", "item_id")


def typed_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue row cast to the declared movie columns (year int,
    release_date date).  Malformed values become NULL and are written to a
    report of failed casts."""
    N.cast_violations(_catalog(spark, base_dir)).write.mode("overwrite").parquet(
        job_dir(spark, "typed_projection") + "/failed_casts")
    return N.typed_movies(_catalog(spark, base_dir)).drop("_bad_year", "_bad_released")


def catalog_cast_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue values that cannot be cast into the declared movie table:
    (movie_id, column_name 'year' or 'released', raw_value)."""
    return N.cast_violations(_catalog(spark, base_dir))


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the staged catalogue to the declared movie table by position:
    (movie_id, title, year, rating, runtime, released) lands in (movie_id,
    title, year, rating, runtime, release_date).  Rows whose year or released
    fails its strict cast, or with no title, are written to a quarantine.
    Returns the appended rows."""
    catalog = _catalog(spark, base_dir)
    staged = catalog.select("movie_id", "title", strict_int("year").alias("year"), "rating",
                            "runtime", strict_date("released").alias("released"),
                            malformed("year", strict_int("year")).alias("_bad_year"),
                            malformed("released", strict_date("released")).alias("_bad_released"))
    bad = F.col("_bad_year") | F.col("_bad_released") | F.col("title").isNull()
    root = job_dir(spark, "insert_select")
    staged.filter(bad).write.mode("overwrite").parquet(f"{root}/movie_quarantine")
    movie = spark.createDataFrame([], MOVIE.schema)
    change = M.insert(movie, staged.filter(~bad).drop("_bad_year", "_bad_released"), by_name=False)
    return change.changes.select("new.*")


def lateral_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per movie and genre or director item, in list order:
    (movie_id, list, position, item)."""
    return N.explode_lists(_catalog(spark, base_dir), "movie_id", LISTS)


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trimmed genre and director items with the number of movies
    holding each: (list, item, movies)."""
    return N.distinct_items(_catalog(spark, base_dir), "movie_id", LISTS)


def build_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """A surrogate key for each distinct genre and director name:
    (kind, item_name, item_id).  Rebuilding with this output as the existing
    dimension adds nothing and changes no id."""
    pairs = N.bridge_pairs(_catalog(spark, base_dir), "movie_id", LISTS)
    return N.build_dimension(pairs)


def build_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (movie_id, kind, item_name) pairs for the bridge tables."""
    return N.bridge_pairs(_catalog(spark, base_dir), "movie_id", LISTS)


def lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each genre item of every catalogue row replaced by its key in the genre
    dimension built from rows of type 'movie'; unmatched items drop out:
    (movie_id, position, item, item_id)."""
    catalog = _catalog(spark, base_dir)
    items = N.explode_lists(catalog, "movie_id", ["genre"])
    names = (N.bridge_pairs(catalog.filter(F.col("type") == "movie"), "movie_id", ["genre"]))
    dimension = N.build_dimension(names)
    return (N.lookup_keys(items, dimension.select("item_name", "item_id"))
            .select("movie_id", "position", "item", "item_id"))


def first_normal_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per combination of a movie's genre and director items
    (NULL where a list has none): (movie_id, title, year, genre, director, released)."""
    out = N.first_normal_form(_catalog(spark, base_dir), LISTS,
                              ["movie_id", "title", "year", "released"])
    return out.select("movie_id", "title", "year", "genre", "director", "released")


def ordered_string_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's distinct genre and director names, sorted by code point and
    joined with ', ' (NULL when none): (movie_id, genre_names, director_names)."""
    r = N.rollups_from_catalog(_catalog(spark, base_dir), "movie_id",
                               {"genre": "genre_names", "director": "director_names"})
    return r.filter(F.col("genre_names").isNotNull() | F.col("director_names").isNotNull())


def list_item_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """List items that would load as bad dimension rows, first matching kind:
    'empty' (''), 'repeat' (earlier in the same cell), 'case_variant' (another
    distinct item of the list equals it after lower-casing)."""
    catalog = _catalog(spark, base_dir)
    parts = []
    for c in LISTS:
        items = F.coalesce(list_items(c), F.array().cast("array<string>"))
        parts.append(F.transform(items, _anomaly_tagger(c, items)))
    rows = (catalog.select("movie_id", F.explode(F.concat(*parts)).alias("t"))
            .select("movie_id", "t.*"))
    variants = (rows.select("list", "item").distinct()
                .groupBy("list", F.lower("item").alias("_lower"))
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select("list", "_lower", F.lit(True).alias("_variant")))
    joined = rows.withColumn("_lower", F.lower("item")).join(variants, ["list", "_lower"], "left")
    kind = (F.when(F.col("item") == "", F.lit("empty"))
            .when(F.col("repeat"), F.lit("repeat"))
            .when(F.col("_variant"), F.lit("case_variant")))
    return (joined.select("movie_id", "list", "position", "item", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def _anomaly_tagger(name: str, items):
    def tag(x, i):
        return F.struct(F.lit(name).alias("list"), (i + 1).cast("int").alias("position"),
                        x.alias("item"),
                        (F.array_position(F.slice(items, 1, i), x) > 0).alias("repeat"))
    return tag


def director_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director names stored differently that are equal after NFC
    normalization, full case folding and collapsing white space: one row per
    stored name of such a group with the number of movies holding it.
    Folding runs once per distinct name, not per row."""
    pairs = N.bridge_pairs(_catalog(spark, base_dir), "movie_id", ["director"])
    names = pairs.groupBy(F.col("item_name").alias("director_name")).agg(
        F.count(F.lit(1)).alias("movies"))
    folded = names.withColumn("folded", fold_name(F.col("director_name")))
    groups = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select("folded"))
    return folded.join(groups, "folded", "left_semi").select("folded", "director_name", "movies")


def check_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles that map to two or more years (NULL counting as one value):
    the test of whether title determines year.  (title, years)."""
    v = N.dependency_violations(_catalog(spark, base_dir), ["title"], "year")
    return v.select("title", F.col("values").cast("bigint").alias("years"))


def discover_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every minimal functional dependency with one or two determining columns
    among the catalogue's columns: (lhs, rhs)."""
    catalog = _catalog(spark, base_dir).select(*CATALOG_COLUMNS)
    return N.functional_dependencies(catalog, CATALOG_COLUMNS, 2)


def candidate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimal column sets (up to three) identifying a row of the first normal
    form table: (columns, has_nulls)."""
    fnf = first_normal_form(spark, base_dir)
    return N.candidate_keys(fnf, ["movie_id", "title", "year", "genre", "director", "released"], 3)


def delete_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete episodes from the movie table; their movie_genre and
    movie_director rows go with them (dimension rows stay).  Writes the three
    changed tables and returns the removed rows: (table_name, movie_id, item_name)."""
    catalog = _catalog(spark, base_dir)
    movie = N.typed_movies(catalog).drop("_bad_year", "_bad_released")
    pairs = N.bridge_pairs(catalog, "movie_id", LISTS)
    doomed = catalog.filter(F.col("type") == "episode").select("movie_id")
    removed_pairs = pairs.join(doomed, "movie_id", "left_semi")
    root = job_dir(spark, "delete_cascade")
    movie.join(doomed, "movie_id", "left_anti").write.mode("overwrite").parquet(f"{root}/movie")
    kept = pairs.join(doomed, "movie_id", "left_anti")
    for kind in LISTS:
        kept.filter(F.col("kind") == kind).write.mode("overwrite").parquet(f"{root}/movie_{kind}")
    removed_movies = movie.join(doomed, "movie_id", "left_semi").select(
        F.lit("movie").alias("table_name"), "movie_id", F.lit(None).cast("string").alias("item_name"))
    return removed_movies.unionByName(removed_pairs.select(
        F.concat(F.lit("movie_"), F.col("kind")).alias("table_name"), "movie_id", "item_name"))


DIMENSION_CASCADE_SQL = f"""
WITH p AS (SELECT * FROM ({BRIDGE_PAIRS_SQL}) WHERE item_name = '')
SELECT DISTINCT kind AS table_name, CAST(NULL AS BIGINT) AS movie_id FROM p
UNION ALL SELECT 'movie_' || kind, movie_id FROM p
"""


def dimension_delete_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete the nameless genre and director that stray commas create; their bridge
    rows go with them.  Writes the four changed tables and returns the removed rows:
    (table_name, movie_id), without a movie for the dimension rows."""
    checkpoint_dir(spark)
    tables = normalize_tables(_catalog(spark, base_dir))
    pairs = tables["pairs"].checkpoint(eager=True)
    nameless = F.col("item_name") == ""
    root = job_dir(spark, "dimension_delete_cascade")
    for kind in LISTS:
        kept = pairs.filter((F.col("kind") == kind) & ~nameless)
        write_tables({
            kind: kept.select(F.col("item_id").alias(f"{kind}_id"), F.col("item_name").alias(f"{kind}_name")).distinct(),
            f"movie_{kind}": kept.select("movie_id", F.col("item_id").alias(f"{kind}_id"))}, root, [kind, f"movie_{kind}"])
    gone = pairs.filter(nameless)
    return (gone.select(F.col("kind").alias("table_name"), F.lit(None).cast("bigint").alias("movie_id")).distinct()
            .unionByName(gone.select(F.concat(F.lit("movie_"), "kind").alias("table_name"), "movie_id")))


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the movie catalogue as CSV with a header and return the written
    files read back under the catalogue's types (export then import is the
    identity)."""
    catalog = _catalog(spark, base_dir)
    path = job_dir(spark, "csv_export") + "/movie_catalog.csv"
    export_csv(catalog, path)
    return read_csv(spark, path, catalog.schema)


def director_merge_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """For director names that are variants of one another (equal after NFC
    normalization, case folding and collapsed white space), the canonical
    name (the variant on most movies, ties by code point) and every bridge
    row that would move to it: (movie_id, director_name, canonical_name).
    Folding runs once per distinct name; the canonical choice is a ``max_by``
    per folded name, combined map-side."""
    pairs = N.bridge_pairs(_catalog(spark, base_dir), "movie_id", ["director"])
    names = pairs.groupBy(F.col("item_name").alias("director_name")).agg(
        F.count(F.lit(1)).alias("movies"))
    folded = names.withColumn("folded", fold_name(F.col("director_name")))
    canon = (folded.groupBy("folded")
             .agg(F.count(F.lit(1)).alias("_variants"),
                  F.min(F.struct((-F.col("movies")).alias("m"), F.col("director_name").alias("n")))
                  .alias("_best"))
             .filter(F.col("_variants") > 1)
             .select("folded", F.col("_best.n").alias("canonical_name")))
    moves = (folded.join(canon, "folded").filter(F.col("director_name") != F.col("canonical_name"))
             .select("director_name", "canonical_name"))
    return (pairs.join(moves, pairs["item_name"] == moves["director_name"])
            .select("movie_id", "director_name", "canonical_name"))
