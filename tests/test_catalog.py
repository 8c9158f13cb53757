"""Catalogue jobs against DuckDB statements of the same results, on the
regular tables and on the small table with odd rows."""

from __future__ import annotations

import pytest

from tablewright.plans import catalog as P

from .conftest import assert_matches_sql, data_dir, rows_of

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (P.lateral_explode, P.LIST_ITEMS_SQL),
    (P.distinct_values, P.DISTINCT_LIST_ITEMS_SQL),
    (P.build_bridge, P.BRIDGE_PAIRS_SQL),
    (P.build_dimension, P.DIMENSION_BY_NAME_SQL),
    (P.normalize_catalog, P.NORMALIZED_BRIDGES_SQL),
    (P.typed_projection, P.TYPED_MOVIES_SQL),
    (P.catalog_cast_quarantine, P.CAST_FAILURES_SQL),
    (P.insert_select, P.APPENDED_MOVIES_SQL),
    (P.lookup_join, P.GENRE_KEY_LOOKUP_SQL),
    (P.first_normal_form, P.FIRST_NORMAL_FORM_SQL),
    (P.ordered_string_agg, P.MOVIE_ROLLUPS_SQL),
    (P.list_item_anomalies, P.LIST_ITEM_ANOMALIES_SQL),
    (P.check_dependency, P.TITLE_YEAR_CONFLICTS_SQL),
    (P.delete_cascade, P.EPISODE_CASCADE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_export_round_trip(spark, folder):
    catalog = spark.read.parquet(data_dir(folder) + "/movie_catalog.parquet")
    back = P.csv_export(spark, data_dir(folder))
    assert back.schema == catalog.schema
    assert rows_of(back) == rows_of(catalog)


def test_stored_bridges_name_stored_movies(spark):
    from tablewright.session import job_dir
    P.normalize_catalog(spark, data_dir("sf0.01")).count()
    root = job_dir(spark, "normalize_catalog")
    movies = spark.read.parquet(f"{root}/movie")
    for bridge in ("movie_genre", "movie_director"):
        assert spark.read.parquet(f"{root}/{bridge}").join(movies, "movie_id", "left_anti").count() == 0
    assert spark.read.parquet(f"{root}/movie_quarantine").count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_delete_cascade(spark, folder):
    assert_matches_sql(P.dimension_delete_cascade(spark, data_dir(folder)), data_dir(folder), P.DIMENSION_CASCADE_SQL)
