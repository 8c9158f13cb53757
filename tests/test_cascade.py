"""Deletions along foreign keys, on rows made up for the test and against DuckDB."""

import pytest
from pyspark.sql import types as T

from tablewright.operators.cascade import delete_along_keys
from tablewright.plans.purge import PURGED_ROWS_SQL, warehouse_purge
from tablewright.tables import ForeignKey, TableSpec

from .conftest import assert_matches_sql, data_dir


def spec(name, *keys):
    return TableSpec(name, T.StructType(), primary_key=("id",), foreign_keys=keys)


SPECS = {"shop": spec("shop"), "shelf": spec("shelf", ForeignKey(("shop_id",), "shop", ("id",), "cascade")),
         "film": spec("film", ForeignKey(("shelf_id",), "shelf", ("id",), "cascade")),
         "loan": spec("loan", ForeignKey(("film_id",), "film", ("id",)))}


@pytest.mark.parametrize("returned, gone, refused", [
    ([], {"shop": [2], "shelf": [21, 22], "film": [211]}, [1]),
    ([1], {"shop": [1, 2], "shelf": [11, 12, 21, 22], "film": [111, 112, 211], "loan": [1]}, []),
])
def test_chains_of_keys(spark, returned, gone, refused):
    ids = "id long, {} long"
    tables = {"shop": spark.createDataFrame([(1,), (2,), (3,)], "id long"),
              "shelf": spark.createDataFrame([(11, 1), (12, 1), (21, 2), (22, 2), (31, 3), (99, None)], ids.format("shop_id")),
              "film": spark.createDataFrame([(111, 11), (112, 12), (211, 21), (311, 31), (999, None)], ids.format("shelf_id")),
              "loan": spark.createDataFrame([(1, 112), (2, 311), (3, None)], ids.format("film_id"))}
    doomed = {"shop": tables["shop"].where("id < 3"), "loan": tables["loan"].where(tables["loan"].id.isin(returned))}
    done = delete_along_keys(tables, SPECS, doomed)
    for name, rows in tables.items():
        lost = {r.id for r in done[name].deleted.collect()}
        assert lost == set(gone.get(name, []))
        assert {r.id for r in done[name].kept.collect()} == {r.id for r in rows.collect()} - lost
        assert {r.id for r in done[name].refused.collect()} == set(refused if name == "shop" else [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_purge(spark, folder):
    assert_matches_sql(warehouse_purge(spark, data_dir(folder)), data_dir(folder), PURGED_ROWS_SQL)
