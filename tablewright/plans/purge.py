"""Clearing the rental warehouse of what is over: closed rentals, renters who left, and
movies, genres and directors that the catalogue no longer has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mutate as M
from ..operators import normalize as N
from ..operators.cascade import delete_along_keys
from ..session import checkpoint_dir, job_dir
from ..tables import RENTAL_SCHEMA, RENTER_COLUMNS, read_table
from .catalog import BRIDGE_PAIRS_SQL, LISTS, normalize_tables, stored_keys, write_tables
from .change_files import accepted_change_lines
from .rentals import LOADED_RENTALS_SQL, rental_records_load
from .renters import KEY

_LINES = """
lines AS (SELECT DISTINCT ON (batch_id, line_no) *, min(arrived_at) OVER (PARTITION BY batch_id) AS first_arrival FROM renter_changes),
bad AS (SELECT DISTINCT batch_id FROM lines WHERE customer_id IS NOT NULL GROUP BY batch_id, customer_id HAVING count(*) > 1),
last AS (SELECT customer_id, arg_max(lower(trim(coalesce(action, ''), ' ')) = 'delete', (first_arrival, batch_id)) AS deleted
         FROM lines WHERE batch_id NOT IN (FROM bad) AND customer_id IS NOT NULL GROUP BY customer_id)
"""

PURGED_ROWS_SQL = f"""
WITH {_LINES}, rental AS ({LOADED_RENTALS_SQL}), pairs AS ({BRIDGE_PAIRS_SQL}),
left_ AS (SELECT * FROM rental WHERE status NOT IN ('returned', 'lost')),
latest AS (SELECT max(delivered_on) AS day FROM (
  SELECT delivered_on FROM movie_reloads WHERE delivered_on NOT IN (
    SELECT delivered_on FROM movie_reloads GROUP BY delivered_on, movie_id HAVING count(*) > 1))),
now_ AS (SELECT r.* FROM movie_reloads r JOIN latest ON delivered_on = day),
now_pairs AS ({BRIDGE_PAIRS_SQL.replace('movie_catalog', 'now_')}),
movies AS (SELECT movie_id FROM movie_catalog WHERE (SELECT day FROM latest) IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM now_)),
names AS (SELECT DISTINCT kind, item_name FROM pairs WHERE (SELECT day FROM latest) IS NOT NULL
          AND (kind, item_name) NOT IN (SELECT (kind, item_name) FROM now_pairs)),
renters AS (SELECT customer_id FROM renter_accounts JOIN last USING (customer_id) WHERE deleted),
gone AS (SELECT movie_id FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM left_))
SELECT 'movie_rental' AS table_name, rental_id AS row_id, CAST(NULL AS VARCHAR) AS item_name, 'deleted' AS outcome
FROM rental WHERE status IN ('returned', 'lost')
UNION ALL SELECT 'customer', customer_id, NULL, CASE WHEN customer_id IN (SELECT customer_id FROM left_) THEN 'refused' ELSE 'deleted' END FROM renters
UNION ALL SELECT 'movie', movie_id, NULL, CASE WHEN movie_id IN (FROM gone) THEN 'deleted' ELSE 'refused' END FROM movies
UNION ALL SELECT kind, NULL, item_name, 'deleted' FROM names
UNION ALL SELECT 'movie_' || kind, movie_id, item_name, 'deleted' FROM pairs
WHERE movie_id IN (FROM gone) OR (kind, item_name) IN (SELECT (kind, item_name) FROM names)
"""


def latest_delivery(reloads: DataFrame) -> DataFrame:
    """The rows of the last delivery of the movie file that names no movie twice."""
    whole = (reloads.groupBy("delivered_on", "movie_id").count().groupBy("delivered_on").agg(F.max("count").alias("n"))
             .filter("n = 1").agg(F.max("delivered_on").alias("delivered_on")))
    return reloads.join(F.broadcast(whole), "delivered_on", "left_semi")  # one row


def warehouse_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete closed rentals, then renters whom the change files removed and movies, genres
    and directors that the latest delivery of the movie file lacks, with their bridge rows.
    A renter or movie with an open rental stays.  Writes all seven tables into one new
    folder.  Returns a row for each deleted or refused one: (table_name, row_id, item_name,
    outcome)."""
    checkpoint_dir(spark)
    renters = read_table(spark, base_dir, "renter_accounts").select(*RENTER_COLUMNS)
    accepted, _ = accepted_change_lines(read_table(spark, base_dir, "renter_changes"))
    staying = M.apply_batches(renters, accepted, KEY, RENTER_COLUMNS, deletes="deletes").select(KEY).dropna()
    catalog = stored_keys(normalize_tables(read_table(spark, base_dir, "movie_catalog")))
    tables = {"customer": renters, "movie_rental": rental_records_load(spark, base_dir)} | {
        name: catalog[name] for name in RENTAL_SCHEMA if name not in ("customer", "movie_rental")}
    delivered = latest_delivery(read_table(spark, base_dir, "movie_reloads")).checkpoint()
    doomed = {"movie_rental": tables["movie_rental"].filter(F.col("status").isin("returned", "lost")),
              "customer": renters.join(staying, KEY, "left_anti")}
    if delivered.take(1):
        named = N.bridge_pairs(delivered, "movie_id", LISTS).select("kind", "item_name").distinct()
        doomed["movie"] = tables["movie"].join(delivered, "movie_id", "left_anti")
        for kind in LISTS:
            names = named.filter(F.col("kind") == kind).select(F.col("item_name").alias(f"{kind}_name"))
            doomed[kind] = tables[kind].join(names, f"{kind}_name", "left_anti")
    done = delete_along_keys(tables, RENTAL_SCHEMA, doomed)
    write_tables({name: d.kept for name, d in done.items()}, job_dir(spark, "warehouse_purge", fresh=True), list(done))

    def report(name: str, rows: DataFrame, outcome: str) -> DataFrame:
        row_id: Column = F.lit(None).cast("bigint") if name in LISTS else F.col(
            {"movie_rental": "rental_id", "customer": KEY}.get(name, "movie_id"))
        kind = name.removeprefix("movie_")
        item: Column = F.lit(None).cast("string")
        if kind in LISTS:
            rows, item = (rows if name == kind else rows.join(tables[kind], f"{kind}_id")), F.col(f"{kind}_name")
        return rows.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), item.alias("item_name"), F.lit(outcome).alias("outcome"))

    return reduce(DataFrame.unionByName, [report(name, rows, outcome) for name, d in done.items()
                                          for rows, outcome in ((d.deleted, "deleted"), (d.refused, "refused"))])
