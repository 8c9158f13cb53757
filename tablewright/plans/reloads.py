"""Later deliveries of the whole movie file: what each one changes in the catalogue, and
the normalized tables kept in step with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import constraints as C
from ..operators import normalize as N
from ..operators.audit import append_audit, audit_records
from ..operators.keys import dense_sequence
from ..session import checkpoint_dir, job_dir
from ..tables import CATALOG_COLUMNS, read_table
from .catalog import LISTS, write_tables
from .renters import stored_log

_ROWS = ", ".join(CATALOG_COLUMNS)

#: The catalogue at each state: 0 as first imported, then after each whole delivery.
_STATES_SQL = f"""
broken AS (SELECT DISTINCT delivered_on FROM movie_reloads GROUP BY delivered_on, movie_id HAVING count(*) > 1),
dates AS (SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS state
          FROM (SELECT DISTINCT delivered_on FROM movie_reloads) WHERE delivered_on NOT IN (FROM broken)),
states AS (SELECT 0 AS state, {_ROWS} FROM movie_catalog
           UNION ALL SELECT state, {_ROWS} FROM movie_reloads JOIN dates USING (delivered_on))
"""

RELOADED_MOVIES_SQL = f"""
WITH {_STATES_SQL}
SELECT d.delivered_on, movie_id,
       CASE WHEN o.state IS NULL THEN 'INSERT' WHEN n.state IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation
FROM (SELECT *, state + 1 AS next FROM states) o
FULL JOIN (SELECT *, state AS next FROM states WHERE state > 0) n USING (next, movie_id)
JOIN dates d ON d.state = next
WHERE o.state IS NULL OR n.state IS NULL
   OR {' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in CATALOG_COLUMNS[1:])}
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT state, movie_id, '{c}' AS kind, trim(unnest(string_split(nullif({c}, ''), ',')), ' ') AS item_name "
    "FROM states" for c in LISTS)

RELOADED_PAIRS_SQL = f"""
WITH {_STATES_SQL}, pairs AS ({_PAIRS_SQL})
SELECT d.delivered_on, movie_id, kind, item_name, CASE WHEN o.state IS NULL THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, state + 1 AS next FROM pairs) o
FULL JOIN (SELECT *, state AS next FROM pairs WHERE state > 0) n USING (next, movie_id, kind, item_name)
JOIN dates d ON d.state = next WHERE o.state IS NULL OR n.state IS NULL
"""


def catalog_states(catalog: DataFrame, reloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of every state of the catalogue, deliveries).  State 0 is ``catalog``; each
    whole delivery makes the next one, in date order.  A delivery that names a movie twice
    is left out.  Deliveries: (state, delivered_on), one row for each."""
    dates = (reloads.groupBy("delivered_on", "movie_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("delivered_on").agg(F.max("n").alias("n")).filter("n = 1")
             .agg(F.sort_array(F.collect_list("delivered_on")).alias("dates"))
             .select(F.posexplode("dates").alias("i", "delivered_on"))
             .select((F.col("i") + 1).alias("state"), "delivered_on").checkpoint())
    first = catalog.select(F.lit(0).alias("state"), *CATALOG_COLUMNS)
    later = reloads.join(dates, "delivered_on").select("state", *CATALOG_COLUMNS)
    return first.unionByName(later), dates


def state_changes(states: DataFrame, deliveries: DataFrame, value: str) -> DataFrame:
    """(delivered_on, movie_id, old, new) wherever ``value`` differs between neighbouring
    states; ``old`` or ``new`` is NULL where that state lacks the movie.  One shuffle by
    movie, whose rows are one per state."""
    movie = Window.partitionBy("movie_id").orderBy("state")
    follows = F.lag("state").over(movie) == F.col("state") - 1
    stays = F.lead("state").over(movie).eqNullSafe(F.col("state") + 1)
    near = states.select("state", "movie_id", F.col(value).alias("new"),
                         F.when(follows, F.lag(value).over(movie)).alias("old"), stays.alias("stays"))
    null = F.lit(None).cast(states.schema[value].dataType)
    steps = F.array(F.struct("state", "old", "new"),
                    F.when(~F.col("stays"), F.struct((F.col("state") + 1).alias("state"), F.col("new").alias("old"),
                                                     null.alias("new"))))
    # State 0 has no delivery, nor has the one after the last: the join leaves both out.
    return (near.select("movie_id", F.explode(steps).alias("s")).select("movie_id", "s.*")
            .filter(~F.col("old").eqNullSafe(F.col("new"))).join(deliveries, "state")
            .select("delivered_on", "movie_id", "old", "new"))


def last_state(states: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The catalogue after the last delivery."""
    return states.filter(F.col("state") == deliveries.count()).drop("state")


def catalog_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit log of the movie file's deliveries: (delivered_on, movie_id, operation,
    old_data, new_data) per movie that one inserts, updates or deletes.  Writes the
    catalogue as last delivered and appends to the stored log."""
    checkpoint_dir(spark)
    states, deliveries = catalog_states(read_table(spark, base_dir, "movie_catalog"),
                                        read_table(spark, base_dir, "movie_reloads"))
    rows = states.select("state", "movie_id", F.struct(*CATALOG_COLUMNS).alias("row"))
    operation = (F.when(F.col("old").isNull(), F.lit("INSERT")).when(F.col("new").isNull(), F.lit("DELETE"))
                 .otherwise(F.lit("UPDATE")))
    records = audit_records(state_changes(rows, deliveries, "row").withColumn("operation", operation),
                            ["delivered_on", "movie_id"]).checkpoint()
    last_state(states, deliveries).write.mode("overwrite").parquet(
        job_dir(spark, "catalog_change_log") + "/movie_catalog")
    append_audit(records, stored_log(spark, base_dir, "catalog_change_log"), ["delivered_on", "movie_id"],
                 "delivered_on")
    return records


def _marked(pairs: Column, change: str) -> Column:
    return F.transform(pairs, lambda p: F.struct(p["kind"].alias("kind"), p["item_name"].alias("item_name"),
                                                 F.lit(change).alias("change")))


def catalog_reload_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the normalized tables in step with the movie file's deliveries: (delivered_on,
    movie_id, kind, item_name, item_id, change) per bridge pair that one adds or removes.

    Names are numbered in order of the state that first brings them, so another delivery
    changes no id, and a name that comes back has its old one.  Writes the movie table and
    bridges after the last delivery, every genre and director there has been, and the
    values whose casts failed."""
    checkpoint_dir(spark)
    states, deliveries = catalog_states(read_table(spark, base_dir, "movie_catalog"),
                                        read_table(spark, base_dir, "movie_reloads"))
    pairs = N.with_pair_set(states.select("state", "movie_id", *LISTS), LISTS, "pairs").checkpoint()
    named = pairs.select("state", "movie_id", F.explode("pairs").alias("p")).select("state", "movie_id", "p.*")
    dimension = dense_sequence(named.groupBy("kind", "item_name").agg(F.min("state").alias("since")),
                               ["since", "item_name"], "item_id", within=["kind"], type_name="int").drop("since")
    movies = last_state(states, deliveries)
    tables = {"movie": N.typed_movies(movies).drop("_bad_year", "_bad_released"),
              "movie_quarantine": N.cast_violations(movies)}
    bridge = N.resolve_pairs(last_state(named, deliveries), dimension)
    for kind in LISTS:
        tables[kind] = dimension.filter(F.col("kind") == kind).select(
            F.col("item_id").alias(f"{kind}_id"), F.col("item_name").alias(f"{kind}_name"))
        tables[f"movie_{kind}"] = bridge.filter(F.col("kind") == kind).select(
            "movie_id", F.col("item_id").alias(f"{kind}_id"))
    C.enforce_all({"movie key": C.key_violations(tables["movie"], ["movie_id"])})
    write_tables(tables, job_dir(spark, "catalog_reload_sync"), list(tables))
    none = F.array().cast(pairs.schema["pairs"].dataType)
    old, new = F.coalesce("old", none), F.coalesce("new", none)
    moved = F.concat(_marked(F.array_except(new, old), "added"), _marked(F.array_except(old, new), "removed"))
    changed = (state_changes(pairs, deliveries, "pairs").select("delivered_on", "movie_id", F.explode(moved).alias("m"))
               .select("delivered_on", "movie_id", "m.*"))
    return N.resolve_pairs(changed, dimension).select(
        "delivered_on", "movie_id", "kind", "item_name", "item_id", "change")
