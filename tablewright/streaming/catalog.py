"""A stream of catalogue rows normalized into growing genre and director
dimensions whose keys never change once given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import normalize as N
from ..plans.catalog import LISTS
from .common import maintain, merge_new_rows, read_landing, stored_tables

PAIRS = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("kind", T.StringType()),
                      T.StructField("item_name", T.StringType())])
TABLES = ["dimension", "bridges"]


def stream_catalog_pairs(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                         files_per_batch: int | None = None) -> None:
    """Append each arriving movie's distinct (kind, item_name) pairs to ``root/pairs`` and
    merge them into the stored dimension and bridges: new names get ids above the stored
    ones, whose ids stay."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    maintain(N.bridge_pairs(stream, "movie_id", LISTS), root + "/pairs", root + "/_checkpoint_pairs", "catalog_pairs",
             lambda: merge_new_rows(spark, root + "/pairs", PAIRS, root + "/tables", TABLES, _grow))


def _grow(stored: dict[str, DataFrame], pairs: DataFrame, _: DataFrame) -> dict[str, DataFrame]:
    grown = N.build_dimension(pairs, stored.get("dimension"))
    linked = N.resolve_pairs(pairs, grown).select("movie_id", "kind", "item_name", "item_id")
    if stored:
        linked = linked.unionByName(stored["bridges"])
    return {"dimension": grown, "bridges": linked.distinct()}


def bridges(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows resolved to names and keys: (movie_id, kind, item_name, item_id)."""
    return stored_tables(spark, root + "/tables", TABLES)["bridges"]
