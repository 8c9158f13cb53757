"""Streams of rental ledger rows: the current rental table and the rental
report kept up to date as rows arrive, including copies and rows recorded
weeks late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import strict_int
from ..operators import ledger as L
from ..plans import rentals as R
from ..tables import RENTAL_COLUMNS
from .common import maintain, merge_new_rows, read_landing, stored_tables


#: What the stored rental table keeps of each rental's current row, so that later rows can
#: be ranked against it.
CURRENT = [*RENTAL_COLUMNS[1:], "recorded_at", "entry_id"]


def stream_rental_rows(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                       files_per_batch: int | None = None) -> None:
    """Append ledger rows with a recognised status to ``root/ledger_rows`` and merge them
    into the stored table of current rentals."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    recognised = stream.filter(L.status_rank("status").isNotNull()).select("rental_id", *CURRENT)

    def merge(stored: dict[str, DataFrame], new: DataFrame, _: DataFrame) -> dict[str, DataFrame]:
        return {"movie_rental": L.current_state(_with(stored.get("movie_rental"), new), CURRENT)}

    maintain(recognised, root + "/ledger_rows", root + "/_checkpoint_rows", "rental_rows",
             lambda: merge_new_rows(spark, root + "/ledger_rows", recognised.schema, root + "/tables", ["movie_rental"], merge, layered=True))


def _with(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if stored is None else stored.unionByName(new)


def current_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The current rental table over everything streamed so far."""
    return L.current_state(stored_tables(spark, root + "/tables", ["movie_rental"])["movie_rental"])


def stream_report_rows(spark: SparkSession, landing: str, schema: T.StructType,
                       renters: DataFrame, catalog: DataFrame, root: str,
                       files_per_batch: int | None = None) -> None:
    """Each recognised ledger row joined (left outer, stream to static) with its
    renter and movie report columns, appended to ``root/report_rows`` and merged
    into the stored report; rows without a renter or movie keep NULLs so that they
    can still outrank older rows of the same rental."""
    rows = report_rows(read_landing(spark, landing, schema, files_per_batch), renters, catalog)

    def merge(stored: dict[str, DataFrame], new: DataFrame, _: DataFrame) -> dict[str, DataFrame]:
        return {"report": _current(_with(stored.get("report"), new))}

    maintain(rows, root + "/report_rows", root + "/_checkpoint_report", "report_rows",
             lambda: merge_new_rows(spark, root + "/report_rows", rows.schema, root + "/tables", ["report"], merge, layered=True))


def _current(rows: DataFrame) -> DataFrame:
    """Each rental's current row, in the columns of ``report_rows``."""
    ranked = rows.select("rental_id", F.struct(
        L.status_rank("status").alias("rank"), "recorded_at", "entry_id",
        *(c for c in rows.columns if c not in ("rental_id", "recorded_at", "entry_id"))).alias("r"))
    return ranked.groupBy("rental_id").agg(F.max("r").alias("r")).select("rental_id", "r.*").drop("rank")


def report_rows(ledger: DataFrame, renters: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recognised ledger rows with their report columns and join flags, only
    the columns the report and the ranking need."""
    recognised = ledger.filter(L.status_rank("status").isNotNull()).select(
        "rental_id", "customer_id", "movie_id", "rental_date", "status", "recorded_at", "entry_id")
    people = renters.select("customer_id", "customer_name",
                            strict_int("age").alias("age"), F.lit(True).alias("_renter"))
    movies = R.report_movies(catalog).withColumn("_movie", F.lit(True))
    joined = recognised.join(people, "customer_id", "left").join(movies, "movie_id", "left")
    return joined.select("rental_id", "status", "recorded_at", "entry_id", *R.REPORT_COLUMNS,
                         "_renter", "_movie")


def report(spark: SparkSession, root: str) -> DataFrame:
    """The rental report over everything streamed so far: per rental the
    report row of its current ledger row, kept when renter and movie exist."""
    rows = _current(stored_tables(spark, root + "/tables", ["report"])["report"])
    return rows.filter(F.col("_renter") & F.col("_movie")).select(*R.REPORT_COLUMNS)
