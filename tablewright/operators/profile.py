"""Column profiles for type and length decisions and for spotting join skew.

Each profile is a fixed number of aggregations over the table; per-value work
(exact distinct counts, heavy-key counts) is an aggregation by value with
map-side combining, so no group is ever gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, c: str):
    return F.col(c).cast("string")


def _every_column(df: DataFrame, per_column: DataFrame) -> DataFrame:
    """``per_column`` (by column number ``c``) with zero counts for columns it lacks, which
    is all of them when the table has no rows."""
    numbers = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("int").alias("c"))
    return numbers.join(per_column, "c", "left").fillna(0, [c for c in per_column.columns if c not in ("c", "max_length")])


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empties ('' in string columns),
    distinct_values (exact, non-null), max_length (code points of the value as
    text).  The table is unpivoted to (column, value), reduced by value (which
    also gives the exact distinct count), then reduced per column."""
    cols = df.columns
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), _as_text(df, c).alias("v")) for i, c in enumerate(cols)
    ])).alias("cell")).select("cell.c", "cell.v")
    by_value = cells.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = by_value.groupBy("c").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("v") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.count("v").alias("distinct_values"),
        F.max(F.length("v")).cast("int").alias("max_length"))
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), (F.col("c") + 1).cast("int"))
    is_text = F.element_at(F.array(*[F.lit(c in string_cols) for c in cols]),
                           (F.col("c") + 1).cast("int"))
    return _every_column(df, per_col).select(
        names.alias("column_name"), F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.when(is_text, F.col("empties")).otherwise(0).cast("bigint").alias("empties"),
        F.col("distinct_values").cast("bigint"), "max_length")


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row per column: exact rows and null counts, HyperLogLog++ estimate of
    distinct non-null values (relative standard deviation ``rsd``).

    The table is unpivoted to (column, value as text) and aggregated by
    column, so each task keeps one sketch per column and partial sketches are
    merged after the shuffle; one wide global aggregate with a sketch per
    column would instead carry thousands of buffer fields through code
    generation.  Text forms of bigint, date and timestamp values are distinct
    exactly when the values are."""
    cols = df.columns
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), _as_text(df, c).alias("v")) for i, c in enumerate(cols)
    ])).alias("cell")).select("cell.c", "cell.v")
    per_col = cells.groupBy("c").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_count"),
        F.approx_count_distinct("v", rsd).alias("distinct_estimate"))
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), (F.col("c") + 1).cast("int"))
    return _every_column(df, per_col).select(
        names.alias("column_name"), F.col("rows").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("distinct_estimate").cast("double"))


def heavy_keys(df: DataFrame, columns: list[str], min_share: float) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows, per column:
    (column_name, value, share).  One scan: exact counts by value (NULL
    included, combined map-side); each column's total is the sum of its
    counts, one row per column, joined back as a broadcast whose size is the
    number of columns."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value"))
        for c in columns])).alias("k")).select("k.*")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    # One predicate over both join sides, so that it is not pushed into one copy
    # of ``counts`` and both copies stay identical (one shuffle, reused).
    heavy = F.when(F.col("value").isNotNull(), F.col("n") >= F.lit(min_share) * F.col("total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .filter(F.coalesce(heavy, F.lit(False)))
            .select("column_name", "value", (F.col("n") / F.col("total")).alias("share")))
