"""Giving staged text columns their declared names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import malformed, strict_date, strict_int
from ..functions.names import clean_column_name, column_type


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename columns by the header rule (strip blanks and quotes, lower-case,
    other characters as '_') and cast columns whose new name contains 'id' to
    bigint (text that is not an integer becomes NULL).  Empty or colliding
    names are an error, as they would be for a table."""
    spark = df.sparkSession
    raw = spark.createDataFrame([(c,) for c in df.columns], "raw string")
    names = [r[0] for r in raw.select(clean_column_name(F.col("raw"))).collect()]
    types = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
             .select(column_type(F.col("n"))).collect()]
    if any(n == "" for n in names) or len(set(names)) != len(names):
        raise ValueError(f"empty or colliding column names after cleaning: {names}")
    cols = []
    for c, n, t in zip(df.columns, names, types):
        src = F.col(f"`{c}`")
        cols.append((strict_int(src.cast("string"), "bigint") if t == "bigint" else src.cast("string"))
                    .alias(n))
    return df.select(*cols)


def cast_columns(df: DataFrame, schema: T.StructType, rename: dict[str, str] | None = None
                 ) -> DataFrame:
    """Select and strictly cast staged text into ``schema`` (source column
    ``rename.get(target, target)``): integers and dates must have their exact
    form or become NULL.  Adds ``_violations``, the names of target columns
    whose non-null source failed its cast."""
    rename = rename or {}
    out, bad = [], []
    for f in schema.fields:
        src = F.col(rename.get(f.name, f.name))
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            v = strict_int(src.cast("string"), f.dataType.simpleString())
        elif isinstance(f.dataType, T.DateType):
            v = strict_date(src.cast("string"))
        else:
            v = src.cast(f.dataType)
        out.append(v.alias(f.name))
        bad.append(F.when(malformed(src, v), F.lit(f.name)))
    return df.select(*out, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("_violations"))
