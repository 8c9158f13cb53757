"""Identifier cleaning for tables and columns created from CSV files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a header field before it becomes a name.
HEADER_STRIP = " \t\r\n\""
# Characters allowed in a cleaned name; every other character becomes one '_'.
NAME_OUTSIDE = "[^a-z0-9_]"


def clean_column_name(raw: Column) -> Column:
    """'Customer ID' -> 'customer_id', ' Rental Date ' -> 'rental_date'."""
    return F.regexp_replace(F.lower(F.btrim(raw, F.lit(HEADER_STRIP))), NAME_OUTSIDE, "_")


def clean_table_name(file_name: Column) -> Column:
    """File name minus a final '.csv', lower-cased, other characters as '_'."""
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return F.regexp_replace(F.lower(stem), NAME_OUTSIDE, "_")


def column_type(name: Column) -> Column:
    """Columns whose cleaned name contains 'id' hold unique bigints; others text."""
    return F.when(name.contains("id"), F.lit("bigint")).otherwise(F.lit("string"))


def clean_table_name_py(file_name: str) -> str:
    """The same rule in Python, for naming folders on the driver."""
    stem = file_name[:-4] if file_name.endswith(".csv") else file_name
    return re.sub(NAME_OUTSIDE, "_", stem.lower())
