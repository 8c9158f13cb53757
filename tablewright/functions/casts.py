"""Strict text-to-type casts.  A value that does not have the expected form is
malformed and casts to NULL; callers report ``malformed(raw, cast)`` rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer with optional surrounding blanks.
INTEGER_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
# The two accepted date layouts: year-month-day and month/day/year.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str, type_name: str = "int") -> Column:
    """Integer value of text like ' 42', '-3' or '+7'; NULL for anything else
    ('41.0', 'unknown', '') and for values outside the type's range."""
    col = _c(col)
    return F.when(col.rlike(INTEGER_TEXT),
                  F.trim(F.regexp_replace(col, "\t", " ")).try_cast(type_name))


def strict_date(col: Column | str) -> Column:
    """Date of text 'yyyy-m-d' or 'm/d/yyyy' naming a real calendar day, else NULL."""
    col = _c(col)
    return (F.when(col.rlike(ISO_DATE_TEXT), F.try_to_date(col, "yyyy-M-d"))
            .when(col.rlike(US_DATE_TEXT), F.try_to_date(col, "M/d/yyyy")))


def malformed(raw: Column | str, cast: Column) -> Column:
    """True when a non-null raw value failed its cast."""
    return _c(raw).isNotNull() & cast.isNull()
