"""Multi-valued text cells: comma-separated lists such as a movie's genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_items(cell: Column | str, sep: str = ",") -> Column:
    """The items of a list cell: split at every separator, each item trimmed of
    spaces at both ends.  NULL and '' have no items (NULL array); 'a,,b' and a
    trailing separator give the empty item ''."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    pattern = "\\Q" + sep + "\\E"
    return F.transform(F.split(F.nullif(cell, F.lit("")), pattern), lambda x: F.trim(x))


def tagged_items(lists: dict[str, Column]) -> Column:
    """One array of ``struct(list, position, item)`` over several item arrays
    of a row (see ``list_items``), so that a single generator explodes all of
    them in one pass."""
    parts = []
    for name, arr in lists.items():
        items = F.coalesce(arr, F.array().cast("array<string>"))
        parts.append(F.transform(items, _tagger(name)))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _tagger(name: str):
    def tag(x: Column, i: Column) -> Column:
        return F.struct(F.lit(name).alias("list"), (i + 1).cast("int").alias("position"),
                        x.alias("item"))
    return tag


def rollup(items: Column, sep: str = ", ") -> Column:
    """Distinct items sorted by code point and joined; NULL when there are none."""
    distinct = F.array_sort(F.array_distinct(items))
    return F.when(F.size(distinct) > 0, F.array_join(distinct, sep))
