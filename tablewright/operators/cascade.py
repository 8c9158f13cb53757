"""Deleting rows along declared foreign keys: rows that others still need are refused,
rows that cascading keys hang on deleted ones go with them."""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..tables import ForeignKey, TableSpec


class Deletion(NamedTuple):
    kept: DataFrame
    deleted: DataFrame
    refused: DataFrame


def _pointing(child: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    """Rows of ``child`` whose key names one of ``parents``; a key with a NULL names none."""
    named = parents.select(*(F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns))).distinct()
    return child.join(named, list(fk.columns), "left_semi")


def _pointed_at(fk: ForeignKey, children: DataFrame, parents: DataFrame) -> DataFrame:
    """Rows of ``parents`` that one of ``children`` names."""
    named = children.select(*(F.col(c).alias(p) for p, c in zip(fk.parent_columns, fk.columns))).distinct()
    return parents.join(named, list(fk.parent_columns), "left_semi")


def _keys(frames: list[DataFrame], spec: TableSpec) -> DataFrame:
    return reduce(DataFrame.union, [f.select(*spec.primary_key) for f in frames]).distinct().checkpoint()


def delete_along_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec],
                      doomed: dict[str, DataFrame]) -> dict[str, Deletion]:
    """Delete the rows of ``tables`` whose primary key is in ``doomed`` (by table name), and
    everything that goes with them.  Returns kept, deleted and refused rows of every table.

    All restricting keys are checked before anything goes.  A row is refused if a restricting key of
    a row that isn't itself doomed names it, or if a row that would go with it is held in
    that way.  One refused row doesn't save others, nor rows that also hang on a deleted
    one.  Keys that refer to tables not given are not followed; foreign keys may not run
    in a circle.  Rows are told apart by their primary key."""
    checkpoint_dir(next(iter(tables.values())).sparkSession)
    keys = [(child, fk) for child in tables for fk in specs[child].foreign_keys if fk.parent in tables]
    order = list(TopologicalSorter({t: {fk.parent for child, fk in keys if child == t} for t in tables}).static_order())
    doomed = {t: _keys([rows], specs[t]) for t, rows in doomed.items()}

    def spread(start: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Keys of the given rows and of all that cascades from them, parents first."""
        reached = {}
        for t in order:
            hanging = [_pointing(tables[t], fk, reached[fk.parent]) for child, fk in keys
                       if child == t and fk.on_delete == "cascade" and fk.parent in reached]
            if t in start or hanging:
                reached[t] = _keys([*([start[t]] if t in start else []), *hanging], specs[t])
        return reached

    reached, held = spread(doomed), {}
    for t in reversed(order):
        holding = []
        for child, fk in keys if t in reached else ():
            if fk.parent == t and fk.on_delete != "cascade":
                stays = tables[child]
                if child in doomed:  # an earlier part of the same deletion
                    stays = stays.join(doomed[child], list(specs[child].primary_key), "left_anti")
                holding.append(_pointed_at(fk, stays, reached[t]))
            elif fk.parent == t and child in held:
                rows = tables[child].join(held[child], list(specs[child].primary_key), "left_semi")
                holding.append(_pointed_at(fk, rows, reached[t]))
        if holding:
            held[t] = _keys(holding, specs[t])
    free = {t: rows.join(held[t], list(specs[t].primary_key), "left_anti") if t in held else rows for t, rows in doomed.items()}
    gone, out = spread(free), {}
    for t, rows in tables.items():
        key, none = list(specs[t].primary_key), rows.limit(0)
        refused = rows.join(doomed[t], key, "left_semi").join(held[t], key, "left_semi") if t in doomed and t in held else none
        if t in gone:
            refused = refused.join(gone[t], key, "left_anti")
        out[t] = Deletion(rows.join(gone[t], key, "left_anti"), rows.join(gone[t], key, "left_semi"), refused) \
            if t in gone else Deletion(rows, none, refused)
    return out
