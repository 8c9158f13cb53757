"""Declared constraints re-expressed as validation jobs.

Parquet tables do not enforce primary keys, uniqueness, foreign keys or
checks, so each constraint is a query returning the violating rows or keys.
Every check is an aggregation with map-side combining or a (semi/anti) join,
so it scales with the data; ``enforce`` runs one as its own action before a
write, because a lazy plan may prune the columns whose check would fail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import TableSpec


class ConstraintViolation(Exception):
    """Raised by ``enforce`` with a bounded sample of the violating rows."""


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(df: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """One row per (key, column_name) where a required column is NULL.
    Generated in one pass over the rows (no union of scans)."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())
    return (df.select(*key, F.explode(flagged).alias("column_name")))


def unique_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values (of ``columns`` together) held by two or more rows; NULLs never clash."""
    return (df.dropna(subset=columns).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def key_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Primary key check: values that repeat or have a NULL part.
    reason is 'null' when a part is NULL, else 'repeated'."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(any_null | (F.col("occurrences") > 1))
            .withColumn("reason", F.when(any_null, F.lit("null")).otherwise(F.lit("repeated"))))


def orphans(child: DataFrame, parent: DataFrame, child_cols: list[str],
            parent_cols: list[str]) -> DataFrame:
    """Child rows whose non-null reference has no parent row (left anti join;
    adaptive execution splits a skewed child key across tasks)."""
    keys = parent.select(*[F.col(p).alias(f"_tw_p{i}") for i, p in enumerate(parent_cols)])
    cond = reduce(lambda a, b: a & b,
                  [F.col(c) == F.col(f"_tw_p{i}") for i, c in enumerate(child_cols)])
    return child.dropna(subset=child_cols).join(keys, cond, "left_anti")


def blocked_deletes(deleted: DataFrame, child: DataFrame, on: list[str]) -> DataFrame:
    """Rows of a requested deletion that still have restricting child rows.
    The child's keys are de-duplicated first (combined map-side), so a hot key
    reaches the join as one row per partition."""
    return deleted.join(child.select(*on).dropna().distinct(), on, "left_semi")


def domain_violations(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is outside the allowed list; NULL passes, as in SQL CHECK."""
    return df.filter(~F.coalesce(F.col(column).isin(allowed), F.lit(True)))


def length_violations(df: DataFrame, limits: dict[str, int], key: list[str]) -> DataFrame:
    """One row per (key, column_name) whose value is longer than its limit after
    removing trailing spaces (trailing spaces alone are cut, not an error).
    length counts Unicode code points."""
    checks = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"),
                           F.length(F.rtrim(F.col(c))).cast("int").alias("length"),
                           F.lit(n).alias("limit"))
                  for c, n in limits.items()]),
        lambda s: s["length"] > s["limit"])
    return (df.select(*key, F.explode(checks).alias("v"))
            .select(*key, "v.column_name", "v.length"))


def broken_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every value that breaks a declared not-null, length or unique constraint of a
    one-column-key table: (table_name, key, column_name, constraint, value)."""
    def broken(column: str, constraint: str) -> Column:
        return F.struct(F.lit(spec.name).alias("table_name"), F.col(spec.primary_key[0]).cast("string").alias("key"),
                        F.lit(column).alias("column_name"), F.lit(constraint).alias("constraint"),
                        F.col(column).cast("string").alias("value"))

    checks = [F.when(F.col(c).isNull(), broken(c, "not_null")) for c in spec.not_null]
    checks += [F.when(F.length(F.rtrim(c)) > n, broken(c, "length")) for c, n in spec.lengths.items()]
    found = [df.select(F.explode(F.array_compact(F.array(*checks))).alias("v"))]
    for (column,) in spec.unique:
        found.append(df.join(unique_violations(df, [column]), column, "left_semi").select(broken(column, "unique").alias("v")))
    return _union_all(found).select("v.*")


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows in the table's column order; omitted columns take their default or
    NULL, while a supplied NULL stays NULL."""
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(F.lit(spec.defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def enforce(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise ``ConstraintViolation`` if the check found anything."""
    rows = violations.take(sample)
    if rows:
        raise ConstraintViolation(f"{what}: {[r.asDict() for r in rows]}")


def enforce_all(checks: dict[str, DataFrame], sample: int = 5) -> None:
    """Run several checks as one Spark job (a union of bounded samples) and
    raise ``ConstraintViolation`` naming every failed check."""
    if not checks:
        return
    parts = [v.limit(sample).select(F.lit(name).alias("check"),
                                    F.to_json(F.struct(*v.columns)).alias("row"))
             for name, v in checks.items()]
    rows = _union_all(parts).collect()
    if rows:
        failed = {}
        for r in rows:
            failed.setdefault(r["check"], []).append(r["row"])
        raise ConstraintViolation("; ".join(f"{k}: {v}" for k, v in failed.items()))


def validate_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Summary of every declared constraint of one table:
    (table_name, constraint, columns, violations).  All constraints on single rows
    are counted in one pass; each key and each reference takes one more."""
    parents = parents or {}
    by_row = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    by_row += [("check", c, ~F.col(c).isin(allowed)) for c, allowed in spec.domains.items()]
    by_row += [("length", c, F.length(F.rtrim(c)) > n) for c, n in spec.lengths.items()]
    frames = []
    if by_row:
        counts = df.agg(F.array(*[F.struct(F.lit(kind).alias("constraint"), F.lit(c).alias("columns"),
                                           F.count_if(broken).alias("violations")) for kind, c, broken in by_row]).alias("v"))
        frames.append(counts.select(F.explode("v").alias("v")).select("v.*"))
    shuffled = [("unique", cols, unique_violations(df, list(cols)), F.col("occurrences")) for cols in spec.unique]
    if spec.primary_key:
        shuffled.append(("primary_key", spec.primary_key, key_violations(df, list(spec.primary_key)), F.col("occurrences")))
    shuffled += [("foreign_key", fk.columns, orphans(df, parents[fk.parent], list(fk.columns), list(fk.parent_columns)),
                  F.lit(1)) for fk in spec.foreign_keys if fk.parent in parents]
    frames += [found.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("violations"))
               .select(F.lit(kind).alias("constraint"), F.lit(",".join(cols)).alias("columns"), "violations")
               for kind, cols, found, n in shuffled]
    return _union_all(frames).select(F.lit(spec.name).alias("table_name"), "constraint", "columns", "violations")
