"""Table mutations as pure functions: each returns the new table and its change
set, ready to be written (Parquet tables have no row-level DML, so the new
state is written to a fresh location) and passed to the audit log.

A change set has ``operation`` ('INSERT', 'UPDATE', 'DELETE') and ``old`` /
``new`` row structs, plus whatever ordering columns the caller keeps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .constraints import ConstraintViolation
from .keys import dense_sequence


@dataclass
class Mutation:
    table: DataFrame
    changes: DataFrame


def _row(columns: list[str], prefix: str | None = None) -> Column:
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns])


def _null_row(df: DataFrame, columns: list[str]) -> Column:
    return F.lit(None).cast(df.select(_row(columns).alias("r")).schema["r"].dataType)


def insert(target: DataFrame, rows: DataFrame, by_name: bool = True,
           keep: list[str] | None = None, defaults: dict[str, Column] | None = None,
           serial: str | None = None) -> Mutation:
    """Append rows by column name or by position; values are cast to the target's
    types.  By name, an omitted column takes its default, else NULL, and an
    omitted ``serial`` column numbers the rows in order of their values, above
    the target's highest.  One INSERT change per appended row."""
    cols = target.columns
    if by_name and serial and serial not in rows.columns:
        high = target.agg(F.max(serial)).first()[0] or 0
        rows = dense_sequence(rows, list(rows.columns), serial, high + 1)
    types = {f.name: f.dataType for f in target.schema.fields}
    if by_name:
        shaped = rows.select(*[(F.col(c) if c in rows.columns else (defaults or {}).get(c, F.lit(None)))
                               .cast(types[c]).alias(c) for c in cols],
                             *[F.col(k) for k in (keep or [])])
    else:
        src = rows.columns[:len(cols)]
        shaped = rows.select(*[F.col(s).cast(types[c]).alias(c) for s, c in zip(src, cols)],
                             *[F.col(k) for k in (keep or [])])
    changes = shaped.select(*(keep or []), F.lit("INSERT").alias("operation"),
                            _null_row(shaped, cols).alias("old"), _row(cols).alias("new"))
    return Mutation(target.unionByName(shaped.select(*cols)), changes)


def update(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> Mutation:
    """Rows where ``predicate`` is true get the assigned values (NULL predicate:
    unchanged).  The table gains no column; ``changed`` is available through
    ``flag_updates``."""
    cols = target.columns
    hit = F.coalesce(predicate, F.lit(False))
    flagged = target.withColumn("_tw_hit", hit)
    new_cols = [F.when(F.col("_tw_hit"), assignments[c]).otherwise(F.col(c)).alias(c)
                if c in assignments else F.col(c) for c in cols]
    table = flagged.select(*new_cols)
    changes = flagged.filter("_tw_hit").select(
        F.lit("UPDATE").alias("operation"), _row(cols).alias("old"),
        F.struct(*new_cols).alias("new"))
    return Mutation(table, changes)


def flag_updates(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """The updated table with a ``changed`` column, true exactly for matching rows."""
    hit = F.coalesce(predicate, F.lit(False))
    cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
            else F.col(c) for c in target.columns]
    return target.select(*cols, hit.alias("changed"))


def delete(target: DataFrame, predicate: Column) -> Mutation:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    cols = target.columns
    hit = F.coalesce(predicate, F.lit(False))
    changes = target.filter(hit).select(F.lit("DELETE").alias("operation"), _row(cols).alias("old"),
                                        _null_row(target, cols).alias("new"))
    return Mutation(target.filter(~hit), changes)


def bind_by_position(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows under the names and types of the target's columns, NULL in those they lack."""
    cols = target.columns
    return source.select(*[F.col(s).cast(target.schema[c].dataType).alias(c)
                           for s, c in zip(source.columns, cols)],
                         *[F.lit(None).cast(target.schema[c].dataType).alias(c)
                           for c in cols[len(source.columns):]])


def upsert(target: DataFrame, source: DataFrame, key: str) -> Mutation:
    """One keyed merge: source rows whose non-null key matches a target row
    overwrite every other column (NULLs included, even if nothing differs);
    other source rows, NULL keys included, are appended.  Source columns bind
    by position.  A repeated non-null source key is an error."""
    cols = target.columns
    src = bind_by_position(source, target)
    dup = (src.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").take(1))
    if dup:
        raise ConstraintViolation(f"repeated key {dup[0][key]} in upsert source")
    existing = target.select(F.col(key).alias("_tw_k"), _row(cols).alias("old"))
    matched = src.join(existing, F.col(key) == F.col("_tw_k"), "left")
    changes = matched.select(
        F.when(F.col("_tw_k").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        "old", _row(cols).alias("new"))
    kept = target.join(src.select(key).dropna(), key, "left_anti")
    return Mutation(kept.select(*cols).unionByName(src), changes)


def batch_order(first_arrival: str = "first_arrival", batch: str = "batch_id") -> Column:
    return F.struct(F.col(first_arrival), F.col(batch))


def batch_verdicts(lines: DataFrame, key: str, batch: str, arrived: str,
                   file_col: str | None = None) -> DataFrame:
    """Per batch: lines, null_keys, repeated_keys (distinct non-null keys on two or
    more lines), first_arrival and verdict ('rejected' if any key repeats).
    Two aggregations with partial combining; no batch is gathered in one task."""
    per_batch = lines.groupBy(batch).agg(
        *([F.min(file_col).alias(file_col)] if file_col else []),
        F.min(arrived).alias("first_arrival"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"))
    repeats = (lines.filter(F.col(key).isNotNull()).groupBy(batch, key)
               .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
               .groupBy(batch).agg(F.count(F.lit(1)).alias("repeated_keys")))
    out = per_batch.join(repeats, batch, "left").withColumn(
        "repeated_keys", F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint"))
    return out.withColumn("verdict", F.when(F.col("repeated_keys") > 0, F.lit("rejected"))
                          .otherwise(F.lit("accepted")))


def accepted_lines(lines: DataFrame, verdicts: DataFrame, batch: str) -> DataFrame:
    """Lines of accepted batches with their batch's ``first_arrival``."""
    ok = verdicts.filter(F.col("verdict") == "accepted").select(batch, "first_arrival")
    return lines.join(ok, batch, "inner")


def apply_batches(target: DataFrame, lines: DataFrame, key: str, columns: list[str],
                  batch: str = "batch_id", deletes: str | None = None) -> DataFrame:
    """The table after applying accepted batches one after another in
    ``(first_arrival, batch)`` order, computed in one pass instead of a loop:
    since keys are unique within an accepted batch, a key's final row is its
    line from the latest batch naming it (``max_by``, combined map-side);
    unnamed target rows are kept and NULL-key lines are appended.  Lines whose
    column ``deletes`` is true remove their key's row instead of writing it.
    ``lines`` must carry ``first_arrival`` (see ``accepted_lines``)."""
    order = batch_order("first_arrival", batch)
    gone = F.col(deletes) if deletes else F.lit(False)
    lines = lines.withColumn("_tw_gone", gone)
    latest = (lines.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(_row(["_tw_gone", *columns]), order).alias("r")).select("r.*"))
    kept = target.select(*columns).join(latest.select(key), key, "left_anti")
    appended = lines.filter(F.col(key).isNull() & ~F.col("_tw_gone"))
    return (kept.unionByName(latest.filter(~F.col("_tw_gone")).select(*columns))
            .unionByName(appended.select(*columns)))


def batch_changes(target: DataFrame, lines: DataFrame, key: str, columns: list[str],
                  batch: str = "batch_id", with_images: bool = False,
                  deletes: str | None = None) -> DataFrame:
    """Change set of ``apply_batches``: one row per accepted line with
    operation INSERT (NULL key, or a key that has no row when the line's batch
    applies), UPDATE or, where column ``deletes`` is true, DELETE; deleting a row that
    isn't there is no change.  With ``with_images``, ``old`` is the row as left
    by earlier batches (the previous line of that key, else the target row)
    and ``new`` the line's row.

    The previous line is looked for among the key's lines of the same month, and
    for a month's first line it is the last line of the key's month before.  So
    no task holds all lines of a key that is on every file."""
    order = batch_order("first_arrival", batch)
    gone = F.col(deletes) if deletes else F.lit(False)
    stored = target.select(F.col(key).alias("_tw_k"), _row(columns).alias("_tw_stored")) \
        .filter(F.col("_tw_k").isNotNull())
    keyed = (lines.filter(F.col(key).isNotNull())
             .withColumn("_tw_order", order).withColumn("_tw_month", F.trunc("first_arrival", "month"))
             .withColumn("_tw_left", F.struct(gone.alias("gone"), _row(columns).alias("row"))))
    inside = Window.partitionBy(key, "_tw_month").orderBy("_tw_order")
    ends = (keyed.groupBy(key, "_tw_month").agg(F.max_by("_tw_left", "_tw_order").alias("_tw_end"))
            .withColumn("_tw_before", F.lag("_tw_end").over(Window.partitionBy(key).orderBy("_tw_month")))
            .filter(F.col("_tw_before").isNotNull()).drop("_tw_end"))
    base = (keyed.join(stored, F.col(key) == F.col("_tw_k"), "left")
            .withColumn("_tw_prev", F.lag("_tw_left").over(inside))
            .join(ends, [key, "_tw_month"], "left"))
    prev = F.coalesce("_tw_prev", "_tw_before")
    old = F.when(prev.isNull(), F.col("_tw_stored")).when(~prev["gone"], prev["row"])
    deleting = F.col("_tw_left.gone")
    keyed_out = base.withColumn("_tw_old", old).filter(~deleting | F.col("_tw_old").isNotNull()).select(
        *lines.columns,
        F.when(deleting, F.lit("DELETE")).when(F.col("_tw_old").isNull(), F.lit("INSERT"))
        .otherwise(F.lit("UPDATE")).alias("operation"),
        F.col("_tw_old").alias("old"), F.when(~deleting, _row(columns)).alias("new"))
    nulls = lines.filter(F.col(key).isNull() & ~gone)
    null_out = nulls.select(*lines.columns, F.lit("INSERT").alias("operation"),
                            _null_row(lines, columns).alias("old"), _row(columns).alias("new"))
    out = keyed_out.unionByName(null_out)
    if not with_images:
        out = out.drop("old", "new")
    return out


def insert_ignore(target: DataFrame, rows: DataFrame, key: str, order: list[Column | str]
                  ) -> DataFrame:
    """Rows to append: a non-null key only if no target row and no earlier row
    (in ``order``) has it; NULL-key rows always.  The first row per key is a
    ``min_by`` aggregate, combined map-side."""
    cols = rows.columns
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    keyed = rows.filter(F.col(key).isNotNull())
    firsts = (keyed.groupBy(key).agg(F.min_by(_row(cols), ordering).alias("r")).select("r.*"))
    fresh = firsts.join(target.select(key).dropna(), key, "left_anti")
    return fresh.unionByName(rows.filter(F.col(key).isNull()))
