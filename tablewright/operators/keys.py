"""Surrogate and serial keys: dense, gap-free numbers in a total order that do
not depend on how the data is partitioned.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` depends on partitioning, so numbering is done
in three distributed steps: a range-partitioned sort, a count per sorted
partition (one small row per partition is all that reaches the driver), and a
per-partition offset added on the executors.  The sorted data is checkpointed
to the shared checkpoint folder first, so that counting and numbering see the
same partition boundaries even when tasks are retried on other executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_sequence(df: DataFrame, order: list[Column | str], name: str,
                   start: int | Column = 1, within: list[str] | None = None,
                   type_name: str = "bigint") -> DataFrame:
    """Add column ``name`` numbering rows start, start+1, ... in ``order``.

    ``order`` must be a total order for the numbers to be reproducible (rows
    that tie must be identical).  With ``within``, numbering restarts for each
    group of those columns (the groups are contiguous in the global order, so
    each group's first global number is subtracted).  ``start`` may be a column,
    e.g. one more than the highest key already stored."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if within:
        order_cols = [F.col(c) for c in within] + order_cols
    ordered = (df.sort(*order_cols)
               .withColumn("_tw_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_tw_rid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("p")).count().collect()
    if not counts:
        return ordered.drop("_tw_rid").withColumn(name, F.lit(None).cast(type_name))
    sizes = {int(r["p"]): int(r["count"]) for r in counts}
    offsets, running = [], 0
    for p in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          (part + 1).cast("int"))
    row_in_part = F.col("_tw_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = ordered.withColumn("_tw_pos", offset + row_in_part)
    start_col = start if isinstance(start, Column) else F.lit(start)
    if within:
        firsts = numbered.groupBy(*within).agg(F.min("_tw_pos").alias("_tw_first"))
        numbered = numbered.join(firsts, within, "inner")
        seq = F.col("_tw_pos") - F.col("_tw_first") + start_col
        numbered = numbered.withColumn(name, seq.cast(type_name)).drop("_tw_first")
    else:
        numbered = numbered.withColumn(name, (F.col("_tw_pos") + start_col).cast(type_name))
    return numbered.drop("_tw_rid", "_tw_pos")


def next_keys(new_rows: DataFrame, existing: DataFrame | None, key: str,
              order: list[Column | str], within: list[str] | None = None,
              type_name: str = "bigint") -> DataFrame:
    """Serial keys for new rows continuing after the highest stored key (per
    ``within`` group), so stored keys never change and never collide."""
    if existing is None:
        return dense_sequence(new_rows, order, key, 1, within, type_name)
    if within:
        highs = existing.groupBy(*within).agg(F.max(key).alias("_tw_high"))
        rows = new_rows.join(highs, within, "left")
        start = F.coalesce(F.col("_tw_high"), F.lit(0)) + 1
        out = dense_sequence(rows, order, key, start, within, type_name)
        return out.drop("_tw_high")
    high = existing.agg(F.max(key)).collect()[0][0] or 0
    return dense_sequence(new_rows, order, key, int(high) + 1, None, type_name)
