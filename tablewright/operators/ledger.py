"""The rental ledger: one row per state change of a rental, delivered at least
once and sometimes weeks late.  The current state of a rental is an
order-insensitive merge of its rows, so it is computed with one aggregation
(``max`` of a ranking struct) that combines map-side: re-delivered copies,
arrival order and hot rentals do not matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import RENTAL_COLUMNS

# Recognised statuses (after trimming blanks and lower-casing) and their rank:
# a later stage of a rental outranks an earlier one.
STATUS_RANK = {"rented": 1, "late": 2, "returned": 3, "lost": 3}


def normalized_status(status: Column | str = "status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(status))


def status_rank(status: Column | str = "status") -> Column:
    """Rank of a recognised status; NULL for unrecognised values and NULL."""
    s = normalized_status(status)
    expr = None
    for name, rank in STATUS_RANK.items():
        expr = (F.when(s == name, F.lit(rank)) if expr is None
                else expr.when(s == name, F.lit(rank)))
    return expr


def current_state(ledger: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per rental with a recognised row: the row of highest rank, ties
    by later recorded_at, then higher entry_id; status in its recognised form.

    ``max(struct(rank, recorded_at, entry_id, ...))`` picks that row in one
    aggregation with partial aggregation before the shuffle, so exact copies
    collapse for free and a rental with many rows costs one buffer.
    ``columns`` limits the carried columns (default: the rental table's), so
    that the scan reads only what the caller uses."""
    columns = columns if columns is not None else RENTAL_COLUMNS[1:]
    carried = [normalized_status("status").alias("status") if c == "status" else F.col(c)
               for c in columns if c not in ("recorded_at", "entry_id")]
    ranked = ledger.select(
        "rental_id",
        F.struct(status_rank("status").alias("rank"), F.col("recorded_at"), F.col("entry_id"),
                 *carried).alias("r"),
    ).filter(F.col("r.rank").isNotNull())
    best = ranked.groupBy("rental_id").agg(F.max("r").alias("r"))
    return best.select("rental_id", *[F.col(f"r.{c}").alias(c) for c in columns])


def dedupe(ledger: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) collapse to one."""
    return ledger.distinct()


def first_rental_dates(ledger: DataFrame) -> DataFrame:
    """(rental_id, first_date): each rental's earliest rental_date."""
    return ledger.groupBy("rental_id").agg(F.min("rental_date").alias("first_date"))
