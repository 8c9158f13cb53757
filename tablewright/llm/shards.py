"""Balanced shards that keep linked documents together, by label propagation under
capacity quotas.  Everything runs as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tablewright.session import checkpoint_dir
from tablewright.tables import read_table

#: Rows that are numbered in one window.
NUMBERED = 20_000


def _lookup(values: list[int], index: Column) -> Column:
    """The driver's number for a shard: there are only as many as shards."""
    return F.get(F.array(*(F.lit(int(v)).cast("long") for v in values)), index)


def _numbered(rows: DataFrame, group: str, first: Column, name: str, total: int) -> DataFrame:
    """Gapless numbers from 0 in each ``group``, larger ``first`` (few values) before
    smaller.  Rows are numbered in buckets of bounded size; bucket totals give where each
    bucket begins."""
    rows = rows.withColumns({"_f": first, "_b": F.pmod(F.xxhash64("row"), F.lit(total // NUMBERED + 1))})
    key = [group, "_f", "_b"]
    begins = rows.groupBy(*key).agg(F.count("*").alias("_n")).withColumn(
        "_begin", F.sum("_n").over(W.partitionBy(group).orderBy(F.desc("_f"), "_b").rowsBetween(W.unboundedPreceding, -1)))
    inside = F.row_number().over(W.partitionBy(*key).orderBy("row")) - 1
    return (rows.withColumn("_i", inside).join(begins, key)
            .withColumn(name, F.coalesce("_begin", F.lit(0)) + F.col("_i")).drop("_f", "_b", "_i", "_n", "_begin"))


def balanced_shards(rows: DataFrame, shards: int, rounds: int = 4, slack: float = 1.5) -> DataFrame:
    """``rows`` with shard and slot: shards whose counts differ by one at most, and a gapless
    slot in each.

    ``rows`` has ``row``, an id, and ``hub``: rows that share one are linked, a null hub
    links nothing.  Other columns are kept, but for shard and slot, which are replaced.
    Repeated rows and null ids are placed like any other.  Rows start in shards drawn from their id.  In each round a row
    moves to the shard that holds most of its hub and has room, as far as ``slack`` times
    an even share; if more want to move than fit, their hashed ids decide.  Last, the
    rows with the fewest links in overfull shards fill up the others.  Hubs are counted
    by shard before they meet their rows, so a hub of any size is one row per shard.  The
    driver sees one number per shard."""
    checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    own = ["row", "hub", "rest"]  # other columns wait in a struct, whatever their names
    rest = F.struct(*(c for c in kept if c not in own[:2])).alias("rest")
    now = rows.select("row", "hub", rest, F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    total = now.count()
    room_for = slack * total / shards

    def by_shard(frame: DataFrame) -> list[int]:
        found = {r[0]: r[1] for r in frame.groupBy("shard").count().collect()}
        return [found.get(k, 0) for k in range(shards)]

    sizes = by_shard(now)
    for n in range(rounds):
        held = now.where("hub is not null").groupBy("hub", "shard").agg(F.count("*").alias("held"))
        free = _lookup([s < room_for for s in sizes], F.col("shard")) == 1
        # Where each part of a hub would go: its largest part that has room.
        best = held.groupBy("hub").agg(F.count("*").alias("parts"), F.max(F.when(free, F.struct("held", "shard"))).alias("best"))
        moves = (held.join(best.where("parts > 1 and best is not null"), "hub")
                 .where("best.held > held or best.held = held and best.shard > shard")
                 .select("hub", "shard", F.col("best.shard").alias("to"), "held"))
        moves = moves.checkpoint()
        wanted = {r[0]: r[1] for r in moves.groupBy("to").agg(F.sum("held")).collect()}
        if not wanted:
            break
        fits = [min(1.0, max(0.0, room_for - sizes[k]) / wanted.get(k, 1)) * 1e6 for k in range(shards)]
        drawn = F.pmod(F.xxhash64("row", F.lit(n)), F.lit(1_000_000)) < _lookup(fits, F.col("to"))
        now = (now.join(moves.drop("held"), ["hub", "shard"], "left")
               .select(*own, F.when(drawn, F.col("to")).otherwise(F.col("shard")).alias("shard")).checkpoint())
        sizes = by_shard(now)

    quota = [total // shards + (k < total % shards) for k in range(shards)]
    held = now.where("hub is not null").groupBy("hub", "shard").agg(F.floor(F.log2(F.count("*"))).cast("int").alias("links"))
    placed = _numbered(now.join(held, ["hub", "shard"], "left"), "shard", F.coalesce("links", F.lit(0)), "slot", total).checkpoint()
    over = F.col("slot") >= _lookup(quota, F.col("shard"))
    free, begins = [max(0, q - s) for q, s in zip(quota, sizes)], [0]
    for f in free:
        begins.append(begins[-1] + f)
    moved = _numbered(placed.where(over).select(*own, F.lit(0).alias("all"), "links"), "all",
                      F.coalesce("links", F.lit(0)), "place", total)
    to = F.size(F.filter(F.array(*(F.lit(b).cast("long") for b in begins[1:])), lambda b: b <= F.col("place")))
    moved = moved.withColumn("to", to).select(
        *own, F.col("to").alias("shard"), (F.col("place") - _lookup(begins, F.col("to")) + _lookup(sizes, F.col("to"))).alias("slot"))
    return placed.where(~over).select(*own, "shard", "slot").union(moved).select(
        *(c if c in own[:2] else F.col("rest").getField(c).alias(c) for c in kept), "shard", "slot")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot.  Documents with one text are linked; the counts of
    shards differ by one at most."""
    text = F.col("text")
    docs = read_table(spark, sf_dir, "documents").select(
        F.col("doc_id").alias("row"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("hub"))
    return balanced_shards(docs, shards).select(
        F.col("row").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
