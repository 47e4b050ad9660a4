"""Shards of equal row counts that keep equal texts together.

Documents with equal texts are linked.  They start out spread by a hash of their
ids, and balanced label propagation draws them together: in every round the parts
of a text move towards the shard that holds most of it.  Moves are held to quotas: from
shard a to shard b goes no more than comes back, plus the room that b has left.
Whole parts are moved as counts, so a text with very many copies costs no more
than one with few.

Unlinked documents then fill each shard to its share, so row counts differ by
one at most, and a link is cut only where a text has more copies than fit.

Everything runs on narrow rows in column expressions.  Ranks are counted within
buckets of ids and shifted by the buckets before, so no task sees a whole shard.

Odd input: a null text is an empty one of no bytes, and all such documents are linked;
rows that repeat an id are placed one by one, null ids like others; with fewer
documents than shards some shards stay empty.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root

ROUNDS = 8
ROW_BYTES = 16  # of a document besides its text


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``shard`` and its ``slot`` there, counted from 0."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("text_key"),
    ).checkpoint()
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    parts = propagate_labels(rows, quotas)

    # The copies of a text are dealt to its parts in order of their rank.
    before = Window.partitionBy("text_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    places = (
        parts.withColumn("end", F.sum("n").over(before))
        .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("places"))
    )
    linked = _ranked(rows.join(places, "text_key"), ["text_key"], "rank")
    place = F.get(F.filter("places", lambda p: F.col("rank") < p["end"]), F.lit(0))
    placed = linked.withColumn("shard", place["shard"]).drop("places", "rank").checkpoint()

    taken = {row["shard"]: row["n"] for row in parts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    free_ends = list(accumulate(quota - taken.get(shard, 0) for shard, quota in enumerate(quotas)))
    rest = rows.join(places, "text_key", "left_anti").unionByName(placed.where("shard IS NULL").drop("shard"))
    ends = F.array(*[F.lit(end).cast("long") for end in free_ends])
    filled = _ranked(rest, [], "rank").withColumn(
        "shard", F.size(F.filter(ends, lambda end: end <= F.col("rank")))
    )
    everything = placed.where("shard IS NOT NULL").unionByName(filled.drop("rank"))
    return _ranked(everything, ["shard"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def propagate_labels(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """How many copies of each linked text every shard gets: ``text_key``, ``shard``, ``n``."""
    shards = len(quotas)
    capacity = rows.sparkSession.createDataFrame(list(enumerate(quotas)), "shard int, quota bigint")
    of_text = Window.partitionBy("text_key")
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    parts = (
        rows.groupBy("text_key", start.alias("shard")).agg(F.count("*").alias("n"))
        .withColumn("copies", F.sum("n").over(of_text)).where("copies > 1").drop("copies")
        .checkpoint()
    )
    for _ in range(ROUNDS):
        largest = of_text.orderBy(F.desc("n"), F.xxhash64("text_key", "shard"))
        wishes = (
            parts.withColumn("target", F.first("shard").over(largest)).where("shard != target")
        )
        moves = _allowed(wishes, _room(parts, capacity)).checkpoint()
        if moves.isEmpty():
            break
        parts = (
            parts.unionByName(moves.select("text_key", "shard", (-F.col("moved")).alias("n")))
            .unionByName(moves.select("text_key", F.col("target").alias("shard"), F.col("moved").alias("n")))
            .groupBy("text_key", "shard").agg(F.sum("n").alias("n")).where("n > 0")
            .checkpoint()
        )
    # Where a shard began with more than its quota, the surplus is placed with the rest.
    within = _running(["shard"], [F.desc("n"), F.col("text_key")])
    fits = F.least("n", F.greatest(F.col("quota") - F.coalesce(F.sum("n").over(within), F.lit(0)), F.lit(0)))
    return (
        parts.join(F.broadcast(capacity), "shard")  # one row for each shard
        .select("text_key", "shard", fits.alias("n")).where("n > 0").checkpoint()
    )


def _room(parts: DataFrame, capacity: DataFrame) -> DataFrame:
    loads = parts.groupBy("shard").agg(F.sum("n").alias("load"))
    room = F.greatest(F.col("quota") - F.coalesce("load", F.lit(0)), F.lit(0))
    return capacity.join(loads, "shard", "left").select(F.col("shard").alias("target"), room.alias("room"))


def _allowed(wishes: DataFrame, room: DataFrame) -> DataFrame:
    """The wishes that the quotas allow, in part or whole, as ``moved``."""
    # A row for each pair of shards at most.
    flows = wishes.groupBy("shard", "target").agg(F.sum("n").alias("wanted"))
    back = flows.select(F.col("shard").alias("target"), F.col("target").alias("shard"), F.col("wanted").alias("back"))
    swapped = F.least("wanted", F.coalesce("back", F.lit(0)))
    unmet = F.col("wanted") - F.col("swapped")
    earlier = F.coalesce(F.sum(unmet).over(_running(["target"], [F.col("shard")])), F.lit(0))
    flows = (
        flows.join(back, ["shard", "target"], "left").withColumn("swapped", swapped)
        .join(room, "target")
        .withColumn("quota", F.col("swapped") + F.least(unmet, F.greatest(F.col("room") - earlier, F.lit(0))))
        .select("shard", "target", "quota")
    )
    ahead = F.coalesce(F.sum("n").over(_running(["shard", "target"], [F.desc("n"), F.col("text_key")])), F.lit(0))
    return (
        wishes.join(flows, ["shard", "target"])
        .withColumn("moved", F.least("n", F.greatest(F.col("quota") - ahead, F.lit(0))))
        .where("moved > 0").select("text_key", "shard", "target", "moved")
    )


def _running(keys: list[str], order: list[Column]):
    """All rows before the present one."""
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` numbered from 0 within ``keys``."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    counts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("n"))
    offset = F.coalesce(F.sum("n").over(_running(keys, [F.col("bucket")])), F.lit(0))
    offsets = counts.select(*keys, "bucket", offset.alias("offset"))
    within = Window.partitionBy(*keys, "bucket").orderBy("doc_id", "text_key")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, [*keys, "bucket"])
        .withColumn(name, (F.col("place") + F.col("offset")).cast("long"))
        .drop("place", "offset", "bucket")
    )
