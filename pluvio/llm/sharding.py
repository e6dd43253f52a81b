"""Dividing documents among shards of equal size so that linked documents stay together: balanced label propagation.

Documents that share a link value, for example the hash of equal texts, are neighbours. They start in random shards. In each round the documents of
every link value move to the shard where most of their neighbours are, as far as it has room; a shard that is full takes no more, and the rest
gathers elsewhere. Rounds end when nothing moves. Documents without neighbours fill the shards up, so their numbers differ by one at most.

All documents of one link value in one shard are alike, so a round works on their counts, never on pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.graphs import numbered, stored

#: Where a shard has too little room, moves are admitted by lot in so many steps.
LOTS = 1000


def propagate(cells: DataFrame, shards: int, quota: list[int], max_rounds: int = 50) -> DataFrame:
    """Move the documents of ``cells`` (``link``, ``shard``, ``n``) until no shard with room is nearer to more neighbours."""
    load = dict.fromkeys(range(shards), 0) | {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    closed: set[int] = set()
    for _ in range(max_rounds):
        room = {s: quota[s] - load[s] for s in load if quota[s] > load[s] and s not in closed}
        if not room:
            break
        # The shard with most neighbours among those with room; what is in a full shard stays.
        best = F.max(F.when(F.col("shard").isin([*room]), F.struct("n", (-F.col("shard")).alias("other")))).alias("best")
        best = cells.groupBy("link").agg(best).select("link", (-F.col("best.other")).alias("to"), F.col("best.n").alias("most"))
        lot = F.pmod(F.xxhash64("link", "shard"), F.lit(LOTS)).cast("int")
        open_to = F.col("shard").isin([*room]) | (F.col("most") > F.col("n"))
        cells = cells.join(best, "link").withColumn("lot", F.when(open_to & (F.col("shard") != F.col("to")), lot))
        cells = stored(cells.select("link", "shard", "n", "to", "lot"))
        moved, taken = 0, []
        wanted = cells.where("lot is not null").groupBy("to", "lot").agg(F.sum("n").alias("n")).orderBy("to", "lot").collect()
        for to, at, n in wanted:
            if n <= room[to]:
                room[to] -= n
                taken.append(to * LOTS + at)
                moved += n
        # A shard with too little room for any that want to move there counts as full from now on.
        refused = {to for to, _, _ in wanted} - {x // LOTS for x in taken}
        closed |= refused
        if not moved:
            cells = cells.select("link", "shard", "n")
            if refused:
                continue
            break
        goes = F.coalesce((F.col("to") * LOTS + F.col("lot")).isin(taken), F.lit(False))
        cells = cells.select("link", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard"), "n")
        cells = stored(cells.groupBy("link", "shard").agg(F.sum("n").alias("n")))
        load = dict.fromkeys(load, 0) | {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return cells.select("link", "shard", "n")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` (a column ``link`` and others) with ``shard`` and ``slot``, the place in the shard from 0 without a gap.

    Rows of a null link have no neighbours. A link value with more rows than a shard holds is spread over as few shards as have room.
    """
    docs = stored(docs)
    total = docs.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = docs.where("link is not null").groupBy("link").agg(F.count("*").alias("_size")).where("_size > 1")
    linked = stored(docs.join(sizes, "link").drop("_size"))
    start = F.pmod(F.xxhash64(*docs.columns, F.lit("start")), F.lit(shards)).cast("int")
    cells = stored(linked.groupBy("link", start.alias("shard")).agg(F.count("*").alias("n")))
    cells = propagate(cells, shards, quota)

    # Each document takes a place of its link value: the first ones in the first of its shards, and so on.
    ends = F.expr("transform(list, (x, i) -> struct(aggregate(slice(list, 1, i + 1), 0L, (a, y) -> a + y.n) as end, x.shard as shard))")
    places = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("list")).select("link", ends.alias("ends"))
    placed = numbered(linked, "link", "_nth").join(places, "link").withColumn("shard", F.expr("filter(ends, x -> x.end > _nth)[0].shard"))
    placed = numbered(stored(placed.select(*docs.columns, "shard")), "shard", "slot")
    limit = F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1)
    placed = stored(placed.withColumn("_over", F.col("slot") >= limit))

    # All others, and linked ones beyond a quota, fill the free places of all shards in turn.
    alone = docs.join(sizes, "link", "left_anti").select(docs.columns)
    rest = stored(alone.union(placed.where("_over").select(docs.columns)).withColumn("_all", F.lit(0)))
    used = {r.shard: r.n for r in placed.where("not _over").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    shard, slot, end = F.lit(shards - 1), F.lit(0), 0
    for s in range(shards):
        begin, end = end, end + quota[s] - used.get(s, 0)
        here = (F.col("_nth") >= begin) & (F.col("_nth") < end)
        shard = F.when(here, s).otherwise(shard)
        slot = F.when(here, F.col("_nth") - begin + used.get(s, 0)).otherwise(slot)
    rest = numbered(rest, "_all", "_nth").select(*docs.columns, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
    return placed.where("not _over").select(*docs.columns, "shard", F.col("slot").cast("long")).union(rest)
