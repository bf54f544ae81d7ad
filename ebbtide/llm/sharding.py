"""Resharding that moves as few bytes as possible.

Documents lie in old shards and shall lie in ``shards`` new ones of near equal
size. Old shard i and new shard i are the same place; bytes that stay cost
nothing, and every byte that goes elsewhere costs one. In this transport
network each old shard has one free arc, so a cheapest flow fills the free arcs
first and sends what is left over to the shards that still have room.

The flow is carried out in blocks: every old shard is cut into many small
blocks by a hash of the text, so equal texts come to lie in one shard. Texts
that several old shards hold count as lying in the first of these. Only block
sizes reach the driver. Their number depends on the number of shards and of
documents per ``block_rows``, not on the text.

Defined results: null text counts as empty; rows that repeat an id are placed
like any others; a null id hashes like a value; an empty table gives an empty
result; all columns of the documents are kept.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored

ROW_BYTES = 16


def cheapest_flow(old: dict[int, int], room: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one: as much as fits stays
    in place, and the rest fills the free room in order."""
    flow = {(i, i): min(size, room[i]) for i, size in old.items() if i < len(room)}
    free = [space - flow.get((j, j), 0) for j, space in enumerate(room)]
    j = 0
    for i, size in sorted(old.items()):
        left = size - flow.get((i, i), 0)
        while left > 0:
            while j < len(free) - 1 and free[j] <= 0:
                j += 1
            part = left if j == len(free) - 1 else min(left, free[j])
            flow[i, j] = flow.get((i, j), 0) + part
            free[j] -= part
            left -= part
    return flow


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of every block (old shard, block, bytes), following the
    cheapest flow. Blocks are whole, so the last and smallest ones go to where
    most room is left."""
    total = sum(size for _, _, size in blocks)
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    old: dict[int, int] = {}
    for i, _, size in blocks:
        old[i] = old.get(i, 0) + size
    flow, placed, loose = cheapest_flow(old, room), {}, []
    by_old: dict[int, list] = {}
    for (i, j), size in flow.items():
        by_old.setdefault(i, []).append([i != j, j, size])
    for i, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        fits = [way for way in sorted(by_old.get(i, [])) if way[2] >= size]
        if fits:
            fits[0][2] -= size
            placed[i, block] = fits[0][1]
            room[fits[0][1]] -= size
        else:
            loose.append((i, block, size))
    heap = [(-space, j) for j, space in enumerate(room)]
    heapq.heapify(heap)
    for i, block, size in loose:
        space, j = heapq.heappop(heap)
        placed[i, block] = j
        heapq.heappush(heap, (space + size, j))
    return placed


#: Columns that the result adds; a column of the documents with such a name gets "_in" at its end.
ADDED = ("size", "old_shard", "shard", "slot")


def _homes(rows: DataFrame) -> DataFrame:
    """Texts that lie in several old shards, with the first of these."""
    found = rows.groupBy("_text").agg(F.min("old_shard").alias("_home"), F.max("old_shard").alias("_last"))
    return found.filter("_home < _last").drop("_last")


def reshard(docs: DataFrame, old_shard: Column, shards: int, path: str, blocks_per_shard: int = 256, block_rows: int = 1_000_000) -> DataFrame:
    """Move ``docs`` into ``shards`` shards and return them with size, old_shard,
    shard and slot (0, 1, ... in each shard). ``old_shard`` is a column: the
    number of the file that holds the row now. Files that lose rows are written
    anew under ``path``, one folder per shard, with all rows that arrive; files
    that keep all their rows stay as they are and are read where they lie."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    names = [F.col(f"`{c}`").alias(f"{c}_in" if c.lower() in ADDED else c) for c in docs.columns]
    rows = docs.select(*names, (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"), old_shard.cast("int").alias("old_shard"),
                       F.xxhash64(text).alias("_text"), F.xxhash64(F.col("doc_id"), F.lit(1)).alias("_row"))
    facts = rows.select("size", "old_shard", "_text", "_row")
    homes = stored(_homes(facts), "text-homes")

    old = {r[0]: (r[1], r[2]) for r in facts.groupBy("old_shard").agg(F.sum("size"), F.count("*")).collect()}
    total = sum(size for size, _ in old.values())
    # Blocks per old shard in proportion to its size.
    pieces = [(i, max(1, -(-size * blocks_per_shard * shards // max(total, 1)), -(-count // block_rows))) for i, (size, count) in old.items()]
    pieces = F.broadcast(spark.createDataFrame(pieces, "_home int, _pieces long"))

    def blocked(table: DataFrame) -> DataFrame:
        table = table.join(homes, "_text", "left").withColumn("_home", F.coalesce("_home", "old_shard")).join(pieces, "_home")
        return table.withColumn("_block", F.pmod("_text", "_pieces")).drop("_text", "_pieces")

    facts = blocked(facts)
    sizes = facts.groupBy("_home", "_block").agg(F.sum("size"), F.count("*")).collect()
    placed = place_blocks([(r[0], r[1], r[2]) for r in sizes], shards)
    # Blocks with very many copies of one text are numbered in several parts.
    parts = {(r[0], r[1]): -(-r[3] // block_rows) for r in sizes}
    counts = {(*block, 0): r[3] for r in sizes if parts[block := (r[0], r[1])] == 1}
    if large := [(*block, n) for block, n in parts.items() if n > 1]:
        cut = facts.join(F.broadcast(spark.createDataFrame(large, "_home int, _block long, _parts long")), ["_home", "_block"])
        counts |= {(r[0], r[1], r[2]): r[3] for r in cut.groupBy("_home", "_block", F.pmod("_row", "_parts")).count().collect()}
    begin, plan = [0] * shards, []
    for (home, block, part), count in sorted(counts.items()):
        shard = placed[home, block]
        plan.append((home, block, parts[home, block], part, shard, begin[shard]))
        begin[shard] += count
    moves = spark.createDataFrame(plan, "_home int, _block long, _parts long, _part long, shard int, _begin long")
    ways = F.broadcast(moves.select("_home", "_block", "_parts", "shard").distinct())
    lost = [r[0] for r in facts.join(ways, ["_home", "_block"]).filter("shard <> old_shard").select("old_shard").distinct().collect()]

    order = Window.partitionBy("_home", "_block", "_part").orderBy("doc_id", "_row")
    result = (blocked(rows).join(ways, ["_home", "_block"]).withColumn("_part", F.pmod("_row", "_parts"))
              .join(F.broadcast(moves.drop("_parts", "shard")), ["_home", "_block", "_part"])
              .withColumn("slot", (F.col("_begin") + F.row_number().over(order) - 1).cast("long")))
    result = result.drop(*[c for c in result.columns if c.startswith("_") and c not in docs.columns])
    result.filter(F.col("old_shard").isin(lost)).write.partitionBy("shard").parquet(path)
    moved = spark.read.schema(result.schema).parquet(path)
    return moved if len(lost) == len(old) else moved.select(*result.columns).union(result.filter(~F.col("old_shard").isin(lost)))
