"""Move documents between shards so that sizes become even and the fewest bytes move.

Documents lie in old shards. Each old shard is cut into blocks by a hash, and only the
blocks' sizes reach the driver: a table bounded by shards x blocks, whatever the data.
There a minimum-cost flow from old shard sizes to new capacities says how many bytes go
where; staying in a shard costs nothing, moving costs its bytes. Blocks are then handed
out to meet the flow, and all shards are written to a new folder, unchanged ones too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.storage import new_folder

#: Blocks an old shard is cut into: the finest share of it that moves as one.
BLOCKS = 1024

#: Uncompressed bytes for one file of a shard.
FILE_BYTES = 128 << 20

#: What a document occupies beside its text.
OVERHEAD = 8


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def even_capacities(total: int, shards: int) -> list[int]:
    """Capacities that differ by at most one byte and add up to total."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def transfers(held: Sequence[int], capacity: Sequence[int],
              cost: Callable[[int, int], int] = lambda old, new: int(old != new)) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, at minimum total cost.

    Successive shortest paths over the shards: each step finds the cheapest way to place
    bytes still unplaced, which may reroute bytes placed before, and fills it.
    Requires the same total of held bytes and capacity.
    """
    if sum(held) != sum(capacity):
        raise ValueError("capacities must add up to the bytes held")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(held), list(capacity)
    while any(left):
        # Distance to ("old", i) and ("new", j), with the node each was reached from.
        reached = {("old", i): (0, None) for i, n in enumerate(left) if n}
        todo = list(reached)
        while todo:
            at = todo.pop(0)
            side, k = at
            here = reached[at][0]
            if side == "old":
                ways = [(("new", j), cost(k, j)) for j in range(len(room))]
            else:
                ways = [(("old", i), -cost(i, k)) for i in range(len(left)) if flow[i, k]]
            for to, price in ways:
                if to not in reached or here + price < reached[to][0]:
                    reached[to] = (here + price, at)
                    todo.append(to)
        end = min((("new", j) for j, n in enumerate(room) if n), key=lambda n: reached[n][0])
        path = [end]
        while reached[path[-1]][1]:
            path.append(reached[path[-1]][1])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0][1]], room[end[1]],
                      *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {way: n for way, n in flow.items() if n}


def place_blocks(blocks: Sequence[tuple[int, int, int]], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The new shard of every (old shard, block), given (old shard, block, bytes) rows.

    The largest blocks go first, each to the shard owed the most by its old shard. What a
    shard got too much or too little carries over to the next old shard, so that the final
    sizes are off by about one of the smallest blocks.
    """
    by_shard = defaultdict(list)
    for old, block, size in blocks:
        by_shard[old].append((size, block))
    carried: dict[int, int] = defaultdict(int)
    placed = {}
    for old in sorted(by_shard):
        owed = {new: n + carried[new] for (i, new), n in flow.items() if i == old}
        for size, block in sorted(by_shard[old], reverse=True):
            new = max(owed, key=lambda j: (owed[j], j == old, -j))
            owed[new] -= size
            placed[old, block] = new
        carried.update(owed)
    return placed


def reshard(docs: DataFrame, old_shard: Column, shards: int, blocks: int = BLOCKS,
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write docs (with a column ``text``) into even shards 0 .. shards-1 and return them with their places.

    old_shard is each document's present shard, a non-negative int; null counts as 0. The
    returned rows are read from the written files, below ``shard=N/``, and carry all columns
    of docs plus shard int and slot long, which numbers a shard's rows from 0.
    Null texts and equal rows are placed like any others; an empty table gives an empty
    result. Columns of docs named shard or slot are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    cut = (docs.withColumn("_old", F.coalesce(old_shard, F.lit(0)).cast("int"))
           .withColumn("_block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int")))
    found = cut.groupBy("_old", "_block").agg(F.sum(document_size()), F.count(F.lit(1))).collect()
    if not found:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    held = [0] * (1 + max(old for old, *_ in found))
    for old, _, size, _ in found:
        held[old] += size
    placed = place_blocks([(old, block, size) for old, block, size, _ in found],
                          transfers(held, even_capacities(sum(held), shards)))

    # Files of about file_bytes, each of whole blocks. Each knows the slot of its first row.
    files: list[dict] = []
    open_file: dict[int, int] = {}
    slots: dict[int, int] = defaultdict(int)
    plan = []
    for old, block, size, rows in sorted(found, key=lambda r: placed[r[0], r[1]]):
        new = placed[old, block]
        if new not in open_file or files[open_file[new]]["bytes"] >= file_bytes:
            open_file[new] = len(files)
            files.append({"bytes": 0, "first": slots[new]})
        files[open_file[new]]["bytes"] += size
        slots[new] += rows
        plan.append((old, block, new, files[open_file[new]]["first"], open_file[new]))
    # One row for each block: at most old shards x blocks of them.
    places = F.broadcast(spark.createDataFrame(plan, "_old int, _block int, shard int, first_slot long, _file int"))

    path = new_folder(spark, "shards")
    (cut.join(places, ["_old", "_block"]).repartitionById(len(files), F.col("_file"))
     .drop("_old", "_block", "_file").write.option("maxRecordsPerFile", 0)
     .partitionBy("shard", "first_slot").parquet(path))
    layout = docs.withColumns({"shard": F.lit(0), "first_slot": F.lit(0).cast("long")}).schema
    return (spark.read.schema(layout).parquet(path)
            .withColumn("slot", F.col("first_slot") + F.col("_metadata.row_index")).drop("first_slot"))
