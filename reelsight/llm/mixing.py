"""Interleave sources so that any stretch of the mix follows target weights.

Each source is cut into blocks, and each block gets a release time and a deadline from its
source's share: block k of a source with share p in a frame of P slots may start at
k P / p and is due at (k + 1) P / p. Serving the earliest deadline among the released blocks
(Pfair scheduling) keeps every source less than one block from its target at all times.

Shares are whole numbers, so the schedule repeats after each frame and only one frame is
worked out, with SQL functions, for every set of sources that still have blocks. A
document finds its block by a hash and its slot by looking up the frame. When a source runs
out, the others go on in their proportions; nothing is dropped or repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.llm.storage import stored

#: Text bytes in a block at most, about.
BLOCK_BYTES = 1 << 20

#: Frames that the source which runs out first lasts at least. The others last longer in proportion.
FIRST_FRAMES = 40

#: Step between the lengths that sources may have, in frames. So sources end together and there are few phases, however
#: many sources there are; their blocks are up to half a step larger or smaller.
STEP = 1.1

#: Slots that the shares derived from sizes add up to, about.
FRAME_SLOTS = 200


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def tempered_shares(docs: DataFrame, power: float = 0.5, slots: int = FRAME_SLOTS) -> DataFrame:
    """Rows (source, share int): target weights in proportion to a power of each source's size.

    A power below 1 raises small sources over their part of the data. Every source, the null
    one included, has a share of at least 1.
    """
    sizes = docs.groupBy("source").agg(F.sum(_bytes()).alias("_bytes"))
    weight = F.pow("_bytes", F.lit(power))
    # One row for each source, so a single window holds them.
    return sizes.select("source", F.greatest(F.lit(1), F.round(slots * weight / F.sum(weight).over(Window.partitionBy())))
                        .cast("int").alias("share"))


def _one_frame(classes: str, slots: str) -> str:
    """SQL for the turns of one frame, (source's place in active, turn) each, earliest deadline first.

    Sources of one share have the same release times and deadlines, so they take their turns one after another,
    and only the classes of equal share compete for a slot: few, however many sources there are.
    classes is a column of (share, members, place of the first member in active), slots their sum of shares.
    """
    released = f"s.served[i] < c.share * c.members AND s.served[i] div c.members * {slots} div c.share <= t"
    due = f"((s.served[i] div c.members + 1) * {slots} + c.share - 1) div c.share"
    waiting = f"transform({classes}, (c, i) -> IF({released}, struct({due} AS due, i AS i), NULL))"
    return f"""
        aggregate(sequence(0L, {slots} - 1),
            struct(transform({classes}, c -> 0L) AS served, array_repeat(struct(0 AS i, 0 AS turn), 0) AS turns),
            (s, t) -> transform(array(array_min(filter({waiting}, w -> w IS NOT NULL)).i), next -> struct(
                transform(s.served, (n, i) -> n + IF(i = next, 1L, 0L)) AS served,
                concat(s.turns, array(struct(
                    cast({classes}[next].first + s.served[next] % {classes}[next].members AS int) AS i,
                    cast(s.served[next] div {classes}[next].members AS int) AS turn))) AS turns))[0],
            s -> s.turns)"""


def _schedule(sources: DataFrame) -> DataFrame:
    """The slots of each (source, phase, turn), from rows (source, share, frames).

    A phase is a run of frames with the same sources. slot is the turn's slot in the first
    frame of the phase, and slots the frame's length. Each phase is worked out in a task of its own.
    """
    tasks = sources.select("frames").distinct().count()
    together = sources.agg(F.array_sort(F.collect_list(F.struct("share", "source", "frames"))).alias("all"))
    phases = (together.select("all", F.posexplode(F.expr("array_sort(array_distinct(transform(all, x -> x.frames)))")).alias("phase", "until"))
              .withColumn("since", F.expr("coalesce(array_max(filter(transform(all, x -> x.frames), f -> f < until)), 0L)"))
              .withColumn("active", F.expr("filter(all, x -> x.frames >= until)"))
              .withColumn("slots", F.expr("aggregate(active, 0L, (n, x) -> n + x.share)"))
              .withColumn("shares", F.expr("transform(active, x -> x.share)"))
              .withColumn("classes", F.expr("""transform(array_distinct(shares), p -> struct(
                  p AS share, size(filter(shares, q -> q = p)) AS members, array_position(shares, p) - 1 AS first))"""))
              .repartitionById(max(1, tasks), F.col("phase")))
    phases = stored(phases.withColumn("turns", F.expr(_one_frame("classes", "slots"))), "phases")
    # One row for each phase.
    before = Window.orderBy("phase").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum((F.col("until") - F.col("since")) * F.col("slots")).over(before), F.lit(0))
    return (phases.withColumn("first", first)
            .select("phase", "since", "slots", "first", "active", F.posexplode("turns").alias("at", "t"))
            .select(F.expr("active[t.i].source").alias("source"), "phase", F.col("t.turn").alias("turn"),
                    "since", "slots", (F.col("first") + F.col("at")).alias("slot")))


def mix(docs: DataFrame, shares: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs (text, source) with block long and slot long: the order of slots is the mix.

    shares has rows (source, share int): the blocks of a source in each frame. A source without
    a share, or with one below 1, has share 1; a null source is a source like any other. block numbers a
    source's blocks, and all documents of a block share its slot. Blocks hold about block_bytes, or
    less if a source would run out within a few frames. Every row is kept, null texts too, and
    columns named block or slot are replaced.
    """
    docs = docs.drop("block", "slot")
    given = shares.groupBy("source").agg(F.max("share").alias("_share"))
    sizes = docs.groupBy("source").agg(F.sum(_bytes()).alias("_bytes"))
    sources = (sizes.join(given, sizes.source.eqNullSafe(given.source), "left")
               .select(sizes.source, F.greatest(F.lit(1), F.coalesce("_share", F.lit(1))).cast("int").alias("share"), "_bytes")
               .withColumn("_turn_bytes", F.col("_bytes") / F.col("share")))
    # One row for each source, so a single window holds them.
    first = F.min("_turn_bytes").over(Window.partitionBy())
    size = F.greatest(F.lit(1), F.least(F.lit(block_bytes), first / FIRST_FRAMES))
    step = F.round(F.log(F.greatest(F.lit(1), F.col("_turn_bytes") / size)) / math.log(STEP))
    sources = sources.withColumn("frames", F.round(F.pow(F.lit(STEP), step)).cast("long"))
    sources = stored(sources, "sources")
    ends = sources.agg(F.array_sort(F.collect_set("frames")).alias("_ends"))
    schedule = stored(_schedule(sources), "schedule")

    # Both tables are small and their size is known, so Spark broadcasts them if they fit.
    own = stored(sources.join(F.broadcast(ends)).select(F.col("source").alias("_source"), "share", "frames", "_ends"), "blocks")
    block = F.pmod(F.xxhash64(*docs.columns), F.col("share") * F.col("frames"))
    placed = (docs.join(own, docs.source.eqNullSafe(own._source)).withColumn("block", block)
              .withColumn("_frame", F.expr("block div share")).withColumn("_turn", F.expr("cast(block % share AS int)"))
              .withColumn("_phase", F.expr("size(filter(_ends, e -> e <= _frame))")))
    turns = schedule.select(F.col("source").alias("_of"), "phase", "turn", "since", "slots", F.col("slot").alias("_slot"))
    found = placed.join(turns, placed._source.eqNullSafe(turns._of) & (placed._phase == turns.phase) & (placed._turn == turns.turn))
    return found.select(*(placed[c] for c in docs.columns), "block",
                        (F.col("_slot") + (F.col("_frame") - F.col("since")) * F.col("slots")).alias("slot"))


def in_mixed_order(mixed: DataFrame, file_bytes: int = 128 << 20) -> DataFrame:
    """The rows of mix() partitioned and sorted by slot, without block and slot.

    Written to files, they lie in the order of the mix, a file for about file_bytes of text.
    """
    last, size = mixed.agg(F.max("slot"), F.sum(_bytes())).first()
    files = max(1, -(-(size or 0) // file_bytes))
    part = F.expr(f"cast(slot div {-(-((last or 0) + 1) // files)} AS int)")
    return mixed.repartitionById(files, part).sortWithinPartitions("slot").drop("block", "slot")
