"""Affinity counting and dense top-k selection.

``affinity`` turns weighted interactions into one row per (entity, facet) with their
sum and the latest interaction time. ``dense_top_k`` keeps the facets whose dense
rank within the entity is at most k, ties included.

The rank is a window with a literal bound on it, which Spark plans as a
``WindowGroupLimit``: a partial limit runs on the map side before the
shuffle, so even an entity holding a third of all rows sends at most the
top-k tie groups of each map partition to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.operators.joins import large_keys
from reelsight.session import checkpoint_root


def affinity(events: DataFrame, keys: Sequence[str], weight: str, time_col: str,
             count_name: str = "rental_count", latest_name: str = "latest") -> DataFrame:
    """The summed weight of each key group and the greatest non-NULL time in it.

    NULL key values form a group of their own, as in SQL ``GROUP BY``.
    """
    return events.groupBy(*keys).agg(
        F.sum(weight).cast("long").alias(count_name),
        F.max(time_col).alias(latest_name),
    )


def dense_top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                k: int, rank_name: str) -> DataFrame:
    """Keep rows whose dense rank within ``partition`` is at most ``k``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= F.lit(k))


def top_listed(rows: DataFrame, entity: str, listed: str, weight: str, time: str, *, spread_by: str,
               sizes: DataFrame) -> DataFrame:
    """Each entity's values in the lists ``listed`` with the greatest summed weight, then the latest time, ties kept.

    Returns entity, the value under the name of the list, ``rental_count`` and ``latest``. The rows of an
    entity are brought together before their lists are opened, so a list travels once and not each of its
    values. An entity with more than 1/SHARES of all rows (``sizes``: entity, ``_size``) is dealt out in
    parts by ``spread_by``, and the sums of its parts are added up.
    """
    large = F.broadcast(large_keys(sizes, [entity]).withColumnRenamed(entity, "_entity"))
    dealt = (rows.join(large, F.col(entity).eqNullSafe(F.col("_entity")), "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_part", F.pmod(F.xxhash64(spread_by), "_parts").cast("int"))
             .select(entity, "_part", "_parts", weight, time, listed).repartition(entity, "_part"))
    sums = (dealt.select(entity, "_part", "_parts", weight, time, F.explode(listed).alias(listed))
            .groupBy(entity, "_part", "_parts", listed).agg(F.sum(weight).alias("_sum"), F.max(time).alias("_latest")))
    best = Window.partitionBy(entity, "_part").orderBy(F.col("_sum").desc(), F.col("_latest").desc_nulls_first())
    # Any value of a part may win once the parts are added up.
    kept = sums.withColumn("_rank", F.dense_rank().over(best)).where("_parts > 1 OR _rank = 1")
    return dense_top_k(affinity(kept, [entity, listed], "_sum", "_latest"), [entity],
                       [F.col("rental_count").desc(), F.col("latest").desc_nulls_first()], 1, "_rank").drop("_rank")


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "_gpos") -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order``, without a single-partition window.

    The rows are range-partitioned and sorted by ``order``; each row's number
    is the row count of the partitions before its own plus its index inside
    its partition. The sorted, locally numbered rows are checkpointed so the
    partition counts and the rows come from the same physical layout. Only
    the per-partition counts (one row per partition) are combined globally.
    """
    checkpoint_root(df.sparkSession)
    local = (df.orderBy(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: a bounded broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = local.join(F.broadcast(offsets), "_pid")
    inside = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.withColumn(name, F.col("_off") + inside).drop("_pid", "_mid", "_off")


def dense_positions(df: DataFrame, group: str, order: Sequence[Column], keys: Sequence[str],
                    name: str = "_pos", few_groups: bool = False) -> DataFrame:
    """Dense rank of ``keys`` within ``group`` by ``order``, computed by a distributed sort.

    Equal keys share a position. Equivalent to ``dense_rank()`` over
    ``partitionBy(group).orderBy(order)`` but no group is sorted in one task.
    Returns one row per distinct (group, keys) with the position.
    """
    distinct = df.select(group, *keys).distinct()
    numbered = global_positions(distinct, [F.col(group).asc_nulls_first(), *order])
    first = numbered.groupBy(group).agg(F.min("_gpos").alias("_first"))
    first = F.broadcast(first) if few_groups else first
    return (numbered.join(first, group)
            .select(group, *keys, (F.col("_gpos") - F.col("_first") + 1).alias(name)))
