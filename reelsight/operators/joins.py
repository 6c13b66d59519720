"""An equi-join that splits the keys most rows share.

A join on a popular value (the first films of a big category) sends every row of
that value to one task. Here a key that holds more than 1/SHARES of all rows is
cut into parts of at most that share, and its rows on the small side are repeated
for each part. Fewer than SHARES keys can be that large, whatever the data, so
their list is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def large_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that hold more than 1/SHARES of all rows, and ``_parts``, into how many parts to cut each.

    ``sizes``: keys and ``_size``, their number of rows.
    """
    total = sizes.agg(F.sum("_size")).scalar()
    return (sizes.where(F.col("_size") * SHARES > total)
            .select(*keys, F.ceil(F.col("_size") * SHARES / total).cast("int").alias("_parts")))


def spread_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """``rows`` inner-joined with ``lookup`` on ``keys``, with no key left whole in one task.

    ``rows`` may repeat a key without limit and is read twice: for the size of its
    keys and for the join. Rows of a split key are told apart by the value of
    ``spread_by``. ``lookup`` holds few rows for each key.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    large = F.broadcast(large_keys(sizes, keys))
    parts = F.coalesce("_parts", F.lit(1))
    left = (rows.join(large, list(keys), "left")
            .withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts"))
    right = (lookup.join(large, list(keys), "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return left.join(right, [*keys, "_part"]).drop("_part")
