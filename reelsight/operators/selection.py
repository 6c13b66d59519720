"""Exact order statistics of a column whose values are nearly all distinct.

Sorting all values, or counting each of them, would move every value. Instead the values are counted
by their leading bits, which shows in which range each wanted position lies. Only these ranges are counted
anew by the next bits, until a range is a single value. Each pass sends counts of bounded number, whatever the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits settled in one pass.
BITS = 13


def values_at(df: DataFrame, column: str, positions: Sequence[int]) -> dict[int, int]:
    """The values at some positions (from 0) of a column of whole numbers from 0, in ascending order.

    ``df`` is read once for each BITS bits of the largest value, so it should be stored. Positions
    beyond the last value have no entry.
    """
    spark = df.sparkSession
    largest = df.agg(F.max(column)).first()[0]
    if largest is None:
        return {}
    shift = max(0, int(largest).bit_length() - BITS)
    wanted = [(p, 0, p) for p in sorted(set(positions))]
    above = int(largest).bit_length()
    while True:
        # Where each position lies: the bits known so far, and its place among the values that share them.
        targets = F.broadcast(spark.createDataFrame(wanted, "position long, known long, place long"))
        known = F.shiftright(F.col(column), above)
        part = F.shiftright(F.col(column), shift)
        counts = (df.select(known.alias("known"), part.alias("part"))
                  .join(F.broadcast(targets.select("known").distinct()), "known", "left_semi")
                  .groupBy("known", "part").agg(F.count(F.lit(1)).alias("n")))
        before = F.sum("n").over(Window.partitionBy("known").orderBy("part")) - F.col("n")
        found = (counts.withColumn("before", before).join(targets, "known")
                 .where("place >= before AND place < before + n")
                 .select("position", "part", (F.col("place") - F.col("before")).alias("place")))
        wanted = [tuple(row) for row in found.collect()]  # one row for each position at most
        if not shift or not wanted:
            return {position: value for position, value, _ in wanted}
        above, shift = shift, max(0, shift - BITS)
