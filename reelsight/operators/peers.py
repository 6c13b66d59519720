"""Peer comparison: where does a customer's count sit among other renters.

The percentile of customer c in category k is the weighted share of renters
of k with a strictly higher count::

    raw = h / (N - 1), 0 when N = 1
    N   = sum of w(x) over renters x of k
    h   = sum of w(x) over renters x of k whose count exceeds c's

A plain ``percent_rank`` over renters would put every renter of a category
into one window partition (one task per category, whatever the data size).
Instead the weights are summed into a histogram by (category, count), which
has at most one row per distinct count value, the running sums are taken
over that small histogram, and the result is joined back by equality on
(category, count). All heavy work is partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def higher_count_share(counts: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Per (group, value): ``higher`` = weight above the value, ``total`` = all weight.

    ``counts`` holds one row per member with its group, value and weight.
    Returns (group, value, higher, total).
    """
    hist = counts.groupBy(group, value).agg(F.sum(weight).alias("_w"))
    above = (Window.partitionBy(group).orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(group)
    return (hist
            .withColumn("higher", F.sum("_w").over(above) - F.col("_w"))
            .withColumn("total", F.sum("_w").over(whole))
            .drop("_w"))


def share_above(higher: str = "higher", total: str = "total"):
    """Double-precision h / (N - 1), 0 when N is 1."""
    h = F.col(higher).cast("double")
    n = F.col(total).cast("double")
    return F.when(F.col(total) <= 1, F.lit(0.0)).otherwise(h / (n - F.lit(1.0)))
