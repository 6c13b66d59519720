"""Join each row with the newest version of its counterpart that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, version: str,
               columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the row of ``versions`` that has the same ``key`` and the greatest ``version`` up to ``time``.

    A version of exactly that time counts as known. Rows without a key or a known version get NULLs. Both sides meet in one
    sorted pass per key, so a key with many rows and many versions makes no pairs.
    """
    payload = F.struct(*columns)
    left = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), F.col(time).alias("_time"),
                       F.lit(None).cast(versions.select(payload).schema[0].dataType).alias("_known"))
    right = versions.select(F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), F.col(key).alias("_key"),
                            F.col(version).alias("_time"), payload.alias("_known"))
    # At equal times versions come first: their _row is NULL.
    order = Window.partitionBy("_key").orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNotNull())
    matched = (left.where("_key IS NOT NULL").unionByName(right.where("_key IS NOT NULL AND _time IS NOT NULL"))
               .withColumn("_known", F.last("_known", ignorenulls=True).over(order)).where("_row IS NOT NULL"))
    every = matched.unionByName(left.where("_key IS NULL"))
    return every.select("_row.*", *(F.col("_known")[c].alias(c) for c in columns))
