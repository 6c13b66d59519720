"""Join-key profiling: cardinality, multiplicity, orphans and overlap of keys.

Each operator is generic over a table and key column. NULL keys follow SQL:
they form one group when grouping, but never count as a key and never match.
Every operator is one or two aggregations (partial on the map side) or an
anti/semi join of distinct keys; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: number of distinct non-NULL values of ``key``."""
    return df.agg(F.count_distinct(key).alias("distinct_keys"))


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """(record_count, key_count): how many non-NULL keys have each row count."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    return per_key.groupBy("record_count").agg(F.count(key).alias("key_count"))


def child_distribution(df: DataFrame, parent: str, child: str, distinct: bool) -> DataFrame:
    """(record_count, key_count): how many parents have each number of children.

    ``distinct`` counts distinct non-NULL children, otherwise non-NULL child
    values with repeats.
    """
    n = F.count_distinct(child) if distinct else F.count(child)
    per_parent = df.groupBy(parent).agg(n.alias("record_count"))
    return per_parent.groupBy("record_count").agg(F.count(parent).alias("key_count"))


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One-row frame: distinct non-NULL child keys that no parent row has."""
    return (_keys(child, child_key).join(_keys(parent, parent_key), "_k", "left_anti")
            .agg(F.count(F.lit(1)).alias("unique_keys")))


def shared_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """One-row frame: distinct non-NULL keys present on both sides."""
    return (_keys(left, left_key).join(_keys(right, right_key), "_k", "left_semi")
            .agg(F.count(F.lit(1)).alias("unique_keys")))


def join_path_profile(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """All statistics of one join path in a single row.

    Both sides are reduced to (key, rows) first, so the outer join that finds
    orphans, unused parents and shared keys runs over distinct keys only.
    """
    c = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    p = parent.groupBy(F.col(parent_key).alias("_k")).agg(F.count(F.lit(1)).alias("_p"))
    # NULL keys never match, so each side's NULL group survives the outer
    # join as a row of its own, told apart by which count it carries.
    both = c.join(p, "_k", "full_outer")
    key = F.col("_k").isNotNull()
    in_c = F.col("_c").isNotNull()
    in_p = F.col("_p").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(~key, F.col("_c"))), F.lit(0)).alias("child_null_keys"),
        F.count_if(key & in_c).alias("child_keys"),
        F.count_if(key & in_p).alias("parent_keys"),
        F.count_if(key & in_c & ~in_p).alias("orphan_keys"),
        F.count_if(key & in_p & ~in_c).alias("unused_parent_keys"),
        F.count_if(key & in_c & in_p).alias("shared_keys"),
        F.max(F.when(key, F.col("_c"))).alias("max_child_rows"),
        F.max(F.when(key, F.col("_p"))).alias("max_parent_rows"),
    )
