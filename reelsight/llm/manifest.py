"""A Merkle manifest: one digest that vouches for a whole dataset, and a proof for each of its rows.

The rows of a group, in order, are the leaves of a tree in which every FAN neighbouring nodes share a
parent. The tops of all groups are the leaves of one more tree, whose top is the root. Every node
is labelled with the interval of leaf ranks that it covers. So a node's parent is the one of the next level
whose interval contains its own, and its siblings are what the parent's interval holds beside it.

A level has a sixteenth of the rows of the one below, and no step gathers more than FAN nodes, however large
a group is. Digests are the lower-case hex text of SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.storage import stored
from reelsight.operators.joins import spread_join
from reelsight.operators.ranking import global_positions

#: Nodes below one parent.
FAN = 16

_STEP = "array<struct<left:string,right:string>>"


def field(column: Column) -> Column:
    """A value as text that tells where it ends: its UTF-8 length, a colon and the value, or a dash for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row, from the columns that it vouches for."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_text(path: str = "path") -> Column:
    """The digests of all siblings on the way to the root, one after another."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings on its path. It is the manifest's only for an unchanged row."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of all trees by level. leaves: tree, size (leaves of the tree), lo, hi and digest; most: the largest size."""
    levels, width = [leaves], 1
    while width < most:
        nodes = (levels[-1].where(F.col("size") > width)
                 .groupBy("tree", "size", F.expr(f"lo div {width * FAN}").alias("bucket"))
                 .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")))
        levels.append(stored(nodes.select(
            "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "manifest-level"))
        width *= FAN
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all of its leaves."""
    found = [nodes.where("lo = 0 AND hi = size").select("tree", "digest") for nodes in levels]
    tops = found[0]
    for more in found[1:]:
        tops = tops.union(more)
    return tops


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of tops (tree, path, ...), their path led on from the leaf to the top."""
    given = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for depth in reversed(range(len(levels))):
        own = levels[depth]
        found = own.where("lo = 0 AND hi = size").join(tops, "tree")
        if above is not None:
            # Nodes meet their parent in the bucket of its level; at most FAN of them share one.
            bucket = F.expr(f"lo div {FAN ** (depth + 1)}")
            parents = above.select("tree", bucket.alias("bucket"), F.col("lo").alias("_from"), F.col("hi").alias("_to"),
                                   F.col("children").alias("_run"), F.col("path").alias("_path"), *given)
            inner = own.where("NOT (lo = 0 AND hi = size)").withColumn("bucket", bucket).join(parents, ["tree", "bucket"])
            digests = lambda outside: F.array_join(F.transform(F.filter("_run", outside), lambda c: c["digest"]), "")
            step = F.struct(digests(lambda c: c["hi"] <= F.col("lo")).alias("left"),
                            digests(lambda c: c["lo"] >= F.col("hi")).alias("right"))
            inner = inner.where("_from <= lo AND hi <= _to").withColumn("path", F.concat(F.array(step), "_path"))
            found = found.unionByName(inner.select(found.columns))
        above = stored(found, "manifest-paths") if depth else found
    return above


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """rows with subroot string, root string and path, an array of (left string, right string).

    ``leaf`` names the column with a row's digest. The leaves of a ``group`` (null is one of its own) ascend by
    ``order``, nulls first, and by their digest where that is equal. While several nodes remain, FAN at a time become one,
    the last ones fewer. subroot is the top of the row's group; the subroots, ordered by group, lead to the root in
    the same way. path holds, level by level, the digests of the siblings before and after the node
    on the row's way to the root. Other columns are kept, whatever their names; an empty table has no root
    and gives an empty result. Pass rows without their texts, as they are sorted.
    """
    keys = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                       F.col(leaf).alias("digest"), field(F.col(group)).alias("name"))
    ranked = global_positions(keys, [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")], "rank")
    # A group's first rank serves as its number, which keeps the groups in order.
    groups = stored(ranked.groupBy("name").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-groups")
    most, count = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    place = F.col("rank") - F.col("tree")
    leaves = stored(spread_join(ranked.select("row", "digest", "name", "rank"), groups, ["name"], "rank")
                    .select("tree", "size", place.alias("lo"), (place + 1).alias("hi"), "digest", "row"), "manifest-leaves")

    levels = _levels(leaves, most or 0)
    subroots = stored(global_positions(_tops(levels), [F.col("tree")], "lo"), "manifest-subroots")
    upper = _levels(subroots.select(F.lit(0).alias("tree"), F.lit(count).alias("size"), "lo", (F.col("lo") + 1).alias("hi"),
                                    "digest", F.col("tree").alias("group")), count)
    root = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(_STEP).alias("path"))
    tops = stored(_with_paths(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
                  "manifest-tops")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return _with_paths(levels, tops).select(*kept, "subroot", "root", "path")
