"""Recommend unseen popular items, exactly, without pairing everyone with everything.

For each preference row (customer c, group g, slot r) the candidates are the items
of group g that c has not seen, ranked densely within (c, r) by popularity descending
then title ascending, keeping ranks up to n.

Pairing every customer with every item of their groups grows with customers times
catalogue. The items are instead ranked once per group, by a distributed sort, and
each preference row only looks at positions 1 .. n + s, where s bounds the distinct
items of g that c may have to skip. Skipping s items removes at most s positions, so
the first n that remain all lie within n + s: the result equals the unpruned one, and
the pairs grow with the items customers have seen, not with the catalogue.

Positions come in blocks, and the pairing is an equi-join on (group, block). Every
customer of a group needs its first block, so that join splits large keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.operators.joins import spread_join
from reelsight.operators.ranking import dense_positions, dense_top_k
from reelsight.session import detach

# Positions in a block: most customers find their items in the first.
BLOCK = 16


def rank_items(items: DataFrame, group: str, popularity: str, title: str,
               pos_name: str = "_pos", few_groups: bool = False) -> DataFrame:
    """Dense position of every item within its group by popularity desc, title asc."""
    positions = dense_positions(
        items, group, [F.col(popularity).desc(), F.col(title).asc()], [popularity, title],
        pos_name, few_groups)
    return items.join(positions, [group, popularity, title])


def first_positions(wanted: DataFrame, ranked: DataFrame, group: str, customer: str) -> DataFrame:
    """Each row of ``wanted`` with the items of its group at positions 1 .. ``_reach``.

    ``ranked``: group, ``_pos`` and item columns.
    """
    block = lambda pos: F.floor((pos - 1) / BLOCK).cast("long")
    blocks = wanted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), block(F.col("_reach")))))
    pairs = spread_join(blocks, ranked.withColumn("_block", block(F.col("_pos"))), [group, "_block"], customer)
    return pairs.where(F.col("_pos") <= F.col("_reach")).drop("_block", "_pos", "_reach")


def recommend_unseen(preferences: DataFrame, items: DataFrame, exclusions: DataFrame, *,
                     customer: str, group: str, budget: str, slot: Sequence[str],
                     item: str, popularity: str, title: str, n: int,
                     rank_name: str = "reco_rank", few_groups: bool = False) -> DataFrame:
    """Top-n unseen items per (customer, slot...), ties kept.

    ``preferences``: customer, group, slot columns, any payload, and ``budget``, a bound
    on the distinct items of the group that must not be offered to the customer.
    ``items``: group, item, title, popularity (and any payload).
    ``exclusions``: customer, item pairs that must not be offered, with the group
    where they hold in that group only; a NULL customer matches no exclusion.
    Returns preference columns (minus budget) joined with item columns,
    plus ``rank_name``. ``few_groups`` says the groups come from a dimension
    of fixed size (film categories), whose per-group figures can be broadcast.
    """
    # Both are read several times below; compute them once.
    ranked = rank_items(detach(items), group, popularity, title, few_groups=few_groups)
    wanted = detach(preferences.withColumn("_reach", (F.lit(n) + F.col(budget)).cast("long")).drop(budget))
    pairs = first_positions(wanted, ranked, group, customer)
    withheld = [c for c in (customer, group, item) if c in exclusions.columns]
    fresh = pairs.join(exclusions.select(*withheld), withheld, "left_anti")
    return dense_top_k(
        fresh, [customer, *slot],
        [F.col(popularity).desc(), F.col(title).asc()], n, rank_name,
    )
