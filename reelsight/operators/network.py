"""Rank the members of groups by their place in the network of shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.session import detach

#: Share of a member's score that comes from its neighbours.
DAMPING = 0.85

#: Steps planned as one job, and the relative change at which the scores count as settled.
STEPS, SETTLED = 4, 1e-7


def shared_group_rank(members: DataFrame, member: str, group: str) -> DataFrame:
    """(member, score) for members of groups (distinct pairs) that share a group with anyone.

    Two members are linked as strongly as they share groups. Each score is an even part of 1 - DAMPING, and for each
    neighbour the part of DAMPING times its score that their link has in the neighbour's links. The scores add up to 1.

    A step needs no links: what a group passes to one member is the sum over all its members less its own part. The
    links go both ways, so Chebyshev's recurrence applies, which takes about 25 steps where plain repetition takes 80.
    """
    sizes = members.groupBy(group).agg((F.count(F.lit(1)) - 1).alias("_others")).where("_others > 0")
    cast = detach(members.join(sizes, group).select(F.col(member).alias("_m"), F.col(group).alias("_g"), "_others"))
    degree = detach(cast.groupBy("_m").agg(F.sum("_others").alias("_degree")))
    count, total = degree.agg(F.count(F.lit(1)), F.sum("_degree")).first()
    cast = cast.drop("_others")
    state = degree.select("_m", "_degree", (F.col("_degree") / (total or 1)).alias("_x"), F.lit(0.0).alias("_last"))
    weight, change = 1.0, 1.0 if count else 0.0
    while change > SETTLED:
        for _ in range(STEPS):
            given = cast.join(state.withColumn("_part", F.col("_x") / F.col("_degree")), "_m")
            sums = given.groupBy("_g").agg(F.sum("_part").alias("_sum"), F.collect_list(F.struct("_m", "_degree", "_x", "_last", "_part")).alias("_all"))
            # A group is small, so its members travel with its sum and need no second join.
            passed = sums.select("_sum", F.explode("_all").alias("_a")).select("_a.*", (F.col("_sum") - F.col("_a._part")).alias("_in"))
            stepped = (1 - DAMPING) / count + DAMPING * F.sum("_in")
            last = F.any_value("_last")
            state = passed.groupBy("_m").agg(
                F.any_value("_degree").alias("_degree"), (weight * (stepped - last) + last).alias("_next"), F.any_value("_x").alias("_last")
            ).withColumnRenamed("_next", "_x")
            weight = 1 / (1 - DAMPING ** 2 / (2 if weight == 1 else 4) * weight)
        state = detach(state)
        change = state.agg(F.max(F.abs(F.col("_x") - F.col("_last")) / F.col("_x"))).first()[0]
    return state.select(F.col("_m").alias(member), F.col("_x").alias("score"))
