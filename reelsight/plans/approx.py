"""Approximate counterparts of exact campaign figures, for very large data.

Distinct counts use HyperLogLog++ (``approx_count_distinct``, 1% relative
standard deviation) and quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx`` with accuracy 10,000, a rank error of 0.01%). Both
are mergeable aggregates: each map task builds a small sketch and only
sketches cross the shuffle, so cost does not depend on how many distinct
values or rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.functions.numeric import bround_double
from reelsight.plans.campaign import CampaignStages
from reelsight.sources.tables import Tables

RSD = 0.01
ACCURACY = 10_000
# Quantile grid of the percentile sketch: every half percent.
GRID = [i / 200 for i in range(201)]


def _stages(spark: SparkSession, data_dir: str) -> CampaignStages:
    return CampaignStages(Tables(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers in the campaign table."""
    s = _stages(spark, data_dir).with_views_stored()
    # The campaign holds whoever has a second category and an offer of both kinds; the rest follows.
    seconds = s.top_categories.where(F.col("category_rank") == 2).select("customer_id")
    reached = (s.actor_recommendations.select("customer_id").join(seconds, "customer_id", "left_semi")
               .join(s.category_offers.select("customer_id"), "customer_id", "left_semi"))
    return reached.agg(F.approx_count_distinct("customer_id", RSD).cast("double")
                        .alias("user_count_estimate"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct renting customers per category."""
    joint = _stages(spark, data_dir).complete_joint_dataset
    return joint.groupBy("category_name").agg(
        F.approx_count_distinct("customer_id", RSD).cast("double").alias("customers_estimate"))


def approx_median_second_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median of second-category shares."""
    vals = _stages(spark, data_dir).second_category_insights.where(
        F.col("total_percentage").isNotNull())
    return vals.agg(F.percentile_approx("total_percentage", 0.5, ACCURACY).cast("double")
                    .alias("median_estimate"))


def approx_actor_count_p80(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched 80th percentile of favourite-actor rental counts."""
    top = _stages(spark, data_dir).top_actor_counts
    return top.agg(F.percentile_approx("rental_count", 0.8, ACCURACY).cast("double")
                   .alias("p80_estimate"))


def approx_key_cardinality_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct copy ids in rentals and in inventory."""
    t = Tables(spark, data_dir)

    def est(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.approx_count_distinct("inventory_id", RSD).cast("double")
                      .alias("distinct_keys_estimate")).select(
            F.lit(name).alias("table_name"), "distinct_keys_estimate")

    return est(t.rental, "rental").unionByName(est(t.inventory, "inventory"))


def approx_popular_films(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Films holding at least ``share`` of all joint rows, with their row counts.

    Per-film counts are combined map-side, so the single pass over the joint
    rows ships one partial count per film and task; the total is a scalar
    subquery over the same counts. The counts are exact, which is within any
    error bound.
    """
    joint = _stages(spark, data_dir).complete_joint_dataset
    per_film = joint.groupBy("film_id").agg(F.count(F.lit(1)).alias("_c"))
    total = per_film.agg(F.sum("_c")).scalar()
    return (per_film.where(F.col("_c") >= total * F.lit(share))
            .select("film_id", F.col("_c").cast("double").alias("estimated_rentals")))


def approx_top_category_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-category percentiles from a quantile sketch of each category's counts.

    Each renter of a category enters the sketch once per top-category row it
    has (the weighting of the exact percentile). The share of weight above a
    count n is read off the sketch's half-percent grid, so the estimate is
    monotone in n and within about one percentage point of the exact share.
    """
    s = _stages(spark, data_dir)
    weights = s.top_categories.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m"))
    renters = (s.category_counts.select("customer_id", "category_name", "rental_count")
               .join(weights, "customer_id", "left")
               .select("category_name", "rental_count",
                       F.explode(F.array_repeat(F.lit(1), F.coalesce("_m", F.lit(1)).cast("int")))
                       .alias("_one")))
    sketch = renters.groupBy("category_name").agg(
        F.percentile_approx("rental_count", F.array(*[F.lit(p) for p in GRID]), ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("_n"))
    grid = F.array(*[F.lit(p) for p in GRID])
    firsts = s.top_categories.where((F.col("category_rank") == 1) & F.col("customer_id").isNotNull())
    # One sketch row per category: bounded by the category dimension.
    joined = firsts.join(F.broadcast(sketch), "category_name")
    at_or_below = F.coalesce(F.array_max(F.transform(
        F.filter(F.arrays_zip(F.col("_q").alias("q"), grid.alias("p")),
                 lambda e: e["q"] <= F.col("rental_count")),
        lambda e: e["p"])), F.lit(0.0))
    n = F.col("_n").cast("double")
    raw = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.lit(1.0) - at_or_below) * n / (n - 1))
    pct = F.least(F.greatest(bround_double(raw * F.lit(100.0)), F.lit(1)), F.lit(100))
    return joined.select("customer_id", "category_name", "rental_count", "category_rank",
                         pct.cast("long").alias("percentile"))
