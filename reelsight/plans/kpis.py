"""The fourteen campaign questions, each a small aggregate over campaign stages.

Every top-1 answer breaks ties by its label ascending, so answers are
deterministic. Global windows appear only over inputs whose size is bounded
by a dimension (categories, or the at most 100 distinct percentile values);
exact medians use Spark's ``percentile``, which keeps one counter per
distinct value, and the values here are percentages or small counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsight.functions.numeric import bround_double, mean_half_up, percent_half_up
from reelsight.functions.text import title_case
from reelsight.plans.campaign import CampaignStages, StageStore
from reelsight.session import detach, job_dir
from reelsight.sources.tables import Tables


def _top1(df: DataFrame, value: str, label: str) -> DataFrame:
    return df.orderBy(F.col(value).desc(), F.col(label).asc()).limit(1)


def most_recommended(s: CampaignStages) -> DataFrame:
    titles = (s.category_recommendations.select("title")
              .unionByName(s.actor_recommendations.select("title")))
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("total_users"))
    return _top1(counts, "total_users", "title")


def campaign_reach(s: CampaignStages) -> DataFrame:
    return s.campaign.agg(F.count_distinct("customer_id").alias("user_count"))


def catalog_coverage(s: CampaignStages) -> DataFrame:
    # Titles and catalogue ids side by side in one union, so one aggregate
    # yields both counts (NULLs are skipped by both counts).
    no_id = F.lit(None).cast("long").alias("film_id")
    no_title = F.lit(None).cast("string").alias("title")
    both = (s.category_offers.select("title", no_id)
            .unionByName(s.actor_recommendations.select("title", no_id))
            .unionByName(s.t.film.select(no_title, "film_id")))
    agg = both.agg(F.count_distinct("title").alias("_t"), F.count("film_id").alias("_f"))
    return agg.select(percent_half_up("_t", "_f").alias("coverage_pct"))


def _first_category_reach(s: CampaignStages) -> DataFrame:
    return (s.first_category_insights.groupBy("category_name")
            .agg(F.count_distinct("customer_id").alias("total_users")))


def top_category(s: CampaignStages) -> DataFrame:
    return _top1(_first_category_reach(s), "total_users", "category_name")


def nth_category(s: CampaignStages, n: int = 4) -> DataFrame:
    # One row per category: the global window is bounded by the category dimension.
    ranked = _first_category_reach(s).withColumn(
        "_rank", F.rank().over(Window.orderBy(F.col("total_users").desc())))
    return ranked.where(F.col("_rank") == n).select("category_name")


def average_percentile(s: CampaignStages) -> DataFrame:
    agg = s.first_category_insights.agg(F.sum("percentile").alias("_s"),
                                        F.count(F.lit(1)).alias("_n"))
    return agg.select(mean_half_up("_s", "_n", 2).alias("average_percentile"))


def percentile_distribution(s: CampaignStages, rows: int = 5) -> DataFrame:
    counts = (s.first_category_insights.groupBy("percentile")
              .agg(F.count(F.lit(1)).alias("count")))
    # At most 100 distinct percentile values reach this global window.
    cd = F.cume_dist().over(Window.orderBy("percentile"))
    return (counts.withColumn("cumulative_distribution", bround_double(cd * F.lit(100.0)))
            .orderBy("percentile").limit(rows))


def median_second_share(s: CampaignStages) -> DataFrame:
    vals = s.second_category_insights.where(F.col("total_percentage").isNotNull())
    return vals.agg(F.percentile(F.col("total_percentage"), F.lit(0.5)).cast("double")
                    .alias("median_value"))


def actor_count_p80(s: CampaignStages) -> DataFrame:
    return s.top_actor_counts.agg(
        F.percentile(F.col("rental_count"), F.lit(0.8)).cast("double").alias("80th_percentile"))


def average_rentals(s: CampaignStages) -> DataFrame:
    agg = s.total_counts.agg(F.sum("total_rental_count").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select(mean_half_up("_s", "_n").alias("average_count_films_watched"))


def _pair_counts(s: CampaignStages) -> DataFrame:
    return s.campaign.groupBy("cat_1", "cat_2").agg(F.count(F.lit(1)).alias("_n"))


def ordered_pair(s: CampaignStages) -> DataFrame:
    counts = (s.campaign.select(F.concat_ws(" and ", "cat_1", "cat_2").alias("cat_combo"))
              .groupBy("cat_combo").agg(F.count(F.lit(1)).alias("user_count")))
    return _top1(counts, "user_count", "cat_combo")


def top_actor(s: CampaignStages) -> DataFrame:
    named = s.top_actor_counts.select(
        F.concat(title_case("first_name"), F.lit(" "), title_case("last_name")).alias("actor_full_name"),
        "rental_count")
    sums = named.groupBy("actor_full_name").agg(F.sum("rental_count").cast("long").alias("user_count"))
    return _top1(sums, "user_count", "actor_full_name")


def average_actor_count(s: CampaignStages) -> DataFrame:
    agg = s.top_actor_counts.agg(F.sum("rental_count").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select(mean_half_up("_s", "_n").alias("average_rental_count"))


def unordered_pair(s: CampaignStages) -> DataFrame:
    """A pair counts only when seen in both orders; each order yields one row."""
    n = _pair_counts(s)
    l = n.alias("l")
    r = n.alias("r")
    both = l.join(r, (F.col("l.cat_1") == F.col("r.cat_2")) & (F.col("l.cat_2") == F.col("r.cat_1")))
    combos = both.select(
        F.concat(F.col("l.cat_1"), F.lit(" and "), F.col("l.cat_2"), F.lit(" | "),
                 F.col("l.cat_2"), F.lit(" and "), F.col("l.cat_1")).alias("joint_combo"),
        (F.col("l._n") + F.col("r._n")).alias("final_count"))
    return _top1(combos, "final_count", "joint_combo")


KPIS = {
    "kpi_most_recommended": most_recommended,
    "kpi_campaign_reach": campaign_reach,
    "kpi_catalog_coverage": catalog_coverage,
    "kpi_top_category": top_category,
    "kpi_nth_category": nth_category,
    "kpi_average_percentile": average_percentile,
    "kpi_percentile_distribution": percentile_distribution,
    "kpi_median_second_share": median_second_share,
    "kpi_actor_count_p80": actor_count_p80,
    "kpi_average_rentals": average_rentals,
    "kpi_ordered_pair": ordered_pair,
    "kpi_top_actor": top_actor,
    "kpi_average_actor_count": average_actor_count,
    "kpi_unordered_pair": unordered_pair,
}


def kpi_report(stages: CampaignStages) -> DataFrame:
    """All fourteen answers as (kpi, answer) rows, the answer a JSON object per result row."""
    parts = [fn(stages).select(F.lit(name).alias("kpi"), F.to_json(F.struct("*")).alias("answer"))
             for name, fn in KPIS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stages(spark: SparkSession, data_dir: str) -> CampaignStages:
    return CampaignStages(Tables(spark, data_dir))


def kpi_most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title in the most recommendation rows."""
    return most_recommended(_stages(spark, data_dir).with_views_stored())


def kpi_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers in the campaign."""
    return campaign_reach(_stages(spark, data_dir).with_views_stored())


def kpi_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of the catalogue that any recommendation names."""
    return catalog_coverage(_stages(spark, data_dir).with_views_stored())


def kpi_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category that is first for the most customers."""
    return top_category(_stages(spark, data_dir).with_views_stored())


def kpi_nth_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category ranked fourth by customers who have it first."""
    return nth_category(_stages(spark, data_dir).with_views_stored(), 4)


def kpi_average_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean first-category percentile, to two places."""
    return average_percentile(_stages(spark, data_dir).with_views_stored())


def kpi_percentile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and cumulative share of the five lowest percentile values."""
    return percentile_distribution(_stages(spark, data_dir).with_views_stored())


def kpi_median_second_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median share of history taken by the second category."""
    return median_second_share(_stages(spark, data_dir).with_views_stored())


def kpi_actor_count_p80(spark: SparkSession, data_dir: str) -> DataFrame:
    """80th percentile of favourite-actor rental counts."""
    return actor_count_p80(_stages(spark, data_dir))


def kpi_average_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals per customer, rounded."""
    return average_rentals(_stages(spark, data_dir))


def kpi_ordered_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent (first, second) category pair."""
    return ordered_pair(_stages(spark, data_dir).with_views_stored())


def kpi_top_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actor display name with the most favourite-actor rentals."""
    return top_actor(_stages(spark, data_dir))


def kpi_average_actor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean favourite-actor rental count, rounded."""
    return average_actor_count(_stages(spark, data_dir))


def kpi_unordered_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent category pair seen in both orders."""
    return unordered_pair(_stages(spark, data_dir).with_views_stored())


def campaign_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign once, writing its stages, and answer every question from them."""
    stages = CampaignStages(Tables(spark, data_dir),
                            store=StageStore(job_dir(spark, "kpi_report", data_dir)))
    stages.build_all()
    return detach(kpi_report(stages))
