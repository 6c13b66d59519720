"""What happens after a campaign: refreshing it for customers who rented since, and whether it worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.plans.campaign import CampaignStages, DEFAULT_BRAND, rented_copies
from reelsight.session import detach, job_dir
from reelsight.sources.state_table import VersionedTable
from reelsight.sources.tables import Tables


def _time(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def campaign_of(tables: Tables, customers: DataFrame, brand: str = DEFAULT_BRAND,
                rented: DataFrame | None = None) -> DataFrame:
    """The campaign rows of some customers (customer_id, each once).

    Popularity, averages and percentiles are those of all customers; rankings, recommendations
    and messages are made for the given ones alone. ``rented`` are the stored rows of
    :func:`rented_copies` over all rentals, if a caller has them.
    """
    everyone = CampaignStages(tables)
    everyone = everyone.with_views_stored() if rented is None else everyone.with_rented(rented)
    theirs = lambda stage: stage.join(customers, "customer_id", "left_semi")
    return CampaignStages(tables, brand=brand).with_views(theirs(everyone.stored_views)).seed(
        category_counts=theirs(everyone.category_counts), top_categories=theirs(everyone.top_categories),
        film_counts=everyone.film_counts, film_rentals=everyone.film_rentals,
        average_category_count=everyone.average_category_count,
        top_category_percentile=theirs(everyone.top_category_percentile)).campaign


def refresh_campaign(table: VersionedTable, tables: Tables, last_run: str, brand: str = DEFAULT_BRAND,
                     sent: DataFrame | None = None, rented: DataFrame | None = None) -> DataFrame:
    """Publish a campaign in ``table`` anew, with new rows for customers whose rentals changed after ``last_run``.

    All others keep their rows as they are in ``sent``, or else in the table itself, which is then left alone
    where there are no newer rentals.
    """
    changed = detach(tables.rental.where((F.col("last_update") > _time(last_run)) & F.col("customer_id").isNotNull())
                     .select("customer_id").distinct())
    old = table.read() if sent is None else sent
    if changed.isEmpty():
        return old if sent is None else table.publish(old)
    kept = old.join(changed, "customer_id", "left_anti")
    return table.publish(kept.unionByName(campaign_of(tables, changed, brand, rented)))


def campaign_incremental_refresh(spark: SparkSession, data_dir: str, last_run: str = "2025-12-01 00:00:00",
                                 brand: str = DEFAULT_BRAND) -> DataFrame:
    """The campaign of the last run, refreshed for the customers whose rentals changed since.

    The last run's campaign is a table of its own, so readers of the published one never see it half refreshed.
    """
    tables = Tables(spark, data_dir)
    # Both campaigns read the same joined rentals.
    rented = detach(rented_copies(tables, "last_update"))
    campaign = CampaignStages(tables, brand=brand).with_rented(rented.where(F.col("last_update") <= _time(last_run))).campaign
    root = job_dir(spark, "campaign_refresh", data_dir)
    sent = VersionedTable(spark, f"{root}/last_run", campaign.schema).publish(campaign)
    return refresh_campaign(VersionedTable(spark, f"{root}/current", campaign.schema), tables, last_run, brand, sent, rented)


def campaign_backtest(spark: SparkSession, data_dir: str, sent: str = "2025-07-01 00:00:00") -> DataFrame:
    """How many films that a campaign recommended on a past day were rented by the same customers from then on."""
    tables = Tables(spark, data_dir)
    stages = CampaignStages(tables.replace(rental=tables.rental.where(F.col("last_update") < _time(sent)))).with_views_stored()
    stages.seed(actor_recommendations=detach(stages.actor_recommendations))
    offers = (stages.category_recommendations
              .select(F.format_string("category %d", "category_rank").alias("reco_list"), "customer_id", "film_id")
              .unionByName(stages.actor_recommendations.select(F.lit("actor").alias("reco_list"), "customer_id", "film_id"))
              .distinct().join(stages.campaign.select("customer_id"), "customer_id", "left_semi"))
    later = (tables.rental.where(F.col("rental_date") >= _time(sent)).select("customer_id", "inventory_id")
             .join(tables.inventory.select("inventory_id", "film_id"), "inventory_id")
             .select("customer_id", "film_id", F.lit(1).alias("hit")).distinct())
    # One row for each list and customer first, so that no list gathers in one task.
    each = (offers.join(later, ["customer_id", "film_id"], "left").groupBy("reco_list", "customer_id")
            .agg(F.count(F.lit(1)).alias("offered"), F.count("hit").alias("rented")))
    found = each.groupBy("reco_list").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("offered").alias("recommendations"), F.sum("rented").alias("hits"),
        F.count_if(F.col("rented") > 0).alias("customers_hit"))
    lists = spark.createDataFrame([("category 1",), ("category 2",), ("actor",)], "reco_list string")
    return (lists.join(found, "reco_list", "left").na.fill(0)
            .withColumn("hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("recommendations").cast("double"))))
