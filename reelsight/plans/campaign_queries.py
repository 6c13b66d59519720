"""Campaign stages as queries over a data folder: ``fn(spark, data_dir) -> DataFrame``.

Every query builds only the stages it needs from fresh scans, so each can run
on its own. ``campaign_build`` is the full job: it writes every stage as a
table, checks the campaign laws and returns the written campaign table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsight.plans.campaign import CampaignStages, DEFAULT_BRAND, StageStore
from reelsight.session import detach, job_dir
from reelsight.sources.tables import Tables


def _stages(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> CampaignStages:
    return CampaignStages(Tables(spark, data_dir), brand=brand)


def _shared(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> CampaignStages:
    """Stages for queries that need the rentals in several places: they are read and reduced once."""
    return _stages(spark, data_dir, brand).with_views_stored()


def complete_joint_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rental and matching film category link."""
    return _stages(spark, data_dir).complete_joint_dataset


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and latest rental date per customer and category."""
    return _stages(spark, data_dir).category_counts


def total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per customer over all categories."""
    return _stages(spark, data_dir).total_counts


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second categories per customer, ties kept."""
    return _stages(spark, data_dir).top_categories


def average_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean rentals per renting customer in each category."""
    return _stages(spark, data_dir).average_category_count


def top_category_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile of each customer's first category count among its renters."""
    return _shared(spark, data_dir).top_category_percentile


def first_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """First category count against the category average, with percentile."""
    return _shared(spark, data_dir).first_category_insights


def second_category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customer's history taken by the second category."""
    return _shared(spark, data_dir).second_category_insights


def film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of every rented film, per category."""
    return _stages(spark, data_dir).film_counts


def category_film_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (customer, film) already rented."""
    return _stages(spark, data_dir).category_film_exclusions


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three unseen popular films per top category of each customer."""
    return _shared(spark, data_dir).category_recommendations


def actor_joint_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rental and cast member of the rented film."""
    return _stages(spark, data_dir).actor_joint_dataset


def top_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's favourite cast member(s)."""
    return _stages(spark, data_dir).top_actor_counts


def actor_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rentals per film, listed per cast member."""
    return _stages(spark, data_dir).actor_film_counts


def actor_film_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rented by or already offered to each customer."""
    return _shared(spark, data_dir).actor_film_exclusions


def actor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three more films with the favourite actor, unseen and not yet offered."""
    return _shared(spark, data_dir).actor_recommendations


def first_category_message(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """The first-category insight sentence per customer, which names the brand."""
    return _shared(spark, data_dir, brand).first_category_message


def second_category_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second-category insight sentence per customer."""
    return _shared(spark, data_dir).second_category_message


def top_actor_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favourite-actor sentence and display name per customer."""
    return _stages(spark, data_dir).top_actor_message


def wide_category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category recommendations pivoted into six title slots per customer."""
    return _shared(spark, data_dir).wide_category_recommendations


def wide_actor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor recommendations pivoted into three title slots per customer."""
    return _shared(spark, data_dir).wide_actor_recommendations


def run_campaign(tables: Tables, out_dir: str, brand: str = DEFAULT_BRAND) -> CampaignStages:
    """Build and write every stage under ``out_dir``, then check the campaign laws.

    Raises ``AssertionError`` when a recommended film was already rented or a
    film is in both the category and the actor list of one customer.
    """
    stages = CampaignStages(tables, store=StageStore(out_dir), brand=brand)
    stages.build_all()
    broken = [(r["check"], r["violations"]) for r in stages.violations().collect()
              if r["violations"]]
    if broken:
        raise AssertionError(f"campaign checks failed: {broken}")
    return stages


def campaign_build(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """The personalised campaign table, written with all its stages; its messages name the brand."""
    out = job_dir(spark, "campaign", data_dir)
    return detach(run_campaign(Tables(spark, data_dir), out, brand).campaign)


def final_data_asset(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """The campaign table without its stages; what customers watched and the rankings are checkpointed on the way."""
    return _shared(spark, data_dir, brand).campaign


def campaign_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five campaign rows by customer and actor message."""
    return _shared(spark, data_dir).preview(5)
