"""Titles with typing errors, actors by their shared films, and films that customers rent one after another."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.operators.network import shared_group_rank
from reelsight.plans.customers import current_rentals
from reelsight.session import detach
from reelsight.sources.tables import Tables


#: Texts whose shorter forms one task lists. Each has about as many as characters, so few texts make many rows.
TEXTS_PER_TASK = 20_000


def dealt_texts(texts: DataFrame, column: str) -> DataFrame:
    """The distinct texts of a column as ``text``, in parts of about TEXTS_PER_TASK however many there are."""
    distinct = detach(texts.select(F.col(column).alias("text")).distinct())
    return distinct.repartition(distinct.count() // TEXTS_PER_TASK + 1, "text")


def near_texts(texts: DataFrame, column: str) -> DataFrame:
    """(a, b) with a < b: all pairs of distinct texts that one typing error turns into each other.

    An error is one character added, left out or replaced, or two neighbours swapped. Such texts become equal when at most one
    character is left out of each. So a text is listed under itself and under each of its shorter forms, and
    meets only texts that share one, instead of all others.
    """
    own = F.col("text")
    without = lambda at: F.struct(F.concat(F.substring(own, F.lit(1), at - 1), F.substring(own, at + 1, F.length(own))).alias("form"),
                                  at.alias("at"), F.substring(own, at, F.lit(1)).alias("char"))
    whole = F.struct(own.alias("form"), F.lit(0).alias("at"), F.lit("").alias("char"))
    shorter = F.when(F.length(own) > 0, F.transform(F.sequence(F.lit(1), F.length(own)), without)).otherwise(F.array().cast("array<struct<form:string,at:int,char:string>>"))
    forms = detach(dealt_texts(texts, column)
                   .select("text", F.explode(F.concat(F.array(whole), shorter)).alias("f")).select("text", "f.*"))
    other = forms.select(F.col("text").alias("b"), "form", F.col("at").alias("b_at"), F.col("char").alias("b_char"))
    swapped = (F.abs(F.col("at") - F.col("b_at")) == 1) & (F.col("char") == F.col("b_char"))
    one_error = (F.col("at") == 0) | (F.col("b_at") == 0) | (F.col("at") == F.col("b_at")) | swapped
    return (forms.withColumnRenamed("text", "a").join(other, "form").where((F.col("a") < F.col("b")) & one_error)
            .select("a", "b").distinct())


def mistyped_film_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different film titles that are equal or one typing error apart, apart from case and outer spaces."""
    titles = detach(Tables(spark, data_dir).film.groupBy("title").agg(F.count(F.lit(1)).alias("films"))
                    .withColumn("plain", F.lower(F.trim("title"))))
    near = near_texts(titles, "plain")
    pairs = near.union(near.select("b", "a")).union(titles.select("plain", "plain").distinct()).toDF("plain", "other_plain")
    others = titles.select(F.col("title").alias("other_title"), F.col("films").alias("other_films"), F.col("plain").alias("other_plain"))
    return (titles.join(pairs, "plain").join(others, "other_plain").where("title < other_title")
            .select("title", "other_title", "films", "other_films"))


def actor_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor who shares a film with another: their number of costars and their score in the network of shared films."""
    tables = Tables(spark, data_dir)
    actors = tables.actor.select("actor_id", "first_name", "last_name")
    cast = detach(tables.film_actor.select("film_id", "actor_id").distinct()
                  .join(tables.film.select("film_id"), "film_id", "left_semi").join(actors, "actor_id", "left_semi"))
    # Pairs grow with the casts, which a film keeps small.
    costars = (cast.join(cast.withColumnRenamed("actor_id", "costar"), "film_id").where("actor_id <> costar")
               .groupBy("actor_id").agg(F.count_distinct("costar").alias("costars")))
    return (actors.join(costars, "actor_id").join(shared_group_rank(cast, "actor_id", "film_id"), "actor_id")
            .select("actor_id", "first_name", "last_name", "costars", "score"))


def _share_of(total: int, share: float) -> Column:
    return F.lit(Decimal(str(share)) * total)


def frequent_film_sequences(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Sequences of two or more films that at least a fifth of the customers rented in this order, each on a later day.

    Found length by length: for every customer who follows a sequence, the earliest day on which it can end is
    enough to tell which films may come next. A sequence is only counted if it stays frequent without its first film.
    """
    tables = Tables(spark, data_dir)
    copies = tables.inventory.select("inventory_id", "film_id").join(tables.film.select("film_id"), "film_id")
    rented = detach(current_rentals(tables, "customer_id", "inventory_id", "rental_date").join(copies, "inventory_id")
                    .where("customer_id IS NOT NULL AND rental_date IS NOT NULL")
                    .groupBy("customer_id", "film_id").agg(F.sort_array(F.collect_set(F.to_date("rental_date"))).alias("days")))
    enough = _share_of(rented.select("customer_id").distinct().count(), share)
    counted = lambda followers: followers.groupBy("film_ids").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= enough)

    # A customer rents few films, so few films can be frequent.
    popular = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough)
    known = detach(rented.join(popular.select("film_id"), "film_id", "left_semi"))
    followers = known.select("customer_id", F.array("film_id").alias("film_ids"), F.col("days")[0].alias("day"))
    frequent = detach(counted(followers))
    found = frequent.limit(0)
    while not frequent.isEmpty():
        rest = frequent.select(F.slice("film_ids", 1, F.size("film_ids") - 1).alias("middle"), F.element_at("film_ids", -1).alias("film_id"))
        later = F.filter("days", lambda d: d > F.col("day"))
        grown = (followers.join(frequent, "film_ids", "left_semi").join(known, "customer_id")
                 .withColumn("middle", F.slice("film_ids", 2, F.size("film_ids"))).join(rest, ["middle", "film_id"], "left_semi")
                 .select("customer_id", F.concat("film_ids", F.array("film_id")).alias("film_ids"), F.try_element_at(later, F.lit(1)).alias("day")))
        followers = detach(grown.where("day IS NOT NULL"))
        frequent = detach(counted(followers))
        found = found.union(frequent)
    return found
