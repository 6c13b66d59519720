"""The personalised campaign: favourite categories and actor, peer insights and
unseen-film recommendations for every customer, as a chain of named stages.

Each stage is a DataFrame built from the stages before it. ``CampaignStages``
builds them lazily; given a :class:`StageStore` it writes every stage it
builds as a table and continues from the written copy, which both cuts the
lineage (a lost executor recomputes from the table, not from the raw scans)
and leaves the intermediate tables behind for inspection.

Counts and latest dates of any kind follow from how often and when each customer
rented each film. ``with_views_stored`` joins the rentals with the catalogue once,
stores the joined rows, and lets every later stage read them instead of the rentals.

Films of one title and popularity share a place in their category, and a customer is
offered all unseen ones there. ``category_offers`` keeps the places, and only stages that
name the films look them up, so the campaign does not grow with the films that share a place.

Semantics: counts are rental rows (a film in two categories counts in both),
ties are kept at every rank, and a NULL customer id is a customer of its own
until the final campaign join, which needs equal non-NULL ids.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions.numeric import bround_double, percent_half_up
from reelsight.functions.text import render, title_case
from reelsight.operators.joins import spread_join
from reelsight.operators.peers import higher_count_share, share_above
from reelsight.operators.ranking import affinity, dense_top_k, top_listed
from reelsight.operators.recommend import recommend_unseen
from reelsight.session import detach
from reelsight.sources.tables import Tables

DEFAULT_BRAND = "DVD Rental Co"

# Wording of the three campaign messages; {name} marks a field.
FIRST_CATEGORY_TEMPLATE = (
    "You've watched {rental_count} {category_name} films, that's {average_comparison} "
    "more than the {brand} average and puts you in the top {percentile}% of "
    "{category_name} gurus!"
)
SECOND_CATEGORY_TEMPLATE = (
    "You've watched {rental_count} {category_name} films making up {total_percentage}% "
    "of your entire viewing history!"
)
TOP_ACTOR_TEMPLATE = (
    "You've watched {rental_count} films featuring {actor_name}! Here are some other "
    "films {first_name} stars in that might interest you!"
)

CAMPAIGN_COLUMNS = [
    "customer_id", "cat_1", "cat_1_reco_1", "cat_1_reco_2", "cat_1_reco_3",
    "cat_2", "cat_2_reco_1", "cat_2_reco_2", "cat_2_reco_3",
    "actor", "actor_reco_1", "actor_reco_2", "actor_reco_3",
    "insights_cat_1", "insights_cat_2", "insights_actor",
]

# Stages and the stages each one reads, in an order where every stage comes
# after what it reads.
STAGE_DEPS: dict[str, list[str]] = {
    "complete_joint_dataset": [],
    "actor_joint_dataset": [],
    "category_counts": ["complete_joint_dataset"],
    "film_counts": ["complete_joint_dataset"],
    "category_film_exclusions": ["complete_joint_dataset"],
    "total_counts": ["category_counts"],
    "top_categories": ["category_counts"],
    "average_category_count": ["category_counts"],
    "top_category_percentile": ["category_counts", "top_categories"],
    "first_category_insights": ["top_category_percentile", "average_category_count"],
    "second_category_insights": ["top_categories", "total_counts"],
    "category_offers": ["top_categories", "film_counts"],
    "category_recommendations": ["category_offers", "category_film_exclusions"],
    "top_actor_counts": [],
    "actor_film_counts": [],
    "actor_film_exclusions": ["category_film_exclusions", "category_recommendations"],
    "actor_recommendations": ["top_actor_counts", "actor_film_counts", "category_film_exclusions",
                              "category_offers"],
    "first_category_message": ["first_category_insights"],
    "second_category_message": ["second_category_insights"],
    "top_actor_message": ["top_actor_counts"],
    "wide_category_recommendations": ["category_offers"],
    "wide_actor_recommendations": ["actor_recommendations"],
    "campaign": ["first_category_message", "second_category_message", "top_actor_message",
                 "wide_category_recommendations", "wide_actor_recommendations"],
}
STAGE_ORDER = list(STAGE_DEPS)


def film_categories(t: Tables) -> DataFrame:
    """inventory_id -> (film_id, title, category_name), one row per matching link.

    Repeated film_category rows are kept on purpose: the campaign counts a
    rental once per matching link row. ``category`` is a fixed-size
    dimension and is broadcast. Rentals join this map on the copy id, so
    popular films do not concentrate on one join key.
    """
    inv = t.inventory.select("inventory_id", "film_id")
    film = t.film.select("film_id", "title")
    links = t.film_category.select("film_id", "category_id")
    cats = t.category.select("category_id", F.col("name").alias("category_name"))
    return (inv.join(film, "film_id")
            .join(links, "film_id")
            .join(F.broadcast(cats), "category_id")
            .select("inventory_id", "film_id", "title", "category_name"))


def film_cast(t: Tables) -> DataFrame:
    """film_id -> (actor_id, first_name, last_name), repeats of a link kept."""
    links = t.film_actor.select("film_id", "actor_id")
    actors = t.actor.select("actor_id", "first_name", "last_name")
    return links.join(actors, "actor_id")


def copy_films(t: Tables) -> DataFrame:
    """inventory_id -> (film_id, title) for copies whose film exists."""
    inv = t.inventory.select("inventory_id", "film_id")
    film = t.film.select("film_id", "title")
    return inv.join(film, "film_id")


def copy_cast(t: Tables) -> DataFrame:
    """inventory_id -> (film_id, title, actor_id, first_name, last_name), cast links repeated as stored."""
    return copy_films(t).join(film_cast(t), "film_id")


def actor_names(t: Tables) -> DataFrame:
    """actor_id -> (first_name, last_name, times), the names under which an actor is stored most often."""
    names = t.actor.groupBy("actor_id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("times"))
    return dense_top_k(names, ["actor_id"], [F.col("times").desc()], 1, "_rank").drop("_rank")


def cast_lists(t: Tables) -> DataFrame:
    """film_id -> cast, the ids of its actors, each as often as :func:`film_cast` has rows with one name of it."""
    times = actor_names(t).select("actor_id", "times").distinct()
    return (t.film_actor.select("film_id", "actor_id").join(times, "actor_id")
            .groupBy("film_id").agg(F.flatten(F.sort_array(F.collect_list(
                F.array_repeat("actor_id", F.col("times").cast("int"))))).alias("cast")))


def rented_copies(t: Tables, *also: str) -> DataFrame:
    """Every rental row whose copy is known: its film, with the film's categories and the ids of its cast as lists.

    Each category and cast link stays in its list as often as it is stored. ``also`` names further
    columns of the rentals to keep.
    """
    cats = t.category.select("category_id", F.col("name").alias("category_name"))
    categories = (t.film_category.join(F.broadcast(cats), "category_id").groupBy("film_id")
                  .agg(F.sort_array(F.collect_list("category_name")).alias("categories")))
    copies = copy_films(t).join(categories, "film_id", "left").join(cast_lists(t), "film_id", "left")
    return (t.rental.select("rental_id", "customer_id", "inventory_id", "rental_date", *also)
            .join(copies, "inventory_id").drop("inventory_id"))


def film_views(t: Tables) -> DataFrame:
    """How often and when last each customer rented each film, with the lists of :func:`rented_copies`."""
    return (rented_copies(t).groupBy("customer_id", "film_id", "title", "categories", "cast")
            .agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("latest")))


def rented_films(t: Tables) -> DataFrame:
    """(film_id, title, rental_id) of every rental row whose copy is known."""
    return (t.rental.select("rental_id", "inventory_id").join(copy_films(t), "inventory_id")
            .select("film_id", "title", "rental_id"))


def count_rentals(rented: DataFrame, films: DataFrame) -> DataFrame:
    """(film_id, title, rental_count) with each rental id of a film counted once; titles come from ``films``."""
    counts = rented.groupBy("film_id").agg(F.count_distinct("rental_id").alias("rental_count"))
    return counts.join(films.select("film_id", "title").distinct(), "film_id").select("film_id", "title", "rental_count")


def _rented_at_most() -> Column:
    """A bound on the films of a preference that the customer rented: nothing is withheld from the NULL customer."""
    return F.when(F.col("customer_id").isNotNull(), F.col("rental_count")).otherwise(F.lit(0))


class StageStore:
    """Writes each stage as a parquet table under ``root`` and reads it back.

    A rerun overwrites every stage, so repeated runs give the same tables.
    ``root`` should be on storage every executor can reach (the session's
    checkpoint folder on a cluster).
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))
        return df.sparkSession.read.parquet(self.path(name))


class CampaignStages:
    """Lazily built campaign stages over one set of base tables."""

    def __init__(self, tables: Tables, store: StageStore | None = None,
                 brand: str = DEFAULT_BRAND, categories: int = 2, films: int = 3):
        self.t = tables
        self.store = store
        self.brand = brand
        self.k = categories
        self.n = films
        self.stored_views: DataFrame | None = None

    def seed(self, **stages: DataFrame) -> "CampaignStages":
        """Use already computed stages (e.g. maintained incrementally) instead of building them."""
        for name, df in stages.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise KeyError(f"unknown stage {name}")
            self.__dict__[name] = df
        return self

    def with_views_stored(self) -> "CampaignStages":
        """Join the rentals with the catalogue once and store them; later stages read the stored rows."""
        return self.with_rented(detach(rented_copies(self.t)))

    def with_rented(self, rented: DataFrame) -> "CampaignStages":
        """Read ``rented``, stored rows of :func:`rented_copies`, instead of the rentals."""
        self.with_views(rented.select("customer_id", "film_id", "title", "categories", "cast",
                                      F.lit(1).alias("rentals"), F.col("rental_date").alias("latest")))
        return self.seed(film_rentals=count_rentals(rented, self.t.film))

    def with_views(self, views: DataFrame) -> "CampaignStages":
        """Read ``views``, stored rows with the columns of :func:`film_views`, instead of the rentals."""
        self.stored_views = views
        own = ["customer_id", "film_id", "title", "rentals", "latest"]
        return self.seed(category_views=views.select(*own, F.explode("categories").alias("category_name")),
                         cast_views=views.select("customer_id", "film_id", "rentals", "latest", "cast"))

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.save(name, df) if self.store is not None else df

    def _reused(self, name: str, df: DataFrame) -> DataFrame:
        """A stage with few rows for each customer that several later stages read: where those share the views, it is kept."""
        return self._stage(name, df if self.store is not None or self.stored_views is None else detach(df))

    # ---- what was watched: one or more rows per customer and film (and category) ----

    @cached_property
    def category_views(self) -> DataFrame:
        return self.complete_joint_dataset.select(
            "customer_id", "film_id", "title", F.lit(1).alias("rentals"), F.col("rental_date").alias("latest"),
            "category_name")

    @cached_property
    def cast_views(self) -> DataFrame:
        copies = self.t.inventory.select("inventory_id", "film_id").join(self.t.film.select("film_id"), "film_id")
        return (self.t.rental.select("customer_id", "inventory_id", "rental_date")
                .join(copies.join(cast_lists(self.t), "film_id"), "inventory_id")
                .select("customer_id", "film_id", F.lit(1).alias("rentals"), F.col("rental_date").alias("latest"), "cast"))

    # ---- category insights -------------------------------------------------

    @cached_property
    def complete_joint_dataset(self) -> DataFrame:
        rentals = self.t.rental.select("customer_id", "rental_date", "inventory_id")
        df = (rentals.join(film_categories(self.t), "inventory_id")
              .select("customer_id", "film_id", "title", "rental_date", "category_name"))
        return self._stage("complete_joint_dataset", df)

    @cached_property
    def category_counts(self) -> DataFrame:
        df = affinity(self.category_views, ["customer_id", "category_name"], "rentals", "latest",
                      latest_name="recent_rental_date")
        return self._reused("category_counts", df)

    @cached_property
    def total_counts(self) -> DataFrame:
        df = (self.category_counts.groupBy("customer_id")
              .agg(F.sum("rental_count").cast("long").alias("total_rental_count")))
        return self._stage("total_counts", df)

    @cached_property
    def top_categories(self) -> DataFrame:
        # Categories per customer are bounded by the category dimension.
        ranked = dense_top_k(
            self.category_counts, ["customer_id"],
            [F.col("rental_count").desc(), F.col("recent_rental_date").desc_nulls_first()],
            self.k, "category_rank",
        )
        df = ranked.select("customer_id", "category_name", "rental_count", "category_rank")
        return self._reused("top_categories", df)

    @cached_property
    def average_category_count(self) -> DataFrame:
        agg = self.category_counts.groupBy("category_name").agg(
            F.sum("rental_count").alias("_s"), F.count(F.lit(1)).alias("_n"))
        # floor(mean) exactly: counts are positive, so floor division of the sum.
        df = agg.select("category_name", ((F.col("_s") - F.pmod("_s", "_n")) / F.col("_n"))
                        .cast("long").alias("category_average"))
        return self._stage("average_category_count", df)

    @cached_property
    def top_category_percentile(self) -> DataFrame:
        # Weight of a renter = its number of top-category rows (1 for the NULL group).
        weights = self.top_categories.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m"))
        renters = (self.category_counts.select("customer_id", "category_name", "rental_count")
                   .join(weights, "customer_id", "left")
                   .select("category_name", "rental_count",
                           F.coalesce("_m", F.lit(1)).alias("_m")))
        share = higher_count_share(renters, "category_name", "rental_count", "_m")
        pct = bround_double(share_above() * F.lit(100.0))
        firsts = self.top_categories.where(
            (F.col("category_rank") == 1) & F.col("customer_id").isNotNull())
        df = (firsts.join(share, ["category_name", "rental_count"])
              .select("customer_id", "category_name", "rental_count", "category_rank",
                      F.when(pct == 0, F.lit(1)).otherwise(pct).cast("long").alias("percentile")))
        return self._stage("top_category_percentile", df)

    @cached_property
    def first_category_insights(self) -> DataFrame:
        avg = F.broadcast(self.average_category_count)  # one row per category
        df = (self.top_category_percentile.join(avg, "category_name", "left")
              .select("customer_id", "category_name", "rental_count",
                      (F.col("rental_count") - F.col("category_average")).alias("average_comparison"),
                      "percentile"))
        return self._stage("first_category_insights", df)

    @cached_property
    def second_category_insights(self) -> DataFrame:
        seconds = self.top_categories.where(F.col("category_rank") == 2)
        df = (seconds.join(self.total_counts, "customer_id", "left")
              .select("customer_id", "category_name", "rental_count",
                      percent_half_up("rental_count", "total_rental_count").alias("total_percentage")))
        return self._stage("second_category_insights", df)

    # ---- category recommendations -----------------------------------------

    @cached_property
    def film_counts(self) -> DataFrame:
        # A film has one or two categories: the window partitions are tiny.
        per_cat = (self.category_views.groupBy("film_id", "title", "category_name")
                   .agg(F.sum("rentals").alias("_c")))
        df = per_cat.select("film_id", "title", "category_name",
                            F.sum("_c").over(Window.partitionBy("film_id")).alias("rental_count"))
        return self._stage("film_counts", df)

    @cached_property
    def category_film_exclusions(self) -> DataFrame:
        df = self.category_views.select("customer_id", "film_id").distinct()
        return self._stage("category_film_exclusions", df)

    @cached_property
    def film_places(self) -> DataFrame:
        """``film_counts`` with the place of each film in its category, shared by films of one title and popularity.

        ``place`` is the smallest film id there, and ``films`` the number of films.
        """
        shared = Window.partitionBy("category_name", "rental_count", "title")
        return detach(self.film_counts.select("*", F.min("film_id").over(shared).alias("place"),
                                              F.count(F.lit(1)).over(shared).alias("films")))

    @cached_property
    def category_offers(self) -> DataFrame:
        """The first places in each customer's top categories that hold a film they have not seen."""
        views = self.category_views.where(F.col("customer_id").isNotNull()).select("customer_id", "film_id", "category_name")
        seen = spread_join(views, self.film_places.select("film_id", "category_name", "place", "films"),
                           ["film_id", "category_name"], "customer_id")
        place = ["customer_id", "category_name", "place"]
        # A place is used up once all of its films are seen.
        shared = (seen.where(F.col("films") > 1).groupBy(*place, "films")
                  .agg(F.count_distinct("film_id").alias("_seen")).where(F.col("_seen") == F.col("films")))
        used_up = seen.where(F.col("films") == 1).select(*place).unionByName(shared.select(*place))
        prefs = self.top_categories.withColumn("_watched", _rented_at_most()).drop("rental_count")
        offers = recommend_unseen(
            prefs, self.film_places.where(F.col("film_id") == F.col("place")).drop("film_id"), used_up,
            customer="customer_id", group="category_name", budget="_watched",
            slot=["category_rank"], item="place", popularity="rental_count",
            title="title", n=self.n, few_groups=True,
        )
        df = offers.select(*place, "category_rank", "title", "rental_count", "films", "reco_rank")
        # Several later stages read the few places offered to each customer.
        return self._stage("category_offers", df if self.store else detach(df))

    @cached_property
    def category_recommendations(self) -> DataFrame:
        alone = self.category_offers.where(F.col("films") == 1).withColumn("film_id", F.col("place"))
        shared = (spread_join(self.category_offers.where(F.col("films") > 1),
                              self.film_places.select("category_name", "place", "film_id"),
                              ["category_name", "place"], "customer_id")
                  .join(self.category_film_exclusions, ["customer_id", "film_id"], "left_anti"))
        df = alone.unionByName(shared).select("customer_id", "category_name", "category_rank", "film_id",
                                              "title", "rental_count", "reco_rank")
        return self._stage("category_recommendations", df)

    # ---- actor insights and recommendations --------------------------------

    @cached_property
    def actor_joint_dataset(self) -> DataFrame:
        rentals = self.t.rental.select("rental_id", "rental_date", "inventory_id", "customer_id")
        df = (rentals.join(copy_cast(self.t), "inventory_id")
              .select("customer_id", "rental_id", "rental_date", "film_id", "title",
                      "actor_id", "first_name", "last_name"))
        return self._stage("actor_joint_dataset", df)

    @cached_property
    def top_actor_counts(self) -> DataFrame:
        renters = self.t.rental if self.stored_views is None else self.stored_views
        top = top_listed(self.cast_views, "customer_id", "cast", "rentals", "latest", spread_by="film_id",
                         sizes=renters.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size")))
        # Names only settle ties, so they are looked up for the favourites alone.
        named = top.withColumnRenamed("cast", "actor_id").join(actor_names(self.t), "actor_id")
        ranked = dense_top_k(named, ["customer_id"], [F.col("first_name").asc(), F.col("last_name").asc()], 1, "_rank")
        df = ranked.select("customer_id", "actor_id", "first_name", "last_name", "rental_count")
        return self._reused("top_actor_counts", df)

    @cached_property
    def film_rentals(self) -> DataFrame:
        """Distinct rentals of each film: repeated exports of a rental count once."""
        return count_rentals(rented_films(self.t), self.t.film)

    @cached_property
    def actor_film_counts(self) -> DataFrame:
        # The cast of a film comes from the catalogue, so rentals are not repeated for each member.
        df = (film_cast(self.t).select("film_id", "actor_id").distinct()
              .join(self.film_rentals, "film_id")
              .select("film_id", "actor_id", "title", "rental_count"))
        return self._stage("actor_film_counts", df)

    @cached_property
    def actor_film_exclusions(self) -> DataFrame:
        watched = self.category_film_exclusions
        offered = self.category_recommendations.select("customer_id", "film_id")
        df = watched.unionByName(offered).distinct()
        return self._stage("actor_film_exclusions", df)

    def _offered_with_favourites(self) -> DataFrame:
        """(customer_id, film_id) for the films of favourite actors at the places already offered by category."""
        roles = (self.actor_film_counts.select("actor_id", "film_id")
                 .join(self.film_places.select("film_id", "category_name", "place"), "film_id"))
        offers = (self.category_offers.select("customer_id", "category_name", "place")
                  .join(self.top_actor_counts.select("customer_id", "actor_id"), "customer_id"))
        films = spread_join(offers, roles, ["actor_id", "category_name", "place"], "customer_id")
        return detach(films.select("customer_id", "film_id").distinct())

    @cached_property
    def actor_recommendations(self) -> DataFrame:
        taken = self._offered_with_favourites()
        offered = taken.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_offered"))
        prefs = (self.top_actor_counts.join(offered, "customer_id", "left")
                 .withColumn("_budget", _rented_at_most() + F.coalesce("_offered", F.lit(0)))
                 .drop("_offered")
                 .withColumn("_slot", F.lit(1)))
        items = self.actor_film_counts.withColumnRenamed("rental_count", "_popularity")
        recs = recommend_unseen(
            prefs, items, self.category_film_exclusions.unionByName(taken),
            customer="customer_id", group="actor_id", budget="_budget", slot=["_slot"],
            item="film_id", popularity="_popularity", title="title", n=self.n,
        )
        df = recs.select("customer_id", "first_name", "last_name", "rental_count", "title",
                         "film_id", "actor_id", "reco_rank")
        return self._stage("actor_recommendations", df)

    # ---- messages and slots ------------------------------------------------

    @cached_property
    def first_category_message(self) -> DataFrame:
        msg = render(FIRST_CATEGORY_TEMPLATE, rental_count="rental_count",
                     category_name="category_name", average_comparison="average_comparison",
                     brand=F.lit(self.brand), percentile="percentile")
        df = self.first_category_insights.select("customer_id", "category_name",
                                                 msg.alias("insight"))
        return self._stage("first_category_message", df)

    @cached_property
    def second_category_message(self) -> DataFrame:
        msg = render(SECOND_CATEGORY_TEMPLATE, rental_count="rental_count",
                     category_name="category_name", total_percentage="total_percentage")
        df = self.second_category_insights.select("customer_id", "category_name",
                                                  msg.alias("insight"))
        return self._stage("second_category_message", df)

    @cached_property
    def top_actor_message(self) -> DataFrame:
        first = title_case("first_name")
        name = F.concat(first, F.lit(" "), title_case("last_name"))
        msg = render(TOP_ACTOR_TEMPLATE, rental_count="rental_count", actor_name=name,
                     first_name=first)
        df = self.top_actor_counts.select("customer_id", name.alias("actor_name"),
                                          msg.alias("insight"))
        return self._stage("top_actor_message", df)

    @cached_property
    def wide_category_recommendations(self) -> DataFrame:
        tc = title_case("title")
        slots = [F.max(F.when((F.col("category_rank") == r) & (F.col("reco_rank") == k), tc))
                 .alias(f"cat_{r}_reco_{k}") for r in (1, 2) for k in (1, 2, 3)]
        df = self.category_offers.groupBy("customer_id").agg(*slots)
        return self._stage("wide_category_recommendations", df)

    @cached_property
    def wide_actor_recommendations(self) -> DataFrame:
        tc = title_case("title")
        slots = [F.max(F.when(F.col("reco_rank") == k, tc)).alias(f"actor_reco_{k}")
                 for k in (1, 2, 3)]
        df = self.actor_recommendations.groupBy("customer_id").agg(*slots)
        return self._stage("wide_actor_recommendations", df)

    @cached_property
    def campaign(self) -> DataFrame:
        t1 = self.first_category_message.select(
            "customer_id", F.col("category_name").alias("cat_1"), F.col("insight").alias("insights_cat_1"))
        t2 = self.second_category_message.select(
            "customer_id", F.col("category_name").alias("cat_2"), F.col("insight").alias("insights_cat_2"))
        t3 = self.top_actor_message.select(
            "customer_id", F.col("actor_name").alias("actor"), F.col("insight").alias("insights_actor"))
        df = (t1.join(t2, "customer_id").join(t3, "customer_id")
              .join(self.wide_category_recommendations, "customer_id")
              .join(self.wide_actor_recommendations, "customer_id")
              .select(*CAMPAIGN_COLUMNS).distinct())
        return self._stage("campaign", df)

    def preview(self, rows: int = 5) -> DataFrame:
        return (self.campaign.select("customer_id", "insights_actor")
                .orderBy(F.col("customer_id").asc(), F.col("insights_actor").asc())
                .limit(rows))

    def build_all(self, parallel: bool = True) -> DataFrame:
        """Build every stage; with ``parallel``, independent stages run as concurrent jobs.

        Each stage starts as soon as the stages it reads are built, so the
        wall time follows the longest dependency chain rather than the sum of
        all stages. Spark runs the concurrent jobs on the same executors.
        """
        if not parallel:
            for name in STAGE_ORDER:
                getattr(self, name)
            return self.campaign
        with ThreadPoolExecutor(max_workers=len(STAGE_ORDER)) as pool:
            done: dict[str, Future] = {}
            for name in STAGE_ORDER:
                done[name] = pool.submit(self._build_after, name, [done[d] for d in STAGE_DEPS[name]])
            for f in done.values():
                f.result()
        return self.campaign

    def _build_after(self, name: str, deps: list[Future]) -> None:
        for d in deps:
            d.result()
        getattr(self, name)

    # ---- checks --------------------------------------------------------------

    def violations(self) -> DataFrame:
        """Counts of broken campaign laws; every count must be 0.

        watched_recommended: a recommended film the customer already rented.
        overlapping_lists: a film in both the category and actor lists of a customer.
        """
        watched = self.category_film_exclusions.where(F.col("customer_id").isNotNull())
        cat = self.category_recommendations.select("customer_id", "film_id")
        act = self.actor_recommendations.select("customer_id", "film_id")
        bad_watched = (cat.unionByName(act).join(watched, ["customer_id", "film_id"], "left_semi")
                       .select(F.lit("watched_recommended").alias("check")))
        overlap = (cat.join(act, ["customer_id", "film_id"], "left_semi")
                   .select(F.lit("overlapping_lists").alias("check")))
        return bad_watched.unionByName(overlap).agg(
            F.count_if(F.col("check") == "watched_recommended").alias("watched_recommended"),
            F.count_if(F.col("check") == "overlapping_lists").alias("overlapping_lists"),
        ).select(F.explode(F.array(
            F.struct(F.lit("watched_recommended").alias("check"),
                     F.col("watched_recommended").alias("violations")),
            F.struct(F.lit("overlapping_lists").alias("check"),
                     F.col("overlapping_lists").alias("violations")))).alias("c")).select("c.*")
