"""Films that stores can offer to their customers without promising more copies than they have."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.plans.campaign import CampaignStages
from reelsight.session import detach
from reelsight.sources.tables import Tables

#: Offers that a customer gets at most.
ROUNDS = 3

OFFER = "customer_id long, offer_rank int, store_id long, film_id long, title string"


def serve(rows: Iterator[dict]) -> Iterator[tuple]:
    """One round of offers: (customer_id, store_id, film_id, title) for each customer who gets one.

    ``rows`` come store by store: first the films on its shelves, the best of each category first, then its customers in
    the order of their turns. What a customer gets depends on all turns before, so a store is served in one
    go. Only its shelves are held in memory.
    """
    store = None
    for row in rows:
        if row["store_id"] != store:
            store, shelves, copies, first = row["store_id"], defaultdict(list), {}, defaultdict(int)
        if row["customer_id"] is None:
            shelves[row["category_name"]].append((-row["rental_count"], row["title"].encode(), row["film_id"]))
            copies[row["film_id"]] = row["copies"]
            continue
        seen, best = set(row["seen"]), None
        for category in row["categories"]:
            shelf = shelves[category]
            while first[category] < len(shelf) and not copies[shelf[first[category]][2]]:
                first[category] += 1
            found = next((shelf[i] for i in range(first[category], len(shelf)) if copies[shelf[i][2]] and shelf[i][2] not in seen), None)
            best = min(filter(None, (best, found)), default=None)
        if best:
            copies[best[2]] -= 1
            yield row["customer_id"], store, best[2], best[1].decode()


def _serve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for start in range(0, batch.num_rows, 1000) for row in batch.slice(start, 1000).to_pylist())
    names, types = ("customer_id", "store_id", "film_id", "title"), (pa.int64(), pa.int64(), pa.int64(), pa.string())
    held: list[tuple] = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
    for offer in serve(rows):
        held.append(offer)
        if len(held) == 10_000:
            yield pack()
            held = []
    if held:
        yield pack()


def home_stores(tables: Tables) -> DataFrame:
    """(customer_id, store_id): the store that most of a customer's rentals came from, the lowest if tied."""
    copies = tables.inventory.where("store_id IS NOT NULL").select("inventory_id", "store_id")
    visits = (tables.rental.where("customer_id IS NOT NULL").select("customer_id", "inventory_id").join(copies, "inventory_id")
              .groupBy("customer_id", "store_id").agg(F.count(F.lit(1)).alias("n")))
    return visits.groupBy("customer_id").agg(F.max_by("store_id", F.struct("n", -F.col("store_id"))).alias("store_id"))


def stocked_film_offers(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Up to three unseen films of their favourite categories for each customer, never more offers than copies in the store.

    A store serves its customers in rounds, those with the most rentals first, and each gets the most popular film that is left.
    """
    tables = Tables(spark, data_dir)
    stages = CampaignStages(tables).with_views_stored()
    stock = detach(tables.inventory.dropna(subset=["store_id", "film_id"]).groupBy("store_id", "film_id")
                   .agg(F.count(F.lit(1)).alias("copies")))
    categories = (stages.top_categories.where("category_rank = 1 AND customer_id IS NOT NULL").groupBy("customer_id")
                  .agg(F.collect_set("category_name").alias("categories")))
    homes = detach(home_stores(tables).join(categories, "customer_id").join(stages.total_counts, "customer_id"))
    # Only films that the customer's own store holds can be offered, which keeps the lists short.
    seen = detach(stages.category_film_exclusions.join(homes.select("customer_id", "store_id"), "customer_id")
                  .join(stock, ["store_id", "film_id"], "left_semi").select("customer_id", "film_id"))
    films = detach(stages.film_counts)
    offers = spark.createDataFrame([], OFFER)
    for turn in range(1, rounds + 1):
        given = offers.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("given"))
        shelves = (stock.join(given, ["store_id", "film_id"], "left").withColumn("copies", F.col("copies") - F.coalesce("given", F.lit(0)))
                   .where("copies > 0").drop("given").join(films, "film_id"))
        avoided = (seen.union(offers.select("customer_id", "film_id")).groupBy("customer_id").agg(F.collect_set("film_id").alias("seen")))
        customers = (homes.join(avoided, "customer_id", "left")
                     .withColumn("seen", F.coalesce("seen", F.array().cast("array<long>"))))
        queue = (shelves.unionByName(customers, allowMissingColumns=True).repartition("store_id")
                 .sortWithinPartitions("store_id", F.col("customer_id").isNotNull(), F.desc("rental_count"), "title", "film_id",
                                       F.desc("total_rental_count"), "customer_id"))
        served = queue.mapInArrow(_serve_batches, "customer_id long, store_id long, film_id long, title string")
        offers = detach(offers.unionByName(served.withColumn("offer_rank", F.lit(turn))))
    return offers
