"""A customer holding a third of all rentals: results still equal a plain calculation.

The tables are made up for the test: 60 films in four categories with cast
members, one customer renting most of the catalogue many times, a long tail
of light customers, NULL customers and dates, repeated category links and
rentals of unknown copies.
"""

import os
import random
import tempfile
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelsight.operators.joins import spread_join
from reelsight.operators.ranking import top_listed
from reelsight.plans import campaign_queries
from reelsight.plans.campaign import CampaignStages
from reelsight.plans.customers import film_pairs
from reelsight.sources.tables import Tables
from tests.direct import campaign
from tests.fixtures import make_tables, ts

STAGES = ["category_counts", "top_categories", "top_category_percentile", "second_category_insights",
          "film_counts", "category_recommendations", "top_actor_counts", "actor_film_counts",
          "actor_recommendations", "wide_category_recommendations", "campaign_build"]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(7)
    cats = ["Noir", "Heist", "Space-Opera", "Western"]
    films = [(f, f"FILM {f % 23}", cats[f % 4]) for f in range(1, 61)]
    cast = [(f, 100 + (f * k) % 17) for f in range(1, 61) for k in (1, 2) if f % 11]
    actors = [(a, f"NAME{a % 5}", "D'ORSAY" if a % 3 else "LEE-SMITH") for a in range(100, 117)]
    rentals, rid = [], 1
    heavy = [f for f in range(1, 61) if f % 3]
    for _ in range(600):
        rentals.append((rid, 1, rng.choice(heavy), ts(rng.randrange(300)))); rid += 1
    for _ in range(1100):
        cust = rng.choice([None] + list(range(2, 80)))
        film = rng.choice([None, 999] + list(range(1, 61)) * 3)
        day = None if rng.random() < 0.02 else ts(rng.randrange(300))
        rentals.append((rid, cust, film, day)); rid += 1
    t = make_tables(spark, rentals, films, cast, actors, extra_links=[(5, "Noir"), (6, "Heist")])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["rental", "inventory", "film", "film_category", "category", "film_actor", "actor"]:
        t.get(name).coalesce(1).write.parquet(f"{out}/{name}.parquet.dir")
        part = [p for p in os.listdir(f"{out}/{name}.parquet.dir") if p.endswith(".parquet")][0]
        os.rename(f"{out}/{name}.parquet.dir/{part}", f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", STAGES)
def test_skewed_customer(spark, skewed_dir, name):
    assert Counter(map(tuple, getattr(campaign_queries, name)(spark, skewed_dir).collect())) == campaign(skewed_dir)[name]


def test_rentals_are_read_at_most_twice(spark, skewed_dir):
    tables = Tables(spark, skewed_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    for stage in ["actor_recommendations", "campaign"]:
        read.value = 0
        rental = tables.rental.mapInPandas(counted, tables.rental.schema)
        getattr(CampaignStages(tables.replace(rental=rental)).with_views_stored(), stage).collect()
        assert 0 < read.value <= 2 * tables.rental.count()


def test_stored_rentals_are_read_once(spark, skewed_dir):
    tables = Tables(spark, skewed_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rental = tables.rental.mapInPandas(counted, tables.rental.schema)
    CampaignStages(tables.replace(rental=rental)).with_views_stored().campaign.collect()
    assert read.value == tables.rental.count()


def test_top_listed_adds_up_the_parts_of_a_large_entity(spark):
    # Made-up rows: entity 1 and the NULL entity hold most of them, and only the sum over all parts shows their best value.
    rows = [(1, i, 1, i, [i % 7, 50]) for i in range(3000)] + [(None, i, 2, None, [i % 5, i % 5, 8]) for i in range(1000)]
    rows += [(e, i, 1, 5, [e, i]) for e in range(2, 300) for i in (1, 2)] + [(400, 1, 1, 1, None), (401, 1, 1, 1, [])]
    df = spark.createDataFrame(rows, "e long, item long, n int, day int, v array<long>")
    found = top_listed(df, "e", "v", "n", "day", spread_by="item", sizes=df.groupBy("e").agg(F.count("*").alias("_size")))
    sums, last = Counter(), {}
    for e, _, n, day, values in rows:
        for v in values or []:
            sums[e, v] += n
            last[e, v] = max(last.get((e, v), -1), -1 if day is None else day)
    best = {e: max((sums[k], last[k]) for k in sums if k[0] == e) for e, _ in sums}
    assert Counter((r.e, r.v, r.rental_count) for r in found.collect()) == Counter(
        (e, v, n) for (e, v), n in sums.items() if (n, last[e, v]) == best[e])


def test_spread_join_splits_a_key_that_most_rows_share(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"))
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "k long, v string")
    found = spread_join(rows, lookup, ["k"], "id")
    assert sorted(map(tuple, found.select("id", "k", "v").collect())) == sorted(
        map(tuple, rows.join(lookup, "k").select("id", "k", "v").collect()))
    assert spread_join(rows.limit(0), lookup, ["k"], "id").isEmpty()


def test_pairs_of_films_in_large_visits(spark):
    # Two made-up visits that share films, paired in blocks of 4 films at most.
    visits = {1: range(0, 40), 2: range(30, 50), 3: [7]}
    taken = spark.createDataFrame([(v, f) for v, films in visits.items() for f in films], "visit int, film_id long")
    expected = Counter(pair for films in visits.values() for pair in combinations(films, 2))
    found = film_pairs(taken, ["visit"], block=4).collect()
    assert {(r.film_id, r.other): r.visits for r in found} == dict(expected) and len(found) == len(expected)


def test_films_that_share_a_place_are_not_offered_one_by_one(spark):
    # Made-up catalogue: 40 films of one title, all rented once, and customer 1 has seen all but the last.
    films = [(f, "TWIN", "Noir") for f in range(1, 41)] + [(f, f"FILM {f}", "Noir") for f in range(41, 45)]
    rentals = [(f, 1 if f < 40 else 2, f, ts(f)) for f in range(1, 45)]
    stages = CampaignStages(make_tables(spark, rentals, films, [(f, 9) for f in range(1, 45)], [(9, "ANN", "LEE")]))
    assert {(r.customer_id, r.title, r.films, r.reco_rank) for r in stages.category_offers.collect()} == {
        (1, "FILM 41", 1, 1), (1, "FILM 42", 1, 2), (1, "FILM 43", 1, 3), (2, "TWIN", 40, 1)}
    offered = Counter((r.customer_id, r.film_id) for r in stages.category_recommendations.collect())
    assert offered == Counter([(1, 41), (1, 42), (1, 43), *((2, f) for f in range(1, 40))])
    assert {(r.customer_id, r.film_id) for r in stages.actor_recommendations.collect()} == {(1, 44), (1, 40)}
