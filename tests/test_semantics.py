"""Edge cases of the campaign rules, on small made-up tables."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from reelsight.functions.numeric import mean_half_up, percent_half_up
from reelsight.functions.text import title_case
from reelsight.operators import profiling as prof
from reelsight.plans import kpis
from reelsight.plans.campaign import CampaignStages
from tests.fixtures import make_tables, ts


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tied_first_categories(spark):
    films = [(1, "A1", "A"), (2, "A2", "A"), (3, "B1", "B"), (4, "B2", "B"), (5, "C1", "C")]
    rentals = [(1, 7, 1, ts(1)), (2, 7, 2, ts(5)), (3, 7, 3, ts(2)), (4, 7, 4, ts(5)), (5, 7, 5, ts(3))]
    s = CampaignStages(make_tables(spark, rentals, films))
    assert _rows(s.top_categories, "category_name", "category_rank") == [("A", 1), ("B", 1), ("C", 2)]


def test_recency_breaks_count_ties(spark):
    films = [(1, "A1", "A"), (2, "A2", "A"), (3, "B1", "B"), (4, "B2", "B"), (5, "C1", "C")]
    rentals = [(1, 7, 1, ts(1)), (2, 7, 2, ts(5)), (3, 7, 3, ts(2)), (4, 7, 4, ts(6)), (5, 7, 5, ts(3))]
    s = CampaignStages(make_tables(spark, rentals, films))
    assert _rows(s.top_categories, "category_name", "category_rank") == [("A", 2), ("B", 1)]


def test_null_date_ranks_first(spark):
    films = [(1, "A1", "A"), (2, "B1", "B")]
    rentals = [(1, 7, 1, None), (2, 7, 2, ts(4))]
    s = CampaignStages(make_tables(spark, rentals, films))
    assert _rows(s.top_categories, "category_name", "category_rank") == [("A", 1), ("B", 2)]


def test_percentile_counts_every_top_row_of_a_renter(spark):
    # Customers 1, 2, 3 rent X 5, 3 and 1 times; each has exactly two top rows.
    films = [(1, "X1", "X"), (2, "Y1", "Y")]
    rentals = []
    rid = iter(range(1, 100))
    for cust, xs in ((1, 5), (2, 3), (3, 1)):
        rentals += [(next(rid), cust, 1, ts(1)) for _ in range(xs)]
        rentals.append((next(rid), cust, 2, ts(1)))
    s = CampaignStages(make_tables(spark, rentals, films))
    got = _rows(s.top_category_percentile.where(F.col("category_name") == "X"),
                "customer_id", "percentile")
    assert got == [(1, 1), (2, 40), (3, 80)]


def test_second_share_rounds_half_up(spark):
    films = [(1, "A1", "A"), (2, "B1", "B")]
    rentals = [(i, 7, 1, ts(i)) for i in range(1, 8)] + [(8, 7, 2, ts(1))]
    s = CampaignStages(make_tables(spark, rentals, films))
    assert _rows(s.second_category_insights, "category_name", "total_percentage") == [("B", 13)]
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 0), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(percent_half_up("a", "b")).collect()] == [58, 13, None, 67]
    means = spark.createDataFrame([(5, 2), (1234, 100), (-5, 2)], "s long, n long")
    assert [r[0] for r in means.select(mean_half_up("s", "n")).collect()] == [3, 12, -3]


def test_repeat_rentals_and_two_categories(spark):
    films = [(1, "A1", "A")]
    rentals = [(1, 7, 1, ts(1)), (2, 7, 1, ts(2)), (3, 8, 1, ts(3))]
    s = CampaignStages(make_tables(spark, rentals, films, extra_links=[(1, "B")]))
    assert _rows(s.category_counts.where(F.col("customer_id") == 7), "category_name", "rental_count") == [
        ("A", 2), ("B", 2)]
    assert _rows(s.category_film_exclusions, "customer_id", "film_id") == [(7, 1), (8, 1)]
    assert _rows(s.film_counts, "category_name", "rental_count") == [("A", 6), ("B", 6)]


def test_cast_fanout_counts_distinct_rentals(spark):
    films = [(1, "A1", "A")]
    cast = [(1, 11), (1, 12), (1, 13)]
    actors = [(11, "ANN", "LEE"), (12, "BOB", "RAY"), (13, "CY", "DOE")]
    rentals = [(1, 7, 1, ts(1)), (2, 8, 1, ts(2))]
    s = CampaignStages(make_tables(spark, rentals, films, cast, actors))
    assert _rows(s.actor_film_counts, "actor_id", "rental_count") == [(11, 2), (12, 2), (13, 2)]


def test_recommendations_skip_watched_and_fill_slots(spark):
    films = [(1, "F1", "A"), (2, "F2", "A"), (3, "F3", "A"), (4, "G1", "B"), (5, "G2", "B")]
    # Customer 7 rents A three times and B twice; others make films popular.
    rentals = [(1, 7, 1, ts(1)), (2, 7, 2, ts(2)), (3, 7, 1, ts(3)), (4, 7, 4, ts(4)), (5, 7, 4, ts(5)),
               (6, 8, 3, ts(1)), (7, 8, 5, ts(1)), (8, 9, 3, ts(2))]
    s = CampaignStages(make_tables(spark, rentals, films))
    recs = s.category_recommendations.where(F.col("customer_id") == 7)
    assert _rows(recs, "category_rank", "film_id", "reco_rank") == [(1, 3, 1), (2, 5, 1)]
    wide = s.wide_category_recommendations.where(F.col("customer_id") == 7).first()
    assert wide["cat_1_reco_1"] == "F3" and wide["cat_1_reco_2"] is None


def test_actor_list_avoids_category_list(spark):
    films = [(1, "F1", "A"), (2, "F2", "A"), (3, "F3", "A"), (4, "F4", "B")]
    cast = [(1, 11), (2, 11), (3, 11), (4, 11)]
    actors = [(11, "ANN", "LEE")]
    rentals = [(1, 7, 1, ts(1)), (2, 7, 1, ts(2)), (3, 8, 2, ts(1)), (4, 8, 3, ts(1)), (5, 9, 4, ts(1))]
    s = CampaignStages(make_tables(spark, rentals, films, cast, actors))
    cat = {r.film_id for r in s.category_recommendations.where(F.col("customer_id") == 7).collect()}
    act = {r.film_id for r in s.actor_recommendations.where(F.col("customer_id") == 7).collect()}
    assert cat and not (cat & act) and 1 not in act


def test_title_case_runs(spark):
    df = spark.createDataFrame([("SCI-FI O'NEIL",), ("élan d'ÖSTER 2nd",), (None,), ("ann ",)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == [
        "Sci-Fi O'Neil", "Élan D'Öster 2nd", None, "Ann "]


def test_percentile_distribution_over_distinct_values(spark):
    fci = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2)], "customer_id long, percentile long")
    out = kpis.percentile_distribution(SimpleNamespace(first_category_insights=fci))
    assert _rows(out, "percentile", "count", "cumulative_distribution") == [(1, 3, 50), (2, 1, 100)]


def test_namesakes_merge_in_top_actor(spark):
    tac = spark.createDataFrame(
        [(1, 11, "ANN", "LEE", 3), (2, 12, "ANN", "LEE", 4), (3, 13, "BOB", "RAY", 5)],
        "customer_id long, actor_id long, first_name string, last_name string, rental_count long")
    out = kpis.top_actor(SimpleNamespace(top_actor_counts=tac)).collect()
    assert [(r.actor_full_name, r.user_count) for r in out] == [("Ann Lee", 7)]


def test_unordered_pair_needs_both_orders(spark):
    rows = [(i, "A", "B") for i in range(5)] + [(10, "C", "D"), (11, "D", "C")]
    camp = spark.createDataFrame(rows, "customer_id long, cat_1 string, cat_2 string")
    out = kpis.unordered_pair(SimpleNamespace(campaign=camp)).collect()
    assert [(r.joint_combo, r.final_count) for r in out] == [("C and D | D and C", 2)]


def test_nth_category_rank_gap(spark):
    rows = []
    for cat, n in (("A", 9), ("B", 8), ("C", 7), ("D", 7), ("E", 5)):
        rows += [(100 * ord(cat) + i, cat) for i in range(n)]
    fci = spark.createDataFrame(rows, "customer_id long, category_name string")
    assert kpis.nth_category(SimpleNamespace(first_category_insights=fci), 4).count() == 0


def test_interpolated_percentiles(spark):
    tac = spark.createDataFrame([(1,), (2,), (4,)], "rental_count long")
    sci = spark.createDataFrame([(1,), (2,), (4,)], "total_percentage long")
    ns = SimpleNamespace(top_actor_counts=tac, second_category_insights=sci)
    assert kpis.actor_count_p80(ns).first()[0] == 3.2
    assert kpis.median_second_share(ns).first()[0] == 2.0


def test_null_keys_neither_orphan_nor_shared(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert prof.orphan_keys(child, "k", parent, "k").first()[0] == 1
    assert prof.shared_keys(child, "k", parent, "k").first()[0] == 1
    stats = prof.join_path_profile(child, "k", parent, "k").first().asDict()
    assert stats == {"child_rows": 3, "child_null_keys": 1, "child_keys": 2, "parent_keys": 1,
                     "orphan_keys": 1, "unused_parent_keys": 0, "shared_keys": 1,
                     "max_child_rows": 1, "max_parent_rows": 1}


def test_campaign_checks_catch_broken_lists(spark):
    films = [(1, "A1", "A"), (2, "A2", "A")]
    s = CampaignStages(make_tables(spark, [(1, 7, 1, ts(1))], films))
    recs = "customer_id long, film_id long"
    s.__dict__["category_recommendations"] = spark.createDataFrame([(7, 1), (7, 2)], recs)
    s.__dict__["actor_recommendations"] = spark.createDataFrame([(7, 2)], recs)
    got = {r.check: r.violations for r in s.violations().collect()}
    assert got == {"watched_recommended": 1, "overlapping_lists": 1}
