"""Campaign stages against a calculation in plain Python, and their texts word for word."""

import os
from collections import Counter
from functools import cache

import pytest

from reelsight.plans import campaign_queries
from reelsight.plans.campaign import CampaignStages
from tests.direct import campaign
from tests.fixtures import make_tables, ts

expected = cache(campaign)
STAGES = ["complete_joint_dataset", "category_counts", "total_counts", "top_categories", "average_category_count",
          "top_category_percentile", "first_category_insights", "second_category_insights", "film_counts",
          "category_film_exclusions", "category_recommendations", "top_actor_counts", "actor_film_counts",
          "actor_film_exclusions", "actor_recommendations", "first_category_message", "second_category_message",
          "top_actor_message", "wide_category_recommendations", "wide_actor_recommendations", "campaign_build",
          "final_data_asset", "actor_joint_dataset"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STAGES)
def test_stage(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    assert Counter(map(tuple, getattr(campaign_queries, name)(spark, path).collect())) == expected(path)[name]


def test_messages_word_for_word(spark):
    films = [(1, "A", "Noir"), (2, "B", "Noir"), (3, "C", "Heist")]
    rentals = [(1, 7, 1, ts(1)), (2, 7, 2, ts(2)), (3, 7, 3, ts(3)), (4, 8, 3, ts(4))]
    stages = CampaignStages(make_tables(spark, rentals, films, [(1, 5), (2, 5)], [(5, "ANN-LOU", "O'NEIL")]), brand="Film Club")
    text = lambda df: {r.customer_id: r.insight for r in df.collect()}
    assert text(stages.first_category_message)[7] == (
        "You've watched 2 Noir films, that's 0 more than the Film Club average and puts you in the top 1% of Noir gurus!")
    assert text(stages.second_category_message) == {7: "You've watched 1 Heist films making up 33% of your entire viewing history!"}
    assert text(stages.top_actor_message) == {
        7: "You've watched 2 films featuring Ann-Lou O'Neil! Here are some other films Ann-Lou stars in that might interest you!"}
