"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from reelsight.plans import building_blocks, campaign_queries, kpis, profile, reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

LAZY_QUERIES = {
    **{n: getattr(campaign_queries, n) for n in [
        "complete_joint_dataset", "category_counts", "top_categories", "top_category_percentile",
        "first_category_insights", "second_category_insights", "film_counts",
        "top_actor_counts", "actor_film_counts", "wide_category_recommendations",
        "final_data_asset"]},
    **{n: getattr(kpis, n) for n in kpis.KPIS},
    "join_key_profile": profile.join_key_profile,
    "sales_by_category": reports.sales_by_category,
    "sales_by_store": reports.sales_by_store,
    "mirrored_self_join": building_blocks.mirrored_self_join,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_no_pairing_or_python_rows(spark, data_root, name):
    plan = _plan(LAZY_QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


@pytest.mark.parametrize("name", ["top_categories", "top_actor_counts"])
def test_top_k_limits_before_the_shuffle(spark, data_root, name):
    df = getattr(campaign_queries, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_scans_prune_columns(spark, data_root):
    df = campaign_queries.category_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<rental_date:timestamp_ntz,inventory_id:bigint,customer_id:bigint>" in plan
