"""Campaign refresh and backtest against the campaign worked out in plain Python; lapse scores by their laws."""

import datetime as dt
import os
import tempfile
from collections import Counter
from functools import cache

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from reelsight.plans.followup import campaign_backtest, campaign_incremental_refresh
from reelsight.plans.lapse import  customer_lapse_risk, customer_lapse_scoring, fit
from tests.direct import campaign

TABLES = ["rental", "inventory", "film", "film_category", "category", "film_actor", "actor"]


@cache
def _until(path, time):
    """A folder with the tables of path and only the rentals exported before time."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        table = pq.read_table(f"{path}/{name}.parquet")
        if name == "rental":
            table = table.filter(pc.less(table["last_update"], time))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def _rentals(path):
    table = pq.read_table(f"{path}/rental.parquet", columns=["customer_id", "inventory_id", "rental_date", "last_update"])
    return table.to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def path(request, data_root):
    found = os.path.join(data_root, request.param)
    if not os.path.isdir(found):
        pytest.skip(f"{request.param} not present")
    return found


def test_refresh_renews_changed_customers_only(spark, path):
    last_run = dt.datetime(2025, 12, 1)
    old = campaign(_until(path, last_run + dt.timedelta(microseconds=1)))["campaign_build"]
    new = campaign(path)["campaign_build"]
    changed = {r["customer_id"] for r in _rentals(path) if r["last_update"] > last_run}
    expected = Counter({row: n for row, n in old.items() if row[0] not in changed} | {row: n for row, n in new.items() if row[0] in changed})
    assert Counter(map(tuple, campaign_incremental_refresh(spark, path).collect())) == expected


def test_backtest(spark, path):
    sent = dt.datetime(2025, 7, 1)
    stages = campaign(_until(path, sent))
    reached = {row[0] for row in stages["campaign_build"]}
    films = dict(zip(*(pq.read_table(f"{path}/inventory.parquet")[c].to_pylist() for c in ("inventory_id", "film_id"))))
    later = {(r["customer_id"], films.get(r["inventory_id"])) for r in _rentals(path) if r["rental_date"] and r["rental_date"] >= sent}
    lists = {"category 1": {(r[0], r[3]) for r in stages["category_recommendations"] if r[2] == 1},
             "category 2": {(r[0], r[3]) for r in stages["category_recommendations"] if r[2] == 2},
             "actor": {(r[0], r[5]) for r in stages["actor_recommendations"]}}
    expected = set()
    for name, offers in lists.items():
        offers = {o for o in offers if o[0] in reached}
        hits = offers & later
        expected.add((name, len({c for c, _ in offers}), len(offers), len(hits), len({c for c, _ in hits}),
                      len(hits) / len(offers) if offers else None))
    assert set(map(tuple, campaign_backtest(spark, path).collect())) == expected


def test_backtest_of_an_empty_campaign(spark, data_root):
    rows = campaign_backtest(spark, os.path.join(data_root, "sf0.001"), "2000-01-01 00:00:00").collect()
    assert {tuple(r) for r in rows} == {(name, 0, 0, 0, 0, None) for name in ("category 1", "category 2", "actor")}


def test_later_rentals_change_no_lapse_score(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    scores = lambda folder: {r.customer_id: r.lapse_score for r in customer_lapse_risk(spark, folder).collect()}
    assert scores(path) == pytest.approx(scores(_until(path, dt.datetime(2025, 10, 1))))


def test_nothing_to_learn_from(spark):
    assert fit(spark.createDataFrame([], "lapsed boolean")) == [("always", 0.0)]
