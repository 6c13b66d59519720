"""Jobs that write tables: merge, streams, typed load, file round trips, sketches, ALS."""

import os
import random

import pytest
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reelsight.plans import approx, kpis, profile
from reelsight.plans.campaign import CampaignStages
from reelsight.sources import files
from reelsight.sources.loading import load_tables
from reelsight.sources.tables import SCHEMAS, Tables, table_path
from tests.fixtures import ts


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_rentals(data_dir: str, parts: int) -> list:
    table = pq.read_table(table_path(data_dir, "rental"))
    # Newest exports first, so older exports of a rental arrive late.
    table = table.sort_by([("last_update", "descending")])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def test_load_quarantines_broken_rows(spark, data_root):
    src, out = _scratch(), _scratch()
    s = SCHEMAS["film"]
    base = dict(film_id=1, title="OK", language_id=1, rental_duration=3, rental_rate=Decimal("2.99"),
                last_update=ts(0), fulltext="", rating="PG")
    # Made-up films: one good, one without title, one with an over-long rating.
    rows = [base, {**base, "film_id": 2, "title": None}, {**base, "film_id": 3, "rating": "NC-17X"}]
    spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s) \
        .coalesce(1).write.parquet(f"{src}/film.parquet")
    report = load_tables(spark, src, out, ["film"]).first().asDict()
    assert report == {"table_name": "film", "rows_read": 3, "rows_loaded": 1, "rows_rejected": 2}
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["rating longer than 5", "title is null"]
    load_tables(spark, src, out, ["film"])
    assert spark.read.parquet(f"{out}/typed/film").count() == 1


def test_csv_and_json_round_trip(spark):
    out = _scratch()
    # Made-up names with padding, quotes, commas, accents and NULLs.
    rows = [(1, "ANN ", "O'NEIL, JR", ts(1, 3)), (2, " É", 'SAYS "HI"', None), (3, None, "", ts(2))]
    df = spark.createDataFrame(rows, SCHEMAS["actor"])
    files.csv_sink(df, f"{out}/csv")
    # In these files an empty field is NULL, so an empty string reads back as NULL.
    as_csv = df.withColumn("last_name", F.when(F.col("last_name") != "", F.col("last_name")))
    assert _bag(files.csv_source(spark, f"{out}/csv", SCHEMAS["actor"])) == _bag(as_csv)
    files.json_sink(df, f"{out}/json")
    assert _bag(files.json_source(spark, f"{out}/json", SCHEMAS["actor"])) == _bag(df)
    with open(f"{out}/array.json", "w") as fh:
        fh.write('[{"actor_id": 5, "first_name": "AL", "last_name": "BO", '
                 '"last_update": "2024-01-02T00:00:00"},\n {"actor_id": 6, "first_name": null}]')
    got = files.json_source(spark, f"{out}/array.json", SCHEMAS["actor"], array_file=True)
    assert sorted(r.actor_id for r in got.collect()) == [5, 6]


def test_json_array_with_zoned_timestamps(spark):
    path = f"{_scratch()}/staff.json"
    with open(path, "w") as fh:  # a made-up clerk
        fh.write('[{"staff_id": 1, "active": true, "email": null, "last_update": "2020-01-02T03:04:05.000Z"},\n'
                 ' {"staff_id": 2, "active": false, "last_update": "2020-01-02T03:04:05+02:00"}]')
    got = files.json_source(spark, path, SCHEMAS["staff"], array_file=True).orderBy("staff_id").collect()
    assert [(r.active, r.email, r.last_update.isoformat()) for r in got] == [
        (True, None, "2020-01-02T03:04:05"), (False, None, "2020-01-02T01:04:05")]


def test_sketches_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = approx.approx_campaign_reach(spark, d).first()[0]
    exact = kpis.kpi_campaign_reach(spark, d).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    e = {r[0]: r[1] for r in approx.approx_key_cardinality_compare(spark, d).collect()}
    x = {r[0]: r[1] for r in profile.key_cardinality_compare(spark, d).collect()}
    assert all(abs(e[k] - x[k]) <= 0.05 * x[k] for k in x)
    s = CampaignStages(Tables(spark, d))
    vals = sorted(r["total_percentage"] for r in s.second_category_insights.where(
        F.col("total_percentage").isNotNull()).collect())
    med = approx.approx_median_second_share(spark, d).first()[0]
    n = len(vals)
    assert sum(v < med for v in vals) <= 0.51 * n and sum(v > med for v in vals) <= 0.51 * n
    reach = {r[0]: r[1] for r in approx.approx_category_reach(spark, d).collect()}
    renters = Counter(r.category_name for r in s.category_counts.collect() if r.customer_id is not None)
    assert reach.keys() == renters.keys() and all(abs(reach[k] - renters[k]) <= 0.05 * renters[k] for k in renters)
    counts = [r.rental_count for r in s.top_actor_counts.collect()]
    p80 = approx.approx_actor_count_p80(spark, d).first()[0]
    assert sum(v < p80 for v in counts) <= 0.81 * len(counts) and sum(v > p80 for v in counts) <= 0.21 * len(counts)
    a = {(r[0], r[1]): r[4] for r in approx.approx_top_category_percentile(spark, d).collect()}
    x = {(r[0], r[1]): r[4] for r in s.top_category_percentile.collect()}
    assert a.keys() == x.keys() and all(abs(a[k] - x[k]) <= 2 and 1 <= a[k] <= 100 for k in x)
    joint = Counter(r.film_id for r in s.complete_joint_dataset.collect())
    total = sum(joint.values())
    popular = {r.film_id: r.estimated_rentals for r in approx.approx_popular_films(spark, d).collect()}
    assert {f for f, c in joint.items() if c >= 0.001 * total} <= set(popular)
    assert all(joint[f] >= 0.0005 * total and abs(v - joint[f]) <= 0.01 * joint[f]
               for f, v in popular.items())


def test_rerun_keeps_earlier_results_readable(spark, data_root):
    from reelsight.plans import campaign_queries
    d = os.path.join(data_root, "sf0.001")
    first = campaign_queries.campaign_build(spark, d)
    second = campaign_queries.campaign_build(spark, d)
    assert _bag(first) == _bag(second)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from reelsight.session import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
