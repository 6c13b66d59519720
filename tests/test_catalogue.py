"""Titles, actors and film sequences against calculations in plain Python. Texts and rentals in lists are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelsight.plans import catalogue
from tests.direct import collected, current, rows
from tests.fixtures import make_tables, ts


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) - len(a) == 1 else False
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) < 2 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_near_texts_equal_all_pairs(spark):
    draw = random.Random(1)
    texts = sorted({"".join(draw.choices("abé", k=draw.randint(0, 6))) for _ in range(400)})
    found = catalogue.near_texts(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    expected = {(a, b) for a, b in combinations(sorted(texts, key=str.encode), 2) if one_error(a, b)}
    assert collected(found) == Counter(expected)


def test_many_texts_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "TEXTS_PER_TASK", 100)
    texts = spark.range(2000).selectExpr("CAST(id % 1900 AS string) AS t")
    parts = Counter(r.part for r in catalogue.dealt_texts(texts, "t").selectExpr("spark_partition_id() AS part").collect())
    assert sum(parts.values()) == 1900 and max(parts.values()) <= 200


def test_mistyped_titles(spark, folder):
    films = Counter(r["title"] for r in rows(f"{folder}/film.parquet"))
    plain = {t: t.strip(" ").lower() for t in films}
    expected = [(a, b, films[a], films[b]) for a, b in combinations(sorted(films, key=str.encode), 2) if one_error(plain[a], plain[b])]
    assert collected(catalogue.mistyped_film_titles(spark, folder)) == Counter(expected)


def test_network_rank_solves_its_equations(spark, folder):
    read = lambda name, *columns: [tuple(r[c] for c in columns) for r in rows(f"{folder}/{name}.parquet")]
    films, names = {f for f, in read("film", "film_id")}, {a: (x, y) for a, x, y in read("actor", "actor_id", "first_name", "last_name")}
    casts = defaultdict(set)
    for film, actor in read("film_actor", "film_id", "actor_id"):
        if film in films and actor in names:
            casts[film].add(actor)
    shared = Counter(pair for cast in casts.values() for a, b in combinations(cast, 2) for pair in ((a, b), (b, a)))
    ids = sorted({a for a, _ in shared})
    weights = np.array([[shared[a, b] for b in ids] for a in ids], dtype=float)
    scores = np.linalg.solve(np.eye(len(ids)) - 0.85 * weights / weights.sum(axis=0), np.full(len(ids), 0.15 / len(ids)))
    found = {r.actor_id: r for r in catalogue.actor_network_rank(spark, folder).collect()}
    assert sorted(found) == ids and abs(sum(r.score for r in found.values()) - 1) < 1e-6
    for actor, score, links in zip(ids, scores, weights):
        assert tuple(found[actor])[1:4] == (*names[actor], (links > 0).sum())
        assert found[actor].score == pytest.approx(score, rel=1e-5)


def test_frequent_sequences(spark, folder):
    film_of = {r["inventory_id"]: r["film_id"] for r in rows(f"{folder}/inventory.parquet")}
    films = {r["film_id"] for r in rows(f"{folder}/film.parquet")}
    days = defaultdict(lambda: defaultdict(set))
    customers = set()
    for r in current(folder):
        film = film_of.get(r["inventory_id"])
        if film in films and r["customer_id"] is not None and r["rental_date"]:
            days[film][r["customer_id"]].add(r["rental_date"].date())
            customers.add(r["customer_id"])
    share, expected = 0.4 if "sf" in folder else 0.2, []
    popular = [f for f, own in days.items() if len(own) >= share * len(customers)]
    todo = [((f,), {c: min(d) for c, d in days[f].items()}) for f in popular]
    while todo:
        longer = []
        for sequence, ends in todo:
            for film in popular:
                after = {c: min(later) for c, end in ends.items() if (later := [d for d in days[film].get(c, ()) if d > end])}
                if len(after) >= share * len(customers):
                    longer.append(((*sequence, film), after))
        expected += [(sequence, len(ends)) for sequence, ends in longer]
        todo = longer
    found = catalogue.frequent_film_sequences(spark, folder, share).collect()
    assert expected and Counter((tuple(r.film_ids), r.customers) for r in found) == Counter(expected)


def test_repeated_films_in_sequences(spark, tmp_path):
    """Every customer rents film 1, then 1 and 2 on one day, then 1 again."""
    rentals = [(10 * c + k, c, f, ts(d)) for c in range(5) for k, (f, d) in enumerate([(1, 1), (1, 2), (2, 2), (1, 3)])]
    tables = make_tables(spark, rentals, [(1, "A", "Noir"), (2, "B", "Noir")])
    for name in ("rental", "inventory", "film"):
        tables.get(name).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    found = {tuple(r.film_ids) for r in catalogue.frequent_film_sequences(spark, str(tmp_path), 1.0).collect()}
    assert found == {(1, 1), (1, 2), (2, 1), (1, 1, 1), (1, 2, 1)}
