"""Offers from limited stock against a store that serves its customers one by one."""

from collections import Counter, defaultdict

from reelsight.plans.offers import stocked_film_offers
from tests.direct import campaign, collected, rows


def test_offers_from_stock(spark, folder):
    stage = campaign(folder)
    store_of = {r["inventory_id"]: r["store_id"] for r in rows(f"{folder}/inventory.parquet") if r["store_id"] is not None}
    visits = defaultdict(Counter)
    for r in rows(f"{folder}/rental.parquet"):
        if r["customer_id"] is not None and r["inventory_id"] in store_of:
            visits[r["customer_id"]][store_of[r["inventory_id"]]] += 1
    copies = Counter((r["store_id"], r["film_id"]) for r in rows(f"{folder}/inventory.parquet") if r["store_id"] is not None)
    first = defaultdict(set)
    for customer, kind, _, rank in stage["top_categories"]:
        if rank == 1 and customer is not None:
            first[customer].add(kind)
    taken = set(stage["category_film_exclusions"])
    totals = {c: n for c, n in stage["total_counts"]}
    films = sorted(stage["film_counts"], key=lambda f: (-f[3], f[1].encode(), f[0]))
    expected = []
    for turn in (1, 2, 3):
        for customer in sorted(first, key=lambda c: (-totals[c], c)):
            store = min(visits[customer], key=lambda s: (-visits[customer][s], s), default=None)
            for film, title, kind, _ in films:
                if kind in first[customer] and copies[store, film] > 0 and (customer, film) not in taken:
                    copies[store, film] -= 1
                    taken.add((customer, film))
                    expected.append((customer, turn, store, film, title))
                    break
    assert expected and collected(stocked_film_offers(spark, folder)) == Counter(expected)
