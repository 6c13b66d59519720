"""The campaign worked out row by row in plain Python, for tables that fit in memory, and helpers for such checks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq


@cache
def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def current(folder: str) -> list[dict]:
    """The newest export of each rental."""
    newest = {}
    for r in rows(f"{folder}/rental.parquet"):
        if r["rental_id"] not in newest or r["last_update"] > newest[r["rental_id"]]["last_update"]:
            newest[r["rental_id"]] = r
    return list(newest.values())


def collected(df) -> Counter:
    """The rows of a DataFrame as a bag."""
    return Counter(map(tuple, df.collect()))


def title_case(text):
    return re.sub(r"[^\W_]+", lambda run: run[0][0].upper() + run[0][1:], text.lower())


def dense(rows, key):
    """(row, dense rank by key) for each row."""
    order = {k: i + 1 for i, k in enumerate(sorted({key(r) for r in rows}))}
    return [(r, order[key(r)]) for r in rows]


def newest_first(date):
    """Sorts later dates first, and a missing date before all."""
    return (date is not None, -date.timestamp() if date else 0)


def campaign(folder: str, brand: str = "DVD Rental Co") -> dict[str, Counter]:
    """Every stage as a bag of rows."""
    def read(name, *columns):
        return list(zip(*(pq.read_table(f"{folder}/{name}.parquet", columns=[c])[c].to_pylist() for c in columns)))

    def lists(pairs):
        found = defaultdict(list)
        for key, value in pairs:
            found[key].append(value)
        return found

    film_of = {i: f for i, f in read("inventory", "inventory_id", "film_id") if f is not None}
    titles, names = dict(read("film", "film_id", "title")), dict(read("category", "category_id", "name"))
    kinds = lists((f, names[k]) for f, k in read("film_category", "film_id", "category_id") if k in names)
    people = {a: (first, last) for a, first, last in read("actor", "actor_id", "first_name", "last_name")}
    cast = lists((f, a) for f, a in read("film_actor", "film_id", "actor_id") if a in people)
    rentals = [(r, c, film_of[i], d) for r, c, i, d in read("rental", "rental_id", "customer_id", "inventory_id", "rental_date")
               if film_of.get(i) in titles]

    joint = [(c, f, titles[f], d, k) for _, c, f, d in rentals for k in kinds[f]]
    dates = lists(((c, k), d) for c, _, _, d, k in joint)
    counts = {key: (len(ds), max((d for d in ds if d), default=None)) for key, ds in dates.items()}
    of_customer = lists((c, (k, *n)) for (c, k), n in counts.items())
    total = Counter(c for c, *_ in joint)
    top = [(c, k, n, rank) for c, rows in of_customer.items()
           for (k, n, _), rank in dense(rows, lambda r: (-r[1], newest_first(r[2]))) if rank <= 2]
    in_kind = lists((k, (c, n)) for (c, k), (n, _) in counts.items())
    average = {k: sum(n for _, n in rows) // len(rows) for k, rows in in_kind.items()}
    weight = Counter(c for c, *_ in top) | Counter({None: 1})
    weight[None] = 1
    whole = {k: sum(weight[c] for c, _ in rows) for k, rows in in_kind.items()}
    at = {k: Counter() for k in in_kind}
    for k, rows in in_kind.items():
        for c, n in rows:
            at[k][n] += weight[c]
    percentile = [(c, k, n, 1, round(100 * (sum(w for m, w in at[k].items() if m > n) / (whole[k] - 1) if whole[k] > 1 else 0)) or 1)
                  for c, k, n, rank in top if rank == 1 and c is not None]
    share = lambda c, n: None if c is None else int((Decimal(100 * n) / total[c]).quantize(Decimal(1), ROUND_HALF_UP))
    first = [(c, k, n, n - average[k], p) for c, k, n, _, p in percentile]
    second = [(c, k, n, share(c, n)) for c, k, n, rank in top if rank == 2]

    popular = Counter(f for _, f, *_ in joint)
    seen = {(c, f) for c, f, *_ in joint}
    listed = lists((k, f) for f, k in {(f, k) for _, f, _, _, k in joint})
    open_to = lambda c, f, taken: c is None or (c, f) not in taken
    offers = []
    for (c, rank), own in lists(((c, rank), k) for c, k, _, rank in top).items():
        pairs = [(k, f) for k in own for f in listed[k] if open_to(c, f, seen)]
        offers += [(c, k, rank, f, titles[f], popular[f], place)
                   for (k, f), place in dense(pairs, lambda p: (-popular[p[1]], titles[p[1]])) if place <= 3]

    starring = [(r, c, f, d, a) for r, c, f, d in rentals for a in cast[f]]
    by_actor = lists(((c, a), d) for _, c, _, d, a in starring)
    liked = lists((c, (a, len(ds), max((d for d in ds if d), default=None))) for (c, a), ds in by_actor.items())
    stars = [(c, a, *people[a], n) for c, rows in liked.items()
             for (a, n, _), rank in dense(rows, lambda r: (-r[1], newest_first(r[2]), people[r[0]])) if rank == 1]
    rented = Counter(f for _, f in {(r, f) for r, _, f, _, _ in starring})
    roles = lists((a, f) for f, a in {(f, a) for _, _, f, _, a in starring})
    taken = seen | {(c, f) for c, _, _, f, *_ in offers}
    more = []
    for c, own in lists((row[0], row) for row in stars).items():
        pairs = [(row, f) for row in own for f in roles[row[1]] if open_to(c, f, taken)]
        more += [(c, row[2], row[3], row[4], titles[f], f, row[1], place)
                 for (row, f), place in dense(pairs, lambda p: (-rented[p[1]], titles[p[1]])) if place <= 3]

    def slots(rows, wanted):
        found = defaultdict(dict)
        for c, slot, title in rows:
            found[c][slot] = max(found[c].get(slot, ""), title_case(title))
        return {c: tuple(own.get(s) for s in wanted) for c, own in found.items()}

    wide = slots(((c, (rank, place), t) for c, _, rank, _, t, _, place in offers), [(r, p) for r in (1, 2) for p in (1, 2, 3)])
    wide_actor = slots(((c, place, t) for c, _, _, _, t, _, _, place in more), (1, 2, 3))
    first_text = [(c, k, f"You've watched {n} {k} films, that's {d} more than the {brand} average and puts you in the top {p}% of {k} gurus!")
                  for c, k, n, d, p in first]
    second_text = [(c, k, f"You've watched {n} {k} films making up {'' if s is None else s}% of your entire viewing history!")
                   for c, k, n, s in second]
    star_text = [(c, f"{title_case(a)} {title_case(b)}", f"You've watched {n} films featuring {title_case(a)} {title_case(b)}! Here are "
                  f"some other films {title_case(a)} stars in that might interest you!") for c, _, a, b, n in stars]
    seconds, actors = lists((r[0], r) for r in second_text), lists((r[0], r) for r in star_text)
    build = {(c, k, *wide[c][:3], k2, *wide[c][3:], name, *wide_actor[c], text, text2, text3)
             for c, k, text in first_text if c in wide and c in wide_actor
             for _, k2, text2 in seconds[c] for _, name, text3 in actors[c]}
    return {name: Counter(rows) for name, rows in {
        "complete_joint_dataset": joint, "category_counts": [(*key, *n) for key, n in counts.items()], "total_counts": total.items(),
        "top_categories": top, "average_category_count": average.items(), "top_category_percentile": percentile,
        "first_category_insights": first, "second_category_insights": second,
        "film_counts": [(f, titles[f], k, popular[f]) for k, films in listed.items() for f in films],
        "category_film_exclusions": seen, "category_recommendations": offers, "top_actor_counts": stars,
        "actor_film_counts": [(f, a, titles[f], rented[f]) for a, films in roles.items() for f in films],
        "actor_film_exclusions": taken, "actor_recommendations": more, "first_category_message": first_text,
        "second_category_message": second_text, "top_actor_message": star_text,
        "wide_category_recommendations": [(c, *row) for c, row in wide.items()],
        "wide_actor_recommendations": [(c, *row) for c, row in wide_actor.items()], "campaign_build": build, "final_data_asset": build,
        "actor_joint_dataset": [(c, r, d, f, titles[f], a, *people[a]) for r, c, f, d, a in starring]}.items()}


def half_up(total: int, count: int, places: int = 0):
    """total / count, halves rounded away from zero; None for no rows."""
    return (Decimal(total) / count).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if count else None


def between(values: list, share: Fraction):
    """The value at a share of the way through the sorted values, interpolated."""
    place = share * (len(values) - 1)
    low, high = sorted(values)[place.__floor__()], sorted(values)[place.__ceil__()]
    return float(low + (high - low) * (place - place.__floor__()))


def most(counts: Counter) -> list[tuple]:
    """The label with the highest count, the least one in binary order if tied."""
    return [min(((label, n) for label, n in counts.items()), key=lambda row: (-row[1], row[0].encode()))] if counts else []


def answers(folder: str) -> dict[str, list[tuple]]:
    """The rows of each campaign question, from the stages above."""
    stages = {name: list(rows.elements()) for name, rows in campaign(folder).items()}
    offered = [r[4] for r in stages["category_recommendations"]] + [r[4] for r in stages["actor_recommendations"]]
    first, stars, built = stages["first_category_insights"], stages["top_actor_counts"], stages["campaign_build"]
    reach = Counter(k for _, k in {(c, k) for c, k, *_ in first})
    percentiles = Counter(r[4] for r in first)
    known = sorted(percentiles)
    pairs = Counter((r[1], r[5]) for r in built)
    names = Counter()
    for _, _, a, b, n in stars:
        names[f"{title_case(a)} {title_case(b)}"] += n
    films = sum(r["film_id"] is not None for r in rows(f"{folder}/film.parquet"))
    totals = [n for _, n in stages["total_counts"]]
    return {
        "kpi_most_recommended": most(Counter(offered)), "kpi_campaign_reach": [(len({r[0] for r in built}),)],
        "kpi_catalog_coverage": [(half_up(100 * len(set(offered)), films),)], "kpi_top_category": most(reach),
        "kpi_nth_category": [(k,) for k, n in reach.items() if sum(m > n for m in reach.values()) == 3],
        "kpi_average_percentile": [(half_up(sum(r[4] for r in first), len(first), 2),)],
        "kpi_percentile_distribution": [(p, percentiles[p], round(100 * (i + 1) / len(known))) for i, p in enumerate(known[:5])],
        "kpi_median_second_share": [(between([r[3] for r in stages["second_category_insights"] if r[3] is not None], Fraction(1, 2)),)],
        "kpi_actor_count_p80": [(between([r[4] for r in stars], Fraction(4, 5)),)],
        "kpi_average_rentals": [(half_up(sum(totals), len(totals)),)],
        "kpi_ordered_pair": most(Counter(f"{r[1]} and {r[5]}" for r in built)), "kpi_top_actor": most(names),
        "kpi_average_actor_count": [(half_up(sum(r[4] for r in stars), len(stars)),)],
        "kpi_unordered_pair": most(Counter({f"{a} and {b} | {b} and {a}": n + pairs[b, a] for (a, b), n in pairs.items() if pairs[b, a]})),
        "campaign_preview": sorted(((r[0], r[15]) for r in built), key=lambda r: (r[0], r[1].encode()))[:5],
    }
