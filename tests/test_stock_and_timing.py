"""Jobs on stock, waiting times and what was known when, against calculations in plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from reelsight.operators.selection import values_at
from reelsight.plans import stock, timing
from reelsight.sources.tables import Tables
from tests.direct import collected, current, rows
from tests.fixtures import ts

DAY = dt.timedelta(days=1)


def plain_demand(rentals, copies, share=0.05):
    """rentals: (copy, out, back); copies: {copy: group}."""
    rentals = [r for r in rentals if r[1]]
    first, last = min(r[1] for r in rentals).date(), max(r[1] for r in rentals).date()
    period = (last - first).days + 1
    lent = defaultdict(set)
    for copy, out, _ in rentals:
        lent[copy].add(out)
    spans = defaultdict(list)
    for copy, out, back in rentals:
        back = back or min((o for o in lent[copy] if o > out), default=dt.datetime.max)
        if copy in copies and back > out:
            spans[copies[copy]].append((out, back))
    for group, stock_size in Counter(copies.values()).items():
        peaks = []
        for k in range(period):
            start = dt.datetime.combine(first + k * DAY, dt.time())
            own = [s for s in spans[group] if s[0] < start + DAY and s[1] > start]
            moments = {max(start, s[0]) for s in own}
            peaks.append(max((sum(a <= m < b for a, b in own) for m in moments), default=0))
        full = lambda n: sum(p >= n for p in peaks)
        needed = next(n for n in range(1, len(rentals) + 2) if full(n) <= share * period)
        yield *group, stock_size, full(stock_size), needed


def test_copy_demand(spark, folder):
    copies = {r["inventory_id"]: (r["store_id"], r["film_id"]) for r in rows(f"{folder}/inventory.parquet")
              if r["store_id"] is not None and r["film_id"] is not None}
    rentals = [(r["inventory_id"], r["rental_date"], r["return_date"]) for r in current(folder)]
    assert collected(stock.store_copy_demand(spark, folder)) == Counter(plain_demand(rentals, copies))


def test_busiest_moments_at_the_edges_of_days(spark):
    # Made-up rentals of one film: back at midnight, out at midnight, out and back at once, never back.
    out = [(1, ts(0, 5), ts(2)), (1, ts(2), ts(2, 3)), (1, ts(2, 3), ts(2, 4)), (1, ts(4), None), (1, ts(5, 1), ts(9))]
    table = spark.createDataFrame(out, "film_id int, rental_date timestamp_ntz, back timestamp_ntz")
    found = stock.busiest_moments(table, ["film_id"], ts(6).date().isoformat())
    # Days 0, 1, 2 and 4 have one copy out at a time, days 5 and 6 two.
    assert collected(found) == Counter([(1, 1, 4), (1, 2, 2)])


def test_shift_load(spark, folder):
    counts = defaultdict(lambda: [0, 0])
    for r in current(folder):
        for k, at in enumerate((r["rental_date"], r["return_date"])):
            if r["staff_id"] is not None and at:
                counts[r["staff_id"], at.isoweekday(), at.hour][k] += 1
    assert collected(stock.staff_shift_load(spark, folder)) == Counter((*key, *n) for key, n in counts.items())


def test_rental_known_at_payment(spark, folder):
    exports = defaultdict(list)
    for r in rows(f"{folder}/rental.parquet"):
        exports[r["rental_id"]].append((r["last_update"], r["return_date"]))
    expected = set()
    for p in rows(f"{folder}/payment.parquet"):
        known = [e for e in exports[p["rental_id"]] if e[0] <= p["payment_date"]] if p["rental_id"] is not None else []
        expected.add((p["payment_id"], p["rental_id"], p["payment_date"], p["amount"], *max(known, default=(None, None), key=lambda e: e[0])))
    assert collected(timing.payment_known_rental(spark, folder)) == Counter(expected)


def test_time_to_next_rental(spark, folder):
    days = defaultdict(set)
    for r in current(folder):
        if r["customer_id"] is not None and r["rental_date"]:
            days[r["customer_id"]].add(r["rental_date"].date())
    last = max(max(own) for own in days.values())
    ended, opened = Counter(), Counter()
    for own in map(sorted, days.values()):
        ended.update((b - a).days for a, b in zip(own, own[1:]))
        opened[(last - own[-1]).days] += 1
    share, expected = 1.0, []
    for length in sorted(ended):
        waiting = sum(n for counts in (ended, opened) for d, n in counts.items() if d >= length)
        share *= 1 - ended[length] / waiting
        expected.append((length, waiting, ended[length], pytest.approx(share)))
    assert sorted(map(tuple, timing.time_to_next_rental(spark, folder).collect())) == expected


def test_kept_time_percentiles(spark, folder):
    kept = sorted((r["return_date"] - r["rental_date"]) / DAY for r in current(folder)
                  if r["rental_date"] and r["return_date"] and r["return_date"] >= r["rental_date"])
    expected = []
    for p in range(101):
        at, part = divmod(p * (len(kept) - 1), 100)
        expected.append((p, pytest.approx(kept[at] + (part and (kept[at + 1] - kept[at]) * part / 100), rel=1e-12)))
    assert sorted(map(tuple, timing.kept_time_percentiles(spark, folder).collect())) == expected


def test_values_at_positions(spark):
    values = sorted([0, 0, 1, 7, 7, 7, 1 << 13, (1 << 13) + 1, 1 << 40, (1 << 62) + 5])
    table = spark.createDataFrame([(v,) for v in values], "v long")
    assert values_at(table, "v", range(12)) == dict(enumerate(values))
    assert values_at(table.where("v = 0"), "v", [1, 2]) == {1: 0}
    assert values_at(table.limit(0), "v", [0]) == {}


def test_reach_of_all_pairs_of_months(spark, folder):
    seen = defaultdict(set)
    for r in rows(f"{folder}/rental.parquet"):
        if r["customer_id"] is not None and r["rental_date"]:
            seen[r["rental_date"].date().replace(day=1)].add(r["customer_id"])
    expected = {}
    for first in seen:
        for last in seen:
            if first <= last:
                expected[first, last] = len(set().union(*(own for m, own in seen.items() if first <= m <= last)))
    found = {(r[0], r[1]): r[2] for r in timing.approx_reach_by_period(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())


def test_stored_days_answer_any_range(spark, folder):
    seen = {r["customer_id"] for r in rows(f"{folder}/rental.parquet") if r["customer_id"] is not None and r["rental_date"]
            and dt.date(2024, 2, 10) <= r["rental_date"].date() <= dt.date(2024, 3, 5)}
    found = timing.reach_between(timing.daily_customers(Tables(spark, folder)), "2024-02-10", "2024-03-05").first()[0]
    assert abs(found - len(seen)) <= 0.05 * len(seen)
