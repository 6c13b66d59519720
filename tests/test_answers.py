"""Campaign questions and relational building blocks against calculations in plain Python."""

import json
import os
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest

from reelsight.plans import building_blocks, campaign_queries, kpis
from tests.direct import answers, between, campaign, collected

answers, campaign = cache(answers), cache(campaign)


def plain(rows):
    """Rows whose numbers compare equal whatever their type and last digits."""
    return [tuple(v if v is None or isinstance(v, str) else round(float(v), 9) for v in row) for row in rows]


@pytest.mark.parametrize("name", kpis.KPIS)
def test_question(spark, data_root, name):
    path = os.path.join(data_root, "sf0.001")
    assert plain(getattr(kpis, name)(spark, path).collect()) == plain(answers(path)[name])


def test_report_answers_every_question(spark, folder):
    found = defaultdict(list)
    for kpi, answer in kpis.campaign_kpi_report(spark, folder).collect():
        found[kpi].append(tuple(json.loads(answer).values()))
    expected = {name: [tuple(v for v in row if v is not None) for row in rows] for name, rows in answers(folder).items() if name in kpis.KPIS and rows}
    assert {name: plain(rows) for name, rows in found.items()} == {name: plain(rows) for name, rows in expected.items()}


def test_preview(spark, folder):
    assert list(map(tuple, campaign_queries.campaign_preview(spark, folder).collect())) == answers(folder)["campaign_preview"]


def blocks(folder):
    stage = {name: list(rows.elements()) for name, rows in campaign(folder).items()}
    binary = lambda text: text.encode()
    customers = defaultdict(list)
    for c, k, n, _ in stage["category_counts"]:
        customers[c].append((k, n))
    firsts, seconds = defaultdict(list), defaultdict(list)
    for c, k, _, rank in stage["top_categories"]:
        (firsts if rank == 1 else seconds)[c].append(k)
    pairs = Counter((a, b) for c in firsts if c is not None for a in firsts[c] for b in seconds[c])
    watched = defaultdict(list)
    for c, _, title, date, _ in stage["complete_joint_dataset"]:
        watched[c].append((date, title))
    kinds = Counter()
    for _, k, n, _ in stage["category_counts"]:
        kinds[k] += n
    roles = defaultdict(list)
    for f, a, title, n in stage["actor_film_counts"]:
        roles[a].append((-n, title, f))
    shares = [r[3] for r in stage["second_category_insights"] if r[3] is not None]
    of_film = Counter(r[0] for r in stage["film_counts"])
    null_first = lambda c: (c is not None, c or 0)
    return {
        "stage_replace": stage["total_counts"], "typed_insert_sink": stage["top_categories"],
        "mirrored_self_join": [(a, b, n, pairs[b, a]) for (a, b), n in pairs.items() if pairs[b, a]],
        "group_max": [(c, max((d for d, _ in own if d), default=None), max((t for _, t in own), key=binary)) for c, own in watched.items()],
        "conditional_pivot": [(c, max(firsts[c], key=binary, default=None), max(seconds.get(c, []), key=binary, default=None)) for c in firsts],
        "dense_rank": [(c, k, i + 1) for c, own in customers.items() for i, (k, _) in enumerate(sorted(own, key=lambda r: (-r[1], binary(r[0]))))],
        "rank_over_aggregate": [(k, n, 1 + sum(m > n for m in kinds.values())) for k, n in kinds.items()],
        "percent_rank": [(c, k, sum(m > n for _, m in own) / max(len(own) - 1, 1)) for c, own in customers.items() for k, n in own],
        "cume_dist": [(c, k, sum(m <= n for _, m in own) / len(own)) for c, own in customers.items() for k, n in own],
        "partition_count": [(f, k, of_film[f]) for f, _, k, _ in stage["film_counts"]],
        "window_percentile": [(c, k, p, between(shares, Fraction(1, 2))) for c, k, _, p in stage["second_category_insights"]],
        "order_by": sorted(stage["category_counts"], key=lambda r: (-r[2], null_first(r[0]), binary(r[1]))),
        "top_n": sorted(stage["total_counts"], key=lambda r: (-r[1], null_first(r[0])))[:10],
        "top_k_per_group": [(f, a, title, -n, rank) for a, own in roles.items() for n, title, f in own
                            if (rank := 1 + len({(m, t) for m, t, _ in own if (m, binary(t)) < (n, binary(title))})) <= 3],
    }


BLOCKS = ["stage_replace", "typed_insert_sink", "mirrored_self_join", "group_max", "conditional_pivot", "dense_rank", "rank_over_aggregate",
          "percent_rank", "cume_dist", "partition_count", "window_percentile", "order_by", "top_n", "top_k_per_group"]
blocks = cache(blocks)


@pytest.mark.parametrize("name", BLOCKS)
def test_building_block(spark, folder, name):
    found = getattr(building_blocks, name)(spark, folder)
    if name in ("order_by", "top_n"):
        assert list(map(tuple, found.collect())) == blocks(folder)[name]
    else:
        assert collected(found) == Counter(blocks(folder)[name])
