"""Small rental tables built in the tests (all names, ids and dates are made up)."""

from __future__ import annotations

import datetime as dt

from reelsight.sources.tables import SCHEMAS, Tables


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def make_tables(spark, rentals, films, cast=(), actors=(), extra_links=()):
    """Tables from plain lists.

    rentals: (rental_id, customer_id, film_id, rental_date); each film has one copy
    whose inventory_id is 10 * film_id. films: (film_id, title, category_name).
    cast: (film_id, actor_id). actors: (actor_id, first_name, last_name).
    extra_links: further (film_id, category_name) links.
    """
    names = sorted({c for _, _, c in films} | {c for _, c in extra_links})
    cat_id = {n: i + 1 for i, n in enumerate(names)}
    s = SCHEMAS
    rental = [_row(s["rental"], rental_id=r, customer_id=c, inventory_id=None if f is None else 10 * f,
                   rental_date=d, last_update=ts(900)) for r, c, f, d in rentals]
    inventory = [_row(s["inventory"], inventory_id=10 * f, film_id=f, store_id=1, last_update=ts(0))
                 for f, _, _ in films]
    film = [_row(s["film"], film_id=f, title=t, language_id=1, rental_duration=3, last_update=ts(0),
                 fulltext="") for f, t, _ in films]
    links = [_row(s["film_category"], film_id=f, category_id=cat_id[c], last_update=ts(0))
             for f, _, c in films] + [
        _row(s["film_category"], film_id=f, category_id=cat_id[c], last_update=ts(0))
        for f, c in extra_links]
    category = [_row(s["category"], category_id=i, name=n, last_update=ts(0)) for n, i in cat_id.items()]
    film_actor = [_row(s["film_actor"], actor_id=a, film_id=f, last_update=ts(0)) for f, a in cast]
    actor = [_row(s["actor"], actor_id=a, first_name=fn, last_name=ln, last_update=ts(0))
             for a, fn, ln in actors]
    frames = {
        "rental": spark.createDataFrame(rental, s["rental"]),
        "inventory": spark.createDataFrame(inventory, s["inventory"]),
        "film": spark.createDataFrame(film, s["film"]),
        "film_category": spark.createDataFrame(links, s["film_category"]),
        "category": spark.createDataFrame(category, s["category"]),
        "film_actor": spark.createDataFrame(film_actor, s["film_actor"]),
        "actor": spark.createDataFrame(actor, s["actor"]),
    }
    return Tables(spark, None, frames)
