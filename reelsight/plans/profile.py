"""Profiling of the campaign's join keys over a data folder.

These queries test the assumptions the campaign joins rest on: copy ids in
rentals are mostly known to inventory, film and category keys are unique,
how many copies a film has and how many films a category holds, and which
keys on either side of a join find no partner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.operators import profiling as prof
from reelsight.sources.tables import Tables


def _label(df: DataFrame, col: str, value: str) -> DataFrame:
    return df.select(F.lit(value).alias(col), *df.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_cardinality_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct copy ids in rentals against distinct copy ids in inventory."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.distinct_keys(t.rental, "inventory_id"), "table_name", "rental"),
        _label(prof.distinct_keys(t.inventory, "inventory_id"), "table_name", "inventory"),
    ])


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys have 1, 2, ... rows: rentals per copy, links per film."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.key_multiplicity(t.rental, "inventory_id"), "table_name", "rental"),
        _label(prof.key_multiplicity(t.film_category, "film_id"), "table_name", "film_category"),
    ])


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dimension key; a unique key gives the single row record_count = 1."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.key_multiplicity(t.film, "film_id"), "table_name", "film"),
        _label(prof.key_multiplicity(t.category, "category_id"), "table_name", "category"),
    ])


def distinct_child_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct copies per film and distinct films per category."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.child_distribution(t.inventory, "film_id", "inventory_id", True),
               "relation", "copies_per_film"),
        _label(prof.child_distribution(t.film_category, "category_id", "film_id", True),
               "relation", "films_per_category"),
    ])


def foreign_key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links per film, repeated links counted."""
    t = Tables(spark, data_dir)
    return prof.child_distribution(t.film_category, "film_id", "category_id", False)


def orphan_child_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct foreign keys that find no parent row."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.orphan_keys(t.rental, "inventory_id", t.inventory, "inventory_id"),
               "relation", "rental.inventory_id"),
        _label(prof.orphan_keys(t.inventory, "film_id", t.film, "film_id"),
               "relation", "inventory.film_id"),
        _label(prof.orphan_keys(t.film_category, "category_id", t.category, "category_id"),
               "relation", "film_category.category_id"),
    ])


def unused_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parent keys no child row refers to."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.orphan_keys(t.inventory, "inventory_id", t.rental, "inventory_id"),
               "relation", "inventory.inventory_id"),
        _label(prof.orphan_keys(t.film, "film_id", t.inventory, "film_id"),
               "relation", "film.film_id"),
        _label(prof.orphan_keys(t.category, "category_id", t.film_category, "category_id"),
               "relation", "category.category_id"),
    ])


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys present on both sides of a join."""
    t = Tables(spark, data_dir)
    return _union([
        _label(prof.shared_keys(t.inventory, "film_id", t.film, "film_id"),
               "relation", "inventory.film_id~film.film_id"),
        _label(prof.shared_keys(t.film_category, "category_id", t.category, "category_id"),
               "relation", "film_category.category_id~category.category_id"),
    ])


# (child table, child key, parent table, parent key) of every campaign join.
JOIN_PATHS = [
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]


def join_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of key statistics per join path of the campaign."""
    t = Tables(spark, data_dir)
    rows = []
    for child, ck, parent, pk in JOIN_PATHS:
        stats = prof.join_path_profile(t.get(child), ck, t.get(parent), pk)
        rows.append(_label(stats, "path", f"{child}.{ck} -> {parent}.{pk}"))
    return _union(rows)
