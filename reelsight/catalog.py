"""Every job of the package by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelsight.plans import (approx, building_blocks, campaign_queries, catalogue, customers, followup, forecast,
                             kpis, lapse, learned, offers, profile, rental_state, reports, stock, timing)
from reelsight.streaming import rentals

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [campaign_queries, customers, kpis, profile, reports, rental_state, followup, lapse, stock, forecast, offers, timing,
            catalogue, approx, learned, rentals, building_blocks]


def jobs() -> dict[str, Job]:
    """Public ``fn(spark, data_dir)`` functions of the job modules, by name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None)
                    == module.__name__ and _takes_spark_and_dir(fn)):
                found.setdefault(name, fn)
    return found


def _takes_spark_and_dir(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return (code is not None and code.co_argcount >= 2
            and code.co_varnames[:2] == ("spark", "data_dir"))
