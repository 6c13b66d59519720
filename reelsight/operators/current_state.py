"""Reduce a log of exports to the current state: the latest export per key.

``max_by`` is a partially aggregated function, so the reduction runs as a
map-side combine followed by one shuffle on the key; a key exported many
times never gathers all its rows in one task. Rows equal in (key, version)
are copies, so which of them wins does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key (NULL is a key value of its own): the row with the greatest ``version``.

    NULLs in the chosen row stay NULL; nothing is filled in from older rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns or df.columns)
    payload = [c for c in cols if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version)).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])
