"""Typed loading of the raw tables with constraint checks and a quarantine.

Each table is scanned with its declared schema. A row breaks the declared
constraints when a required column is NULL or a string is longer than its
declared limit (in characters). Good rows are written unchanged, repeats
included, as one typed table per input table; broken rows go to one
quarantine table, partitioned by table name, with the reason and the row as
JSON. Outputs are overwritten, so a rerun gives the same result.

Checks are plain column expressions evaluated during the scan; nothing is
cached or collected, and the report counts come from the written tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.sources.tables import SCHEMAS, read_table

# Required (NOT NULL) columns per table; tables not listed require their first column.
REQUIRED: dict[str, list[str]] = {
    "film": ["film_id", "title", "language_id", "rental_duration", "rental_rate",
             "last_update", "fulltext"],
    "film_category": ["film_id", "category_id", "last_update"],
    "category": ["category_id", "name", "last_update"],
    "film_actor": ["actor_id", "film_id", "last_update"],
    "actor": ["actor_id", "first_name", "last_name", "last_update"],
}

# Declared maximum string lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "film": {"title": 255, "rating": 5},
    "category": {"name": 25},
    "actor": {"first_name": 45, "last_name": 45},
}

LOADED_TABLES = ["rental", "payment", "inventory", "film", "film_category", "category",
                 "film_actor", "actor", "language", "store", "staff"]


def required_columns(table: str) -> list[str]:
    return REQUIRED.get(table, [SCHEMAS[table].fieldNames()[0]])


def rejection_reason(table: str) -> Column:
    """NULL for a good row, else the broken constraints joined by '; '."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required_columns(table)]
    checks += [F.when(F.length(c) > n, F.lit(f"{c} longer than {n}"))
               for c, n in MAX_LENGTH.get(table, {}).items()]
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != "", reason)


def check_rows(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("_reason", rejection_reason(table))


def load_table(spark: SparkSession, data_dir: str, out_dir: str, name: str) -> DataFrame:
    """Write one typed table and its quarantined rows; return its one-row load report."""
    out = out_dir.rstrip("/")
    checked = check_rows(read_table(spark, data_dir, name), name)
    typed_path = f"{out}/typed/{name}"
    quarantine_path = f"{out}/quarantine/table_name={name}"
    (checked.where(F.col("_reason").isNull()).drop("_reason")
     .write.mode("overwrite").parquet(typed_path))
    cols = [c for c in checked.columns if c != "_reason"]
    (checked.where(F.col("_reason").isNotNull())
     .select(F.col("_reason").alias("reason"),
             F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"))
     .write.mode("overwrite").parquet(quarantine_path))
    # One aggregate over the three row sets, each tagged with what it is.
    kinds = (read_table(spark, data_dir, name).select(F.lit("read").alias("_kind"))
             .unionByName(spark.read.parquet(typed_path).select(F.lit("loaded").alias("_kind")))
             .unionByName(spark.read.parquet(quarantine_path)
                          .select(F.lit("rejected").alias("_kind"))))
    return kinds.agg(
        F.count_if(F.col("_kind") == "read").alias("rows_read"),
        F.count_if(F.col("_kind") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("_kind") == "rejected").alias("rows_rejected"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")


def load_tables(spark: SparkSession, data_dir: str, out_dir: str,
                tables: list[str] | None = None) -> DataFrame:
    """Write typed tables and the quarantine under ``out_dir``; return the load report.

    Tables load as concurrent jobs; each table's writes are independent.
    """
    names = tables or LOADED_TABLES
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        reports = list(pool.map(lambda n: load_table(spark, data_dir, out_dir, n), names))
    return reduce(DataFrame.unionByName, reports)
