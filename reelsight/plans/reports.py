"""Sales and staff reports.

Payments point at rentals by ``rental_id``; a rental may have been exported
several times, so each rental first takes its latest export (its current
copy). Joining payments to every export would count a payment once per
export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.operators.current_state import latest_per_key
from reelsight.sources.tables import Tables


def current_copy(t: Tables) -> DataFrame:
    """rental_id -> inventory_id of the rental's latest export."""
    return latest_per_key(t.rental.select("rental_id", "inventory_id", "last_update"),
                          "rental_id", "last_update", ["rental_id", "inventory_id"])


def paid_copies(t: Tables) -> DataFrame:
    """(inventory_id, amount) of every payment whose rental is known."""
    pay = t.payment.select("rental_id", "amount")
    return pay.join(current_copy(t), "rental_id").select("inventory_id", "amount")


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment totals per film category, largest first."""
    t = Tables(spark, data_dir)
    inv = t.inventory.select("inventory_id", "film_id")
    links = t.film_category.select("film_id", "category_id")
    cats = t.category.select("category_id", F.col("name").alias("category"))
    # Copy -> category first; payments then meet it once, on the copy id.
    copy_category = inv.join(links, "film_id").join(F.broadcast(cats), "category_id")
    sales = (paid_copies(t).join(copy_category, "inventory_id")
             .groupBy("category").agg(F.sum("amount").cast("decimal(15,2)").alias("total_sales")))
    return sales.orderBy(F.col("total_sales").desc(), F.col("category").asc())


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment totals per store, with its location and manager."""
    t = Tables(spark, data_dir)
    inv = t.inventory.select("inventory_id", "store_id")
    per_store = (paid_copies(t).join(inv, "inventory_id")
                 .groupBy("store_id").agg(F.sum("amount").cast("decimal(15,2)").alias("total_sales")))
    staff = t.staff.select(F.col("staff_id").alias("manager_staff_id"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"))
    stores = (t.store.join(staff, "manager_staff_id", "left")
              .select("store_id", F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
                      "manager"))
    return (per_store.join(stores, "store_id")
            .select("store_id", "store", "manager", "total_sales")
            .orderBy(F.col("total_sales").desc(), F.col("store_id").asc()))


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per staff member with the city and country of their store."""
    t = Tables(spark, data_dir)
    stores = t.store.select("store_id", "city", "country")
    return (t.staff.join(stores, "store_id", "left")
            .select(F.col("staff_id").alias("id"),
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "city", "country", F.col("store_id").alias("sid")))
