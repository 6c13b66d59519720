"""How many copies of a film a store needs, and how busy its clerks are."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsight.plans.customers import current_rentals
from reelsight.sources.tables import Tables


def time_out(rentals: DataFrame) -> DataFrame:
    """``rentals`` (inventory_id, rental_date, return_date) with ``back``, the time from which the copy was in the store again.

    A copy that was never returned is back when it is next lent, and NULL stands for not at all.
    """
    later = F.expr("min(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date DESC "
                   "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)")
    return rentals.withColumn("back", F.coalesce("return_date", later)).where("back IS NULL OR back > rental_date")


def busiest_moments(out: DataFrame, group: list[str], last_day: str) -> DataFrame:
    """(group, level, days): on how many days the most copies that were out at one moment were exactly ``level``.

    ``out``: one row for each time a copy was out, from ``rental_date`` until just before ``back``. Every copy that
    leaves adds one and every return takes one away. The running sum has two steps, so that no task sorts
    more than one day of a group: first within each day, then over the days, of which the calendar has few.
    Days on which nothing changed keep the level of the day before. Days without a copy out are left out.
    """
    changes = (out.select(*group, F.explode(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                                                    F.struct(F.col("back").alias("at"), F.lit(-1).alias("change")))).alias("e"))
               .select(*group, "e.at", "e.change").where(F.to_date("at") <= F.lit(last_day).cast("date"))
               .groupBy(*group, "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    within = F.sum("change").over(Window.partitionBy(*group, "day").orderBy("at"))
    # The level of the day before still holds for a moment, unless the first change is at midnight.
    days = (changes.withColumn("level", within).groupBy(*group, "day")
            .agg(F.sum("change").alias("change"),
                 F.greatest(F.max("level"), F.when(F.min("at") > F.col("day").cast("timestamp_ntz"), 0)).alias("peak")))
    along = Window.partitionBy(*group).orderBy("day")
    after = F.sum("change").over(along)
    quiet = F.datediff(F.coalesce(F.lead("day").over(along), F.date_add(F.lit(last_day).cast("date"), 1)), "day") - 1
    levels = days.withColumns({"after": after, "quiet": quiet}).select(*group, F.explode(F.array(
        F.struct((F.col("after") - F.col("change") + F.col("peak")).alias("level"), F.lit(1).alias("days")),
        F.struct(F.col("after").alias("level"), F.col("quiet").alias("days")))).alias("l"))
    return (levels.select(*group, "l.*").where("level > 0 AND days > 0")
            .groupBy(*group, "level").agg(F.sum("days").alias("days")))


def store_copy_demand(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """How many copies of each film a store needs, so that all of them are out on at most 5% of the days.

    days_all_out counts the days with a moment at which every copy the store has was out.
    """
    tables = Tables(spark, data_dir)
    rentals = current_rentals(tables, "inventory_id", "rental_date", "return_date").where("rental_date IS NOT NULL")
    first, last = rentals.agg(F.min("rental_date"), F.max("rental_date")).first()
    group = ["store_id", "film_id"]
    copies = tables.inventory.select("inventory_id", *group).dropna(subset=group)
    stock = copies.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    if first is None:
        return stock.select(*group, "copies", F.lit(0).cast("long").alias("days_all_out"), F.lit(1).cast("long").alias("copies_needed"))
    period = (last.date() - first.date()).days + 1
    out = time_out(rentals.join(copies, "inventory_id"))
    levels = busiest_moments(out, group, last.date().isoformat())
    # Days with at least this level: a film has few of them.
    at_least = F.sum("days").over(Window.partitionBy(*group).orderBy(F.desc("level")))
    too_many = F.col("at_least") > F.lit(Decimal(str(share)) * period)
    found = (levels.withColumn("at_least", at_least).join(stock, group, "right").groupBy(*group, "copies")
             .agg(F.max(F.when(F.col("level") >= F.col("copies"), F.col("at_least"))).alias("days_all_out"),
                  F.max(F.when(too_many, F.col("level"))).alias("short")))
    return found.select(*group, "copies", F.coalesce("days_all_out", F.lit(0)).cast("long").alias("days_all_out"),
                        (F.coalesce("short", F.lit(0)) + 1).cast("long").alias("copies_needed"))


def staff_shift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and returns that each clerk handled, by weekday (1 is Monday) and hour."""
    rentals = current_rentals(Tables(spark, data_dir), "staff_id", "rental_date", "return_date").where("staff_id IS NOT NULL")
    events = F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("rental")),
                     F.struct(F.col("return_date").alias("at"), F.lit(0).alias("rental")))
    return (rentals.select("staff_id", F.explode(events).alias("e")).where("e.at IS NOT NULL")
            .groupBy("staff_id", (F.weekday("e.at") + 1).alias("weekday"), F.hour("e.at").alias("hour"))
            .agg(F.sum("e.rental").alias("rentals"), F.sum(1 - F.col("e.rental")).alias("returns")))
