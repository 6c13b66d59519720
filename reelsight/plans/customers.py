"""What customers owe, keep overdue, take home together, and whether they come back.

All jobs count each rental once, by its newest export, and each payment once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsight.operators.current_state import latest_per_key
from reelsight.session import detach
from reelsight.sources.tables import Tables


def current_rentals(tables: Tables, *columns: str) -> DataFrame:
    """Columns of each rental's newest export."""
    return latest_per_key(tables.rental.select("rental_id", "last_update", *columns), "rental_id", "last_update")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-rental month rent again in the months after it."""
    rentals = current_rentals(Tables(spark, data_dir), "customer_id", "rental_date").dropna(subset=["customer_id", "rental_date"])
    months = rentals.groupBy("customer_id", F.trunc("rental_date", "month").alias("month")).agg(F.count(F.lit(1)))
    # At most one row for each month that a customer rented in.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") / size).alias("retention"))


def overdue_rentals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals kept past their due time, by the copy's store and the month they were due in."""
    tables = Tables(spark, data_dir)
    known_until = tables.rental.agg(F.max("last_update")).first()[0]
    copies = tables.inventory.join(tables.film.select("film_id", "rental_duration"), "film_id").select(
        "inventory_id", "store_id", "rental_duration")
    due = F.expr("rental_date + make_dt_interval(rental_duration)")
    back = F.coalesce("return_date", F.lit(known_until).cast("timestamp_ntz"))
    overdue = current_rentals(tables, "inventory_id", "rental_date", "return_date").join(copies, "inventory_id").where(back > due)
    return overdue.groupBy("store_id", F.trunc(due, "month").alias("month")).agg(
        F.count_if(F.col("return_date").isNull()).alias("still_out"), F.count("return_date").alias("returned_late"))


def customer_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's payments against the rates of the films they rented, with unpaid rentals and refunds."""
    tables = Tables(spark, data_dir)
    payments = latest_per_key(tables.payment.select("payment_id", "last_update", "customer_id", "rental_id", "amount"),
                              "payment_id", "last_update")
    settled = payments.where("amount > 0").select("rental_id", F.lit(0).alias("unpaid")).distinct()
    rates = tables.inventory.join(tables.film.select("film_id", "rental_rate"), "film_id").select("inventory_id", "rental_rate")
    rented = (current_rentals(tables, "customer_id", "inventory_id").join(rates, "inventory_id", "left").join(settled, "rental_id", "left")
              .select("customer_id", F.lit(1).alias("rentals"), F.col("rental_rate").alias("charged"), F.lit(None).alias("paid"),
                      F.coalesce("unpaid", F.lit(1)).alias("unpaid_rentals"), F.lit(0).alias("refunds")))
    paid = payments.select("customer_id", F.lit(0).alias("rentals"), F.lit(None).alias("charged"), F.col("amount").alias("paid"),
                           F.lit(0).alias("unpaid_rentals"), (F.col("amount") < 0).cast("int").alias("refunds"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(15,2)")
    return (rented.unionByName(paid).where("customer_id IS NOT NULL").groupBy("customer_id")
            .agg(F.sum("rentals").alias("rentals"), money("charged").alias("charged"), money("paid").alias("paid"),
                 F.sum("unpaid_rentals").alias("unpaid_rentals"), F.sum("refunds").alias("refunds"))
            .select("customer_id", "rentals", "charged", "paid",
                    (F.col("paid") - F.col("charged")).cast("decimal(15,2)").alias("balance"), "unpaid_rentals", "refunds"))


def film_pairs(taken: DataFrame, visit: list[str], block: int = 100) -> DataFrame:
    """(film_id, other, visits) for films of the same visit, each pair once, from distinct rows (visit, film_id).

    The films of a large visit are dealt into blocks of about ``block`` films, and each two blocks
    meet in a group of their own. So no task has to pair a whole visit.
    """
    blocks = taken.groupBy(*visit).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("film_id"), "blocks").cast("int")
    dealt = taken.join(blocks, visit).select(*visit, "film_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
    others = dealt.select(*visit, F.col("film_id").alias("other"), F.col("own").alias("met"), F.col("met").alias("own"))
    return (dealt.join(others, [*visit, "own", "met"]).where("film_id < other")
            .groupBy("film_id", "other").agg(F.count(F.lit(1)).alias("visits")))


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, the three films that most often left a store with it: same customer, store and day."""
    tables = Tables(spark, data_dir)
    copies = (tables.inventory.join(tables.film.select("film_id"), "film_id").where("store_id IS NOT NULL")
              .select("inventory_id", "store_id", "film_id"))
    visit = ["customer_id", "store_id", "day"]
    taken = (current_rentals(tables, "customer_id", "inventory_id", "rental_date").join(copies, "inventory_id")
             .select("customer_id", "store_id", F.to_date("rental_date").alias("day"), "film_id").dropna().distinct())
    # Pairs grow with what one customer carries out of one store in a day, not with the table.
    pairs = film_pairs(detach(taken), visit)
    both = pairs.select(F.explode(F.array(F.struct("film_id", F.col("other").alias("companion_film_id")),
                                          F.struct(F.col("other").alias("film_id"), F.col("film_id").alias("companion_film_id"))))
                        .alias("p"), "visits").select("p.*", "visits")
    best = Window.partitionBy("film_id").orderBy(F.desc("visits"), "companion_film_id")
    return (both.withColumn("companion_rank", F.row_number().over(best)).where("companion_rank <= 3")
            .select("film_id", "companion_rank", "companion_film_id", "visits"))
