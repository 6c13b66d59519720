"""What was known when, how long customers wait and keep films, and whom a period reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsight.operators.asof import as_of_join
from reelsight.operators.current_state import latest_per_key
from reelsight.operators.selection import values_at
from reelsight.plans.customers import current_rentals
from reelsight.session import detach, job_dir
from reelsight.sources.state_table import VersionedTable
from reelsight.sources.tables import Tables

#: Precision of the customer sketches: the error is about 0.8%, for 16 KB a day at most.
SKETCH_BITS = 14

SUMMARY = T.StructType([T.StructField("day", T.DateType()), T.StructField("customers", T.BinaryType())])


def payment_known_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment beside the newest export of its rental at the time, and whether the copy was known to be back."""
    tables = Tables(spark, data_dir)
    payments = latest_per_key(tables.payment.select("payment_id", "last_update", "rental_id", "payment_date", "amount"),
                              "payment_id", "last_update").drop("last_update")
    exports = tables.rental.select("rental_id", F.col("last_update").alias("exported_at"), F.col("return_date").alias("known_return_date"))
    found = as_of_join(payments, exports, "rental_id", "payment_date", "exported_at", ["exported_at", "known_return_date"])
    return found.select("payment_id", "rental_id", "payment_date", "amount", "exported_at", "known_return_date")


def time_to_next_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """After how many days customers rent again, and the share that still waits (a Kaplan-Meier estimate).

    A customer's last wait is still open. It counts as waiting for as long as the data can tell.
    """
    days = (current_rentals(Tables(spark, data_dir), "customer_id", "rental_date").dropna(subset=["customer_id", "rental_date"])
            .select("customer_id", F.to_date("rental_date").alias("day")).distinct())
    # A customer has at most one row for each day of the calendar.
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.select("day", following.alias("next")).groupBy("day", "next").agg(F.count(F.lit(1)).alias("n"))
    last = F.max("day").over(Window.partitionBy())
    lengths = (waits.groupBy("day", "next").agg(F.sum("n").alias("n")).withColumn("last", last)
               .groupBy(F.datediff(F.coalesce("next", "last"), "day").alias("days"))
               .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("next").isNotNull(), F.col("n")).otherwise(0)).alias("rented_again")))
    waiting = F.sum("n").over(Window.orderBy(F.desc("days")))
    left = F.product(1 - F.col("rented_again") / F.col("waiting")).over(Window.orderBy("days"))
    return (lengths.withColumn("waiting", waiting).where("rented_again > 0")
            .select("days", "waiting", "rented_again", left.alias("still_waiting")))


def kept_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days customers keep a film, exactly, for each percentile from 0 to 100."""
    rentals = current_rentals(Tables(spark, data_dir), "rental_date", "return_date").where("return_date >= rental_date")
    kept = detach(rentals.select(F.expr("timestampdiff(MICROSECOND, rental_date, return_date)").alias("kept")))
    n = kept.count()
    # The position of percentile p is p (n - 1) / 100, split into a whole number and hundredths.
    places = {p: divmod(p * (n - 1), 100) for p in range(101)} if n else {}
    found = values_at(kept, "kept", [at + more for at, part in places.values() for more in (0, 1 if part else 0)])
    day = 86_400_000_000
    exact = lambda at, part: (found[at] * (100 - part) + (found[at + 1] * part if part else 0)) / (100 * day)
    return spark.createDataFrame([(p, exact(*places[p]) if n else None) for p in range(101)], "percentile int, days_kept double")


def daily_customers(tables: Tables) -> DataFrame:
    """A sketch of the distinct customers who rented on each day. Sketches of several days can be merged."""
    return (tables.rental.select("customer_id", F.to_date("rental_date").alias("day")).dropna()
            .groupBy("day").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def reach_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(customers_estimate): about how many customers rented from first_day to last_day, from stored daily summaries."""
    return (summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("customers_estimate")))


def approx_reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers rented from the start of one month to the end of another, for all pairs of months.

    Writes the daily summaries that answer this for any range of days (``reach_between``) without the rentals.
    """
    table = VersionedTable(spark, job_dir(spark, "daily_customers", data_dir), SUMMARY)
    summaries = table.publish(daily_customers(Tables(spark, data_dir)))
    months = detach(summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("customers").alias("customers")))
    start = F.lit(months.agg(F.min("last_month")).first()[0]).cast("date")
    pairs = (months.withColumn("first_month", F.explode(F.sequence(start, "last_month", F.expr("interval 1 month"))))
             .join(months.select(F.col("last_month").alias("first_month")), "first_month", "left_semi"))
    # For each first month the sketches are merged once, month by month backwards and forwards alike.
    running = F.hll_union_agg("customers").over(Window.partitionBy("first_month").orderBy("last_month"))
    return pairs.select("first_month", "last_month", F.hll_sketch_estimate(running).cast("double").alias("customers_estimate"))
