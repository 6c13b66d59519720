"""Which customers are about to stop renting, learned from what earlier customers did.

At any past day the table tells how each customer had rented until then and whether they
came back in the three months after it. A logistic regression learns from several such
days, all of which ended before the day that is scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsight.session import detach, job_dir
from reelsight.sources.state_table import VersionedTable
from reelsight.sources.tables import Tables

#: The day from which on the learned model was not told what happened.
CUT = "2025-10-01 00:00:00"

#: Months without a rental that count as a lapse.
MONTHS = 3

#: Past days to learn from, MONTHS apart.
LESSONS = 4

#: Periods before the day for which rentals are counted, in days.
RECENT = (30, 90, 180, 365)

FEATURES = ["since_last", "since_first", "rentals", "missed_gaps", *(f"last_{days}" for days in RECENT)]

MODEL = T.StructType([T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())])
QUALITY = T.StructType([T.StructField("customers", T.LongType()), T.StructField("area_under_roc", T.DoubleType())])


def histories(rentals: DataFrame, cut: str, months_back: list[int]) -> DataFrame:
    """(customer_id, FEATURES, lapsed) for each customer known so many months before ``cut``, for each of months_back.

    Features use only rows exported before that day. All are logarithms, so that a customer
    with very many rentals stays comparable.
    """
    days = F.array(*(F.expr(f"timestamp_ntz '{cut}' - interval {m} months") for m in months_back))
    ago = F.greatest(F.lit(0), F.expr("timestampdiff(DAY, rental_date, day)"))
    known = F.col("last_update") < F.col("day")
    back = (F.col("rental_date") >= F.col("day")) & (F.col("rental_date") < F.col("day") + F.expr(f"interval {MONTHS} months"))
    found = (rentals.where("customer_id IS NOT NULL AND rental_date IS NOT NULL")
             .select("customer_id", "rental_date", "last_update", F.explode(days).alias("day"))
             .where(known | back).groupBy("customer_id", "day")
             .agg(F.min(F.when(known, ago)).alias("last"), F.max(F.when(known, ago)).alias("first"),
                  F.count_if(known).alias("n"), (F.count_if(back) == 0).alias("lapsed"),
                  *(F.count_if(known & (ago < d)).alias(f"n_{d}") for d in RECENT))
             .where("n > 0"))
    usual_gap = (F.col("first") - F.col("last") + 1) / F.col("n")
    return found.select(
        "customer_id", F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"), F.log("n").alias("rentals"),
        F.log1p(F.col("last") / usual_gap).alias("missed_gaps"), *(F.log1p(f"n_{d}").alias(f"last_{d}") for d in RECENT), "lapsed")


def fit(examples: DataFrame) -> list[tuple[str, float]]:
    """The weight of each feature, and of "always". Examples that all end alike, or none, teach nothing."""
    seen = examples.agg(F.count_if("lapsed"), F.count_if(~F.col("lapsed"))).first()
    if not all(seen):
        return [("always", 0.0)]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples.withColumn("label", F.col("lapsed").cast("double")))
    model = LogisticRegression(regParam=0.001).fit(rows)
    return [*zip(FEATURES, map(float, model.coefficients)), ("always", float(model.intercept))]


def lapse_score(weights: dict[str, float]) -> Column:
    """The probability of a lapse, from the columns FEATURES."""
    total = F.lit(weights["always"])
    for name in FEATURES:
        total = total + F.col(name) * weights.get(name, 0.0)
    return 1 / (1 + F.exp(-total))


def _model_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{job_dir(spark, 'lapse_risk', data_dir)}/model", MODEL)


def _known(rentals: DataFrame, cut: str) -> DataFrame:
    return rentals.where(F.col("last_update") < F.lit(cut).cast("timestamp_ntz"))


def _fit_stored(spark: SparkSession, data_dir: str, cut: str) -> DataFrame:
    """Learn the weights from what was known at ``cut``, and publish them."""
    known = _known(Tables(spark, data_dir).rental.select("customer_id", "rental_date", "last_update"), cut)
    lessons = detach(histories(known, cut, [MONTHS * (i + 1) for i in range(LESSONS)]))
    return _model_table(spark, data_dir).publish(spark.createDataFrame(fit(lessons), MODEL))


def score_at(rentals: DataFrame, model: DataFrame, day: str) -> DataFrame:
    """(customer_id, lapse_score, lapsed) of the customers known on a day, from stored weights."""
    weights = {row["feature"]: row["weight"] for row in model.collect()}  # one row for each feature
    return histories(rentals, day, [0]).select("customer_id", lapse_score(weights).alias("lapse_score"), "lapsed")


def customer_lapse_scoring(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Each customer's risk to rent nothing in the three months from a day, scored with the stored model.

    The model of ``customer_lapse_risk`` is read and left as it is. It is only fitted if there is none yet.
    """
    model = _model_table(spark, data_dir).read()
    if model.isEmpty():
        model = _fit_stored(spark, data_dir, CUT)
    known = _known(Tables(spark, data_dir).rental.select("customer_id", "rental_date", "last_update"), as_of)
    return score_at(known, model, as_of).drop("lapsed")


def customer_lapse_risk(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """Each customer's risk to rent nothing in the next three months, and whether it came true.

    Writes the weights (``model``) and how well the scores separate the two (``quality``).
    """
    rentals = Tables(spark, data_dir).rental.select("customer_id", "rental_date", "last_update")
    scored = detach(score_at(rentals, _fit_stored(spark, data_dir, cut), cut))
    ends = scored.agg(F.count_if("lapsed"), F.count_if(~F.col("lapsed"))).first()
    area = (BinaryClassificationEvaluator(rawPredictionCol="lapse_score", labelCol="label")
            .evaluate(scored.withColumn("label", F.col("lapsed").cast("double"))) if all(ends) else None)
    VersionedTable(spark, f"{job_dir(spark, 'lapse_risk', data_dir)}/quality", QUALITY).publish(spark.createDataFrame([(sum(ends), area)], QUALITY))
    return scored
