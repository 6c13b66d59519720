"""The relational building blocks of the campaign, each shown as a small query
over the rental tables: scans and sinks, projections and predicates, joins,
aggregates, windows, sorts, set operations and scalar functions.

Each query is written the way the campaign uses the operation, over whole
tables. Windows are partitioned by keys whose groups stay bounded (a
customer's categories, a film's categories) or run over aggregated inputs of
dimension size; fact tables are never sorted into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsight.functions.text import render, title_case
from reelsight.operators.ranking import dense_top_k
from reelsight.plans.campaign import CampaignStages, StageStore
from reelsight.session import detach, job_dir
from reelsight.sources import files
from reelsight.sources.loading import check_rows
from reelsight.sources.tables import SCHEMAS, Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _stages(spark: SparkSession, data_dir: str) -> CampaignStages:
    return CampaignStages(Tables(spark, data_dir))


# ---- scans, sources and sinks ----------------------------------------------------


def csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors written as CSV (CRLF, header, padding kept) and read back with their schema."""
    path = f"{job_dir(spark, 'csv_source', data_dir)}/actor"
    files.csv_sink(_t(spark, data_dir).actor, path)
    return detach(files.csv_source(spark, path, SCHEMAS["actor"]))


def json_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff written as JSON (booleans, NULLs, binary, timestamps) and read back."""
    path = f"{job_dir(spark, 'json_source', data_dir)}/staff"
    files.json_sink(_t(spark, data_dir).staff, path)
    return detach(files.json_source(spark, path, SCHEMAS["staff"]))


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows that meet the declared constraints (required columns, string limits)."""
    checked = check_rows(_t(spark, data_dir).film, "film")
    return checked.where(F.col("_reason").isNull()).drop("_reason")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rental table as stored."""
    return _t(spark, data_dir).rental


def stage_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer totals stored as a named stage; storing twice replaces, never appends."""
    store = StageStore(job_dir(spark, "stage_replace", data_dir))
    totals = _stages(spark, data_dir).total_counts
    store.save("total_counts", totals)
    store.save("total_counts", totals)
    staged = spark.read.parquet(store.path("total_counts"))
    staged.createOrReplaceTempView("total_counts")
    return detach(spark.table("total_counts"))


def typed_insert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories inserted by position into a declared table and read back."""
    target = T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("rental_count", T.LongType()),
        T.StructField("category_rank", T.IntegerType()),
    ])
    top = _stages(spark, data_dir).top_categories.select(
        "customer_id", "category_name", "rental_count", "category_rank")
    path = f"{job_dir(spark, 'typed_insert', data_dir)}/top_categories"
    return detach(files.typed_insert(top, target, path))


# ---- projections, filters and predicates ------------------------------------------


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed, all-column and literal projections of the film table."""
    film = _t(spark, data_dir).film.alias("f")
    return film.select(F.col("f.film_id").alias("id"), F.col("f.title").alias("film title"),
                       F.lit("film").alias("kind"), F.col("f.rental_rate"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals returned in the year they were taken out, and not before they were."""
    r = _t(spark, data_dir).rental
    return r.where((F.year("rental_date") == F.year("return_date"))
                   & (F.col("rental_date") <= F.col("return_date")))


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film length classes; a length in no class (or NULL) gets NULL."""
    f = _t(spark, data_dir).film
    cls = (F.when(F.col("length") < 60, "short")
           .when(F.col("length") <= 120, "feature")
           .when(F.col("length") <= 180, "long"))
    return f.select("film_id", cls.alias("length_class"))


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film-category links."""
    return _t(spark, data_dir).film_category.select("film_id", "category_id").distinct()


def cte_derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies rented per film, then how many films have each number of rented copies."""
    r = _t(spark, data_dir).rental.select("inventory_id")
    inv = _t(spark, data_dir).inventory.select("inventory_id", "film_id")
    per_film = (r.join(inv, "inventory_id").groupBy("film_id")
                .agg(F.count_distinct("inventory_id").alias("copies_rented")))
    return per_film.groupBy("copies_rented").agg(F.count(F.lit(1)).alias("films"))


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose rental rate is above the catalogue average."""
    f = _t(spark, data_dir).film
    avg_rate = f.agg(F.avg("rental_rate")).scalar()
    return f.where(F.col("rental_rate") > avg_rate).select("film_id", "title", "rental_rate")


# ---- joins ----------------------------------------------------------------------------


def inner_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rental with its film's title and language and its store's city."""
    t = _t(spark, data_dir)
    lang = t.language.select("language_id", F.col("name").alias("language"))
    # The four dimensions are joined at copy level first; rentals meet them once, on the copy id.
    copies = (t.inventory.select("inventory_id", "film_id", "store_id")
              .join(t.film.select("film_id", "title", "language_id"), "film_id")
              .join(F.broadcast(lang), "language_id")
              .join(t.store.select("store_id", "city"), "store_id"))
    return (t.rental.select("rental_id", "inventory_id").join(copies, "inventory_id")
            .select("rental_id", "title", "language", "city"))


def left_join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film with its language name, NULL when the language is unknown."""
    t = _t(spark, data_dir)
    lang = t.language.select("language_id", F.col("name").alias("language"))
    return (t.film.select("film_id", "title", "language_id")
            .join(F.broadcast(lang), "language_id", "left")
            .select("film_id", "title", "language"))


def fanout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast members and the categories of their films: a many-to-many join on film."""
    t = _t(spark, data_dir)
    return (t.film_actor.select("actor_id", "film_id")
            .join(t.film_category.select("film_id", "category_id"), "film_id")
            .select("actor_id", "film_id", "category_id"))


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals whose copy is unknown to inventory (a NULL copy id included)."""
    t = _t(spark, data_dir)
    r = t.rental
    return r.join(t.inventory.select("inventory_id"), "inventory_id", "left_anti").select(*r.columns)


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that have at least one copy."""
    t = _t(spark, data_dir)
    return t.film.select("film_id", "title").join(
        t.inventory.select("film_id"), "film_id", "left_semi")


def mirrored_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered (first, second) category pairs seen in both orders, with both counts."""
    top = _stages(spark, data_dir).top_categories
    first = top.where(F.col("category_rank") == 1).select("customer_id", F.col("category_name").alias("a"))
    second = top.where(F.col("category_rank") == 2).select("customer_id", F.col("category_name").alias("b"))
    n = first.join(second, "customer_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    l, r = n.alias("l"), n.alias("r")
    return (l.join(r, (F.col("l.a") == F.col("r.b")) & (F.col("l.b") == F.col("r.a")))
            .select(F.col("l.a").alias("a"), F.col("l.b").alias("b"),
                    F.col("l.n").alias("n_ab"), F.col("r.n").alias("n_ba")))


def lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every film title, with its position."""
    f = _t(spark, data_dir).film
    return f.select("film_id", F.posexplode(F.split("title", " ")).alias("pos", "word"))


# ---- aggregations ------------------------------------------------------------------------


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and returned rentals per customer."""
    return _t(spark, data_dir).rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returned"))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment total per customer."""
    return _t(spark, data_dir).payment.groupBy("customer_id").agg(
        F.sum("amount").alias("total_paid"))


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average film length per rating, and over all films."""
    f = _t(spark, data_dir).film
    per = f.groupBy("rating").agg(F.avg("length").alias("avg_length"))
    overall = f.agg(F.avg("length").alias("avg_length")).select(
        F.lit("all").alias("rating"), "avg_length")
    return per.unionByName(overall)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rental date and greatest title per customer."""
    s = _stages(spark, data_dir)
    return s.complete_joint_dataset.groupBy("customer_id").agg(
        F.max("rental_date").alias("latest"), F.max("title").alias("max_title"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct copies rented per customer."""
    return _t(spark, data_dir).rental.groupBy("customer_id").agg(
        F.count_distinct("inventory_id").alias("copies"))


def conditional_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first and second category side by side."""
    top = _stages(spark, data_dir).top_categories
    return top.groupBy("customer_id").agg(
        F.max(F.when(F.col("category_rank") == 1, F.col("category_name"))).alias("cat_1"),
        F.max(F.when(F.col("category_rank") == 2, F.col("category_name"))).alias("cat_2"))


def percentile_cont(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median and 80th percentile of payment amounts per staff member."""
    p = _t(spark, data_dir).payment
    return p.groupBy("staff_id").agg(
        F.percentile("amount", F.lit(0.5)).cast("double").alias("median_amount"),
        F.percentile("amount", F.lit(0.8)).cast("double").alias("p80_amount"))


def string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles rebuilt from their title-cased words, joined in word order."""
    words = lateral_split(spark, data_dir).select(
        "film_id", "pos",
        F.concat(F.upper(F.substring("word", 1, 1)), F.lower(F.substring("word", 2, 1 << 30)))
        .alias("word"))
    return words.groupBy("film_id").agg(
        F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY pos)").alias("title"))


# ---- windows ---------------------------------------------------------------------------


def dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked within each customer by count desc, then name asc."""
    cc = _stages(spark, data_dir).category_counts
    w = Window.partitionBy("customer_id").orderBy(F.col("rental_count").desc(),
                                                  F.col("category_name").asc())
    return cc.select("customer_id", "category_name", F.dense_rank().over(w).alias("rank"))


def rank_over_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked, with gaps, by their total rentals."""
    cc = _stages(spark, data_dir).category_counts
    totals = cc.groupBy("category_name").agg(F.sum("rental_count").alias("rentals"))
    # One row per category: a global window over a dimension-sized input.
    return totals.withColumn("rank", F.rank().over(Window.orderBy(F.col("rentals").desc())))


def percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative standing of each category within a customer's history."""
    cc = _stages(spark, data_dir).category_counts
    w = Window.partitionBy("customer_id").orderBy(F.col("rental_count").desc())
    return cc.select("customer_id", "category_name", F.percent_rank().over(w).alias("pct_rank"))


def cume_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a customer's categories rented at most as often as this one."""
    cc = _stages(spark, data_dir).category_counts
    w = Window.partitionBy("customer_id").orderBy(F.col("rental_count").asc())
    return cc.select("customer_id", "category_name", F.cume_dist().over(w).alias("cume_dist"))


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film-category row with the number of categories of its film."""
    fc = _stages(spark, data_dir).film_counts
    return fc.select("film_id", "category_name",
                     F.count(F.lit(1)).over(Window.partitionBy("film_id")).alias("categories"))


def window_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each second-category share beside the median share of all customers."""
    sci = _stages(spark, data_dir).second_category_insights
    median = sci.agg(F.percentile("total_percentage", F.lit(0.5))).scalar()
    return sci.select("customer_id", "category_name", "total_percentage",
                      median.cast("double").alias("median_share"))


# ---- sorts and limits --------------------------------------------------------------------


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-category counts, busiest first."""
    cc = _stages(spark, data_dir).category_counts
    return cc.orderBy(F.col("rental_count").desc(), F.col("customer_id").asc_nulls_first(),
                      F.col("category_name").asc())


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most rentals."""
    tc = _stages(spark, data_dir).total_counts
    return tc.orderBy(F.col("total_rental_count").desc(),
                      F.col("customer_id").asc_nulls_first()).limit(10)


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cast member's three most rented films, ties kept."""
    afc = _stages(spark, data_dir).actor_film_counts
    return dense_top_k(afc, ["actor_id"], [F.col("rental_count").desc(), F.col("title").asc()],
                       3, "film_rank")


# ---- set operations ------------------------------------------------------------------------


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen in rentals or payments, once each."""
    t = _t(spark, data_dir)
    return (t.rental.select("customer_id").unionByName(t.payment.select("customer_id"))
            .distinct())


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids of every rental row followed by every payment row."""
    t = _t(spark, data_dir)
    return t.rental.select("customer_id").unionByName(t.payment.select("customer_id"))


# ---- scalar functions ----------------------------------------------------------------------


def concat_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line film summary; NULL fields print as empty text."""
    f = _t(spark, data_dir).film
    line = render("{title} ({release_year}), {length} min, rated {rating}",
                  title="title", release_year="release_year", length="length", rating="rating")
    return f.select("film_id", line.alias("summary"))


def initcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor names with every alphanumeric run capitalised."""
    a = _t(spark, data_dir).actor
    return a.select("actor_id", title_case("first_name").alias("first_name"),
                    title_case("last_name").alias("last_name"))


def upper_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film titles in upper and lower case."""
    f = _t(spark, data_dir).film
    return f.select("film_id", F.upper("title").alias("upper_title"),
                    F.lower("title").alias("lower_title"))


def left_right_len(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading letter, last three letters and length without trailing spaces."""
    a = _t(spark, data_dir).actor
    return a.select("actor_id", F.left("first_name", F.lit(1)).alias("initial"),
                    F.right("last_name", F.lit(3)).alias("last_three"),
                    F.length(F.rtrim("first_name")).alias("first_name_len"))


def charindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of the first space in each title, 0 when there is none."""
    f = _t(spark, data_dir).film
    return f.select("film_id", F.instr("title", " ").alias("space_at"))


def round_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates rounded to whole units, costs with a margin to one place, floored costs."""
    f = _t(spark, data_dir).film
    return f.select("film_id",
                    F.round("rental_rate").alias("rate_rounded"),
                    F.round(F.col("replacement_cost") * F.lit(1.5).cast("decimal(2,1)"), 1)
                    .alias("cost_with_margin"),
                    F.floor("replacement_cost").alias("cost_floor"))


def title_case_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with each space-separated word capitalised (hyphenated parts are not)."""
    f = _t(spark, data_dir).film
    words = F.transform(F.split("title", " "),
                        lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                           F.lower(F.substring(w, 2, 1 << 30))))
    return f.select("film_id", F.array_join(words, " ").alias("title"))


def numeric_cast_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal arithmetic on film prices and a truncating cast of hours."""
    f = _t(spark, data_dir).film
    return f.select("film_id",
                    (F.col("rental_rate") * F.col("rental_duration")).alias("rate_total"),
                    (F.col("replacement_cost") - F.col("rental_rate")).alias("cost_gap"),
                    (F.col("length").cast("double") / F.lit(60.0)).alias("hours"),
                    (F.col("length") / F.lit(60)).cast("int").alias("whole_hours"))
