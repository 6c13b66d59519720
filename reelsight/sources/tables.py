"""Declared schemas of the rental business tables and readers for them.

Every table is read with its declared schema, never an inferred one, so a
type drift in the files fails loudly at the scan instead of deep in a stage.
Parquet scans keep column pruning and filter pushdown: callers select only
the columns they need and Catalyst pushes that projection into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "rental": _schema(
        ("rental_id", _ID), ("rental_date", _TS), ("inventory_id", _ID),
        ("customer_id", _ID), ("return_date", _TS), ("staff_id", _ID),
        ("last_update", _TS),
    ),
    "payment": _schema(
        ("payment_id", _ID), ("customer_id", _ID), ("staff_id", _ID),
        ("rental_id", _ID), ("amount", T.DecimalType(5, 2)),
        ("payment_date", _TS), ("last_update", _TS),
    ),
    "inventory": _schema(
        ("inventory_id", _ID), ("film_id", _ID), ("store_id", _ID),
        ("last_update", _TS),
    ),
    "film": _schema(
        ("film_id", _ID), ("title", T.StringType()), ("description", T.StringType()),
        ("release_year", T.StringType()), ("language_id", T.ShortType()),
        ("original_language_id", T.ShortType()), ("rental_duration", T.ShortType()),
        ("rental_rate", T.DecimalType(4, 2)), ("length", T.ShortType()),
        ("replacement_cost", T.DecimalType(5, 2)), ("rating", T.StringType()),
        ("last_update", _TS), ("special_features", T.StringType()),
        ("fulltext", T.StringType()),
    ),
    "film_category": _schema(
        ("film_id", _ID), ("category_id", T.IntegerType()), ("last_update", _TS),
    ),
    "category": _schema(
        ("category_id", T.IntegerType()), ("name", T.StringType()), ("last_update", _TS),
    ),
    "film_actor": _schema(
        ("actor_id", _ID), ("film_id", _ID), ("last_update", _TS),
    ),
    "actor": _schema(
        ("actor_id", _ID), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("last_update", _TS),
    ),
    "language": _schema(
        ("language_id", T.ShortType()), ("name", T.StringType()), ("last_update", _TS),
    ),
    "store": _schema(
        ("store_id", _ID), ("manager_staff_id", _ID), ("address_id", _ID),
        ("city", T.StringType()), ("country", T.StringType()), ("last_update", _TS),
    ),
    "staff": _schema(
        ("staff_id", _ID), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("address_id", _ID), ("email", T.StringType()), ("store_id", _ID),
        ("active", T.BooleanType()), ("username", T.StringType()),
        ("password", T.StringType()), ("last_update", _TS),
        ("picture", T.BinaryType()),
    ),
}

# Tables that never grow with the business: their size is fixed, so joining
# them by broadcast is always safe.
FIXED_SIZE_TABLES = frozenset({"category", "language"})


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one base table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the base tables of one data folder.

    ``tables.rental`` returns a fresh scan; ``tables.replace(rental=df)``
    gives a copy that reads one table from another DataFrame, which is how a
    job runs the same stages over, for example, the merged current rental
    state instead of the raw exports.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.data_dir is None:
            raise KeyError(f"no data folder and no DataFrame given for table {name}")
        return read_table(self.spark, self.data_dir, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
