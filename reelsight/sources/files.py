"""File sources and the typed sink.

CSV exports of the rental business have a header row, CRLF line ends,
quoted fields that contain commas, values padded with spaces that must be
kept, empty fields for NULL and millisecond timestamps. JSON exports are
either one object per line or one top-level array of objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"


def csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header against a declared schema; malformed rows fail the read.

    An empty field is NULL; spaces inside or around a value are kept.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV that :func:`csv_source` reads back unchanged (padding kept, CRLF ends)."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\r\n")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSS")
     .csv(path))


def json_source(spark: SparkSession, path: str, schema: T.StructType,
                array_file: bool = False) -> DataFrame:
    """Read JSON with a declared schema: one object per line, or one array per file.

    A declared local timestamp may carry a zone in the file, such as a final Z; it is then
    given in UTC. One without a zone is taken as it stands.
    """
    local = [f.name for f in schema.fields if f.dataType == T.TimestampNTZType()]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in local else f.dataType, f.nullable)
                            for f in schema.fields])
    reader = spark.read.schema(as_text).option("mode", "FAILFAST")
    if array_file:
        reader = reader.option("multiLine", True)
    zoned = lambda c: F.col(c).rlike(r"(Z|[+-]\d\d:?\d\d)$")
    in_utc = lambda c: F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(c).cast("timestamp").cast("timestamp_ntz"))
    return reader.json(path).withColumns(
        {c: F.when(zoned(c), in_utc(c)).otherwise(F.col(c).cast("timestamp_ntz")) for c in local})


def json_sink(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def typed_insert(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Insert by position into a table declared by ``schema``, casting each column.

    The query's columns are matched to the declared ones by position, as an
    ``INSERT INTO t (cols) SELECT ...`` does; the table is replaced.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns given for {len(schema.fields)} declared")
    typed = df.toDF(*schema.fieldNames()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
