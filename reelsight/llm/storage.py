"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelsight.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no other run uses, below ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df written as Parquet and read again.

    Cuts the lineage, survives lost executors, and gives the planner the true size.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
