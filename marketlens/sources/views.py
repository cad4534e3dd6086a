"""Expose DataFrames to Spark SQL as temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as session-scoped temporary views, which are evaluated lazily."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register `tables` as temporary views and run a SQL query against them."""
    register_views(tables)
    return spark.sql(query)
