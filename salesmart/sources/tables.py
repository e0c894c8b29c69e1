"""Reading the source tables a job runs on (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line of every batch, with ``load_date`` and ``source_file``."""
    return read_source(spark, tables_dir, "user_orders_log")


def activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "user_activity_log")


def research_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "customer_research")


def price_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "price_log")
