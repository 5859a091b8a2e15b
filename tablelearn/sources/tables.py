"""Read the named Parquet tables of a data folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def house_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_listings")


def sale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_exports")


def sale_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_feed_lines")


def digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def digit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_queries")


def forest_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_configs")
