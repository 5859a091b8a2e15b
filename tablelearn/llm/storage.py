"""Intermediate tables in the shared folder, so that lost executors cost no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps read the files: nothing is computed twice, and an executor that
    is lost takes no result with it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
