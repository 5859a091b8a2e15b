"""CSV files with declared schemas, single-file export and model persistence."""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV with a declared schema; fields bind by position.

    Only the header option is set: an unparseable number becomes null, the
    text NA in a text column stays text, and an empty field is null. Setting
    ``nullValue="NA"`` would erase real "NA" levels, so it is not done.
    """
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=True)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headed CSV, replacing what the folder held.

    ``single_file=True`` gives exactly one data file: the rows are shuffled
    into one partition right before the write, so everything upstream stays
    parallel and only the final write runs in one task. Keep it for small
    outputs that a consumer needs as one file.
    """
    out = df.repartition(1) if single_file else df
    # The writer trims blanks by default, which would merge text levels such
    # as "VinylSd " and "VinylSd"; values are written as they are.
    (out.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def save_model(model: MLWritable, path: str) -> None:
    """Save a model (or whole pipeline), replacing an earlier save.

    Errors propagate: a failed save fails the job instead of printing a message.
    """
    model.write().overwrite().save(path)


def read_house_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labeled house sales from headed CSV (81 fields bound by position)."""
    from tablelearn.sources.schemas import house_sales_schema
    return read_csv(spark, path, house_sales_schema())


def read_house_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Homes to price from headed CSV: the sales fields without SalePrice."""
    from tablelearn.sources.schemas import house_listings_schema
    return read_csv(spark, path, house_listings_schema())


def read_digit_images_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labeled images from headed CSV: label, then pixel0 ... pixel783."""
    from tablelearn.sources.schemas import digit_images_schema
    return read_csv(spark, path, digit_images_schema())


def read_digit_queries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Images to classify from headed CSV: ImageId, then the pixels."""
    from tablelearn.sources.schemas import digit_queries_schema
    return read_csv(spark, path, digit_queries_schema())
