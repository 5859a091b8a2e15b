"""Profiles of a delivery before training: value counts, constants, unseen
levels, duplicates.

All of them unpivot the columns into (column_name, value) rows and count
with a partial aggregation, so a dominant value costs one row per task before
the shuffle, and no column is scanned more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.session import fresh_path

_FLOATS = (T.FloatType, T.DoubleType)


def _as_text(df: DataFrame, field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, _FLOATS):
        # Compare numbers by value: -0.0 and 0.0 are one value.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string").alias(field.name)


def column_value_counts(df: DataFrame) -> DataFrame:
    """(column_name, value, n): how many rows hold each value of each column.

    Values are compared as text for text columns and by value for numbers; a
    null value is one group.
    """
    cols = [f.name for f in df.schema.fields]
    text = df.select(*[_as_text(df, f) for f in df.schema.fields])
    return (
        text.unpivot([], cols, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_profile(df: DataFrame, sentinel: str | None = "NA") -> DataFrame:
    """Per column: data_type, rows, null_count, na_text_count, distinct_values.

    ``na_text_count`` counts values equal to ``sentinel`` in text columns and
    is null for other types. ``distinct_values`` counts distinct non-null values.
    """
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, data_type string, ord int")
    counts = column_value_counts(df).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(sentinel), F.col("n"))), F.lit(0)).alias("na"),
        F.count(F.col("value")).alias("distinct_values"),
    )
    # One row per column on both sides; a table without rows still has its columns.
    counts = meta.join(counts, "column_name", "left").fillna(0, ["rows", "null_count", "na", "distinct_values"])
    return counts.select(
        "column_name", "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("data_type") == "string", F.col("na").cast("bigint")).alias("na_text_count"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "ord",
    ).orderBy("ord").drop("ord")


def constant_columns(df: DataFrame) -> DataFrame:
    """Per column: distinct_values, null_count and is_constant (one value, no nulls)."""
    prof = column_profile(df, sentinel=None)
    return prof.select(
        "column_name", "distinct_values", "null_count",
        ((F.col("distinct_values") == 1) & (F.col("null_count") == 0)).alias("is_constant"),
    )


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++ with
    relative standard deviation ``rsd``), one row per column.

    Columns are unpivoted and grouped by name, so each group carries one small
    sketch; partial aggregation merges sketches, and values are never shuffled.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    est = (
        df.select(*columns).unpivot([], columns, "column_name", "value")
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).alias("distinct_estimate"))
    )
    # A column of nulls only has no unpivoted rows; it still gets a row (0).
    return names.join(est, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("double").alias("distinct_estimate"))


def unseen_levels(reference: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``other`` that never occur in the same column of ``reference``.

    One row per (column_name, level) with ``rows``: how many rows of ``other``
    hold it. Both tables are unpivoted, tagged and counted in one aggregation,
    so there is no join.
    """
    ref = reference.select(*columns).unpivot([], columns, "column_name", "level").select(
        "column_name", "level", F.lit(1).alias("in_ref"), F.lit(0).alias("in_other"))
    new = other.select(*columns).unpivot([], columns, "column_name", "level").select(
        "column_name", "level", F.lit(0).alias("in_ref"), F.lit(1).alias("in_other"))
    counted = (
        ref.unionByName(new).where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.sum("in_ref").alias("ref_rows"), F.sum("in_other").alias("rows"))
    )
    return counted.where((F.col("ref_rows") == 0) & (F.col("rows") > 0)).select(
        "column_name", "level", F.col("rows").cast("bigint").alias("rows"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows: rows, distinct_rows (all columns, nulls
    equal, and so are 0.0 and -0.0) and kind (exact when every copy is identical,
    else conflict).

    One scan: rows are counted by key and a SHA-256 of their whole content, which
    is combined in each task before the shuffle, then by key. So a key that holds
    a third of all rows is spread by its versions, and only digests move.
    """
    values = [F.when(F.col(f.name) == 0, F.lit(0.0).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f.name) for f in df.schema.fields]
    content = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    versions = df.where(F.col(key).isNotNull()).groupBy(key, content.alias("__tl_row")).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).where("rows > 1")
    return per_key.select(
        key, "rows", "distinct_rows",
        F.when(F.col("distinct_rows") == 1, "exact").otherwise("conflict").alias("kind"))


def _counts_of_both(first: DataFrame, second: DataFrame, columns: list[str], as_type: str) -> DataFrame:
    """(column_name, value, a, b): rows of each table that hold each value, written once."""
    def side(df: DataFrame, a: int, b: int) -> DataFrame:
        values = df.select(*[F.col(c).cast(as_type).alias(c) for c in columns])
        return values.unpivot([], columns, "column_name", "value").select(
            "*", F.lit(a).alias("a"), F.lit(b).alias("b"))

    counts = side(first, 1, 0).unionByName(side(second, 0, 1)).groupBy("column_name", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    path = fresh_path(first.sparkSession, "value_counts")
    counts.write.parquet(path)
    return first.sparkSession.read.schema(counts.schema).parquet(path)


def _value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows: about 256 for each factor of e."""
    size = F.floor(F.log1p(F.abs(value)) * 256)
    return F.when(F.isnan(value), F.lit(2**63 - 1)).when(value < 0, -size).otherwise(size)


def _largest_gap(counts: DataFrame) -> DataFrame:
    """Per column, the largest difference of the two tables' cumulative shares.

    Values are summed within ranges and ranges within columns, so a column with
    very many distinct numbers is not put in order by one task.
    """
    known = counts.where(F.col("value").isNotNull()).withColumn("range", _value_range(F.col("value")))
    ranges = known.groupBy("column_name", "range").agg(F.sum("a").alias("ra"), F.sum("b").alias("rb"))
    column = Window.partitionBy("column_name")
    before = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "column_name", "range",
        *[F.coalesce(F.sum(r).over(before), F.lit(0)).alias(f"before_{r}") for r in ("ra", "rb")],
        *[F.sum(r).over(column).alias(f"all_{r}") for r in ("ra", "rb")])
    within = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    share_a, share_b = (
        F.try_divide(F.col(f"before_r{s}") + F.sum(s).over(within), F.col(f"all_r{s}")) for s in "ab")
    gaps = known.join(ranges, ["column_name", "range"]).select(
        "column_name", F.abs(share_a - share_b).alias("gap"))
    return gaps.groupBy("column_name").agg(F.max("gap").alias("drift"))


def column_drift(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """How far two tables differ in each of the columns they share.

    Returns column_name, kind (category for text, else number), the share of nulls
    in each table, and drift from 0 to 1. For a category it is the total variation
    distance of the levels, null being a level; for a number the largest distance
    between the two distributions, or null if either table has no value. Shares of
    a table without rows are null.
    """
    text = [c for c in columns if isinstance(first.schema[c].dataType, T.StringType)]
    numbers = [c for c in columns if c not in text]
    rows_a, rows_b = F.lit(first.count()), F.lit(second.count())
    share_a, share_b = F.try_divide("a", rows_a), F.try_divide("b", rows_b)
    found = None
    for kind, names, as_type in (("category", text, "string"), ("number", numbers, "double")):
        if not names:
            continue
        counts = _counts_of_both(first, second, names, as_type)
        null = F.col("value").isNull()
        # One row per column on both sides; a table without rows still has its columns.
        part = first.sparkSession.createDataFrame([(c, kind) for c in names], "column_name string, kind string")
        part = part.join(counts.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(null, share_a)), F.try_divide(F.lit(0), rows_a)).alias("first_null_share"),
            F.coalesce(F.sum(F.when(null, share_b)), F.try_divide(F.lit(0), rows_b)).alias("second_null_share"),
            (F.sum(F.abs(share_a - share_b)) / 2).alias("drift")), "column_name", "left")
        if kind == "number":
            part = part.drop("drift").join(_largest_gap(counts), "column_name", "left")
        found = part if found is None else found.unionByName(part)
    return found
