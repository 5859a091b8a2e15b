"""Profiling queries over the house tables: checks to run on a delivery
before training, and the findings that justify the cleaning presets.

Reference SQL (DuckDB, tables as views) sits beside the queries whose result
SQL can state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numbering import with_row_numbers
from tablelearn.operators.impute import column_modes
from tablelearn.operators.profile import (
    approx_distinct,
    column_drift,
    column_profile,
    constant_columns as constant_columns_of,
    duplicate_keys,
    unseen_levels,
)
from tablelearn.plans import house_presets as P
from tablelearn.sources import tables
from tablelearn.sources.schemas import house_sales_schema

_ALL = [f.name for f in house_sales_schema().fields]
_TEXT = P.sales_text_columns()


def _q(name: str) -> str:
    return f'"{name}"'


# Distinct non-null values of each text column of the sales (exact).
SALE_TEXT_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {_q(c)}) AS DOUBLE) AS distinct_estimate "
    f"FROM house_sales" for c in _TEXT
)

# Distinct values, nulls and constancy of every sale column.
SALE_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS distinct_values, "
    f"count(*) - count({_q(c)}) AS null_count, "
    f"(count(DISTINCT {_q(c)}) = 1 AND count(*) = count({_q(c)})) AS is_constant FROM house_sales"
    for c in _ALL
)

# Type, rows, nulls, NA texts and distinct values of every sale column.
SALE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS rows, count(*) - count({_q(f.name)}) AS null_count, "
    + (f"count(*) FILTER (WHERE {_q(f.name)} = 'NA')" if f.dataType.simpleString() == "string"
       else "CAST(NULL AS BIGINT)")
    + f" AS na_text_count, count(DISTINCT {_q(f.name)}) AS distinct_values FROM house_sales"
    for f in house_sales_schema().fields
)

_SHARED = [f for f in house_sales_schema().fields if f.name not in (P.ID, P.LABEL)]


def _drift_sql(name: str, is_text: bool) -> str:
    """Null shares and drift of one column between sales and listings."""
    c = _q(name)
    counts = (f"SELECT {c} AS v, count(*) FILTER (WHERE s) AS a, count(*) FILTER (WHERE NOT s) AS b FROM "
              f"(SELECT {c}, true AS s FROM house_sales UNION ALL SELECT {c}, false FROM house_listings) GROUP BY {c}")
    if is_text:
        drift = f"SELECT sum(abs(a / ns - b / nl)) / 2 FROM ({counts})"
    else:
        drift = ("SELECT max(abs(ca / nullif(ta, 0) - cb / nullif(tb, 0))) FROM (SELECT sum(a) OVER (ORDER BY v) AS ca, "
                 "sum(b) OVER (ORDER BY v) AS cb, sum(a) OVER () AS ta, sum(b) OVER () AS tb "
                 f"FROM ({counts}) WHERE v IS NOT NULL)")
    return (f"SELECT '{name}' AS column_name, '{'category' if is_text else 'number'}' AS kind, "
            f"(SELECT count(*) - count({c}) FROM house_sales) / ns AS sales_null_share, "
            f"(SELECT count(*) - count({c}) FROM house_listings) / nl AS listing_null_share, "
            f"({drift}) AS drift FROM n")


# Null shares and drift of every column that sales and listings share.
SALE_LISTING_DRIFT_SQL = (
    "WITH n AS (SELECT (SELECT count(*) FROM house_sales) AS ns, (SELECT count(*) FROM house_listings) AS nl) "
    + " UNION ALL ".join(_drift_sql(f.name, f.dataType.simpleString() == "string") for f in _SHARED)
)

# Ids held by several sale rows, with how many distinct versions.
DUPLICATE_SALE_IDS_SQL = """
SELECT Id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM (SELECT Id, n FROM (SELECT *, count(*) AS n FROM house_sales GROUP BY ALL))
GROUP BY Id HAVING sum(n) > 1
"""

# Sales, listings and known frontages per neighborhood (null is its own row).
NEIGHBORHOOD_FRONTAGE_COVERAGE_SQL = """
WITH s AS (SELECT Neighborhood, count(*) AS sales_rows, count(LotFrontage) AS known
           FROM house_sales GROUP BY Neighborhood),
     l AS (SELECT Neighborhood, count(*) AS listing_rows FROM house_listings GROUP BY Neighborhood)
SELECT coalesce(s.Neighborhood, l.Neighborhood) AS Neighborhood,
       coalesce(s.sales_rows, 0) AS sales_rows,
       coalesce(l.listing_rows, 0) AS listing_rows,
       coalesce(s.known, 0) AS sales_known_frontage,
       (coalesce(s.known, 0) > 0 AND coalesce(s.Neighborhood, l.Neighborhood) IS NOT NULL) AS has_mean
FROM s FULL OUTER JOIN l ON s.Neighborhood IS NOT DISTINCT FROM l.Neighborhood
"""

_SENTINEL_COLS = list(P.SENTINEL_LEVELS)

# Most common real level (not null, not NA) of each sentinel column.
SENTINEL_COLUMN_MODES_SQL = f"""
WITH u AS (UNPIVOT (SELECT {', '.join(_q(c) for c in _SENTINEL_COLS)} FROM house_sales)
           ON COLUMNS(*) INTO NAME column_name VALUE level),
     c AS (SELECT column_name, level, count(*) AS n FROM u WHERE level <> 'NA' GROUP BY ALL),
     b AS (SELECT column_name, level, n,
                  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rn FROM c),
     cols AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in _SENTINEL_COLS)}) AS t(column_name))
SELECT cols.column_name, b.level AS mode_level, coalesce(b.n, 0)::BIGINT AS mode_count
FROM cols LEFT JOIN b ON cols.column_name = b.column_name AND b.rn = 1
"""

_LEVELS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_q(c)} AS level FROM {{t}}" for c in _TEXT)

# Listing text values that occur in no sale row of the same column.
UNSEEN_LISTING_LEVELS_SQL = f"""
WITH s AS ({_LEVELS.format(t='house_sales')}),
     l AS ({_LEVELS.format(t='house_listings')})
SELECT column_name, level, count(*) AS listing_rows
FROM l
WHERE level IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.column_name = l.column_name AND s.level = l.level)
GROUP BY ALL
"""

# Dense 1-based row number of each listing in Id order.
LISTING_ROW_NUMBERS_SQL = "SELECT Id, row_number() OVER (ORDER BY Id) AS row_id FROM house_listings"


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each text column (HyperLogLog++, 1% rsd)."""
    sales = tables.house_sales(spark, data_dir)
    text = [f.name for f in sales.schema.fields if f.dataType.simpleString() == "string"]
    return approx_distinct(sales, text)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale columns holding one value and no nulls."""
    return constant_columns_of(tables.house_sales(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls, NA texts and distinct values of every sale column."""
    return column_profile(tables.house_sales(spark, data_dir), sentinel=P.SENTINEL)


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale Ids held more than once: exact re-exports or conflicting versions."""
    return duplicate_keys(tables.house_sales(spark, data_dir), P.ID)


def frontage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood: sales, listings, known frontages and whether a mean exists.

    Both tables are tagged and counted in one aggregation (no join), and a
    null neighborhood stays its own group.
    """
    n = P.NEIGHBORHOOD
    sales = tables.house_sales(spark, data_dir).select(
        n, F.lit(1).alias("s"), F.lit(0).alias("l"),
        F.col(P.FRONTAGE).isNotNull().cast("int").alias("k"))
    listings = tables.house_listings(spark, data_dir).select(
        n, F.lit(0).alias("s"), F.lit(1).alias("l"), F.lit(0).alias("k"))
    counts = sales.unionByName(listings).groupBy(n).agg(
        F.sum("s").cast("bigint").alias("sales_rows"),
        F.sum("l").cast("bigint").alias("listing_rows"),
        F.sum("k").cast("bigint").alias("sales_known_frontage"))
    return counts.withColumn(
        "has_mean", (F.col("sales_known_frontage") > 0) & F.col(n).isNotNull())


def sentinel_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common real level of each column whose NA text marks a missing value."""
    return column_modes(tables.house_sales(spark, data_dir), list(P.SENTINEL_LEVELS), P.SENTINEL)


def unseen_listing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing text values never seen in the same column of the sales."""
    sales, listings = tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir)
    text = [f.name for f in listings.schema.fields if f.dataType.simpleString() == "string"]
    return unseen_levels(sales, listings, text).withColumnRenamed("rows", "listing_rows")


def listing_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the listings differ from the sales in each shared column, to judge
    whether a model trained on the sales still fits."""
    sales, listings = tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir)
    return column_drift(sales, listings, [f.name for f in _SHARED]).withColumnsRenamed(
        {"first_null_share": "sales_null_share", "second_null_share": "listing_null_share"})


def number_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive row ids of the listings in Id order, numbered over range
    partitions instead of one global window."""
    listings = tables.house_listings(spark, data_dir).select(P.ID)
    return with_row_numbers(listings, [F.col(P.ID).asc()], "row_id")
