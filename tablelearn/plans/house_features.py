"""Cleaning and feature queries of the house-price workflow.

Each query reads the house tables and returns one step of the workflow as a
table, so each step can be checked alone. "Cleaned sales" are the labeled
sales the workflow trains on: outliers removed, then the preset cleaning
fitted on those rows. "Cleaned listings" are the listings put through that
fitted cleaning. Reference SQL (DuckDB, tables as views) sits beside the
queries whose result SQL can state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clean import FillNulls, ReplaceSentinel, SumColumns
from tablelearn.operators.features import (
    category_vocabulary as vocabulary_of,
    feature_roles as roles_of,
    indicator_slots,
    level_indexes,
    numeric_entries,
)
from tablelearn.operators.impute import GroupMeanImputer
from tablelearn.operators.linear import fit_elastic_net_line
from tablelearn.operators.metrics import regression_metrics
from tablelearn.operators.split import held_out_flag
from tablelearn.plans import house_presets as P
from tablelearn.plans.house_price import clean_sales, drop_outliers
from tablelearn.sources import tables
from tablelearn.sources.schemas import house_sales_schema

# ------------------------------------------------------------ SQL building blocks

_CATS = P.sales_category_columns()
_NUMS = P.sales_numeric_columns()


_DUCK_TYPE = {"int": "INTEGER", "bigint": "BIGINT", "float": "FLOAT", "double": "DOUBLE"}
_TYPE_OF = {f.name: f.dataType.simpleString() for f in house_sales_schema().fields}


def _q(name: str) -> str:
    """A quoted SQL identifier."""
    return f'"{name}"'


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


_SENTINEL_CASES = ", ".join(
    f"CASE WHEN {_q(c)} = '{P.SENTINEL}' THEN '{v}' ELSE {_q(c)} END AS {_q(c)}"
    for c, v in P.SENTINEL_LEVELS.items()
)
_ZERO_FILLS = ", ".join(
    f"CAST(coalesce({_q(c)}, 0) AS {_DUCK_TYPE[_TYPE_OF[c]]}) AS {_q(c)}" for c in P.ZERO_FILL
)
_CLEAN_SALES_CTE = (
    f"clean AS (SELECT * EXCLUDE ({', '.join(_q(c) for c in P.DROPPED)}) "
    f"REPLACE ({_SENTINEL_CASES}, {_ZERO_FILLS}), "
    f"CAST(coalesce(TotalBsmtSF, 0) AS FLOAT) + FirstFlrSF + SecondFlrSF AS TotalSF "
    f"FROM house_sales WHERE NOT (GrLivArea > {P.OUTLIER_MAX_AREA} AND SalePrice < {P.OUTLIER_MIN_PRICE}))"
)
_CLEAN_LISTINGS_CTE = (
    f"lst AS (SELECT * EXCLUDE ({', '.join(_q(c) for c in P.DROPPED)}) "
    f"REPLACE ({_SENTINEL_CASES}, {_ZERO_FILLS}), "
    f"CAST(coalesce(TotalBsmtSF, 0) AS FLOAT) + FirstFlrSF + SecondFlrSF AS TotalSF "
    f"FROM house_listings)"
)
_VOCAB_CTES = (
    f"{_CLEAN_SALES_CTE}, "
    f"u AS (UNPIVOT (SELECT {', '.join(_q(c) for c in _CATS)} FROM clean) "
    f"ON COLUMNS(*) INTO NAME column_name VALUE level), "
    f"cnt AS (SELECT column_name, level, count(*) AS level_count FROM u GROUP BY ALL), "
    f"vocab AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name "
    f"ORDER BY level_count DESC, level) - 1 AS INTEGER) AS level_index, level_count FROM cnt), "
    f"cats AS (SELECT * FROM (VALUES {', '.join(f'({_lit(c)}, {i})' for i, c in enumerate(_CATS))}) "
    f"AS t(column_name, position)), "
    f"k AS (SELECT cats.column_name, cats.position, CAST(count(vocab.level) AS INTEGER) AS k "
    f"FROM cats LEFT JOIN vocab ON cats.column_name = vocab.column_name GROUP BY ALL)"
)
_LISTING_LEVELS_CTE = "ll AS (" + " UNION ALL ".join(
    f"SELECT Id, {_lit(c)} AS column_name, {_q(c)} AS level FROM lst" for c in _CATS) + ")"
_INDEX_CTE = (
    "idx AS (SELECT ll.Id, ll.column_name, "
    "CAST(coalesce(vocab.level_index, k.k) AS INTEGER) AS level_index, k.k, k.position "
    "FROM ll JOIN k ON ll.column_name = k.column_name "
    "LEFT JOIN vocab ON ll.column_name = vocab.column_name AND ll.level = vocab.level)"
)

# Which side of the 90/10 split each sale Id falls on: md5 bucket of '1:<Id>'.
KEYED_SPLIT_SQL = """
SELECT Id,
       (('0x' || substr(md5('1:' || CAST(Id AS VARCHAR)), 1, 8))::BIGINT % 10000) >= 9000
         AS is_held_out
FROM (SELECT DISTINCT Id FROM house_sales)
"""

# Mean recorded frontage per neighborhood (null neighborhood is its own group).
FRONTAGE_MEAN_BY_NEIGHBORHOOD_SQL = """
SELECT Neighborhood, avg(CAST(LotFrontage AS DOUBLE)) AS AvgLotFrontage
FROM house_sales
GROUP BY Neighborhood
HAVING count(LotFrontage) > 0
"""

# Listing frontage: own value, else neighborhood mean from sales, else overall mean.
IMPUTED_LISTING_FRONTAGE_SQL = """
WITH m AS (
  SELECT Neighborhood, avg(CAST(LotFrontage AS DOUBLE)) AS mean
  FROM house_sales WHERE Neighborhood IS NOT NULL
  GROUP BY Neighborhood HAVING count(LotFrontage) > 0
), o AS (SELECT avg(CAST(LotFrontage AS DOUBLE)) AS overall FROM house_sales)
SELECT l.Id, coalesce(CAST(l.LotFrontage AS DOUBLE), m.mean, o.overall) AS LotFrontage
FROM house_listings l LEFT JOIN m ON l.Neighborhood = m.Neighborhood CROSS JOIN o
"""

# The six sentinel columns of the listings with NA replaced by the fixed level.
LISTING_SENTINEL_LEVELS_SQL = (
    f"SELECT Id, {_SENTINEL_CASES} FROM house_listings"
)

# Total floor area of each listing (null basement counts as 0), as float.
LISTING_TOTAL_AREA_SQL = """
SELECT Id, CAST(CAST(coalesce(TotalBsmtSF, 0) AS FLOAT) + FirstFlrSF + SecondFlrSF AS FLOAT) AS TotalSF
FROM house_listings
"""

# Role of each cleaned sale column: category (text), numeric (float) or unused.
SALE_FEATURE_ROLES_SQL = f"""
WITH c AS (
  SELECT column_name, data_type, ordinal_position AS ord
  FROM information_schema.columns
  WHERE table_name = 'house_sales'
    AND column_name NOT IN ('{P.ID}', '{P.LABEL}', {', '.join(f"'{c}'" for c in P.DROPPED)})
  UNION ALL SELECT '{P.TOTAL_AREA}', 'FLOAT', 100000
), r AS (
  SELECT column_name, ord,
         CASE WHEN column_name = '{P.FRONTAGE}' THEN 'unused'
              WHEN data_type = 'VARCHAR' THEN 'category'
              WHEN data_type = 'FLOAT' THEN 'numeric'
              ELSE 'unused' END AS role
  FROM c
)
SELECT column_name, role,
       CASE WHEN role = 'unused' THEN NULL
            ELSE CAST(row_number() OVER (PARTITION BY role ORDER BY ord) - 1 AS INTEGER) END AS position
FROM r
"""

# Levels of each category column of the cleaned sales with frequency rank.
SALE_CATEGORY_VOCABULARY_SQL = f"WITH {_VOCAB_CTES} SELECT column_name, level, level_index, level_count FROM vocab"

# Level index of every listing's category value (unknown or null -> k).
LISTING_LEVEL_INDEX_SQL = (
    f"WITH {_VOCAB_CTES}, {_CLEAN_LISTINGS_CTE}, {_LISTING_LEVELS_CTE}, {_INDEX_CTE} "
    "SELECT Id, column_name, level_index FROM idx"
)

# One-hot indicator entries of each listing's category values.
LISTING_ONE_HOT_SQL = (
    f"WITH {_VOCAB_CTES}, {_CLEAN_LISTINGS_CTE}, {_LISTING_LEVELS_CTE}, {_INDEX_CTE} "
    "SELECT Id, column_name, level_index AS slot, 1.0::DOUBLE AS value, k AS num_slots "
    "FROM idx WHERE level_index < k"
)

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT Id, {i} AS slot, CAST({_q(c)} AS DOUBLE) AS value FROM lst" for i, c in enumerate(_NUMS)
)
_ASSEMBLED_CTE = (
    f"WITH {_VOCAB_CTES}, {_CLEAN_LISTINGS_CTE}, {_LISTING_LEVELS_CTE}, {_INDEX_CTE}, "
    f"offs AS (SELECT column_name, {len(_NUMS)} + coalesce(sum(k) OVER (ORDER BY position "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM k), "
    f"entries AS ({_NUMERIC_ENTRIES} UNION ALL "
    f"SELECT idx.Id, CAST(offs.base + idx.level_index AS INTEGER) AS slot, 1.0::DOUBLE AS value "
    f"FROM idx JOIN offs ON idx.column_name = offs.column_name WHERE idx.level_index < idx.k) "
)

# Non-zero entries of each listing's assembled vector: numerics, then indicators.
LISTING_FEATURE_ENTRIES_SQL = (
    _ASSEMBLED_CTE + "SELECT Id, CAST(slot AS INTEGER) AS slot, value FROM entries "
    "WHERE value IS DISTINCT FROM 0"
)

# The same entries for the five listings with the smallest Id.
FIRST_FIVE_LISTING_FEATURES_SQL = (
    _ASSEMBLED_CTE + "SELECT Id, CAST(slot AS INTEGER) AS slot, value FROM entries "
    "WHERE value IS DISTINCT FROM 0 AND Id IN (SELECT Id FROM house_listings ORDER BY Id LIMIT 5)"
)

_LINE_ROWS_CTE = f"""
WITH r AS (
  SELECT CAST(GrLivArea AS DOUBLE) AS x, CAST(SalePrice AS DOUBLE) AS y FROM house_sales
  WHERE NOT (GrLivArea > {P.OUTLIER_MAX_AREA} AND SalePrice < {P.OUTLIER_MIN_PRICE})
    AND GrLivArea IS NOT NULL AND SalePrice IS NOT NULL
), m AS (
  SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
         covar_pop(x, y) AS cxy, count(*) AS n FROM r
), f AS (
  SELECT mx, my, n,
         sign(cxy / sx) * greatest(abs(cxy / sx) - 0.8 * 0.2, 0) / (sx * (1 + 0.8 * (1 - 0.2) / sy)) AS w
  FROM m
), line AS (SELECT my - w * mx AS b, w, n FROM f)
"""

# Converged one-feature elastic net of price on living area (lambda 0.8, alpha 0.2).
PRICE_LINE_SQL = _LINE_ROWS_CTE + "SELECT b AS intercept, w AS coefficient, n FROM line"

# Listings priced with that line.
PRICE_LINE_LISTING_PRICES_SQL = (
    _LINE_ROWS_CTE + "SELECT l.Id, line.b + line.w * CAST(l.GrLivArea AS DOUBLE) AS SalePrice "
    "FROM house_listings l CROSS JOIN line"
)

# In-sample errors of that line.
PRICE_LINE_ERRORS_SQL = _LINE_ROWS_CTE + """
, p AS (SELECT r.y, line.b + line.w * r.x AS p FROM r CROSS JOIN line)
SELECT sqrt(avg((p - y) * (p - y))) AS rmse,
       avg((p - y) * (p - y)) AS mse,
       1 - sum((p - y) * (p - y)) / sum((y - (SELECT avg(y) FROM r)) * (y - (SELECT avg(y) FROM r))) AS r2,
       sqrt(avg(CASE WHEN p > 0 AND y > 0 THEN (ln(p) - ln(y)) * (ln(p) - ln(y)) END)) AS log_rmse,
       count(*) FILTER (WHERE NOT (p > 0 AND y > 0)) AS log_excluded,
       count(*) AS n
FROM p
"""


# Sale rows kept by the outlier rule (unknown tests drop the row).
KEPT_SALES_SQL = f"""
SELECT Id, GrLivArea, SalePrice FROM house_sales
WHERE NOT (GrLivArea > {P.OUTLIER_MAX_AREA} AND SalePrice < {P.OUTLIER_MIN_PRICE})
"""

# Listings with the ten garage, basement and veneer figures null -> 0, types kept.
LISTING_ZERO_FILLS_SQL = f"SELECT Id, {_ZERO_FILLS} FROM house_listings"

# Listings inner-joined to the neighborhood frontage means learned from sales.
LISTING_FRONTAGE_MEAN_JOIN_SQL = """
WITH m AS (
  SELECT Neighborhood, avg(CAST(LotFrontage AS DOUBLE)) AS AvgLotFrontage
  FROM house_sales WHERE Neighborhood IS NOT NULL
  GROUP BY Neighborhood HAVING count(LotFrontage) > 0
)
SELECT l.Id, l.Neighborhood, m.AvgLotFrontage FROM house_listings l JOIN m USING (Neighborhood)
"""


# ------------------------------------------------------------------- queries


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows the training keeps: not (living area above 4000 and price
    below 300,000); a row whose test is unknown is dropped. The predicate is
    pushed into the Parquet scan."""
    sales = tables.house_sales(spark, data_dir).select(P.ID, P.OUTLIER_AREA, P.LABEL)
    return drop_outliers(sales)


def zero_fill_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with the garage, basement and veneer figures whose null means
    "none" set to 0, each column keeping its type."""
    listings = tables.house_listings(spark, data_dir).select(P.ID, *P.ZERO_FILL)
    return FillNulls(inputCols=P.ZERO_FILL, value=0.0).transform(listings)


def frontage_mean_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings inner-joined to their neighborhood's learned mean frontage:
    a listing whose neighborhood is null, unseen or has no known frontage has
    no row, which is why the imputer falls back to the overall mean instead."""
    sales, listings = tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir)
    model = GroupMeanImputer(inputCol=P.FRONTAGE, groupCol=P.NEIGHBORHOOD,
                             outputCol="AvgLotFrontage", unmatched="drop").fit(sales)
    # With every listing frontage treated as unknown, the filled value is the mean.
    rows = listings.select(P.ID, P.NEIGHBORHOOD, F.lit(None).cast("float").alias(P.FRONTAGE))
    return model.transform(rows).select(P.ID, P.NEIGHBORHOOD, "AvgLotFrontage")



def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of the 90/10 split for each distinct sale Id (a hash of the Id)."""
    ids = tables.house_sales(spark, data_dir).select(P.ID).distinct()
    return ids.select(P.ID, held_out_flag(P.ID).alias("is_held_out"))


def frontage_mean_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null LotFrontage per Neighborhood over the labeled sales.

    A partial-then-final hash aggregation: a neighborhood holding a third of
    all rows costs one partial row per task. An all-null group has no row.
    """
    sales = tables.house_sales(spark, data_dir)
    means = sales.groupBy(P.NEIGHBORHOOD).agg(
        F.avg(F.col(P.FRONTAGE).cast("double")).alias("AvgLotFrontage"))
    return means.where(F.col("AvgLotFrontage").isNotNull())


def impute_frontage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing frontage filled from the sales' neighborhood means, else the overall mean."""
    sales, listings = tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir)
    model = GroupMeanImputer(inputCol=P.FRONTAGE, groupCol=P.NEIGHBORHOOD).fit(sales)
    return model.transform(listings.select(P.ID, P.NEIGHBORHOOD, P.FRONTAGE)).select(P.ID, P.FRONTAGE)


def replace_na_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six sentinel columns of each listing with exact NA replaced."""
    listings = tables.house_listings(spark, data_dir)
    cols = list(P.SENTINEL_LEVELS)
    stage = ReplaceSentinel(replacements=P.SENTINEL_LEVELS, sentinel=P.SENTINEL)
    return stage.transform(listings.select(P.ID, *cols))


def total_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalSF of each listing: basement (null as 0) plus first and second floor."""
    listings = tables.house_listings(spark, data_dir).select(P.ID, *P.TOTAL_AREA_TERMS)
    filled = FillNulls(inputCols=["TotalBsmtSF"], value=0.0).transform(listings)
    summed = SumColumns(inputCols=P.TOTAL_AREA_TERMS, outputCol=P.TOTAL_AREA).transform(filled)
    return summed.select(P.ID, P.TOTAL_AREA)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every cleaned sale column: category, numeric or unused.

    Roles depend only on the cleaned column types, not on the rows, so the
    cleaning is fitted on an empty frame (the optimizer drops the scan).
    """
    none = tables.house_sales(spark, data_dir).where(F.lit(False))
    _, cleaned = clean_sales(none)
    roles = roles_of(cleaned.schema, exclude=[P.ID, P.LABEL])
    schema = cleaned.drop(P.ID, P.LABEL).schema
    return roles.table(spark, schema)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each category column of the cleaned sales with frequency rank."""
    _, cleaned = clean_sales(tables.house_sales(spark, data_dir))
    roles = roles_of(cleaned.schema, exclude=[P.ID, P.LABEL])
    return vocabulary_of(cleaned, roles.categories)


def _encoded_listings(spark: SparkSession, data_dir: str, listings: DataFrame | None = None):
    """Cleaned listings, the level indexes of their categories, and the numeric columns.

    Cleaning and levels are learned from the sales. Indicators follow the numerics
    in the model's input vector.
    """
    cleaning, cleaned = clean_sales(tables.house_sales(spark, data_dir))
    roles = roles_of(cleaned.schema, exclude=[P.ID, P.LABEL])
    vocabulary = vocabulary_of(cleaned, roles.categories)
    slots = indicator_slots(vocabulary, roles.categories, first=len(roles.numerics))
    rows = cleaning.transform(listings if listings is not None else tables.house_listings(spark, data_dir))
    return rows, level_indexes(rows, [P.ID], vocabulary, slots, roles.categories), roles.numerics


def index_listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level index of every listing's category values; unknown or null -> k."""
    _, indexes, _ = _encoded_listings(spark, data_dir)
    return indexes.select(P.ID, "column_name", "level_index")


def one_hot_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot entries of listings' categories: one row per known value."""
    _, indexes, _ = _encoded_listings(spark, data_dir)
    return indexes.where(F.col("level_index") < F.col("num_slots")).select(
        P.ID, "column_name", F.col("level_index").alias("slot"), F.lit(1.0).alias("value"), "num_slots")


def _feature_entries(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    rows, indexes, numerics = _encoded_listings(spark, data_dir, listings)
    known = indexes.where(F.col("level_index") < F.col("num_slots")).select(
        P.ID, (F.col("first_slot") + F.col("level_index")).alias("slot"), F.lit(1.0).alias("value"))
    return numeric_entries(rows, [P.ID], numerics).unionByName(known)


def assemble_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries (Id, slot, value) of each listing's model input vector."""
    return _feature_entries(spark, data_dir)


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled entries of the five listings with the smallest Id."""
    return _feature_entries(spark, data_dir, tables.house_listings(spark, data_dir).orderBy(P.ID).limit(5))


def _line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_outliers(tables.house_sales(spark, data_dir)).where(
        F.col(P.OUTLIER_AREA).isNotNull() & F.col(P.LABEL).isNotNull())


def price_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, coefficient and n of the converged elastic-net line on living area."""
    line = fit_elastic_net_line(_line_rows(spark, data_dir), P.OUTLIER_AREA, P.LABEL,
                                P.ELASTIC_NET["regParam"], P.ELASTIC_NET["elasticNetParam"])
    return spark.createDataFrame([(line.intercept, line.coefficient, line.n)],
                                 "intercept double, coefficient double, n bigint")


def price_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing priced with the converged line; a null area fails the job."""
    line = fit_elastic_net_line(_line_rows(spark, data_dir), P.OUTLIER_AREA, P.LABEL,
                                P.ELASTIC_NET["regParam"], P.ELASTIC_NET["elasticNetParam"])
    return tables.house_listings(spark, data_dir).select(
        P.ID, line.predict(P.OUTLIER_AREA, P.LABEL))


def price_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample rmse, mse, r2, log_rmse (and excluded count) of the line."""
    rows = _line_rows(spark, data_dir)
    line = fit_elastic_net_line(rows, P.OUTLIER_AREA, P.LABEL,
                                P.ELASTIC_NET["regParam"], P.ELASTIC_NET["elasticNetParam"])
    pred = rows.select(F.col(P.LABEL).alias("y"), line.predict(P.OUTLIER_AREA, "p"))
    return regression_metrics(pred, "y", "p").select("rmse", "mse", "r2", "log_rmse",
                                                     "log_excluded", "n")
