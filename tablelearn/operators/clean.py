"""Cleaning steps for raw tables, as plain functions and as pipeline stages.

Stateless steps are ``Transformer``s with JSON-serialisable parameters, so a
saved ``PipelineModel`` carries them and a reloaded model cleans raw rows the
same way. Learning steps live in :mod:`tablelearn.operators.impute`.
"""

from __future__ import annotations

from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outlier_mask(area: str = "GrLivArea", price: str = "SalePrice",
                 max_area: float = 4000.0, min_price: float = 300000.0) -> Column:
    """True for rows to keep: NOT (area > max_area AND price < min_price).

    SQL three-valued logic applies: a row whose test is unknown, such as a
    large area with no price, is not kept. Rows exactly on a bound stay.
    """
    return ~((F.col(area) > F.lit(max_area)) & (F.col(price) < F.lit(min_price)))


def filter_outliers(df: DataFrame, area: str = "GrLivArea", price: str = "SalePrice",
                    max_area: float = 4000.0, min_price: float = 300000.0) -> DataFrame:
    """Drop labeled rows with a large living area but a low price.

    Applied to training rows only; rows to score are never filtered. The
    predicate is pushed into the Parquet scan.
    """
    return df.where(outlier_mask(area, price, max_area, min_price))


class ReplaceSentinel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace an exact sentinel text (``NA``) with a fixed level per column.

    Only the exact text is replaced; other spellings, blanks and nulls stay.
    """

    replacements = Param(Params._dummy(), "replacements",
                         "map of column name to the level that replaces the sentinel")
    sentinel = Param(Params._dummy(), "sentinel", "text that marks a missing value",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, replacements: dict | None = None, sentinel: str = "NA"):
        super().__init__()
        self._setDefault(replacements={}, sentinel="NA")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        marker = self.getOrDefault(self.sentinel)
        reps = self.getOrDefault(self.replacements)
        return df.withColumns({
            c: F.when(F.col(c) == F.lit(marker), F.lit(v)).otherwise(F.col(c))
            for c, v in reps.items()
        })


class FillNulls(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Set nulls in the listed columns to a constant, keeping each column's type.

    ``DataFrame.fillna`` casts the constant to each column's type, so a float
    column filled with 0 stays float (a CASE with an int literal would widen it).
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to fill",
                      typeConverter=TypeConverters.toListString)
    value = Param(Params._dummy(), "value", "fill value", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, value: float = 0.0):
        super().__init__()
        self._setDefault(inputCols=[], value=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        value = self.getOrDefault(self.value)
        if not cols:
            return df
        if float(value).is_integer():
            value = int(value)
        return df.fillna(value, subset=cols)


class SumColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Append ``outputCol`` = sum of ``inputCols``; null when any term is null."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to add",
                      typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "name of the sum",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "total"):
        super().__init__()
        self._setDefault(inputCols=[], outputCol="total")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = [F.col(c) for c in self.getOrDefault(self.inputCols)]
        return df.withColumn(self.getOrDefault(self.outputCol), reduce(lambda a, b: a + b, terms))


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Remove columns that carry no information (for example a constant column)."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to drop",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.getOrDefault(self.inputCols))
