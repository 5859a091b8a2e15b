"""Imputers that learn from labeled rows and reuse what they learned for scoring.

* :class:`GroupMeanImputer` fills a numeric column with its group's mean
  (falling back to the overall mean), for example lot frontage by neighborhood.
  MLlib's ``Imputer`` has no grouping.
* :class:`SentinelModeImputer` learns the most common real level of text
  columns whose sentinel text (``NA``) marks a missing value. MLlib's
  ``Imputer`` is numeric only.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.clean import ReplaceSentinel
from tablelearn.session import checkpoint_root

_MEAN = "__tl_group_mean"

#: Up to so many group means are sent to every executor, so that no row moves to meet its mean.
BROADCAST_GROUPS = 100_000


class _GroupMeanParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "numeric column to fill",
                     typeConverter=TypeConverters.toString)
    groupCol = Param(Params._dummy(), "groupCol", "column whose value picks the mean",
                     typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "filled column (default: inputCol)",
                      typeConverter=TypeConverters.toString)
    unmatched = Param(Params._dummy(), "unmatched",
                      "rows whose group has no learned mean: 'overall' fills them with "
                      "the overall mean; 'drop' removes them, as an inner join would",
                      typeConverter=TypeConverters.toString)

    def _out(self) -> str:
        if self.isSet(self.outputCol):
            return self.getOrDefault(self.outputCol)
        return self.getOrDefault(self.inputCol)


class GroupMeanImputer(Estimator, _GroupMeanParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the mean of ``inputCol`` per ``groupCol`` value and overall.

    Means are over non-null values; repeated rows count each time. A group
    whose values are all null learns no mean. The fitted means are written to
    the checkpoint folder, so the model does not hold the training lineage.
    """

    @keyword_only
    def __init__(self, inputCol: str | None = None, groupCol: str | None = None,
                 outputCol: str | None = None, unmatched: str = "overall"):
        super().__init__()
        self._setDefault(unmatched="overall")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "GroupMeanImputerModel":
        value, group = self.getOrDefault(self.inputCol), self.getOrDefault(self.groupCol)
        checkpoint_root(df.sparkSession)
        # Partial aggregation before the shuffle: a hot group costs one row per task.
        stats = df.groupBy(group).agg(
            F.sum(F.col(value).cast("double")).alias("sum"),
            F.count(F.col(value)).alias("count"),
        ).checkpoint(eager=True)
        totals = stats.agg(
            (F.sum("sum") / F.sum("count")).alias("overall"),
            F.count(F.when((F.col("count") > 0) & F.col(group).isNotNull(), 1)).alias("groups"),
        ).first()
        means = stats.where((F.col("count") > 0) & F.col(group).isNotNull()).select(
            group, (F.col("sum") / F.col("count")).alias(_MEAN)
        )
        model = GroupMeanImputerModel(
            inputCol=value, groupCol=group, outputCol=self._out(),
            unmatched=self.getOrDefault(self.unmatched),
            overallMean=totals["overall"], numGroups=int(totals["groups"]),
        )
        model._means = means
        return model


class GroupMeanImputerModel(Model, _GroupMeanParams, MLReadable, MLWritable):
    """Fills nulls from the learned group means; saved as metadata plus Parquet."""

    overallMean = Param(Params._dummy(), "overallMean", "mean over all non-null values")
    numGroups = Param(Params._dummy(), "numGroups", "number of groups with a mean",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str | None = None, groupCol: str | None = None,
                 outputCol: str | None = None, unmatched: str = "overall",
                 overallMean: float | None = None, numGroups: int = 0):
        super().__init__()
        self._setDefault(unmatched="overall", numGroups=0, overallMean=None)
        self._set(**self._input_kwargs)
        self._means: DataFrame | None = None

    @property
    def means(self) -> DataFrame:
        """One row per group: the group value and its learned mean."""
        group = self.getOrDefault(self.groupCol)
        return self._means.withColumnRenamed(_MEAN, "mean").select(group, "mean")

    def _transform(self, df: DataFrame) -> DataFrame:
        value, group = self.getOrDefault(self.inputCol), self.getOrDefault(self.groupCol)
        out = self._out()
        how = "inner" if self.getOrDefault(self.unmatched) == "drop" else "left"
        # Spark guesses the size of the means from the table that they were learned on, and would
        # shuffle all rows by group for a few means.
        few = self.getOrDefault(self.numGroups) <= BROADCAST_GROUPS
        joined = df.join(F.broadcast(self._means) if few else self._means, on=group, how=how)
        overall = self.getOrDefault(self.overallMean)
        filled = F.coalesce(F.col(value).cast("double"), F.col(_MEAN),
                            F.lit(overall).cast("double"))
        cols = [F.col(c) for c in df.columns if c != out]
        if out in df.columns:
            cols = [filled.alias(out) if c == out else F.col(c) for c in df.columns]
        else:
            cols.append(filled.alias(out))
        return joined.select(*cols)

    def write(self) -> MLWriter:
        return _GroupMeanWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _GroupMeanReader(cls)


class _GroupMeanWriter(MLWriter):
    def __init__(self, instance: GroupMeanImputerModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance._means.write.mode("overwrite").parquet(f"{path}/data")


class _GroupMeanReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GroupMeanImputerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance._resetUid(metadata["uid"])
        instance._means = self.sparkSession.read.parquet(f"{path}/data")
        return instance


def column_modes(df: DataFrame, columns: list[str], sentinel: str | None = "NA") -> DataFrame:
    """Most common value of each text column, ignoring nulls and the sentinel.

    One row per column, in the given order: ``column_name``, ``mode_level``,
    ``mode_count``. Ties go to the smaller text (code-point order). A column
    with no real value gets a null level and count 0. The columns are unpivoted
    and counted with a partial aggregation, so a dominant level costs one row
    per task before the shuffle.
    """
    spark = df.sparkSession
    long = df.select(*columns).unpivot([], columns, "column_name", "level").where(
        F.col("level").isNotNull()
    )
    if sentinel is not None:
        long = long.where(F.col("level") != F.lit(sentinel))
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct(F.col("level"), F.col("n")),
                 F.struct(-F.col("n"), F.col("level"))).alias("best")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name string, ord int")
    return (
        names.join(best, "column_name", "left")
        .select(
            "column_name",
            F.col("best.level").alias("mode_level"),
            F.coalesce(F.col("best.n"), F.lit(0)).cast("bigint").alias("mode_count"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


class SentinelModeImputer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn, per text column, the level that should replace the sentinel text.

    Fitting returns a :class:`ReplaceSentinel` holding the learned levels. Only
    one row per column reaches the driver.
    """

    inputCols = Param(Params._dummy(), "inputCols", "text columns",
                      typeConverter=TypeConverters.toListString)
    sentinel = Param(Params._dummy(), "sentinel", "text that marks a missing value",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, sentinel: str = "NA"):
        super().__init__()
        self._setDefault(inputCols=[], sentinel="NA")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ReplaceSentinel:
        marker = self.getOrDefault(self.sentinel)
        modes = column_modes(df, self.getOrDefault(self.inputCols), marker).collect()
        learned = {r["column_name"]: r["mode_level"] for r in modes if r["mode_level"] is not None}
        return ReplaceSentinel(replacements=learned, sentinel=marker)
