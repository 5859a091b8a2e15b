"""Closed-form elastic-net line for one feature.

For one feature with an intercept, standardized feature and label, the
converged elastic-net fit has a closed form in the population moments:

    w = S(cov(x, y) / sx, lambda * alpha) / (sx * (1 + lambda * (1 - alpha) / sy))
    b = mean(y) - w * mean(x)

with S(z, t) = sign(z) * max(|z| - t, 0). It needs one aggregation pass and
gives the exact optimum that an iterative solver approaches, so it prices
rows and checks the iterative fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Line:
    intercept: float
    coefficient: float
    n: int

    def predict(self, x: Column | str, name: str = "prediction") -> Column:
        """b + w * x; a null x fails the job instead of dropping the row."""
        x = F.col(x) if isinstance(x, str) else x
        return F.when(x.isNull(), F.raise_error(F.lit("null feature value: cannot price row"))) \
            .otherwise(F.lit(self.intercept) + F.lit(self.coefficient) * x.cast("double")) \
            .cast("double").alias(name)


def line_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of population moments over rows where both x and y are known."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.avg(xs).alias("mx"), F.avg(ys).alias("my"),
        F.stddev_pop(xs).alias("sx"), F.stddev_pop(ys).alias("sy"),
        F.covar_pop(xs, ys).alias("cxy"), F.count(F.lit(1)).alias("n"),
    )


def soft_threshold(z: float, t: float) -> float:
    return (1.0 if z > 0 else -1.0 if z < 0 else 0.0) * max(abs(z) - t, 0.0)


def fit_elastic_net_line(df: DataFrame, x: str, y: str, reg_param: float = 0.8,
                         elastic_net_param: float = 0.2) -> Line:
    """Exact elastic-net line of y on x. Only six moments reach the driver."""
    m = line_moments(df, x, y).first()
    n = int(m["n"])
    if n == 0 or not m["sx"]:
        return Line(float(m["my"]) if m["my"] is not None else float("nan"), 0.0, n)
    sx, sy = float(m["sx"]), float(m["sy"])
    shrink = soft_threshold(float(m["cxy"]) / sx, reg_param * elastic_net_param)
    denom = sx * (1.0 + reg_param * (1.0 - elastic_net_param) / sy) if sy else sx
    w = shrink / denom
    return Line(float(m["my"]) - w * float(m["mx"]), w, n)
