"""Per-key linear regressions, solved in closed form from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MOMENTS = [
    "count(*) AS n",
    "avg(y) AS mean_y",
    "avg(x1) AS mean1",
    "avg(x2) AS mean2",
    "var_pop(x1) AS var1",
    "var_pop(x2) AS var2",
    "covar_pop(x1, x2) AS cov12",
    "covar_pop(x1, y) AS cov1y",
    "covar_pop(x2, y) AS cov2y",
]


def fit_two_slopes(
    points: DataFrame, keys: Sequence[str], *extra_aggs: Column, ridge: float = 0.0
) -> DataFrame:
    """Fit ``y = intercept + slope1 * x1 + slope2 * x2`` per key by least squares.

    The result also includes the number of points ``n``, the variances ``var1`` and ``var2``, the
    covariance ``cov12`` and any ``extra_aggs``. ``ridge`` is added to both variances and shrinks
    the slopes towards 0. The coefficients are null where the fit is underdetermined.
    """
    ridge_var1 = f"(var1 + {ridge}D)"
    ridge_var2 = f"(var2 + {ridge}D)"
    determinant = f"{ridge_var1} * {ridge_var2} - cov12 * cov12"
    return (
        points.groupBy(*keys)
        .agg(*map(expr, _MOMENTS), *extra_aggs)
        .selectExpr(
            "*",
            f"try_divide(cov1y * {ridge_var2} - cov2y * cov12, {determinant}) AS slope1",
            f"try_divide(cov2y * {ridge_var1} - cov1y * cov12, {determinant}) AS slope2",
        )
        .selectExpr("*", "mean_y - slope1 * mean1 - slope2 * mean2 AS intercept")
    )
