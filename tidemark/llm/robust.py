"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's points, which makes it
robust to outliers. It is computed with concentration steps, or C-steps (Rousseeuw and Van Driessen, "A Fast Algorithm
for the Minimum Covariance Determinant Estimator", 1999): select the points nearest to the current estimate, then refit
on them. The steps run from two initializations, the medians and the means, and the result with the smaller determinant
is used.

Each step is one pass over the points. Moments are partially aggregated into narrow distance bins (rings) before the
shuffle, so a large group sends no more data to a single task than a small one.
"""

import functools
import itertools
import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log,
    log1p,
    octet_length,
    rint,
    row_number,
    sqrt,
    to_json,
)

from tidemark.frames import MAX_BROADCAST_BYTES, union_all
from tidemark.sources.workspace import materialize

# Points are quantized to this grid so that duplicates can be merged and sums are exact in any order.
_GRID = 128

# Each bin's width is about 1.5% of its squared distance. Points in the same bin are treated as tied.
_RINGS_PER_LOG = 64


@dataclass(frozen=True)
class ConcentrationSettings:
    """Settings for the MCD estimator."""

    # Fraction of a group's points used to fit the estimate.
    support: float = 0.75
    # Iteration stops once a step lowers the log-determinant by no more than this, or after ``max_steps``.
    tolerance: float = 0.01
    max_steps: int = 30


def with_mahalanobis_distances(
    df: DataFrame,
    min_stddevs: Sequence[float],
    settings: ConcentrationSettings = ConcentrationSettings(),
) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each ``point`` from the MCD estimate of its ``group``.

    ``point`` is an array of doubles, or null to exclude the row from the estimate. ``group`` is a struct with nullable
    fields. The input is scanned twice. Each coordinate's variance is regularized by adding the square of its minimum
    standard deviation, so an estimate exists even if a coordinate is constant or all points are identical. For
    normally distributed data, the distances follow a chi-squared distribution.
    """
    exprs = _MahalanobisExpressions(min_stddevs, settings.support)
    coordinates = {
        f"x{axis}": rint(col("point")[axis] * _GRID) / _GRID for axis in exprs.axes
    }
    quantized = df.withColumns(coordinates)
    points = (
        quantized.filter("point IS NOT NULL")
        .groupBy("group", *coordinates)
        .agg(count("*").alias("n"))
    )
    points = materialize(points, "points")

    estimates = materialize(exprs.starts(points), "estimates")
    row_bytes = octet_length(to_json("group")) + 8 * len(estimates.columns) + 64
    join_hint = (
        "broadcast"
        if (estimates.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        else "merge"
    )
    step_estimates = []
    for _ in range(settings.max_steps):
        step_estimates.append(
            materialize(
                exprs.concentrated(points.join(estimates.hint(join_hint), "group")),
                "estimates",
            )
        )
        estimates = step_estimates[-1].filter(
            col("log_det_before") - col("log_det") > settings.tolerance
        )
        if estimates.isEmpty():
            break

    is_best = (
        row_number().over(
            Window.partitionBy("group").orderBy("log_det", "start", "log_det_before")
        )
        == 1
    )
    estimates = materialize(
        union_all(step_estimates).withColumn("best", is_best).filter("best"),
        "estimates",
    )
    return quantized.join(estimates.hint(join_hint), "group", "left").select(
        *df.columns, exprs.distance.alias("distance")
    )


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF with ``dof`` degrees of freedom at a positive value."""
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert the chi-squared CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class _MahalanobisExpressions:
    """Expressions over points ``x0, ...`` and estimates, with means ``m0, ...`` and Cholesky factor ``l0_0, ...``."""

    def __init__(self, min_stddevs: Sequence[float], support: float):
        self.axes = range(len(min_stddevs))
        self._least_spreads = min_stddevs
        self._support = support
        self._pairs = [(row, column) for row in self.axes for column in range(row + 1)]
        # Consistency correction: the central points of a normal distribution understate its covariance by this factor.
        self._shrinkage = (
            chi_squared_cdf(
                chi_squared_quantile(support, len(self.axes)), len(self.axes) + 2
            )
            / support
        )

        whitened: list[Column] = []
        for row in self.axes:
            explained = _sum_columns(
                col(f"l{row}_{column}") * value for column, value in enumerate(whitened)
            )
            whitened.append(
                (col(f"x{row}") - col(f"m{row}") - explained) / col(f"l{row}_{row}")
            )
        self.distance = _sum_columns(F.pow(value, 2) for value in whitened)

    def starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: medians with the minimum stddevs, and sample mean and covariance."""
        medians = points.groupBy("group").agg(
            *(expr(f"percentile(x{i}, 0.5, n) AS m{i}") for i in self.axes)
        )
        diagonal_factor = {
            f"l{i}_{j}": lit(float(self._least_spreads[i] * (i == j)))
            for i, j in self._pairs
        }
        robust = medians.withColumns(diagonal_factor | {"start": lit(0)})
        classical = self._estimated(
            points.groupBy("group").agg(*self._moments)
        ).withColumn("start", lit(1))
        return robust.unionByName(classical.select(robust.columns)).withColumn(
            "log_det", lit(math.inf)
        )

    def concentrated(self, points_with_estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit each estimate on the distance bins that contain its nearest points."""
        keys = ["group", "start", "log_det_before"]
        distance_bin = floor(log1p(self.distance) * _RINGS_PER_LOG).alias("ring")
        points = points_with_estimates.withColumn("log_det_before", col("log_det"))
        bins = points.groupBy(*keys, distance_bin).agg(*self._moments)
        window = Window.partitionBy(*keys)
        is_in_support = F.sum("n").over(window.orderBy("ring")) - col(
            "n"
        ) < self._support * F.sum("n").over(window)
        support_bins = bins.withColumn("is_inner", is_in_support).filter("is_inner")
        moment_sums = support_bins.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in bins.columns[len(keys) + 1 :])
        )
        return self._estimated(moment_sums)

    @functools.cached_property
    def _moments(self) -> list[Column]:
        first_moments = (f"sum(n * x{i}) AS m{i}" for i in self.axes)
        second_moments = (f"sum(n * x{i} * x{j}) AS l{i}_{j}" for i, j in self._pairs)
        return list(
            map(expr, itertools.chain(["sum(n) AS n"], first_moments, second_moments))
        )

    def _estimated(self, moment_sums: DataFrame) -> DataFrame:
        return functools.reduce(
            lambda df, columns: df.withColumns(columns), self._factoring, moment_sums
        ).drop("n")

    @functools.cached_property
    def _factoring(self) -> list[dict[str, Column]]:
        """Projections that turn moment sums into means, then covariances, then the Cholesky factor column by column."""

        def covariance(i: int, j: int) -> Column:
            return expr(
                f"l{i}_{j} / n - m{i} * m{j}"
            ) / self._shrinkage + self._least_spreads[i] ** 2 * (i == j)

        def residual(i: int, j: int) -> Column:
            return col(f"l{i}_{j}") - _sum_columns(
                col(f"l{i}_{k}") * col(f"l{j}_{k}") for k in range(j)
            )

        projections = [{f"m{i}": expr(f"m{i} / n") for i in self.axes}]
        projections.append({f"l{i}_{j}": covariance(i, j) for i, j in self._pairs})
        for j in self.axes:
            projections.append(
                {
                    f"l{i}_{j}": residual(i, j) / sqrt(residual(j, j))
                    for i in self.axes[j:]
                }
            )
        return [
            *projections,
            {"log_det": 2 * _sum_columns(log(f"l{i}_{i}") for i in self.axes)},
        ]


def _sum_columns(terms: Iterable[Column]) -> Column:
    return functools.reduce(operator.add, terms, lit(0.0))
