"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The MCD estimate is the mean and covariance of the subset of rows, a fixed fraction of the group,
whose covariance has the smallest determinant. A *concentration step* (C-step) refits on the rows
nearest to the current estimate, which never increases the determinant. C-steps run from two
initial estimates, the sample moments and the medians, and the better result is reweighted.

Each step is a single scan. Moments are pre-aggregated into narrow distance bins before the shuffle,
reducing a group of any size to a few hundred rows. The nearest bins are then summed until they
reach the target fraction. Estimates stay in a DataFrame because the number of groups is unbounded.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    min_by,
    percentile,
    struct,
    when,
)

from lapsewatch.operators.joins import Lookup

# A four-dimensional estimate takes about 200 bytes.
_MAX_BROADCAST_ESTIMATES = 200_000

_BANDS_PER_E_FOLD = 32

# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    shape, x = dof / 2, value / 2
    terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(400)
    )
    return sum(map(math.exp, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 256.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for the columns in ``min_spreads``. Input also needs ``group`` and ``draw``.

    ``draw`` is any evenly distributed value, used to salt very large groups. The square of each
    column's minimum spread is added to its variance. This keeps the covariance nonsingular when
    most rows of a group share a value, and sets a noise floor so small deviations are not flagged.
    """

    min_spreads: Mapping[str, float]
    support: float = 0.75
    reweighting_share: float = 0.975
    max_steps: int = 20
    tolerance: float = 0.01
    max_broadcast_rows: int = _MAX_BROADCAST_ESTIMATES

    def fit(self, points: DataFrame) -> Lookup:
        """Fit one estimate per ``group``. Materialize ``points``, as it is scanned repeatedly."""
        estimates = self._stored(self._starts(points))
        for _ in range(self.max_steps):
            estimates = self._stored(
                self._concentrated(self.with_distance(points, estimates))
            )
            if estimates.stored.filter(
                f"NOT previous - log_det < {self.tolerance}"
            ).isEmpty():
                break
        best = min_by(struct(*estimates.stored.columns), struct("log_det", "start"))
        raw_mcd = self._stored(
            estimates.stored.groupBy("group").agg(best.alias("it")).select("it.*")
        )
        cutoff = chi_square_quantile(self.reweighting_share, len(self.min_spreads))
        inliers = self.with_distance(points, raw_mcd).filter(
            col("squared_distance") <= cutoff
        )
        moments = inliers.groupBy("group").agg(*self._moments())
        return self._stored(
            self._from_moments(moments, self.reweighting_share, "group")
        )

    def with_distance(self, points: DataFrame, estimates: Lookup) -> DataFrame:
        """Add the group's estimate and Mahalanobis ``squared_distance``; null if it has none."""
        df = estimates.join(points, ["group"], "draw", "left")
        for i, name in enumerate(self.min_spreads):
            explained = "".join(f" - factor_{i}_{k} * white_{k}" for k in range(i))
            whitened = f"({name} - centre_{i}{explained}) / factor_{i}_{i} AS white_{i}"
            df = df.selectExpr("*", whitened)
        sum_of_squares = " + ".join(f"white_{i} * white_{i}" for i in self._axes)
        return df.selectExpr("*", f"{sum_of_squares} AS squared_distance")

    @property
    def _axes(self) -> range:
        return range(len(self.min_spreads))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        """Lower-triangular matrix indices, in column-major order."""
        return [(i, j) for j, i in combinations_with_replacement(self._axes, 2)]

    def _stored(self, estimates: DataFrame) -> Lookup:
        return Lookup.of(estimates, self.max_broadcast_rows)

    def _moments(self) -> list[Column]:
        names = list(self.min_spreads)
        return [
            expr("double(count(*)) AS size"),
            *(expr(f"sum({names[i]}) AS sum_{i}") for i in self._axes),
            *(
                expr(f"sum({names[i]} * {names[j]}) AS sum_{i}_{j}")
                for i, j in self._pairs
            ),
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: sample moments, and medians with IQR scales."""
        # Quantize to 1/8 of the minimum spread so the percentile buffers few distinct values.
        quartiles = [
            (percentile(F.round(col(name) * 8 / spread), [0.25, 0.5, 0.75])).alias(
                f"grid_{i}"
            )
            for i, (name, spread) in enumerate(self.min_spreads.items())
        ]
        summary = points.groupBy("group").agg(*self._moments(), *quartiles)
        exploded = summary.withColumn("start", explode(lit(["moments", "medians"])))
        robust_cols = {f"cov_{i}_{j}": lit(0.0) for i, j in self._pairs}
        for i, spread in enumerate(self.min_spreads.values()):
            q1, median, q3 = (col(f"grid_{i}")[k] * spread / 8 for k in range(3))
            robust_cols |= {
                f"centre_{i}": median,
                f"cov_{i}_{i}": ((q3 - q1) / _STANDARD_NORMAL_IQR) ** 2,
            }
        initial_cols = {
            name: when(col("start") == "medians", robust_cols[name]).otherwise(
                moment_col
            )
            for name, moment_col in self._centre_and_covariance(1.0).items()
        }
        initial_estimates = self._factored(
            exploded.withColumns(initial_cols), "group", "start"
        )
        return initial_estimates.withColumn("log_det", lit(math.inf))

    def _concentrated(self, distances: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest rows, weighting the boundary bin fractionally."""
        keys = ["group", "start", "previous"]
        distance_bin = floor(log1p("squared_distance") * _BANDS_PER_E_FOLD)
        binned = distances.withColumns(
            {"previous": col("log_det"), "band": distance_bin}
        )
        bin_moments = binned.groupBy(*keys, "band").agg(*self._moments())
        window = Window.partitionBy(*keys)
        support_size = ceil(F.sum("size").over(window) * self.support)
        preceding_size = F.sum("size").over(window.orderBy("band")) - col("size")
        moment_names = [
            name for name in bin_moments.columns if name not in (*keys, "band")
        ]
        moments = (
            bin_moments.withColumn(
                "part", least((support_size - preceding_size) / col("size"), lit(1.0))
            )
            .filter("part > 0")
            .groupBy(*keys)
            .agg(*(expr(f"sum(part * {name}) AS {name}") for name in moment_names))
        )
        return self._from_moments(moments, self.support, *keys)

    def _from_moments(
        self, moments: DataFrame, fraction: float, *keys: str
    ) -> DataFrame:
        """Estimate from a group's central ``fraction``, with a normal consistency correction."""
        dof = len(self.min_spreads)
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )
        return self._factored(
            moments.withColumns(self._centre_and_covariance(correction)), *keys
        )

    def _centre_and_covariance(self, correction: float) -> dict[str, Column]:
        return {f"centre_{i}": expr(f"sum_{i} / size") for i in self._axes} | {
            f"cov_{i}_{j}": expr(f"(sum_{i}_{j} - sum_{i} * sum_{j} / size) / size")
            * correction
            for i, j in self._pairs
        }

    def _factored(self, df: DataFrame, *keys: str) -> DataFrame:
        """Replace the covariance with its Cholesky factor and log-determinant."""
        for j, spread in enumerate(self.min_spreads.values()):
            residuals = {
                i: f"cov_{i}_{j}"
                + "".join(f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j))
                for i in self._axes[j:]
            }
            residuals[j] += f" + {spread**2!r}D"
            factor_exprs = (
                f"({residual}) / sqrt({residuals[j]}) AS factor_{i}_{j}"
                for i, residual in residuals.items()
            )
            df = df.selectExpr("*", *factor_exprs)
        return df.selectExpr(
            *keys,
            *(f"centre_{i}" for i in self._axes),
            *(f"factor_{i}_{j}" for i, j in self._pairs),
            " + ".join(f"2 * ln(factor_{i}_{i})" for i in self._axes) + " AS log_det",
        )
