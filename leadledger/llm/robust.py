"""Robust per-group Mahalanobis distances from minimum covariance determinant (MCD) estimates.

Starting from each group's medians, concentration steps (Rousseeuw and Van Driessen, 1999) select
the rows closest under the current estimate and re-estimate from them. Each step is one Spark
aggregation over all rows. Rows are aggregated into narrow distance bins, so each task shuffles
only a few hundred partial sums per group regardless of its size. Estimates stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.llm.tasks import materialize
from leadledger.operators.frames import join_many_to_one

# Each bin spans about 3% of the squared distance. The bin at the subset cutoff gets partial weight.
_BINS_PER_LOG = 32
# Stop once no group's log determinant drops by more than this (1% of a standard deviation).
_TOLERANCE = 0.02


def with_robust_distance(
    df: DataFrame,
    group_column: str,
    std_floors: Mapping[str, float],
    support: float = 0.75,
) -> DataFrame:
    """Add ``distance``, each row's squared Mahalanobis distance under its group's MCD estimate.

    Args:
        df: Scanned once per step, so it should be materialized. Columns used must be non-null.
        std_floors: Maps each feature column to a standard deviation floor, whose square is added
            to the estimated variance. This keeps the covariance non-singular when most of a group
            shares one value or a group has a single row.
        support: Fraction of each group included in its support subset.
    """
    n_features = len(std_floors)
    variance_floors = [floor**2 for floor in std_floors.values()]
    points = df.withColumns(
        {f"_x{i}": F.col(name) for i, name in enumerate(std_floors)}
    )
    vectors = points.select(group_column, *(f"_x{i}" for i in range(n_features)))

    estimates = materialize(
        _initial_median_estimates(vectors, group_column, variance_floors), "estimates"
    )
    while not estimates.filter(F.col("_gain") > _TOLERANCE).isEmpty():
        estimates = materialize(
            _concentration_step(
                vectors, estimates, group_column, variance_floors, support
            ),
            "estimates",
        )
    return _with_distance(points, estimates, group_column, n_features).select(
        *df.columns, "distance"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + k for k in range(1000))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in shapes
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the indices of a matrix's lower triangle in column-major order."""
    return [(i, j) for j, i in combinations_with_replacement(range(size), 2)]


def _initial_median_estimates(
    vectors: DataFrame, group_column: str, variance_floors: list[float]
) -> DataFrame:
    n_features = len(variance_floors)
    quartiles = vectors.groupBy(group_column).agg(
        *(
            F.expr(f"percentile_approx(_x{i}, array(.25, .5, .75), 1000) _q{i}")
            for i in range(n_features)
        )
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    variance_exprs = [
        f"pow((_q{i}[2] - _q{i}[0]) / 1.349, 2) + {variance_floors[i]}D"
        for i in range(n_features)
    ]
    initial_estimates = quartiles.selectExpr(
        group_column,
        *(f"_q{i}[1] _m{i}" for i in range(n_features)),
        *(
            f"{variance_exprs[i] if i == j else '0D'} _c{i}_{j}"
            for i, j in _lower_triangle_indices(n_features)
        ),
    )
    # The initial estimate is not based on a subset, so its determinant is not a valid baseline.
    infinity = F.lit(math.inf)
    return _factorize(initial_estimates, group_column, n_features).withColumns(
        {"_log_det": infinity, "_gain": infinity}
    )


def _concentration_step(
    vectors: DataFrame,
    estimates: DataFrame,
    group_column: str,
    variance_floors: list[float],
    support: float,
) -> DataFrame:
    """Re-estimate each group's mean and covariance from its closest ``support`` fraction."""
    n_features = len(variance_floors)
    moments = {f"_m{i}": f"_x{i}" for i in range(n_features)}
    moments |= {
        f"_s{i}_{j}": f"_x{i} * _x{j}" for i, j in _lower_triangle_indices(n_features)
    }
    bins = (
        _with_distance(vectors, estimates, group_column, n_features)
        .groupBy(
            group_column,
            "_log_det",
            F.floor(F.log1p("distance") * _BINS_PER_LOG).alias("_bin"),
        )
        .agg(
            F.count("*").alias("_n"),
            *(F.expr(f"sum({x}) {name}") for name, x in moments.items()),
        )
    )
    group_window = Window.partitionBy(group_column)
    preceding_count = F.sum("_n").over(group_window.orderBy("_bin")) - F.col("_n")
    remaining_count = F.ceil(F.sum("_n").over(group_window) * support) - preceding_count
    subset_moments = (
        bins.withColumn("_share", F.least(remaining_count / F.col("_n"), F.lit(1.0)))
        .filter(F.col("_share") > 0)
        .groupBy(group_column, F.col("_log_det").alias("_lowest"))
        .agg(
            *(
                F.expr(f"sum(_share * {name}) / sum(_share * _n) {name}")
                for name in moments
            )
        )
    )
    # Consistency correction: truncating a normal distribution shrinks covariance by this factor.
    correction = support / _chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    covariances = subset_moments.selectExpr(
        "*",
        *(
            f"(_s{i}_{j} - _m{i} * _m{j}) * {correction}D + {variance_floors[i] * (i == j)}D _c{i}_{j}"
            for i, j in _lower_triangle_indices(n_features)
        ),
    )
    log_det = F.expr(" + ".join(f"2 * ln(_l{i}_{i})" for i in range(n_features)))
    convergence = {
        "_gain": F.col("_lowest") - log_det,
        "_log_det": F.least("_lowest", log_det),
    }
    return (
        _factorize(covariances, group_column, n_features, "_lowest")
        .withColumns(convergence)
        .drop("_lowest")
    )


def _factorize(
    covariances: DataFrame, group_column: str, n_features: int, *extra_columns: str
) -> DataFrame:
    """Return each group's means and the Cholesky factor of its covariance matrix."""
    for j in range(n_features):
        residuals = [
            " - ".join([f"_c{i}_{j}", *(f"_l{i}_{k} * _l{j}_{k}" for k in range(j))])
            for i in range(n_features)
        ]
        factor_exprs = (
            f"({residuals[i]}) / sqrt({residuals[j]}) _l{i}_{j}"
            for i in range(j, n_features)
        )
        covariances = covariances.selectExpr("*", *factor_exprs)
    means = (f"_m{i}" for i in range(n_features))
    return covariances.select(
        group_column,
        *extra_columns,
        *means,
        *(f"_l{i}_{j}" for i, j in _lower_triangle_indices(n_features)),
    )


def _with_distance(
    points: DataFrame, estimates: DataFrame, group_column: str, n_features: int
) -> DataFrame:
    """Add ``distance`` by whitening each point with forward substitution and summing squares."""
    points = join_many_to_one(points, estimates, group_column)
    for i in range(n_features):
        residual = " - ".join(
            [f"_x{i} - _m{i}", *(f"_l{i}_{k} * _z{k}" for k in range(i))]
        )
        points = points.selectExpr("*", f"({residual}) / _l{i}_{i} _z{i}")
    return points.withColumn(
        "distance", F.expr(" + ".join(f"_z{i} * _z{i}" for i in range(n_features)))
    )
