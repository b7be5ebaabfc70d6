"""Minimum covariance determinant (MCD) estimates for any number of groups at once, using built-in Spark functions.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits the mean and covariance to the rows closest to
the previous fit, which lowers the determinant. C-steps run from two initial fits, based on the medians and the means,
and the result with the lower determinant is selected. Each step is a single scan: rows are aggregated into narrow
distance bins, which are included in ascending order until the support fraction is reached, with the last bin partially
weighted. This avoids sorting or collecting the rows of a group, regardless of its size.

As in the regularised estimator (Boudt et al., 2020), a fixed variance is added to each dimension, since a feature
that is constant across most rows would make the covariance singular.

A fit consists of the `mean` vector, the inverse covariance as a row-major upper triangle (`precision`), and `log_det`.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    least,
    log1p,
    percentile,
    rint,
    struct,
)

from stopclock.llm.frames import broadcast_if_small, settle
from stopclock.sources.scratch import release

# Consecutive bin edges are about 2% apart in squared distance.
BINS_PER_LOG_UNIT = 50
# Iteration stops when no group's best log determinant decreases by more than this.
TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    half, shape = value / 2, dof / 2
    return sum(
        exp((shape + term) * log(half) - half - lgamma(shape + term + 1))
        for term in range(int(value) + 100)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance between a row's `vector` and the fit joined to it."""
    terms = [
        f"{1 if i == j else 2} * precision[{flat_index}] * (vector[{i}] - mean[{i}]) * (vector[{j}] - mean[{j}])"
        for flat_index, (i, j) in enumerate(_upper_triangle_indices(n_dims))
    ]
    return expr(f"abs({' + '.join(terms)})")


def fit_groups(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """Fit an MCD estimate per `cohort`, using the `support` fraction of rows with the most concentrated `vector`s.

    `std_floors` are per-dimension standard deviations whose squares are added to the covariance diagonal.
    `points` is scanned once per step.
    """
    n_dims = len(std_floors)
    # Trimming a normal distribution shrinks its covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    fits = settle(_compute_initial_fits(points, std_floors))
    n_fits = fits.count()
    for _ in range(max_steps):
        moments = _compute_trimmed_moments(
            points.join(broadcast_if_small(fits, n_fits), "cohort"), n_dims, support
        )
        previous_fits = fits
        fits = settle(_invert_covariance(moments, std_floors, consistency_factor))
        release(previous_fits)
        gains = fits.groupBy("cohort").agg(
            expr("min(previous_log_det) - min(log_det) AS gain")
        )
        if gains.where(col("gain") > TOLERANCE).isEmpty():
            break
    best_fit = F.min(struct("log_det", "start", "mean", "precision")).alias("best")
    return settle(
        fits.groupBy("cohort")
        .agg(best_fit)
        .select("cohort", "best.mean", "best.precision", "best.log_det")
    )


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _compute_initial_fits(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Compute two diagonal initial fits per group. Quartiles use rounded values to bound their cardinality."""
    agg_exprs = []
    for i, floor in enumerate(std_floors):
        rounded = rint(col("vector")[i] / floor * 4) * floor / 4
        agg_exprs.append(percentile(rounded, [0.25, 0.5, 0.75]).alias(f"quartiles_{i}"))
        agg_exprs += [
            expr(f"avg(vector[{i}]) AS mean_{i}"),
            expr(f"var_pop(vector[{i}]) AS variance_{i}"),
        ]

    def build_fit_sql(centre_template: str, variance_template: str) -> str:
        means = ", ".join(centre_template.format(i) for i in range(len(std_floors)))
        diagonal = [
            f"1 / ({variance_template.format(i)} + {floor**2}D)"
            for i, floor in enumerate(std_floors)
        ]
        entries = [
            diagonal[i] if i == j else "0D"
            for i, j in _upper_triangle_indices(len(std_floors))
        ]
        return f"named_struct('mean', array({means}), 'precision', array({', '.join(entries)}))"

    robust_fit_sql = build_fit_sql(
        "quartiles_{0}[1]", "pow((quartiles_{0}[2] - quartiles_{0}[0]) / 1.349D, 2)"
    )
    return (
        points.groupBy("cohort")
        .agg(*agg_exprs)
        .selectExpr(
            "cohort",
            f"posexplode(array({robust_fit_sql}, {build_fit_sql('mean_{0}', 'variance_{0}')})) AS (start, fit)",
        )
        .selectExpr("cohort", "start", "fit.*", "double('inf') AS log_det")
    )


def _compute_trimmed_moments(
    points_with_fits: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute the first and second raw moments of the closest rows, per group and initial fit."""
    terms = {f"m_{i}": f"vector[{i}]" for i in range(n_dims)}
    terms |= {
        f"m_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(n_dims)
    }
    distance_bin = F.floor(
        BINS_PER_LOG_UNIT * log1p(squared_mahalanobis(n_dims))
    ).alias("shell")
    bin_stats = points_with_fits.groupBy(
        "cohort", "start", "log_det", distance_bin
    ).agg(
        count("*").alias("rows"),
        *(expr(f"avg({term}) AS {name}") for name, term in terms.items()),
    )
    fit_window = Window.partitionBy("cohort", "start")
    preceding_count = F.sum("rows").over(fit_window.orderBy("shell")) - col("rows")
    bin_weight = least(
        "rows", ceil(support * F.sum("rows").over(fit_window)) - preceding_count
    )
    return (
        bin_stats.withColumn("taken", bin_weight)
        .where("taken > 0")
        .groupBy("cohort", "start")
        .agg(
            F.min("log_det").alias("previous_log_det"),
            *(expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in terms),
        )
    )


def _invert_covariance(
    moments: DataFrame, std_floors: Sequence[float], consistency_factor: float
) -> DataFrame:
    """Convert moments to fits with the sweep operator, which yields the negated inverse (Goodnight, 1979)."""
    n_dims = len(std_floors)
    passthrough_cols = ("cohort", "start", "previous_log_det")

    def cell_name(i: int, j: int) -> str:
        return f"c_{min(i, j)}_{max(i, j)}"

    def build_sweep_sql(i: int, j: int, pivot: int) -> str:
        if pivot in (i, j):
            return f"{-1 if i == j else cell_name(i, j)} / {cell_name(pivot, pivot)}"
        return f"{cell_name(i, j)} - {cell_name(i, pivot)} * {cell_name(j, pivot)} / {cell_name(pivot, pivot)}"

    matrix = moments.selectExpr(
        *passthrough_cols,
        f"array({', '.join(f'm_{i}' for i in range(n_dims))}) AS mean",
        "0D AS log_det",
        *(
            f"{consistency_factor}D * (m_{i}_{j} - m_{i} * m_{j}) + {std_floors[i] ** 2 * (i == j)}D AS {cell_name(i, j)}"
            for i, j in _upper_triangle_indices(n_dims)
        ),
    )
    for pivot in range(n_dims):
        cell_exprs = [
            f"{build_sweep_sql(i, j, pivot)} AS {cell_name(i, j)}"
            for i, j in _upper_triangle_indices(n_dims)
        ]
        matrix = matrix.selectExpr(
            *passthrough_cols,
            "mean",
            f"log_det + ln({cell_name(pivot, pivot)}) AS log_det",
            *cell_exprs,
        )
    inverse_sql = ", ".join(
        f"-{cell_name(i, j)}" for i, j in _upper_triangle_indices(n_dims)
    )
    return matrix.selectExpr(
        *passthrough_cols, "mean", "log_det", f"array({inverse_sql}) AS precision"
    )
