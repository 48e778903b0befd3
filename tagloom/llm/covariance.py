"""Minimum-covariance-determinant (MCD) estimates for any number of groups of any size.

The MCD estimate is the mean and covariance of the fraction of a group's points whose covariance has
the smallest determinant. A concentration step (Rousseeuw and Van Driessen, 1999) re-estimates both
from the points nearest to the current estimate, which lowers the determinant until it converges.

Each step is one aggregation over all points. It sums their moments in narrow bins of Mahalanobis
distance (rings), so even a heavily skewed group is reduced to a few hundred rows before the
shuffle. Inner rings get full weight, and the ring containing the cutoff is weighted proportionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    hypot,
    lit,
    log2,
    min_by,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
)

from tagloom.scratch import as_scratch_table, fits_broadcast
from tagloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_RINGS_PER_DOUBLING = 32
_REWEIGHTING_LEVEL = 0.975
_ESTIMATE_SCHEMA = (
    "group long, start int, size long, centre array<double>, whitener array<double>, "
    "log_det double, gain double"
)


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    log_terms = (
        (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
        for k in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(level: float, dof: int) -> float:
    """Find the chi-square quantile at ``level`` for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < level else (low, mid)
    return high


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``point`` from its ``centre``."""
    whitened_exprs = (
        " + ".join(
            f"whitener[{i * n_dims + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.75,
    min_group_size: int = 50,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit a reweighted MCD estimate for each ``group`` with at least ``min_group_size`` rows.

    ``point`` is an array of doubles. ``floors`` holds one standard deviation per coordinate, whose
    square is added to the covariance diagonal to keep it nonsingular when most points share a
    value. ``support_fraction`` is the fraction of points used for the raw estimate. Concentration
    steps run from two deterministic initial estimates until no log-determinant decreases by more
    than ``tolerance``. The better estimate is then refitted on all of its inliers.

    Returns ``group``, ``size``, ``centre`` and ``whitener``, the inverse Cholesky factor of the
    covariance in row-major order.
    """
    n_dims = len(floors)
    estimates = as_scratch_table(_starts(points, floors, min_group_size))
    can_broadcast = fits_broadcast(estimates.count(), n_dims * (n_dims + 1) + 5)
    sq_distance = squared_distance(n_dims)

    def update_estimates(
        current: DataFrame, share: float, level: float, condition: Column
    ) -> DataFrame:
        joined = points.join(
            broadcast(current) if can_broadcast else current, "group"
        ).where(condition)
        # Consistency correction: trimming normal data at ``level`` shrinks its covariance by a
        # known factor.
        factor = level / chi_square_cdf(chi_square_quantile(level, n_dims), n_dims + 2)
        refit = partial(_refit, share=share, factor=factor, floors=floors)
        rings = _ring_moments(joined, sq_distance, n_dims).groupBy("group", "start")
        return as_scratch_table(
            rings.applyInPandas(lambda pdf: refit(pdf), _ESTIMATE_SCHEMA)
        )

    converged = estimates.limit(0)
    while not estimates.isEmpty():
        updated = update_estimates(
            estimates, support_fraction, support_fraction, lit(True)
        )
        converged = converged.unionByName(updated.where(col("gain") <= tolerance))
        estimates = updated.where(col("gain") > tolerance)

    best = min_by(struct(*converged.columns), struct("log_det", "start")).alias("best")
    raw_estimates = converged.groupBy("group").agg(best).select("best.*")
    is_inlier = sq_distance <= chi_square_quantile(_REWEIGHTING_LEVEL, n_dims)
    reweighted = update_estimates(
        as_scratch_table(raw_estimates), 1.0, _REWEIGHTING_LEVEL, is_inlier
    )
    return reweighted.select("group", "size", "centre", "whitener")


def _starts(
    points: DataFrame, floors: Sequence[float], min_group_size: int
) -> DataFrame:
    """Build two initial diagonal estimates per group, from mean/stddev and from median/IQR."""
    axes = range(len(floors))
    coords = [col("point")[axis] for axis in axes]
    quartiles = [percentile_approx(coord, [0.25, 0.5, 0.75], 1000) for coord in coords]

    def build_estimate(centres: list[Column], stddevs: list[Column]) -> Column:
        scales = [
            1 / hypot(stddev, lit(floor)) for stddev, floor in zip(stddevs, floors)
        ]
        diagonal = [scales[i] if i == j else lit(0.0) for i in axes for j in axes]
        return struct(
            array(*centres).alias("centre"), array(*diagonal).alias("whitener")
        )

    initial_estimates = array(
        build_estimate(list(map(avg, coords)), list(map(stddev_pop, coords))),
        build_estimate(
            [q[1] for q in quartiles], [(q[2] - q[0]) / 1.349 for q in quartiles]
        ),
    )
    return (
        points.groupBy("group")
        .agg(count("*").alias("size"), initial_estimates.alias("starts"))
        .where(col("size") >= min_group_size)
        .select("group", "size", posexplode("starts").alias("start", "estimate"))
        .select("group", "start", "size", "estimate.*")
        .withColumns({"log_det": lit(math.inf), "gain": lit(math.inf)})
    )


def _ring_moments(points: DataFrame, sq_distance: Column, n_dims: int) -> DataFrame:
    sums = [F.expr(f"sum(point[{i}])") for i in range(n_dims)]
    products = [
        F.expr(f"sum(point[{i}] * point[{j}])")
        for i, j in zip(*np.tril_indices(n_dims))
    ]
    ring = F.floor(log2(1 + sq_distance) * _RINGS_PER_DOUBLING).alias("ring")
    return points.groupBy("group", "start", "size", "log_det", ring).agg(
        count("*").alias("n"),
        array(*sums).alias("sums"),
        array(*products).alias("products"),
    )


def _refit(
    rings: pd.DataFrame, share: float, factor: float, floors: Sequence[float]
) -> pd.DataFrame:
    """Refit one group's estimate on the fraction ``share`` of points nearest to its centre."""
    rings = rings.sort_values("ring")
    counts = rings["n"].to_numpy()
    n_support = math.ceil(share * counts.sum())
    weights = (
        np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1) / n_support
    )
    centre = weights @ np.stack(rings["sums"])
    moments = np.zeros((len(centre), len(centre)))
    lower_triangle = np.tril_indices(len(centre))
    moments[lower_triangle] = moments.T[lower_triangle] = weights @ np.stack(
        rings["products"]
    )
    covariance = factor * (moments - np.outer(centre, centre)) + np.diag(
        np.square(floors)
    )
    log_det = np.linalg.slogdet(covariance)[1]
    return rings.iloc[:1][["group", "start", "size"]].assign(
        centre=[centre],
        whitener=[np.linalg.inv(np.linalg.cholesky(covariance)).ravel()],
        log_det=log_det,
        gain=rings["log_det"].iloc[0] - log_det,
    )
