"""Probability calibration: reliability bins and logistic calibration curves."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import ceil, inf, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from tallygrove.functions.metrics import is_binary_label
from tallygrove.operators.curves import score_counts
from tallygrove.session import cached, materialize, create_small_dataframe

_MAX_PASSES = 200
_STEP_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-12


def compute_calibration_bins(
    scored_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and positive rate in equal-width score bins from 0 to 1."""
    bin_index = least(floor(n_bins * col("score")), lit(n_bins - 1)).cast("int")
    return (
        scored_df.filter(is_binary_label("label") & col("score").between(0, 1))
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("label") == 1).alias("n_pos"),
            avg("score").alias("mean_score"),
            avg("label").alias("positive_rate"),
        )
    )


def fit_logistic_curves(
    scored_df: DataFrame, models_per_pass: int = 10_000
) -> DataFrame:
    """Fit a calibration curve per model, returning `(model, n_rows, slope, intercept, log_loss)`.

    Minimizes total log loss plus an L2 penalty of (slope^2 + intercept^2) / 2, which has a unique
    minimum even with a single class or score. Each Newton iteration is one aggregation over the
    distinct scores of all models in a batch. Only a few values per model are collected and
    broadcast, in batches of at most roughly `models_per_pass` models.
    """
    with cached(materialize(score_counts(scored_df, ["model"]))) as counts:
        n_batches = ceil(counts.select("model").distinct().count() / models_per_pass)
        if n_batches <= 1:
            return _fit_block(counts)
        batch_id = pmod(xxhash64("model"), lit(n_batches))
        curves = [
            materialize(_fit_block(counts.filter(batch_id == i)))
            for i in range(n_batches)
        ]
    return reduce(DataFrame.union, curves)


@dataclass
class _NewtonSolver:
    """Damped Newton solver for a single model.

    Scores are divided by `scale`, the square root of the largest absolute score (at least 1), so
    their squares do not overflow or underflow. `weights` holds the scaled slope and the intercept.
    """

    n_rows: int
    scale: float
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2))
    direction: np.ndarray = field(default_factory=lambda: np.zeros(2))
    stride: float = 1.0
    loss: float = inf
    objective: float = inf

    @property
    def trial(self) -> np.ndarray:
        """The next weights to evaluate. A step size (`stride`) below 1 scales the whole step, while
        one above 1 scales only the slope component."""
        return self.weights + self.direction * [self.stride, min(self.stride, 1.0)]

    @property
    def done(self) -> bool:
        """Whether the solver has converged: the next step barely changes any score's logit."""
        step, magnitude = np.abs([self.trial - self.weights, self.weights]) * [
            self.scale,
            1,
        ]
        return self.objective < inf and bool(
            np.all(step <= _STEP_TOLERANCE * (1 + magnitude))
        )

    def advance(self, sums: Row) -> None:
        """Given the trial point's sums, accept it and update the direction, or halve the step."""
        trial = self.trial
        penalty = np.array([self.scale**-2, 1.0])
        objective = sums["loss"] + penalty @ trial**2 / 2
        gradient = np.array([sums["g_slope"], sums["g_intercept"]]) + penalty * trial
        overshot = self.stride > 1 and gradient[0] * self.direction[0] > 0
        if overshot or objective > self.objective * (1 + _ROUNDING_TOLERANCE):
            self.stride /= 2
            return
        hessian = np.array(
            [[sums["h_slope"], sums["h_mixed"]], [sums["h_mixed"], sums["h_intercept"]]]
        )
        self.weights, self.loss, self.objective = trial, sums["loss"], objective
        direction = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        # Extreme outliers cause slow convergence in near-constant steps, so increase the step size.
        is_converging_slowly = abs(direction[0] - self.direction[0]) < 0.1 * abs(
            direction[0]
        )
        self.direction, self.stride = direction, (
            2 * self.stride if is_converging_slowly else 1.0
        )

    def result(self) -> tuple[int, float, float, float]:
        slope, intercept = self.weights.tolist()
        return self.n_rows, slope / self.scale, intercept, self.loss / self.n_rows


def _fit_block(counts: DataFrame) -> DataFrame:
    spark = counts.sparkSession
    model_stats = counts.groupBy("model").agg(
        F.sum(col("pos") + col("neg")), greatest(F.max(F.abs("score")), lit(1.0))
    )
    solvers = {
        model: _NewtonSolver(n_rows, sqrt(max_abs_score))
        for model, n_rows, max_abs_score in model_stats.collect()
    }
    agg_exprs = _newton_aggregates()
    for _ in range(_MAX_PASSES):
        trials = [
            (model, solver.scale, *solver.trial)
            for model, solver in solvers.items()
            if not solver.done
        ]
        if not trials:
            return create_small_dataframe(
                spark,
                [(model, *solver.result()) for model, solver in solvers.items()],
                "model string, n_rows bigint, slope double, intercept double, log_loss double",
            )
        schema = "model string, scale double, slope double, intercept double"
        joined_df = counts.join(
            broadcast(create_small_dataframe(spark, trials, schema)), "model"
        )
        for sums in joined_df.groupBy("model").agg(*agg_exprs).collect():
            solvers[sums["model"]].advance(sums)
    raise RuntimeError(f"the logistic fit did not converge in {_MAX_PASSES} passes")


def _newton_aggregates() -> list[Column]:
    """Build aggregate expressions over score counts for the log loss, gradient and Hessian."""
    pos, neg = col("pos"), col("neg")
    x = col("score") / col("scale")
    logit = col("slope") * x + col("intercept")
    p_pos = 1 / (1 + exp(-logit))
    p_neg = 1 / (1 + exp(logit))
    residual = neg * p_pos - pos * p_neg
    curvature = (pos + neg) * p_pos * p_neg
    terms = {
        "loss": pos * _softplus(-logit) + neg * _softplus(logit),
        "g_slope": residual * x,
        "g_intercept": residual,
        "h_slope": curvature * x * x,
        "h_mixed": curvature * x,
        "h_intercept": curvature,
    }
    return [F.sum(term).alias(name) for name, term in terms.items()]


def _softplus(x: Column) -> Column:
    """Compute ln(1 + e^x) without overflow."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))
