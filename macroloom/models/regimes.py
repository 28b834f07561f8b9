"""Detect calm and turbulent inflation regimes with a two-state hidden Markov model per economy.

The regimes share a seasonal level and each has its own variance (Hamilton, 1989), fitted by
expectation maximisation (EM) until the economy's likelihood converges. Both share the same
heavy-tailed mixture component, so a single outlier favours neither. The same model is applied to
every time series, regardless of its length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    median,
    month,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from macroloom.analytics.surveys import (
    align_forecasts_with_inflation,
    add_realized_inflation,
)
from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.windows import period_window, run_number
from macroloom.models.histories import map_histories
from macroloom.operators.resample import monthly_inflation

# Mixture weight of the heavy-tailed component, which spans all orders of magnitude.
_TAIL_SHARE = 0.01
# In squared median absolute deviations. The floor keeps the likelihood finite for constant runs.
_MIN_VARIANCE = 0.1
# Pseudocounts added to the expected transition counts to favour persistent regimes.
_PRIOR_TRANSITIONS = np.array([[20.0, 0.5], [0.5, 20.0]])[:, :, None]
# The second variance and two transition probabilities.
_EXTRA_PARAMETERS = 3
_CONVERGENCE_TOLERANCE = 1e-3
# A second regime is accepted or rejected only if the alternative's probability is below this.
_UNCERTAINTY_THRESHOLD = 0.2


def detect_inflation_regimes(
    observations: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return one row per spell in which an economy was `calm`, `turbulent` or `undetermined`.

    `p_two_regimes` is the probability that the economy has two regimes, based on the Bayesian
    information criterion (BIC). A series that neither supports nor rules out a second regime, such
    as a very short one, is undetermined. `start_period` is the month the regime changed.
    `survey_mae` is the mean absolute error of the forecasts made during the spell;
    `calm_survey_mae` and `turbulent_survey_mae` cover all the economy's spells of that regime.
    """
    economy_window = Window.partitionBy(*ECONOMY_KEYS)
    monthly = _adjust_for_seasonality(
        monthly_inflation(observations).repartition(*ECONOMY_KEYS)
    )
    output_cols = ["p_turbulent", "p_two_regimes"]
    regime_probs = map_histories(
        monthly, "economy_id", "adjusted", turbulence, output_cols
    )
    errors = add_realized_inflation(
        align_forecasts_with_inflation(forecasts, observations)
    ).select(
        *ECONOMY_KEYS, "period", F.abs(col("forward") - col("forecast")).alias("miss")
    )
    spells = (
        regime_probs.join(errors, [*ECONOMY_KEYS, "period"], "left")
        .withColumn("regime", _classify_regime())
        .withColumn("spell", run_number(col("regime"), period_window(ECONOMY_KEYS)))
        .groupBy(*ECONOMY_KEYS, "spell", "regime")
        .agg(
            F.min("period").alias("start_period"),
            F.max("period").alias("end_period"),
            count("*").alias("n_months"),
            F.max("p_two_regimes").alias("p_two_regimes"),
            avg("cpi").alias("mean_cpi"),
            stddev_samp("cpi").alias("cpi_volatility"),
            count("miss").alias("n_scored"),
            avg("miss").alias("survey_mae"),
        )
    )
    for regime in ("calm", "turbulent"):
        n_scored = when(col("regime") == regime, col("n_scored"))
        total_error = F.sum(n_scored * col("survey_mae")).over(economy_window)
        spells = spells.withColumn(
            f"{regime}_survey_mae",
            try_divide(total_error, F.sum(n_scored).over(economy_window)),
        )
    return spells


def turbulence(values: np.ndarray) -> list[np.ndarray]:
    """Return `p_turbulent` and `p_two_regimes` for a matrix of months by economies.

    `p_turbulent` is the probability of the higher-variance regime, given two regimes.
    `p_two_regimes` is the probability that there are two. Each economy stops updating once it
    converges, so its fit is independent of the others in the batch.
    """
    centred = values - np.nanmedian(values, axis=0)
    scale = np.maximum(np.nanmedian(np.abs(centred), axis=0), 1e-4)
    # Arrays below are indexed by month, regime and economy.
    observed = ~np.isnan(values)[:, None]
    abs_dev = np.nan_to_num(np.abs(centred) / scale)[:, None]
    base_var = np.full(values.shape[1], 2.0)
    loglik_one, _, _ = _fit_em(abs_dev, observed, np.stack([base_var, base_var]))
    # Initialise the second regime from the peak rolling median, which is robust to a few outliers.
    windows = sliding_window_view(np.pad(abs_dev[:, 0], ((3, 3), (0, 0))), 7, axis=0)
    high_var = np.maximum(np.median(windows, axis=2).max(axis=0) ** 2, 3 * base_var)
    loglik_two, posterior, variance = _fit_em(
        abs_dev, observed, np.stack([base_var / 2, high_var])
    )

    bic_penalty = _EXTRA_PARAMETERS / 2 * np.log(observed.sum(axis=(0, 1)))
    p_two_regimes = (1 + np.tanh((loglik_two - loglik_one - bic_penalty) / 2)) / 2
    p_turbulent = np.where(variance[1] >= variance[0], posterior[:, 1], posterior[:, 0])
    return [p_turbulent, np.broadcast_to(p_two_regimes, values.shape)]


def _adjust_for_seasonality(monthly: DataFrame) -> DataFrame:
    """Add `adjusted`: median-centred inflation minus a weighted seasonal component.

    The seasonal component is the leave-one-out median of the same calendar month across years.
    Its weight is the share of the economy's variance that it explains, which is near 0 without
    seasonality and grows smoothly with the evidence for it.
    """
    economy_window = Window.partitionBy(*ECONOMY_KEYS)
    month_window = Window.partitionBy(*ECONOMY_KEYS, month("period"))
    deviation = col("deviation")
    seasonal = col("season")
    weight = col("weight")

    def get_peer_value(rank: Column) -> Column:
        current_rank = array_position("years", deviation) - 1
        return get("years", (rank + (rank >= current_rank).cast("int")).cast("int"))

    mid = (size("years") - 2) / 2
    mad, residual_mad = (
        median(F.abs(x)).over(economy_window) for x in (deviation, deviation - seasonal)
    )
    # A month observed in only one year has no seasonal estimate, so scale it to the others' spread.
    adjusted = coalesce(deviation - weight * seasonal, deviation * sqrt(1 - weight))
    return (
        monthly.withColumn("deviation", col("cpi") - median("cpi").over(economy_window))
        .withColumn("years", sort_array(collect_list(deviation).over(month_window)))
        .withColumn(
            "season", (get_peer_value(floor(mid)) + get_peer_value(ceil(mid))) / 2
        )
        .withColumn(
            "weight", greatest(1 - try_divide(residual_mad, mad) ** 2, lit(0.0))
        )
        .select(*monthly.columns, adjusted.alias("adjusted"))
    )


def _classify_regime() -> Column:
    has_two_regimes = col("p_two_regimes") > 1 - _UNCERTAINTY_THRESHOLD
    return (
        when(has_two_regimes & (col("p_turbulent") > 0.5), "turbulent")
        .when(has_two_regimes | (col("p_two_regimes") < _UNCERTAINTY_THRESHOLD), "calm")
        .otherwise("undetermined")
    )


def _fit_em(
    abs_dev: np.ndarray, observed: np.ndarray, variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run EM from an initial `variance` and return the log likelihood, posteriors and variances."""
    tail = _TAIL_SHARE / (2 * (1 + abs_dev) * (1 + np.log1p(abs_dev)) ** 2)
    variance = variance.copy()
    transitions = np.tile(_PRIOR_TRANSITIONS, abs_dev.shape[2])
    loglik = np.full(abs_dev.shape[2], -np.inf)
    posterior = np.empty((len(abs_dev), *variance.shape))
    active = np.arange(abs_dev.shape[2])
    while len(active):
        sq_dev = abs_dev[..., active] ** 2
        mask = observed[..., active]
        var = variance[:, active]
        normal = (
            (1 - _TAIL_SHARE) * np.exp(-sq_dev / (2 * var)) / np.sqrt(2 * np.pi * var)
        )
        density = np.where(mask, normal + tail[..., active], 1.0)
        trans_probs = transitions[..., active] / transitions[..., active].sum(
            axis=1, keepdims=True
        )
        posterior[..., active], trans_counts, new_loglik = _forward_backward(
            density, trans_probs, mask
        )

        weight = posterior[..., active] * mask * normal / density
        fitted_var = (weight * sq_dev).sum(axis=0) / np.maximum(
            weight.sum(axis=0), 1e-12
        )
        variance[:, active] = np.maximum(fitted_var, _MIN_VARIANCE)
        transitions[..., active] = trans_counts + _PRIOR_TRANSITIONS
        improvement, loglik[active] = new_loglik - loglik[active], new_loglik
        active = active[np.abs(improvement) > _CONVERGENCE_TOLERANCE]
    return loglik, posterior, variance


def _forward_backward(
    density: np.ndarray, trans_probs: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the monthly regime posteriors, expected transition counts and log likelihood."""
    alpha = np.empty_like(density)
    evidence = np.empty_like(density[:, :1])
    prior = 0.5
    for t in range(len(density)):
        joint = prior * density[t]
        evidence[t] = joint[0] + joint[1]
        alpha[t] = joint / evidence[t]
        prior = alpha[t, 0] * trans_probs[0] + alpha[t, 1] * trans_probs[1]
    scaled_density = density / evidence
    beta = np.ones_like(density)
    for t in range(len(density) - 1, 0, -1):
        weighted_beta = scaled_density[t] * beta[t]
        beta[t - 1] = (
            trans_probs[:, 0] * weighted_beta[0] + trans_probs[:, 1] * weighted_beta[1]
        )
    trans_counts = trans_probs * np.einsum(
        "tie,tje->ije", alpha[:-1], (scaled_density * beta * observed)[1:]
    )
    return alpha * beta, trans_counts, np.log(evidence).sum(axis=(0, 1))
