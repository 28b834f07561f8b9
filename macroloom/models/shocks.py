"""Estimate impulse responses to policy rate shocks with local projections (Jorda, 2005).

For each horizon, a variable's change since the previous month is regressed on the current month's
policy rate change. The regression controls for current inflation and for lags of inflation, the
USD exchange rate and the policy rate, so the coefficient measures the response to the unexplained
part of the rate change: the shock. With these lags included, heteroskedasticity-robust standard
errors suffice for the confidence intervals (Montiel Olea and Plagborg-Moller, 2021).

Stored values can contain gross errors, but no month is dropped as an outlier. The fit is a
generalised M-estimate: a very large rate change has the influence of a few typical ones, and a
month's weight decreases smoothly as its residual grows. A real shock that the variable responds to
therefore stays influential, while a data entry error does not.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.dates import month_number
from macroloom.functions.rates import growth_factor
from macroloom.operators.resample import pivot_indicators
from macroloom.operators.staging import stage_indicators

VARIABLES = ("cpi", "fx_usd", "spread", "delinquency")

_LAGS = 2
# A rate change or residual at this multiple of the robust scale gets half weight.
_HALF_WEIGHT_RATIO = 5.0
# A fit has converged when no weight changes by more than this.
_CONVERGENCE_TOLERANCE = 0.01
_ESTIMATES_SCHEMA = (
    "economy_id long, variable string, horizon int, n_months long, "
    "response double, std_error double, reason string"
)


def shock_responses(
    observations: DataFrame, max_horizon: int = 24, confidence: float = 0.9
) -> DataFrame:
    """Estimate the `response` to a +1 point rate shock, with confidence bounds `lower` and `upper`.

    Every economy with a policy rate or one of the variables has a row per variable and horizon.
    If estimation is not possible, the estimates are null and `reason` is `no_policy_rate`,
    `too_few_months` (no more months than coefficients) or `no_surprise`. Responses are in percent
    for the price level and USD exchange rate, and in points for spread and delinquency.
    """
    monthly = pivot_indicators(
        stage_indicators(observations, "policy_rate", *VARIABLES)
    )
    transforms = {
        "period": month_number("period"),
        "cpi": 100 * log(growth_factor(col("cpi"))),
        "fx_usd": 100 * log("fx_usd"),
    }
    # Group size is bounded because each economy has at most one row per month.
    estimates = (
        monthly.select(*ECONOMY_KEYS, "period", "policy_rate", *VARIABLES)
        .withColumns(transforms)
        .groupBy(*ECONOMY_KEYS)
        .applyInArrow(
            lambda table: _fit_local_projections(table, max_horizon), _ESTIMATES_SCHEMA
        )
    )
    margin = NormalDist().inv_cdf(0.5 + confidence / 2) * col("std_error")
    return estimates.withColumns(
        {"lower": col("response") - margin, "upper": col("response") + margin}
    )


def _fit_local_projections(table: pa.Table, max_horizon: int) -> pa.Table:
    month_idx = table["period"].to_numpy()
    month_idx = month_idx - month_idx.min()
    series = {
        name: np.full(month_idx.max() + 1, np.nan)
        for name in ("policy_rate", *VARIABLES)
    }
    for name, values in series.items():
        values[month_idx] = table[name].to_numpy()

    rate_change = _change_over_horizon(_forward_fill_rates(series["policy_rate"]))
    fx_change = _change_over_horizon(series["fx_usd"])
    lags = range(1, _LAGS + 1)
    controls = [
        _shift(x, lag) for x in (rate_change, series["cpi"], fx_change) for lag in lags
    ]
    controls = [_normalize_control(control) for control in (series["cpi"], *controls)]
    controls = np.column_stack(
        [np.ones_like(rate_change), *(x for x in controls if x.any())]
    )

    horizons = np.arange(max_horizon + 1, dtype=np.int32)
    outcomes = {
        name: _change_over_horizon(series[name], horizons[:, None])
        for name in VARIABLES
    }
    outcomes["cpi"] = _shift(series["cpi"], -horizons[:, None]).cumsum(axis=0)
    outcomes = np.where(
        np.isnan(rate_change), np.nan, np.vstack(list(outcomes.values()))
    )

    n_months = (~np.isnan(outcomes)).sum(axis=1)
    can_fit = n_months > controls.shape[1] + 1
    response, std_error = np.full((2, len(outcomes)), np.nan)
    response[can_fit], std_error[can_fit] = _fit_robust_slopes(
        rate_change, controls, outcomes[can_fit]
    )
    has_rate = not np.isnan(series["policy_rate"]).all()
    failed = np.isnan(response)
    reason = np.where(
        can_fit, "no_surprise", "too_few_months" if has_rate else "no_policy_rate"
    )
    return pa.table(
        {
            "economy_id": pa.repeat(table["economy_id"][0], len(outcomes)),
            "variable": np.repeat(VARIABLES, len(horizons)),
            "horizon": np.tile(horizons, len(VARIABLES)),
            "n_months": n_months,
            "response": pa.array(response, mask=failed),
            "std_error": pa.array(std_error, mask=failed),
            "reason": pa.array(reason, mask=~failed),
        }
    )


def _fit_robust_slopes(
    rate_change: np.ndarray, controls: np.ndarray, outcomes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficient of `rate_change` and its standard error for each row of `outcomes`.

    The coefficient is NaN if the controls fully explain the rate changes.
    """
    observed = ~np.isnan(outcomes)
    rate_change = np.nan_to_num(rate_change)
    outcomes = np.nan_to_num(outcomes - _lower_median(outcomes))
    leverage_weights = observed * _cauchy_weights(
        rate_change, _robust_scale(rate_change)
    )
    scale = _robust_scale(outcomes)

    weights = _cauchy_weights(outcomes, scale)
    slopes = np.empty(len(outcomes))
    shocks, residuals = np.empty((2, *outcomes.shape))
    active = np.arange(len(outcomes))
    while len(active):
        fit = _fit_weighted_least_squares(
            rate_change,
            controls,
            outcomes[active],
            leverage_weights[active] * weights[active],
        )
        slopes[active], shocks[active], residuals[active] = fit
        prev_weights, weights[active] = weights[active], _cauchy_weights(
            residuals[active], scale[active]
        )
        active = active[
            (observed[active] * np.abs(weights[active] - prev_weights)).max(axis=1)
            > _CONVERGENCE_TOLERANCE
        ]

    scores = leverage_weights * weights * shocks
    n_months = observed.sum(axis=1)
    dof_correction = n_months / (n_months - controls.shape[1] - 1)
    # Residual-dependent weights give the estimate a higher variance than fixed weights would.
    weight_correction = (observed * weights * (2 * weights - 1)).sum(axis=1) / (
        observed * weights
    ).sum(axis=1)
    variation = np.maximum((scores * shocks).sum(axis=1) * weight_correction, 1e-12)
    return (
        slopes,
        np.sqrt(dof_correction * ((scores * residuals) ** 2).sum(axis=1)) / variation,
    )


def _fit_weighted_least_squares(
    rate_change: np.ndarray,
    controls: np.ndarray,
    outcomes: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted least squares slopes, shocks (unexplained rate changes) and residuals."""
    n_controls = controls.shape[1]
    outer_products = (controls[:, :, None] * controls[:, None]).reshape(
        len(controls), -1
    )
    # The small ridge term only matters if a control is constant across months with nonzero weight.
    moments = (weights @ outer_products).reshape(
        -1, n_controls, n_controls
    ) + 1e-9 * np.eye(n_controls)
    targets = np.stack(
        [(weights * rate_change) @ controls, (weights * outcomes) @ controls], axis=2
    )
    fitted = np.linalg.solve(moments, targets).transpose(2, 0, 1) @ controls.T
    shocks = rate_change - fitted[0]
    outcome_residuals = outcomes - fitted[1]
    variation = (weights * shocks**2).sum(axis=1)
    variation[variation < 1e-9] = np.nan
    slopes = (weights * shocks * outcome_residuals).sum(axis=1) / variation
    return slopes, shocks, outcome_residuals - slopes[:, None] * shocks


def _cauchy_weights(values: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + (values / (_HALF_WEIGHT_RATIO * scale)) ** 2)


def _lower_median(values: np.ndarray) -> np.ndarray:
    """Return each row's lower median as a column vector, ignoring NaNs. All-NaN rows give NaN."""
    median_idx = np.maximum((~np.isnan(values)).sum(axis=-1, keepdims=True) - 1, 0) // 2
    return np.take_along_axis(np.sort(values), median_idx, axis=-1)


def _robust_scale(values: np.ndarray) -> np.ndarray:
    """Return the median magnitude of the nonzero values, since most months have no rate change."""
    magnitudes = np.abs(values)
    return np.nan_to_num(
        _lower_median(np.where(magnitudes > 1e-9, magnitudes, np.nan)), nan=1.0
    )


def _normalize_control(control: np.ndarray) -> np.ndarray:
    """Median-impute, centre and scale a control, then compress its tails with arcsinh."""
    centred = np.nan_to_num(control - _lower_median(control)).round(9)
    return np.arcsinh(centred / (_HALF_WEIGHT_RATIO * _robust_scale(centred)))


def _change_over_horizon(
    levels: np.ndarray, horizon: int | np.ndarray = 0
) -> np.ndarray:
    """Return the change from the previous month to `horizon` months ahead."""
    return _shift(levels, -horizon) - _shift(levels, 1)


def _shift(series: np.ndarray, lag: int | np.ndarray) -> np.ndarray:
    """Lag the series by `lag` months (lead if negative), padding with NaN."""
    source_idx = np.arange(len(series)) - lag
    in_bounds = (source_idx >= 0) & (source_idx < len(series))
    return np.where(in_bounds, series.take(source_idx, mode="clip"), np.nan)


def _forward_fill_rates(rates: np.ndarray) -> np.ndarray:
    """Forward-fill rates between policy meetings, but not past the last meeting."""
    last_valid_idx = np.maximum.accumulate(
        np.where(np.isnan(rates), 0, np.arange(len(rates)))
    )
    return np.where(
        np.arange(len(rates)) <= last_valid_idx[-1], rates[last_valid_idx], np.nan
    )
