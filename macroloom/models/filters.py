"""Per-series filters: exponential smoothing for forecasts and Hodrick-Prescott for trends."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.models.histories import map_histories
from macroloom.operators.resample import monthly_means

# The standard Hodrick-Prescott smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHNESS = 129_600


def exponential_smoothing(
    observations: DataFrame, level_weight: float = 0.5, slope_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear method to monthly means, adding `level`, `slope` and one-step `forecast`."""
    monthly = monthly_means(observations, ["series_id"])
    holt = partial(_holt, level_weight=level_weight, slope_weight=slope_weight)
    return map_histories(
        monthly, "series_id", "value", holt, ["level", "slope", "forecast"]
    )


def decompose_trend_cycle(
    observations: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS
) -> DataFrame:
    """Decompose each series' monthly means into a Hodrick-Prescott `trend` and `cycle`."""
    monthly = monthly_means(observations, ["series_id"])
    hp_filter = partial(_hodrick_prescott, smoothness=smoothness)
    trends = map_histories(monthly, "series_id", "value", hp_filter, ["trend"])
    return trends.withColumn("cycle", col("value") - col("trend"))


def _holt(
    values: np.ndarray, level_weight: float, slope_weight: float
) -> list[np.ndarray]:
    level = values.copy()
    slope = np.zeros_like(values)
    forecast = np.full_like(values, np.nan)
    for t in range(1, len(values)):
        forecast[t] = level[t - 1] + slope[t - 1]
        level[t] = level_weight * values[t] + (1 - level_weight) * forecast[t]
        slope[t] = (
            slope_weight * (level[t] - level[t - 1]) + (1 - slope_weight) * slope[t - 1]
        )
    return [level, slope, forecast]


def _hodrick_prescott(values: np.ndarray, smoothness: float) -> list[np.ndarray]:
    """Compute the trend by solving for the cycle in linear time and subtracting it.

    With D the second-difference operator, the cycle is D'z where (DD' + I/smoothness) z = Dy.
    That matrix is pentadiagonal Toeplitz, and its LDL' factors for a short history are the leading
    rows of those for a longer one, so all histories can share a single factorisation.
    """
    second_diff = np.diff(values, n=2, axis=0)
    n_steps = len(second_diff)
    if n_steps == 0:
        return [values]
    # Two rows of zero padding handle indexing before the first step and after the last.
    z = np.vstack([second_diff, np.zeros((2, values.shape[1]))])
    pivot, subdiag1, subdiag2 = np.zeros((3, n_steps + 2))
    for t in range(n_steps):
        pivot[t] = (
            6 + 1 / smoothness - subdiag1[t - 1] ** 2 * pivot[t - 1] - subdiag2[t - 2]
        )
        subdiag1[t] = (-4 - subdiag1[t - 1]) / pivot[t]
        subdiag2[t] = 1 / pivot[t]
        z[t] -= subdiag1[t - 1] * z[t - 1] + subdiag2[t - 2] * z[t - 2]
    z = np.nan_to_num(z)
    for t in reversed(range(n_steps)):
        z[t] = z[t] / pivot[t] - subdiag1[t] * z[t + 1] - subdiag2[t] * z[t + 2]
    return [values - np.diff(np.pad(z, ((2, 0), (0, 0))), n=2, axis=0)]
