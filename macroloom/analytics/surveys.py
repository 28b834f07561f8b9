"""Accuracy and revisions of survey forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    last,
    lit,
    min_by,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from macroloom.domain import (
    ECONOMY_KEYS,
    HORIZON_MONTHS,
    PRICE_INDICES,
    TARGET_YEAR_PATTERN,
)
from macroloom.functions.aggregates import exact_mean, latest_value
from macroloom.functions.dates import month_number, month_start
from macroloom.functions.numbers import SCALE_FACTOR, round_half_away, to_fixed_point
from macroloom.functions.windows import compound_months, run_number
from macroloom.operators.resample import ECONOMY_INDICATOR, monthly_means
from macroloom.operators.staging import stage_forecasts, stage_indicators, union_all

_FORECAST_KEYS = (*ECONOMY_KEYS, "indicator", "horizon")


def align_forecasts_with_inflation(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return `forecast` and `cpi` for each economy and month that has either.

    Uses a single aggregation over the union of both inputs, so it also supports streaming.
    """
    surveys = stage_forecasts(forecasts).withColumn(
        "period", month_start("survey_date")
    )
    prices = stage_indicators(observations, "cpi").withColumn(
        "period", month_start("obs_date")
    )
    return (
        union_all([surveys, prices])
        .groupBy(*ECONOMY_KEYS, "period")
        .agg(
            latest_value(col("median"), "survey_date").alias("forecast"),
            exact_mean(col("value")).alias("cpi"),
        )
    )


def add_realized_inflation(monthly: DataFrame) -> DataFrame:
    """Add unrounded `trailing` and `forward` 12-month inflation and keep months with a forecast."""
    actual_cols = {
        "trailing": compound_months("cpi", ECONOMY_KEYS, -11, 0),
        "forward": compound_months("cpi", ECONOMY_KEYS, 1, 12),
    }
    return monthly.withColumns(actual_cols).filter(col("forecast").isNotNull())


def flag_forecasts_matching_actuals(
    forecasts: DataFrame,
    observations: DataFrame,
    tolerance: float = 0.01,
    min_months: int = 12,
) -> DataFrame:
    """Flag surveys matching realised inflation in at least 90% of months, a sign of a bad source."""
    counts, is_suspect = [], lit(False)
    for actual_col in ("trailing", "forward"):
        abs_error = _scaled_abs_diff(col("forecast"), round_half_away(col(actual_col)))
        total_col = f"n_{actual_col}"
        matches_col = f"{actual_col}_matches"
        counts += [
            count(abs_error).alias(total_col),
            count_if(abs_error <= round(tolerance * SCALE_FACTOR)).alias(matches_col),
        ]
        is_suspect |= (col(total_col) >= min_months) & (
            10 * col(matches_col) >= 9 * col(total_col)
        )
    monthly = add_realized_inflation(
        align_forecasts_with_inflation(forecasts, observations)
    )
    return monthly.groupBy(*ECONOMY_KEYS).agg(*counts).withColumn("suspect", is_suspect)


def forecast_skill(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare survey errors with a naive baseline that predicts trailing 12-month inflation."""
    actual = round_half_away(col("forward"))
    abs_errors = add_realized_inflation(
        align_forecasts_with_inflation(forecasts, observations)
    ).select(
        *ECONOMY_KEYS,
        _scaled_abs_diff(col("forecast"), actual).alias("survey"),
        _scaled_abs_diff(round_half_away(col("trailing")), actual).alias("naive"),
    )
    return (
        abs_errors.dropna()
        .groupBy(*ECONOMY_KEYS)
        .agg(
            count("*").alias("n_periods"),
            (avg("survey") / SCALE_FACTOR).alias("survey_mae"),
            (avg("naive") / SCALE_FACTOR).alias("naive_mae"),
            try_divide(F.sum("survey"), F.sum("naive")).alias("mae_ratio"),
            count_if(col("survey") < col("naive")).alias("survey_wins"),
        )
    )


def compute_accuracy_by_horizon(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute bias, MAE and RMSE of inflation forecasts by economy, price index and horizon."""
    rates = monthly_means(stage_indicators(observations, *PRICE_INDICES))
    horizon_cols = [
        compound_months("value", ECONOMY_INDICATOR, 0, months - 1).alias(horizon)
        for horizon, months in HORIZON_MONTHS.items()
    ]
    actuals = rates.select(*ECONOMY_INDICATOR, "period", *horizon_cols)
    surveys = forecasts.filter(
        col("indicator").isin(*PRICE_INDICES) & col("horizon").isin(*HORIZON_MONTHS)
    )
    horizon_actuals = [
        when(col("horizon") == horizon, col(horizon)) for horizon in HORIZON_MONTHS
    ]
    error = col("error")
    return (
        # The forecast horizon starts in the month after the survey.
        surveys.withColumn("period", add_months(month_start("survey_date"), 1))
        .join(actuals, [*ECONOMY_INDICATOR, "period"])
        .withColumn("error", coalesce(*horizon_actuals) - col("median"))
        .filter(error.isNotNull())
        .groupBy(*_FORECAST_KEYS)
        .agg(*_build_error_aggregates(error), sqrt(avg(error * error)).alias("rmse"))
    )


def policy_forecast_accuracy(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute bias and MAE of year-end policy rate forecasts by lead time in months.

    A year is scored only once the economy has a policy rate observation in a later year.
    """
    year_end_rates = (
        stage_indicators(observations, "policy_rate")
        .groupBy(*ECONOMY_KEYS, year("obs_date").alias("year"))
        .agg(latest_value(col("value")).alias("outcome"))
        .withColumn("last_year", F.max("year").over(Window.partitionBy(*ECONOMY_KEYS)))
        .filter(col("year") < col("last_year"))
    )
    surveys = forecasts.filter(
        (col("indicator") == "policy_rate")
        & col("median").isNotNull()
        & col("horizon").rlike(TARGET_YEAR_PATTERN)
    )
    return (
        surveys.withColumn("year", col("horizon").try_cast("int"))
        .withColumn("months_ahead", col("year") * 12 + 11 - month_number("survey_date"))
        .filter(col("months_ahead") >= 0)
        .join(year_end_rates, [*ECONOMY_KEYS, "year"])
        .groupBy(*ECONOMY_KEYS, "months_ahead")
        .agg(*_build_error_aggregates(col("outcome") - col("median")))
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute each median's change since the previous survey, four-week change and `streak`.

    Surveys are deduplicated to the earliest ingested record, so the window for each indicator
    and horizon holds at most one row per day.
    """
    ingestion_order = struct(isnull("ingested_at"), "ingested_at", "forecast_id")
    survey_window = Window.partitionBy(*_FORECAST_KEYS).orderBy("day")
    median_4w_ago = last("median").over(
        survey_window.rangeBetween(Window.unboundedPreceding, -28)
    )
    change_cols = {
        "change_last": col("median") - lag("median").over(survey_window),
        "change_4w": col("median") - median_4w_ago,
    }
    streak = count("change_last").over(
        Window.partitionBy(*_FORECAST_KEYS, "run").orderBy("day")
    )
    return (
        forecasts.filter(col("median").isNotNull())
        .groupBy(*_FORECAST_KEYS, "survey_date")
        .agg(min_by("median", ingestion_order).alias("median"))
        .withColumn("day", unix_date("survey_date"))
        .withColumns(change_cols)
        .withColumn("run", run_number(signum("change_last"), survey_window))
        .select(
            *_FORECAST_KEYS,
            "survey_date",
            "median",
            *change_cols,
            streak.cast("int").alias("streak"),
        )
    )


def _scaled_abs_diff(a: Column, b: Column) -> Column:
    """Return the absolute difference in ten-thousandths, exact for up to four decimal places."""
    return F.abs(to_fixed_point(a) - to_fixed_point(b))


def _build_error_aggregates(error: Column) -> list[Column]:
    return [
        count("*").alias("n_scored"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
    ]
