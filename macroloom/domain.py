"""Domain constants and defaults shared across the library."""

from datetime import date

# Default entity key columns: most operators process each economy separately.
ECONOMY_KEYS = ("economy_id",)

SERIES_GROUPS = ("inflation", "rates", "fx", "credit")
FORECAST_SOURCE = "forecasts"
SOURCES = (*SERIES_GROUPS, FORECAST_SOURCE)

# Rates and quotes use the monthly mean; levels use the month-end value.
MEAN_INDICATORS = ("cpi", "cpi_mid", "gpi", "daily_rate", "fx_usd", "fx_eur")
LEVEL_INDICATORS = ("policy_rate", "delinquency", "spread")
PRICE_INDICES = ("cpi", "cpi_mid", "gpi")

# Price surveys use a horizon in months; policy rate surveys use a target year.
HORIZON_MONTHS = {"3m": 3, "6m": 6, "12m": 12, "24m": 24}
TARGET_YEAR_PATTERN = r"\A[0-9]{4}\z"

# Years of history for the initial load and mart retention, and business days per year.
HISTORY_YEARS = 10
BUSINESS_DAYS = 252


def validate_group(group: str) -> str:
    """Return `group`, or raise `ValueError` if no such series group exists."""
    if group not in SERIES_GROUPS:
        raise ValueError(
            f"unknown series group {group!r}; use one of {', '.join(SERIES_GROUPS)}"
        )
    return group


def get_history_start(run_date: date, years: int = HISTORY_YEARS) -> date:
    """Return the start date for a source's initial load."""
    return date(run_date.year - years, 1, 1)
