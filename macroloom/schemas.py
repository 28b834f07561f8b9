"""Declared schemas of the input tables and of the tables that jobs update in place."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
DOUBLE = DoubleType()
VALUE = DecimalType(12, 4)

# Alternative types that other writers use for the same values. Spark reads them losslessly.
_COMPATIBLE_TYPES = {LONG: INT, TIME: TimestampNTZType()}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(schema: StructType, required_columns: Iterable[str]) -> None:
    """Raise `SchemaError` if a required column is missing. Extra columns are allowed."""
    missing = [name for name in required_columns if name not in schema.names]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` if an expected column is missing or has an incompatible type."""
    require_columns(actual, expected.names)
    type_mismatches = [
        f"{actual[field.name].simpleString()} should be {field.dataType.simpleString()}"
        for field in expected
        if actual[field.name].dataType
        not in (field.dataType, _COMPATIBLE_TYPES.get(field.dataType))
    ]
    if type_mismatches:
        raise SchemaError(f"mistyped columns: {', '.join(type_mismatches)}")


# The most selective column comes first, which makes sorting for a join much cheaper.
SERIES_KEY = ("series_id", "obs_date", "series_group")
STORED_SERIES = schema_of(
    series_group=TEXT,
    series_id=LONG,
    obs_date=DATE,
    economy_id=LONG,
    indicator=TEXT,
    value=VALUE,
    ingested_at=TIME,
)

FORECAST_KEY = ("economy_id", "indicator", "horizon", "survey_date")
STORED_FORECASTS = schema_of(
    economy_id=LONG,
    indicator=TEXT,
    horizon=TEXT,
    survey_date=DATE,
    median=VALUE,
    mean=VALUE,
    respondents=INT,
    ingested_at=TIME,
)

# Sort keys that give the arrival order of decoded records, landed points and landed entries.
ARRIVAL_ORDER = ("received_at", "record_id")
POINT_ORDER = ("fetched_at", "response_id", "point_no")
ENTRY_ORDER = ("fetched_at", "response_id", "entry_no")

MACRO_PANEL = schema_of(
    economy_id=LONG,
    period=DATE,
    cpi=DOUBLE,
    cpi_mid=DOUBLE,
    gpi=DOUBLE,
    cpi_12m=DOUBLE,
    policy_rate=DOUBLE,
    annual_rate=DOUBLE,
    fx_usd=DOUBLE,
    fx_eur=DOUBLE,
    delinquency=DOUBLE,
    spread=DOUBLE,
    cpi_mom=DOUBLE,
    cpi_yoy=DOUBLE,
    fx_usd_mom=DOUBLE,
    fx_usd_yoy=DOUBLE,
    policy_rate_yoy=DOUBLE,
)

INPUT_TABLES = {
    "observations": StructType([StructField("obs_id", LONG), *STORED_SERIES]),
    "forecasts": StructType([StructField("forecast_id", LONG), *STORED_FORECASTS]),
    "series_catalog": schema_of(
        series_id=LONG,
        economy_id=LONG,
        indicator=TEXT,
        series_group=TEXT,
        frequency=TEXT,
    ),
    "indicator_lines": schema_of(line_id=LONG, economy_id=LONG, line=TEXT),
    "fetch_ranges": schema_of(
        range_id=LONG, series_id=LONG, start_date=DATE, end_date=DATE
    ),
    "series_payloads": schema_of(
        response_id=LONG,
        request_id=LONG,
        economy_id=LONG,
        series_group=TEXT,
        run_date=DATE,
        series_id=LONG,
        indicator=TEXT,
        window_start=DATE,
        window_end=DATE,
        attempt=INT,
        http_status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "forecast_pages": schema_of(
        response_id=LONG,
        economy_id=LONG,
        run_date=DATE,
        page_skip=INT,
        attempt=INT,
        http_status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "series_records": schema_of(
        record_id=LONG,
        economy_id=LONG,
        series_group=TEXT,
        series_id=LONG,
        indicator=TEXT,
        obs_date=DATE,
        value=VALUE,
        received_at=TIME,
    ),
}
