"""Strict parsers for numeric and date strings. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, rint, substring_index, when

from macroloom.schemas import VALUE

_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PLAIN_NUMBER = r"\A-?[0-9]+\.[0-9]+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_value(text: Column) -> Column:
    """Parse a finite number as the stored decimal type, rounding half away from zero."""
    number = text.try_cast(VALUE)
    magnitude = F.abs(text.try_cast("double"))
    # Check the magnitude first, because the decimal cast would fully expand an extreme exponent.
    bounded = when(magnitude < 10.0 ** -(VALUE.scale + 1), lit(0).cast(VALUE)).when(
        magnitude < 10.0 ** (VALUE.precision - VALUE.scale), number
    )
    return when(text.rlike(_PLAIN_NUMBER), number).when(text.rlike(_NUMBER), bounded)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer written in any JSON number notation."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    return when(number == rint(number), number.try_cast("int"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer written as digits with an optional sign."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid date in day/month/year format, with or without leading zeros."""
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year_first = concat_ws("-", year, month, day)
    return when(text.rlike(_DAY_FIRST_DATE), year_first.try_cast("date"))
