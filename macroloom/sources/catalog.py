"""Build the indicator dimension from manually maintained CSV descriptions of the series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    posexplode,
    split,
    when,
    xxhash64,
)

from macroloom.functions.parsing import parse_id

_TEXT_FIELDS = ("indicator", "full_name", "unit", "frequency", "publisher")
_RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in ("code", *_TEXT_FIELDS, "malformed")
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def read_description_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/economy_id=<id>/*.csv` into one row per line, each with a `line_id`."""
    files = spark.read.schema("value string, economy_id long").text(
        folder, wholetext=True
    )
    lines = files.select(
        "economy_id",
        col("_metadata.file_name").alias("file_name"),
        posexplode(split("value", r"\r?\n")).alias("line_no", "line"),
    )
    line_id = xxhash64("economy_id", "file_name", "line_no")
    return lines.select(line_id.alias("line_id"), "economy_id", "line")


def indicator_dimension(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed rows. Text is unchanged; duplicates are left to validation."""
    valid_df = _parse_lines(lines).filter(col("problem").isNull())
    return valid_df.select("line_id", "economy_id", "series_id", *_TEXT_FIELDS)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded, with the reason in `problem`."""
    invalid_df = _parse_lines(lines).filter(col("problem").isNotNull())
    return invalid_df.select("line_id", "economy_id", "problem", "line")


def _parse_lines(lines: DataFrame) -> DataFrame:
    # Filters are not pushed down through a generator, so `inline` avoids reparsing each line.
    fields = inline(array(from_csv("line", _RECORD_SCHEMA, _CSV_OPTIONS)))
    bad_code = col("code").isNotNull() & col("series_id").isNull()
    problem = when(col("malformed").isNotNull(), "field_count").when(
        bad_code, "bad_series_id"
    )
    return (
        lines.filter(col("line") != "")
        .select("line_id", "economy_id", "line", fields)
        .filter(~col("code").eqNullSafe("series_id"))
        .withColumn("series_id", parse_id(col("code")))
        .withColumn("problem", problem)
    )
