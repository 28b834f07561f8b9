"""Decode the JSON bodies of the series feed and the survey feed into typed rows.

Decoding never fails a job. An unparseable field becomes null and the error is recorded in the
`fault` column; the data contracts decide whether to reject the batch.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from macroloom.functions.parsing import (
    parse_day_first_date,
    parse_iso_date,
    parse_value,
    parse_integer,
)

# Wire formats: the JSON path to each feed's array, and the fields of its elements.
POINTS_PATH = "$"
POINT_FIELDS = ("data", "valor")
ENTRIES_PATH = "$.value"
ENTRY_FIELDS = (
    "Indicador",
    "Data",
    "Suavizada",
    "baseCalculo",
    "Mediana",
    "Media",
    "numeroRespondentes",
)

# The canonical survey entry type: consumer prices, not smoothed, standard respondent base.
CANONICAL_INDICATOR = "CPI"
CANONICAL_SMOOTHING = "N"
CANONICAL_BASE = 0

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_elements(responses: DataFrame, path: str, fields: Sequence[str]) -> DataFrame:
    """Replace `body` with `is_json` and the `elements` array at `path`, with `fields` as strings.

    Only 2xx responses are parsed. `elements` is null if there is no array at `path`.
    """
    element_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    body = when(col("http_status").between(200, 299), col("body"))
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body
    # in a two-element array that ends with a random sentinel.
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), body, lit(f',"{sentinel}"]'))
    fully_parsed = try_variant_get("pair", "$[1]", "string") == sentinel
    elements = try_variant_get("pair", f"$[0]{path[1:]}", f"array<{element_type}>")
    fallback_elements = _parse_elements("reread", path, element_type)
    output_cols = {
        "is_json": coalesce(fully_parsed, col("reread").isNotNull()),
        "elements": when(fully_parsed, elements).otherwise(fallback_elements),
    }
    # A session setting controls whether the variant parser accepts duplicate keys. Bodies it
    # rejects fall back to a slower parser, which keeps the last value for each key.
    return (
        responses.withColumn("pair", try_parse_json(wrapped))
        .withColumn(
            "reread", when(col("pair").isNull(), _first_of_pair(wrapped, sentinel))
        )
        .withColumns(output_cols)
        .drop("body", "pair", "reread")
    )


def decode_series(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Decode responses into one row per data point, numbered by `point_no`.

    A response without points yields one placeholder row with a null `point_no` and `content` set
    to `empty` or `unusable`. With `distinct`, rows are deduplicated after parsing, so only typed
    rows are shuffled.
    """
    raw = col("valor")
    fault = when(col("obs_date").isNull(), "bad_date").when(
        (raw != "") & col("value").isNull(), "bad_value"
    )
    points = (
        _explode_elements(responses, POINTS_PATH, POINT_FIELDS, "point_no")
        .withColumns(
            {"obs_date": parse_day_first_date(col("data")), "value": parse_value(raw)}
        )
        .withColumn("fault", when(col("point_no").isNotNull(), fault))
        .drop(*POINT_FIELDS)
    )
    return points.distinct() if distinct else points


def decode_forecasts(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decode pages into one row per canonical entry, numbered by `entry_no`.

    A page without entries yields one row with a null `entry_no`. `distinct` deduplicates the rows.
    """
    entries = survey_entries(pages).filter(col("entry_no").isNull() | is_canonical())
    typed_cols = {
        "indicator": lit("cpi"),
        "horizon": lit("12m"),
        "survey_date": parse_iso_date(col("Data")),
        "median": parse_value(col("Mediana")),
        "mean": parse_value(col("Media")),
        "respondents": parse_integer(col("numeroRespondentes")),
    }
    fault = (
        when(col("survey_date").isNull(), "bad_date")
        .when(col("median").isNull(), "bad_median")
        .when(col("Media").isNotNull() & col("mean").isNull(), "bad_mean")
    )
    decoded = (
        entries.withColumns(typed_cols)
        .withColumn("fault", when(col("entry_no").isNotNull(), fault))
        .drop(*ENTRY_FIELDS)
    )
    return decoded.distinct() if distinct else decoded


def survey_entries(pages: DataFrame) -> DataFrame:
    """Return all entries of each page, including duplicates, with the raw fields as strings."""
    return _explode_elements(pages, ENTRIES_PATH, ENTRY_FIELDS, "entry_no")


def is_canonical() -> Column:
    """Return a filter for canonical survey entries. The feed has several entry types per date."""
    return (
        (col("Indicador") == CANONICAL_INDICATOR)
        & (col("Suavizada") == CANONICAL_SMOOTHING)
        & (parse_integer(col("baseCalculo")) == CANONICAL_BASE)
    )


def select_data_rows(decoded: DataFrame) -> DataFrame:
    """Return the decoded points or entries, dropping placeholders for responses without data."""
    return decoded.filter(col("content") == "data").drop("content")


def responses_without_data(decoded: DataFrame) -> DataFrame:
    """Return the responses with no data rows, labeled as `unusable` (failed) or `empty`."""
    return decoded.filter(col("content") != "data").select(
        "response_id", "http_status", "content"
    )


def _first_of_pair(pair: Column, sentinel: str) -> Column:
    """Return the first element as JSON text if `pair` is valid and its second is `sentinel`."""
    json_object = concat(lit(f'{{"{sentinel}":'), pair, lit("}"))
    parsed = from_json(
        json_object, f"{sentinel} array<string>, corrupt string", _STRICT_JSON
    )

    def get_first_if_valid(document: Column) -> Column:
        is_valid = document.corrupt.isNull() & (get(document[sentinel], 1) == sentinel)
        return when(is_valid, get(document[sentinel], 0))

    # Without `transform`, Spark would parse once per field and miss errors in the pruned fields.
    return transform(array(parsed), get_first_if_valid)[0]


def _parse_elements(json_col: str, path: str, element_type: str) -> Column:
    field = path.removeprefix("$").removeprefix(".")
    if field:
        raw_elements = from_json(json_col, f"{field} array<string>")[field]
    else:
        raw_elements = from_json(json_col, "array<string>")
    return transform(raw_elements, lambda element: from_json(element, element_type))


def _explode_elements(
    responses: DataFrame, path: str, fields: Sequence[str], pos_col: str
) -> DataFrame:
    meta_cols = responses.drop("body").columns
    exploded = (
        with_elements(responses, path, fields)
        .withColumn("usable", col("elements").isNotNull())
        .select(
            *meta_cols,
            "usable",
            posexplode_outer("elements").alias("position", "element"),
        )
    )
    content = (
        when(col("position").isNotNull(), "data")
        .when(col("usable"), "empty")
        .otherwise("unusable")
    )
    return exploded.select(
        *meta_cols,
        content.alias("content"),
        (col("position") + 1).alias(pos_col),
        "element.*",
    )
