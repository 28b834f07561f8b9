"""Test the transformation run, incremental panel and data exchange with a relational warehouse."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from macroloom.operators.panel import align_indicators, macro_panel
from macroloom.operators.resample import pivot_indicators
from macroloom.plans.layers import LAYERS, build_layers
from macroloom.plans.records import merge_records
from macroloom.schemas import LONG, schema_of
from tests.support import (
    RUN_DATE,
    make_input_df,
    month,
    make_monthly_observations,
    rows,
)

RATES = [round(0.1 + 0.07 * (offset * 5 % 11), 2) for offset in range(66)]


def build_full_panel(observations_df):
    return macro_panel(align_indicators(pivot_indicators(observations_df), RUN_DATE))


def test_layers_are_published_and_failed_check_blocks_downstream_tables(spark, store):
    surveys_df = make_input_df(
        spark, "forecasts", [{"survey_date": month(0), "median": 4}]
    )
    store.start_from(
        make_input_df(spark, "observations", make_monthly_observations(RATES[:14])),
        surveys_df,
    )
    lines_df = make_input_df(
        spark, "indicator_lines", [{"line": "1,cpi,Prices,%,monthly,Office"}]
    )
    build_args = store.series, store.forecasts, lines_df, store, RUN_DATE, "trial"

    passing_build = build_layers(*build_args, stop_on_failure=True)
    assert rows(passing_build.report, "status") == [("pass",)] * 27
    for layer, names in LAYERS.items():
        tables = spark.catalog.listTables(f"trial_{layer}")
        table_types = {table.name: table.tableType for table in tables}
        assert table_types == dict.fromkeys(
            names, "EXTERNAL" if layer == "marts" else "VIEW"
        )
    accuracy_before = rows(spark.table("trial_marts.forecast_accuracy"))

    new_surveys = [
        {"survey_date": month(1), "median": 5},
        {"survey_date": month(2), "median": None},
    ]
    store.forecasts.insert_new(
        make_input_df(spark, "forecasts", new_surveys).withColumn("run_id", lit("more"))
    )
    new_point_df = make_input_df(
        spark, "observations", [{"obs_date": month(14), "value": 1}]
    )
    store.series.insert_new(new_point_df.withColumn("run_id", lit("more")))
    failing_build = build_layers(*build_args, stop_on_failure=True)
    assert rows(failing_build.report.filter("failures > 0")) == [
        ("raw_forecasts", "not_null", 1, "fail")
    ]
    assert failing_build.stopped == {
        "stg_forecasts",
        "forecast_vs_actual",
        "forecast_accuracy",
    }
    assert spark.table("trial_marts.macro_panel").count() == 15
    assert rows(spark.table("trial_marts.forecast_accuracy")) == accuracy_before
