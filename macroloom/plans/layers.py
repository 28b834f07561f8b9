"""Transformation job: build and validate every layer from the raw tables to the marts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from macroloom.domain import SERIES_GROUPS
from macroloom.operators import forecasts as scoring
from macroloom.operators.panel import align_indicators, macro_panel, moving_averages
from macroloom.operators.resample import pivot_indicators
from macroloom.operators.staging import (
    IS_STAGED_POINT,
    IS_STAGED_SURVEY,
    group_predicate,
    select_group,
    stage_forecasts,
    stage_series,
    union_all,
)
from macroloom.quality.checks import (
    Relationship,
    RowCheck,
    Suite,
    accepted_values,
    between,
    not_null,
    run_checks,
    unique,
)
from macroloom.session import run_concurrently
from macroloom.sinks.namespaces import Namespaces
from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.sources.catalog import find_invalid_lines, indicator_dimension
from macroloom.storage import materialize

log = logging.getLogger(__name__)

STAGED_GROUPS = {f"stg_{group}": group for group in SERIES_GROUPS}
LAYERS = {
    "staging": (*STAGED_GROUPS, "stg_forecasts"),
    "intermediate": ("aligned_indicators", "forecast_vs_actual"),
    "marts": ("macro_panel", "moving_averages", "forecast_accuracy", "dim_indicators"),
}

POLICY_RATE_RANGE = between("policy_rate", 0, 100)
POLICY_RATE_NON_NEGATIVE = RowCheck("non_negative", "policy_rate < 0")
SURVEY_FIELDS_NOT_NULL = not_null("indicator", "survey_date", "median")

_MONTH_KEY_CHECKS = (not_null("economy_id", "period"), unique("economy_id", "period"))
_SCORED_INDICATOR_CHECK = accepted_values("indicator", [scoring.SCORED_INDICATOR])
CHECKS = (
    Suite(
        "raw_inflation",
        [
            not_null("series_id", "obs_date", "indicator"),
            unique("series_id", "obs_date"),
        ],
    ),
    Suite("raw_forecasts", [SURVEY_FIELDS_NOT_NULL]),
    Suite(
        "dim_indicators",
        [
            not_null("series_id", "indicator"),
            unique("series_id"),
            unique("economy_id", "indicator"),
        ],
    ),
    Suite(
        "stg_series",
        [
            not_null("series_id", "indicator", "obs_date", "value"),
            Relationship(("economy_id", "indicator"), parent="dim_indicators"),
        ],
        split_by="series_group",
        parts={group: name for name, group in STAGED_GROUPS.items()},
    ),
    Suite("stg_forecasts", [SURVEY_FIELDS_NOT_NULL]),
    Suite("aligned_indicators", _MONTH_KEY_CHECKS),
    Suite(
        "forecast_vs_actual",
        [not_null("economy_id", "period"), _SCORED_INDICATOR_CHECK],
    ),
    Suite(
        "macro_panel", [*_MONTH_KEY_CHECKS, POLICY_RATE_RANGE, POLICY_RATE_NON_NEGATIVE]
    ),
    Suite("moving_averages", _MONTH_KEY_CHECKS),
    Suite(
        "forecast_accuracy",
        [
            not_null("economy_id", "year", "indicator"),
            _SCORED_INDICATOR_CHECK,
            between("n_periods", 1, 12),
        ],
    ),
)

# Upstream dependencies of each relation, listed in topological order.
DEPENDENCIES = {
    "stg_inflation": ("raw_inflation",),
    "stg_forecasts": ("raw_forecasts",),
    "aligned_indicators": tuple(STAGED_GROUPS),
    "forecast_vs_actual": ("stg_forecasts", "aligned_indicators"),
    "macro_panel": ("aligned_indicators",),
    "moving_averages": ("aligned_indicators",),
    "forecast_accuracy": ("forecast_vs_actual",),
}


@dataclass(frozen=True)
class BuildResult:
    """The `published` relations, saved quality `report`, and skipped relation names (`stopped`)."""

    published: Mapping[str, DataFrame]
    report: DataFrame
    stopped: frozenset[str]


def derive_relations(
    observations: DataFrame,
    forecasts: DataFrame,
    catalog_lines: DataFrame,
    run_date: date,
) -> dict[str, DataFrame]:
    """Build all relations that have checks, keyed by name. Shared inputs are materialized once."""
    aligned = align_indicators(pivot_indicators(observations), run_date)
    aligned, dimension = run_concurrently(
        observations.sparkSession,
        partial(materialize, aligned, "aligned_indicators"),
        partial(materialize, indicator_dimension(catalog_lines), "dim_indicators"),
    )
    forecast_actuals = scoring.forecast_vs_actual(
        scoring.monthly_forecasts(forecasts), aligned
    )
    forecast_actuals = materialize(forecast_actuals, "forecast_vs_actual")
    return {
        "raw_inflation": select_group(observations, "inflation"),
        "raw_forecasts": forecasts,
        "dim_indicators": dimension,
        "stg_series": stage_series(observations),
        "stg_forecasts": stage_forecasts(forecasts),
        "aligned_indicators": aligned,
        "forecast_vs_actual": forecast_actuals,
        "macro_panel": macro_panel(aligned),
        "moving_averages": moving_averages(aligned),
        "forecast_accuracy": scoring.forecast_accuracy(forecast_actuals),
    }


def seed_dimension(catalog_lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the indicator dimension, report invalid lines, and return the saved dimension."""
    dimension, _ = run_concurrently(
        store.spark,
        lambda: store.save("marts/dim_indicators", indicator_dimension(catalog_lines)),
        lambda: store.save("reports/bad_lines", find_invalid_lines(catalog_lines)),
    )
    return dimension


def quality_report(relations: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Run all declared checks and return the saved report."""
    return store.save("reports/quality", run_checks(relations, CHECKS))


def build_layers(
    series: Table,
    forecasts: Table,
    catalog_lines: DataFrame,
    store: Store,
    run_date: date,
    namespace: str = "macro",
    stop_on_failure: bool = False,
) -> BuildResult:
    """Build and validate all layers, and publish them as `<namespace>_<layer>.<relation>`.

    By default failed checks are only recorded. With `stop_on_failure`, relations downstream of
    a failing relation are not published, and their last good versions stay in place.
    """
    relations = derive_relations(
        series.read_with_folders(), forecasts.read(), catalog_lines, run_date
    )
    validate = partial(quality_report, relations, store)
    publish = partial(publish_layers, series, forecasts, relations, store, namespace)
    if not stop_on_failure:
        return BuildResult(
            *run_concurrently(store.spark, publish, validate), frozenset()
        )
    report = validate()
    skipped = _find_downstream_relations(
        {row.relation for row in report.filter("failures > 0").collect()}
    )
    if skipped:
        log.warning("failed checks hold back %s", ", ".join(sorted(skipped)))
    return BuildResult(publish(skipped), report, skipped)


def publish_layers(
    series: Table,
    forecasts: Table,
    relations: Mapping[str, DataFrame],
    store: Store,
    namespace: str,
    skip: frozenset[str] = frozenset(),
) -> dict[str, DataFrame]:
    """Register the relations in the catalog: marts as tables, upstream layers as views.

    Staging views filter the raw tables. Intermediate views read this build's saved output, so
    queries against them do not rescan all raw observations.
    """
    catalog = Namespaces(store, namespace, ["raw", *LAYERS])
    for name, raw_table in (("series", series), ("forecasts", forecasts)):
        raw_table.create_if_absent()
        catalog.table(f"raw.{name}", raw_table)

    def publish_relation(layer: str, name: str) -> DataFrame:
        qualified_name = f"{layer}.{name}"
        if name in STAGED_GROUPS:
            group_filter = group_predicate(
                STAGED_GROUPS[name], series.schema_with_partitions.names
            )
            predicate = f"{group_filter} and {IS_STAGED_POINT}"
            return catalog.view(
                qualified_name, "raw.series", relations["stg_series"].columns, predicate
            )
        df = relations[name]
        if layer == "staging":
            return catalog.view(
                qualified_name, "raw.forecasts", df.columns, IS_STAGED_SURVEY
            )
        if layer == "intermediate":
            return catalog.saved_view(qualified_name, df)
        mart = store.mart(name, df.schema)
        mart.replace(df)
        return catalog.table(qualified_name, mart)

    jobs = {
        name: partial(publish_relation, layer, name)
        for layer, names in LAYERS.items()
        for name in names
        if name not in skip
    }
    return dict(zip(jobs, run_concurrently(store.spark, *jobs.values())))


def relation_sizes(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer, row count and distinct economy count of each published relation."""
    return union_all(
        published[name].agg(
            lit(name).alias("relation"),
            lit(layer).alias("layer"),
            count("*").alias("n_rows"),
            count_distinct("economy_id").alias("n_economies"),
        )
        for layer, names in LAYERS.items()
        for name in names
        if name in published
    )


def _find_downstream_relations(failing: set[str]) -> frozenset[str]:
    downstream: set[str] = set()
    for name, inputs in DEPENDENCIES.items():
        if (failing | downstream).intersection(inputs):
            downstream.add(name)
    return frozenset(downstream)
