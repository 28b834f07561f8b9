"""Check that every query expressible in SQL matches its DuckDB reference definition."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest

from macroloom.queries.definitions import list_statement_names, definition
from macroloom.queries.registry import QUERIES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_duckdb_connection,
    rows,
)

REFERENCE_QUERY_NAMES = [name for name in list_statement_names() if name in QUERIES]
QUERIES_WITH_LOAD_TIME = {
    "ingest_series": "points_inserted",
    "ingest_series_per_series_mark": "points_from_series_marks",
    "ingest_forecasts": "entries_inserted",
}
OVERVIEW_SQL = """
SELECT
    macro_panel.economy_id, period, cpi, cpi_12m, policy_rate, fx_usd, fx_usd_yoy, fx_usd_ma3,
    mae, n_periods
FROM macro_panel
LEFT JOIN moving_averages USING (economy_id, period)
LEFT JOIN forecast_accuracy AS scores
    ON scores.economy_id = macro_panel.economy_id AND scores.year = year(period)
"""
MARTS = ("macro_panel", "moving_averages", "forecast_accuracy")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently to keep the cores busy."""
    selected = [test for test in request.session.items if test.module is request.module]
    selected = [test for test in selected if "results" in test.fixturenames]
    names = dict.fromkeys(test.callspec.params["name"] for test in selected)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_LOAD_TIME)
def test_ingestion_inserts_expected_rows_with_single_load_time(name, results, data_dir):
    inserted = results[name].result()
    expected = run_reference_query(QUERIES_WITH_LOAD_TIME[name], data_dir)
    assert_same_rows(inserted.drop_columns("ingested_at"), expected)
    (load_time,) = inserted["ingested_at"].unique().to_pylist()
    assert timedelta(0) < datetime.now(timezone.utc) - load_time < timedelta(hours=1)


@pytest.mark.parametrize("name", ["feeds_to_marts"])
def test_daily_run_builds_marts_for_published_economies(name, results, data_dir):
    published_observations = create_duckdb_connection(data_dir).sql(f"""
        SELECT * FROM (FROM observations UNION ALL BY NAME FROM ({definition("points_inserted")}))
        WHERE economy_id IN (SELECT economy_id FROM ({definition("coverage_gate")}) WHERE published)
        """)
    expected = run_reference_query(
        "macro_panel", data_dir, observations=published_observations.to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def apply_incremental_refresh(previous_panel, rebuilt_panel):
    """Return the previous panel with the rebuilt panel's recent rows upserted."""
    conn = duckdb.connect()
    conn.register("earlier", previous_panel)
    conn.register("rebuilt", rebuilt_panel)
    return conn.sql("""
        WITH recent AS (
            FROM rebuilt
            WHERE period > ALL (
                SELECT period - INTERVAL 13 MONTH FROM earlier WHERE economy_id = rebuilt.economy_id
            )
        )
        FROM recent UNION ALL FROM earlier ANTI JOIN recent USING (economy_id, period)
        """).to_arrow_table()


def build_expected_refreshed_panel(data_dir):
    conn = create_duckdb_connection(data_dir)
    snapshot = conn.sql(
        "FROM observations WHERE ingested_at IS NULL OR ingested_at < '2025-01-15'"
    )
    previous_sql = definition("macro_panel").replace("2015-09-15", "2015-01-15")
    previous_panel = create_duckdb_connection(
        data_dir, observations=snapshot.to_arrow_table()
    ).sql(previous_sql)
    return apply_incremental_refresh(
        previous_panel.to_arrow_table(), run_reference_query("macro_panel", data_dir)
    )


def union_with_inserted_rows(conn, table, query_name):
    """Union an input table with the rows returned by the reference query `query_name`."""
    return conn.sql(
        f"FROM {table} UNION ALL BY NAME FROM ({definition(query_name)})"
    ).to_arrow_table()


def build_overview(marts):
    conn = duckdb.connect()
    for name, mart in marts.items():
        conn.register(name, mart)
    return conn.sql(OVERVIEW_SQL).to_arrow_table()


@pytest.mark.parametrize("name", ["panel_incremental"])
def test_incremental_refresh_upserts_recent_rows_into_previous_panel(
    name, results, data_dir
):
    assert_same_rows(results[name].result(), build_expected_refreshed_panel(data_dir))


@pytest.mark.parametrize("name", ["panel_drift_audit"])
def test_drift_audit_reports_exactly_the_mismatched_months(name, results, data_dir):
    stored = build_expected_refreshed_panel(data_dir)
    rebuilt = run_reference_query("macro_panel", data_dir)
    mismatched_keys = {row[:2] for row in set(rows(stored)) ^ set(rows(rebuilt))}
    assert (
        mismatched_keys
        and set(rows(results[name].result(), "economy_id", "period")) == mismatched_keys
    )


def compute_expected_run_results(data_dir):
    """Replay all runs and return each economy's last publication date and the final marts."""
    source_conn = create_duckdb_connection(data_dir)
    source_conn.sql("""
        SELECT *, row_number() OVER (PARTITION BY economy_id ORDER BY run_date) AS turn
        FROM (SELECT economy_id, run_date FROM series_payloads
              UNION SELECT economy_id, run_date FROM forecast_pages)
        """).create("days")
    raw_tables, publication_dates = {}, {}
    marts = {mart: run_reference_query(mart, data_dir).slice(0, 0) for mart in MARTS}
    for (run_number,) in source_conn.sql(
        "SELECT DISTINCT turn FROM days ORDER BY 1"
    ).fetchall():
        runs_sql = f"(FROM days WHERE turn = {run_number})"
        responses = {
            feed: source_conn.sql(
                f"FROM {feed} SEMI JOIN {runs_sql} USING (economy_id, run_date)"
            )
            for feed in ("series_payloads", "forecast_pages")
        }
        conn = create_duckdb_connection(
            data_dir,
            **raw_tables,
            **{k: v.to_arrow_table() for k, v in responses.items()},
        )
        run_dates = dict(
            source_conn.sql(f"SELECT economy_id, run_date FROM {runs_sql}").fetchall()
        )
        coverage_rows = conn.sql(definition("coverage_gate")).fetchall()
        run_dates = {
            economy: run_dates[economy]
            for economy, published, _ in coverage_rows
            if published
        }
        raw_tables = {
            "observations": union_with_inserted_rows(
                conn, "observations", "points_inserted"
            ),
            "forecasts": union_with_inserted_rows(
                conn, "forecasts", "entries_inserted"
            ),
        }
        publication_dates |= run_dates
        if not run_dates:
            continue
        published_runs = pa.table(
            {"economy_id": list(run_dates), "day": list(run_dates.values())}
        )
        mart_inputs = {
            k: v.join(published_runs, "economy_id", join_type="left semi")
            for k, v in raw_tables.items()
        }
        conn = create_duckdb_connection(data_dir, **mart_inputs)
        conn.register("due", published_runs.rename_columns(["id", "day"]))
        cutoff_sql = "(SELECT day - INTERVAL 10 YEAR FROM due WHERE id = economy_id)"
        for mart, stored in marts.items():
            statement = definition(mart).replace("DATE '2015-09-15'", cutoff_sql)
            refreshed = conn.sql(statement).to_arrow_table()
            unchanged = stored.join(published_runs, "economy_id", join_type="left anti")
            rebuilt = pa.concat_tables([unchanged, refreshed])
            marts[mart] = (
                apply_incremental_refresh(stored, refreshed)
                if mart == "macro_panel"
                else rebuilt
            )
    return publication_dates, marts
