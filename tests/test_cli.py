"""Test CLI jobs against a store that persists between commands."""

import re
from pathlib import Path

import pytest

from macroloom.cli import main
from macroloom.queries.registry import QUERIES
from tests.support import assert_same_rows, run_reference_query


def test_daily_commands_populate_store(spark, store, odd_dir):
    def run_command(command):
        return main(
            [*command.format(data=odd_dir).split(), "--store", store.root], spark
        )

    feed_args = "--responses {data}/series_payloads.parquet --pages {data}/forecast_pages.parquet"
    assert run_command("import-history --data {data}") == 0
    assert run_command("freshness --at 2025-06-30T22:00") == 1
    freshness_df = spark.read.parquet(store.path("reports/freshness"))
    assert_same_rows(freshness_df, run_reference_query("source_freshness", odd_dir))

    assert run_command("refresh-panel --run-date 2025-09-15") == 0
    assert_same_rows(store.panel.read(), run_reference_query("macro_panel", odd_dir))
    assert run_command("export-panel") == 0
    assert list(Path(store.path("exports/macro_panel")).glob("*.csv"))

    assert run_command(f"daily-run {feed_args} --run-date 2025-09-15") == 1
    report_df = spark.read.parquet(store.path("reports/loads/run=2025-09-15")).drop(
        "blocked_by"
    )
    assert_same_rows(report_df, run_reference_query("daily_ingestion_run", odd_dir))
    assert run_command("stream health --data {data}") == 0


def test_query_writes_result_and_fails_if_output_exists(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "windows")
    command = ["query", "date_range_split", "--data", odd_dir, "--out", output_path]
    assert main(command, spark) == 0
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_query("date_range_split", odd_dir),
    )
    with pytest.raises(Exception, match="already exists"):
        main(command, spark)


def test_unknown_group_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["ingest-series", "--store", "unused", "--group", "currencies"])
    assert "invalid choice" in capsys.readouterr().err


def test_strict_load_reports_violations_and_writes_no_records(spark, store, odd_dir):
    records_path = f"{odd_dir}/series_records.parquet"
    assert main(
        ["load-records", "--store", store.root, "--records", records_path, "--strict"],
        spark,
    )
    report_df = spark.read.parquet(store.path("reports/record_violations"))
    assert report_df.count() == run_reference_query("series_contract", odd_dir).num_rows
    assert not store.series.exists()


def test_documented_queries_match_registry():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(QUERIES)
