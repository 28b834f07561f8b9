"""Test that sink writes are idempotent and recover from mid-write failures."""

import csv
import shutil
import time
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from macroloom.operators import joins
from macroloom.schemas import LONG, TEXT, VALUE, schema_of
from macroloom.session import run_concurrently
from macroloom.sinks.csv_export import read_ordered_csv, write_ordered_csv
from macroloom.sinks.live_table import LiveTable
from macroloom.sinks.table import Table, cast_to_schema
from macroloom.storage import Location, scratch_folder, scratch_scope, shared_folder
from tests.support import make_input_df, rows, settings, stop

PAIR_SCHEMA = schema_of(id=LONG, label=TEXT)


def make_pairs_df(spark, labels):
    values = ", ".join(f"({key}L, '{label}')" for key, label in labels.items())
    return spark.sql(f"SELECT * FROM VALUES {values} AS pairs (id, label)")


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


@pytest.fixture
def table(spark, store):
    pairs_table = store.table("pairs", PAIR_SCHEMA, ("id",), tens="id div 10")
    pairs_table.replace(make_pairs_df(spark, {1: "old", 2: "old", 11: "old"}))
    return pairs_table


def test_insert_preserves_existing_rows_and_is_idempotent(spark, table):
    batch_df = make_pairs_df(spark, {1: "new", 3: "new", 25: "new"})
    for source_df in (batch_df, batch_df, batch_df.limit(0)):
        table.insert_new(source_df)
    assert rows(table.read()) == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (11, "old"),
        (25, "new"),
    ]


def test_insert_does_not_commit_staged_files_from_killed_job(spark, store, table):
    store.save("left_over", make_pairs_df(spark, {3: "new"}))
    task_dir = Path(
        table.path, "_temporary/0/task_202501010000000000000000000000000_0001_m_000000"
    )
    shutil.copytree(store.path("left_over"), task_dir / "tens=0")
    table.insert_new(make_pairs_df(spark, {3: "new"}))
    assert rows(table.read(), "id") == [(1,), (2,), (3,), (11,)]


def test_upsert_replaces_by_key_and_preserves_other_partitions(spark, table):
    untouched_files = list_parquet_files(f"{table.path}/tens=1")
    batch_df = make_pairs_df(spark, {1: "new", 3: "new"})
    for source_df in (batch_df, batch_df, batch_df.limit(0)):
        table.upsert(source_df)
    assert rows(table.read()) == [(1, "new"), (2, "old"), (3, "new"), (11, "old")]
    assert list_parquet_files(f"{table.path}/tens=1") == untouched_files
    assert not list(Path(f"{table.path}.pending").iterdir())


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite_partitions", stop)
        table.upsert(make_pairs_df(spark, {1: "new", 12: "new"}))
    shutil.rmtree(f"{table.path}/tens=0")
    table.insert_new(make_pairs_df(spark, {2: "late", 4: "late"}))
    assert rows(table.read()) == [
        (1, "new"),
        (2, "old"),
        (4, "late"),
        (11, "old"),
        (12, "new"),
    ]


def test_upsert_appends_to_partition_when_existing_rows_are_unchanged(spark, table):
    original_files = list_parquet_files(table.path)
    table.upsert(make_pairs_df(spark, {1: "old", 3: "new", 25: "new"}))
    assert rows(table.read()) == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (11, "old"),
        (25, "new"),
    ]
    assert set(original_files) < set(list_parquet_files(table.path))


def test_large_upsert_shuffles_existing_rows_once(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    null_key_df = spark.sql("SELECT CAST(NULL AS long) AS id, 'no key' AS label")
    table.replace(
        table.read()
        .union(make_pairs_df(spark, {1: "twice", 2: "twice"}))
        .union(null_key_df)
    )
    written, writer = [], Table._writer
    monkeypatch.setattr(
        Table, "_writer", lambda self, df: written.append(df) or writer(self, df)
    )
    table.upsert(make_pairs_df(spark, {1: "new", 3: "new"}))
    (plan,) = (df._jdf.queryExecution().executedPlan().toString() for df in written)
    assert plan.count("Exchange") == 1
    table.upsert(make_pairs_df(spark, {11: "new"}).union(null_key_df))
    keyed_rows = [(1, "new"), (2, "old"), (2, "twice"), (3, "new"), (11, "new")]
    assert rows(table.read()) == [(None, "no key")] * 2 + keyed_rows


def test_upsert_recovers_from_interrupted_file_move(spark, store, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr("macroloom.sinks.table._ROWS_PER_TASK", 10)
    table = store.table("pairs", PAIR_SCHEMA, ("id",), parity="id % 2")
    table.replace(make_pairs_df(spark, dict.fromkeys(range(60), "old")))
    move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", lambda *args: stop(move_to(*args)))
        table.upsert(make_pairs_df(spark, {0: "new"}))
    assert rows(table.read()) == [(0, "new")] + [(n, "old") for n in range(1, 60)]


def test_failed_write_preserves_existing_rows(spark, store, table):
    original_rows = rows(store.save("report", table.read()))
    failing_df = spark.range(3).withColumn(
        "label", raise_error(lit("broken")).cast("string")
    )
    for write in (table.replace, partial(store.save, "report")):
        with pytest.raises(Exception, match="broken"):
            write(failing_df)
    assert (
        rows(table.read())
        == rows(spark.read.parquet(store.path("report")))
        == original_rows
    )


def test_replace_recovers_from_interruption_between_renames(spark, table, monkeypatch):
    move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", lambda *args: stop(move_to(*args)))
        table.replace(make_pairs_df(spark, {5: "new"}))
    assert not Path(table.path).exists()
    assert rows(table.read()) == [(5, "new")]


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_pairs_df(spark, {5: "only"}))
    assert rows(table.read()) == [(5, "only")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_to_schema_rounds_to_target_scale_and_raises_on_overflow(spark, ansi):
    schema = schema_of(value=VALUE)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cast_df = cast_to_schema(
            spark.sql("SELECT explode(array(0.043739, NULL)) AS value"), schema
        )
        assert rows(cast_df) == [(None,), (Decimal("0.0437"),)]
        with pytest.raises(Exception, match="does not fit"):
            cast_to_schema(
                spark.range(10**8, 10**8 + 1).toDF("value"), schema
            ).collect()


def test_history_is_copied_without_shuffle_or_sort(spark, store, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    calls = []
    writer = Table._writer

    def spy_writer(table, df):
        calls.append(
            (df._jdf.queryExecution().toString(), int(spark.conf.get(conf_key)))
        )
        return writer(table, df)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    days = [date(year, 1, 1) for year in range(1930, 2025)]
    store.start_from(
        make_input_df(
            spark, "observations", [{"obs_date": day} for day in days]
        ).coalesce(1)
    )
    ((plan, max_writers),) = calls
    assert "Exchange" not in plan and max_writers > 0
    assert spark.conf.get(conf_key) == "0"
    assert rows(store.series.read(), "obs_date") == [(day,) for day in days]


@pytest.mark.parametrize(
    "write", [Table.replace, Table.replace_partitions, Table.insert_new]
)
def test_write_succeeds_when_concurrent_history_copy_resets_config(
    spark, store, tmp_path, write
):
    write_started = tmp_path / "began"
    copy_finished = tmp_path / "copied"

    def wait_for(marker_file):
        deadline = time.monotonic() + 60
        while not marker_file.exists():
            if time.monotonic() > deadline:
                raise TimeoutError(marker_file)
            time.sleep(0.05)

    def block_until_copy_finishes(batches):
        write_started.touch()
        wait_for(copy_finished)
        yield from batches

    def finish_copy():
        wait_for(write_started)
        spark.conf.set(conf_key, "0")
        copy_finished.touch()

    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    table = store.table("numbers", schema_of(id=LONG), ("id",), parity="id % 2")
    numbers_df = spark.range(6, numPartitions=1).mapInArrow(
        block_until_copy_finishes, "id long"
    )
    with settings(spark, {conf_key: "80"}):
        run_concurrently(spark, partial(write, table, numbers_df), finish_copy)
    assert rows(table.read()) == [(number,) for number in range(6)]


def test_raw_table_prunes_partitions_by_group_and_year(spark, store):
    records = [
        {"series_group": group, "obs_date": date(year, 1, 1)}
        for group in ("fx", "rates", "")
        for year in (2023, 2024)
    ]
    store.start_from(make_input_df(spark, "observations", records))
    assert store.series.read().filter("series_group = ''").count() == 2
    for file in list_parquet_files(store.series.path):
        if "group=fx/year=2024" not in str(file):
            file.write_text("a read of this file would fail")
    partition_df = store.series.read((col("group") == "fx") & (col("year") == 2024))
    assert rows(partition_df, "series_group", "obs_date") == [("fx", date(2024, 1, 1))]
    store.series.insert_new(partition_df.withColumn("series_id", lit(2)))


@pytest.mark.parametrize(
    "day", [date(25, 7, 1), date(1582, 10, 10), date(9999, 12, 31)]
)
def test_insert_is_idempotent_for_extreme_dates(spark, store, day):
    df = make_input_df(spark, "observations", [{"obs_date": day}]).withColumn(
        "run_id", lit("test")
    )
    for _ in range(2):
        store.series.insert_new(df)
    assert rows(store.series.read(), "obs_date") == [(day,)]


def test_large_insert_shuffles_existing_dates_as_bitmaps(spark, store, monkeypatch):
    def make_observations_df(days, run_id):
        df = make_input_df(spark, "observations", [{"obs_date": day} for day in days])
        return df.withColumn("run_id", lit(run_id))

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-130, 130)]
    store.series.replace(make_observations_df(days[::3] * 2, "old"))
    appended, append = [], Table._append
    monkeypatch.setattr(
        Table, "_append", lambda self, df: appended.append(df) or append(self, df)
    )
    store.series.insert_new(make_observations_df([None, *days], "new"))
    existing = [(day, "old") for day in days[::3]] * 2
    inserted = [(day, "new") for day in days if day not in days[::3]]
    assert rows(store.series.read(), "obs_date", "run_id") == [
        (None, "new"),
        *sorted(existing + inserted),
    ]
    assert (
        "partial_bit_or" in appended[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_live_table_supports_upsert_delete_and_batch_replay(spark, store):
    live_table = store.live("pairs", PAIR_SCHEMA, ["id"])
    assert live_table.read().isEmpty()
    live_table.write(make_pairs_df(spark, {1: "a", 2: "a", 3: "a"}), 0)
    live_table.write(make_pairs_df(spark, {3: "first try"}), 1)
    live_table.write(
        make_pairs_df(spark, {1: "b"}),
        1,
        replacing=make_pairs_df(spark, {1: "", 2: ""}),
    )
    assert rows(live_table.read()) == [(1, "b"), (3, "a")]
    assert rows(live_table.read(before=1)) == [(1, "a"), (2, "a"), (3, "a")]
    assert rows(live_table.read(among=spark.range(2, 4))) == [(3, "a")]


def test_live_table_does_not_require_changes_older_than_snapshot(spark, tmp_path):
    live_table = LiveTable(spark, str(tmp_path), PAIR_SCHEMA, ["id"], max_folders=2)
    for batch_id in range(4):
        live_table.write(
            make_pairs_df(spark, {batch_id: "own", 9: f"batch {batch_id}"}), batch_id
        )
    for changes_dir in sorted(tmp_path.glob("*-changes"))[:3]:
        shutil.rmtree(changes_dir)
    assert rows(live_table.read()) == [(n, "own") for n in range(4)] + [(9, "batch 3")]


def test_stream_state_lookup_reads_only_matching_bucket(spark, store):
    state = store.state("pairs", PAIR_SCHEMA, ["id"])
    state.write(make_pairs_df(spark, dict.fromkeys(range(100), "a")), 0)
    state.write(make_pairs_df(spark, dict.fromkeys(range(5, 50), "b")), 1)
    other_files = [
        x
        for x in list_parquet_files(state.path)
        if 7 not in pq.read_table(x)["id"].to_pylist()
    ]
    for file in other_files:
        file.write_text("a read of this file would fail")
    assert len(other_files) > 20 and rows(state.read(among=spark.range(7, 8))) == [
        (7, "b")
    ]


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer = scratch_folder(spark, "test")
    with scratch_scope(spark):
        create_folder = partial(scratch_folder, spark, "test")
        inner = [create_folder(), *run_concurrently(spark, create_folder)]
    assert [Location(spark, folder).exists() for folder in (outer, *inner)] == [
        True,
        False,
        False,
    ]


def test_csv_export_is_globally_sorted_and_overwrites_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    value_col = when(col("id") % 7 != 0, 1 / (col("id") + 0.5))
    df = spark.range(500).select(
        (col("id") * 37 % 500).alias("n"), value_col.alias("figure")
    )
    write_ordered_csv(df.union(df), export_dir, ["n"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_ordered_csv(df, export_dir, ["n"])
    files = sorted(Path(export_dir).glob("*.csv"))
    lines = [
        line for file in files for line in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(line["n"]) for line in lines] == list(range(500))
    exported_df = read_ordered_csv(spark, export_dir, df.schema, ["n"])
    assert rows(exported_df) == rows(df.withColumn("row_no", col("n") + 1))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert shared_folder(spark).removeprefix("file:").lstrip("/") in first


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
