"""Keyed Parquet tables with idempotent writes."""

import posixpath
import secrets
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    getbit,
    isnull,
    lit,
    raise_error,
    shiftright,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from macroloom.functions.dates import month_start
from macroloom.operators.joins import broadcast_if_small, is_broadcastable
from macroloom.schemas import DATE, require_columns
from macroloom.session import run_concurrently
from macroloom.storage import (
    SUCCESS_MARKER_OPTIONS,
    Location,
    empty_frame,
    recover_folder_swap,
    replace_folder,
    temporary_table,
)

# Number of rows a task can sort without spilling to disk.
_ROWS_PER_TASK = 1_000_000
_PROBE_ROWS = 100_000


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`. Decimals are rounded; a value that cannot be cast fails the job."""
    actual_schema = df.schema
    require_columns(actual_schema, schema.names)
    for target in schema:
        if actual_schema[target.name].dataType != target.dataType:
            column = col(target.name)
            message = f"a value does not fit {target.simpleString()}"
            converted = coalesce(
                column.try_cast(target.dataType), raise_error(lit(message))
            )
            df = df.withColumn(target.name, when(column.isNotNull(), converted))
    return df.select(*schema.names)


class _BatchStats(NamedTuple):
    """A batch's row count, its partitions, and a filter for them from its earliest month onward."""

    n_rows: int
    folders: list[str]
    in_reach: Column


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of plain Parquet files. Only one job may use it at a time.

    `partitions` maps each partition column to the SQL expression that derives it. The expressions
    may reference only key columns, so that a key always maps to the same partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema_with_partitions(self) -> StructType:
        return self._with_partitions(self.empty()).schema

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_frame(self.spark, self.schema)

    def exists(self) -> bool:
        """Return whether the table has at least one completed write."""
        self._recover()
        return self._success().exists()

    def written_at(self) -> int | None:
        """Return the time of the last completed write, if any, for use as `written_since`."""
        return self._success().modified_at() if self.exists() else None

    def read(
        self, where: Column | None = None, written_since: int | None = None
    ) -> DataFrame:
        """Read the table, treating a missing one as empty. `where` may use partition columns.

        Files modified before `written_since` (epoch milliseconds) are skipped.
        """
        df = self.read_with_folders(written_since)
        return (df if where is None else df.filter(where)).select(*self.schema.names)

    def read_with_folders(self, written_since: int | None = None) -> DataFrame:
        """Like `read`, but include the partition columns to allow partition pruning downstream."""
        self._recover()
        if not Location(self.spark, self.path).exists():
            return empty_frame(self.spark, self.schema_with_partitions)
        df = self._scan(self.path)
        if written_since is None:
            return df
        return df.filter(
            unix_millis("_metadata.file_modification_time") >= written_since
        )

    def create_if_absent(self) -> None:
        """Create the table directory if it is missing. It then reads as an empty table."""
        self._recover()
        location = Location(self.spark, self.path)
        if not location.exists():
            location.make_folder()

    def replace(self, df: DataFrame, regroup: bool = True, sort: bool = True) -> None:
        """Overwrite the whole table with `df`. A failed write leaves the existing data intact.

        With `regroup=False` there is no shuffle: each task writes one file per partition it holds.
        With `sort=False`, the session's limit on open files must not change during the write.
        """
        self._recover()
        partitioned_df = self._laid_out(df, regroup)
        writer = self._writer(self._sorted(partitioned_df) if sort else partitioned_df)
        replace_folder(self.spark, self.path, writer.parquet)

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in `df`. Rerun it if it is interrupted."""
        self._overwrite_partitions(self._laid_out(df, regroup))

    def insert_new(self, df: DataFrame) -> Column:
        """Append rows whose key is not in the table (first write wins). `df` must have unique keys.

        Retrying after an interruption at any point appends exactly the rows still missing.
        Returns a filter for `read` that prunes parts of the table containing none of the keys.
        """
        self._recover()
        if not Location(self.spark, self.path).exists():
            self._append(df)
            return lit(True)
        with temporary_table(cast_to_schema(df, self.schema)) as batch:
            n_rows, _, scan_filter = self._extent(batch)
            self._append(self._absent(batch, n_rows, scan_filter))
        return scan_filter

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key (last write wins). `df` must have unique keys.

        A partition is rewritten only if one of its existing rows changes; otherwise new keys are
        appended to it. All new files are first staged next to the table. If the commit is
        interrupted, the next access to the table completes it.
        """
        staging_dir = f"{self.path}.pending/{uuid.uuid4().hex}"
        with temporary_table(cast_to_schema(df, self.schema)) as batch:
            n_rows, batch_partitions, scan_filter = self._extent(batch)
            changed_partitions = self._changing_folders(batch, n_rows, scan_filter)
            needs_rewrite = self._folder().isin(changed_partitions)
            partitioned_df = self._with_partitions(batch)

            def stage_appends() -> None:
                if len(changed_partitions) < len(batch_partitions):
                    candidates = partitioned_df.filter(~needs_rewrite)
                    new = self._absent(candidates, n_rows, scan_filter & ~needs_rewrite)
                    self._writer(self._sorted(self._laid_out(new))).parquet(
                        f"{staging_dir}/added"
                    )

            def stage_rewrites() -> None:
                if changed_partitions:
                    updates = partitioned_df.filter(needs_rewrite).select(batch.columns)
                    merged = self._merged(self.read(needs_rewrite), updates, n_rows)
                    self._writer(self._sorted(merged)).parquet(
                        f"{staging_dir}/rewritten"
                    )

            run_concurrently(self.spark, stage_appends, stage_rewrites)
        Location(self.spark, f"{staging_dir}/_SUCCESS").make_empty_file()
        self._recover()
        for temp_path in (staging_dir, f"{staging_dir}.applied"):
            Location(self.spark, temp_path).remove()

    def _absent(self, batch: DataFrame, n_rows: int, scan_filter: Column) -> DataFrame:
        """Return the batch rows whose key is not in the table."""
        key = list(self.key)
        existing = self.read(scan_filter)
        dates = self._days()
        if is_broadcastable(n_rows):
            # Filter the table to the batch's keys first to avoid shuffling it.
            matched = existing.join(broadcast(batch.select(*key)), key, "left_semi")
            return batch.join(
                broadcast(matched.select(*key).distinct()), key, "left_anti"
            )
        if not dates:
            return batch.join(existing.hint("merge"), key, "left_anti")
        # Pack existing dates into bitmaps, 64 days per row, to reduce the shuffle size.
        bucket = shiftright(unix_date(dates[0]), 6)
        bit = unix_date(dates[0]).bitwiseAND(63)
        join_keys = [*(name for name in key if name != dates[0]), "_span"]
        bitmap = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias(
            "_held"
        )
        bitmaps = existing.withColumn("_span", bucket).groupBy(*join_keys).agg(bitmap)
        joined = batch.withColumn("_span", bucket).join(
            bitmaps.hint("merge"), join_keys, "left"
        )
        return joined.filter(~getbit("_held", bit).eqNullSafe(1)).select(batch.columns)

    def _changing_folders(
        self, batch: DataFrame, n_rows: int, scan_filter: Column
    ) -> list[str]:
        """Return the partitions where a batch key exists with different values or is duplicated.

        One such key is enough to flag a partition, so a large batch broadcasts a sample first.
        Only the partitions not flagged by the sample are shuffled for a full comparison.
        """
        if is_broadcastable(n_rows):
            return self._changed_by(batch, n_rows, scan_filter)
        sample = batch.sample(min(_PROBE_ROWS / n_rows, 1.0), seed=0)
        changed = self._changed_by(sample, _PROBE_ROWS, scan_filter)
        unflagged = ~self._folder().isin(changed)
        rest = self._with_partitions(batch).filter(unflagged).select(batch.columns)
        n_rest = rest.count()
        return changed + (
            self._changed_by(rest, n_rest, scan_filter & unflagged) if n_rest else []
        )

    def _changed_by(
        self, batch: DataFrame, n_rows: int, scan_filter: Column
    ) -> list[str]:
        # xxhash64 ignores nulls, so include a null flag for each column.
        row_hash = expr(
            f"xxhash64({', '.join(f'`{c}`, isnull(`{c}`)' for c in batch.columns)})"
        )
        incoming = broadcast_if_small(
            batch.select(*self.key, row_hash.alias("_wanted")), n_rows
        )
        existing = self.read(scan_filter).select(*self.key, row_hash.alias("_stored"))
        differs = (count("*") > 1) | bool_or(col("_stored") != col("_wanted"))
        grouped = existing.join(incoming, list(self.key)).groupBy(*self.key)
        changed = self._with_partitions(
            grouped.agg(differs.alias("_differs")).filter("_differs")
        )
        return changed.agg(collect_set(self._folder())).first()[0]

    def _merged(self, target: DataFrame, batch: DataFrame, n_rows: int) -> DataFrame:
        """Merge the batch into the target rows by key and partition the result for writing."""
        if is_broadcastable(n_rows):
            # A broadcast join preserves the file-based partitioning of the retained rows.
            retained = target.join(
                broadcast(batch.select(*self.key)), list(self.key), "left_anti"
            )
            return self._with_partitions(retained).unionByName(self._laid_out(batch))
        # A single shuffle and sort both co-locates each key's rows and sets the file layout.
        sort_keys = [*self.partitions, *self.key]
        df = target.withColumn("_new", lit(False)).union(
            batch.withColumn("_new", lit(True))
        )
        n_tasks = (target.count() + n_rows) // _ROWS_PER_TASK + 1
        n_tasks = max(n_tasks, self.spark.sparkContext.defaultParallelism)
        has_null_key = array_contains(array(*map(isnull, self.key)), True)
        keep = has_null_key | (
            col("_new") == F.max("_new").over(Window.partitionBy(*sort_keys))
        )
        partitioned_df = self._with_partitions(df).repartitionByRange(
            n_tasks, *sort_keys
        )
        return (
            partitioned_df.withColumn("_stays", keep)
            .filter("_stays")
            .drop("_new", "_stays")
        )

    def _append(self, df: DataFrame) -> None:
        # Use a unique staging directory. By default all jobs share one, so this job would also
        # commit any files left there by a killed job.
        staging_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        writer = self._writer(self._sorted(self._laid_out(df)))
        writer.options(**staging_options).parquet(self.path, mode="append")

    def _overwrite_partitions(self, partitioned_df: DataFrame) -> None:
        writer = self._sorted(partitioned_df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partitions).parquet(self.path, mode="overwrite")
        self._success().make_empty_file()

    def _recover(self) -> None:
        """Commit any replace or upsert that is fully staged but not yet applied."""
        recover_folder_swap(self.spark, self.path)
        for success_marker in Location(
            self.spark, f"{self.path}.pending/*/_SUCCESS"
        ).matches():
            staging_dir = success_marker.removesuffix("/_SUCCESS")
            applied_marker = Location(self.spark, f"{staging_dir}.applied")
            if applied_marker.exists():
                continue
            self._put_in_place(staging_dir)
            self._success().make_empty_file()
            applied_marker.make_empty_file()

    def _put_in_place(self, staging_dir: str) -> None:
        """Overwrite each rewritten partition with one staged file, then move in all other files."""
        pattern = f"{'*/' * len(self.partitions)}*.parquet"
        files = {
            folder: sorted(Location(self.spark, f"{folder}/{pattern}").matches())
            for folder in (f"{staging_dir}/rewritten", f"{staging_dir}/added")
        }
        to_copy = set(
            {
                posixpath.dirname(x): x for x in files[f"{staging_dir}/rewritten"]
            }.values()
        )
        # Repeating the overwrite during recovery would delete the files that were already moved.
        overwrite_marker = Location(self.spark, f"{staging_dir}/_OVERWRITTEN")
        if to_copy and not overwrite_marker.exists():
            reader = self.spark.read.schema(self.schema_with_partitions)
            reader = reader.option("basePath", f"{staging_dir}/rewritten")
            self._overwrite_partitions(reader.parquet(*to_copy))
            overwrite_marker.make_empty_file()
        for folder, staged_files in files.items():
            for file in set(staged_files) - to_copy:
                destination = Location(
                    self.spark, self.path + file.removeprefix(folder)
                )
                Location(self.spark, file).move_to(destination)

    def _success(self) -> Location:
        return Location(self.spark, f"{self.path}/_SUCCESS")

    def _days(self) -> list[str]:
        return [name for name in self.key if self.schema[name].dataType == DATE]

    def _folder(self) -> Column:
        return concat_ws("/", *self.partitions)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", *[expr(sql).alias(name) for name, sql in self.partitions.items()]
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema_with_partitions).parquet(path)

    def _laid_out(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        """Prepare `df` for writing. `regroup` splits large partitions and coalesces small ones."""
        partitioned_df = self._with_partitions(cast_to_schema(df, self.schema))
        return (
            partitioned_df.hint("rebalance", *self.partitions)
            if regroup
            else partitioned_df
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by the partition columns, as a writer with one open file requires.

        Spark omits this sort while the session allows concurrent file writers, and the write then
        fails if another thread disables that setting before the final stage starts.
        """
        return df.sortWithinPartitions(*self.partitions) if self.partitions else df

    def _writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        writer = partitioned_df.write.partitionBy(*self.partitions)
        return writer.options(partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS)

    def _extent(self, batch: DataFrame) -> _BatchStats:
        """Compute batch statistics, collecting a single row of partition names and aggregates."""
        date_cols = self._days()
        # Collect month starts as strings, because the calendars involved differ for very old dates.
        min_months = [
            month_start(F.min(date_col)).cast("string") for date_col in date_cols
        ]
        aggregates = count("*"), collect_set(self._folder()), *min_months
        n_rows, batch_partitions, *months = (
            self._with_partitions(batch).agg(*aggregates).first()
        )
        scan_filter = self._folder().isin(batch_partitions)
        # These lower bounds let a recent batch skip older files using Parquet statistics.
        for date_col, month in zip(date_cols, months):
            scan_filter &= col(date_col) >= lit(month).cast(DATE)
        return _BatchStats(n_rows, batch_partitions, scan_filter)
