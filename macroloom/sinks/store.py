"""Store layout: one root folder containing landed responses, raw tables, marts and reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from macroloom import schemas
from macroloom.domain import SERIES_GROUPS
from macroloom.session import run_concurrently, setting
from macroloom.sinks.live_table import LiveTable
from macroloom.sinks.table import Table
from macroloom.storage import replace_folder, scratch_folder

# Unknown groups share one partition, so arbitrary input values never become folder names.
_GROUP_PARTITION_EXPR = f"if(series_group in {SERIES_GROUPS}, series_group, 'other')"
_RUN_ID_FIELD = StructField("run_id", schemas.TEXT)
_STATE_BUCKETS = 16
# Enough writers for 16 years of every group. Beyond that, Spark sorts a task's remaining rows.
_MAX_FILE_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "80")


@dataclass(frozen=True)
class Store:
    """Provides access to the tables under `root`. Each table is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store in the shared folder, kept until the application ends."""
        return cls(spark, scratch_folder(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. A failed write leaves the existing data intact."""
        replace_folder(self.spark, self.path(name), df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        **partition_exprs: str,
    ) -> Table:
        """Return a table that jobs append to or update in place."""
        return Table(self.spark, self.path(name), schema, key, partition_exprs)

    def live(self, name: str, schema: StructType, key: Sequence[str]) -> LiveTable:
        """Return a table maintained by a streaming query."""
        return LiveTable(self.spark, self.path(f"live/{name}"), schema, key)

    def state(self, name: str, schema: StructType, key: Sequence[str]) -> LiveTable:
        """Return a live table for streaming state, bucketed for key lookups in each micro-batch."""
        return LiveTable(
            self.spark, self.path(f"state/{name}"), schema, key, _STATE_BUCKETS
        )

    def mart(self, name: str, schema: StructType) -> Table:
        """Return the table for the named mart."""
        return (
            self.panel if name == "macro_panel" else self.table(f"marts/{name}", schema)
        )

    @cached_property
    def series(self) -> Table:
        """Raw observations, partitioned by group and year. `run_id` is the inserting run's ID."""
        return self.table(
            "raw/series",
            StructType([*schemas.STORED_SERIES, _RUN_ID_FIELD]),
            schemas.SERIES_KEY,
            group=_GROUP_PARTITION_EXPR,
            year="year(obs_date)",
        )

    @cached_property
    def forecasts(self) -> Table:
        """Raw survey results, partitioned by year, with a `run_id` as in `series`."""
        schema = StructType([*schemas.STORED_FORECASTS, _RUN_ID_FIELD])
        return self.table(
            "raw/forecasts", schema, schemas.FORECAST_KEY, year="year(survey_date)"
        )

    @cached_property
    def panel(self) -> Table:
        """The main mart, partitioned by year so that a refresh rewrites only recent partitions."""
        key = ("economy_id", "period")
        return self.table(
            "marts/macro_panel", schemas.MACRO_PANEL, key, year="year(period)"
        )

    @cached_property
    def publications(self) -> Table:
        """Publication markers, one per run and economy that passed the coverage check."""
        schema = schemas.schema_of(run_id=schemas.TEXT, economy_id=schemas.LONG)
        return self.table(
            "publications", schema, ("run_id", "economy_id"), run="run_id"
        )

    def landing(self, name: str, run_label: str = "") -> Table:
        """Return the landing table for a feed's responses: `series_payloads` or `forecast_pages`.

        Each `run_label` has its own table, so earlier responses cannot get a retry rejected.
        """
        key = ("run_date", "response_id")
        folder = "-".join(filter(None, [name, run_label]))
        return self.table(
            f"landing/{folder}", schemas.INPUT_TABLES[name], key, day="run_date"
        )

    def start_from(
        self, observations: DataFrame | None = None, forecasts: DataFrame | None = None
    ) -> "Store":
        """Seed the raw tables with historical data, skipping tables that already exist.

        The data is not shuffled or sorted: each task keeps one file open per output partition.
        """
        write_table = partial(Table.replace, regroup=False, sort=False)
        write_jobs = [
            partial(write_table, table, df.withColumn("run_id", lit("import")))
            for table, df in ((self.series, observations), (self.forecasts, forecasts))
            if df is not None and not table.exists()
        ]
        with setting(self.spark, *_MAX_FILE_WRITERS_CONF):
            run_concurrently(self.spark, *write_jobs)
        return self
