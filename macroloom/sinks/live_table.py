"""A merge-on-read table for streaming upserts, stored as a changelog with periodic snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    rank,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from macroloom.schemas import LONG
from macroloom.storage import SUCCESS_MARKER_OPTIONS, Location, empty_frame


@dataclass(frozen=True)
class LiveTable:
    """A keyed table where each micro-batch writes the rows for changed keys to its own folder.

    A key's current rows come from the latest folder that contains it. Uncommitted folders are
    ignored and a replayed batch overwrites only its own output, so a restart neither loses nor
    duplicates rows. After `max_folders` batches, the next one writes a full snapshot and older
    folders are no longer read. If `buckets` is set, each folder is hash-partitioned on the first
    key column, and a lookup scans only the buckets for the requested keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    buckets: int = 0
    max_folders: int = 16

    def read(
        self, among: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were prior to batch ID `before`.

        If given, `among` holds values of the leading key columns to filter on.
        """
        folders = self._folders(before)
        if not folders:
            return empty_frame(self.spark, self.schema)
        df = self._scan(folders, among)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(folders) > 1:
            latest_first = Window.partitionBy(*self.key).orderBy(desc("_batch"))
            df = df.withColumn("_age", rank().over(latest_first)).filter(
                col("_age") == 1
            )
        return df.filter("_present").select(*self.schema.names)

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        replacing: DataFrame | None = None,
        keep_if: str = "true",
    ) -> DataFrame:
        """Upsert `df` by key and return the upserted rows, read back from storage.

        A key is deleted if it appears only in `replacing`, or if none of its new rows satisfy
        the SQL predicate `keep_if`.
        """
        changes = df.select(*self.schema.names, expr(keep_if).alias("_present"))
        if replacing is not None:
            tombstones = replacing.select(*self.key, lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write_folder(changes, batch_id, "changes")
        if len(self._folders(batch_id + 1)) > self.max_folders:
            snapshot = self.read(before=batch_id + 1).withColumn("_present", lit(True))
            self._write_folder(snapshot, batch_id, "snapshot")
        return self._scan([folder]).filter("_present").select(*self.schema.names)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key[0]), lit(self.buckets))

    def _scan(
        self, folders: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        metadata_fields = [
            StructField("_batch", LONG),
            StructField("_present", BooleanType()),
        ]
        reader = self.spark.read.schema(StructType([*self.schema, *metadata_fields]))
        df = reader.parquet(*folders, recursiveFileLookup=True)
        if among is None or not self.buckets:
            return df
        (bucket_ids,) = among.agg(collect_set(self._bucket().cast("string"))).first()
        bucket = regexp_extract("_metadata.file_path", "bucket=([0-9]+)/[^/]*$", 1)
        return df.filter(bucket.isin(bucket_ids))

    def _write_folder(self, df: DataFrame, batch_id: int, folder_type: str) -> str:
        folder = f"{self.path}/{batch_id:019d}-{folder_type}"
        versioned_df = df.withColumn("_batch", lit(batch_id).cast("long"))
        writer = versioned_df.write
        if self.buckets:
            bucketed_df = versioned_df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            # Sort explicitly: Spark's implicit sort depends on a config another thread can change.
            writer = bucketed_df.sortWithinPartitions("bucket").write.partitionBy(
                "bucket"
            )
        writer.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        ).parquet(folder, "overwrite")
        return folder

    def _folders(self, before: int | None) -> list[str]:
        """List the committed folders, starting from the latest snapshot."""
        folders = []
        for marker in sorted(Location(self.spark, f"{self.path}/*/_SUCCESS").matches()):
            name = marker.split("/")[-2]
            batch_id, folder_type = name.split("-")
            if before is None or int(batch_id) < before:
                folders = [
                    *(folders if folder_type == "changes" else []),
                    f"{self.path}/{name}",
                ]
        return folders
