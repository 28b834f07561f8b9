"""Sorted CSV exports for consumers outside the cluster."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from macroloom.storage import replace_folder


def write_ordered_csv(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Overwrite the export at `path`, sorted by `sort_cols` across files in file name order.

    The data is range-partitioned, so each task sorts and writes one key range.
    """
    replace_folder(
        df.sparkSession, path, df.orderBy(*sort_cols).write.option("header", True).csv
    )


def read_ordered_csv(
    spark: SparkSession, path: str, schema: StructType, sort_cols: Sequence[str]
) -> DataFrame:
    """Read an export and add `row_no`, the global row number across all files."""
    df = spark.read.csv(path, schema, header=True, mode="FAILFAST")
    df = df.select("*", col("_metadata.file_name").alias("file_name"))
    # This collects only one count per file, and there is one file per shuffle partition.
    row_counts = dict(sorted(df.groupBy("file_name").count().collect()))
    file_offsets = pa.table(
        {
            "file_name": pa.array(list(row_counts), pa.string()),
            "rows_before": pa.array(
                [0, *accumulate(row_counts.values())][:-1], pa.int64()
            ),
        }
    )
    file_row_number = row_number().over(
        Window.partitionBy("file_name").orderBy(*sort_cols)
    )
    return df.join(spark.createDataFrame(file_offsets), "file_name").select(
        *schema.names, (col("rows_before") + file_row_number).alias("row_no")
    )
