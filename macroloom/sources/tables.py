"""Read Parquet tables with their declared schemas, as a batch or as a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from macroloom.schemas import (
    DATE,
    INPUT_TABLES,
    INT,
    LONG,
    TEXT,
    TIME,
    VALUE,
    require_schema,
)
from macroloom.sinks.table import Table
from macroloom.storage import Location

# Spark fills a column missing from a file with its default. No feed sends these sentinel defaults,
# so a stream can distinguish a missing column from nulls without reading each Parquet footer.
_MISSING_COLUMN_SENTINELS = {
    LONG: "-9170331274650182733L",
    INT: "-2140331273",
    TEXT: "'absent-9170331274650182733'",
    DATE: "DATE '+200000-01-01'",
    TIME: "TIMESTAMP_LTZ '+200000-01-01 00:00:00Z'",
    VALUE: "-91703312.7463BD",
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema`, raising `SchemaError` if any is missing or has the wrong type.

    Without this validation, Spark would fill a missing column with nulls.
    """
    require_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files as they arrive at `path`, oldest first.

    The schema of existing data is validated as in `read_table`. A later file missing a required
    column fails its micro-batch, so the stream does not advance past it.

    `batch_bytes` limits the micro-batch size; a larger file gets its own micro-batch.
    """
    is_file = Location(spark, path).is_file()
    for first_file in (
        [path] if is_file else Location(spark, f"{path}/*.parquet").matches()
    )[:1]:
        require_schema(spark.read.parquet(first_file).schema, schema)
    if is_file:
        # The file source requires a directory or a glob, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(
        StructType([_with_sentinel_default(field) for field in schema])
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path).select(*map(_raise_if_missing, schema))


def _with_sentinel_default(field: StructField) -> StructField:
    metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
    return StructField(field.name, field.dataType, metadata=metadata)


def _raise_if_missing(field: StructField) -> Column:
    column = col(field.name)
    message = concat(lit(f"missing column {field.name} in "), "_metadata.file_path")
    is_missing = column == expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    return when(is_missing, raise_error(message)).otherwise(column).alias(field.name)


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_table(spark, input_path(data_dir, table), INPUT_TABLES[table])


def input_table(spark: SparkSession, data_dir: str, table: str) -> Table:
    """Wrap an input table in a `Table` for registration by name, validating it as in `load`."""
    return Table(
        spark, input_path(data_dir, table), load(spark, data_dir, table).schema
    )


def load_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table from `data_dir` as a stream."""
    return stream_table(
        spark, input_path(data_dir, table), INPUT_TABLES[table], batch_bytes
    )
