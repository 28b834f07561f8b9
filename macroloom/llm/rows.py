"""Helpers for joining results back to their documents, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from macroloom.operators.joins import lookup_join, unique_column_names
from macroloom.storage import materialize


def row_key() -> Column:
    """Build a non-null join key from the document id and text hash. Only duplicates share a key."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `key` and full sanitized `text` of each document."""
    return docs.select(row_key().alias("key"), sanitize_text().alias("text"))


def build_output_schema(texts: DataFrame, result_ddl: str) -> StructType:
    """Return the schema of `texts` with `text` dropped and the `result_ddl` columns appended."""
    return StructType([*texts.drop("text").schema, *StructType.fromDDL(result_ddl)])


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to a narrow `lookup` table that has at most one row per `key`."""
    (key_col,) = unique_column_names([*docs.columns, *lookup.columns], "key")
    value_cols = [name for name in lookup.columns if name != "key"]
    keyed_docs = docs.withColumn(key_col, row_key()).drop(*value_cols)
    return lookup_join(
        keyed_docs, lookup.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents against the keys in `rejected`, preserving all document columns."""
    return join_on_row_key(docs, rejected.select("key").distinct(), "left_anti")


def deduplicate_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate on id and text. `keys` is a materialized table with the `key` of every row.

    Only duplicated rows are shuffled. Which duplicate is kept is arbitrary.
    """
    duplicate_keys = materialize(
        keys.groupBy("key").count().filter("count > 1").select("key"), "repeats"
    )
    if duplicate_keys.isEmpty():
        return docs
    deduplicated = join_on_row_key(docs, duplicate_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_documents(docs, duplicate_keys).unionByName(deduplicated)
