"""Register a store's tables and views in the Spark catalog, with one namespace per layer."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.storage import Location


class Namespaces:
    """Creates a `<prefix>_<layer>` namespace per layer. Relations are named `<layer>.<name>`."""

    def __init__(self, store: Store, prefix: str, layers: Iterable[str]):
        if not prefix.isidentifier():
            raise ValueError(f"{prefix!r} cannot begin the name of a namespace")
        self._store = store
        self._spark = store.spark
        self._prefix = prefix
        for layer in layers:
            create_sql = (
                f"CREATE NAMESPACE IF NOT EXISTS {prefix}_{layer} LOCATION :folder"
            )
            self._spark.sql(
                create_sql, {"folder": Location(self._spark, store.path(layer)).uri()}
            )

    def table(self, relation: str, table: Table) -> DataFrame:
        """Register an existing table with its declared schema and return it as a DataFrame.

        The table is external, so dropping it from the catalog does not delete its files.
        """
        name = f"{self._prefix}_{relation}"
        if self._spark.catalog.tableExists(name):
            if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a relation that is not an external table"
                )
            self._spark.sql(f"DROP TABLE {name}")
        partition_cols = ", ".join(f"`{column}`" for column in table.partitions)
        storage_clause = (
            f"USING parquet PARTITIONED BY ({partition_cols})"
            if partition_cols
            else "USING parquet"
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({table.schema_with_partitions.toDDL()}) {storage_clause} LOCATION :path",
            {"path": Location(self._spark, table.path).uri()},
        )
        if partition_cols:
            self._spark.catalog.recoverPartitions(name)
        return self._spark.table(name).select(*table.schema.names)

    def view(
        self, relation: str, source: str, columns: Sequence[str], condition: str
    ) -> DataFrame:
        """Create or replace a view of `columns` from `source`, filtered by the SQL `condition`."""
        query = f"SELECT {', '.join(columns)} FROM {self._prefix}_{source} WHERE {condition}"
        return self._define(relation, query)

    def saved_view(self, relation: str, df: DataFrame) -> DataFrame:
        """Write `df` to the store and create or replace a view over the Parquet files."""
        name = relation.replace(".", "/")
        self._store.save(name, df)
        escaped_uri = (
            Location(self._spark, self._store.path(name)).uri().replace("`", "``")
        )
        return self._define(relation, f"SELECT * FROM parquet.`{escaped_uri}`")

    def _define(self, relation: str, query: str) -> DataFrame:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self._prefix}_{relation} AS {query}")
        return self._spark.table(f"{self._prefix}_{relation}")
