"""Spark catalog entries for external Parquet tables partitioned by ``load_id``."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create the schema if it does not exist, and verify that it is stored at ``location``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")
    actual_location = spark.catalog.getDatabase(name).locationUri
    if location not in (actual_location, unquote(actual_location)):
        raise ValueError(
            f"the schema {name} belongs to another location: {actual_location}"
        )


class CatalogEntry:
    """A table's catalog entry. ``columns`` excludes ``load_id``, and is None if unregistered."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._sql = spark.sql
        self._name = name
        self._folder = location
        self.columns: StructType | None = None
        # Partition location by load id, or None if another process set it.
        self._partitions: dict[str, str | None] = {}
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists, but not as an external table")
            self.columns = spark.table(name).drop("load_id").schema
            partitions = self._sql(f"SHOW PARTITIONS {name}").collect()
            self._partitions = dict.fromkeys(
                row[0].removeprefix("load_id=") for row in partitions
            )

    def publish(self, schema: StructType, partitions: Mapping[str, str]) -> None:
        """Sync the entry to exactly match ``schema`` and ``partitions`` (load id to location)."""
        if schema != self.columns or self._partitions.keys() - partitions.keys():
            # The table is external, so dropping it does not delete its data files.
            self._sql(f"DROP TABLE IF EXISTS {self._name}")
            self._sql(
                f"CREATE TABLE {self._name} ({schema.toDDL()}, load_id STRING) "
                f"USING parquet PARTITIONED BY (load_id) LOCATION {_quote_literal(self._folder)}"
            )
            self.columns, self._partitions = schema, {}

        add_clauses = []
        for load_id, path in partitions.items():
            partition_spec = f"PARTITION (load_id = '{load_id}')"
            location = _quote_literal(path)
            if load_id not in self._partitions:
                add_clauses.append(f"{partition_spec} LOCATION {location}")
            elif self._partitions[load_id] != path:
                self._sql(
                    f"ALTER TABLE {self._name} {partition_spec} SET LOCATION {location}"
                )
        if add_clauses:
            self._sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        self._partitions = dict(partitions)

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that are missing from the entry."""
        missing = [field for field in schema if field.name not in self.columns.names]
        if missing:
            self._sql(
                f"ALTER TABLE {self._name} ADD COLUMNS ({StructType(missing).toDDL()})"
            )
            self.columns = StructType(self.columns.fields + missing)
