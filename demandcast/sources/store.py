"""Stored tables: a catalog namespace whose tables are Parquet folders.

Each table is an external Parquet table in one catalog database.  Three write forms cover the
jobs:

* ``append`` writes the rows into a new sub-folder of the table's current location, named by
  a load id.  Re-running a load with the same id overwrites only its own sub-folder, so a
  retried batch (or a replayed streaming micro-batch) is applied exactly once.  The table is
  declared with ``recursiveFileLookup`` so every load folder is part of it.
* ``replace_partitions`` does the same as ``replace`` for some parts of a partitioned table.
* ``replace`` writes the rows to a fresh location and then points the catalog entry at it
  with one metadata change, so readers see either the old or the new table, never a mix.

Old locations are left in place; nothing a caller passed in is ever deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandcast.session import warehouse_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class TableStore:
    """Stored tables of one catalog database rooted at one folder."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = _check_name(database)
        self.root = (root or f"{warehouse_root(spark)}/{database}.db").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "demandcast") -> "TableStore":
        """A new, empty store with a unique database name (one per job run)."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(name)}")

    def location(self, name: str) -> str:
        """The table's current location; looked up each time, as other stores may replace the table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}") \
            .where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def create(self, name: str, schema: T.StructType, fail_if_exists: bool = False) -> None:
        """Create an empty table with a declared schema unless it already exists."""
        if self.exists(name):
            if fail_if_exists:
                raise RuntimeError(f"table {self.qualified(name)} already exists")
            return
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> str:
        """Append the rows as one load; returns the load id used.

        Creates the table from the frame's schema when absent.  A repeated call with the same
        ``load_id`` replaces that load instead of adding it twice.
        """
        self.create(name, df.schema)
        load_id = load_id or uuid.uuid4().hex
        target = f"{self.location(name)}/load-{_safe(load_id)}"
        table_columns = self.read(name).columns
        df.select(*table_columns).write.mode("overwrite").parquet(target)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return load_id

    def read_load(self, name: str, load_id: str) -> DataFrame:
        """The rows that one load appended."""
        return self.spark.read.schema(self.read(name).schema).parquet(f"{self.location(name)}/load-{_safe(load_id)}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's rows atomically, creating the table when absent."""
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{location}/load-0")
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")

    def rebuild(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Drop a derived table if it exists and refill it, partitioned by ``partition_by``.

        One partitioned write replaces the per-partition refill loop; the old table's files
        are left where they were.
        """
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: list[int]) -> None:
        """Replace the partitions ``column`` = ``values`` of a table made by ``rebuild`` with ``df``.

        ``df`` holds rows of these partitions only, and at least one of each.  They are written
        to a new location and then put in place one by one, so readers see each partition either
        old or new.  The files of all other partitions are neither read nor written.
        """
        if not values:
            return
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(column).parquet(location)
        for value in values:
            part, files = f"PARTITION (`{column}` = {int(value)})", f"'{location}/{column}={int(value)}'"
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {part} LOCATION {files}")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} {part} SET LOCATION {files}")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def sql(self, query: str) -> DataFrame:
        """Run SQL that names this store's tables without their database."""
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def create_as(self, name: str, df: DataFrame) -> None:
        """Create a new table from a selection; fails if the table already exists."""
        if self.exists(name):
            raise RuntimeError(f"table {self.qualified(name)} already exists")
        self.replace(name, df)

    def preview(self, name: str, n: int = 5) -> list:
        """The first ``n`` rows of a stored table, in no stated order."""
        return self.read(name).limit(n).collect()

    def publish_view(self, name: str, df_sql: str) -> None:
        """Create or replace a named view over the stored tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {df_sql}")


def _safe(load_id: str) -> str:
    """A folder name for a load; names that need changing get a hash, so that no two loads share one."""
    plain = re.sub(r"[^A-Za-z0-9_.-]", "_", load_id)
    return plain if plain == load_id else f"{plain}-{hashlib.sha256(load_id.encode()).hexdigest()[:32]}"
