"""Typed access to the input tables of one data folder.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).  Every read
binds the declared schema from :mod:`demandcast.schemas`, so column pruning and filter pushdown
reach the Parquet scan and a type mismatch fails the job instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast import schemas


class RetailTables:
    """The retail input tables stored under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = schemas.INPUT_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def _status(self, name: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path

    def exists(self, name: str) -> bool:
        fs, hadoop_path = self._status(name)
        return bool(fs.exists(hadoop_path))

    def is_folder(self, name: str) -> bool:
        fs, hadoop_path = self._status(name)
        return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())

    def store_sales(self) -> DataFrame:
        return self.read("store_sales")

    def products(self) -> DataFrame:
        return self.read("products")

    def stores(self) -> DataFrame:
        return self.read("stores")

    def store_traffic(self) -> DataFrame:
        return self.read("store_traffic")

    def forecast_requests(self) -> DataFrame:
        return self.read("forecast_requests")

    def submitted_forecasts(self) -> DataFrame:
        return self.read("submitted_forecasts")

    def sales_feed(self) -> DataFrame:
        return self.read("sales_feed")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read one table as a file stream.

        A table stored as a folder of part files streams that folder, so files added later
        become new batches; a table stored as one file streams that file.
        """
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.is_folder(name):
            return reader.parquet(self.path(name))
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.data_dir)
