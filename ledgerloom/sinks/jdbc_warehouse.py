"""The warehouse tables in a database, written over JDBC.

Same interface as :class:`~ledgerloom.sinks.warehouse.Warehouse` as far as a load
needs it, so ``run_load`` can target a database: each table is emptied with
``TRUNCATE`` (keeping its definition) and refilled by column name, parents
first.  Tables that other tables refer to are truncated with the cascade option
on databases that require it (PostgreSQL refuses a plain truncate of a referenced
table); the children are refilled right after, in load order.  Side tables of a
run (quarantine, metrics) go to Parquet under ``work_root``.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.specs import TableSpec, children_of
from ledgerloom.sinks import warehouse as parquet_warehouse
from ledgerloom.sources.jdbc import JdbcSource, read_jdbc


class JdbcWarehouse:
    def __init__(
        self,
        spark: SparkSession,
        source: JdbcSource,
        specs: Mapping[str, TableSpec],
        work_root: str,
        cascade_truncate: bool = True,
        batch_size: int = 10_000,
        num_partitions: int | None = None,
    ):
        self.spark = spark
        self.source = source
        self.specs = specs
        self.work_root = work_root.rstrip("/")
        self.staging_root = f"{self.work_root}/_staging"
        self.cascade_truncate = cascade_truncate
        self.batch_size = batch_size
        self.num_partitions = num_partitions
        self._side = parquet_warehouse.Warehouse(spark, self.work_root, {}, self.staging_root)

    def together(self) -> AbstractContextManager[None]:
        """A database load commits table by table, so nothing is held back here."""
        return nullcontext()

    def path(self, table: str) -> str:
        """Parquet location of a side table of the run (quarantine, metrics)."""
        return self._side.path(table)

    def read(self, table: str) -> DataFrame:
        if table in self.specs:
            return read_jdbc(self.spark, self.source, table)
        return self._side.read(table)

    def exists(self, table: str) -> bool:
        if table in self.specs:
            return True
        return self._side.exists(table)

    def conform(self, table: str, df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
        return parquet_warehouse.Warehouse(self.spark, self.work_root, self.specs).conform(table, df, defaults)

    def reload(
        self,
        table: str,
        df: DataFrame,
        defaults: Mapping[str, object] | None = None,
        observation: Observation | None = None,
        stage: bool | None = None,
    ) -> None:
        """Empty the table keeping its definition, then insert ``df`` by column name."""
        data = self.conform(table, df, defaults)
        if stage:
            staged = f"{self.staging_root}/{table}"
            data.write.mode("overwrite").parquet(staged)
            data = self.spark.read.parquet(staged)
        if observation is not None:
            data = data.observe(observation, F.count(F.lit(1)).alias("rows"))
        referenced = bool(children_of(self.specs, table))
        parquet_warehouse.write_jdbc(
            data, self.source, table, mode="overwrite", truncate=True,
            cascade_truncate=self.cascade_truncate and referenced,
            batch_size=self.batch_size, num_partitions=self.num_partitions,
        )

    def append(self, table: str, df: DataFrame, defaults: Mapping[str, object] | None = None,
               observation: Observation | None = None) -> None:
        data = self.conform(table, df, defaults)
        if observation is not None:
            data = data.observe(observation, F.count(F.lit(1)).alias("rows"))
        parquet_warehouse.write_jdbc(data, self.source, table, mode="append",
                                     batch_size=self.batch_size, num_partitions=self.num_partitions)
