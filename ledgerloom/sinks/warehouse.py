"""A warehouse of Parquet tables whose versions switch as a whole.

Table definitions come from :class:`~ledgerloom.plans.specs.TableSpec`, so
emptying or reloading a table keeps its column names and types.  No write touches
files that a table already has: new rows go to a fresh folder, and one appended row
of the ``_versions`` table then says which folders make up every table.  Until that
row is there, readers see the earlier state, also if the load fails midway; and the
warehouse can be put back to it.  One writer at a time is assumed.  Folders that no
state uses any more are left for the owner to remove.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerloom.functions.dates import ntz_literal
from ledgerloom.operators.joins import join_small
from ledgerloom.plans.specs import TableSpec, children_of
from ledgerloom.sources.jdbc import JdbcSource


class CascadeRefused(RuntimeError):
    """A parent table was to be reloaded or emptied while other tables refer to it."""


class NoEarlierState(RuntimeError):
    """The warehouse was to be rolled back, but has no state before the current one."""


VERSIONS_TABLE = "_versions"
VERSION_FOLDERS = "_tables"
VERSIONS_SCHEMA = "version bigint, previous bigint, tables map<string, array<string>>"


def _norm(path: str) -> str:
    """A path without a ``file:`` scheme, absolute when local, for prefix tests."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        path = os.path.abspath(path)
    return path


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: Mapping[str, TableSpec],
        staging_root: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs
        self.staging_root = (staging_root or f"{self.root}/_staging").rstrip("/")
        self._state: tuple[int, int | None, dict[str, list[str]]] | None = None
        self._pending: dict[str, list[str]] | None = None

    # --------------------------------------------------------------- versions
    def _states(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.path(VERSIONS_TABLE))

    def refresh(self) -> None:
        """Look up the current state again, as another session may have switched it."""
        self._state = (0, None, {})
        if self._exists_as_folder(VERSIONS_TABLE):
            self._state = tuple(self._states().orderBy(F.desc("version")).first())

    def _folders(self, table: str) -> list[str] | None:
        """Folders of a table in the current state; None if no state knows it."""
        if self._state is None:
            self.refresh()
        return self._state[2].get(table)

    def _commit(self, version: int, previous: int | None, tables: dict[str, list[str]]) -> None:
        state = (version, previous, tables)
        self.spark.createDataFrame([state], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(VERSIONS_TABLE))
        self._state = state

    def _switch(self, changes: dict[str, list[str]]) -> None:
        """Let the tables of ``changes`` consist of other folders from now on, all at once."""
        if self._pending is not None:
            self._pending.update(changes)
            return
        self.refresh()
        version, _, tables = self._state
        self._commit(version + 1, version or None, {**tables, **changes})

    @contextmanager
    def together(self) -> Iterator[None]:
        """Everything written inside becomes visible at the end, in one step, or not at all if it fails."""
        self._pending = {}
        try:
            yield
            changes, self._pending = self._pending, None
            if changes:
                self._switch(changes)
        finally:
            self._pending = None

    def roll_back(self) -> None:
        """Put all tables back to what they were before the last change; nothing is copied or removed.

        Rolling back again goes one change further.  Refused without an earlier state.
        """
        self.refresh()
        version, previous, _ = self._state
        if previous is None:
            raise NoEarlierState("the warehouse has no earlier state")
        earlier = self._states().where(F.col("version") == previous).first()
        self._commit(version + 1, earlier["previous"], earlier["tables"])

    # ---------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        """Folder of a side table (quarantine, metrics, state), which has no versions."""
        return f"{self.root}/{table}"

    def _staging_path(self, table: str) -> str:
        return f"{self.staging_root}/{table}-{uuid.uuid4().hex[:12]}"

    def _exists_as_folder(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def exists(self, table: str) -> bool:
        return self._folders(table) is not None or self._exists_as_folder(table)

    def read(self, table: str) -> DataFrame:
        folders = self._folders(table)
        if folders is None:
            return self.spark.read.parquet(self.path(table))
        if not folders:
            return self.empty_frame(table)
        return self.spark.read.schema(self.specs[table].schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def _reads(self, df: DataFrame, table: str) -> bool:
        target = _norm(self.path(table)).rstrip("/") + "/"
        return any(_norm(f).startswith(target) for f in df.inputFiles())

    # ---------------------------------------------------------- conformance
    def conform(
        self,
        table: str,
        df: DataFrame,
        defaults: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Align ``df`` by column name with the table definition.

        Columns the frame does not supply take ``defaults`` (or NULL); extra
        columns are dropped; every column is cast to its declared type.
        """
        spec = self.specs.get(table)
        if spec is None:
            return df
        defaults = defaults or {}
        cols = []
        for field in spec.schema.fields:
            if field.name in df.columns:
                c = F.col(f"`{field.name}`")
            elif isinstance(field.dataType, T.TimestampNTZType):
                c = ntz_literal(defaults.get(field.name))
            else:
                c = F.lit(defaults.get(field.name))
            cols.append(c.cast(field.dataType).alias(field.name))
        return df.select(*cols)

    def empty_frame(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.specs[table].schema)

    # ---------------------------------------------------------------- writes
    def _write(self, table: str, df: DataFrame, observation: Observation | None = None) -> str:
        """Write rows of a table to a folder of their own; returns the folder."""
        if observation is not None:
            df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        folder = f"{VERSION_FOLDERS}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _stage(self, table: str, df: DataFrame) -> DataFrame:
        staged = self._staging_path(table)
        df.write.parquet(staged)
        return self.spark.read.parquet(staged)

    def create(self, table: str) -> None:
        """Create the table empty, with its definition, unless it exists."""
        if not self.exists(table):
            self._switch({table: []})

    def reload(
        self,
        table: str,
        df: DataFrame,
        defaults: Mapping[str, object] | None = None,
        observation: Observation | None = None,
        stage: bool | None = None,
    ) -> None:
        """Replace the table's rows with ``df``, keeping its definition.

        Readers see the old rows until all new ones are written; ``df`` may read the table
        itself.  Side tables have no versions: they are overwritten, after staging when
        ``stage`` is true or ``df`` reads them.
        """
        data = self.conform(table, df, defaults)
        if table in self.specs:
            self._switch({table: [self._write(table, data, observation)]})
            return
        if stage or (stage is None and self.exists(table) and self._reads(data, table)):
            data = self._stage(table, data)
        data.write.mode("overwrite").parquet(self.path(table))

    def truncate(self, table: str) -> None:
        """Empty the table, keeping its definition."""
        self._switch({table: []})

    def append(
        self,
        table: str,
        df: DataFrame,
        defaults: Mapping[str, object] | None = None,
        observation: Observation | None = None,
    ) -> None:
        """Add rows by column name; omitted columns take ``defaults`` (or NULL).

        Existing files are never rewritten; only a table still kept as one plain folder is
        copied once, into its first version.
        """
        folders = self._folders(table)
        if folders is None:
            folders = [self._write(table, self.read(table))] if self._exists_as_folder(table) else []
        added = self._write(table, self.conform(table, df, defaults), observation)
        self._switch({table: [*folders, added]})

    # -------------------------------------------------------------- cascade
    def children(self, table: str) -> list[str]:
        return children_of(self.specs, table)

    def reload_cascade(self, table: str, df: DataFrame, cascade: bool = False,
                       defaults: Mapping[str, object] | None = None) -> list[str]:
        """Reload a parent alone.

        Refused (before any change) when other tables refer to it, unless
        ``cascade`` is true; then every referring table is emptied in the same step,
        and the emptied tables are returned.
        """
        children = [c for c in self.children(table) if self.exists(c)]
        if children and not cascade:
            raise CascadeRefused(
                f"{table} is referred to by {children}; reload with cascade=True to empty them"
            )
        written = self._write(table, self.conform(table, df, defaults))
        self._switch({table: [written], **{child: [] for child in children}})
        return children

    def delete_cascade(self, table: str, keys: DataFrame) -> dict[str, DataFrame]:
        """Delete the parent rows whose key is in ``keys`` and every row referring to them.

        Returns the deleted rows per table (read from staged copies, so they
        stay readable after the rewrite).  All tables switch to their remaining rows
        together.  Loaded tables have unique non-NULL keys, so the surviving rows are an anti join on the table's own key.
        """
        spec = self.specs[table]
        key = list(spec.key)
        doomed: dict[str, DataFrame] = {table: keys.select(*key).distinct()}
        order = [table, *self.children(table)]
        deleted: dict[str, DataFrame] = {}
        remaining: dict[str, list[str]] = {}
        for name in order:
            current = self.read(name)
            s = self.specs[name]
            if name == table:
                gone = join_small(current, doomed[table], on=key, how="left_semi")
            else:
                gone = None
                for fk in s.foreign_keys:
                    if fk.parent not in doomed:
                        continue
                    parent_keys = doomed[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
                    part = join_small(current, parent_keys.distinct(), on=[fk.column], how="left_semi")
                    gone = part if gone is None else gone.unionByName(part)
                if gone is None:
                    continue
                gone = gone.distinct() if len(s.foreign_keys) > 1 else gone
            staged_gone = self._stage(f"{name}-deleted", gone)
            deleted[name] = staged_gone
            doomed[name] = staged_gone.select(*s.key)
            kept = join_small(current, doomed[name], on=list(s.key), how="left_anti")
            remaining[name] = [self._write(name, kept)]
        self._switch(remaining)
        return deleted


def write_jdbc(
    df: DataFrame,
    source: JdbcSource,
    table: str,
    mode: str = "append",
    truncate: bool = False,
    cascade_truncate: bool = False,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write to a database table by column name.

    ``mode="overwrite"`` with ``truncate`` empties the table and keeps its
    definition; ``cascade_truncate`` also empties referring tables on databases
    that support it.  Writes are batched and use one connection per partition,
    capped by ``num_partitions``.
    """
    writer = (
        df.write.format("jdbc")
        .options(**source.reader_options())
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .mode(mode)
    )
    if truncate:
        writer = writer.option("truncate", True)
    if cascade_truncate:
        writer = writer.option("cascadeTruncate", True)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()


def load_timestamp(value: _dt.datetime | None) -> _dt.datetime:
    return value or _dt.datetime.now().replace(microsecond=0)
