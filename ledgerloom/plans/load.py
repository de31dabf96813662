"""The warehouse load: extract, transform, validate every table, then write parents first.

Flow of one run (``run_load``):

1. Customers and transactions are both built from the raw transaction rows.  Each
   reads the columns it needs from the source: that takes less than keeping a copy of
   all rows, which may be far larger than the memory of the cluster.
2. Each table is mapped and classified (``plans.validation.classify``), parents
   before children, so a child is checked against the parent rows that survive.
   The classified rows are written to the run's staging folder.  That write is
   the validation pass: it cuts the lineage, survives lost executors (a staged
   table is never recomputed) and its observed metrics give the per-table counts.
3. All set-aside rows go to the ``quarantine`` table with the rule they broke.
   In ``fail`` mode any set-aside row stops the run here, before the first
   target is written.
4. Targets are reloaded parents first from the staged rows; the write's own
   observation counts the rows loaded.  All tables become visible together: a load
   that fails midway leaves the earlier ones as they were.

Per table: rows_extracted = rows_loaded + rows_rejected + duplicates_removed.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.joins import key_set
from ledgerloom.plans import banking
from ledgerloom.plans.specs import BANKING_SPECS, TableSpec, load_order
from ledgerloom.plans.validation import RULE_COL, classify, quarantine_rows
from ledgerloom.settings import stored
from ledgerloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_COL = "_rows"

QUARANTINE_TABLE = "quarantine"
METRICS_TABLE = "load_metrics"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("duplicates_removed", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class ValidationFailed(RuntimeError):
    """Rows break the warehouse rules and the run is not in quarantine mode."""


class TableStepFailed(RuntimeError):
    """Building or validating one table failed; ``table`` names it."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"{table}: {type(cause).__name__}: {cause}")
        self.table = table
        self.cause = cause


@dataclass
class Sources:
    """Raw inputs of a load.  ``transactions_raw`` feeds customers and transactions."""

    transactions_raw: DataFrame | None = None
    campaign: DataFrame | None = None
    marital_status: DataFrame | None = None
    education_status: DataFrame | None = None


@dataclass
class TableMetrics:
    table_name: str
    rows_extracted: int = 0
    duplicates_removed: int = 0
    rows_rejected: int = 0
    rows_loaded: int = 0
    status: str = "skipped"
    error: str | None = None

    def as_row(self) -> tuple:
        return (
            self.table_name,
            self.rows_extracted,
            self.duplicates_removed,
            self.rows_rejected,
            self.rows_loaded,
            self.status,
            self.error,
        )


@dataclass
class LoadResult:
    metrics: list[TableMetrics]
    staged: dict[str, DataFrame] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([m.as_row() for m in self.metrics], METRICS_SCHEMA)


def _source_for(table: str, sources: Sources) -> DataFrame:
    frames = {
        "customers": sources.transactions_raw,
        "transactions": sources.transactions_raw,
        "marketing_campaign_deposit": sources.campaign,
        "marital_status": sources.marital_status,
        "education_status": sources.education_status,
    }
    df = frames[table]
    if df is None:
        raise ValueError(f"no source given for table {table}")
    return df


def candidates(table: str, sources: Sources) -> DataFrame:
    """A table's rows before set-aside, with ``_rows`` = source rows each stands for."""
    src = _source_for(table, sources)
    one = F.lit(1).cast("bigint").alias(ROWS_COL)
    if table == "transactions":
        return banking.transaction_versions(src)
    if table == "customers":
        return banking.customer_candidates(src)
    if table == "marketing_campaign_deposit":
        return banking.map_campaign(src).select("*", one)
    spec = BANKING_SPECS[table]
    return banking.map_lookup(src, spec).select("*", one)


def classify_table(
    table: str,
    rows: DataFrame,
    staged: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = BANKING_SPECS,
) -> DataFrame:
    """Classify a table's candidate rows against the staged parents.

    Customers and transactions come from the same raw rows, so a transaction's
    customer is missing exactly when that customer was set aside; the check
    therefore probes the set-aside customers (usually a handful) instead of
    joining every transaction against every customer.  Their ids are written first:
    knowing how small they are, Spark sends them to the transactions, not both to a shuffle.
    """
    spec = specs[table]
    parents: dict[str, DataFrame] = {}
    missing: dict[str, DataFrame] = {}
    for parent in spec.parents:
        p = staged[parent]
        if table == "transactions" and parent == "customers":
            missing[parent] = stored(key_set(p.where(F.col(RULE_COL).isNotNull()), ["customer_id"]), "set_aside_customers")
        else:
            parents[parent] = p.where(F.col(RULE_COL).isNull())
    data = rows.select(*spec.column_names, ROWS_COL)
    # Customers come out of a per-customer aggregation: one row per key.
    keys_unique = table == "customers"
    return classify(data, spec, parents=parents, missing_parents=missing, keys_unique=keys_unique)


def _metric_aggs() -> list:
    rule = F.col(RULE_COL)
    return [
        F.coalesce(F.sum(ROWS_COL), F.lit(0)).cast("bigint").alias("extracted"),
        F.coalesce(F.sum(F.col(ROWS_COL) - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(rule.isNotNull()).cast("bigint").alias("rejected"),
        F.count_if(rule.isNull()).cast("bigint").alias("kept"),
    ]


def stage_tables(
    spark: SparkSession,
    sources: Sources,
    tables: Sequence[str],
    staging_root: str,
    metrics: dict[str, TableMetrics] | None = None,
) -> dict[str, DataFrame]:
    """Classify and stage ``tables`` (parents first); returns the staged frames."""
    staged: dict[str, DataFrame] = {}
    for table in tables:
        # Rules on unique values read the candidates again, so those are computed once
        # and kept (memory, spilling to disk) until the classified rows are staged.
        try:
            rows = candidates(table, sources)
            if BANKING_SPECS[table].unique:
                rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                classified = classify_table(table, rows, staged)
                obs = Observation(f"validate_{table}_{uuid.uuid4().hex[:8]}")
                path = f"{staging_root}/{table}"
                classified.observe(obs, *_metric_aggs()).write.parquet(path)
            finally:
                rows.unpersist()
        except Exception as exc:
            raise TableStepFailed(table, exc) from exc
        staged[table] = spark.read.parquet(path)
        if metrics is not None:
            m = obs.get
            tm = metrics.setdefault(table, TableMetrics(table))
            tm.rows_extracted = int(m["extracted"])
            tm.duplicates_removed = int(m["duplicates"])
            tm.rows_rejected = int(m["rejected"])
            log.info("validated %s: %s", table, m)
    return staged


def quarantine_frame(staged: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = BANKING_SPECS) -> DataFrame:
    """Every set-aside row of the staged tables: (table_name, row_key, rule, row)."""
    frames = [quarantine_rows(df, specs[name]) for name, df in staged.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_load(
    spark: SparkSession,
    sources: Sources,
    warehouse: Warehouse,
    load_ts: _dt.datetime,
    tables: Sequence[str] | None = None,
    mode: str = "quarantine",
    run_dir: str | None = None,
) -> LoadResult:
    """Load ``tables`` (default: all five) and the parents they need.

    ``mode="quarantine"`` sets rule-breaking rows aside; ``mode="fail"`` stops
    before the first target write when any row breaks a rule.  Stops at the
    first error; metrics of every table (loaded, failed or skipped) are written
    to the ``load_metrics`` table in either case.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError("mode must be 'quarantine' or 'fail'")
    order = load_order(warehouse.specs, list(tables) if tables else None)
    metrics = {t: TableMetrics(t) for t in order}
    run_dir = run_dir or f"{warehouse.staging_root}/run-{uuid.uuid4().hex[:12]}"
    staging_root = f"{run_dir.rstrip('/')}/validated"
    audit = {"created_at": load_ts, "updated_at": load_ts}
    current = order[0]
    try:
        staged = stage_tables(spark, sources, order, staging_root, metrics)
        quarantine = quarantine_frame(staged, warehouse.specs)
        quarantine.write.mode("overwrite").parquet(warehouse.path(QUARANTINE_TABLE))
        bad = [t for t in order if metrics[t].rows_rejected]
        if mode == "fail" and bad:
            current = bad[0]
            raise ValidationFailed(
                "rows break the warehouse rules in " + ", ".join(
                    f"{t} ({metrics[t].rows_rejected})" for t in bad
                )
            )
        with warehouse.together():
            for table in order:
                current = table
                spec = warehouse.specs[table]
                kept = staged[table].where(F.col(RULE_COL).isNull()).select(*spec.column_names)
                obs = Observation(f"load_{table}_{uuid.uuid4().hex[:8]}")
                warehouse.reload(table, kept, defaults=audit, observation=obs, stage=False)
                metrics[table].rows_loaded = int(obs.get["rows"])
        for table in order:
            metrics[table].status = "loaded"
            log.info("loaded %s: %s", table, metrics[table])
        return LoadResult([metrics[t] for t in order], staged)
    except Exception as exc:
        if isinstance(exc, TableStepFailed):
            current, exc = exc.table, exc.cause
        metrics[current].status = "failed"
        metrics[current].error = f"{type(exc).__name__}: {exc}"
        for m in metrics.values():
            m.rows_loaded = 0
        log.error("load failed at %s: %s", current, exc)
        raise
    finally:
        frame = LoadResult([metrics[t] for t in order]).to_frame(spark)
        frame.write.mode("overwrite").parquet(warehouse.path(METRICS_TABLE))
