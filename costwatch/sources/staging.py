"""Staging tables: whole loads, and changes applied by key.

Tables are plain Parquet folders that Spark writes and replaces. Those of the
six datasets are parted by a hash of their key, so that a change set rewrites
only the parts that hold its keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.schemas import SPECS, DatasetSpec, Tables
from costwatch.session import path_exists
from costwatch.sources.ingest import (DEFAULT_DATE_FORMATS, DEFAULT_NULL_TOKENS, KeyViolationError, conform,
                                      key_violations, load_losses)

# The column that tells a row's part, and the number of parts of a dataset.
PART, PARTS = "load_part", 32


def part_of(spec: DatasetSpec) -> Column:
    """The part of a dataset's row; all rows that a change can replace together have the same."""
    key = spec.key or ("vendor_id", "invoice_number")
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int")


class StagingStore:
    """A folder of tables by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.with_parts(table).drop(PART)

    def with_parts(self, table: str) -> DataFrame:
        """``table`` with the part of each row, if it has parts. An empty table in parts has no file to tell its schema."""
        spec = next((s for s in SPECS.values() if s.target == table), None)
        reader = self.spark.read if spec is None else self.spark.read.schema(T.StructType([*spec.schema.fields, T.StructField(PART, T.IntegerType())]))
        return reader.parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str) -> int:
        """Replace ``table`` whole with ``df``, which must not read from it, and return the number of rows written.

        The old files go before new ones appear, so readers never see both. After a
        write that stopped part-way, the next one leaves only its own rows.
        """
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:12]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(PART) if PART in df.columns else writer).parquet(self.path(table), compression="zstd")
        return int(obs.get["rows"])

    def replace_parts(self, df: DataFrame, table: str) -> None:
        """Replace the parts of ``table`` that ``df`` has rows of; ``df`` may read from them.

        If the job stops while Spark puts the new parts in place, one may be missing: then load the table in full.
        """
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self.path(table), compression="zstd")

    def tables(self) -> Tables:
        return Tables.from_frames({name: self.read(spec.target) for name, spec in SPECS.items()},
                                  normalise=False)


def in_parts(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """``df`` with its part. Each part is written as few files, except for invoices: they are too many to be moved for that."""
    parted = df.withColumn(PART, part_of(spec))
    return parted.hint("rebalance", PART) if spec.key else parted


def conform_all(sources: Mapping[str, DataFrame], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> dict[str, DataFrame]:
    """Check required columns of all six datasets, then conform each (no job runs)."""
    return {name: conform(sources[name], spec, formats) for name, spec in SPECS.items()}


def check_keys(staged: Mapping[str, DataFrame], sample: int = 20) -> None:
    """Fail with the first few findings when any staged dataset has NULL or repeated keys."""
    parts = [key_violations(df, SPECS[name]) for name, df in staged.items() if SPECS[name].key]
    if not parts:
        return
    found = reduce(DataFrame.unionByName, parts)
    head = found.limit(sample).collect()
    if head:
        detail = "; ".join(f"{r.dataset} {r.issue} {r.key_value!r} x{r.row_count}" for r in head)
        raise KeyViolationError(f"primary key check failed with {found.count()} findings, nothing written: {detail}")


def write_tables(store: StagingStore, frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Replace several staging tables, as concurrent Spark jobs; returns rows written per table.

    Tables of the six datasets are written in parts.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(store.overwrite, in_parts(df, SPECS[name]), SPECS[name].target) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def load_all(store: StagingStore, sources: Mapping[str, DataFrame], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Check, clean and fully reload the six datasets into ``stg_<dataset>`` tables.

    Every dataset is checked (required columns, then keys) before any
    table is written. Returns one row per dataset: dataset, target and the
    rows written. Dates in text are read by the first of ``formats`` that fits;
    ``load_loss_report`` counts the values that none fits.
    """
    staged = conform_all(sources, formats)
    check_keys(staged)
    rows = write_tables(store, staged)
    report = [(name, spec.target, rows[name]) for name, spec in SPECS.items()]
    return store.spark.createDataFrame(report, "dataset string, target string, row_count bigint")


def load_loss_report(sources: Mapping[str, DataFrame], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Per dataset and typed column, the values that ``load_all`` would turn into NULL."""
    return reduce(DataFrame.unionByName, [load_losses(sources[name], spec, formats) for name, spec in SPECS.items()])


def parquet_sources(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """The six raw datasets as ``<directory>/<dataset>.parquet``."""
    base = directory.rstrip("/")
    return {name: spark.read.parquet(f"{base}/{name}.parquet") for name in SPECS}


def csv_sources(spark: SparkSession, directory: str, null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                multiline: bool = True) -> dict[str, DataFrame]:
    """The six raw datasets as headed CSV files ``<directory>/<dataset>.csv``, see ``read_raw``."""
    from costwatch.sources.csv import read_raw

    base = directory.rstrip("/")
    return {name: read_raw(spark, f"{base}/{name}.csv", multiline, null_tokens) for name in SPECS}


def _without_keys(current: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key the changes do not carry. Keys compare null-safely."""
    keys = changes.select(*[F.col(k).alias(f"__c_{k}") for k in key])
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[f"__c_{k}"]) for k in key])
    return current.join(keys, cond, "left_anti")


def _changed_invoices(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Invoices replaced by vendor and number; of those without a number, only copies not yet staged are added.

    Changed rows, which may be as many as the table has, are written from where they are read.
    """
    numbered = F.col("invoice_number").isNotNull()
    kept = _without_keys(current.where(numbered), changes.where(numbered), ["vendor_id", "invoice_number"])
    unnumbered = current.where(~numbered)
    others = kept.unionByName(unnumbered).unionByName(changes.where(~numbered).exceptAll(unnumbered))
    return others.hint("rebalance", PART).unionByName(changes.where(numbered))


def incremental_load(store: StagingStore, changes: Mapping[str, DataFrame]) -> DataFrame:
    """Apply new and changed source rows to the staging tables instead of a full reload.

    Keyed datasets are upserted: a change replaces the staged row with the
    same key, a new key is added. Invoices have no key; a change set carries
    all rows of each vendor's invoice number that it names and replaces
    those. Rows without a number are added unless as many equal ones are
    staged. All other staged rows stay, as do datasets absent from
    ``changes``. Changes pass the same column and key checks as a full load.
    Only the parts of a table that hold changed keys are read and rewritten;
    applying a set twice changes nothing.
    """
    staged = {name: conform(df, SPECS[name]).select(*SPECS[name].columns).withColumn(PART, part_of(SPECS[name])) for name, df in changes.items()}
    # Staged keys were checked when they were loaded.
    check_keys(staged)
    report = []
    for name, df in staged.items():
        spec = SPECS[name]
        counts = {r[PART]: r["count"] for r in df.groupBy(PART).count().collect()}  # one number per part
        if counts:
            current = store.with_parts(spec.target).where(F.col(PART).isin(*counts))
            if spec.key:
                merged = _without_keys(current, df, spec.key).unionByName(df).hint("rebalance", PART)
            else:
                merged = _changed_invoices(current, df)
            store.replace_parts(merged, spec.target)
        report.append((name, spec.target, sum(counts.values()), store.read(spec.target).count()))
    return store.spark.createDataFrame(report, "dataset string, target string, changed_rows bigint, row_count bigint")
