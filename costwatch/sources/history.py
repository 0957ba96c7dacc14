"""Keeping every version of a table's rows over repeated loads.

Each load adds only what it changed: rows that are new or have other values, and
keys that it no longer holds. These changes go to a folder of the load's day, so a load
that stopped part-way is simply applied again, and earlier days are never rewritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.session import path_exists

DAY, PRESENT = "load_day", "present"


class History:
    """The versions of rows with ``key``, kept under ``path``; ``schema`` names the key and the values to keep."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)
        self.columns = T.StructType.fromDDL(schema)
        self.values = [c for c in self.columns.names if c not in self.key]

    def changes(self) -> DataFrame:
        """One row per key and day on which it changed; ``present`` is false where a load no longer held it. Each load also has a row without a key."""
        schema = T.StructType([*self.columns.fields, T.StructField(PRESENT, T.BooleanType()), T.StructField(DAY, T.DateType())])
        return self.spark.read.schema(schema).parquet(self.path) if path_exists(self.spark, self.path) else self.spark.createDataFrame([], schema)

    def apply(self, rows: DataFrame, day: _dt.date) -> None:
        """Take in all of the table's ``rows`` as of ``day``.

        Loads come in the order of their days; the latest one may be applied again and
        then replaces itself. Keys must be unique and not NULL. NULL values equal each other.
        """
        changes = self.changes()
        last = changes.agg(F.max(DAY)).first()[0]
        if last is not None and last > day:
            raise ValueError(f"the history already holds a load of {last}, after {day}")
        state = F.struct(PRESENT, *self.values)
        before = changes.where(F.col(DAY) < F.lit(day)).groupBy(*self.key).agg(F.max_by(state, DAY).alias("was")).where(f"was.{PRESENT}")
        now = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.columns]).withColumn(PRESENT, F.lit(True)).select(*self.key, state.alias("now"))
        changed = before.join(now, self.key, "full_outer").where(~F.col("was").eqNullSafe(F.col("now")))
        # The row without a key tells that there was a load, even if it changed nothing.
        loaded = self.spark.range(1).select(F.lit(False).alias(PRESENT))
        changed.select(*self.key, *[F.col(f"now.{c}").alias(c) for c in self.values], F.col("now").isNotNull().alias(PRESENT)) \
            .unionByName(loaded, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.path}/{DAY}={day.isoformat()}")

    def versions(self) -> DataFrame:
        """All versions with ``valid_from``, and ``valid_to``: the day of the load that ended them, NULL for current ones."""
        following = F.lead(DAY).over(Window.partitionBy(*self.key).orderBy(DAY))
        return self.changes().select(*self.columns.names, PRESENT, F.col(DAY).alias("valid_from"), following.alias("valid_to")).where(PRESENT).drop(PRESENT)

    def on(self, day: _dt.date) -> DataFrame:
        """The table as the latest load up to ``day`` left it."""
        valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        return self.versions().where(valid).select(*self.columns.names)
