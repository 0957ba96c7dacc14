"""Checks and coercions that turn raw text datasets into typed staging rows.

Bad values never drop a row: an unparseable date or amount becomes NULL
and the row stays, so counts always reconcile with the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwatch.functions.text import is_identifier, strip_space, trim_identifier
from costwatch.schemas import DatasetSpec

DEFAULT_DATE_FORMATS = ("yyyy-MM-dd",)
# Text a source may use for "no value".
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")


class MissingColumnsError(ValueError):
    """A dataset lacks required columns; ``missing`` names all of them."""

    def __init__(self, dataset: str, missing: Sequence[str]):
        self.dataset = dataset
        self.missing = list(missing)
        super().__init__(f"{dataset}: missing required columns: {', '.join(self.missing)}")


class KeyViolationError(ValueError):
    """NULL or repeated primary keys were found; nothing was written."""


def missing_columns(df: DataFrame, spec: DatasetSpec) -> list[str]:
    """Required columns of ``spec`` absent from ``df``, in staging order (no job runs)."""
    present = set(df.columns)
    return [c for c in spec.required if c not in present]


def require_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return ``df`` unchanged, or raise one error naming every missing column."""
    missing = missing_columns(df, spec)
    if missing:
        raise MissingColumnsError(spec.name, missing)
    return df


def _stripped(c: Column) -> Column:
    return strip_space(c)


def coerce_date(c: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Text to date: the first format that names a real calendar day, else NULL."""
    s = _stripped(c)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats])


def coerce_decimal(c: Column, dtype: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """Text to an exact decimal, rounded half away from zero to the type's scale.

    Plain and scientific notation parse; thousands separators, letters,
    blanks and values too large for the type give NULL.
    """
    return _stripped(c).try_cast(dtype)


def coerce_int(c: Column) -> Column:
    """Text to int through a decimal, so ``'30.0'`` is 30; fractions give NULL."""
    d = _stripped(c).try_cast(T.DecimalType(38, 6))
    return F.when(d == F.floor(d), d.try_cast(T.IntegerType()))


def coerce_dates(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    return df.withColumns({c: coerce_date(F.col(c), formats) for c in cols})


def coerce_numerics(df: DataFrame, cols: Sequence[str], dtype: T.DecimalType = T.DecimalType(18, 2)) -> DataFrame:
    return df.withColumns({c: coerce_decimal(F.col(c), dtype) for c in cols})


def _null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None)).otherwise(c) if tokens else c


def without_null_tokens(df: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """NULL for every text value, identifiers and free text included, that is exactly one of ``tokens``."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: _null_tokens(F.col(f"`{c}`"), tokens) for c in text}) if tokens else df


def _typed(c: Column, given: T.DataType, target: T.DataType, formats: Sequence[str]) -> Column:
    """``c`` as a date, number or other non-text type; NULL where that cannot be."""
    if not isinstance(given, T.StringType):
        return c.try_cast(target)
    if isinstance(target, T.DateType):
        return coerce_date(c, formats)
    if isinstance(target, T.DecimalType):
        return coerce_decimal(c, target)
    if isinstance(target, T.IntegerType):
        return coerce_int(c)
    return c.try_cast(target)


def conform(df: DataFrame, spec: DatasetSpec, formats: Sequence[str] = DEFAULT_DATE_FORMATS,
            null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Bind ``df`` by column name to the staging schema in one projection.

    Text columns are parsed to their staging types, already-typed columns
    are cast, identifiers are trimmed (blank is NULL), an absent optional
    column becomes a typed NULL and extra columns are dropped.
    """
    require_columns(df, spec)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in spec.schema.fields:
        name, target = field.name, field.dataType
        if name not in types:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        c = F.col(name)
        text = isinstance(types[name], T.StringType)
        if text and not isinstance(target, T.StringType):
            c = _typed(_null_tokens(c, null_tokens), types[name], target, formats)
        elif not text:
            c = c.try_cast(target)
        elif is_identifier(name):
            c = trim_identifier(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def load_losses(df: DataFrame, spec: DatasetSpec, formats: Sequence[str] = DEFAULT_DATE_FORMATS,
                null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """What ``conform`` with the same arguments cannot read: one row per date, amount and integer column.

    ``value_count`` counts the values present, ``lost_count`` those of them that
    become NULL, and ``lost_example`` is one of these as written. Missing values
    are no losses; an absent column has no values. The table is read once.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    found = []
    for field in spec.schema.fields:
        if isinstance(field.dataType, T.StringType):
            continue
        kind = given.get(field.name, T.StringType())
        c = F.col(field.name) if field.name in given else F.lit(None).cast("string")
        c = _null_tokens(c, null_tokens) if isinstance(kind, T.StringType) else c
        lost = F.when(_typed(c, kind, field.dataType, formats).isNull(), c.cast("string"))
        found.append(F.struct(F.lit(field.name).alias("column_name"), F.count(c).alias("value_count"),
                              F.count(lost).alias("lost_count"), F.min(lost).alias("lost_example")))
    return df.agg(F.array(*found).alias("found")).select(F.lit(spec.name).alias("dataset"), F.inline("found"))


def key_violations(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """NULL or repeated primary keys of one staged dataset.

    One ``null_key`` row counting rows with any key part NULL, and one
    ``duplicate_key`` row per key value held by two or more rows (parts
    joined by ``|``). Empty for a dataset without a key.
    """
    schema = "dataset string, issue string, key_value string, row_count bigint"
    if not spec.key:
        return df.sparkSession.createDataFrame([], schema)
    key = list(spec.key)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    keyed = df.select(*key, any_null.alias("__null"))
    nulls = keyed.where("__null").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 0").select(
        F.lit(spec.name).alias("dataset"), F.lit("null_key").alias("issue"),
        F.lit(None).cast("string").alias("key_value"), "row_count")
    dups = (keyed.where(~F.col("__null")).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
            .where("row_count > 1").select(
                F.lit(spec.name).alias("dataset"), F.lit("duplicate_key").alias("issue"),
                F.concat_ws("|", *key).alias("key_value"), "row_count"))
    return nulls.unionByName(dups)
