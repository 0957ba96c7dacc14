"""Dataset contracts and the bundle of the six staging tables."""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costwatch.functions.text import normalise_identifiers

MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class DatasetSpec:
    """What one dataset must look like once staged.

    ``schema`` gives the staging order and types, ``key`` the primary key
    (empty when repeats are legal) and ``optional`` the columns a source
    may omit; an omitted optional column is filled with NULL.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    @property
    def target(self) -> str:
        return f"stg_{self.name}"


SPECS: dict[str, DatasetSpec] = {
    s.name: s
    for s in (
        DatasetSpec(
            "project_master",
            _schema(
                ("project_id", T.StringType()),
                ("project_name", T.StringType()),
                ("location", T.StringType()),
                ("project_type", T.StringType()),
                ("planned_start_date", T.DateType()),
                ("planned_end_date", T.DateType()),
                ("revised_end_date", T.DateType()),
                ("currency", T.StringType()),
                ("status", T.StringType()),
                ("total_original_budget", MONEY),
            ),
            key=("project_id",),
        ),
        DatasetSpec(
            "budget_cost_codes",
            _schema(
                ("project_id", T.StringType()),
                ("cost_code", T.StringType()),
                ("cost_description", T.StringType()),
                ("original_budget", MONEY),
                ("approved_variations", MONEY),
                ("revised_budget", MONEY),
                ("revision_date", T.DateType()),
                ("revision_reason", T.StringType()),
                ("cost_category", T.StringType()),
            ),
            key=("project_id", "cost_code"),
        ),
        DatasetSpec(
            "vendor_contracts",
            _schema(
                ("contract_id", T.StringType()),
                ("project_id", T.StringType()),
                ("cost_code", T.StringType()),
                ("vendor_id", T.IntegerType()),
                ("vendor_name", T.StringType()),
                ("original_contract_value", MONEY),
                ("approved_amendments", MONEY),
                ("revised_contract_value", MONEY),
                ("contract_start_date", T.DateType()),
                ("contract_end_date", T.DateType()),
                ("payment_terms_days", T.IntegerType()),
                ("contract_status", T.StringType()),
            ),
            key=("contract_id",),
        ),
        DatasetSpec(
            "purchase_orders",
            _schema(
                ("po_number", T.StringType()),
                ("contract_id", T.StringType()),
                ("project_id", T.StringType()),
                ("cost_code", T.StringType()),
                ("vendor_id", T.IntegerType()),
                ("po_amount", MONEY),
                ("po_date", T.DateType()),
                ("po_status", T.StringType()),
                ("expected_delivery_date", T.DateType()),
            ),
            key=("po_number",),
        ),
        DatasetSpec(
            "vendor_invoices",
            _schema(
                ("invoice_number", T.StringType()),
                ("po_number", T.StringType()),
                ("project_id", T.StringType()),
                ("cost_code", T.StringType()),
                ("vendor_id", T.IntegerType()),
                ("invoice_amount", MONEY),
                ("invoice_date", T.DateType()),
                ("payment_status", T.StringType()),
                ("payment_date", T.DateType()),
                ("due_date", T.DateType()),
            ),
            key=(),
            optional=("payment_date",),
        ),
        DatasetSpec(
            "accruals",
            _schema(
                ("accrual_id", T.StringType()),
                ("project_id", T.StringType()),
                ("cost_code", T.StringType()),
                ("vendor_id", T.IntegerType()),
                ("accrual_month", T.DateType()),
                ("accrued_amount", MONEY),
                ("accrual_reason", T.StringType()),
                ("reversal_month", T.DateType()),
            ),
            key=("accrual_id",),
        ),
    )
}


@dataclass(frozen=True)
class Tables:
    """The six staging DataFrames every operator reads.

    Identifiers are already trimmed of white space (blank ones are NULL),
    so operators compare keys directly.
    """

    project_master: DataFrame
    budget_cost_codes: DataFrame
    vendor_contracts: DataFrame
    purchase_orders: DataFrame
    vendor_invoices: DataFrame
    accruals: DataFrame
    # Results derived from these tables and materialised once for a run, by name.
    derived: dict = field(default_factory=dict, compare=False, repr=False)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name != "derived"]

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame], normalise: bool = True) -> "Tables":
        """Bundle typed frames, selecting each dataset's columns in staging order."""
        out = {}
        for name, spec in SPECS.items():
            df = frames[name].select(*spec.columns)
            out[name] = normalise_identifiers(df) if normalise else df
        return cls(**out)

    @classmethod
    def from_parquet(cls, spark: SparkSession, directory: str, normalise: bool = True) -> "Tables":
        """Read ``<directory>/<dataset>.parquet`` for the six datasets.

        The files are in staging form (the staging column names and types),
        so their schema is given rather than inferred; identifiers are
        trimmed on read, which Catalyst prunes away for columns a query
        never touches. Use the ingest path for files in any other shape.
        """
        base = directory.rstrip("/")
        return cls.from_frames(
            {name: spark.read.schema(spec.schema).parquet(f"{base}/{name}.parquet")
             for name, spec in SPECS.items()},
            normalise=normalise,
        )
