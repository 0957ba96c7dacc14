"""costwatch: project cost control on Spark.

Loads project, budget, contract, purchase-order, invoice and accrual data,
combines it into one cost model per budget line, derives forecasts, cash
flow, invoice aging and a ranked portfolio risk view, and runs financial
control rules that report every violation with the money at stake.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own relational operators with exact decimal arithmetic and an
explicit as-of date.
"""

from costwatch.settings import Settings
from costwatch.schemas import SPECS, DatasetSpec, Tables

__all__ = ["SPECS", "DatasetSpec", "Settings", "Tables"]
