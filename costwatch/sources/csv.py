"""Headed CSV files read as all-text columns bound by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costwatch.sources.ingest import without_null_tokens

# RFC 4180 style: fields holding commas, quotes or line breaks are quoted and
# inner quotes doubled; white space inside fields is data and is kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def may_break_lines(lines: DataFrame) -> bool:
    """Whether a quoted field may go on in the next line: a line has an odd number of quotes, or a single one amid text."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike('[^,"]"[^,"]')).isEmpty()


def read_raw(spark: SparkSession, path: str, multiline: bool = True, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read a headed CSV file (or folder of such files) with every column as text.

    Columns take their names from the header, so a file with reordered
    columns still binds by name. Empty fields, quoted or not, are NULL, and so are
    fields that hold exactly one of ``null_tokens``. ``multiline`` allows quoted line
    breaks. Where the files may hold some, each is parsed in one task, so split very
    large ones; all others are parsed in pieces.
    """
    try:
        broken = multiline and may_break_lines(spark.read.text(path))
        df = spark.read.options(**CSV_OPTIONS).option("multiLine", str(broken).lower()).csv(path)
        df.schema  # resolves the path now, so a missing file fails here
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise FileNotFoundError(f"dataset file not found: {path}") from e
        raise
    return without_null_tokens(df, null_tokens)
