"""Identifier normalisation.

Text columns whose names end in ``_id``, ``_number`` or ``_code`` are
identifiers: they compare trimmed of leading and trailing white space, and
one that trims to nothing is NULL. All other text is kept exactly as given,
so ``' Unpaid'`` and ``'paid'`` never count as ``'Unpaid'`` or ``'Paid'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDENTIFIER_SUFFIXES = ("_id", "_number", "_code")

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def is_identifier(name: str) -> bool:
    return name.endswith(IDENTIFIER_SUFFIXES)


def trim_identifier(c: Column | str) -> Column:
    """Trim white space from both ends; an empty result becomes NULL.

    ``btrim`` with an explicit character set stays inside generated code
    and costs far less than a regular expression on every identifier.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(strip_space(col), F.lit(""))


def strip_space(c: Column) -> Column:
    """``c`` without leading or trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalise_identifiers(df: DataFrame) -> DataFrame:
    """Trim every text identifier column of ``df``; other columns are untouched."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and is_identifier(f.name):
            cols.append(trim_identifier(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
