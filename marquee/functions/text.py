"""Text helpers: blank handling and the film title key.

The title key is the title in Unicode NFC, trimmed and lower-cased, so that
padded, re-cased and decomposed spellings of one title meet. Spark has no
Unicode normalisation function, so NFC runs in an Arrow-batched pandas UDF;
ASCII titles (already NFC) skip the Python normalisation call.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty strings become NULL; everything else, spaces included, stays."""
    if isinstance(c, str):
        return F.expr(f"nullif(`{c}`, '')")
    return F.nullif(c, F.lit(""))


def fingerprint(columns) -> Column:
    """SHA-256 of text columns taken together: 32 bytes that stand for the row.

    Every value goes in with its length and NULL as a mark of its own, so
    only rows equal in all columns (NULL equals NULL) share a fingerprint.
    """
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), _col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC of each string; NULL stays NULL."""

    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)) or v.isascii():
            return v
        return unicodedata.normalize("NFC", v)

    return s.map(one)


# Otherwise a join on a key puts a test of it, Python call included, below the
# aggregate that first reduces the rows to distinct spellings.
nfc = nfc.asNondeterministic()


def title_key(c: Column | str) -> Column:
    """NFC, trimmed of white space, lower-cased: the key that groups spellings."""
    return F.lower(F.btrim(nfc(_col(c)), F.lit(" \t\n\x0b\f\r")))


@pandas_udf(StringType())
def fold_title(s: pd.Series) -> pd.Series:
    """Loose title: accents removed, letters and digits only, lower-cased.

    Two spellings that differ only in accents, punctuation, spacing or case
    get the same loose title.
    """

    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return v
        decomposed = unicodedata.normalize("NFKD", v)
        kept = "".join(ch for ch in decomposed if ch.isalnum() and not unicodedata.combining(ch))
        return kept.lower()

    return s.map(one)
