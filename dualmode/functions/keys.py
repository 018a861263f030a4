"""Folding spelling variants of a key code into one normalised key.

The normalised key is the key with leading and trailing spaces and tabs
removed, then one pair of enclosing double quotes removed, then put in
Unicode NFC form, then upper-cased. Spark has no Unicode normaliser, so the
last two steps run in an Arrow-batched pandas UDF; callers apply it to
distinct keys (after a pre-aggregation), never to every line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dualmode.functions.lines import strip_blanks

_ENCLOSING_QUOTES = r'^"(.*)"$'


def _nfc_upper(s: pd.Series) -> pd.Series:
    return s.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).upper())


nfc_upper = F.pandas_udf(_nfc_upper, StringType())


def unquote_stripped(key: str) -> F.Column:
    """The key without surrounding spaces/tabs and one pair of enclosing double quotes."""
    s = strip_blanks(key)
    return F.regexp_replace(s, r'(?s)' + _ENCLOSING_QUOTES, "$1")


def normalize_keys(df: DataFrame, key: str = "key", out: str = "key_norm") -> DataFrame:
    """Add the normalised key ``out`` of ``key``; apply to distinct keys."""
    return df.withColumn(out, nfc_upper(unquote_stripped(key)))
