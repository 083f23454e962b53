"""Name normalization for matching business names across spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlake.functions.text import WS_CLASS


@F.pandas_udf("string")
def _compat_casefold(names: pd.Series) -> pd.Series:
    """Unicode compatibility normalization (NFKC), then full case folding."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def normalized_name(col: Column) -> Column:
    """NFKC-normalized, case-folded name with whitespace runs made one space, trimmed.

    Spark SQL has no Unicode normalization or full case folding (``lower``
    keeps 'ß', folding makes it 'ss'), so that step is an Arrow-batched
    pandas UDF; whitespace handling stays a built-in expression.
    """
    folded = _compat_casefold(col)
    return F.btrim(F.regexp_replace(folded, rf"{WS_CLASS}+", " "), F.lit(" "))
