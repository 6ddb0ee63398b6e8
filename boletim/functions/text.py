"""Name normalisation for matching municipality names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to executors by value, so Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(text: str | None) -> str | None:
    """Canonical decomposition, combining marks dropped, lower-cased,
    trimmed, and runs of white space collapsed to one space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


@F.pandas_udf(T.StringType())
def normalize_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_name`; run it on distinct names only."""
    return names.map(normalize_name)
