"""Text cleaning for free-text dimensions.

Spark has no Unicode normalisation function, so canonical composition runs in
a vectorised pandas UDF (Arrow batches, not row-at-a-time).  It is the only
Python in the path and touches one short column.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# the standard library and pandas only, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _canonical(text: str | None) -> str | None:
    if text is None:
        return None
    cleaned = " ".join(unicodedata.normalize("NFC", text).split()).lower()
    return cleaned or None


@F.pandas_udf(T.StringType())
def canonical_text(texts: pd.Series) -> pd.Series:
    """NFC-normalised, trimmed, inner white space collapsed, lower-cased; empty -> NULL."""
    return texts.map(_canonical, na_action="ignore").astype(object)


def canonical(col: Column | str) -> Column:
    return canonical_text(F.col(col) if isinstance(col, str) else col)
