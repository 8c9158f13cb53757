"""Unicode folding of names: NFC normalization, full case folding and collapsed
white space.  Spark has no NFC normalizer, so this is an Arrow-batched pandas
UDF; callers apply it to distinct values only."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so that Python workers need not import
# the package (their import path is the executor's, not the caller's).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_RUN = re.compile(r"\s+")


def fold_name_py(value: str | None) -> str | None:
    if value is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", value).casefold())


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    return values.map(fold_name_py, na_action="ignore")
