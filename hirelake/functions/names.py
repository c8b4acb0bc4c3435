"""Name normalisation for matching spelling variants of one name.

Unicode NFC, white space trimmed, inner white-space runs made one space,
lower case. Spark has no Unicode normalisation function, so this one runs
as an Arrow-batched pandas UDF; callers apply it to the small dimension
tables or to distinct values, never per row of a large join.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


@pandas_udf(StringType())
def _normalize_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore")


def normalize_name(c: Column) -> Column:
    """NFC, trimmed, single-spaced, lower-case form of a name; NULL stays NULL."""
    return _normalize_udf(c)
