"""Comparing texts that people typed with or without accents and capitals."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Executors then need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain(text: str | None) -> str | None:
    """``text`` in lower case, decomposed and without combining marks."""
    if text is None or text.isascii():
        return text and text.lower()
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Column version of :func:`plain`; Spark has no decomposition of its own."""
    return texts.map(plain, na_action="ignore")


def strip_space(text: Column) -> Column:
    """``text`` without white space of any kind around it."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
