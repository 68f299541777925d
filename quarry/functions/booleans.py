"""Booleans written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as true and as false, compared ignoring case.
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")


def lenient_bool(c) -> Column:
    """Known true and false tokens (any case) to a boolean; other text, empty or NULL gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))
