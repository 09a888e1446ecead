"""The store-and-forward flag encodings used by the trip recipes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.timeparts import strip_ws

# Stripped, upper-cased flag texts that the grid recipe reads as "not held".
FALSE_FLAG_TEXTS = ("N", "0", "FALSE", "")


def flag_is_yes(col: Column) -> Column:
    """1.0 only when the stripped, upper-cased value is ``Y``; NULL gives 0.0."""
    return F.when(F.upper(strip_ws(col)) == "Y", F.lit(1.0)).otherwise(F.lit(0.0))


def flag_not_false(col: Column) -> Column:
    """0.0 for N, 0, FALSE or empty after stripping and upper-casing, else 1.0.

    NULL counts as empty and gives 0.0.
    """
    text = F.upper(strip_ws(F.coalesce(col, F.lit(""))))
    return F.when(text.isin(*FALSE_FLAG_TEXTS), F.lit(0.0)).otherwise(F.lit(1.0))
