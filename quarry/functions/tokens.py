"""Token sets stored as text, such as amenities written '{Wifi,"Air conditioning",TV}'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_token_set(text: Column) -> Column:
    """Drop the first and last character and split on commas; quotes stay, empty tokens drop.

    The split ignores quoting, so a comma inside a quoted token splits it; tokens are not
    trimmed and case is kept. Null text gives null.
    """
    inner = F.substring(text, F.lit(2), F.length(text) - F.lit(2))
    return F.array_remove(F.split(inner, ",", -1), "")


def token_name(token: Column) -> Column:
    """A column-safe name for a token: trimmed, spaces made '_', double quotes removed."""
    return F.translate(F.trim(token), ' "', "_")
