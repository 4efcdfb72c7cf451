"""Lenient parsing of numbers held as text.

Listing snapshots hold every value as text: '2.0' in integer columns, money such as
'$1,200.00', words where numbers belong. These expressions accept only plain decimal
text (an optional sign, digits and at most one decimal point, after trimming spaces)
and turn anything else into null instead of failing the job. Everything stays a native
Column expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, at most one decimal point ('5.', '.5' allowed).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Whole numbers only: optional sign and digits.
WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def parse_double(text: Column) -> Column:
    """Decimal text as a double; words, '1,200', '1e3' and empty text give null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_whole(text: Column, dtype: str = "int") -> Column:
    """Decimal text truncated toward zero ('2.7' -> 2, '-0.5' -> 0) as int or bigint.

    The integer digits are cut out of the text rather than rounding through a decimal
    type, so truncation is exact for any number of fraction digits. Values that do not
    fit the type give null.
    """
    t = F.trim(text)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast(dtype))


def parse_price(text: Column, thousands: bool = False) -> Column:
    """Money text as a whole number of dollars: the text after the last '$', truncated.

    By default a thousands separator makes the value null ('$1,200.00' -> null), as the
    listing cleaning has always treated it; `thousands=True` removes commas first.
    """
    amount = F.substring_index(text, "$", -1)
    if thousands:
        amount = F.regexp_replace(amount, ",", "")
    return parse_whole(amount, "int")


def parse_key(text: Column) -> Column:
    """A request parameter as a 64-bit key: trimmed sign-and-digits text, non-zero.

    Null, empty, '12.5', 'abc', zero and digit strings beyond the 64-bit range give null.
    """
    t = F.trim(text)
    value = t.try_cast("bigint")
    return F.when(t.rlike(WHOLE_TEXT) & (value != 0), value)
