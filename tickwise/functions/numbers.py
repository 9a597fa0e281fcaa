"""Reading numbers from text and writing doubles as text.

Bar and statistics messages carry their numbers either as JSON numbers or as
JSON strings. A text that is a decimal number takes its value; any other text
(``null``, ``-``, ``N/A``, ``nan``, ``1,2``, an empty string) reads as zero,
as a lenient number reader does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# The range of a bigint; whole numbers beyond it read as its nearest end.
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
# Below this, a double holds every whole number, so a price is told apart from its neighbours.
_EXACT_UNITS = 1 << 53


def is_number_text(text: Column) -> Column:
    """True when ``text`` is a decimal number under the rule above."""
    return F.coalesce(text.rlike(DECIMAL_NUMBER), F.lit(False))


def price_from_text(text: Column) -> Column:
    """Double value of a decimal-number text, 0.0 for any other text."""
    return F.when(is_number_text(text), text.try_cast("double")).otherwise(F.lit(0.0))


def whole_from_text(text: Column) -> Column:
    """Whole value of a number text: whole numbers as they are, decimals
    truncated toward zero (``12.7`` gives 12), any other text 0. Numbers
    beyond the range of a bigint read as its nearest end."""
    value = text.try_cast("double")
    as_double = F.when(value >= float(_MOST), F.lit(_MOST)).when(value <= float(_LEAST), F.lit(_LEAST)).otherwise(
        value.try_cast("bigint"))
    return (
        F.when(text.rlike(WHOLE_NUMBER), F.coalesce(text.try_cast("bigint"), as_double))
        .when(is_number_text(text), as_double)
        .otherwise(F.lit(0).cast("bigint"))
    )


def double_text(value: Column) -> Column:
    """A double as the JVM prints it: shortest digits that read back exactly,
    plain from 0.001 to below 10 million with at least one decimal
    (``41.040001``, ``42.0``), else E notation (``1.0E-4``, ``2.415158E7``),
    and ``NaN``, ``Infinity``, ``-Infinity``."""
    return value.cast("double").cast("string")


def exact_mean(value: Column, scale: int = 6) -> Column:
    """Arithmetic mean from an exact decimal sum, so the result does not
    depend on how rows are split across tasks or in which order they are
    added. ``scale`` is the number of decimals the values carry; bar prices
    carry six. If any value or the sum does not fit, the mean is the plain one of doubles."""
    count = F.count(value)
    if scale <= 6:  # whole numbers of the last decimal, which add up much faster than decimals
        units = F.rint(value * float(10**scale)).try_cast("bigint")
        exact = F.when((F.abs(units) < _EXACT_UNITS) & (units / float(10**scale) == value), units)
        total = (F.try_sum(exact).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast("double")
    else:
        decimal = value.try_cast(f"decimal(38,{scale})")
        exact = F.when(decimal.cast("double") == value, decimal)
        total = F.try_sum(exact).cast("double")
    return F.coalesce(F.when(F.count(exact) == count, total), F.sum(value)) / F.nullif(count, F.lit(0))


def whole_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero, as ``a div b`` in SQL."""
    return F.call_function("div", numerator, denominator)


def truncated_mean(value: Column) -> Column:
    """Sum of whole values divided by the row count, fraction dropped."""
    return whole_div(whole_sum(value), F.count(F.lit(1)))


def whole_sum(value: Column) -> Column:
    """Sum of whole values, wide enough for any number of them."""
    return F.sum(value.cast("decimal(19,0)"))
