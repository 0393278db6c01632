"""Small column builders. Each returns a ``Column`` made only of Spark built-ins, so the
expressions stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number with '.' as the decimal point, an optional sign and an optional exponent.
#: Decimal commas, quotes, 'n/a', empty text, NaN and infinities do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def clamp(value: Column, low, high) -> Column:
    """``low`` if value < low, ``high`` if value > high, else value; NULL stays NULL.

    ``greatest``/``least`` skip NULL arguments, so the NULL case is guarded explicitly.
    """
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return F.when(value.isNull(), F.lit(None)).otherwise(F.least(hi, F.greatest(lo, value)))


def euclidean(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    """Euclidean distance between two points given coordinate by coordinate."""
    total = None
    for a, b in zip(xs, ys, strict=True):
        term = (a - b) * (a - b)
        total = term if total is None else total + term
    return F.sqrt(total)


def finite_decimal(text: Column) -> Column:
    """The text as a double if it is a finite '.'-decimal number, else NULL."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def hex_byte(hex_text: Column, index: Column | int) -> Column:
    """Unsigned value of byte ``index`` (0-based) of a hex string made by ``hex(binary)``."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.conv(F.substring(hex_text, idx * 2 + 1, 2), 16, 10).cast("int")


def le_uint(hex_text: Column, offset: int, size: int) -> Column:
    """Unsigned little-endian integer of ``size`` bytes at byte ``offset`` of a hex string."""
    total = None
    for i in range(size):
        term = hex_byte(hex_text, offset + i).cast("long") * F.lit(1 << (8 * i))
        total = term if total is None else total + term
    return total
