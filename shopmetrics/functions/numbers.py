"""Numeric typing and money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

PRICE = "decimal(18,4)"
AMOUNT = "decimal(20,2)"
RATE = "decimal(18,4)"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(col: Column | str, type_name: str = "int") -> Column:
    """Integer text to ``type_name``; NULL if not an integer or out of range.

    ``1.5``, ``12a`` and ``1e3`` are not integers.
    """
    c = _as_column(col)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast(type_name))


def is_bad_integer(col: Column | str, type_name: str = "int", parsed: Column | str | None = None) -> Column:
    """TRUE when the value is present but does not parse as ``type_name``.

    Pass the already parsed column as ``parsed`` to avoid parsing twice.
    """
    c = _as_column(col)
    p = parse_integer(c, type_name) if parsed is None else _as_column(parsed)
    return c.isNotNull() & p.isNull()


def parse_decimal(col: Column | str, type_name: str = PRICE) -> Column:
    """Decimal text to ``type_name``; NULL if it does not parse."""
    return F.trim(_as_column(col)).try_cast(type_name)


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price rounded to cents, halves away from zero."""
    product = _as_column(quantity).cast("decimal(10,0)") * _as_column(price)
    return F.round(product, 2).try_cast(AMOUNT)


def recognized_revenue(status: Column | str, amount: Column | str) -> Column:
    """The amount for completed orders, 0.00 for every other status."""
    return (
        F.when(_as_column(status) == "completed", _as_column(amount))
        .otherwise(F.lit(0).cast(AMOUNT))
        .cast(AMOUNT)
    )


def safe_ratio(
    num: Column | str,
    den: Column | str,
    scale: int = 4,
    num_type: str = "decimal(20,2)",
    den_type: str = "decimal(20,0)",
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when the denominator is NULL or 0. Both sides are narrowed first so
    the quotient keeps enough places to round once, exactly.
    """
    n = _as_column(num).cast(num_type)
    d = _as_column(den).cast(den_type)
    quotient = F.when(d != 0, n / d)
    return F.round(quotient, scale).cast(f"decimal(18,{scale})" if scale != 2 else AMOUNT)
