"""Exact money arithmetic.

All amounts and rates are ``decimal(23,8)``.  Spark widens a product of two
such decimals to 46 digits and then silently drops scale to fit 38, so a
conversion is computed as ``decimal(23,8) * decimal(14,8)``: the product is an
exact ``decimal(38,16)``, and one cast rounds it to 8 places, halves away from
zero.  Signs are applied with ``CASE`` (or unary minus), never by multiplying by
an integer, which would also lose scale.  Every narrowing cast is checked, so
an overflow raises instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.codes import ASSET, LIABILITY, LOCAL_CURRENCY_CODES

MONEY = DecimalType(23, 8)
# Rates must stay below 10**6 roubles per unit for the product to be exact.
RATE = DecimalType(14, 8)


def zero() -> Column:
    """Decimal zero of the money type."""
    return F.lit(0).cast(MONEY)


def checked(parsed: Column, source: Column, message: str) -> Column:
    """``parsed``, but raise ``message`` where ``source`` is set and ``parsed`` is NULL."""
    return F.when(source.isNotNull() & parsed.isNull(), F.raise_error(F.lit(message))).otherwise(parsed)


def parse_money(text: Column) -> Column:
    """Decimal text to ``decimal(23,8)``, rounded half away from zero; NULL if it does not fit."""
    return text.try_cast(MONEY)


def money(value: Column, what: str = "amount") -> Column:
    """Narrow an exact decimal to ``decimal(23,8)``, raising when it overflows."""
    return checked(value.try_cast(MONEY), value, f"{what} does not fit decimal(23,8)")


def convert(amount: Column, rate: Column) -> Column:
    """``round8(amount * rate)``: exact product, one rounding, ties away from zero."""
    narrow_rate = checked(rate.try_cast(RATE), rate, "exchange rate must be below 1000000")
    return money(money(amount) * narrow_rate, "converted amount")


def is_local(currency_code: Column) -> Column:
    """True for rouble accounts (codes 810 and 643)."""
    return currency_code.isin(*LOCAL_CURRENCY_CODES)
