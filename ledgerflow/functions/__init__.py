"""Column expressions shared by the jobs: dates, money, text and validity intervals."""

from ledgerflow.functions.codes import ASSET, LIABILITY, LOCAL_CURRENCY_CODES
from ledgerflow.functions.dates import parse_date, month_start, month_end, days_between
from ledgerflow.functions.intervals import overlaps, valid_on
from ledgerflow.functions.money import (
    MONEY,
    RATE,
    checked,
    convert,
    is_local,
    money,
    parse_money,
    zero,
)
from ledgerflow.functions.text import blank_to_null, cut, letters_only, prefix_as_int

__all__ = [
    "ASSET",
    "LIABILITY",
    "LOCAL_CURRENCY_CODES",
    "MONEY",
    "RATE",
    "blank_to_null",
    "checked",
    "convert",
    "cut",
    "days_between",
    "is_local",
    "letters_only",
    "money",
    "month_end",
    "month_start",
    "overlaps",
    "parse_date",
    "parse_money",
    "prefix_as_int",
    "valid_on",
    "zero",
]
