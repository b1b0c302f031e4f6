"""Scalar rules: exact money, day-first dates, text cleaning, strict typing."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import ASSET, LIABILITY, blank_to_null, convert, cut, letters_only, prefix_as_int
from ledgerflow.functions.dates import add_months, report_period
from ledgerflow.operators import conform


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_conversion_keeps_the_eighth_decimal(spark):
    amount = F.lit(Decimal("1.23456789")).cast("decimal(23,8)")
    rate = F.lit(Decimal("60.11111111")).cast("decimal(23,8)")
    assert one(spark, convert(amount, rate)) == Decimal("74.21124761")


def test_conversion_rounds_half_away_from_zero(spark):
    rate = F.lit(Decimal("0.5")).cast("decimal(23,8)")
    assert one(spark, convert(F.lit(Decimal("0.00000003")).cast("decimal(23,8)"), rate)) == Decimal("0.00000002")
    assert one(spark, convert(F.lit(Decimal("-0.00000003")).cast("decimal(23,8)"), rate)) == Decimal("-0.00000002")


def test_conversion_sum_of_large_amounts_is_exact(spark):
    big = F.lit(Decimal("999999999999999.99999999")).cast("decimal(23,8)")
    assert one(spark, convert(big, F.lit(Decimal("1")).cast("decimal(23,8)"))) == Decimal("999999999999999.99999999")


def test_rate_above_limit_raises(spark):
    with pytest.raises(Exception, match="exchange rate"):
        one(spark, convert(F.lit(Decimal("1")).cast("decimal(23,8)"), F.lit(Decimal("1000000")).cast("decimal(23,8)")))


def test_account_type_letters_are_cyrillic():
    assert ASSET == "А" and LIABILITY == "П"
    assert ASSET != "A"


def test_text_rules(spark):
    assert one(spark, cut(F.lit("Ж" * 17), 16)) == "Ж" * 16
    assert one(spark, blank_to_null(F.lit(" 036 "))) == "036"
    assert one(spark, blank_to_null(F.lit("   "))) is None
    # Made-up letter codes with Latin-1 junk, as the currency feed delivers them.
    assert one(spark, letters_only(F.lit("Â\u0098RUB"))) == "RUB"
    assert one(spark, letters_only(F.lit("usd"))) is None
    assert one(spark, cut(letters_only(F.lit("EURO")), 3)) == "EUR"
    assert one(spark, cut(letters_only(F.lit("USD (Usd)")), 3)) == "USD"
    assert one(spark, prefix_as_int(F.lit("30102810000000000001"))) == 30102
    assert one(spark, prefix_as_int(F.lit("3010A810"))) is None


def test_report_period_clamps_month_ends():
    assert report_period(date(2018, 2, 1)) == (date(2018, 1, 1), date(2018, 1, 31))
    assert report_period(date(2018, 3, 31)) == (date(2018, 2, 28), date(2018, 3, 30))
    assert add_months(date(2018, 1, 31), 1) == date(2018, 2, 28)


def _postings(spark, rows):
    return spark.createDataFrame(rows, "oper_date string, credit_account_rk string, debet_account_rk string, "
                                       "credit_amount string, debet_amount string")


def test_posting_typing(spark):
    raw = _postings(spark, [("5-3-2018", "1", "2", "0.000000005", "-10.5"), ("05-03-2018", "3", "4", None, "1e2")])
    rows = conform.type_postings(raw).collect()
    assert rows[0]["oper_date"] == date(2018, 3, 5) == rows[1]["oper_date"]
    assert rows[0]["credit_amount"] == Decimal("0.00000001")
    assert rows[0]["debet_amount"] == Decimal("-10.50000000")
    assert rows[1]["credit_amount"] is None


@pytest.mark.parametrize("bad", [
    ("31-02-2018", "1", "2", "1", "1"),            # impossible date
    ("01-03-2018", "34.0", "2", "1", "1"),         # integer with a fraction
    ("01-03-2018", "1", "2", "1234567890123456", "1"),  # more than 15 integer digits
    ("01-03-2018", "1", "2", "abc", "1"),          # not a number
    (None, "1", "2", "1", "1"),                    # missing date
])
def test_posting_typing_rejects_bad_values(spark, bad):
    with pytest.raises(Exception):
        conform.type_postings(_postings(spark, [bad])).collect()


def test_lenient_typing_turns_bad_values_into_null(spark):
    rows = conform.type_postings(_postings(spark, [("31-02-2018", "x", "2", "abc", "1")]), strict=False).collect()
    assert rows[0]["oper_date"] is None and rows[0]["credit_account_rk"] is None and rows[0]["credit_amount"] is None


def test_snapshot_dates(spark):
    raw = spark.createDataFrame([("1.2.2018", 1, 2, "10")], "on_date string, account_rk long, currency_rk long, balance_out string")
    assert conform.type_balances(raw).first()["on_date"] == date(2018, 2, 1)
