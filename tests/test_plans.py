"""Plan shape: one scan of the postings per turnover build, no Python in the
marts, no cross joins, and filters that reach the Parquet scan."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerflow import schemas
from ledgerflow.operators import checks, lookup, marts, report
from ledgerflow.operators import analytics
from ledgerflow.plans.marts import balances_of, turnover_of
from ledgerflow.sources.extracts import Extracts

Y0, Y1 = date(2018, 1, 1), date(2018, 12, 31)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def x(spark, small):
    return Extracts(spark, small)


def test_turnover_scans_postings_once(x):
    text = plan_text(turnover_of(x))
    assert text.count("ft_posting_f.parquet") == 1


@pytest.mark.parametrize("build", [
    lambda x: turnover_of(x),
    lambda x: balances_of(x),
    lambda x: marts.account_balance_as_of(x.accounts, None, turnover_of(x), Y0, Y1),
    lambda x: report.f101_reports(x.accounts, x.ledger, balances_of(x), turnover_of(x),
                                  [date(2018, m, 1) for m in range(2, 13)]),
    lambda x: checks.overlapping_versions("md_account_d", x.accounts, "account_rk", "data_actual_date",
                                          "data_actual_end_date"),
    lambda x: checks.unknown_posting_accounts(x.postings, x.accounts),
])
def test_no_python_and_no_cross_join(x, build):
    text = plan_text(build(x))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_balance_window_is_partitioned_by_account(x):
    text = plan_text(balances_of(x))
    assert "Window" in text and "account_rk" in text
    assert "SinglePartition" not in text


def test_typed_table_filters_reach_the_scan(spark, tmp_path):
    x = Extracts(spark, "unused")
    typed = tmp_path / "typed"
    spark.createDataFrame([(date(2018, 1, 1), 1, 2, None, None)],
                          "oper_date date, credit_account_rk long, debet_account_rk long, "
                          "credit_amount decimal(23,8), debet_amount decimal(23,8)").write.parquet(str(typed))
    postings = spark.read.parquet(str(typed))
    text = plan_text(marts.native_turnover(postings, Y0, Y1))
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in text
    assert x.folder == "unused"


def test_top_accounts_rank_within_partitions_first(x):
    text = plan_text(analytics.top_accounts_by_turnover(turnover_of(x), 10))
    assert text.count("Window") >= 2


def test_days_are_laid_out_after_all_sorting(x):
    """The rows of accounts times days are neither sorted nor shuffled to compute balances."""
    for balances in (balances_of(x), marts.account_balance_as_of(x.accounts, None, turnover_of(x), Y0, Y1)):
        above = plan_text(balances).split("Sort")[0]
        assert "Generate" in above and "Exchange" not in above.split("Generate")[0]


def test_days_of_an_account_are_not_sorted_to_find_its_version(spark):
    keys = spark.createDataFrame([(1, date(2018, 1, 1))], "account_rk long, on_date date")
    accounts = spark.createDataFrame([], schemas.ACCOUNTS.schema)
    text = plan_text(lookup.account_version_on(keys, accounts))
    assert "Window" not in text and "SortMergeJoin" not in text
