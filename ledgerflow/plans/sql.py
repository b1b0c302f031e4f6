"""Cross-check statements: DuckDB SQL over the raw tables, one per job that has
a fixed result.  Each is built from the shared typed views and states the
job's result independently of the Spark code (full joins instead of unpivots,
range joins instead of running windows)."""

from __future__ import annotations

from datetime import date, timedelta

from ledgerflow.functions.dates import add_months, report_period
from ledgerflow.plans.typed_sql import TURNOVER_2018, TYPED_INPUTS


def _d(x: date) -> str:
    return f"DATE '{x.isoformat()}'"


OPENING = """,
opening AS (
    SELECT on_date, account_rk, balance_out,
           CAST(balance_out * CAST(coalesce(rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS balance_out_rub
    FROM (
        SELECT b.on_date, b.account_rk, b.balance_out, r.reduced_cource AS rate,
               row_number() OVER (PARTITION BY b.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
        FROM bal b LEFT JOIN rt r ON r.currency_rk = b.currency_rk
             AND r.data_actual_date <= DATE '2017-12-31'
             AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= DATE '2017-12-31')
        WHERE b.on_date = DATE '2017-12-31'
    ) WHERE rn = 1
),
types AS (SELECT account_rk, arg_max(char_type, data_actual_date) AS char_type FROM acc GROUP BY account_rk)"""


def _balances_on(days_sql: str) -> str:
    """Balance per account of the feed and each day listed in ``days_sql``: the
    opening balance plus every turnover row up to the day (a range join)."""
    return f""",
out_days AS ({days_sql}),
moved AS (
    SELECT ty.account_rk, ty.char_type, od.on_date,
           sum(t.debet_amount - t.credit_amount) AS m,
           sum(t.debet_amount_rub - t.credit_amount_rub) AS mr
    FROM types ty CROSS JOIN out_days od
    LEFT JOIN turnover t ON t.account_rk = ty.account_rk AND t.on_date <= od.on_date
    GROUP BY 1, 2, 3
),
balances AS (
    SELECT mv.on_date, mv.account_rk,
           CASE mv.char_type
               WHEN 'А' THEN CAST(coalesce(s.balance_out, 0) + coalesce(mv.m, 0) AS DECIMAL(23,8))
               WHEN 'П' THEN CAST(coalesce(s.balance_out, 0) - coalesce(mv.m, 0) AS DECIMAL(23,8)) END AS balance_out,
           CASE mv.char_type
               WHEN 'А' THEN CAST(coalesce(s.balance_out_rub, 0) + coalesce(mv.mr, 0) AS DECIMAL(23,8))
               WHEN 'П' THEN CAST(coalesce(s.balance_out_rub, 0) - coalesce(mv.mr, 0) AS DECIMAL(23,8)) END
               AS balance_out_rub
    FROM moved mv LEFT JOIN opening s ON s.account_rk = mv.account_rk
)"""


def _day_range(lo: date, hi: date) -> str:
    return (f"SELECT CAST(g AS DATE) AS on_date FROM generate_series({_d(lo)}, {_d(hi)}, INTERVAL 1 DAY) t(g)")


HEAD = TYPED_INPUTS + TURNOVER_2018 + OPENING

DAILY_TURNOVER_2018 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM turnover
"""

TURNOVER_2018_03_15 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub
FROM turnover WHERE on_date = DATE '2018-03-15'
"""

OPENING_BALANCE_2017_12_31 = TYPED_INPUTS + OPENING + """
SELECT on_date, account_rk, balance_out, balance_out_rub FROM opening
"""


def balances_between(lo: date, hi: date) -> str:
    return HEAD + _balances_on(_day_range(lo, hi)) + """
SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances
"""


DAILY_BALANCES_2018 = balances_between(date(2018, 1, 1), date(2018, 12, 31))
DAILY_BALANCES_JANUARY_2018 = balances_between(date(2018, 1, 1), date(2018, 1, 31))

AS_OF_BALANCES = """,
all_days AS (""" + _day_range(date(2018, 1, 1), date(2018, 12, 31)) + """),
grid AS (
    SELECT a.account_rk, d.on_date, arg_max(a.char_type, a.data_actual_date) AS ct
    FROM acc a JOIN all_days d ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY 1, 2
),
mv AS (
    SELECT g.account_rk, g.on_date,
           CASE g.ct WHEN 'А' THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
                     WHEN 'П' THEN coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0) END AS m,
           CASE g.ct WHEN 'А' THEN coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
                     WHEN 'П' THEN coalesce(t.credit_amount_rub, 0) - coalesce(t.debet_amount_rub, 0) END AS mr
    FROM grid g LEFT JOIN turnover t ON t.account_rk = g.account_rk AND t.on_date = g.on_date
),
run AS (
    SELECT account_rk, on_date,
           sum(m) OVER w AS cm, sum(mr) OVER w AS cmr,
           count(*) FILTER (WHERE m IS NULL) OVER w AS broken
    FROM mv WINDOW w AS (PARTITION BY account_rk ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
balances AS (
SELECT r.on_date, r.account_rk,
       CASE WHEN r.broken = 0 THEN CAST(coalesce(s.balance_out, 0) + r.cm AS DECIMAL(23,8)) END AS balance_out,
       CASE WHEN r.broken = 0 THEN CAST(coalesce(s.balance_out_rub, 0) + r.cmr AS DECIMAL(23,8)) END AS balance_out_rub
FROM run r LEFT JOIN opening s ON s.account_rk = r.account_rk
)"""

DAILY_BALANCES_AS_OF_2018 = HEAD + AS_OF_BALANCES + "\nSELECT * FROM balances"

PERIOD_TURNOVER_Q2_2018 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT account_rk, CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debet_sum_rub,
       CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_sum_rub
FROM turnover WHERE on_date BETWEEN DATE '2018-04-01' AND DATE '2018-06-30' GROUP BY account_rk
"""

RATES_BY_DAY_2018 = TYPED_INPUTS + """,
all_days AS (""" + _day_range(date(2018, 1, 1), date(2018, 12, 31)) + """),
grid AS (SELECT c.currency_rk, d.on_date FROM (SELECT DISTINCT currency_rk FROM cur) c CROSS JOIN all_days d)
SELECT currency_rk, on_date, reduced_cource FROM (
    SELECT g.currency_rk, g.on_date, r.reduced_cource,
           row_number() OVER (PARTITION BY g.currency_rk, g.on_date ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
    FROM grid g LEFT JOIN rt r ON r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date
         AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date)
) WHERE rn = 1
"""

ACCOUNT_VERSION_BY_POSTING_DAY_2018 = TYPED_INPUTS + """,
k AS (
    SELECT DISTINCT account_rk, on_date FROM (
        SELECT debet_account_rk AS account_rk, oper_date AS on_date FROM p
        UNION ALL SELECT credit_account_rk, oper_date FROM p
    ) WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
)
SELECT account_rk, on_date, account_number, char_type, currency_rk, currency_code FROM (
    SELECT k.account_rk, k.on_date, a.account_number, a.char_type, a.currency_rk, a.currency_code,
           row_number() OVER (PARTITION BY k.account_rk, k.on_date ORDER BY a.data_actual_date DESC NULLS LAST) AS rn
    FROM k LEFT JOIN acc a ON a.account_rk = k.account_rk
         AND k.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
) WHERE rn = 1
"""

LEDGER_NAMES_BY_MONTH_2018 = TYPED_INPUTS + """,
months AS (
    SELECT CAST(g AS DATE) AS month_start, CAST(last_day(g) AS DATE) AS month_end
    FROM generate_series(DATE '2018-01-01', DATE '2018-12-01', INTERVAL 1 MONTH) t(g)
),
used AS (
    SELECT DISTINCT m.month_start, m.month_end, substr(a.account_number, 1, 5) AS ledger_account
    FROM acc a JOIN months m ON a.data_actual_date <= m.month_end AND a.data_actual_end_date >= m.month_start
)
SELECT month_start, ledger_account, chapter, ledger_account_name FROM (
    SELECT u.month_start, u.ledger_account, l.chapter, l.ledger_account_name,
           row_number() OVER (PARTITION BY u.month_start, u.ledger_account ORDER BY l.start_date DESC NULLS LAST) AS rn
    FROM used u LEFT JOIN led l
         ON regexp_full_match(u.ledger_account, '[0-9]{5}') AND l.ledger_account = CAST(u.ledger_account AS INTEGER)
         AND l.start_date <= u.month_end AND l.end_date >= u.month_start
) WHERE rn = 1
"""


REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def _f101_block(on_date: date) -> str:
    """One period's report: a row per account and measure, labelled with its ledger account, then summed."""
    first, last = report_period(on_date)
    before = first - timedelta(days=1)
    start = "opening" if before == date(2017, 12, 31) else f"balances WHERE on_date = {_d(before)}"
    within = f"BETWEEN {_d(first)} AND {_d(last)}"
    kinds = {"rub": "AND rouble", "val": "AND NOT rouble", "total": ""}
    sums = ",\n       ".join(
        f"CAST(coalesce(sum(amount) FILTER (WHERE measure = '{m}' {only}), 0) AS DECIMAL(23,8)) AS {m}_{kind}"
        for m in REPORT_MEASURES for kind, only in kinds.items()
    )
    return f"""
SELECT {_d(first)} AS from_date, {_d(last)} AS to_date, names.chapter, held.ledger_account, held.characteristic,
       {sums}
FROM (
    SELECT account_rk, (max(struct_pack(since := data_actual_date, n := account_number))).n[1:5] AS ledger_account,
           arg_max(char_type, data_actual_date) AS characteristic,
           arg_max(currency_code, data_actual_date) IN ('643', '810') AS rouble
    FROM acc WHERE data_actual_date <= {_d(last)} AND data_actual_end_date >= {_d(first)} GROUP BY account_rk
) held
LEFT JOIN (
    SELECT account_rk, 'balance_in' AS measure, balance_out_rub AS amount FROM {start}
    UNION ALL SELECT account_rk, 'balance_out', balance_out_rub FROM balances WHERE on_date = {_d(last)}
    UNION ALL SELECT account_rk, 'turn_deb', debet_amount_rub FROM turnover WHERE on_date {within}
    UNION ALL SELECT account_rk, 'turn_cre', credit_amount_rub FROM turnover WHERE on_date {within}
) facts USING (account_rk)
LEFT JOIN (
    SELECT ledger_account AS number, arg_max(chapter, start_date) AS chapter
    FROM led WHERE start_date <= {_d(last)} AND end_date >= {_d(first)} GROUP BY ledger_account
) names ON names.number = TRY_CAST(held.ledger_account AS INTEGER)
GROUP BY ALL
"""


def f101_reports(on_dates: list[date]) -> str:
    ends = sorted({d - timedelta(days=1) for d in on_dates} | {report_period(d)[0] - timedelta(days=1) for d in on_dates})
    days = " UNION ALL ".join(f"SELECT {_d(e)} AS on_date" for e in ends)
    return HEAD + _balances_on(days) + "\n" + "\nUNION ALL\n".join(_f101_block(d) for d in on_dates)


FORM_101_JANUARY_2018 = f101_reports([date(2018, 2, 1)])
FORM_101_MONTHS_2018 = f101_reports([add_months(date(2018, 2, 1), i) for i in range(12)])
FORM_101_OF_VALID_DAYS_2018 = HEAD + AS_OF_BALANCES + "\n" + "\nUNION ALL\n".join(
    _f101_block(add_months(date(2018, 2, 1), i)) for i in range(12))

TURNOVER_BY_CURRENCY_2018 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT CAST(date_trunc('month', c.on_date) AS DATE) AS month_start, c.currency_rk,
       CAST(sum(t.credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(sum(t.credit_amount_rub) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(sum(t.debet_amount) AS DECIMAL(23,8)) AS debet_amount,
       CAST(sum(t.debet_amount_rub) AS DECIMAL(23,8)) AS debet_amount_rub,
       min(p.rate) AS min_rate, max(p.rate) AS max_rate
FROM currency_days c JOIN priced p USING (on_date, account_rk) JOIN turnover t USING (on_date, account_rk)
GROUP BY ALL
"""

# Every posting numbered; per side, the versions of account and rate that started last.
POSTINGS_IN_ROUBLES = TYPED_INPUTS + """,
numbered AS (SELECT *, row_number() OVER () AS n FROM p),
legs AS (
    SELECT n, 'd' AS side, oper_date, debet_account_rk AS account_rk, debet_amount AS amount FROM numbered
    UNION ALL SELECT n, 'c', oper_date, credit_account_rk, credit_amount FROM numbered
),
leg_currency AS (
    SELECT n, side, oper_date, amount,
           (max(struct_pack(since := a.data_actual_date, currency := a.currency_rk))).currency AS currency_rk
    FROM legs l LEFT JOIN acc a
         ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY ALL
),
leg_roubles AS (
    SELECT n, side, CAST(amount * CAST(coalesce(
               (max(struct_pack(since := r.data_actual_date, rate := r.reduced_cource))).rate, 1) AS DECIMAL(14,8))
               AS DECIMAL(23,8)) AS roubles
    FROM leg_currency l LEFT JOIN rt r
         ON r.currency_rk = l.currency_rk AND l.oper_date BETWEEN r.data_actual_date
            AND coalesce(r.data_actual_end_date, DATE '9999-12-31')
    GROUP BY n, side, amount
)
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.credit_amount, p.debet_amount,
       c.roubles AS credit_amount_rub, d.roubles AS debet_amount_rub,
       coalesce(d.roubles, 0) - coalesce(c.roubles, 0) AS difference,
       coalesce(d.roubles, 0) = coalesce(c.roubles, 0) AS balanced
FROM numbered p JOIN leg_roubles d ON d.n = p.n AND d.side = 'd' JOIN leg_roubles c ON c.n = p.n AND c.side = 'c'
"""


TYPED_POSTINGS = TYPED_INPUTS + "\nSELECT * FROM p"
TYPED_BALANCES = TYPED_INPUTS + "\nSELECT * FROM bal"
TYPED_ACCOUNTS = TYPED_INPUTS + "\nSELECT * FROM acc"
TYPED_CURRENCIES = TYPED_INPUTS + "\nSELECT * FROM cur"
TYPED_RATES = TYPED_INPUTS + "\nSELECT * FROM rt"
TYPED_LEDGER = TYPED_INPUTS + "\nSELECT * FROM led"

TYPED_ROW_COUNTS = TYPED_INPUTS + """
SELECT 'ft_posting_f' AS table_name, count(*) AS rows FROM p
UNION ALL SELECT 'ft_balance_f', count(*) FROM bal
UNION ALL SELECT 'md_account_d', count(*) FROM acc
UNION ALL SELECT 'md_currency_d', count(*) FROM cur
UNION ALL SELECT 'md_exchange_rate_d', count(*) FROM rt
UNION ALL SELECT 'md_ledger_account_s', count(*) FROM led
"""

ACCOUNTS_AFTER_DELIVERY = TYPED_INPUTS + """
SELECT a.* FROM acc a
WHERE NOT EXISTS (SELECT 1 FROM acc_delta d WHERE d.data_actual_date = a.data_actual_date AND d.account_rk = a.account_rk)
UNION ALL SELECT * FROM acc_delta
"""

# -- data checks ---------------------------------------------------------------

LENIENT_INPUTS = """
WITH
lp AS (
    SELECT try_strptime(oper_date, '%d-%m-%Y')::DATE AS oper_date,
           TRY_CAST(credit_account_rk AS BIGINT) AS credit_account_rk,
           TRY_CAST(debet_account_rk AS BIGINT) AS debet_account_rk
    FROM ft_posting_f
),
lb AS (SELECT try_strptime(on_date, '%d.%m.%Y')::DATE AS on_date, TRY_CAST(account_rk AS BIGINT) AS account_rk
       FROM ft_balance_f),
la AS (
    SELECT TRY_CAST(data_actual_date AS DATE) AS data_actual_date,
           TRY_CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
           TRY_CAST(account_rk AS BIGINT) AS account_rk, account_number, char_type,
           TRY_CAST(currency_rk AS BIGINT) AS currency_rk, currency_code
    FROM md_account_d
),
lc AS (SELECT TRY_CAST(currency_rk AS BIGINT) AS currency_rk, TRY_CAST(data_actual_date AS DATE) AS data_actual_date
       FROM md_currency_d),
lr AS (SELECT TRY_CAST(data_actual_date AS DATE) AS data_actual_date, TRY_CAST(currency_rk AS BIGINT) AS currency_rk
       FROM md_exchange_rate_d),
ll AS (SELECT TRY_CAST(ledger_account AS INTEGER) AS ledger_account, TRY_CAST(start_date AS DATE) AS start_date
       FROM md_ledger_account_s)"""


def _nulls(table: str, cte: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
        f"FROM {cte}" for c in cols)


NULL_COUNTS_OF_REQUIRED_COLUMNS = LENIENT_INPUTS + "\n" + " UNION ALL ".join([
    _nulls("ft_balance_f", "lb", ["on_date", "account_rk"]),
    _nulls("ft_posting_f", "lp", ["oper_date", "credit_account_rk", "debet_account_rk"]),
    _nulls("md_account_d", "la", ["data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                                  "char_type", "currency_rk", "currency_code"]),
    _nulls("md_currency_d", "lc", ["currency_rk", "data_actual_date"]),
    _nulls("md_exchange_rate_d", "lr", ["data_actual_date", "currency_rk"]),
    _nulls("md_ledger_account_s", "ll", ["ledger_account", "start_date"]),
])


def _dups(table: str, cte: str, keys: list[tuple[str, bool]]) -> str:
    text = " || '|' || ".join(f"strftime({k}, '%Y-%m-%d')" if is_date else f"CAST({k} AS VARCHAR)"
                              for k, is_date in keys)
    key_cols = ", ".join(k for k, _ in keys)
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, count(*) AS copies, "
            f"count(DISTINCT row_text) AS distinct_rows FROM "
            f"(SELECT x.*, CAST(x AS VARCHAR) AS row_text FROM {cte} x) GROUP BY {key_cols} HAVING count(*) > 1")


REPEATED_DELIVERY_KEYS = TYPED_INPUTS + """,
rates_typed AS (SELECT * FROM rates_all)
""" + " UNION ALL ".join([
    _dups("ft_balance_f", "bal", [("on_date", True), ("account_rk", False)]),
    _dups("md_account_d", "acc", [("data_actual_date", True), ("account_rk", False)]),
    _dups("md_account_d_delta", "acc_delta", [("data_actual_date", True), ("account_rk", False)]),
    _dups("md_currency_d", "cur", [("currency_rk", False), ("data_actual_date", True)]),
    _dups("md_exchange_rate_d", "rates_typed", [("data_actual_date", True), ("currency_rk", False)]),
    _dups("md_ledger_account_s", "led", [("ledger_account", False), ("start_date", True)]),
])


def _overlap(table: str, cte: str, entity: str, s: str, e: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, CAST(a.{entity} AS BIGINT) AS entity, a.{s} AS first_start, "
            f"b.{s} AS second_start FROM {cte} a JOIN {cte} b ON a.{entity} = b.{entity} AND a.{s} < b.{s} "
            f"AND (a.{e} IS NULL OR a.{e} >= b.{s})")


OVERLAPPING_VERSIONS = TYPED_INPUTS + "\n" + " UNION ALL ".join([
    _overlap("md_account_d", "acc", "account_rk", "data_actual_date", "data_actual_end_date"),
    _overlap("md_currency_d", "cur", "currency_rk", "data_actual_date", "data_actual_end_date"),
    _overlap("md_exchange_rate_d", "rt", "currency_rk", "data_actual_date", "data_actual_end_date"),
    _overlap("md_ledger_account_s", "led", "ledger_account", "start_date", "end_date"),
])

INVALID_ACCOUNT_TYPES = TYPED_INPUTS + """
SELECT data_actual_date, account_rk, char_type, unicode(char_type) AS code_point
FROM acc WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
"""

RATE_GAPS_2018 = TYPED_INPUTS + """,
all_days AS (""" + _day_range(date(2018, 1, 1), date(2018, 12, 31)) + """),
gap_days AS (
    SELECT c.currency_rk, d.on_date FROM (SELECT DISTINCT currency_rk FROM rt) c CROSS JOIN all_days d
    WHERE NOT EXISTS (SELECT 1 FROM rt r WHERE r.currency_rk = c.currency_rk AND r.data_actual_date <= d.on_date
                      AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= d.on_date))
),
islands AS (
    SELECT currency_rk, on_date,
           on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS grp
    FROM gap_days
)
SELECT currency_rk, min(on_date) AS gap_start, max(on_date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM islands GROUP BY currency_rk, grp
"""

MISSING_OPENING_BALANCES = TYPED_INPUTS + """
SELECT a.account_rk, CASE WHEN b.account_rk IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM (SELECT DISTINCT account_rk FROM acc
      WHERE data_actual_date <= DATE '2017-12-31' AND data_actual_end_date >= DATE '2017-12-31') a
LEFT JOIN (SELECT account_rk, bool_or(balance_out IS NOT NULL) AS has_value FROM bal
           WHERE on_date = DATE '2017-12-31' GROUP BY account_rk) b ON b.account_rk = a.account_rk
WHERE b.account_rk IS NULL OR NOT b.has_value
"""

UNKNOWN_POSTING_ACCOUNTS = TYPED_INPUTS + """,
legs AS (SELECT debet_account_rk AS account_rk, oper_date FROM p UNION ALL SELECT credit_account_rk, oper_date FROM p),
bad AS (
    SELECT * FROM legs l WHERE NOT EXISTS (
        SELECT 1 FROM acc a WHERE a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
)
SELECT b.account_rk, count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
       bool_or(k.account_rk IS NOT NULL) AS known
FROM bad b LEFT JOIN (SELECT DISTINCT account_rk FROM acc) k ON k.account_rk = b.account_rk
GROUP BY b.account_rk
"""

REPEATED_POSTINGS = TYPED_INPUTS + """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM p GROUP BY ALL HAVING count(*) > 1
"""

# -- reports ---------------------------------------------------------------------

DAILY_BOOK_BALANCE_2018 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT t.on_date, coalesce(pc.n, 0) AS postings,
       CAST(sum(t.debet_amount_rub) AS DECIMAL(23,8)) AS debit_rub,
       CAST(sum(t.credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub,
       CAST(sum(t.debet_amount_rub) - sum(t.credit_amount_rub) AS DECIMAL(23,8)) AS difference
FROM turnover t LEFT JOIN (SELECT oper_date, count(*) AS n FROM p GROUP BY 1) pc ON pc.oper_date = t.on_date
GROUP BY t.on_date, pc.n
"""

TURNOVER_VERSION = """,
tv_acc AS (
    SELECT * FROM (
        SELECT t.*, a.account_number, a.currency_code, a.currency_rk,
               row_number() OVER (PARTITION BY t.on_date, t.account_rk ORDER BY a.data_actual_date DESC NULLS LAST) AS rn3
        FROM turnover t LEFT JOIN acc a ON a.account_rk = t.account_rk
             AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ) WHERE rn3 = 1
)"""

MONTHLY_TURNOVER_BY_LEDGER_2018 = TYPED_INPUTS + TURNOVER_2018 + TURNOVER_VERSION + """
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, substr(account_number, 1, 5) AS ledger_account,
       coalesce(currency_code IN ('810', '643'), false) AS local, count(DISTINCT account_rk) AS accounts,
       CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debet_rub, CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub
FROM tv_acc GROUP BY 1, 2, 3
"""

LEDGER_FLOWS_BY_MONTH_2018 = TYPED_INPUTS + """,
p18 AS (SELECT row_number() OVER () AS pid, * FROM p WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'),
dv AS (
    SELECT * FROM (
        SELECT p18.pid, a.account_number, a.currency_rk,
               row_number() OVER (PARTITION BY p18.pid ORDER BY a.data_actual_date DESC NULLS LAST) AS rn
        FROM p18 LEFT JOIN acc a ON a.account_rk = p18.debet_account_rk
             AND p18.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ) WHERE rn = 1
),
cv AS (
    SELECT * FROM (
        SELECT p18.pid, a.account_number,
               row_number() OVER (PARTITION BY p18.pid ORDER BY a.data_actual_date DESC NULLS LAST) AS rn
        FROM p18 LEFT JOIN acc a ON a.account_rk = p18.credit_account_rk
             AND p18.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    ) WHERE rn = 1
),
dr AS (
    SELECT * FROM (
        SELECT p18.pid, r.reduced_cource AS rate,
               row_number() OVER (PARTITION BY p18.pid ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
        FROM p18 JOIN dv ON dv.pid = p18.pid
        LEFT JOIN rt r ON r.currency_rk = dv.currency_rk AND r.data_actual_date <= p18.oper_date
             AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= p18.oper_date)
    ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', p18.oper_date) AS DATE) AS month_start,
       substr(dv.account_number, 1, 5) AS debet_ledger, substr(cv.account_number, 1, 5) AS credit_ledger,
       count(*) AS postings,
       CAST(coalesce(sum(CAST(p18.debet_amount * CAST(coalesce(dr.rate, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8))), 0)
            AS DECIMAL(23,8)) AS debit_rub
FROM p18 JOIN dv ON dv.pid = p18.pid JOIN cv ON cv.pid = p18.pid JOIN dr ON dr.pid = p18.pid
GROUP BY 1, 2, 3
"""

_MONTH_ENDS = ("SELECT CAST(last_day(g) AS DATE) AS on_date "
               "FROM generate_series(DATE '2018-01-01', DATE '2018-12-01', INTERVAL 1 MONTH) t(g)")

LATEST = """,
latest AS (
    SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number,
           arg_max(char_type, data_actual_date) AS char_type, arg_max(currency_code, data_actual_date) AS currency_code,
           arg_max(currency_rk, data_actual_date) AS currency_rk
    FROM acc GROUP BY account_rk
)"""

MONTH_END_REVALUATION_2018 = HEAD + _balances_on(_MONTH_ENDS) + LATEST + """
SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, revalued_rub,
       CAST(revalued_rub - balance_out_rub AS DECIMAL(23,8)) AS difference
FROM (
    SELECT b.on_date, b.account_rk, l.currency_rk, b.balance_out, b.balance_out_rub,
           CAST(b.balance_out * CAST(coalesce(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS revalued_rub,
           row_number() OVER (PARTITION BY b.on_date, b.account_rk ORDER BY r.data_actual_date DESC NULLS LAST) AS rn
    FROM balances b JOIN latest l ON l.account_rk = b.account_rk AND l.currency_code NOT IN ('810', '643')
    LEFT JOIN rt r ON r.currency_rk = l.currency_rk AND r.data_actual_date <= b.on_date
         AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
) WHERE rn = 1
"""

def _exact_mean(total: str, days: str) -> str:
    """Exact ``round8(total / days)``, halves away from zero, in integer arithmetic
    on hundred-millionths (DuckDB divides decimals in floating point)."""
    n = f"CAST({total} * 100000000 AS HUGEINT)"
    q = f"(CASE WHEN {n} >= 0 THEN (2 * {n} + {days}) // (2 * {days}) ELSE -((2 * (-{n}) + {days}) // (2 * {days})) END)"
    return (f"CAST((CASE WHEN {q} < 0 THEN '-' ELSE '' END) || CAST(abs({q}) // 100000000 AS VARCHAR) || '.' || "
            f"lpad(CAST(abs({q}) % 100000000 AS VARCHAR), 8, '0') AS DECIMAL(23,8))")


AVERAGE_DAILY_BALANCE_2018 = DAILY_BALANCES_2018.replace(
    "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances",
    """SELECT account_rk, month_start,
       CASE WHEN nb = 0 THEN """ + _exact_mean("s", "d") + """ END AS avg_balance_out,
       CASE WHEN nbr = 0 THEN """ + _exact_mean("sr", "d") + """ END AS avg_balance_out_rub
FROM (SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month_start,
             sum(balance_out) AS s, sum(balance_out_rub) AS sr,
             count(*) FILTER (WHERE balance_out IS NULL) AS nb, count(*) FILTER (WHERE balance_out_rub IS NULL) AS nbr,
             CAST(day(last_day(min(on_date))) AS HUGEINT) AS d
      FROM balances GROUP BY 1, 2)""")

NEGATIVE_BALANCE_DAYS_2018 = DAILY_BALANCES_2018.replace(
    "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances",
    """SELECT account_rk, count(*) FILTER (WHERE balance_out < 0) AS negative_days,
       min(on_date) FILTER (WHERE balance_out < 0) AS first_date, min(balance_out) AS min_balance_out
FROM balances GROUP BY account_rk HAVING count(*) FILTER (WHERE balance_out < 0) > 0""")

DORMANT_ACCOUNTS_2018 = TYPED_INPUTS + """,
all_days AS (""" + _day_range(date(2018, 1, 1), date(2018, 12, 31)) + """),
covered AS (
    SELECT a.account_rk FROM (SELECT DISTINCT account_rk FROM acc) a
    WHERE NOT EXISTS (
        SELECT 1 FROM all_days d WHERE NOT EXISTS (
            SELECT 1 FROM acc v WHERE v.account_rk = a.account_rk AND d.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date))
),
legs AS (SELECT debet_account_rk AS account_rk, oper_date FROM p UNION ALL SELECT credit_account_rk, oper_date FROM p)
SELECT c.account_rk, (SELECT max(oper_date) FROM legs l WHERE l.account_rk = c.account_rk) AS last_posting_date
FROM covered c
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.account_rk = c.account_rk
                  AND l.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31')
"""

TOP_TEN_ACCOUNTS_BY_MONTH_2018 = TYPED_INPUTS + TURNOVER_2018 + """
SELECT month_start, CAST(rk AS INTEGER) AS rank, account_rk, turnover_rub FROM (
    SELECT month_start, account_rk, turnover_rub,
           row_number() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk ASC) AS rk
    FROM (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
                 CAST(sum(debet_amount_rub + credit_amount_rub) AS DECIMAL(23,8)) AS turnover_rub
          FROM turnover GROUP BY 1, 2)
) WHERE rk <= 10
"""

CURRENCY_POSITION_2018 = HEAD + _balances_on(_MONTH_ENDS) + LATEST + """
SELECT b.on_date, l.currency_rk, l.char_type, count(*) AS accounts,
       CAST(coalesce(sum(b.balance_out), 0) AS DECIMAL(23,8)) AS balance_out,
       CAST(coalesce(sum(b.balance_out_rub), 0) AS DECIMAL(23,8)) AS balance_out_rub
FROM balances b JOIN latest l ON l.account_rk = b.account_rk GROUP BY 1, 2, 3
"""

ACCOUNT_STATEMENT_2018 = DAILY_BALANCES_2018.replace(
    "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances",
    """SELECT t.on_date, t.account_rk,
       CASE WHEN t.on_date = DATE '2018-01-01'
            THEN CASE WHEN ty.char_type IN ('А', 'П') THEN coalesce(s.balance_out, 0) END
            ELSE bp.balance_out END AS balance_in,
       t.debet_amount, t.credit_amount, b.balance_out
FROM turnover t JOIN balances b ON b.account_rk = t.account_rk AND b.on_date = t.on_date
LEFT JOIN balances bp ON bp.account_rk = t.account_rk AND bp.on_date = t.on_date - INTERVAL 1 DAY
LEFT JOIN types ty ON ty.account_rk = t.account_rk
LEFT JOIN opening s ON s.account_rk = t.account_rk""")

DAILY_LEDGER_BALANCES_2018 = HEAD + _balances_on(
    _day_range(date(2018, 1, 1), date(2018, 12, 31))) + LATEST + """
SELECT b.on_date, substr(l.account_number, 1, 5) AS ledger_account, l.char_type AS characteristic,
       CAST(sum(CASE WHEN l.currency_code IN ('810', '643') THEN coalesce(b.balance_out_rub, 0) ELSE 0 END) AS DECIMAL(23,8)) AS balance_rub,
       CAST(sum(CASE WHEN l.currency_code NOT IN ('810', '643') THEN coalesce(b.balance_out_rub, 0) ELSE 0 END) AS DECIMAL(23,8)) AS balance_val,
       CAST(sum(coalesce(b.balance_out_rub, 0)) AS DECIMAL(23,8)) AS balance_total
FROM balances b JOIN latest l ON l.account_rk = b.account_rk GROUP BY 1, 2, 3
"""

SNAPSHOTS_AGAINST_BALANCES_2018 = DAILY_BALANCES_2018.replace(
    "SELECT on_date, account_rk, balance_out, balance_out_rub FROM balances",
    """SELECT s.on_date, s.account_rk, s.balance_out AS snapshot_balance, b.balance_out AS computed_balance,
       CAST(s.balance_out - b.balance_out AS DECIMAL(23,8)) AS difference
FROM bal s LEFT JOIN balances b ON b.account_rk = s.account_rk AND b.on_date = s.on_date
WHERE s.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'""")

DEFAULT_RATE_TURNOVER_2018 = TYPED_INPUTS + TURNOVER_2018 + TURNOVER_VERSION + """
SELECT t.on_date, t.currency_rk, count(*) AS accounts,
       CAST(sum(t.debet_amount) AS DECIMAL(23,8)) AS debet_amount, CAST(sum(t.credit_amount) AS DECIMAL(23,8)) AS credit_amount
FROM tv_acc t
WHERE t.currency_code IS NOT NULL AND t.currency_code NOT IN ('810', '643')
  AND NOT EXISTS (
      SELECT 1 FROM (
          SELECT r.reduced_cource, row_number() OVER (ORDER BY r.data_actual_date DESC) AS rn
          FROM rt r WHERE r.currency_rk = t.currency_rk AND r.data_actual_date <= t.on_date
            AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= t.on_date)
      ) WHERE rn = 1 AND reduced_cource IS NOT NULL)
GROUP BY 1, 2
"""



def _over_reports(on_dates: list[date], select: str) -> str:
    """A statement over the union of the reports, named ``reports``."""
    ends = sorted({d - timedelta(days=1) for d in on_dates} | {report_period(d)[0] - timedelta(days=1) for d in on_dates})
    days = " UNION ALL ".join(f"SELECT {_d(e)} AS on_date" for e in ends)
    blocks = "\nUNION ALL\n".join(_f101_block(d) for d in on_dates)
    return HEAD + _balances_on(days) + ",\nreports AS (" + blocks + ")\n" + select


_MONTHS = [add_months(date(2018, 2, 1), i) for i in range(12)]

ROLLFORWARD_OF_FORM_101_2018 = _over_reports(_MONTHS, """
SELECT from_date, to_date, chapter, ledger_account, characteristic, expected_out_total,
       CAST(balance_out_total - expected_out_total AS DECIMAL(23,8)) AS difference
FROM (SELECT *, CASE characteristic
                    WHEN 'А' THEN CAST(balance_in_total + turn_deb_total - turn_cre_total AS DECIMAL(23,8))
                    WHEN 'П' THEN CAST(balance_in_total - turn_deb_total + turn_cre_total AS DECIMAL(23,8)) END
                    AS expected_out_total
      FROM reports)
""")

FIRST_ORDER_FORM_101_2018 = _over_reports(_MONTHS, """
SELECT g.from_date, g.to_date, g.chapter, g.first_order,
       (SELECT arg_min(ch.ledger1_account_name, r2.ledger_account)
        FROM reports r2 JOIN (
            SELECT * FROM (
                SELECT l.*, m.from_date AS period_start,
                       row_number() OVER (PARTITION BY m.from_date, l.ledger_account ORDER BY l.start_date DESC) AS rn
                FROM led l JOIN (SELECT DISTINCT from_date, to_date FROM reports) m
                     ON l.start_date <= m.to_date AND l.end_date >= m.from_date
            ) WHERE rn = 1
        ) ch ON ch.period_start = r2.from_date AND regexp_full_match(r2.ledger_account, '[0-9]{5}')
             AND ch.ledger_account = CAST(r2.ledger_account AS INTEGER)
        WHERE r2.from_date = g.from_date AND r2.chapter IS NOT DISTINCT FROM g.chapter
          AND substr(r2.ledger_account, 1, 3) = g.first_order
          AND regexp_full_match(g.first_order, '[0-9]{3}') AND ch.ledger1_account = CAST(g.first_order AS INTEGER)
       ) AS first_order_name,
       """ + ", ".join(f"CAST(g.{m} AS DECIMAL(23,8)) AS {m}" for m in (
    "balance_in_rub", "balance_in_val", "balance_in_total", "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total", "balance_out_rub", "balance_out_val", "balance_out_total")) + """
FROM (
    SELECT from_date, to_date, chapter, substr(ledger_account, 1, 3) AS first_order,
           """ + ", ".join(f"sum({m}) AS {m}" for m in (
    "balance_in_rub", "balance_in_val", "balance_in_total", "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total", "balance_out_rub", "balance_out_val", "balance_out_total")) + """
    FROM reports GROUP BY 1, 2, 3, 4
) g
""")

# -- audit -------------------------------------------------------------------------

RUN_LOG = """
WITH ev AS (SELECT DISTINCT * FROM etl_log_event),
hd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY (status = 'STARTED') DESC, event_time) AS rn
                      FROM ev) WHERE rn = 1),
fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY event_time DESC, (status = 'FAILED') DESC) AS rn
                       FROM ev WHERE status IN ('SUCCESS', 'FAILED')) WHERE rn = 1),
st AS (SELECT log_id, min(event_time) AS start_time FROM ev GROUP BY log_id),
run_log AS (
    SELECT hd.log_id, hd.process_name, hd.step_name, coalesce(fin.status, 'STARTED') AS status, fin.rows_affected,
           fin.error_affected, hd.details, st.start_time, fin.event_time AS end_time
    FROM hd JOIN st ON st.log_id = hd.log_id LEFT JOIN fin ON fin.log_id = hd.log_id
)"""

RUN_LOG_ROWS = RUN_LOG + "\nSELECT * FROM run_log"

STEP_STATS = RUN_LOG + """
SELECT process_name, step_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'STARTED') AS unfinished,
       sum(rows_affected) FILTER (WHERE status = 'SUCCESS') AS rows_written,
       avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds
FROM run_log GROUP BY 1, 2
"""

REPORT_FILE_LINES_2018 = _over_reports(_MONTHS, """,
lines AS (
    SELECT concat_ws(';', strftime(from_date, '%Y-%m-%d'), strftime(to_date, '%Y-%m-%d'),
                     coalesce(chapter, ''), coalesce(ledger_account, ''), coalesce(characteristic, ''),
                     """ + ", ".join(f"CAST({m} AS VARCHAR)" for m in (
    "balance_in_rub", "balance_in_val", "balance_in_total", "turn_deb_rub", "turn_deb_val", "turn_deb_total",
    "turn_cre_rub", "turn_cre_val", "turn_cre_total", "balance_out_rub", "balance_out_val", "balance_out_total")) + """) AS line,
           row_number() OVER (ORDER BY ledger_account NULLS LAST, characteristic NULLS LAST, from_date NULLS LAST,
                                       to_date NULLS LAST, chapter NULLS LAST) + 1 AS line_no
    FROM reports
)
SELECT 1 AS line_no, 'from_date;to_date;chapter;ledger_account;characteristic;balance_in_rub;balance_in_val;balance_in_total;turn_deb_rub;turn_deb_val;turn_deb_total;turn_cre_rub;turn_cre_val;turn_cre_total;balance_out_rub;balance_out_val;balance_out_total' AS line
UNION ALL SELECT CAST(line_no AS INTEGER), line FROM lines
""")

# Runs of unchanged balance: they start on 2018-01-01 and on each turnover day of
# the account, and take the daily balances of their first day and the day before.
BALANCE_RUNS_2018 = HEAD + _balances_on(_day_range(date(2018, 1, 1), date(2018, 12, 31))) + """,
starts AS (
    SELECT account_rk, DATE '2018-01-01' AS from_date FROM types
    UNION
    SELECT t.account_rk, t.on_date FROM turnover t JOIN types ty ON ty.account_rk = t.account_rk
),
runs AS (
    SELECT account_rk, from_date,
           coalesce(CAST(lead(from_date) OVER (PARTITION BY account_rk ORDER BY from_date) - INTERVAL 1 DAY AS DATE),
                    DATE '2018-12-31') AS to_date
    FROM starts
)
SELECT r.account_rk, r.from_date, r.to_date,
       CASE WHEN r.from_date = DATE '2018-01-01'
            THEN CASE WHEN ty.char_type IN ('А', 'П') THEN CAST(coalesce(s.balance_out, 0) AS DECIMAL(23,8)) END
            ELSE bp.balance_out END AS balance_in,
       b.balance_out, b.balance_out_rub,
       EXISTS (SELECT 1 FROM turnover t WHERE t.account_rk = r.account_rk AND t.on_date = r.from_date) AS moved
FROM runs r
JOIN types ty ON ty.account_rk = r.account_rk
JOIN balances b ON b.account_rk = r.account_rk AND b.on_date = r.from_date
LEFT JOIN balances bp ON bp.account_rk = r.account_rk AND bp.on_date = r.from_date - INTERVAL 1 DAY
LEFT JOIN opening s ON s.account_rk = r.account_rk
"""
