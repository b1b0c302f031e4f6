"""Typed views of the raw tables in DuckDB SQL, shared by the cross-check statements.

They type the raw text exactly as the typed loads do: day-first dates, exact
decimals rounded to 8 places, text cut to its widths, rates de-duplicated.
"""

TYPED_INPUTS = """
WITH
p AS (
    SELECT strptime(oper_date, '%d-%m-%Y')::DATE AS oper_date,
           credit_account_rk::BIGINT AS credit_account_rk,
           debet_account_rk::BIGINT AS debet_account_rk,
           CAST(credit_amount AS DECIMAL(23,8)) AS credit_amount,
           CAST(debet_amount AS DECIMAL(23,8)) AS debet_amount
    FROM ft_posting_f
),
bal AS (
    SELECT strptime(on_date, '%d.%m.%Y')::DATE AS on_date,
           account_rk::BIGINT AS account_rk,
           currency_rk::BIGINT AS currency_rk,
           CAST(balance_out AS DECIMAL(23,8)) AS balance_out
    FROM ft_balance_f
),
acc AS (
    SELECT CAST(data_actual_date AS DATE) AS data_actual_date,
           CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
           account_rk::BIGINT AS account_rk,
           substr(account_number, 1, 20) AS account_number,
           substr(char_type, 1, 1) AS char_type,
           currency_rk::BIGINT AS currency_rk,
           substr(currency_code, 1, 3) AS currency_code
    FROM md_account_d
),
acc_delta AS (
    SELECT CAST(data_actual_date AS DATE) AS data_actual_date,
           CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
           account_rk::BIGINT AS account_rk,
           substr(account_number, 1, 20) AS account_number,
           substr(char_type, 1, 1) AS char_type,
           currency_rk::BIGINT AS currency_rk,
           substr(currency_code, 1, 3) AS currency_code
    FROM md_account_d_delta
),
rates_all AS (
    SELECT CAST(data_actual_date AS DATE) AS data_actual_date,
           CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
           currency_rk::BIGINT AS currency_rk,
           CAST(reduced_cource AS DECIMAL(23,8)) AS reduced_cource,
           substr(code_iso_num, 1, 3) AS code_iso_num
    FROM md_exchange_rate_d
),
rt AS (
    SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY data_actual_date, currency_rk
            ORDER BY (data_actual_end_date IS NULL) DESC, data_actual_end_date DESC NULLS LAST,
                     reduced_cource DESC NULLS LAST, code_iso_num DESC NULLS LAST) AS rn
        FROM rates_all
    ) WHERE rn = 1
),
cur AS (
    SELECT currency_rk::BIGINT AS currency_rk,
           CAST(data_actual_date AS DATE) AS data_actual_date,
           CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
           substr(nullif(trim(currency_code, ' '), ''), 1, 3) AS currency_code,
           substr(nullif(regexp_replace(code_iso_char, '[^A-Z]', '', 'g'), ''), 1, 3) AS code_iso_char
    FROM md_currency_d
),
led AS (
    SELECT substr(chapter, 1, 1) AS chapter,
           substr(chapter_name, 1, 16) AS chapter_name,
           CAST(nullif(trim(section_number, ' '), '') AS INTEGER) AS section_number,
           substr(section_name, 1, 22) AS section_name,
           substr(subsection_name, 1, 21) AS subsection_name,
           CAST(nullif(trim(ledger1_account, ' '), '') AS INTEGER) AS ledger1_account,
           substr(ledger1_account_name, 1, 47) AS ledger1_account_name,
           CAST(ledger_account AS INTEGER) AS ledger_account,
           substr(ledger_account_name, 1, 153) AS ledger_account_name,
           substr(characteristic, 1, 1) AS characteristic,
           CAST(start_date AS DATE) AS start_date,
           CAST(nullif(trim(end_date, ' '), '') AS DATE) AS end_date
    FROM md_ledger_account_s
)"""

# Daily turnover of 2018: both sides of every posting in one list, summed once,
# then priced with the rate of the account's currency that day.
TURNOVER_2018 = """,
sides AS (
    SELECT oper_date AS on_date, debet_account_rk AS account_rk, debet_amount AS debit, NULL AS credit FROM p
    UNION ALL
    SELECT oper_date, credit_account_rk, NULL, credit_amount FROM p
),
account_days AS (
    SELECT on_date, account_rk, CAST(coalesce(sum(debit), 0) AS DECIMAL(23,8)) AS debit,
           CAST(coalesce(sum(credit), 0) AS DECIMAL(23,8)) AS credit
    FROM sides WHERE year(on_date) = 2018 GROUP BY ALL
),
currency_days AS (
    SELECT d.on_date, d.account_rk, any_value(d.debit) AS debit, any_value(d.credit) AS credit,
           (max(struct_pack(since := a.data_actual_date, currency := a.currency_rk))).currency AS currency_rk
    FROM account_days d LEFT JOIN acc a
         ON a.account_rk = d.account_rk AND d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY ALL
),
priced AS (
    SELECT c.on_date, c.account_rk, any_value(c.debit) AS debit, any_value(c.credit) AS credit,
           CAST(coalesce((max(struct_pack(since := r.data_actual_date, rate := r.reduced_cource))).rate, 1) AS DECIMAL(14,8)) AS rate
    FROM currency_days c LEFT JOIN rt r
         ON r.currency_rk = c.currency_rk AND c.on_date BETWEEN r.data_actual_date
            AND coalesce(r.data_actual_end_date, DATE '9999-12-31')
    GROUP BY ALL
),
turnover AS (
    SELECT on_date, account_rk, credit AS credit_amount, CAST(credit * rate AS DECIMAL(23,8)) AS credit_amount_rub,
           debit AS debet_amount, CAST(debit * rate AS DECIMAL(23,8)) AS debet_amount_rub
    FROM priced
)"""
