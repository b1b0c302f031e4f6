"""Schemas of every table the warehouse keeps, with keys and required columns.

Layers: ``raw`` holds the source files as text, ``ds`` the typed detail tables,
``dm`` the marts and the report, ``logs`` the audit events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerflow.functions.money import MONEY


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


S, D, L, I = StringType(), DateType(), LongType(), IntegerType()

# Typed detail layer ("ds").
POSTINGS = TableSpec(
    "ft_posting_f",
    _struct(("oper_date", D), ("credit_account_rk", L), ("debet_account_rk", L),
            ("credit_amount", MONEY), ("debet_amount", MONEY)),
    key=(),
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
)
BALANCES = TableSpec(
    "ft_balance_f",
    _struct(("on_date", D), ("account_rk", L), ("currency_rk", L), ("balance_out", MONEY)),
    key=("on_date", "account_rk"),
    required=("on_date", "account_rk"),
)
ACCOUNTS = TableSpec(
    "md_account_d",
    _struct(("data_actual_date", D), ("data_actual_end_date", D), ("account_rk", L),
            ("account_number", S), ("char_type", S), ("currency_rk", L), ("currency_code", S)),
    key=("data_actual_date", "account_rk"),
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
)
CURRENCIES = TableSpec(
    "md_currency_d",
    _struct(("currency_rk", L), ("data_actual_date", D), ("data_actual_end_date", D),
            ("currency_code", S), ("code_iso_char", S)),
    key=("currency_rk", "data_actual_date"),
    required=("currency_rk", "data_actual_date"),
)
RATES = TableSpec(
    "md_exchange_rate_d",
    _struct(("data_actual_date", D), ("data_actual_end_date", D), ("currency_rk", L),
            ("reduced_cource", MONEY), ("code_iso_num", S)),
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
)
LEDGER = TableSpec(
    "md_ledger_account_s",
    _struct(("chapter", S), ("chapter_name", S), ("section_number", I), ("section_name", S),
            ("subsection_name", S), ("ledger1_account", I), ("ledger1_account_name", S),
            ("ledger_account", I), ("ledger_account_name", S), ("characteristic", S),
            ("start_date", D), ("end_date", D)),
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
)
TYPED = {t.name: t for t in (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, LEDGER)}


def raw_spec(typed: TableSpec) -> TableSpec:
    """The raw layer keeps the same columns as text."""
    return TableSpec(typed.name, _struct(*[(c, S) for c in typed.columns]))


RAW = {name: raw_spec(spec) for name, spec in TYPED.items()}

# Marts ("dm").
TURNOVER = TableSpec(
    "dm_account_turnover_f",
    _struct(("on_date", D), ("account_rk", L), ("credit_amount", MONEY), ("credit_amount_rub", MONEY),
            ("debet_amount", MONEY), ("debet_amount_rub", MONEY)),
    key=("on_date", "account_rk"),
)
BALANCE_MART = TableSpec(
    "dm_account_balance_f",
    _struct(("on_date", D), ("account_rk", L), ("balance_out", MONEY), ("balance_out_rub", MONEY)),
    key=("on_date", "account_rk"),
)
MEASURES = tuple(
    f"{m}_{part}"
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for part in ("rub", "val", "total")
)
F101 = TableSpec(
    "dm_f101_round_f",
    _struct(("from_date", D), ("to_date", D), ("chapter", S), ("ledger_account", S), ("characteristic", S),
            *[(m, MONEY) for m in MEASURES]),
    key=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
)
F101_COPY = TableSpec("dm_f101_round_f_v2", F101.schema, F101.key)

# Audit events ("logs"): one row per state change of a step run.
AUDIT_EVENTS = TableSpec(
    "etl_log_event",
    _struct(("log_id", L), ("process_name", S), ("step_name", S), ("status", S), ("rows_affected", L),
            ("error_affected", S), ("details", S), ("event_time", TimestampType())),
    required=("log_id", "process_name", "step_name", "status", "event_time"),
)
RUN_LOG = TableSpec(
    "etl_log",
    _struct(("log_id", L), ("process_name", S), ("step_name", S), ("status", S), ("rows_affected", L),
            ("error_affected", S), ("details", S), ("start_time", TimestampType()),
            ("end_time", TimestampType())),
    key=("log_id",),
)
# Rows that a load set aside, one per fault.
BAD_ROWS = TableSpec(
    "etl_bad_row",
    _struct(("table_name", S), ("row_text", S), ("column_name", S), ("value", S), ("reason", S)),
)
