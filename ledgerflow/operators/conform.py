"""Typed loads: raw text tables to typed detail tables.

Each ``type_*`` function is a single projection.  With ``strict=True`` (the
load) any value that does not parse, and any NULL in a required column, raises
inside the Spark job, so a write of the result fails as a whole.  With
``strict=False`` (the data checks) such values become NULL instead.
``examine`` types a delivery and lists the faults of each row.

Ids may arrive as 64-bit integers (Parquet extracts) or as digit strings (CSV
files); both are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from ledgerflow import schemas
from ledgerflow.functions.dates import ISO_DATE, POSTING_DATE, SNAPSHOT_DATE, parse_date
from ledgerflow.functions.money import parse_money
from ledgerflow.functions.text import blank_to_null, cut, letters_only

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _integer(src: Column, dtype: str) -> Column:
    text = src.cast("string")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))


class _Typer:
    """Builds typed columns of one table, strictly or leniently."""

    def __init__(self, raw: DataFrame, spec: schemas.TableSpec, strict: bool | None):
        self.raw, self.spec, self.strict = raw, spec, strict
        present = {c.lower(): c for c in raw.columns}
        self._cols = present

    def src(self, name: str) -> Column:
        return F.col(self._cols[name]) if name in self._cols else F.lit(None).cast("string")

    def typed(self, name: str, parsed: Column, source: Column | None = None) -> Column:
        source = self.src(name) if source is None else source
        dtype = self.spec.schema[name].dataType
        if self.strict is None:
            missing = parsed.isNull() if name in self.spec.required else source.isNotNull() & parsed.isNull()
            fault = F.struct(F.lit(name).alias("column_name"), self.src(name).cast("string").alias("value"))
            return F.struct(parsed.cast(dtype).alias("typed"), F.when(missing, fault).alias("fault")).alias(name)
        if self.strict:
            where = f"{self.spec.name}.{name}"
            if name in self.spec.required:
                bad = F.when(parsed.isNull(), F.raise_error(F.lit(f"{where}: required value is NULL or unparseable")))
            else:
                bad = F.when(source.isNotNull() & parsed.isNull(), F.raise_error(F.lit(f"{where}: value does not parse")))
            parsed = bad.otherwise(parsed)
        return parsed.cast(dtype).alias(name)

    def select(self, *columns: Column) -> DataFrame:
        """The typed rows; when faults are listed, with the text of the delivered row."""
        if self.strict is not None:
            return self.raw.select(*columns)
        delivered = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in self.raw.columns]
        return self.raw.select(*columns, F.concat_ws(";", *delivered).alias("row_text"))

    def date(self, name: str, layout: str) -> Column:
        return self.typed(name, parse_date(self.src(name), layout))

    def long(self, name: str) -> Column:
        src = self.src(name)
        field = self.raw.schema[self._cols[name]] if name in self._cols else None
        if field is not None and isinstance(field.dataType, (LongType, IntegerType, ShortType, ByteType)):
            return self.typed(name, src.cast("bigint"))
        return self.typed(name, _integer(src, "bigint"))

    def money(self, name: str) -> Column:
        return self.typed(name, parse_money(self.src(name)))


def type_postings(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Postings: day-first dates ``D-M-YYYY``; amounts exact, 8 places; repeats kept."""
    t = _Typer(raw, schemas.POSTINGS, strict)
    return t.select(
        t.date("oper_date", POSTING_DATE),
        t.long("credit_account_rk"),
        t.long("debet_account_rk"),
        t.money("credit_amount"),
        t.money("debet_amount"),
    )


def type_balances(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Balance snapshots: day-first dates ``D.M.YYYY``."""
    t = _Typer(raw, schemas.BALANCES, strict)
    return t.select(
        t.date("on_date", SNAPSHOT_DATE),
        t.long("account_rk"),
        t.long("currency_rk"),
        t.money("balance_out"),
    )


def type_accounts(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Account versions: ISO dates; number, type and code cut to 20, 1 and 3 characters."""
    t = _Typer(raw, schemas.ACCOUNTS, strict)
    return t.select(
        t.date("data_actual_date", ISO_DATE),
        t.date("data_actual_end_date", ISO_DATE),
        t.long("account_rk"),
        t.typed("account_number", cut(t.src("account_number"), 20)),
        t.typed("char_type", cut(t.src("char_type"), 1)),
        t.long("currency_rk"),
        t.typed("currency_code", cut(t.src("currency_code"), 3)),
    )


def type_currencies(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Currency versions: the numeric code trimmed, the letter code reduced to A-Z.

    Blank or emptied codes are NULL values, not parse errors.
    """
    t = _Typer(raw, schemas.CURRENCIES, strict)
    return t.select(
        t.long("currency_rk"),
        t.date("data_actual_date", ISO_DATE),
        t.date("data_actual_end_date", ISO_DATE),
        cut(blank_to_null(t.src("currency_code")), 3).alias("currency_code"),
        cut(letters_only(t.src("code_iso_char")), 3).alias("code_iso_char"),
    )


def type_rates(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Exchange rates before de-duplication; ``code_iso_num`` cut to 3, untrimmed."""
    t = _Typer(raw, schemas.RATES, strict)
    return t.select(
        t.date("data_actual_date", ISO_DATE),
        t.date("data_actual_end_date", ISO_DATE),
        t.long("currency_rk"),
        t.money("reduced_cource"),
        t.typed("code_iso_num", cut(t.src("code_iso_num"), 3)),
    )


def one_rate_per_key(rates: DataFrame) -> DataFrame:
    """Collapse rates sharing ``(data_actual_date, currency_rk)`` to one row.

    The survivor has the latest end date (NULL counts as latest), then the
    highest rate, then the highest code; the choice does not depend on row order.
    """
    order = F.struct(
        F.col("data_actual_end_date").isNull().alias("open"),
        F.col("data_actual_end_date"),
        F.col("reduced_cource"),
        F.col("code_iso_num"),
    )
    row = F.struct(*[F.col(c) for c in ("data_actual_end_date", "reduced_cource", "code_iso_num")])
    return (
        rates.groupBy("data_actual_date", "currency_rk")
        .agg(F.max_by(row, order).alias("r"))
        .select("data_actual_date", "r.data_actual_end_date", "currency_rk", "r.reduced_cource", "r.code_iso_num")
    )


def conform_rates(raw: DataFrame, strict: bool = True) -> DataFrame:
    return one_rate_per_key(type_rates(raw, strict))


def type_ledger(raw: DataFrame, strict: bool | None = True) -> DataFrame:
    """Chart of accounts: names cut to their widths, blank numbers and end dates NULL."""
    t = _Typer(raw, schemas.LEDGER, strict)

    def blank_int(name: str) -> Column:
        cleaned = blank_to_null(t.src(name).cast("string"))
        return t.typed(name, _integer(cleaned, "int"), cleaned)

    end_text = blank_to_null(t.src("end_date"))
    return t.select(
        t.typed("chapter", cut(t.src("chapter"), 1)),
        t.typed("chapter_name", cut(t.src("chapter_name"), 16)),
        blank_int("section_number"),
        t.typed("section_name", cut(t.src("section_name"), 22)),
        t.typed("subsection_name", cut(t.src("subsection_name"), 21)),
        blank_int("ledger1_account"),
        t.typed("ledger1_account_name", cut(t.src("ledger1_account_name"), 47)),
        t.typed("ledger_account", _integer(t.src("ledger_account"), "int")),
        t.typed("ledger_account_name", cut(t.src("ledger_account_name"), 153)),
        t.typed("characteristic", cut(t.src("characteristic"), 1)),
        t.date("start_date", ISO_DATE),
        t.typed("end_date", parse_date(end_text, ISO_DATE), end_text),
    )


# Typed projection of each raw table, as the loads apply it.
TYPERS = {
    "ft_posting_f": type_postings,
    "ft_balance_f": type_balances,
    "md_account_d": type_accounts,
    "md_currency_d": type_currencies,
    "md_exchange_rate_d": type_rates,
    "md_ledger_account_s": type_ledger,
}

# Repeated keys of these tables are no fault: their rows collapse to one per key.
COLLAPSING = {"md_exchange_rate_d"}


def examine(raw: DataFrame, table: str) -> DataFrame:
    """The typed rows of a delivery with their faults.

    Adds ``row_text`` (the delivered values joined by ``;``), ``faults`` (column
    and delivered value of everything the strict load would reject) and
    ``repeated`` (whether several rows carry the row's key).
    """
    spec = schemas.TYPED[table]
    rows = TYPERS[table](raw, strict=None)
    checked = [c for c in spec.columns if isinstance(rows.schema[c].dataType, StructType)]
    typed = [F.col(f"{c}.typed").alias(c) if c in checked else F.col(c) for c in spec.columns]
    rows = rows.select(*typed, "row_text", F.array_compact(F.array(*[F.col(f"{c}.fault") for c in checked])).alias("faults"))
    if not spec.key or table in COLLAPSING:
        return rows.withColumn("repeated", F.lit(False))
    whole = rows.dropna(subset=list(spec.key))
    several = whole.groupBy(*spec.key).count().where("count > 1").select(*spec.key, F.lit(True).alias("repeated"))
    return rows.join(several, list(spec.key), "left").select(
        *spec.columns, "row_text", "faults", F.coalesce("repeated", F.lit(False)).alias("repeated")
    )


def good_rows(examined: DataFrame, table: str) -> DataFrame:
    """The rows without faults, as the table's load stores them."""
    rows = examined.where((F.size("faults") == 0) & ~F.col("repeated")).select(*schemas.TYPED[table].columns)
    return one_rate_per_key(rows) if table == "md_exchange_rate_d" else rows


def bad_rows(examined: DataFrame, table: str) -> DataFrame:
    """One row per faulty row and fault, with its reason."""
    none = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"))
    values = F.transform("faults", lambda f: F.struct(f["column_name"], f["value"], F.lit("bad value")))
    key = F.when(F.col("repeated"), F.array(F.struct(none["column_name"], none["value"], F.lit("repeated key"))))
    kind = "array<struct<column_name string, value string, reason string>>"
    faults = F.concat(values.cast(kind), F.coalesce(key, F.array()).cast(kind))
    return examined.select(F.lit(table).alias("table_name"), "row_text", F.inline(faults))
