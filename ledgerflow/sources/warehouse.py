"""The warehouse: Parquet tables under one root, in layers raw, ds, dm and logs.

Raw and typed tables are kept in versions.  A table's folder holds data folders,
which are written once and never changed, and ``_versions``: one small file per
version that lists the data folders it consists of.  The file with the highest
number is the current version, so a load becomes visible in one step, when its
complete file gets its name.  A load that fails, or whose driver stops, at any
point before leaves the version before in force.

* ``replace`` writes all rows anew.
* ``upsert`` merges a delivery on the table's key.  Large tables are divided
  into buckets of their key, and only the buckets that the delivery touches are
  written again.

Marts are divided into date slices, and ``replace_slices`` overwrites only the
slices it is given, using Spark's dynamic partition overwrite; a requested slice
that the new data leaves empty is overwritten with an empty slice.

Every write reports its row count through an ``Observation`` on the written
DataFrame, so counting does not scan the data again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.dates import days_between
from ledgerflow.operators.merge import overlay, reject_repeated_keys
from ledgerflow.sources import fs

LAYER_OF = {
    **{f"raw.{n}": ("raw", n, s) for n, s in schemas.RAW.items()},
    **{f"ds.{n}": ("ds", n, s) for n, s in schemas.TYPED.items()},
    "dm.dm_account_turnover_f": ("dm", schemas.TURNOVER.name, schemas.TURNOVER),
    "dm.dm_account_balance_f": ("dm", schemas.BALANCE_MART.name, schemas.BALANCE_MART),
    "dm.dm_f101_round_f": ("dm", schemas.F101.name, schemas.F101),
    "dm.dm_f101_round_f_v2": ("dm", schemas.F101_COPY.name, schemas.F101_COPY),
    "logs.etl_bad_row": ("logs", schemas.BAD_ROWS.name, schemas.BAD_ROWS),
    "logs.etl_log_event": ("logs", schemas.AUDIT_EVENTS.name, schemas.AUDIT_EVENTS),
}

# The audit events are appended one small JSON-lines file per event; the
# other tables are Parquet.
JSON_TABLES = {"logs.etl_log_event"}
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Slice (partition) columns of the marts.
SLICES = {
    "dm.dm_account_turnover_f": ("on_date",),
    "dm.dm_account_balance_f": ("on_date",),
    "dm.dm_f101_round_f": ("from_date", "to_date"),
}

# Typed postings are stored by month and sorted by day, so that a close reads only its own months and, by
# the ranges that Parquet keeps of each block of rows, little more than its own days.
MONTHS_OF = {"ds.ft_posting_f": "oper_date"}
# Tables that grow with the bank are stored in so many buckets of their key.
BUCKETS = {"ds.ft_balance_f": 32, "ds.md_account_d": 32}

# So many days of a daily mart are written by the same tasks.
DAYS_TOGETHER = 8

# Large slices are split into files of at most this many rows.
MAX_RECORDS_PER_FILE = 5_000_000


def _count(df: DataFrame, extra: Sequence = ()) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs


class Warehouse:
    """Tables named ``layer.table`` stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str) -> str:
        layer, name, _ = LAYER_OF[table]
        return f"{self.root}/{layer}/{name}"

    def spec(self, table: str) -> schemas.TableSpec:
        return LAYER_OF[table][2]

    def exists(self, table: str) -> bool:
        if table in SLICES or table in JSON_TABLES:
            return fs.exists(self.spark, self.path(table))
        return self.version(table) > 0

    def create_tables(self, tables: Iterable[str] | None = None) -> list[str]:
        """Declare every table that does not exist yet as an empty table.

        Existing tables and their rows are left untouched.  Returns the names
        of the tables created.
        """
        created = []
        for table in tables or LAYER_OF:
            if not self.exists(table):
                empty = self.spark.createDataFrame([], self.spec(table).schema)
                if table in JSON_TABLES:
                    empty.write.json(self.path(table))
                elif table in SLICES:
                    empty.write.partitionBy(*SLICES[table]).parquet(self.path(table))
                else:
                    self._publish(table, 0, {})
                created.append(table)
        return created

    def create_like(self, table: str, like: str) -> None:
        """Declare ``table`` with the schema of ``like`` if it is absent."""
        if self.spec(table).schema != self.spec(like).schema:
            raise ValueError(f"{table} does not have the columns of {like}")
        self.create_tables([table])

    def read(self, table: str) -> DataFrame:
        """The table's rows; a table that was never written reads as empty.

        If data that the current version lists is gone, reading fails.
        """
        spec = self.spec(table)
        if table not in SLICES and table not in JSON_TABLES:
            return self._read_parts(table, self.parts(table).values())
        if not self.exists(table):
            return self.spark.createDataFrame([], spec.schema)
        reader = self.spark.read.schema(spec.schema)
        if table in JSON_TABLES:
            return reader.option("timestampFormat", EVENT_TIME_FORMAT).json(self.path(table)).select(*spec.columns)
        return reader.parquet(self.path(table)).select(*spec.columns)

    def _slice_path(self, table: str, value: tuple) -> str:
        parts = SLICES[table]
        sub = "/".join(f"{p}={v.isoformat() if isinstance(v, date) else v}" for p, v in zip(parts, value))
        return f"{self.path(table)}/{sub}"

    def read_slices(self, table: str, slices: Sequence[date | tuple]) -> DataFrame:
        """Rows of the given slices only.

        Only those slice folders are listed and scanned, so reading one day or
        one month of a mart costs the same however many days it holds.
        Slices that were never written read as empty.
        """
        spec = self.spec(table)
        wanted = [s if isinstance(s, tuple) else (s,) for s in slices]
        paths = [self._slice_path(table, s) for s in wanted]
        if len(SLICES[table]) == 1:
            # One listing of the table folder instead of a lookup per slice.
            present = set(fs.list_files(self.spark, self.path(table))) if self.exists(table) else set()
            present = {p.rstrip("/").rsplit("/", 1)[-1] for p in present}
            paths = [p for p in paths if p.rsplit("/", 1)[-1] in present]
        else:
            paths = [p for p in paths if fs.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(spec.schema).option("basePath", self.path(table)).parquet(*paths)
        return df.select(*spec.columns)

    # -- versions of raw and typed tables --------------------------------
    def version(self, table: str) -> int:
        """The number of the current version, 0 if there is none."""
        folder = f"{self.path(table)}/_versions"
        files = fs.list_files(self.spark, folder) if fs.exists(self.spark, folder) else []
        names = [file.rsplit("/", 1)[-1] for file in files]
        return max([int(name) for name in names if name.isdigit()], default=0)

    def parts(self, table: str) -> dict[str, str]:
        """The data folders of the current version: one per bucket or month, or one for the whole table."""
        version = self.version(table)
        return json.loads(fs.read_text(self.spark, f"{self.path(table)}/_versions/{version:09}")) if version else {}

    def unused_folders(self, table: str) -> list[str]:
        """Data folders that the current version does not need, for a retention job to remove.

        Loads that are under way have such folders too; run the job between loads.
        """
        used = {part.split("/")[0] for part in self.parts(table).values()}
        names = [file.rstrip("/").rsplit("/", 1)[-1] for file in fs.list_files(self.spark, self.path(table))]
        return sorted(f"{self.path(table)}/{name}" for name in names if name != "_versions" and name not in used)

    def _read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        spec, paths = self.spec(table), [f"{self.path(table)}/{part}" for part in parts]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*paths).select(*spec.columns)

    def read_period(self, table: str, start: date, end: date) -> DataFrame:
        """The rows dated in ``[start, end]`` of a table that is stored by month; other months are not read."""
        months = (start.isoformat()[:7], end.isoformat()[:7])
        parts = [folder for month, folder in self.parts(table).items() if months[0] <= month <= months[1]]
        return self._read_parts(table, parts).where(F.col(MONTHS_OF[table]).between(F.lit(start), F.lit(end)))

    def _publish(self, table: str, before: int, parts: dict[str, str]) -> None:
        """Make ``parts`` the version after ``before``; fails if another load did so first."""
        folder = f"{self.path(table)}/_versions"
        target, draft = f"{folder}/{before + 1:09}", f"{folder}/draft-{uuid.uuid4().hex[:12]}"
        fs.write_text(self.spark, draft, json.dumps(parts))
        if fs.exists(self.spark, target):
            raise RuntimeError(f"{table} was changed by another load")
        fs.rename(self.spark, draft, target)

    def _bucket(self, table: str) -> Column:
        return F.pmod(F.xxhash64(*self.spec(table).key), F.lit(BUCKETS[table])).cast("int").alias("bucket")

    def _write(self, df: DataFrame, table: str) -> dict[str, str]:
        """Write rows to a new data folder; returns its parts."""
        name = f"data-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path(table)}/{name}"
        if table in MONTHS_OF:
            day = F.col(MONTHS_OF[table])
            df = df.withColumn("month", F.date_format(day, "yyyy-MM")).hint("rebalance", F.col("month"))
            df = df.sortWithinPartitions("month", day)
        if table in BUCKETS or table in MONTHS_OF:
            by = "bucket" if table in BUCKETS else "month"
            df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(by).parquet(folder)
            found = [file.rstrip("/").rsplit("/", 1)[-1] for file in fs.list_files(self.spark, folder)]
            return {part.split("=")[1]: f"{name}/{part}" for part in found if part.startswith(f"{by}=")}
        df.write.parquet(folder)
        return {"": name}

    def replace(self, df: DataFrame, table: str) -> int:
        """Replace the table's rows with ``df``'s; nothing changes if ``df`` or the write fails."""
        before = self.version(table)
        counted, obs = _count(df.select(*self.spec(table).columns))
        if table in BUCKETS:
            counted = counted.select("*", self._bucket(table)).repartition("bucket")
        self._publish(table, before, self._write(counted, table))
        return int(obs.get["rows"])

    def upsert(self, incoming: DataFrame, table: str, keys: Sequence[str] | None = None) -> int:
        """Merge a delivery on the table's key; returns the delivery's row count.

        The delivery is written first, which runs every check: a repeated key
        or a bad value fails the job there.  Then the buckets it touches are
        merged, and the others stay as they are.
        """
        spec = self.spec(table)
        before, current = self.version(table), self.parts(table)
        by_bucket = table in BUCKETS and keys is None
        keys = list(keys or spec.key)
        counted, obs = _count(incoming.select(*spec.columns))
        if table in BUCKETS:
            counted = counted.select("*", self._bucket(table)).repartition("bucket")
        delivered = self._write(reject_repeated_keys(counted, ["bucket", *keys] if by_bucket else keys, spec.name), table)
        touched = {part: folder for part, folder in current.items() if part in delivered or (delivered and not by_bucket)}
        if touched:
            old, new = self._read_parts(table, touched.values()), self._read_parts(table, delivered.values())
            if table in BUCKETS:
                old, new = (rows.select("*", self._bucket(table)).repartition("bucket") for rows in (old, new))
            merged = self._write(overlay(old, new, ["bucket", *keys] if by_bucket else keys), table)
            fs.delete_own(self.spark, f"{self.path(table)}/{next(iter(delivered.values())).split('/')[0]}")
            delivered = merged
        untouched = {part: folder for part, folder in current.items() if part not in touched}
        self._publish(table, before, untouched | delivered)
        return int(obs.get["rows"])

    def replace_slices(self, df: DataFrame, table: str, slices: Sequence[date | tuple],
                       per_slice: bool = False) -> int | dict[tuple, int]:
        """Replace the given slices of a mart with ``df``'s rows for them.

        Slices outside ``slices`` stay as they were; a listed slice without
        rows in ``df`` ends up empty.  Returns the number of rows written, or
        with ``per_slice`` the number per slice (counted in the same pass).
        """
        parts = SLICES[table]
        wanted = {s if isinstance(s, tuple) else (s,) for s in slices}
        rows = df.select(*self.spec(table).columns)
        if len(parts) == 1:
            rows = rows.where(F.col(parts[0]).isin(*[s[0] for s in wanted]))
        else:
            key = F.struct(*[F.col(p) for p in parts])
            rows = rows.where(key.isin(*[F.struct(*[F.lit(v) for v in s]) for s in wanted]))
        # Rows of a slice go to few tasks, and a large slice to several of them.
        return self._overwrite(rows.hint("rebalance", *[F.col(p) for p in parts]), table, wanted, per_slice)

    def replace_days(self, runs: DataFrame, table: str, start: date, end: date) -> int:
        """Replace the daily slices of ``[start, end]`` with values that last from ``from_date`` to ``to_date``.

        The runs travel to the tasks that write their days, and only there become
        one row per day.  Returns the number of rows written.
        """
        (day,) = SLICES[table]

        def block(of: str) -> Column:
            return F.floor(F.datediff(of, F.lit(start)) / DAYS_TOGETHER).cast("int")

        cut = runs.withColumn("_block", F.explode(F.sequence(block("from_date"), block("to_date"))))
        first = F.date_add(F.lit(start), F.col("_block") * DAYS_TOGETHER)
        cut = cut.withColumns({"from_date": F.greatest("from_date", first),
                               "to_date": F.least("to_date", F.date_add(first, DAYS_TOGETHER - 1))})
        values = [c for c in self.spec(table).columns if c != day]
        cut = cut.select("_block", "from_date", "to_date", *values).hint("rebalance", F.col("_block"))
        rows = cut.withColumn(day, F.explode(F.sequence("from_date", "to_date"))).select(*self.spec(table).columns)
        return self._overwrite(rows, table, {(d,) for d in days_between(start, end)})

    def _overwrite(self, rows: DataFrame, table: str, wanted: set[tuple],
                   per_slice: bool = False) -> int | dict[tuple, int]:
        spec, parts = self.spec(table), SLICES[table]
        seen = F.collect_set(F.struct(*[F.col(p) for p in parts])).alias("slices")
        ordered = sorted(wanted)
        each = []
        if per_slice:
            key = F.struct(*[F.col(p) for p in parts])
            each = [F.count_if(key == F.struct(*[F.lit(v) for v in s])).alias(f"n{i}") for i, s in enumerate(ordered)]
        counted, obs = _count(rows, [seen, *each])
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*parts)
            .parquet(self.path(table))
        )
        got = {tuple(r) for r in obs.get["slices"]}
        data_cols = [c for c in spec.columns if c not in parts]
        data_schema = schemas.StructType([spec.schema[c] for c in data_cols])
        for s in sorted(wanted - got):
            self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(self._slice_path(table, s))
        if per_slice:
            m = obs.get
            return {s: int(m[f"n{i}"]) for i, s in enumerate(ordered)}
        return int(obs.get["rows"])
