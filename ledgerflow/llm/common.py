"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir

PACKAGE = Path(__file__).resolve().parents[1]
# The folder of the package archive by Spark application; it goes when Python ends.
_ARCHIVES: dict[str, tempfile.TemporaryDirectory] = {}

WORD = r"[^\x20\x09-\x0D]+"


def share_code(spark: SparkSession) -> None:
    """Let the executors' Python processes import this package, wherever it is installed on the driver."""
    context = spark.sparkContext
    if context.applicationId not in _ARCHIVES and PACKAGE.is_dir():
        folder = _ARCHIVES[context.applicationId] = tempfile.TemporaryDirectory()
        archive = shutil.make_archive(f"{folder.name}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later reads survive lost executors and do not repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete shuffle and checkpoint files that nothing refers to any more.

    It does so when the driver's JVM collects garbage, which loops over small
    plans seldom cause by themselves.
    """
    gc.collect()
    spark._jvm.System.gc()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    Pure ASCII text takes Spark's fast ``lower``, which does the same there.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
