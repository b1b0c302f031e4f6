"""Minimal file-system calls through Hadoop's FileSystem API (works for any
cluster file system Spark is configured for)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself during this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (no byte-order mark), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small UTF-8 text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder; the folder it moves into is made if it is missing."""
    fs, p = _fs(spark, src)
    q = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [str(s.getPath().toString()) for s in fs.listStatus(p)]
