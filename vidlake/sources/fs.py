"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can write to (local, HDFS, object stores), so
the jobs never assume a machine-local disk.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new name that isn't taken yet, in one step on file systems that can."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs(spark, source)[1], p):
        raise RuntimeError(f"{source} could not be renamed to {target}")


def fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Name, length and time of every file under ``folder``, at any depth; changes whenever one of them does."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return ()
    # Listed in the JVM and fetched as one text: a call for each file would take minutes on large folders.
    listed = str(spark.sparkContext._jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(fs.listFiles(p, True)).toString())
    found = re.findall(r"path=(.*?); isDirectory=\w+; length=(\d+);.*?modification_time=(\d+)", listed, re.S)
    name = str(p.getName())
    return tuple(sorted((path.rpartition(name)[2], int(length), int(time)) for path, length, time in found))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file, used as a commit marker.

    It is written under another name and renamed, so a reader sees the old
    text or the new one, also after a crash.
    """
    fs, p = _fs(spark, path)
    fresh = p.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = sc._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(p.toUri(), sc._jsc.hadoopConfiguration()).rename(fs.makeQualified(fresh), fs.makeQualified(p), how)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None without one. An empty marker is damaged and raises an error."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    if not data:
        raise RuntimeError(f"the marker {path} is empty")
    return str(data)
