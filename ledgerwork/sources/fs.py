"""Small file-system helpers over Hadoop's FileSystem, so they work on any
cluster storage Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    fs, p = _fs_and_path(spark, path)
    out = []
    for s in fs.listStatus(p):
        name = str(s.getPath().getName())
        if s.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            out.append(str(s.getPath().toString()))
    return sorted(out)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a hidden temp file, then rename."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit {path}")


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if there is one already."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def state(spark: SparkSession, path: str) -> str:
    """A digest of the path, size and time of change of every file of a table.

    It changes with any file, also on object stores, which keep no time for
    folders. Spark lists the files and never opens them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first()
    return " ".join(map(str, row))


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Path and options that let the file stream source read ``path``.

    The file stream source watches folders. A single file is read through a
    one-file glob whose base path is its parent folder.
    """
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]", {"basePath": parent}
    return path, {}
