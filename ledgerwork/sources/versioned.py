"""Versioned table folders.

A table is a folder of immutable versions ``v00000001``, ``v00000002``, ...
A new state is always written to a new version folder, never over the
folder being read, and a version counts once Spark's ``_SUCCESS`` marker is
in it. Several tables that must change together (a table and its index)
are published by one small commit file naming the versions of both; it is
written to a hidden name and renamed, so readers see both or neither.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ledgerwork.sources import fs

_PREFIX = "v"


def versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith(_PREFIX) and name[1:].isdigit():
            if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def claim_version(spark: SparkSession, root: str) -> str:
    """Reserve the next version of the table at ``root`` for one writer; return its path.

    The reservation is a file that only one writer can create, so runs at the
    same time write to different versions.
    """
    names = [n.removeprefix(_PREFIX) for n in fs.list_names(spark, root) + fs.list_names(spark, f"{root}/_claims")]
    version = max((int(n) for n in names if n.isdigit()), default=0) + 1
    while not fs.create_new(spark, f"{root}/_claims/{version:08d}"):
        version += 1
    return version_path(root, version)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path."""
    path = claim_version(df.sparkSession, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return version_path(root, vs[-1]) if vs else None


def show_as(spark: SparkSession, name: str, schema: str, path: str) -> None:
    """Let the catalog table ``name``, created if there is none, show the version at ``path``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")


def commit(spark: SparkSession, root: str, tables: dict[str, str]) -> int:
    """Publish a set of table versions together; returns the commit number."""
    log = f"{root.rstrip('/')}/_commits"
    taken = [int(n.split(".")[0]) for n in fs.list_names(spark, log) if n.endswith(".json")]
    number = (max(taken) + 1) if taken else 1
    fs.write_text_file(spark, f"{log}/{number:08d}.json", json.dumps(tables, sort_keys=True))
    return number


def latest_commit(spark: SparkSession, root: str) -> dict[str, str] | None:
    log = f"{root.rstrip('/')}/_commits"
    names = [n for n in fs.list_names(spark, log) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(fs.read_text_file(spark, f"{log}/{names[-1]}"))
