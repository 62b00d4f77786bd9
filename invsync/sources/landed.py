"""Landed tables read against their declared schemas.

A column whose stored type contradicts the declaration fails the read, so a
changed upstream type cannot silently reach the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from invsync.schemas import LANDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(LANDED[name])


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every job states dates, months and rendered instants in UTC; with another
    session zone, day and month buckets and the ``...Z`` texts would shift.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table from ``{root}/{name}.parquet`` with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def find_stream(spark: SparkSession, folder: str, name: str, aliases: tuple[str, ...] = ()) -> str | None:
    """Path of a landed stream matched by exact name or alias, ignoring case.

    Files starting with ``._`` are ignored. Matching is on the whole base name
    (without extension), so one stream's name never binds another that merely
    contains it. None means the stream did not land: nothing to do.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    wanted = {n.lower() for n in (name, *aliases)}
    for status in fs.listStatus(path):
        base = status.getPath().getName()
        if base.startswith("._"):
            continue
        stem = base.split(".", 1)[0].lower()
        if stem in wanted:
            return status.getPath().toString()
    return None


def read_stream(spark: SparkSession, folder: str, name: str, aliases: tuple[str, ...] = (), schema: str | None = None):
    """A landed stream by name or alias, with its declared schema; None when absent."""
    found = find_stream(spark, folder, name, aliases)
    if found is None:
        return None
    declared = StructType.fromDDL(schema or LANDED[name])
    fmt = "csv" if found.lower().endswith(".csv") else "json" if found.lower().endswith((".json", ".jsonl")) else "parquet"
    reader = spark.read.schema(declared)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.format(fmt).load(found)
