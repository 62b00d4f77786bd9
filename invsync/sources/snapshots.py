"""Snapshot import and export.

The snapshot is what the target holds after the last committed run. Each
commit writes a new folder; readers take the newest complete one, so the
previous snapshot stays readable until a write has finished. CSV import reads
every column as text and converts leniently to the declared types (junk
becomes null), as exported snapshots are untyped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from invsync.schemas import LANDED
from invsync.streaming.state import VersionedTable


def snapshot_schema() -> StructType:
    return StructType.fromDDL(LANDED["sync_snapshot"])


def import_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot exported as CSV, typed by lenient casts; absent and empty are the same."""
    declared = snapshot_schema()
    text = StructType.fromDDL(", ".join(f"{f.name} string" for f in declared.fields))
    raw = spark.read.schema(text).option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared.fields])


def export_csv_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as CSV with a header (for tools that read text)."""
    (
        snapshot.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def snapshots(spark: SparkSession, base: str) -> VersionedTable:
    """The versioned snapshot folder under ``base``."""
    return VersionedTable(spark, base, snapshot_schema())


def read_snapshot(spark: SparkSession, base: str, initial: DataFrame | None = None) -> DataFrame:
    """The newest complete snapshot under ``base`` (``initial`` or empty if none)."""
    return snapshots(spark, base).read(initial=initial)


def write_snapshot(spark: SparkSession, snapshot: DataFrame, base: str) -> int:
    """Write ``snapshot`` as the next version under ``base``; returns the version."""
    table = snapshots(spark, base)
    done = table.versions()
    version = (done[-1] + 1) if done else 1
    table.write(snapshot.select(*[f.name for f in snapshot_schema().fields]), version)
    return version
