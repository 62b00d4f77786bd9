"""Change detection against the last committed snapshot.

One left join of the mapped rows with the snapshot rows of the same entity
decides every key's action; snapshot keys missing from the input produce no
row, so absence never deletes. A parent-id change on a matched row can turn
it into a delete of the old record plus an insert of a new one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invsync.functions import round2

KEY = ["tenant_id", "remoteId"]

EXACT, MONEY = "exact", "money"
"""How a tracked column compares: exactly (nulls equal nulls) or at 2 decimals."""


def snapshot_of(snapshot: DataFrame, entity: str, columns: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows of one entity: key, ``target_id`` and the requested columns."""
    return snapshot.filter(F.col("entity") == entity).select(*KEY, "target_id", *columns)


def _same(cur: Column, old: Column, kind: str) -> Column:
    if kind == MONEY:
        return round2(cur).eqNullSafe(round2(old))
    return cur.eqNullSafe(old)


def diff_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    entity: str,
    tracked: Mapping[str, str],
    skip_new: Column | None = None,
    delete_when: Column | None = None,
    recreate_on: tuple[str, str] | None = None,
) -> DataFrame:
    """Current rows with ``action`` and ``target_id`` decided against the snapshot.

    ``tracked`` maps a current column to its snapshot column of the same name
    and its comparison kind. ``skip_new``: condition under which an unmatched
    row is skipped instead of inserted. ``delete_when``: condition under which
    a matched row is deleted. ``recreate_on``: (current column, snapshot
    column) of a parent id; a matched, undeleted row whose parent id changed
    (both non-null) yields a ``delete`` with the old id and an ``insert``.
    """
    snap_cols = list(tracked) + ([recreate_on[1]] if recreate_on else [])
    snap = snapshot_of(snapshot, entity, sorted(set(snap_cols))).select(
        *KEY,
        F.col("target_id").alias("_old_target_id"),
        *[F.col(c).alias(f"_old_{c}") for c in sorted(set(snap_cols))],
    )
    joined = current.join(snap, KEY, "left")
    matched = F.col("_old_target_id").isNotNull()
    same = F.lit(True)
    for col, kind in tracked.items():
        same = same & _same(F.col(col), F.col(f"_old_{col}"), kind)
    deleted = delete_when if delete_when is not None else F.lit(False)
    skipped = skip_new if skip_new is not None else F.lit(False)
    action = (
        F.when(~matched & skipped, "skip")
        .when(~matched, "insert")
        .when(deleted, "delete")
        .when(~same, "update")
        .otherwise("unchanged")
    )
    if recreate_on:
        cur_parent, old_parent = F.col(recreate_on[0]), F.col(f"_old_{recreate_on[1]}")
        changed = matched & ~deleted & cur_parent.isNotNull() & old_parent.isNotNull() & (cur_parent != old_parent)
        actions = F.when(changed, F.array(F.lit("delete"), F.lit("insert"))).otherwise(F.array(action))
        joined = joined.withColumn("action", F.explode(actions))
    else:
        joined = joined.withColumn("action", action)
    target = F.when(F.col("action").isin("insert", "skip"), F.lit(None).cast("long")).otherwise(F.col("_old_target_id"))
    return joined.withColumn("target_id", target).drop(*[c for c in joined.columns if c.startswith("_old_")])


def actions_only(changes: DataFrame) -> DataFrame:
    """The public shape of a change set."""
    return changes.select("tenant_id", "remoteId", "action", "target_id")


def resolve_ids(df: DataFrame, snapshot: DataFrame, entity: str, key: Column, out: str, how: str = "inner") -> DataFrame:
    """Swap a source key for the parent's target id from the snapshot.

    ``key`` is the parent's remoteId as computed from ``df``; ``out`` names the
    resolved id column. With ``how='inner'`` unresolved rows are dropped.
    """
    ids = snapshot_of(snapshot, entity).select("tenant_id", F.col("remoteId").alias("_parent_key"), F.col("target_id").alias(out))
    return df.withColumn("_parent_key", key).join(ids, ["tenant_id", "_parent_key"], how).drop("_parent_key")
