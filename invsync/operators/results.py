"""The target's replies: outcome labels, snapshot commit, retries and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.schemas import ENTITIES

ACCEPTED = (200, 201, 204)
VALID_ADDRESS_400 = "is not a valid address"
"""400 reply text the target uses for an address it rejects but keeps the record."""

KEY = ["tenant_id", "entity", "remoteId"]


def outcome():
    """accepted, tolerated or failed for a reply row (method, status, body, entity)."""
    method, status, entity = F.col("method"), F.col("status"), F.col("entity")
    tolerated_404 = (method == "DELETE") | ((method == "POST") & (entity == "receiptLines")) | (
        (method == "PATCH") & (entity == "supplierProducts")
    )
    return (
        F.when((method == "DELETE") & status.isin(400, 409), "failed")
        .when(status.isin(*ACCEPTED), "accepted")
        .when(status == 409, "tolerated")
        .when((status == 400) & F.coalesce(F.col("body").contains(VALID_ADDRESS_400), F.lit(False)), "tolerated")
        .when((status == 404) & tolerated_404, "tolerated")
        .otherwise("failed")
    )


def classify_results(results: DataFrame) -> DataFrame:
    """Each reply labelled, with whether its body carries a new id."""
    has_id = F.coalesce(F.get_json_object("body", "$.data.id").isNotNull(), F.lit(False))
    return results.select("request_id", "entity", "method", "status", outcome().alias("outcome"), has_id.alias("has_id"))


def commit_results(snapshot: DataFrame, results: DataFrame) -> DataFrame:
    """The id map after applying replies: deletes, then inserts, then updates.

    A key is removed by a DELETE answered 200, 204 or 404; gains or replaces
    its id by a POST answered 200 or 201 with an id (latest attempt wins); is
    marked updated by a PATCH answered exactly 200. Failures change nothing,
    and a later failure never undoes an earlier success.
    """
    method, status = F.col("method"), F.col("status")
    inserted = F.when(
        (method == "POST") & status.isin(200, 201) & F.col("target_id").isNotNull(),
        F.struct("sent_at", "request_id", "target_id"),
    )
    per_key = results.groupBy(*KEY).agg(
        F.bool_or((method == "DELETE") & status.isin(200, 204, 404)).alias("_deleted"),
        F.max(inserted).alias("_inserted"),
        F.bool_or((method == "PATCH") & (status == 200)).alias("_patched"),
    )
    keys = snapshot.select(*KEY, F.col("target_id").alias("_old_id"))
    joined = keys.join(per_key, KEY, "full")
    new_id = F.col("_inserted.target_id")
    kept = F.col("_old_id").isNotNull() & ~F.coalesce(F.col("_deleted"), F.lit(False))
    state = F.when(new_id.isNotNull(), "inserted").when(F.coalesce(F.col("_patched"), F.lit(False)), "updated").otherwise("kept")
    return joined.filter(new_id.isNotNull() | kept).select(
        *KEY, F.coalesce(new_id, F.col("_old_id")).alias("target_id"), state.alias("state")
    )


def retry_queue(results: DataFrame) -> DataFrame:
    """Changes whose latest attempt failed, with attempt count and last status."""
    labelled = results.withColumn("_outcome", outcome())
    latest = F.max_by(F.struct("status", "_outcome"), F.struct("sent_at", "request_id"))
    grouped = labelled.groupBy(*KEY, "action").agg(F.count(F.lit(1)).alias("attempts"), latest.alias("_last"))
    return grouped.filter(F.col("_last._outcome") == "failed").select(
        *KEY, "action", "attempts", F.col("_last.status").alias("last_status")
    )


def sync_summary(results: DataFrame, settings: DataFrame) -> DataFrame:
    """Deleted, created and updated counts per tenant and entity, zeros included."""
    method, status = F.col("method"), F.col("status")
    rid = F.col("remoteId")
    counts = results.withColumn("_outcome", outcome()).groupBy("tenant_id", "entity").agg(
        F.count_distinct(F.when((method == "DELETE") & status.isin(200, 204), rid)).alias("deleted"),
        F.count_distinct(F.when((method == "POST") & status.isin(200, 201), rid)).alias("created"),
        F.count_distinct(F.when((method == "PATCH") & F.col("_outcome").isin("accepted", "tolerated"), rid)).alias("updated"),
    )
    tenants = settings.select("tenant_id").union(results.select("tenant_id")).distinct()
    grid = tenants.select("tenant_id", F.explode(F.array(*[F.lit(e) for e in ENTITIES])).alias("entity"))
    return grid.join(counts, ["tenant_id", "entity"], "left").select(
        "tenant_id",
        "entity",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("deleted", "created", "updated")],
    )


# DuckDB statements of the reply rules, used by the tests as independent checks.
OUTCOME_SQL_EXPR = r"""
CASE WHEN method = 'DELETE' AND status IN (400, 409) THEN 'failed'
     WHEN status IN (200, 201, 204) THEN 'accepted'
     WHEN status = 409 THEN 'tolerated'
     WHEN status = 400 AND coalesce(contains(body, 'is not a valid address'), false) THEN 'tolerated'
     WHEN status = 404 AND (method = 'DELETE' OR (method = 'POST' AND entity = 'receiptLines')
                            OR (method = 'PATCH' AND entity = 'supplierProducts')) THEN 'tolerated'
     ELSE 'failed' END
"""

CLASSIFY_RESULTS_SQL = (
    "SELECT request_id, entity, method, status, "
    + OUTCOME_SQL_EXPR
    + r""" AS outcome,
       coalesce(CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.data.id')) <> 'NULL' END, false) AS has_id
FROM delivery_results"""
)

RETRY_QUEUE_SQL = (
    "WITH r AS (SELECT *, "
    + OUTCOME_SQL_EXPR
    + r""" AS outcome FROM delivery_results),
last AS (
  SELECT *, count(*) OVER (PARTITION BY tenant_id, entity, remoteId, action) AS attempts FROM r
  QUALIFY row_number() OVER (PARTITION BY tenant_id, entity, remoteId, action ORDER BY sent_at DESC, request_id DESC) = 1
)
SELECT tenant_id, entity, remoteId, action, attempts, status AS last_status FROM last WHERE outcome = 'failed'"""
)

SYNC_SUMMARY_SQL = (
    "WITH r AS (SELECT *, "
    + OUTCOME_SQL_EXPR
    + r""" AS outcome FROM delivery_results),
t AS (SELECT tenant_id FROM tenant_settings UNION SELECT tenant_id FROM delivery_results),
e AS (SELECT unnest(['products', 'suppliers', 'supplierProducts', 'sellOrders', 'buyOrders', 'buyOrderLines', 'receiptLines']) AS entity),
c AS (
  SELECT tenant_id, entity,
         count(DISTINCT CASE WHEN method = 'DELETE' AND status IN (200, 204) THEN remoteId END) AS deleted,
         count(DISTINCT CASE WHEN method = 'POST' AND status IN (200, 201) THEN remoteId END) AS created,
         count(DISTINCT CASE WHEN method = 'PATCH' AND outcome IN ('accepted', 'tolerated') THEN remoteId END) AS updated
  FROM r GROUP BY ALL
)
SELECT t.tenant_id, e.entity, coalesce(deleted, 0) AS deleted, coalesce(created, 0) AS created, coalesce(updated, 0) AS updated
FROM t CROSS JOIN e LEFT JOIN c ON c.tenant_id = t.tenant_id AND c.entity = e.entity"""
)

COMMIT_RESULTS_SQL = r"""
WITH k AS (
  SELECT tenant_id, entity, remoteId,
         bool_or(method = 'DELETE' AND status IN (200, 204, 404)) AS deleted,
         arg_max(target_id, (sent_at, request_id)) FILTER (WHERE method = 'POST' AND status IN (200, 201) AND target_id IS NOT NULL) AS new_id,
         bool_or(method = 'PATCH' AND status = 200) AS patched
  FROM delivery_results GROUP BY ALL
), j AS (
  SELECT coalesce(s.tenant_id, k.tenant_id) AS tenant_id, coalesce(s.entity, k.entity) AS entity,
         coalesce(s.remoteId, k.remoteId) AS remoteId, s.target_id AS old_id, k.deleted, k.new_id, k.patched
  FROM sync_snapshot s FULL JOIN k ON s.tenant_id = k.tenant_id AND s.entity = k.entity AND s.remoteId = k.remoteId
)
SELECT tenant_id, entity, remoteId, coalesce(new_id, old_id) AS target_id,
       CASE WHEN new_id IS NOT NULL THEN 'inserted' WHEN coalesce(patched, false) THEN 'updated' ELSE 'kept' END AS state
FROM j WHERE new_id IS NOT NULL OR (old_id IS NOT NULL AND NOT coalesce(deleted, false))
"""
