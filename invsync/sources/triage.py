"""Fetch outcomes: labelling responses, the refetch queue and extraction counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.functions.nested import _JSON_OPTS

PLATFORM_STREAMS = ("jobs", "tenants")
"""Streams served by the platform, whose 400 and 404 replies are skipped."""


def fetch_label():
    """ok, refetch, skip or fatal for a response row (stream, status, body)."""
    status = F.col("status")
    body = F.lower(F.coalesce(F.col("body"), F.lit("")))
    platform = F.col("stream").isin(*PLATFORM_STREAMS)
    retry_400 = (body.contains("deadlock") & body.contains("rerun the transaction")) | (
        body.contains("timeout") & (body.contains("expired") | body.contains("execution"))
    )
    return (
        F.when(status.between(200, 299), "ok")
        .when((status == 429) | status.between(500, 599), "refetch")
        .when(platform & status.isin(400, 404), "skip")
        .when(~platform & (status == 400) & retry_400, "refetch")
        .otherwise("fatal")
    )


def triage_pages(pages: DataFrame) -> DataFrame:
    """One label per distinct fetch."""
    return pages.select("request_id", "stream", "status", fetch_label().alias("label")).dropDuplicates(["request_id"])


def refetch_queue(pages: DataFrame) -> DataFrame:
    """Requests whose latest fetch must be repeated, with attempts and last status."""
    keys = ["tenant_id", "stream", "context", "page"]
    labelled = pages.withColumn("_label", fetch_label())
    grouped = labelled.groupBy(*keys).agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max_by(F.struct("status", "_label"), F.struct("fetched_at", "request_id")).alias("_last"),
    )
    return grouped.filter(F.col("_last._label") == "refetch").select(
        *keys, "attempts", F.col("_last.status").alias("last_status")
    )


def record_count():
    """Items a body carries: array elements; an object's ``data`` or ``*List`` array; 1 for another object; 0 if unparsable."""
    body = F.col("body")
    as_array = F.from_json(body, "array<string>", _JSON_OPTS)
    as_object = F.from_json(body, "map<string,string>", _JSON_OPTS)
    list_keys = F.filter(F.map_keys(as_object), lambda k: (k == "data") | k.endswith("List"))
    listed = F.transform(list_keys, lambda k: F.size(F.from_json(as_object[k], "array<string>", _JSON_OPTS)))
    listed = F.filter(listed, lambda n: n >= 0)
    return (
        F.when(as_array.isNotNull(), F.size(as_array))
        .when(as_object.isNotNull() & (F.size(listed) > 0), F.element_at(listed, 1))
        .when(as_object.isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


def extract_stats(pages: DataFrame) -> DataFrame:
    """Pages, records and failed fetches per stream and UTC day of fetching."""
    ok = F.col("status") == 200
    # Bodies are counted where they are read; copies are removed from the short rows.
    rows = pages.select(
        "request_id", "stream", F.to_date("fetched_at").alias("day"), "status", F.when(ok, record_count()).alias("_records")
    ).dropDuplicates(["request_id"])
    return rows.groupBy("stream", "day").agg(
        F.count_if(ok).alias("pages"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("records"),
        F.count_if(~ok).alias("failed"),
    )


# DuckDB statements of the fetch rules, used by the tests as independent checks.
FETCH_LABEL_SQL_EXPR = r"""
CASE WHEN status BETWEEN 200 AND 299 THEN 'ok'
     WHEN status = 429 OR status BETWEEN 500 AND 599 THEN 'refetch'
     WHEN stream IN ('jobs', 'tenants') AND status IN (400, 404) THEN 'skip'
     WHEN stream NOT IN ('jobs', 'tenants') AND status = 400 AND (
          (contains(lower(coalesce(body, '')), 'deadlock') AND contains(lower(coalesce(body, '')), 'rerun the transaction'))
          OR (contains(lower(coalesce(body, '')), 'timeout') AND (contains(lower(coalesce(body, '')), 'expired')
                                                                  OR contains(lower(coalesce(body, '')), 'execution')))) THEN 'refetch'
     ELSE 'fatal' END
"""

TRIAGE_PAGES_SQL = "SELECT DISTINCT request_id, stream, status, " + FETCH_LABEL_SQL_EXPR + " AS label FROM api_pages"

REFETCH_QUEUE_SQL = (
    "WITH p AS (SELECT *, "
    + FETCH_LABEL_SQL_EXPR
    + r""" AS label FROM api_pages),
last AS (
  SELECT *, count(DISTINCT request_id) OVER (PARTITION BY tenant_id, stream, context, page) AS attempts FROM p
  QUALIFY row_number() OVER (PARTITION BY tenant_id, stream, context, page ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT tenant_id, stream, context, page, attempts, status AS last_status FROM last WHERE label = 'refetch'"""
)

EXTRACT_STATS_SQL = r"""
WITH p AS (
  SELECT DISTINCT ON (request_id) *, CAST(fetched_at AS DATE) AS day,
         CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages
), k AS (
  SELECT request_id, min(json_array_length(json_extract(jb, '$."' || key || '"'))) AS listed
  FROM (SELECT request_id, jb, unnest(json_keys(jb)) AS key FROM p WHERE json_type(jb) = 'OBJECT')
  WHERE (key = 'data' OR suffix(key, 'List')) AND json_type(json_extract(jb, '$."' || key || '"')) = 'ARRAY'
  GROUP BY request_id
), c AS (
  SELECT p.*, CASE WHEN json_type(jb) = 'ARRAY' THEN json_array_length(jb)
                   WHEN json_type(jb) = 'OBJECT' THEN coalesce(k.listed, 1)
                   ELSE 0 END AS records
  FROM p LEFT JOIN k USING (request_id)
)
SELECT stream, day, count(*) FILTER (WHERE status = 200) AS pages,
       coalesce(sum(records) FILTER (WHERE status = 200), 0) AS records, count(*) FILTER (WHERE status <> 200) AS failed
FROM c GROUP BY ALL
"""
