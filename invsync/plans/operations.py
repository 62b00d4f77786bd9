"""Run bookkeeping jobs: replies, settings, bookmarks, extraction and reconciliation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync import AS_OF
from invsync.functions import parse_instant
from invsync.operators import bookmarks, results, settings
from invsync.sources import commerce, platform, triage
from invsync.sources.landed import read_landed
from invsync.sources.pages import incomplete_days


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


# Replies of the target.


def classify_results_job(spark: SparkSession, root: str) -> DataFrame:
    return results.classify_results(_t(spark, root, "delivery_results"))


def commit_results_job(spark: SparkSession, root: str) -> DataFrame:
    return results.commit_results(_t(spark, root, "sync_snapshot"), _t(spark, root, "delivery_results"))


def retry_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return results.retry_queue(_t(spark, root, "delivery_results"))


def sync_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return results.sync_summary(_t(spark, root, "delivery_results"), _t(spark, root, "tenant_settings"))


# Settings.


def current_tenant_settings_job(spark: SparkSession, root: str) -> DataFrame:
    return settings.current_flow_settings(_t(spark, root, "tenant_settings"))


def sync_flags_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return settings.sync_flags_plan(_t(spark, root, "tenant_settings"))


# Bookmarks.


def normalize_bookmarks_job(spark: SparkSession, root: str) -> DataFrame:
    return bookmarks.normalize_bookmarks(_t(spark, root, "tenant_state").dropDuplicates(["tenant_id", "flow_id"]))


def incremental_filter_job(spark: SparkSession, root: str) -> DataFrame:
    orders = _t(spark, root, "customer_orders")
    state = _t(spark, root, "tenant_state").dropDuplicates(["tenant_id", "flow_id"])
    picked = bookmarks.incremental_filter(
        orders, state, "customer_orders", parse_instant("changeDate"), AS_OF, bookmarks.FIRST_RUN_LOOKBACK_DAYS["customer_orders"]
    )
    return picked.select("tenant_id", "orderNumber", "_seq", F.col("_t").alias("changeDate"))


def advance_bookmarks_job(spark: SparkSession, root: str) -> DataFrame:
    orders = _t(spark, root, "customer_orders")
    state = _t(spark, root, "tenant_state").dropDuplicates(["tenant_id", "flow_id"])
    pending = results.retry_queue(_t(spark, root, "delivery_results")).filter(F.col("entity") == "sellOrders")
    return bookmarks.advance_bookmarks(orders, state, "customer_orders", parse_instant("changeDate"), pending)


# Extraction from landed pages.


def triage_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return triage.triage_pages(_t(spark, root, "api_pages"))


def refetch_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return triage.refetch_queue(_t(spark, root, "api_pages"))


def extract_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return triage.extract_stats(_t(spark, root, "api_pages"))


def extract_products_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_products(_t(spark, root, "api_pages"))


def extract_customer_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_customer_orders(_t(spark, root, "api_pages"))


def extract_purchase_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_purchase_orders(_t(spark, root, "api_pages"), _t(spark, root, "tenant_settings"))


def extract_availability_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_availability(_t(spark, root, "api_pages"), _t(spark, root, "tenant_settings"))


def extract_links_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_links(_t(spark, root, "api_pages"))


def extract_report_order_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_report_order_headers(_t(spark, root, "api_pages"))


def extract_report_order_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return commerce.extract_report_order_rows(_t(spark, root, "api_pages"))


REPORT_STREAMS = ("reports_order_headers", "reports_order_rows")


def incomplete_report_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Days of the past year whose order reports were never fetched, or only in part."""
    as_of = date.fromisoformat(AS_OF[:10])
    start = as_of - timedelta(days=bookmarks.FIRST_RUN_LOOKBACK_DAYS[REPORT_STREAMS[0]])
    return incomplete_days(_t(spark, root, "api_pages"), _t(spark, root, "tenant_settings"), REPORT_STREAMS, start.isoformat(), as_of.isoformat())


def extract_tenants_job(spark: SparkSession, root: str) -> DataFrame:
    return platform.extract_tenants(_t(spark, root, "api_pages"))


def extract_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    return platform.extract_jobs(_t(spark, root, "api_pages"))


def job_failure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return platform.job_failure_rates(platform.extract_jobs(_t(spark, root, "api_pages")))


def read_target_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return platform.read_target_ids(_t(spark, root, "api_pages"))


# Landing: typed streams first, bookmarks after.

LANDED_STREAMS = {
    "products": (extract_products_job, "createDate"),
    "customer_orders": (extract_customer_orders_job, "changeDate"),
    "purchase_orders": (extract_purchase_orders_job, "createDate"),
    "product_availability": (extract_availability_job, "changeDate"),
    "product_supplier_agreements": (extract_links_job, None),
}
"""Streams extracted from pages, with the field each is bookmarked on (None: full table)."""


def land_streams(spark: SparkSession, root: str, out_base: str, pending: DataFrame | None = None) -> DataFrame:
    """Write every extracted stream as a new version under ``out_base``, then its bookmarks.

    Each stream goes to ``{out_base}/{stream}/v=N``; only after all writes
    completed are the next bookmarks (the greatest parseable replication value per
    tenant, read back from what was written, unless the last run's is later)
    written to ``{out_base}/_bookmarks/v=N`` and returned. A failed run leaves the
    old bookmarks in place, so the same pages are read again. ``pending`` lists
    the ``tenant_id, stream`` whose bookmarks wait for a retry.
    """
    from functools import reduce

    from pyspark.sql.types import StructType

    from invsync.streaming.state import VersionedTable

    marks = []
    for stream, (job, key) in LANDED_STREAMS.items():
        df = job(spark, root)
        table = VersionedTable(spark, f"{out_base.rstrip('/')}/{stream}", df.schema)
        done = table.versions()
        version = (done[-1] + 1) if done else 1
        table.write(df, version)
        if key is not None:
            written = spark.read.schema(df.schema).parquet(table.path_of(version))
            marks.append(
                written.groupBy("tenant_id").agg(F.max(parse_instant(key)).alias("replication_key_value")).select(
                    "tenant_id", F.lit(stream).alias("stream"), F.lit(key).alias("replication_key"), "replication_key_value"
                )
            )
    table = VersionedTable(spark, f"{out_base.rstrip('/')}/_bookmarks", StructType.fromDDL("tenant_id string, stream string, replication_key string, replication_key_value timestamp"))
    done = table.versions()
    version = (done[-1] + 1) if done else 1
    table.write(bookmarks.merged_bookmarks(table.read(), reduce(DataFrame.unionByName, marks), pending), version)
    return table.read()
