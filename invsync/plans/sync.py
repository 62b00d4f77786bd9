"""The full sync: every enabled entity, parents before children.

Entities run in dependency order. Each one is mapped against the snapshot as
left by the previous entity's commit, so a child sees the target ids its
parents received moments before. Per entity: map, diff, validate, build the
outbox, deliver, commit. A commit writes the entity's own rows to a new folder;
those of other entities are read where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync import AS_OF
from invsync.operators.delivery import Sender, accepted, apply_replies, deliver, record_only, requests_of
from invsync.operators.outbox import SENDABLE, checked_requests, write_checked
from invsync.operators.settings import tenant_settings
from invsync.plans import buy_orders, products, sell_orders, supplier_products, suppliers
from invsync.schemas import ENTITIES, ENTITY_FLAG
from invsync.session import fresh_dir, stored
from invsync.sources.landed import read_landed
from invsync.sources.records import land_records


PAYLOADS = {
    "products": (products.product_attributes, products.REQUIRED),
    "suppliers": (suppliers.supplier_attributes, suppliers.REQUIRED),
    "supplierProducts": (supplier_products.supplier_product_attributes, supplier_products.REQUIRED),
    "sellOrders": (sell_orders.sell_order_attributes, sell_orders.REQUIRED),
    "buyOrders": (buy_orders.buy_order_attributes, buy_orders.ORDER_REQUIRED),
    "buyOrderLines": (buy_orders.buy_order_line_attributes, buy_orders.LINE_REQUIRED),
    "receiptLines": (buy_orders.receipt_line_attributes, buy_orders.RECEIPT_REQUIRED),
}
"""Per entity, the attributes of its payload and those it can't do without."""

SOURCES = ["products", "supplier_agreements", "product_supplier_agreements", "customer_orders", "purchase_orders", "tenant_settings"]


def with_current_orders(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` with the current orders written once: their versions are picked and their rows parsed for all entities together."""
    placed = sell_orders.placed_orders(tables["customer_orders"], ["totalPrice", "order_rows"])
    return tables | {"placed_orders": stored(placed, "placed-orders"), "usable_purchases": stored(buy_orders.usable_orders(tables["purchase_orders"]), "usable-purchases")}


def entity_changes(entity: str, tables: dict[str, DataFrame], snapshot: DataFrame) -> DataFrame:
    """One entity's rows with their actions against ``snapshot``; ``tables`` as :func:`with_current_orders` gives them."""
    if entity == "products":
        return products.diff_products(products.map_products(tables["products"], tables["tenant_settings"]), snapshot)
    if entity == "suppliers":
        return suppliers.diff_suppliers(suppliers.map_suppliers(tables["supplier_agreements"]), snapshot)
    if entity == "supplierProducts":
        return supplier_products.diff_supplier_products(
            supplier_products.map_supplier_products(tables["product_supplier_agreements"], snapshot), snapshot
        )
    orders, usable = tables["purchase_orders"], tables["usable_purchases"]
    if entity == "sellOrders":
        return sell_orders.diff_sell_orders(sell_orders.map_sell_orders(tables["customer_orders"], tables["placed_orders"]), snapshot)
    if entity == "buyOrders":
        return buy_orders.diff_buy_orders(buy_orders.map_buy_orders(orders, snapshot, usable=usable), snapshot)
    if entity == "buyOrderLines":
        return buy_orders.diff_buy_order_lines(buy_orders.map_buy_order_lines(orders, snapshot, usable=usable), snapshot)
    return buy_orders.diff_receipt_lines(buy_orders.map_receipt_lines(orders, snapshot, usable=usable), snapshot)


def entity_requests(entity: str, changes: DataFrame, tables: dict[str, DataFrame], snapshot: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One entity's changes as checked requests; only orders that are sent have their lines unpacked."""
    if entity == "sellOrders":
        sent = changes.filter(F.col("action").isin("insert", "update")).select("tenant_id", F.col("remoteId").alias("orderNumber"))
        placed = tables["placed_orders"].join(sent, ["tenant_id", "orderNumber"], "left_semi")
        changes = sell_orders.with_lines(changes, sell_orders.map_sell_order_lines(tables["customer_orders"], snapshot, placed))
    attributes, required = PAYLOADS[entity]
    return checked_requests(changes, entity, attributes(), required, tenant_settings(tables["tenant_settings"]), as_of)


def enabled_tenants(settings: DataFrame, entity: str) -> DataFrame:
    """Tenants whose latest settings don't switch the entity off."""
    return tenant_settings(settings).filter(F.coalesce(F.col(ENTITY_FLAG[entity]), F.lit(True))).select("tenant_id")


def sync_all(
    spark: SparkSession,
    root: str,
    run_dir: str,
    send: Sender = record_only,
    as_of: str = AS_OF,
    snapshot: DataFrame | None = None,
    most_withheld: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Run the sync for every enabled entity; returns (replies, final snapshot).

    ``root`` holds the landed tables; ``run_dir`` is a new folder for this
    run's requests, replies and committed rows. Changes that lack a required
    field are kept below ``requests`` with their errors. If they are more than
    the share ``most_withheld`` of an entity's changes, the run stops with
    :class:`TooManyWithheld` before it sends any of them.
    """
    tables = with_current_orders({n: read_landed(spark, root, n) for n in SOURCES})
    start = snap = snapshot if snapshot is not None else read_landed(spark, root, "sync_snapshot")
    logs, committed = [], {}
    for step, entity in enumerate(ENTITIES, start=1):
        enabled = enabled_tenants(tables["tenant_settings"], entity)
        changes = entity_changes(entity, tables, snap).filter(F.col("action").isin(*SENDABLE)).join(enabled, "tenant_id", "left_semi").persist()
        valid, _ = write_checked(entity_requests(entity, changes, tables, snap, as_of), f"{run_dir}/requests/step={step}", most_withheld)
        replies = deliver(spark, requests_of(valid, entity), send, f"{run_dir}/replies/step={step}")
        if not replies.filter(accepted()).isEmpty():
            path = f"{run_dir}/snapshot/step={step}"
            apply_replies(snap, entity, changes, replies, as_of).write.mode("overwrite").parquet(path)
            committed[entity] = spark.read.schema(start.schema).parquet(path)
            snap = reduce(DataFrame.unionByName, committed.values(), start.filter(~F.col("entity").isin(*committed)))
        changes.unpersist()
        logs.append(replies.withColumn("step", F.lit(step)))
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    return log, snap


def sync_all_entities_job(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the full sync: every request each enabled entity would send, in order."""
    log, _ = sync_all(spark, root, fresh_dir(spark, "sync-run"))
    return log.select("step", "tenant_id", "entity", "remoteId", "action", "method", "uri", "payload", "request_key")


def write_outbox(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the requests of every enabled entity, against the current snapshot, as one table.

    Each entity is written as its own partition (``step=n``), so the plans
    stay small and the outbox is a durable table that delivery reads back.
    """
    tables = with_current_orders({n: read_landed(spark, root, n) for n in SOURCES})
    snap = read_landed(spark, root, "sync_snapshot")
    base = out_dir.rstrip("/")
    for step, entity in enumerate(ENTITIES, start=1):
        changes = entity_changes(entity, tables, snap).join(enabled_tenants(tables["tenant_settings"], entity), "tenant_id", "left_semi")
        requests = entity_requests(entity, changes, tables, snap).filter(F.size("errors") == 0)
        requests_of(requests, entity).write.mode("overwrite").parquet(f"{base}/step={step}")
    return spark.read.parquet(base)


def deliver_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run delivery of the current outbox: deletes, then inserts, then updates; one log row per request."""
    run = fresh_dir(spark, "deliver-run")
    replies = deliver(spark, write_outbox(spark, root, f"{run}/outbox"), record_only, f"{run}/replies")
    phase = F.when(F.col("method") == "DELETE", 1).when(F.col("method") == "POST", 2).otherwise(3)
    return replies.select(phase.alias("phase"), "tenant_id", "entity", "remoteId", "action", "method", "uri", "payload", "request_key", "status")


PAGE_ENTITIES = ("products", "supplierProducts", "sellOrders", "buyOrders", "buyOrderLines", "receiptLines")
"""Entities whose records come from fetched pages; suppliers have none and are known from the snapshot."""


def requests_from_pages(spark: SparkSession, pages: DataFrame, settings: DataFrame, snapshot: DataFrame, run_dir: str, most_withheld: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """From raw pages to the requests of all entities against one snapshot; returns those to send and those withheld.

    Writes below the new folder ``run_dir``: ``landed``, the whole records as
    landed tables, and ``requests``, both parts of the outbox.
    """
    records = land_records(spark, pages, settings, f"{run_dir}/landed") | {"tenant_settings": settings}
    tables = with_current_orders(records)
    requests = [entity_requests(entity, entity_changes(entity, tables, snapshot), tables, snapshot) for entity in PAGE_ENTITIES]
    return write_checked(reduce(DataFrame.unionByName, requests), f"{run_dir}/requests", most_withheld)


def requests_from_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """What the target would be sent according to the fetched pages, with the changes withheld and why."""
    names = ("api_pages", "tenant_settings", "sync_snapshot")
    ready, withheld = requests_from_pages(spark, *(read_landed(spark, root, n) for n in names), fresh_dir(spark, "page-run"))
    return ready.unionByName(withheld)
