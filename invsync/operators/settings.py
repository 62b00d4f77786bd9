"""Per-tenant sync settings: latest version, warehouse list, flags, account ids.

Credentials are never selected, so they cannot reach an output or a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.schemas import ENTITIES, ENTITY_FLAG

FLAGS = ("sync_products", "sync_suppliers", "sync_supplier_products", "sync_sell_orders", "sync_buy_orders")


def warehouse_list(col):
    """Comma-separated codes to an array: parts trimmed of spaces, empties dropped."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def _usable(df: DataFrame) -> DataFrame:
    return df.select(
        "tenant_id",
        "flow_id",
        warehouse_list(F.col("warehouse_codes")).alias("warehouses"),
        *[F.coalesce(F.col(f), F.lit(True)).alias(f) for f in FLAGS],
        "account_id",
        "coupling_id",
        "updated_at",
    )


def current_flow_settings(settings: DataFrame) -> DataFrame:
    """One row per (tenant_id, flow_id): the latest settings, ready to use."""
    usable = _usable(settings)
    row = F.struct(*[c for c in usable.columns if c not in ("tenant_id", "flow_id")])
    latest = usable.groupBy("tenant_id", "flow_id").agg(F.max_by(row, "updated_at").alias("_r"))
    return latest.select(
        "tenant_id",
        "flow_id",
        F.col("_r.warehouses").alias("warehouses"),
        (F.size("_r.warehouses") == 0).alias("all_warehouses"),
        *[F.col(f"_r.{f}").alias(f) for f in FLAGS],
        F.col("_r.account_id").alias("account_id"),
        F.col("_r.coupling_id").alias("coupling_id"),
    )


def tenant_settings(settings: DataFrame) -> DataFrame:
    """One row per tenant: its settings row with the greatest ``updated_at``,
    ties broken by the smallest ``flow_id``."""
    usable = _usable(settings)
    rank = F.struct(-F.unix_micros("updated_at"), F.col("flow_id"))
    row = F.struct(*[c for c in usable.columns if c != "tenant_id"])
    latest = usable.groupBy("tenant_id").agg(F.min_by(row, rank).alias("_r"))
    return latest.select("tenant_id", "_r.*").drop("updated_at")


def sync_flags_plan(settings: DataFrame) -> DataFrame:
    """Which entity syncs run per tenant flow, with each entity's step in dependency order."""
    current = current_flow_settings(settings)
    plan = F.array(
        *[
            F.struct(F.lit(e).alias("entity"), F.col(ENTITY_FLAG[e]).alias("enabled"), F.lit(i + 1).alias("step"))
            for i, e in enumerate(ENTITIES)
        ]
    )
    return current.select("tenant_id", "flow_id", F.inline(plan))


# DuckDB statements of the settings rules, used by the tests as independent checks.
CURRENT_TENANT_SETTINGS_SQL = r"""
WITH cur AS (
  SELECT * FROM tenant_settings
  QUALIFY row_number() OVER (PARTITION BY tenant_id, flow_id ORDER BY updated_at DESC) = 1
)
SELECT tenant_id, flow_id,
       list_filter(list_transform(string_split(coalesce(warehouse_codes, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS warehouses,
       len(list_filter(list_transform(string_split(coalesce(warehouse_codes, ''), ','), lambda x: trim(x)), lambda x: x <> '')) = 0 AS all_warehouses,
       coalesce(sync_products, true) AS sync_products, coalesce(sync_suppliers, true) AS sync_suppliers,
       coalesce(sync_supplier_products, true) AS sync_supplier_products, coalesce(sync_sell_orders, true) AS sync_sell_orders,
       coalesce(sync_buy_orders, true) AS sync_buy_orders, account_id, coupling_id
FROM cur
"""

SYNC_FLAGS_PLAN_SQL = r"""
WITH cur AS (
  SELECT * FROM tenant_settings
  QUALIFY row_number() OVER (PARTITION BY tenant_id, flow_id ORDER BY updated_at DESC) = 1
)
SELECT tenant_id, flow_id, e.entity,
       coalesce(CASE e.entity WHEN 'products' THEN sync_products WHEN 'suppliers' THEN sync_suppliers
                WHEN 'supplierProducts' THEN sync_supplier_products WHEN 'sellOrders' THEN sync_sell_orders
                ELSE sync_buy_orders END, true) AS enabled,
       e.step
FROM cur CROSS JOIN (VALUES ('products', 1), ('suppliers', 2), ('supplierProducts', 3), ('sellOrders', 4),
                            ('buyOrders', 5), ('buyOrderLines', 6), ('receiptLines', 7)) e(entity, step)
"""
