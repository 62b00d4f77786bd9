"""Current source state: the last arrived version of every source record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.functions import parse_instant, valid_key
from invsync.operators.versions import latest_versions

STRIP = r"^\s+|\s+$"


def stripped(col):
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(col, STRIP, "")


def _only(df: DataFrame, base: list[str], keep) -> DataFrame:
    """Project before picking versions: the picked row is one struct, which
    Catalyst cannot prune afterwards, so unused columns would be read."""
    if keep is None:
        return df
    wanted = list(dict.fromkeys(base + list(keep)))
    return df.select(*wanted)


ORDER_BASE = ["tenant_id", "orderNumber", "_seq", "orderStatus", "orderDate", "changeDate"]
PURCHASE_BASE = ["tenant_id", "purchaseNumber", "_seq", "status"]


def current_customer_orders(orders: DataFrame, keep=None) -> DataFrame:
    """Latest version per (tenant_id, orderNumber) of valid keys, with parsed times.

    Adds ``status`` (trimmed, case kept), ``placed`` (orderDate) and ``changed``
    (changeDate) as UTC instants. ``keep`` lists the other columns needed;
    None keeps all.
    """
    orders = _only(orders, ORDER_BASE, keep)
    cur = latest_versions(orders.filter(valid_key("orderNumber")), ["tenant_id", "orderNumber"])
    return cur.withColumns(
        {
            "status": stripped(F.col("orderStatus")),
            "placed": parse_instant("orderDate"),
            "changed": parse_instant("changeDate"),
        }
    )


def current_purchase_orders(orders: DataFrame, keep=None) -> DataFrame:
    """Latest version per (tenant_id, purchaseNumber) of valid keys, status trimmed.

    ``keep`` lists the other columns needed; None keeps all.
    """
    orders = _only(orders, PURCHASE_BASE, keep)
    cur = latest_versions(orders.filter(valid_key("purchaseNumber")), ["tenant_id", "purchaseNumber"])
    return cur.withColumn("status", stripped(F.col("status")))


def not_echo(marker: str, *cols: str):
    """True unless one of ``cols`` contains ``marker`` in any case; nulls pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.coalesce(F.lower(F.col(c)).contains(marker.lower()), F.lit(False))
    return cond
