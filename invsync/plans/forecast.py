"""Replenishment inputs learned from order history: demand forecast and cancellation risk.

Both are aggregations over the current order versions, so they scale with
the data like any report: no per-product model objects, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync import AS_OF
from invsync.functions import num, parse_nested
from invsync.plans.current import current_customer_orders
from invsync.schemas import SELL_ROW
from invsync.sources.landed import read_landed

FINISHED = ("Cancelled", "Delivered", "Invoiced", "Completed", "FullyDelivered")
"""Statuses an order does not leave; the rest are still open."""


def weekly_demand(orders: DataFrame) -> DataFrame:
    """Sold quantity per tenant, product and week (Monday) of ordering; freight and cancellations excluded."""
    cur = current_customer_orders(orders, ["order_rows"]).filter(F.col("placed").isNotNull() & F.coalesce(F.col("status") != "Cancelled", F.lit(True)))
    rows = cur.select("tenant_id", "placed", F.explode(parse_nested("order_rows", SELL_ROW)).alias("r"))
    rows = rows.filter(F.coalesce(F.col("r.supplyMode") != "Freight", F.lit(True)) & F.col("r.product.productNumber").isNotNull())
    return rows.groupBy(
        "tenant_id", F.col("r.product.productNumber").alias("productNumber"), F.to_date(F.date_trunc("week", "placed")).alias("week")
    ).agg(F.sum(F.coalesce(num("r.salesData.quantity"), F.lit(0.0))).alias("quantity"))


def demand_forecast(weekly: DataFrame, alpha: float = 0.3, horizon: int = 4, as_of: str = AS_OF) -> DataFrame:
    """Exponentially weighted weekly demand per product, projected ``horizon`` weeks ahead.

    The level is sum(alpha * (1 - alpha)^age * quantity) over observed weeks,
    age counted back from the week of ``as_of``, after which orders are
    ignored (a mistyped year would move the forecast); weeks without sales add 0,
    so no week grid is built. Dividing by 1 - (1 - alpha)^n, n being the
    weeks since the product's first sale, removes the bias of a short history.
    """
    w = weekly.withColumn("_last", F.to_date(F.date_trunc("week", F.lit(as_of).cast("timestamp")))).filter(F.col("week") <= F.col("_last"))
    age = (F.datediff("_last", "week") / 7).cast("double")
    decay = F.lit(1.0 - alpha)
    per_product = w.groupBy("tenant_id", "productNumber", "_last").agg(
        F.sum(F.lit(alpha) * F.pow(decay, age) * F.col("quantity")).alias("_level"),
        F.max(age).alias("_oldest"),
    )
    weeks = F.col("_oldest") + 1
    level = F.col("_level") / (F.lit(1.0) - F.pow(decay, weeks))
    ahead = F.sequence(F.lit(1), F.lit(horizon))
    return per_product.select(
        "tenant_id",
        "productNumber",
        F.explode(ahead).alias("horizon"),
        level.alias("forecast"),
        weeks.cast("long").alias("history_weeks"),
        "_last",
    ).select(
        "tenant_id",
        "productNumber",
        F.date_add("_last", F.col("horizon") * 7).alias("week"),
        "horizon",
        "forecast",
        "history_weeks",
    )


def _band(col):
    """Whole part of log2(value + 1); null for missing and infinite values."""
    return F.when(col.isNotNull(), F.log2(F.greatest(col, F.lit(0.0)) + 1).try_cast("int"))


def _features(orders: DataFrame) -> DataFrame:
    rows = F.size(parse_nested("order_rows", SELL_ROW))
    return orders.select(
        "tenant_id",
        "orderNumber",
        "status",
        F.coalesce("customerNumber", F.lit("")).alias("customer"),
        _band(F.col("totalPrice")).alias("value_band"),
        _band(rows.cast("double")).alias("row_band"),
    )


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def cancellation_risk(finished: DataFrame, open_orders: DataFrame, strength: float = 20.0) -> DataFrame:
    """Probability that each open order ends cancelled.

    Each feature (customer, value band, row-count band) gets its cancellation
    rate among finished orders, smoothed toward the tenant's base rate with
    ``strength`` pseudo-orders; the feature log-odds are added to the base
    log-odds (naive Bayes style).
    """
    train = finished.withColumn("_y", (F.col("status") == "Cancelled").cast("double"))
    base = train.groupBy("tenant_id").agg(((F.sum("_y") + 1) / (F.count(F.lit(1)) + 2)).alias("_base"))
    score = _logit(F.col("_base"))
    scored = open_orders.join(base, "tenant_id", "left").withColumn("_base", F.coalesce("_base", F.lit(0.5)))
    for feature in ("customer", "value_band", "row_band"):
        rates = train.groupBy("tenant_id", feature).agg(F.sum("_y").alias("_c"), F.count(F.lit(1)).alias("_n"))
        scored = scored.join(rates, ["tenant_id", feature], "left")
        smoothed = (F.coalesce("_c", F.lit(0.0)) + F.lit(strength) * F.col("_base")) / (F.coalesce("_n", F.lit(0)) + F.lit(strength))
        scored = scored.withColumn(f"_lo_{feature}", _logit(smoothed) - _logit(F.col("_base"))).drop("_c", "_n")
    total = score + F.col("_lo_customer") + F.col("_lo_value_band") + F.col("_lo_row_band")
    return scored.select(
        "tenant_id", "orderNumber", "status", "customer", (F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).alias("risk"), F.col("_base").alias("base_rate")
    )


def order_cancellation_risk(orders: DataFrame) -> DataFrame:
    cur = _features(current_customer_orders(orders, ["customerNumber", "totalPrice", "order_rows"]))
    finished = cur.filter(F.col("status").isin(*FINISHED))
    still_open = cur.filter(~F.coalesce(F.col("status").isin(*FINISHED), F.lit(False)))
    return cancellation_risk(finished, still_open)


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(weekly_demand(read_landed(spark, root, "customer_orders")))


def order_cancellation_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return order_cancellation_risk(read_landed(spark, root, "customer_orders"))
