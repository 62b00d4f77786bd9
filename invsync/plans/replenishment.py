"""What to buy: parts needed for forecast sales, and products that run out before new stock can arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions import num, valid_key
from invsync.operators.versions import latest_versions
from invsync.plans.forecast import demand_forecast_job
from invsync.plans.products import map_products_job
from invsync.plans.reports import open_purchase_rows
from invsync.plans.supplier_products import map_supplier_products_job
from invsync.session import stored
from invsync.sources.landed import read_landed

COMPOSED = ["tenant_id", "composed"]
PART = ["tenant_id", "part"]


def part_links(compositions: DataFrame) -> DataFrame:
    """Current links ``tenant_id, composed, part, quantity`` with a usable quantity."""
    key = ["tenant_id", "composedProductNumber", "partProductNumber"]
    valid = valid_key("composedProductNumber") & valid_key("partProductNumber")
    current = latest_versions(compositions.filter(valid).select(*key, "_seq", "partQuantity"), key)
    # NaN compares as greater than any number.
    return current.filter((F.col("partQuantity") > 0) & (F.col("partQuantity") < float("inf"))).select(
        "tenant_id", F.col("composedProductNumber").alias("composed"), F.col("partProductNumber").alias("part"), F.col("partQuantity").alias("quantity")
    )


def without_cycles(links: DataFrame) -> DataFrame:
    """Links whose part is not the composed product itself and does not contain it at any depth.

    Links that lead nowhere or that nothing leads to are on no cycle. Taking
    them away again and again leaves the few links in and between cycles, and
    only for those is everything that a product contains worked out.
    """
    links = stored(links.filter("composed <> part"), "part-links")
    core, size = links.select("tenant_id", "composed", "part"), -1
    while (left := core.count()) not in (0, size):
        size = left
        inner = core.join(core.select("tenant_id", F.col("composed").alias("part")).distinct(), PART, "left_semi")
        core = stored(inner.join(core.select("tenant_id", F.col("part").alias("composed")).distinct(), COMPOSED, "left_semi"), "cyclic-links")
    if not left:
        return links
    steps = core.select("tenant_id", F.col("composed").alias("part"), F.col("part").alias("below"))
    contained = fresh = core.select("tenant_id", "composed", "part")
    while not fresh.isEmpty():
        deeper = fresh.join(steps, PART).select("tenant_id", "composed", F.col("below").alias("part")).distinct()
        fresh = stored(deeper.join(contained, ["tenant_id", "composed", "part"], "left_anti"), "contained")
        contained = contained.unionByName(fresh)
    backwards = contained.select("tenant_id", F.col("part").alias("composed"), F.col("composed").alias("part"))
    return links.join(backwards, ["tenant_id", "composed", "part"], "left_anti")


def part_requirements(compositions: DataFrame, demand: DataFrame) -> DataFrame:
    """For each part what is sold of it (``own``) and what composed products need of it (``derived``).

    ``demand`` has one row per ``tenant_id, productNumber`` with its
    ``quantity``. Needs are passed down one level of composition at a time, and
    each level is added up per part before the next.
    """
    links = stored(without_cycles(part_links(compositions)), "acyclic-links")
    own = stored(demand.select("tenant_id", "productNumber", "quantity"), "demand")
    need, levels = own, []
    while True:
        above = need.select("tenant_id", F.col("productNumber").alias("composed"), F.col("quantity").alias("_above")).filter("_above <> 0")
        need = links.join(above, COMPOSED).groupBy("tenant_id", F.col("part").alias("productNumber")).agg(
            F.sum(F.col("_above") * F.col("quantity")).alias("quantity")
        )
        need = stored(need, "part-needs")
        if need.isEmpty():
            break
        levels.append(need)
    key = ["tenant_id", "productNumber"]
    derived = reduce(DataFrame.unionByName, levels, need).groupBy(*key).agg(F.sum("quantity").alias("derived"))
    parts = links.select("tenant_id", F.col("part").alias("productNumber")).distinct()
    amounts = {name: F.coalesce(name, F.lit(0.0)) for name in ("own", "derived")}
    out = parts.join(own.withColumnRenamed("quantity", "own"), key, "left").join(derived, key, "left").withColumns(amounts)
    return out.select(*key, "own", "derived", (F.col("own") + F.col("derived")).alias("total"))


def incoming_quantities(purchase_orders: DataFrame) -> DataFrame:
    """Pieces still to arrive per ``tenant_id, productNumber``, in the unit that products are sold in."""
    bought, pieces = num("r.purchaseDataPurchaseUnit.quantity"), num("r.purchaseDataProductUnit.quantity")
    received = F.coalesce(num("r.purchaseDataPurchaseUnit.receivedQuantity"), F.lit(0.0))
    rows = open_purchase_rows(purchase_orders).filter((bought > 0) & (pieces > 0))
    return rows.groupBy("tenant_id", F.col("r.productNumber").alias("productNumber")).agg(
        F.sum(pieces * F.greatest(F.lit(0.0), 1 - received / bought)).alias("incoming")
    )


def stockout_risk(products: DataFrame, supplier_products: DataFrame, weekly: DataFrame, incoming: DataFrame) -> DataFrame:
    """Enabled products whose stock and open purchases run out within their shortest lead time.

    ``products`` and ``supplier_products`` are mapped rows; ``weekly`` holds the
    forecast ``quantity`` of a week and ``incoming`` the pieces on order, both
    per ``tenant_id, productNumber``. Products without a lead time are left out.
    """
    # A supplier product's key is the product number, an underscore and the agreement number.
    product = F.regexp_replace("remoteId", "_[^_]*$", "").alias("remoteId")
    lead = supplier_products.groupBy("tenant_id", product).agg(F.min("deliveryTime").cast("long").alias("lead_days")).filter("lead_days IS NOT NULL")
    key = ["tenant_id", "remoteId"]
    rows = products.filter(F.col("status") == "enabled").select(*key, F.col("stockLevel").alias("stock")).join(lead, key)
    for amounts in (weekly.withColumnRenamed("quantity", "_weekly"), incoming):
        rows = rows.join(amounts.withColumnRenamed("productNumber", "remoteId"), key, "left")
    rows = rows.select(
        *key, "stock", F.coalesce("incoming", F.lit(0.0)).alias("incoming"), "lead_days",
        (F.coalesce("_weekly", F.lit(0.0)) * F.col("lead_days") / 7).alias("needed"),
    )
    return rows.withColumn("shortage", F.col("needed") - F.col("stock") - F.col("incoming")).filter("shortage > 0")


def part_requirements_job(spark: SparkSession, root: str) -> DataFrame:
    """Parts needed for the sales forecast for the coming weeks."""
    demand = demand_forecast_job(spark, root).groupBy("tenant_id", "productNumber").agg(F.sum("forecast").alias("quantity"))
    return part_requirements(read_landed(spark, root, "product_compositions"), demand)


def stockout_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Products that run out before a purchase placed today could arrive."""
    weekly = demand_forecast_job(spark, root).groupBy("tenant_id", "productNumber").agg(F.avg("forecast").alias("quantity"))
    return stockout_risk(
        map_products_job(spark, root), map_supplier_products_job(spark, root), weekly, incoming_quantities(read_landed(spark, root, "purchase_orders"))
    )
