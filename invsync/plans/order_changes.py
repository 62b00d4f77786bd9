"""What changed between the landed versions of a sell order, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions import int_text, num, parse_instant, parse_nested, round2, valid_key
from invsync.functions.nested import readable_nested
from invsync.operators.sequences import DEFAULT_WIDTH, earlier_max
from invsync.operators.versions import distinct_copies
from invsync.plans.current import stripped
from invsync.plans.sell_orders import COMPLETED
from invsync.schemas import SELL_ROW
from invsync.sources.landed import read_landed


def order_version_pairs(orders: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each readable version of an order with the one before it: ``_seq, previous, tenant_id, orderNumber, unsent``.

    ``unsent`` tells that both versions have the same values in every field
    that makes the sync send an order.
    """
    status, changed = stripped(F.col("orderStatus")), parse_instant("changeDate")
    sent = F.struct(
        parse_instant("orderDate").alias("placed"),
        F.coalesce(round2("totalPrice"), F.lit(0.0)).alias("totalValue"),
        F.when(status.isin(*COMPLETED), changed).alias("completed"),
    )
    readable = F.col("order_rows").isNotNull() & readable_nested("order_rows")
    versions = distinct_copies(orders.filter(valid_key("orderNumber") & readable).select("_seq", "tenant_id", "orderNumber", sent.alias("_sent")))
    chained = earlier_max(versions, ["tenant_id", "orderNumber"], "_seq", "previous", width=width).filter(F.col("previous").isNotNull())
    before = versions.select(F.col("_seq").alias("previous"), F.col("_sent").alias("_sent_before"))
    return chained.join(before, "previous").select(
        "_seq", "previous", "tenant_id", "orderNumber", F.col("_sent").eqNullSafe(F.col("_sent_before")).alias("unsent")
    )


def sell_order_line_changes(orders: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per line added, removed or changed from one version of an order to the next.

    Of several lines at one position the first counts. ``unsent`` marks changes
    that the sync never sends, as lines alone do not trigger an update.
    Lines meet under the version that they arrived or were gone in, so an order
    with very many versions is spread over tasks.
    """
    lines = orders.select("_seq", F.posexplode(parse_nested("order_rows", SELL_ROW)).alias("pos", "r"))
    lines = lines.filter(F.coalesce(F.col("r.supplyMode") != "Freight", F.lit(True))).select(
        "_seq",
        int_text("r.position", "0").cast("long").alias("position"),
        F.struct(
            "pos",
            F.col("r.product.productNumber").alias("product"),
            num("r.salesData.quantity").alias("quantity"),
            num("r.salesData.unitPrice").alias("price"),
        ).alias("line"),
    )
    pairs = order_version_pairs(orders, width)
    key = ["tenant_id", "orderNumber", "_seq", "position", "unsent"]
    none = F.lit(None)
    later = lines.join(pairs, "_seq").select(*key, none.alias("old"), F.col("line").alias("new"))
    earlier = lines.withColumnRenamed("_seq", "previous").join(pairs, "previous").select(*key, F.col("line").alias("old"), none.alias("new"))
    both = later.unionByName(earlier).groupBy(*key).agg(F.min("old").alias("old"), F.min("new").alias("new"))
    values = ("product", "quantity", "price")
    same = F.lit(True)
    for value in values:
        same = same & F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "tenant_id", "orderNumber", "_seq", "position", "change",
        *[F.col(f"{side}.{value}").alias(f"{side}_{value}") for value in values for side in ("old", "new")],
        "unsent",
    )


def sell_order_line_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return sell_order_line_changes(read_landed(spark, root, "customer_orders"))
