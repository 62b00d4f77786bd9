"""Reports over the landed source state: demand, purchasing, customers, data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync import ECHO_MARKER
from invsync.functions import num, parse_instant, parse_nested, trunc_long, valid_key
from invsync.functions.flags import KNOWN_FLAGS, is_true_text
from invsync.functions.nested import readable_nested
from invsync.functions.numbers import MONEY_MAX
from invsync.operators.ranking import top_k
from invsync.operators.sequences import DEFAULT_WIDTH, change_periods, earlier_max
from invsync.operators.settings import tenant_settings
from invsync.operators.versions import distinct_copies, latest_versions
from invsync.plans.current import current_customer_orders, current_purchase_orders, not_echo
from invsync.plans.products import MAP_PRODUCTS_SQL, map_products
from invsync.plans.suppliers import MAP_SUPPLIERS_SQL, map_suppliers
from invsync.schemas import BUY_ROW, SELL_ROW, SOURCE_KEYS
from invsync.sources.landed import read_landed

OPEN_PURCHASE = ("Ordered", "PartiallyReceived")


def _zero(col):
    return F.coalesce(num(col), F.lit(0.0))


def daily_product_demand(orders: DataFrame) -> DataFrame:
    """Sold quantity and value per tenant, product and day of order, freight and cancellations excluded."""
    cur = current_customer_orders(orders, ["order_rows"]).filter(F.col("placed").isNotNull() & F.coalesce(F.col("status") != "Cancelled", F.lit(True)))
    rows = cur.select("tenant_id", "orderNumber", "placed", F.explode(parse_nested("order_rows", SELL_ROW)).alias("r"))
    rows = rows.filter(F.coalesce(F.col("r.supplyMode") != "Freight", F.lit(True)) & F.col("r.product.productNumber").isNotNull())
    qty = _zero("r.salesData.quantity")
    return rows.groupBy("tenant_id", F.col("r.product.productNumber").alias("productNumber"), F.to_date("placed").alias("day")).agg(
        F.sum(qty).alias("quantity"),
        F.sum(qty * _zero("r.salesData.unitPrice")).alias("value"),
        F.count_distinct("orderNumber").alias("orders"),
    )


def open_purchase_rows(orders: DataFrame, marker: str = ECHO_MARKER) -> DataFrame:
    """Rows ``r`` with a product of open purchase orders that the target did not create."""
    cur = current_purchase_orders(orders, ["externalOrderNumber", "reference", "rows"]).filter(
        F.col("status").isin(*OPEN_PURCHASE) & not_echo(marker, "externalOrderNumber", "reference")
    )
    rows = cur.select("tenant_id", "purchaseNumber", F.explode(parse_nested("rows", BUY_ROW)).alias("r"))
    return rows.filter(F.col("r.productNumber").isNotNull())


def open_purchase_quantities(orders: DataFrame, marker: str = ECHO_MARKER) -> DataFrame:
    """Ordered, received and still open quantity per tenant and product over open purchase orders."""
    rows = open_purchase_rows(orders, marker)
    q, rq = _zero("r.purchaseDataPurchaseUnit.quantity"), _zero("r.purchaseDataPurchaseUnit.receivedQuantity")
    return rows.groupBy("tenant_id", F.col("r.productNumber").alias("productNumber")).agg(
        F.sum(q).alias("ordered"),
        F.sum(rq).alias("received"),
        F.sum(F.greatest(F.lit(0.0), q - rq)).alias("open"),
        F.count_distinct("purchaseNumber").alias("orders"),
    )


def supplier_lead_time_actuals(orders: DataFrame, agreements: DataFrame) -> DataFrame:
    """Actual days from order creation to row receipt per agreement, beside the promised lead time."""
    cur = current_purchase_orders(orders, ["createDate", "supplierAgreementNumber", "rows"]).withColumn("_created", parse_instant("createDate"))
    cur = cur.filter(F.col("_created").isNotNull() & F.col("supplierAgreementNumber").isNotNull())
    rows = cur.select("tenant_id", "supplierAgreementNumber", "_created", F.explode(parse_nested("rows", BUY_ROW)).alias("r"))
    rows = rows.withColumn("_received", parse_instant("r.statusChangeDate"))
    rows = rows.filter((F.col("r.rowStatus") == "Received") & F.col("_received").isNotNull())
    days = (F.unix_micros("_received") - F.unix_micros("_created")) / F.lit(86_400_000_000.0)
    stats = rows.groupBy("tenant_id", "supplierAgreementNumber").agg(
        F.count(F.lit(1)).alias("received_rows"), F.avg(days).alias("avg_days"), F.min(days).alias("min_days"), F.max(days).alias("max_days")
    )
    promised = map_suppliers(agreements).select("tenant_id", "supplierAgreementNumber", F.col("deliveryTime").alias("promised_days"))
    return stats.join(promised, ["tenant_id", "supplierAgreementNumber"], "left")


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Current sell orders and their value per tenant, month placed and status."""
    cur = current_customer_orders(orders, ["totalPrice"])
    return cur.groupBy("tenant_id", F.trunc(F.to_date("placed"), "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.col("totalPrice"), F.lit(0.0))).alias("value")
    )


def customer_values(orders: DataFrame) -> DataFrame:
    cur = current_customer_orders(orders, ["customerNumber", "totalPrice"]).filter(
        F.coalesce(F.col("status") != "Cancelled", F.lit(True)) & F.col("customerNumber").isNotNull()
    )
    return cur.groupBy("tenant_id", "customerNumber").agg(
        F.sum(F.coalesce(F.col("totalPrice"), F.lit(0.0))).alias("value"), F.count(F.lit(1)).alias("orders")
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest order value per tenant."""
    ranked = top_k(customer_values(orders), ["tenant_id"], [F.col("value").desc(), F.col("customerNumber").asc()], k, ["customerNumber"])
    return ranked.select("tenant_id", "rank", "customerNumber", "value", "orders")


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (HyperLogLog++) and exact orders per tenant and month."""
    cur = current_customer_orders(orders, ["customerNumber"]).filter(F.col("placed").isNotNull() & F.col("customerNumber").isNotNull())
    return cur.groupBy("tenant_id", F.trunc(F.to_date("placed"), "month").alias("month")).agg(
        F.approx_count_distinct("customerNumber", rsd).alias("customers"), F.count(F.lit(1)).alias("orders")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order value per tenant."""
    cur = current_customer_orders(orders, ["totalPrice"]).filter(F.col("totalPrice").isNotNull() & ~F.isnan("totalPrice"))
    q = F.percentile_approx("totalPrice", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("tenant_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def late_versions(orders: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Order versions that arrived after a version with a newer change time."""
    rows = distinct_copies(orders.select("tenant_id", "orderNumber", "changeDate", "_seq"))
    rows = rows.withColumn("_changed", parse_instant("changeDate")).filter(F.col("_changed").isNotNull())
    rows = earlier_max(rows, ["tenant_id", "orderNumber"], "_changed", "newer_change", width=width)
    return rows.filter(F.col("newer_change") > F.col("_changed")).select(
        "_seq", "tenant_id", "orderNumber", F.col("_changed").alias("changeDate"), "newer_change"
    )


def latest_landed_versions(orders: DataFrame) -> DataFrame:
    """Last arrived version of every order (null and blank keys included)."""
    needed = orders.select("tenant_id", "orderNumber", "orderStatus", "changeDate", "totalPrice", "_seq")
    cur = latest_versions(needed, ["tenant_id", "orderNumber"], count_versions=True)
    return cur.select("tenant_id", "orderNumber", "orderStatus", "changeDate", "totalPrice", "_seq", "versions")


def replayed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, extra copies and distinct keys per landed table and tenant."""
    parts = []
    for name, df in tables.items():
        key = F.struct(*SOURCE_KEYS[name])
        parts.append(
            df.groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_seq").alias("distinct_rows"), F.count_distinct(key).alias("keys"))
            .select(F.lit(name).alias("source"), "tenant_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "keys")
        )
    return reduce(DataFrame.unionByName, parts)


def product_quality_report(products: DataFrame) -> DataFrame:
    """Per tenant, distinct product records carrying each kind of bad value."""
    cost = F.col("cost")
    flags = {
        "bad_key": ~valid_key("productNumber"),
        "bad_date": parse_instant("createDate").isNull(),
        "bad_cost": cost.isNull() | F.isnan(cost) | (cost < 0) | (cost > MONEY_MAX),
        "unknown_flag": ~F.lower("enabled").isin(*KNOWN_FLAGS),
        "bad_stock": F.col("warehouse_stock").isNull() | ~readable_nested("warehouse_stock"),
        "long_name": F.length("productName") > 255,
    }
    # Copies are removed from the short flags, not from whole records.
    rows = distinct_copies(products.select("_seq", "tenant_id", *[flag.alias(name) for name, flag in flags.items()]))
    return rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(name).alias(name) for name in flags])


def unknown_products_in_orders(customer_orders: DataFrame, purchase_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Product numbers that order rows name but the product stream never sent, per tenant and side."""
    sell = current_customer_orders(customer_orders, ["order_rows"]).select(
        "tenant_id", F.col("orderNumber").alias("_order"), F.explode(parse_nested("order_rows", SELL_ROW)).alias("r")
    )
    sell = sell.filter(F.coalesce(F.col("r.supplyMode") != "Freight", F.lit(True))).select(
        "tenant_id", "_order", F.col("r.product.productNumber").alias("productNumber"), F.lit("sell").alias("source")
    )
    buy = current_purchase_orders(purchase_orders, ["rows"]).select(
        "tenant_id", F.col("purchaseNumber").alias("_order"), F.explode(parse_nested("rows", BUY_ROW)).alias("r")
    )
    buy = buy.select("tenant_id", "_order", F.col("r.productNumber").alias("productNumber"), F.lit("buy").alias("source"))
    known = products.select("tenant_id", "productNumber").filter(F.col("productNumber").isNotNull()).distinct()
    rows = sell.unionByName(buy).filter(F.col("productNumber").isNotNull()).join(known, ["tenant_id", "productNumber"], "left_anti")
    return rows.groupBy("tenant_id", "productNumber", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_order").alias("orders")
    )


def products_without_supplier(products: DataFrame, links: DataFrame, agreements: DataFrame, settings: DataFrame) -> DataFrame:
    """Enabled products with no active link to an agreement the sync maps."""
    mapped = map_products(products, settings).filter(F.col("status") == "enabled")
    cur = latest_versions(links.select("tenant_id", "productNumber", "supplierAgreementNumber", "_seq", "inactive"), ["tenant_id", "productNumber", "supplierAgreementNumber"])
    known = map_suppliers(agreements).select("tenant_id", "supplierAgreementNumber", F.lit(True).alias("_known"))
    cur = cur.join(known, ["tenant_id", "supplierAgreementNumber"], "left")
    covered = F.coalesce(~is_true_text("inactive") & F.col("_known"), F.lit(False))
    per_product = cur.groupBy("tenant_id", F.col("productNumber").alias("remoteId")).agg(
        F.count(F.lit(1)).alias("links"), F.bool_or(covered).alias("_covered")
    )
    joined = mapped.join(per_product, ["tenant_id", "remoteId"], "left")
    return joined.filter(~F.coalesce(F.col("_covered"), F.lit(False))).select(
        "tenant_id", "remoteId", "name", F.coalesce(F.col("links"), F.lit(0).cast("long")).alias("links")
    )


def product_cost_history(products: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Validity periods of each product's cost across landed versions."""
    rows = distinct_copies(products.select("tenant_id", "productNumber", "cost", "_extracted_at", "_seq").filter(valid_key("productNumber")))
    periods = change_periods(rows, ["tenant_id", "productNumber"], "cost", "_extracted_at", width=width)
    return periods.select(
        "tenant_id", "productNumber", "valid_from", "valid_to", "cost", F.col("valid_to").isNull().alias("is_current")
    )


def conform(df: DataFrame, declared: str) -> DataFrame:
    """Project landed data onto a declared schema.

    Columns whose names start or end with '_' are dropped; names match the
    declared fields ignoring case; declared fields the data lacks are added as
    null. A matched column of another type fails.
    """
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(declared)
    present = {f.name.lower(): f for f in df.schema.fields if not (f.name.startswith("_") or f.name.endswith("_"))}
    cols = []
    for field in schema.fields:
        have = present.get(field.name.lower())
        if have is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have.dataType != field.dataType:
            raise TypeError(f"column {have.name} is {have.dataType.simpleString()}, declared {field.dataType.simpleString()}")
        else:
            cols.append(F.col(f"`{have.name}`").alias(field.name))
    return df.select(*cols)


PRODUCT_FIELDS = (
    "tenant_id string, productNumber string, productName string, createDate string, cost double, enabled string, "
    "gtinNumberList string, manufacturerProductNumber string, warehouse_stock string"
)
"""Declared product fields the product sync reads."""


def quarantine_reasons(df: DataFrame, key: str, date: str, rows: str, source: str) -> DataFrame:
    reasons = F.array_compact(
        F.array(
            F.when(~valid_key(key), F.lit("bad_key")),
            F.when(parse_instant(date).isNull(), F.lit("bad_date")),
            F.when(F.col(rows).isNull() | ~readable_nested(rows), F.lit("bad_rows")),
        )
    )
    return distinct_copies(df.select(F.lit(source).alias("source"), "_seq", "tenant_id", reasons.alias("reasons")).filter(F.size("reasons") > 0))


def quarantine_invalid_source_rows(customer_orders: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Landed order rows the sync cannot use, with every reason."""
    return quarantine_reasons(customer_orders, "orderNumber", "orderDate", "order_rows", "customer_orders").unionByName(
        quarantine_reasons(purchase_orders, "purchaseNumber", "createDate", "rows", "purchase_orders")
    )


# Jobs over a folder of landed tables.


def _t(spark, root, name):
    return read_landed(spark, root, name)


def daily_product_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_product_demand(_t(spark, root, "customer_orders"))


def open_purchase_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    return open_purchase_quantities(_t(spark, root, "purchase_orders"))


def supplier_lead_time_actuals_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_lead_time_actuals(_t(spark, root, "purchase_orders"), _t(spark, root, "supplier_agreements"))


def order_status_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_mix(_t(spark, root, "customer_orders"))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_t(spark, root, "customer_orders"))


def approx_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers(_t(spark, root, "customer_orders"))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_value_quantiles(_t(spark, root, "customer_orders"))


def late_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return late_versions(_t(spark, root, "customer_orders"))


def latest_landed_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_landed_versions(_t(spark, root, "customer_orders"))


def replayed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return replayed_rows({name: _t(spark, root, name) for name in SOURCE_KEYS})


def product_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return product_quality_report(_t(spark, root, "products"))


def unknown_products_in_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_products_in_orders(_t(spark, root, "customer_orders"), _t(spark, root, "purchase_orders"), _t(spark, root, "products"))


def products_without_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    return products_without_supplier(
        _t(spark, root, "products"), _t(spark, root, "product_supplier_agreements"), _t(spark, root, "supplier_agreements"), _t(spark, root, "tenant_settings")
    )


def product_cost_history_job(spark: SparkSession, root: str) -> DataFrame:
    return product_cost_history(_t(spark, root, "products"))


def conform_landed_products_job(spark: SparkSession, root: str) -> DataFrame:
    from invsync.sources.landed import table_path, use_utc

    use_utc(spark)
    return conform(spark.read.parquet(table_path(root, "products")), PRODUCT_FIELDS)


def quarantine_invalid_source_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_invalid_source_rows(_t(spark, root, "customer_orders"), _t(spark, root, "purchase_orders"))


def warehouse_stock_totals(feed: DataFrame) -> DataFrame:
    """Current available and blocked stock per tenant and warehouse."""
    from invsync.streaming.jobs import current_stock

    cur = current_stock(feed)
    return cur.groupBy("tenant_id", "warehouse").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("availableBalanceNow").alias("available"),
        F.sum("blockedBalance").alias("blocked"),
        F.count_if(F.col("availableBalanceNow") < 0).alias("negative"),
    )


def stock_vs_availability_drift(products: DataFrame, settings: DataFrame, feed: DataFrame) -> DataFrame:
    """Products whose stock level sent to the target differs from the availability feed."""
    from invsync.streaming.jobs import current_stock

    stock = map_products(products, settings).select("tenant_id", "remoteId", F.col("stockLevel").alias("stock"))
    wh = tenant_settings(settings).select("tenant_id", F.col("warehouses").alias("_wh"))
    cur = current_stock(feed).join(wh, "tenant_id", "left")
    allowed = F.coalesce(F.size("_wh") == 0, F.lit(True)) | F.coalesce(F.array_contains("_wh", F.col("warehouse")), F.lit(False))
    per_product = cur.filter(allowed).groupBy("tenant_id", F.col("productNumber").alias("remoteId")).agg(
        F.greatest(F.sum(F.coalesce(trunc_long("availableBalanceNow"), F.lit(0).cast("long"))), F.lit(0).cast("long")).alias("feed")
    )
    both = stock.join(per_product, ["tenant_id", "remoteId"])
    return both.filter(F.col("stock") != F.col("feed")).select(
        "tenant_id", "remoteId", "stock", "feed", (F.col("feed") - F.col("stock")).alias("diff")
    )


def warehouse_stock_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_stock_totals(_t(spark, root, "product_availability"))


def stock_vs_availability_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_vs_availability_drift(_t(spark, root, "products"), _t(spark, root, "tenant_settings"), _t(spark, root, "product_availability"))


# DuckDB statements of the reports, used by the tests as independent checks.
CURRENT_ORDERS_SQL = r"""
SELECT *, regexp_replace(orderStatus, '^\s+|\s+$', '', 'g') AS st,
       CASE WHEN year(TRY_CAST(orderDate AS TIMESTAMPTZ)) BETWEEN 1678 AND 2261 THEN TRY_CAST(orderDate AS TIMESTAMPTZ) END AS placed
FROM customer_orders
WHERE orderNumber IS NOT NULL AND orderNumber NOT IN ('', 'nan')
QUALIFY row_number() OVER (PARTITION BY tenant_id, orderNumber ORDER BY _seq DESC) = 1
"""

ORDER_STATUS_MIX_SQL = (
    "WITH cur AS (" + CURRENT_ORDERS_SQL + r""")
SELECT tenant_id, CAST(date_trunc('month', placed) AS DATE) AS month, st AS status,
       count(*) AS orders, sum(coalesce(totalPrice, 0)) AS value
FROM cur GROUP BY ALL"""
)

TOP_CUSTOMERS_SQL = (
    "WITH cur AS (" + CURRENT_ORDERS_SQL + r"""),
v AS (
  SELECT tenant_id, customerNumber, sum(coalesce(totalPrice, 0)) AS value, count(*) AS orders
  FROM cur WHERE st IS DISTINCT FROM 'Cancelled' AND customerNumber IS NOT NULL GROUP BY ALL
)
SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY value DESC, customerNumber ASC) AS INTEGER) AS rank,
       customerNumber, value, orders
FROM v QUALIFY rank <= 10"""
)

LATE_VERSIONS_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (_seq) *,
         CASE WHEN year(TRY_CAST(changeDate AS TIMESTAMPTZ)) BETWEEN 1678 AND 2261 THEN TRY_CAST(changeDate AS TIMESTAMPTZ) END AS changed
  FROM customer_orders
), w AS (
  SELECT _seq, tenant_id, orderNumber, changed,
         max(changed) OVER (PARTITION BY tenant_id, orderNumber ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_change
  FROM d WHERE changed IS NOT NULL
)
SELECT _seq, tenant_id, orderNumber, changed AS changeDate, newer_change FROM w WHERE newer_change > changed
"""

LATEST_LANDED_VERSIONS_SQL = r"""
SELECT tenant_id, orderNumber, orderStatus, changeDate, totalPrice, _seq,
       count(DISTINCT _seq) OVER (PARTITION BY tenant_id, orderNumber) AS versions
FROM customer_orders
QUALIFY row_number() OVER (PARTITION BY tenant_id, orderNumber ORDER BY _seq DESC) = 1
"""

REPLAYED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, tenant_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} d WHERE d.tenant_id = t.tenant_id)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} d WHERE d.tenant_id = t.tenant_id)) AS extra_copies,
       count(DISTINCT struct_pack({', '.join(keys)})) AS keys
FROM {name} t GROUP BY tenant_id"""
    for name, keys in SOURCE_KEYS.items()
)

PRODUCT_COST_HISTORY_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (_seq) tenant_id, productNumber, _seq, _extracted_at, cost FROM products
  WHERE productNumber IS NOT NULL AND productNumber NOT IN ('', 'nan')
), s AS (
  SELECT *, lag(cost) OVER (PARTITION BY tenant_id, productNumber ORDER BY _seq) AS prev,
         row_number() OVER (PARTITION BY tenant_id, productNumber ORDER BY _seq) AS rn
  FROM d
), p AS (
  SELECT * FROM s
  WHERE rn = 1 OR cost IS DISTINCT FROM prev
)
SELECT tenant_id, productNumber, _extracted_at AS valid_from,
       lead(_extracted_at) OVER (PARTITION BY tenant_id, productNumber ORDER BY _seq) AS valid_to,
       cost, lead(_extracted_at) OVER (PARTITION BY tenant_id, productNumber ORDER BY _seq) IS NULL AS is_current
FROM p
"""


def _reports_sql() -> dict[str, str]:
    from invsync.plans.sql_parts import current, field, instant, json_objects, not_echo, num, readable, stripped, trunc_long, valid_key

    cur_orders = f"SELECT *, {stripped('orderStatus')} AS st, {instant('orderDate')} AS placed FROM ({current('customer_orders', 'orderNumber')}) c"
    cur_pos = f"SELECT *, {stripped('status')} AS st FROM ({current('purchase_orders', 'purchaseNumber')}) c"
    out = {}
    out["daily_product_demand"] = f"""
WITH cur AS ({cur_orders}),
o AS (SELECT tenant_id, orderNumber, placed, {json_objects('order_rows')} AS objs FROM cur
      WHERE placed IS NOT NULL AND st IS DISTINCT FROM 'Cancelled'),
r AS (SELECT tenant_id, orderNumber, placed, unnest(objs) AS e FROM o)
SELECT tenant_id, json_extract_string(e, '$.product.productNumber') AS productNumber, CAST(placed AS DATE) AS day,
       sum(coalesce({num('e', 'salesData.quantity')}, 0)) AS quantity,
       sum(coalesce({num('e', 'salesData.quantity')}, 0) * coalesce({num('e', 'salesData.unitPrice')}, 0)) AS value,
       count(DISTINCT orderNumber) AS orders
FROM r WHERE {field('e', 'supplyMode')} IS DISTINCT FROM 'Freight' AND json_extract_string(e, '$.product.productNumber') IS NOT NULL
GROUP BY ALL"""
    q = num("e", "purchaseDataPurchaseUnit.quantity")
    rq = num("e", "purchaseDataPurchaseUnit.receivedQuantity")
    out["open_purchase_quantities"] = f"""
WITH cur AS ({cur_pos}),
o AS (SELECT tenant_id, purchaseNumber, {json_objects('rows')} AS objs FROM cur
      WHERE st IN ('Ordered', 'PartiallyReceived') AND {not_echo('externalOrderNumber', 'reference')}),
r AS (SELECT tenant_id, purchaseNumber, unnest(objs) AS e FROM o)
SELECT tenant_id, {field('e', 'productNumber')} AS productNumber,
       sum(coalesce({q}, 0)) AS ordered, sum(coalesce({rq}, 0)) AS received,
       sum(greatest(0, coalesce({q}, 0) - coalesce({rq}, 0))) AS open, count(DISTINCT purchaseNumber) AS orders
FROM r WHERE {field('e', 'productNumber')} IS NOT NULL GROUP BY ALL"""
    out["supplier_lead_time_actuals"] = f"""
WITH cur AS ({cur_pos}),
o AS (SELECT tenant_id, supplierAgreementNumber, {instant('createDate')} AS created, {json_objects('rows')} AS objs FROM cur
      WHERE {instant('createDate')} IS NOT NULL AND supplierAgreementNumber IS NOT NULL),
r AS (SELECT tenant_id, supplierAgreementNumber, created, unnest(objs) AS e FROM o),
d AS (SELECT tenant_id, supplierAgreementNumber,
             (epoch_us({instant(field('e', 'statusChangeDate'))}) - epoch_us(created)) / 86400000000.0 AS days
      FROM r WHERE {field('e', 'rowStatus')} = 'Received' AND {instant(field('e', 'statusChangeDate'))} IS NOT NULL),
a AS (SELECT tenant_id, supplierAgreementNumber, count(*) AS received_rows, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
      FROM d GROUP BY ALL),
sup AS ({MAP_SUPPLIERS_SQL})
SELECT a.*, sup.deliveryTime AS promised_days FROM a
LEFT JOIN sup ON sup.tenant_id = a.tenant_id AND sup.remoteId = CAST(a.supplierAgreementNumber AS VARCHAR)"""
    out["unknown_products_in_orders"] = f"""
WITH so AS ({cur_orders}), po AS ({cur_pos}),
rows AS (
  SELECT tenant_id, orderNumber AS o, json_extract_string(e, '$.product.productNumber') AS productNumber, 'sell' AS source
  FROM (SELECT tenant_id, orderNumber, unnest({json_objects('order_rows')}) AS e FROM so)
  WHERE {field('e', 'supplyMode')} IS DISTINCT FROM 'Freight'
  UNION ALL
  SELECT tenant_id, purchaseNumber, {field('e', 'productNumber')}, 'buy'
  FROM (SELECT tenant_id, purchaseNumber, unnest({json_objects('rows')}) AS e FROM po)
)
SELECT tenant_id, productNumber, source, count(*) AS rows, count(DISTINCT o) AS orders FROM rows r
WHERE productNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.tenant_id = r.tenant_id AND p.productNumber = r.productNumber)
GROUP BY ALL"""
    out["product_quality_report"] = f"""
SELECT tenant_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT {valid_key('productNumber')}) AS bad_key,
       count(*) FILTER (WHERE {instant('createDate')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE cost IS NULL OR isnan(cost) OR cost < 0 OR cost > 9999999.99) AS bad_cost,
       count(*) FILTER (WHERE lower(enabled) NOT IN ('true', '1', 'yes', 'false', '0', 'no')) AS unknown_flag,
       count(*) FILTER (WHERE warehouse_stock IS NULL OR NOT {readable('warehouse_stock')}) AS bad_stock,
       count(*) FILTER (WHERE length(productName) > 255) AS long_name
FROM (SELECT DISTINCT ON (_seq) * FROM products) GROUP BY tenant_id"""
    def reasons(table, key, date, rows):
        return f"""SELECT '{table}' AS source, _seq, tenant_id,
       list_filter([CASE WHEN NOT {valid_key(key)} THEN 'bad_key' END,
                    CASE WHEN {instant(date)} IS NULL THEN 'bad_date' END,
                    CASE WHEN {rows} IS NULL OR NOT {readable(rows)} THEN 'bad_rows' END], lambda x: x IS NOT NULL) AS reasons
FROM (SELECT DISTINCT ON (_seq) * FROM {table})"""
    out["quarantine_invalid_source_rows"] = f"""
SELECT * FROM ({reasons('customer_orders', 'orderNumber', 'orderDate', 'order_rows')}
               UNION ALL {reasons('purchase_orders', 'purchaseNumber', 'createDate', 'rows')}) WHERE len(reasons) > 0"""
    stock = f"""SELECT * FROM (SELECT *, {instant('changeDate')} AS changed FROM product_availability)
WHERE productNumber IS NOT NULL AND warehouse IS NOT NULL AND changed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, productNumber, warehouse ORDER BY changed DESC, _seq DESC) = 1"""
    out["warehouse_stock_totals"] = f"""
SELECT tenant_id, warehouse, count(DISTINCT productNumber) AS products, sum(availableBalanceNow) AS available,
       sum(blockedBalance) AS blocked, count(*) FILTER (WHERE availableBalanceNow < 0) AS negative
FROM ({stock}) GROUP BY ALL"""
    out["stock_vs_availability_drift"] = f"""
WITH m AS ({MAP_PRODUCTS_SQL}),
ts AS (
  SELECT tenant_id, list_filter(list_transform(string_split(coalesce(warehouse_codes, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS wh
  FROM tenant_settings QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY updated_at DESC, flow_id ASC) = 1
),
f AS (
  SELECT s.tenant_id, s.productNumber, greatest(sum(coalesce({trunc_long('s.availableBalanceNow')}, 0)), 0) AS feed
  FROM ({stock}) s LEFT JOIN ts USING (tenant_id)
  WHERE len(coalesce(ts.wh, [])) = 0 OR list_contains(ts.wh, s.warehouse)
  GROUP BY ALL
)
SELECT m.tenant_id, m.remoteId, m.stockLevel AS stock, f.feed, f.feed - m.stockLevel AS diff
FROM m JOIN f ON f.tenant_id = m.tenant_id AND f.productNumber = m.remoteId WHERE f.feed <> m.stockLevel"""
    out["products_without_supplier"] = f"""
WITH m AS ({MAP_PRODUCTS_SQL}),
l AS (SELECT * FROM product_supplier_agreements
      QUALIFY row_number() OVER (PARTITION BY tenant_id, productNumber, supplierAgreementNumber ORDER BY _seq DESC) = 1),
sup AS ({MAP_SUPPLIERS_SQL}),
c AS (
  SELECT l.tenant_id, l.productNumber, count(*) AS links,
         bool_or(lower(coalesce(l.inactive, '')) <> 'true' AND sup.remoteId IS NOT NULL) AS covered
  FROM l LEFT JOIN sup ON sup.tenant_id = l.tenant_id AND sup.remoteId = CAST(l.supplierAgreementNumber AS VARCHAR)
  GROUP BY ALL
)
SELECT m.tenant_id, m.remoteId, m.name, coalesce(c.links, 0) AS links
FROM m LEFT JOIN c ON c.tenant_id = m.tenant_id AND c.productNumber = m.remoteId
WHERE m.status = 'enabled' AND NOT coalesce(c.covered, false)"""
    return out



_REPORT_SQL = _reports_sql()
# DuckDB statements of the reports above, one per job.
DAILY_PRODUCT_DEMAND_SQL = _REPORT_SQL["daily_product_demand"]
OPEN_PURCHASE_QUANTITIES_SQL = _REPORT_SQL["open_purchase_quantities"]
SUPPLIER_LEAD_TIME_ACTUALS_SQL = _REPORT_SQL["supplier_lead_time_actuals"]
UNKNOWN_PRODUCTS_IN_ORDERS_SQL = _REPORT_SQL["unknown_products_in_orders"]
PRODUCT_QUALITY_REPORT_SQL = _REPORT_SQL["product_quality_report"]
QUARANTINE_INVALID_SOURCE_ROWS_SQL = _REPORT_SQL["quarantine_invalid_source_rows"]
WAREHOUSE_STOCK_TOTALS_SQL = _REPORT_SQL["warehouse_stock_totals"]
STOCK_VS_AVAILABILITY_DRIFT_SQL = _REPORT_SQL["stock_vs_availability_drift"]
PRODUCTS_WITHOUT_SUPPLIER_SQL = _REPORT_SQL["products_without_supplier"]
