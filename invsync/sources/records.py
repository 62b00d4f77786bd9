"""Whole landed records read from raw pages.

Each listed item and detail response is parsed once, with every field that the
landed table of its stream declares, so the mappings of landed tables read
these records unchanged. A field that the page lacks is null; true and false
become text where the landed column is text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.functions.nested import _JSON_OPTS
from invsync.sources.commerce import folded_products, listed_links, listed_orders, listed_purchases
from invsync.sources.landed import schema_of, table_path
from invsync.sources.pages import context_value


def _item_schema(name: str, *more: str) -> str:
    """All declared fields of a landed table as text, which also keeps nested values as JSON."""
    fields = [field.name for field in schema_of(name) if not field.name.startswith("_") and field.name != "tenant_id"]
    return f"struct<{', '.join([f'{field}:string' for field in fields] + list(more))}>"


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    return text.try_cast("double").try_cast("bigint") if kind == "bigint" else text.try_cast(kind)


def _as_landed(rows: DataFrame, name: str, field: Mapping[str, Column], item: str, detail: str | None = None) -> DataFrame:
    """``rows`` with the columns of a landed table: those given in ``field``, the others from the item.

    A detail response's field counts before the item's unless it is null or
    blank. Every record is its key's only version.
    """
    columns = []
    for column in schema_of(name):
        if column.name in field:
            value = field[column.name]
        elif column.name == "_seq":
            value = F.lit(0)
        elif column.name == "_extracted_at":
            value = F.lit(None)
        else:
            value = F.col(f"{item}.{column.name}")
            if detail:
                own = F.col(f"{detail}.{column.name}")
                value = F.when(own.isNotNull() & (own != ""), own).otherwise(value)
            value = _typed(value, column.dataType.simpleString())
        columns.append(value.cast(column.dataType).alias(column.name))
    return rows.select(*columns)


def product_records(pages: DataFrame) -> DataFrame:
    """Products from list pages, with their stock rows as JSON text."""
    schema = _item_schema("products", "warehouse:string", "availableBalance:string", "productGroupsAndCategories:struct<companyGroup:string, financialCategory:string>")
    groups = {name: F.col(f"p.productGroupsAndCategories.{name}") for name in ("companyGroup", "financialCategory")}
    given = {"tenant_id": F.col("tenant_id"), "productNumber": F.col("productNumber"), "warehouse_stock": F.to_json("warehouse_stock"), **groups}
    return _as_landed(folded_products(pages, schema), "products", given, "p")


def link_records(pages: DataFrame) -> DataFrame:
    """Product-agreement links from the bulk list or from per-product pages."""
    given = {name: F.col(name) for name in ("tenant_id", "productNumber", "supplierAgreementNumber")}
    return _as_landed(listed_links(pages, _item_schema("product_supplier_agreements")), "product_supplier_agreements", given, "l")


def customer_order_records(pages: DataFrame) -> DataFrame:
    """Listed customer orders with the rows of their latest detail response; ``[]`` without a list of rows."""
    detail = pages.filter((F.col("stream") == "customer_order_detail") & (F.col("status") == 200))
    rows = F.get_json_object("body", "$.orderRows")
    detail = detail.groupBy("tenant_id", context_value("orderNumber").alias("orderNumber")).agg(
        F.max_by(F.struct(rows.alias("rows")), F.struct("fetched_at", "request_id")).alias("d")
    )
    orders = listed_orders(pages, _item_schema("customer_orders")).join(detail, ["tenant_id", "orderNumber"], "left")
    is_list = F.from_json("d.rows", "array<string>", _JSON_OPTS).isNotNull()
    given = {"tenant_id": F.col("tenant_id"), "orderNumber": F.col("orderNumber"), "order_rows": F.when(is_list, F.col("d.rows")).otherwise("[]")}
    return _as_landed(orders, "customer_orders", given, "o")


def purchase_order_records(pages: DataFrame, settings: DataFrame) -> DataFrame:
    """Listed purchase orders of allowed warehouses, merged with their latest detail response."""
    header = _item_schema("purchase_orders", "supplier:struct<supplierNumber:string, name:string>")
    orders = listed_purchases(pages, settings, _item_schema("purchase_orders"), f"struct<header:{header}, rows:string>")
    is_list = F.from_json("d.rows", "array<string>", _JSON_OPTS).isNotNull()
    given = {
        "tenant_id": F.col("tenant_id"),
        "purchaseNumber": F.col("purchaseNumber"),
        "isOpen": F.coalesce(F.col("o.isOpen").try_cast("boolean"), F.lit(True)),
        "isReceived": F.coalesce(F.col("o.isReceived").try_cast("boolean"), F.lit(False)),
        "supplierNumber": F.col("d.header.supplier.supplierNumber"),
        "supplierName": F.col("d.header.supplier.name"),
        "rows": F.when(is_list, F.col("d.rows")).otherwise("[]"),
    }
    return _as_landed(orders, "purchase_orders", given, "o", "d.header")


def land_records(spark: SparkSession, pages: DataFrame, settings: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the four streams as landed tables below the new folder ``folder``; returns them as written."""
    streams = {
        "products": product_records(pages),
        "product_supplier_agreements": link_records(pages),
        "customer_orders": customer_order_records(pages),
        "purchase_orders": purchase_order_records(pages, settings),
    }
    for name, records in streams.items():
        records.write.parquet(table_path(folder, name))
    return {name: spark.read.schema(schema_of(name)).parquet(table_path(folder, name)) for name in streams}
