"""Requests made from raw pages, against statements over the records that were landed, and a made-up page."""

import json

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from invsync.plans import outbox_sql, sync
from invsync.schemas import LANDED
from invsync.sources.landed import read_landed
from tests.compare import duck

ENTITY_SQL = {
    "products": outbox_sql.OUTBOX_PRODUCTS_SQL,
    "supplierProducts": outbox_sql.OUTBOX_SUPPLIER_PRODUCTS_SQL,
    "sellOrders": outbox_sql.OUTBOX_SELL_ORDERS_SQL,
    "buyOrders": outbox_sql.OUTBOX_BUY_ORDERS_SQL,
    "buyOrderLines": outbox_sql.OUTBOX_BUY_ORDER_LINES_SQL,
    "receiptLines": outbox_sql.OUTBOX_RECEIPT_LINES_SQL,
}


def parsed(payload):
    """The attributes of a payload without null ones, as comparable text."""
    if not isinstance(payload, str):
        return ""
    attributes = json.loads(payload)["data"]["attributes"]
    return json.dumps({name: value for name, value in attributes.items() if value is not None}, sort_keys=True)


def as_rows(rows):
    return sorted((r["tenant_id"], r["remoteId"], r["action"], r["method"], r["uri"], parsed(r["payload"])) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_equal_statements_over_the_landed_records(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    tables = [read_landed(spark, root, name) for name in ("api_pages", "tenant_settings", "sync_snapshot")]
    ready, withheld = sync.requests_from_pages(spark, *tables, str(tmp_path / "run"))
    found = ready.toPandas()
    assert found["errors"].map(len).sum() == 0 and (withheld.select(F.min(F.size("errors"))).first()[0] or 1) > 0
    landed = tmp_path / "tables"
    landed.mkdir()
    for name in ("products", "product_supplier_agreements", "customer_orders", "purchase_orders"):
        records = spark.read.parquet(f"{tmp_path}/run/landed/{name}.parquet")
        assert records.count() > 0
        parquet.write_table(records.toArrow(), landed / f"{name}.parquet")
    for name, table in zip(("tenant_settings", "sync_snapshot"), tables[1:]):
        parquet.write_table(table.toArrow(), landed / f"{name}.parquet")
    for entity, sql in ENTITY_SQL.items():
        expected = duck(str(landed), sql).to_dict("records")
        assert as_rows(found[found.entity == entity].to_dict("records")) == as_rows(expected), entity


def made_up_pages(spark):
    """One order of two lines, listed and fetched in detail twice, and a product without a name. All made up."""
    order = {"orderNumber": "77", "orderStatus": "Processing", "orderDate": "2025-05-01T10:00:00+02:00", "totalPrice": 30, "changeDate": "2025-05-01T10:00:00+02:00"}
    line = {"position": 10, "product": {"productNumber": "P1"}, "salesData": {"quantity": 2, "unitPrice": 5.5}}
    old, new = {"orderRows": [line]}, {"orderRows": [line, line | {"position": 20, "salesData": {"quantity": 1, "unitPrice": 19}}]}
    product = {"productNumber": "P2", "productName": "Lamp", "enabled": True, "cost": 3, "warehouse": "MAIN", "availableBalance": 4, "gtinNumberList": "123"}
    rows = [
        (1, "customer_orders", "{}", 1, 200, json.dumps([order])), (2, "customer_order_detail", '{"orderNumber":"77"}', 1, 200, json.dumps(old)),
        (3, "customer_order_detail", '{"orderNumber": "77"}', 1, 200, json.dumps(new)), (4, "customer_order_detail", '{"orderNumber":"77"}', 1, 500, "<html>"),
        (5, "products", "{}", 1, 200, json.dumps([product, product | {"warehouse": "NORTH", "availableBalance": 3}])),
    ]
    pages = spark.createDataFrame([(n, "t1", stream, context, page, status, body) for n, stream, context, page, status, body in rows], "request_id long, tenant_id string, stream string, context string, page int, status int, body string")
    return pages.withColumn("fetched_at", F.lit("2025-06-01").cast("timestamp"))


def test_an_order_page_becomes_a_request_with_its_lines(spark, tmp_path):
    settings = spark.createDataFrame([], LANDED["tenant_settings"])
    known = [(5, "t1", "products", "P1")]
    snapshot = spark.createDataFrame(known, "target_id long, tenant_id string, entity string, remoteId string")
    for field in spark.createDataFrame([], LANDED["sync_snapshot"]).schema.fields:
        if field.name not in snapshot.columns:
            snapshot = snapshot.withColumn(field.name, F.lit(None).cast(field.dataType))
    ready, withheld = sync.requests_from_pages(spark, made_up_pages(spark), settings, snapshot, str(tmp_path / "run"))
    bodies = {row.entity: json.loads(row.payload)["data"]["attributes"] for row in ready.collect()}
    assert withheld.count() == 0 and sorted(bodies) == ["products", "sellOrders"]
    assert bodies["sellOrders"]["orderLines"] == [{"quantity": 2, "subtotalValue": 11.0, "productId": 5}, {"quantity": 1, "subtotalValue": 19.0, "productId": 5}]
    assert (bodies["products"]["stockLevel"], bodies["products"]["status"], bodies["products"]["eanCode"]) == (7, "enabled", "123")
