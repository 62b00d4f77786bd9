"""Approximate reports within their error bounds, the declared product schema, and line payloads."""

import json
import os

import pytest
from pyspark.sql import functions as F

from invsync.plans import reports
from invsync.sources.landed import read_landed
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r["tenant_id"], r["month"].isoformat()): (r["customers"], r["orders"]) for r in reports.approx_distinct_customers_job(spark, root).collect()}
    exact = duck(root, "WITH cur AS (" + reports.CURRENT_ORDERS_SQL + """)
        SELECT tenant_id, CAST(CAST(date_trunc('month', placed) AS DATE) AS VARCHAR) AS month,
               count(DISTINCT customerNumber) AS customers, count(*) AS orders
        FROM cur WHERE placed IS NOT NULL AND customerNumber IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        customers, orders = got[(r.tenant_id, r.month)]
        assert orders == r.orders
        assert abs(customers - r.customers) <= 0.05 * r.customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    values = duck(root, "WITH cur AS (" + reports.CURRENT_ORDERS_SQL + ") SELECT tenant_id, totalPrice FROM cur WHERE totalPrice IS NOT NULL AND NOT isnan(totalPrice)")
    for r in reports.approx_order_value_quantiles_job(spark, root).collect():
        xs = sorted(values[values.tenant_id == r["tenant_id"]].totalPrice)
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, v)


def test_conform_keeps_rows_and_rejects_contradicting_types(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    conformed = reports.conform_landed_products_job(spark, root)
    landed = read_landed(spark, root, "products")
    assert conformed.count() == landed.count()
    assert conformed.columns == ["tenant_id", "productNumber", "productName", "createDate", "cost", "enabled", "gtinNumberList", "manufacturerProductNumber", "warehouse_stock"]
    # Made-up landing with a technical column, a different name case, a missing field and a numeric flag.
    odd = spark.createDataFrame([("t1", "P1", 3, "x", 1.5)], "tenant_id string, PRODUCTNUMBER string, enabled int, _tech string, cost double")
    with pytest.raises(TypeError):
        reports.conform(odd, reports.PRODUCT_FIELDS)
    ok = reports.conform(odd.drop("enabled"), reports.PRODUCT_FIELDS).first()
    assert ok["productNumber"] == "P1" and ok["productName"] is None and ok["cost"] == 1.5
