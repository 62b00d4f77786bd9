"""Parts, stock-outs, order line changes and bookmarks on made-up rows, and against plain loops on landed tables."""

import datetime as dt
import json

import pytest
from invsync.plans.forecast import demand_forecast_job
from invsync.plans.order_changes import sell_order_line_changes, sell_order_line_changes_job
from invsync.plans.replenishment import incoming_quantities, part_requirements, part_requirements_job, stockout_risk, stockout_risk_job
from invsync.schemas import LANDED
from invsync.sources.landed import read_landed


def landed(spark, table, rows):
    columns = [part.strip().split(" ")[0] for part in LANDED[table].split(",")]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], LANDED[table])


def plain_requirements(links, own):
    """Totals by recursion over links ``{(tenant, composed, part): quantity}``."""
    below = {}
    for tenant, composed, part in links:
        below.setdefault((tenant, composed), set()).add((tenant, part))

    def reached(start):
        found, waiting = set(), [start]
        while waiting:
            for part in below.get(waiting.pop(), ()):
                if part not in found:
                    found.add(part)
                    waiting.append(part)
        return found

    closed = {node: reached(node) for node in below}
    kept = {k: q for k, q in links.items() if k[1] != k[2] and (k[0], k[1]) not in closed.get((k[0], k[2]), ())}
    above = {}
    for (tenant, composed, part), quantity in kept.items():
        above.setdefault((tenant, part), []).append(((tenant, composed), quantity))

    def derived(node):
        return sum((own.get(c, 0.0) + derived(c)) * q for c, q in above.get(node, ()))

    return {node: (own.get(node, 0.0), derived(node)) for node in above}


def test_parts_of_parts_add_up_and_cycles_are_ignored(spark):
    links = {("car", "wheel"): 4.0, ("wheel", "bolt"): 5.0, ("car", "bolt"): 2.0, ("bolt", "bolt"): 9.0, ("x", "y"): 1.0, ("y", "z"): 1.0, ("z", "x"): 1.0, ("z", "bolt"): 3.0, ("car", "air"): float("nan")}
    rows = [{"tenant_id": "t", "composedProductNumber": c, "partProductNumber": p, "partQuantity": q, "_seq": n} for n, ((c, p), q) in enumerate(links.items(), 10)]
    rows.append(rows[0] | {"partQuantity": 100.0, "_seq": 1})
    demand = spark.createDataFrame([("t", "car", 10.0), ("t", "wheel", 1.0), ("t", "z", 2.0), ("u", "car", 5.0)], "tenant_id string, productNumber string, quantity double")
    found = {r.productNumber: (r.own, r.derived, r.total) for r in part_requirements(landed(spark, "product_compositions", rows), demand).collect()}
    assert found == {"wheel": (1.0, 40.0, 41.0), "bolt": (0.0, 41 * 5 + 20 + 6.0, 231.0)}
    nothing = part_requirements(landed(spark, "product_compositions", []), demand)
    assert nothing.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_equal_a_plain_recursion(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    latest = {}
    for r in read_landed(spark, root, "product_compositions").orderBy("_seq").collect():
        latest[r.tenant_id, r.composedProductNumber, r.partProductNumber] = r.partQuantity
    links = {k: q for k, q in latest.items() if not {k[1], k[2]} & {None, "", "nan"} and q is not None and 0 < q < float("inf")}
    own = {}
    for r in demand_forecast_job(spark, root).collect():
        own[r.tenant_id, r.productNumber] = own.get((r.tenant_id, r.productNumber), 0.0) + r.forecast
    found = {(r.tenant_id, r.productNumber): (r.own, r.derived) for r in part_requirements_job(spark, root).collect()}
    expected = plain_requirements(links, own)
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_products_that_run_out_before_new_ones_arrive(spark, data_dir):
    products = spark.createDataFrame([("t", "a_1", "enabled", 3), ("t", "b", "enabled", 30), ("t", "c", "disabled", 0), ("t", "d", "enabled", 0)], "tenant_id string, remoteId string, status string, stockLevel long")
    suppliers = spark.createDataFrame([("t", "a_1_7", 14), ("t", "a_1_8", 21), ("t", "b_7", 14), ("t", "c_7", 14), ("t", "d_7", None)], "tenant_id string, remoteId string, deliveryTime long")
    weekly = spark.createDataFrame([("t", p, 10.0) for p in ("a_1", "b", "c", "d")], "tenant_id string, productNumber string, quantity double")
    bought = [(2, 1, 10), (2, None, 4), (0, 0, 9), (1, 5, 9)]
    rows = [{"productNumber": "a_1", "purchaseDataPurchaseUnit": {"quantity": q, "receivedQuantity": r}, "purchaseDataProductUnit": {"quantity": n}} for q, r, n in bought]
    orders = landed(spark, "purchase_orders", [{"tenant_id": "t", "purchaseNumber": "1", "status": "Ordered", "rows": json.dumps(rows), "_seq": 1}])
    found = [tuple(r) for r in stockout_risk(products, suppliers, weekly, incoming_quantities(orders)).collect()]
    assert found == [("t", "a_1", 3, 9.0, 14, 20.0, 8.0)]
    assert stockout_risk_job(spark, f"{data_dir}/sf0.01").filter("shortage <= 0").count() == 0


def line(position, product="p", quantity=1.0, price=2.0, **more):
    return {"position": position, "product": {"productNumber": product}, "salesData": {"quantity": quantity, "unitPrice": price}} | more


def test_changes_between_versions_of_an_order(spark):
    def version(seq, rows, total=5.0, order="1"):
        text = rows if rows is None or isinstance(rows, str) else json.dumps(rows)
        return {"tenant_id": "t", "orderNumber": order, "orderDate": "2025-01-01T00:00:00Z", "totalPrice": total, "order_rows": text, "_seq": seq}

    versions = [
        version(1, [line(1), line(2), line(2, "ignored"), line(9, supplyMode="Freight")]),
        version(2, [line(7)], order="2"),
        version(3, "{broken"),
        version(4, [line(1, quantity=1.5), line(2), line(None)]),
        version(6, [], total=6.0),
    ]
    orders = landed(spark, "customer_orders", [*versions, versions[3]])
    for width in (1, 1000):
        found = sorted(tuple(r)[2:] for r in sell_order_line_changes(orders, width).collect())
        assert found == [
            (4, 0, "added", None, "p", None, 1.0, None, 2.0, True),
            (4, 1, "changed", "p", "p", 1.0, 1.5, 2.0, 2.0, True),
            (6, 0, "removed", "p", None, 1.0, None, 2.0, None, False),
            (6, 1, "removed", "p", None, 1.5, None, 2.0, None, False),
            (6, 2, "removed", "p", None, 1.0, None, 2.0, None, False),
        ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_changes_have_one_row_for_each_version_and_position(spark, data_dir, folder):
    found = sell_order_line_changes_job(spark, f"{data_dir}/{folder}")
    assert found.count() == found.select("_seq", "position").distinct().count() > 0
