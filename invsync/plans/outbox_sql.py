"""DuckDB statements of the seven outboxes, restating request and payload rules in SQL.

Payload attributes are written with ``json_object``, which keeps null
attributes; the tests compare payloads as parsed JSON without null members.
"""

from __future__ import annotations

from invsync.plans import buy_orders, products, sell_orders, supplier_products, suppliers

AS_OF_TEXT = "2026-01-01T00:00:00Z"


def _iso(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%dT%H:%M:%SZ')"


def _withheld_sql(entity: str, diff_sql: str, map_sql: str, attributes: dict[str, str], required: tuple[str, ...], extra: str = "") -> str:
    errors = ", ".join(f"CASE WHEN ({attributes[r]}) IS NULL THEN '{r}' END" for r in sorted(required))
    return f"""
WITH {extra}d AS ({diff_sql}),
m AS ({map_sql}),
j AS (SELECT d.action, m.* FROM d JOIN m USING (tenant_id, remoteId) WHERE d.action IN ('insert', 'update'))
SELECT tenant_id, '{entity}' AS entity, remoteId, action, list_filter([{errors}], lambda x: x IS NOT NULL) AS errors
FROM j WHERE len(list_filter([{errors}], lambda x: x IS NOT NULL)) > 0
"""


_SPECS = []


def _outbox_sql(entity: str, diff_sql: str, map_sql: str, attributes: dict[str, str], required: tuple[str, ...], extra: str = "") -> str:
    _SPECS.append((entity, diff_sql, map_sql, attributes, required, extra))
    attrs = ", ".join(f"'{k}', {v}" for k, v in {**attributes, "remoteDataSyncedToDate": f"'{AS_OF_TEXT}'"}.items())
    valid = " AND ".join(f"({attributes[r]}) IS NOT NULL" for r in required)
    return f"""
WITH {extra}d AS ({diff_sql}),
m AS ({map_sql}),
ts AS (SELECT tenant_id, account_id, coupling_id FROM tenant_settings
       QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY updated_at DESC, flow_id ASC) = 1),
j AS (SELECT d.action, d.target_id, m.* FROM d JOIN m USING (tenant_id, remoteId) WHERE d.action IN ('insert', 'update', 'delete'))
SELECT j.tenant_id, j.remoteId, j.action,
       CASE j.action WHEN 'insert' THEN 'POST' WHEN 'update' THEN 'PATCH' ELSE 'DELETE' END AS method,
       '/{entity}' || CASE WHEN j.action = 'insert' THEN '' ELSE '/' || CAST(j.target_id AS VARCHAR) END
         || coalesce('?accountId=' || CAST(ts.account_id AS VARCHAR) || '&couplingId=' || CAST(ts.coupling_id AS VARCHAR), '') AS uri,
       CASE WHEN j.action = 'delete' THEN NULL
            ELSE CAST(json_object('data', json_object('type', '{entity}', 'attributes', json_object({attrs}))) AS VARCHAR) END AS payload
FROM j LEFT JOIN ts USING (tenant_id)
WHERE j.action = 'delete' OR ({valid})
"""


OUTBOX_PRODUCTS_SQL = _outbox_sql(
    "products",
    products.DIFF_PRODUCTS_SQL,
    products.MAP_PRODUCTS_SQL,
    {
        "remoteId": "j.remoteId", "name": "j.name", "articleCode": "j.articleCode", "price": "j.price",
        "unlimitedStock": "j.unlimitedStock", "stockLevel": "j.stockLevel", "status": "j.status",
        "eanCode": "j.eanCode", "createdAtRemote": _iso("j.created_at"),
    },
    ("name", "stockLevel"),
)

OUTBOX_SUPPLIERS_SQL = _outbox_sql(
    "suppliers",
    suppliers.DIFF_SUPPLIERS_SQL,
    suppliers.MAP_SUPPLIERS_SQL,
    {"remoteId": "j.remoteId", "name": "j.name", "deliveryTime": "j.deliveryTime"},
    ("name", "remoteId"),
)

OUTBOX_SUPPLIER_PRODUCTS_SQL = _outbox_sql(
    "supplierProducts",
    supplier_products.DIFF_SUPPLIER_PRODUCTS_SQL,
    supplier_products.MAP_SUPPLIER_PRODUCTS_SQL,
    {
        "remoteId": "j.remoteId", "name": "j.name", "skuCode": "j.skuCode", "price": "j.price", "deliveryTime": "j.deliveryTime",
        "productId": "CAST(j.product_id AS VARCHAR)", "supplierId": "CAST(j.supplier_id AS VARCHAR)",
    },
    ("name", "remoteId", "productId", "supplierId"),
)

_LINES = f"""lines AS (SELECT tenant_id, orderNumber AS remoteId,
                 list({{'quantity': quantity, 'subtotalValue': subtotalValue, 'productId': productId}} ORDER BY pos) AS ol
          FROM ({sell_orders._line_sql(with_pos=True)}) GROUP BY ALL),
"""

OUTBOX_SELL_ORDERS_SQL = _outbox_sql(
    "sellOrders",
    sell_orders.DIFF_SELL_ORDERS_SQL,
    "SELECT s.*, coalesce(to_json(l.ol), '[]'::JSON) AS orderLines FROM (" + sell_orders.MAP_SELL_ORDERS_SQL + ") s LEFT JOIN lines l USING (tenant_id, remoteId)",
    {
        "remoteId": "j.remoteId", "totalValue": "j.totalValue", "placed": _iso("j.placed"),
        "completed": _iso("j.completed"), "orderLines": "j.orderLines",
    },
    ("totalValue", "placed", "orderLines"),
    extra=_LINES,
)

OUTBOX_BUY_ORDERS_SQL = _outbox_sql(
    "buyOrders",
    buy_orders.DIFF_BUY_ORDERS_SQL,
    buy_orders.MAP_BUY_ORDERS_SQL,
    {
        "remoteId": "j.remoteId", "supplierId": "CAST(j.supplier_id AS VARCHAR)", "placed": _iso("j.placed"),
        "totalValue": "j.totalValue", "completed": _iso("j.completed"),
    },
    ("remoteId", "supplierId", "placed", "totalValue"),
)

OUTBOX_BUY_ORDER_LINES_SQL = _outbox_sql(
    "buyOrderLines",
    buy_orders.DIFF_BUY_ORDER_LINES_SQL,
    buy_orders.MAP_BUY_ORDER_LINES_SQL,
    {
        "remoteId": "j.remoteId", "quantity": "j.quantity", "subtotalValue": "j.subtotalValue",
        "buyOrderId": "j.buy_order_id", "productId": "j.product_id",
    },
    ("quantity", "subtotalValue", "buyOrderId", "productId"),
)

OUTBOX_RECEIPT_LINES_SQL = _outbox_sql(
    "receiptLines",
    buy_orders.DIFF_RECEIPT_LINES_SQL,
    buy_orders.MAP_RECEIPT_LINES_SQL,
    {
        "remoteId": "j.remoteId", "occurred": _iso("j.occurred"), "quantity": "j.quantity",
        "buyOrderLineId": "CAST(j.buy_order_line_id AS VARCHAR)",
    },
    ("occurred", "quantity", "buyOrderLineId"),
)


# DuckDB statement of the withheld rows of every entity, with the names of their missing fields.
VALIDATE_PAYLOADS_SQL = " UNION ALL ".join(f"SELECT * FROM ({_withheld_sql(*spec)})" for spec in _SPECS)
