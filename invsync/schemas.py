"""Declared schemas: landed tables, nested documents and the seven target entities.

Every boundary is declared; nothing is inferred. Source timestamps stay text
until :func:`invsync.functions.parse_instant` reads them, because the offset
is part of the value.
"""

from __future__ import annotations

LANDING = "_extracted_at timestamp, _seq bigint"
"""Columns the landing process adds to every source table."""

LANDED = {
    "products": (
        "tenant_id string, productNumber string, productName string, createDate string, "
        "productUnit string, cost double, currency string, supplyMode string, manufacturer string, "
        "manufacturerProductNumber string, gtinNumberList string, enabled string, "
        "statisticalCategory1 string, companyGroup string, financialCategory string, "
        "warehouse_stock string, " + LANDING
    ),
    "supplier_agreements": (
        "tenant_id string, supplierAgreementNumber bigint, name string, supplierNumber string, "
        "active boolean, currencyId string, manufacturingLeadTime double, transportLeadTime double, "
        "customsLeadTime double, paymentTerms string, deliveryMethod string, incoterms string, "
        "validFrom string, validTo string, " + LANDING
    ),
    "product_compositions": (
        "tenant_id string, composedProductNumber string, partProductNumber string, partQuantity double, " + LANDING
    ),
    "product_supplier_agreements": (
        "tenant_id string, productNumber string, supplierAgreementNumber bigint, "
        "supplierAgreementName string, supplierName string, supplierProductNumber string, "
        "supplierProductName string, price double, vatPercent double, "
        "manufacturingLeadTimeHour double, supplierAgreementProductionLeadtimeHours bigint, "
        "supplierAgreementTransportLeadtimeHours bigint, inactive string, "
        "purchaseProductUnit string, quantityPerPurchaseProductUnit double, " + LANDING
    ),
    "customer_orders": (
        "tenant_id string, orderNumber string, orderNumberExternal string, orderType string, "
        "orderStatus string, orderDate string, askedDeliveryDate string, customerNumber string, "
        "customerName string, totalPrice double, changeDate string, order_rows string, " + LANDING
    ),
    "purchase_orders": (
        "tenant_id string, purchaseNumber string, status string, createDate string, warehouse string, "
        "isOpen boolean, isReceived boolean, externalOrderNumber string, supplierOrderNumber string, "
        "shippedDate string, supplierNumber string, supplierName string, "
        "supplierAgreementNumber bigint, reference string, notes string, "
        "requestedDeliveryDate string, rows string, shipments string, " + LANDING
    ),
    "product_availability": (
        "tenant_id string, productNumber string, warehouse string, warehouseName string, "
        "physicalBalance double, availableBalanceNow double, blockedBalance double, "
        "orderedQuantity double, nextReceivingDate string, changeDate string, " + LANDING
    ),
    "sync_snapshot": (
        "target_id bigint, tenant_id string, entity string, remoteId string, name string, "
        "eanCode string, articleCode string, skuCode string, price double, status string, "
        "stockLevel bigint, unlimitedStock boolean, deliveryTime bigint, placed timestamp, "
        "totalValue double, completed timestamp, quantity bigint, subtotalValue double, "
        "occurred timestamp, product_id bigint, supplier_id bigint, buy_order_id bigint, "
        "buy_order_line_id bigint, synced_at timestamp"
    ),
    "delivery_results": (
        "request_id bigint, tenant_id string, entity string, remoteId string, action string, "
        "method string, uri string, status int, body string, target_id bigint, sent_at timestamp"
    ),
    "api_pages": (
        "request_id bigint, tenant_id string, stream string, context string, page int, status int, "
        "body string, fetched_at timestamp"
    ),
    "tenant_state": "tenant_id string, flow_id string, state string",
    "tenant_settings": (
        "tenant_id string, flow_id string, warehouse_codes string, sync_products boolean, "
        "sync_suppliers boolean, sync_supplier_products boolean, sync_sell_orders boolean, "
        "sync_buy_orders boolean, account_id bigint, coupling_id bigint, api_credentials string, "
        "updated_at timestamp"
    ),
}

SOURCE_KEYS = {
    "products": ["productNumber"],
    "supplier_agreements": ["supplierAgreementNumber"],
    "product_supplier_agreements": ["productNumber", "supplierAgreementNumber"],
    "customer_orders": ["orderNumber"],
    "purchase_orders": ["purchaseNumber"],
    "product_availability": ["productNumber", "warehouse"],
}
"""Natural key of each landed source table, within a tenant."""

# Nested documents. Numeric leaves are text and cast later (a quoted number
# read straight into a double is null).
STOCK_ROW = "struct<warehouse:string, availableBalance:string>"

SELL_ROW = (
    "struct<position:string, orderRowStatus:string, "
    "product:struct<productNumber:string, productName:string>, "
    "salesData:struct<quantity:string, unit:string, unitPrice:string, vatPercent:string, currency:string>, "
    "supplyMode:string, warehouse:string, changeDate:string>"
)

BUY_ROW = (
    "struct<position:string, subPosition:string, rowStatus:string, statusChangeDate:string, "
    "productNumber:string, productName:string, supplierProductNumber:string, "
    "purchaseDataPurchaseUnit:struct<quantity:string, receivedQuantity:string, unit:string, gtiNumber:string>, "
    "purchaseDataProductUnit:struct<quantity:string, unit:string, unitPrice:string, vatPercent:string, currency:string>, "
    "expectedDeliveryDate:string, shipDate:string, requestedDeliveryDate:string>"
)

ENTITIES = (
    "products",
    "suppliers",
    "supplierProducts",
    "sellOrders",
    "buyOrders",
    "buyOrderLines",
    "receiptLines",
)
"""Target entities in dependency order: parents before children."""

ENTITY_FLAG = {
    "products": "sync_products",
    "suppliers": "sync_suppliers",
    "supplierProducts": "sync_supplier_products",
    "sellOrders": "sync_sell_orders",
    "buyOrders": "sync_buy_orders",
    "buyOrderLines": "sync_buy_orders",
    "receiptLines": "sync_buy_orders",
}
"""Setting that switches each entity's sync on or off (null counts as on)."""
