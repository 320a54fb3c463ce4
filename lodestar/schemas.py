"""Declared schemas of the source extracts and of the fifteen warehouse tables.

Sources are read with these schemas instead of inferring them, so a changed
extract fails loudly at the scan.  Warehouse schemas carry nullability as the
contract of each table: NOT NULL columns are checked before every write
(see :mod:`lodestar.operators.checks`), because Parquet itself enforces nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
LINE_DISCOUNT = T.DecimalType(18, 6)
OFFER_DISCOUNT = T.DecimalType(9, 6)
SUM_MONEY = T.DecimalType(38, 4)

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_TZ = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


def _src(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --------------------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_line": _src(
        ("salesorderdetailid", _L), ("salesorderid", _L), ("carriertrackingnumber", _S),
        ("orderqty", _I), ("productid", _L), ("unitprice", MONEY),
        ("unitpricediscount", LINE_DISCOUNT), ("linetotal", MONEY), ("modifieddate", _TS),
    ),
    "order_header": _src(
        ("salesorderid", _L), ("salesordernumber", _S), ("status", _I), ("onlineorderflag", _B),
        ("orderdate", _TS), ("duedate", _TS), ("shipdate", _TS), ("customerid", _L),
        ("salespersonid", _L), ("territoryid", _L), ("shipmethodid", _L), ("creditcardid", _L),
        ("subtotal", MONEY), ("taxamt", MONEY), ("freight", MONEY), ("totaldue", MONEY),
        ("comment", _S), ("modifieddate", _TS),
    ),
    "product": _src(
        ("productid", _L), ("extract_date", _D), ("name", _S), ("productnumber", _S),
        ("color", _S), ("size", _S), ("style", _S), ("productsubcategoryid", _L),
        ("standardcost", MONEY), ("listprice", MONEY), ("sellstartdate", _TS),
        ("discontinueddate", _TS), ("modifieddate", _TS),
    ),
    "offer_product": _src(("specialofferid", _L), ("productid", _L), ("modifieddate", _TS)),
    "special_offer": _src(
        ("specialofferid", _L), ("description", _S), ("discountpct", OFFER_DISCOUNT),
        ("type", _S), ("category", _S), ("startdate", _TS), ("enddate", _TS),
        ("minqty", _I), ("maxqty", _I),
    ),
    "sales_customer": _src(
        ("customerid", _L), ("personid", _L), ("storeid", _L), ("territoryid", _L),
        ("accountnumber", _S), ("modifieddate", _TS),
    ),
    "person": _src(
        ("businessentityid", _L), ("persontype", _S), ("title", _S), ("firstname", _S),
        ("middlename", _S), ("lastname", _S), ("email_addresses", T.ArrayType(_S)),
        ("phone_numbers", T.ArrayType(_S)), ("modifieddate", _TS),
    ),
    "retail_store": _src(
        ("businessentityid", _L), ("name", _S), ("salespersonid", _L), ("modifieddate", _TS),
    ),
    "credit_card": _src(
        ("creditcardid", _L), ("cardtype", _S), ("cardnumber", _S), ("expmonth", _I),
        ("expyear", _I), ("modifieddate", _TS),
    ),
    "purchase_line": _src(
        ("purchaseorderdetailid", _L), ("purchaseorderid", _L), ("orderdate", _TS),
        ("vendorid", _L), ("productid", _L), ("orderqty", _I), ("unitprice", MONEY),
        ("duedate", _TS), ("modifieddate", _TS),
    ),
    "product_inventory": _src(
        ("productid", _L), ("locationid", _L), ("shelf", _S), ("bin", _I), ("quantity", _I),
        ("modifieddate", _TS),
    ),
    "code_list": _src(
        ("code_set", _S), ("code_id", _L), ("parent_id", _L), ("name", _S), ("code", _S),
        ("group_name", _S), ("modifieddate", _TS),
    ),
}

# Header versions that arrive later, and dated extracts of stock.
SOURCE_SCHEMAS["order_header_edit"] = SOURCE_SCHEMAS["order_header"]
SOURCE_SCHEMAS["stock_extract"] = T.StructType([T.StructField("extract_date", _D), *SOURCE_SCHEMAS["product_inventory"].fields])

# --------------------------------------------------------------------------- warehouse

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "etl_run_control": _struct(
        ("pipeline_name", _S, False), ("last_watermark_value", _S, True), ("updated_at", _TZ, False),
    ),
    "dim_date": _struct(
        ("date_key", _I, False), ("full_date", _D, False), ("year", _I, False),
        ("quarter", _I, False), ("month", _I, False), ("day", _I, False), ("week", _I, False),
        ("day_of_week", _I, False), ("is_weekend", _B, False),
    ),
    "dim_product": _struct(
        ("product_key", _L, False), ("product_nk", _L, False), ("product_name", _S, True),
        ("product_number", _S, True), ("color", _S, True), ("size", _S, True), ("style", _S, True),
        ("subcategory", _S, True), ("category", _S, True), ("standard_cost", MONEY, True),
        ("list_price", MONEY, True), ("valid_from", _D, False), ("valid_to", _D, True),
        ("is_current", _B, False),
    ),
    "dim_customer": _struct(
        ("customer_key", _L, False), ("customer_nk", _L, False), ("customer_type", _S, True),
        ("person_nk", _L, True), ("store_nk", _L, True), ("customer_name", _S, True),
        ("email_address", _S, True), ("phone", _S, True), ("territory_nk", _L, True),
        ("valid_from", _D, False), ("valid_to", _D, True), ("is_current", _B, False),
    ),
    "dim_territory": _struct(
        ("territory_key", _L, False), ("territory_nk", _L, False), ("name", _S, True),
        ("country_region_code", _S, True), ("group", _S, True),
    ),
    "dim_employee": _struct(
        ("employee_key", _L, False), ("employee_nk", _L, False), ("employee_name", _S, True),
    ),
    "dim_store": _struct(("store_key", _L, False), ("store_nk", _L, False), ("store_name", _S, True)),
    "dim_shipmethod": _struct(
        ("ship_method_key", _L, False), ("ship_method_nk", _L, False), ("name", _S, True),
    ),
    "dim_promotion": _struct(
        ("promotion_key", _L, False), ("promotion_nk", _L, False), ("description", _S, True),
        ("discount_pct", OFFER_DISCOUNT, True), ("type", _S, True), ("category", _S, True),
    ),
    "dim_vendor": _struct(("vendor_key", _L, False), ("vendor_nk", _L, False), ("vendor_name", _S, True)),
    "dim_creditcard": _struct(
        ("credit_card_key", _L, False), ("credit_card_nk", _L, False), ("card_type", _S, True),
    ),
    "dim_location": _struct(
        ("location_key", _L, False), ("location_nk", _L, False), ("location_name", _S, True),
    ),
    "fact_sales": _struct(
        ("fact_sales_id", _L, False), ("order_date_key", _I, False), ("due_date_key", _I, True),
        ("ship_date_key", _I, True), ("customer_key", _L, True), ("product_key", _L, True),
        ("territory_key", _L, True), ("employee_key", _L, True), ("store_key", _L, True),
        ("ship_method_key", _L, True), ("promotion_key", _L, True), ("credit_card_key", _L, True),
        ("sales_order_number", _S, True), ("sales_order_line_id", _L, True),
        ("order_qty", _I, False), ("unit_price", MONEY, False),
        ("unit_price_discount", LINE_DISCOUNT, False), ("line_subtotal", MONEY, False),
        ("tax_amount_alloc", MONEY, False), ("freight_amount_alloc", MONEY, False),
        ("total_due_line", MONEY, False), ("standard_cost_amount", MONEY, False),
        ("gross_margin_amount", MONEY, False), ("shipping_days", _I, True),
        ("on_time_delivery", _B, True), ("created_at", _TZ, False),
    ),
    "fact_purchases": _struct(
        ("fact_purchases_id", _L, False), ("order_date_key", _I, False), ("vendor_key", _L, True),
        ("product_key", _L, True), ("location_key", _L, True), ("purchase_order_number", _S, True),
        ("purchase_order_line_id", _L, True), ("order_qty", _I, False), ("unit_price", MONEY, False),
        ("line_total", MONEY, False), ("created_at", _TZ, False),
    ),
    "fact_inventory_snapshot": _struct(
        ("fact_inventory_snapshot_id", _L, False), ("snapshot_date_key", _I, False),
        ("product_key", _L, True), ("location_key", _L, True), ("quantity_on_hand", _I, False),
        ("created_at", _TZ, False),
    ),
}

# Side tables next to the facts.
SIDE_TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sales_line_quarantine": _struct(
        ("sales_order_line_id", _L, True), ("sales_order_id", _L, True), ("reason", _S, True),
    ),
}

# Primary key of every warehouse table.
PRIMARY_KEYS: dict[str, str] = {
    "etl_run_control": "pipeline_name",
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_territory": "territory_key",
    "dim_employee": "employee_key",
    "dim_store": "store_key",
    "dim_shipmethod": "ship_method_key",
    "dim_promotion": "promotion_key",
    "dim_vendor": "vendor_key",
    "dim_creditcard": "credit_card_key",
    "dim_location": "location_key",
    "fact_sales": "fact_sales_id",
    "fact_purchases": "fact_purchases_id",
    "fact_inventory_snapshot": "fact_inventory_snapshot_id",
}

# Natural key of each type 1 dimension, unique in its table.
TYPE1_NATURAL_KEYS: dict[str, str] = {
    "dim_territory": "territory_nk",
    "dim_employee": "employee_nk",
    "dim_store": "store_nk",
    "dim_shipmethod": "ship_method_nk",
    "dim_promotion": "promotion_nk",
    "dim_vendor": "vendor_nk",
    "dim_creditcard": "credit_card_nk",
    "dim_location": "location_nk",
}

# Natural key of each type 2 dimension: unique among current rows only.
TYPE2_NATURAL_KEYS: dict[str, str] = {"dim_product": "product_nk", "dim_customer": "customer_nk"}

DIMENSIONS: tuple[str, ...] = (
    "dim_product", "dim_customer", "dim_territory", "dim_employee", "dim_store",
    "dim_shipmethod", "dim_promotion", "dim_vendor", "dim_creditcard", "dim_location",
)

WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)


def required_columns(table: str) -> list[str]:
    """Columns a table declares NOT NULL, in schema order."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if not f.nullable]


def ddl(table: str) -> str:
    """Spark SQL column list of a warehouse table, for CREATE TABLE statements."""
    cols = []
    for f in WAREHOUSE_SCHEMAS[table].fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(cols)
