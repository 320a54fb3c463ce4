"""Dimension builders: calendar, two type 2 and eight type 1 dimensions.

Each ``*_rows`` function maps source extracts to the incoming rows of one
dimension; :func:`merge_dimension` applies them to the stored dimension with
the matching SCD rule and returns the new complete version.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import date_key, full_name, iso_day_of_week
from lodestar.operators.keys import bounded_broadcast
from lodestar.operators.scd import scd1_upsert, scd2_merge

PRODUCT_ATTRS = [
    "product_name", "product_number", "color", "size", "style",
    "subcategory", "category", "standard_cost", "list_price",
]
CUSTOMER_ATTRS = [
    "customer_type", "person_nk", "store_nk", "customer_name",
    "email_address", "phone", "territory_nk",
]


@dataclass(frozen=True)
class Type1Spec:
    table: str
    key: str
    nk: str
    attrs: tuple[str, ...]


TYPE1 = {
    "dim_territory": Type1Spec("dim_territory", "territory_key", "territory_nk", ("name", "country_region_code", "group")),
    "dim_employee": Type1Spec("dim_employee", "employee_key", "employee_nk", ("employee_name",)),
    "dim_store": Type1Spec("dim_store", "store_key", "store_nk", ("store_name",)),
    "dim_shipmethod": Type1Spec("dim_shipmethod", "ship_method_key", "ship_method_nk", ("name",)),
    "dim_promotion": Type1Spec(
        "dim_promotion", "promotion_key", "promotion_nk", ("description", "discount_pct", "type", "category")
    ),
    "dim_vendor": Type1Spec("dim_vendor", "vendor_key", "vendor_nk", ("vendor_name",)),
    "dim_creditcard": Type1Spec("dim_creditcard", "credit_card_key", "credit_card_nk", ("card_type",)),
    "dim_location": Type1Spec("dim_location", "location_key", "location_nk", ("location_name",)),
}

# --------------------------------------------------------------------------- calendar


def calendar(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when reversed.

    ``year`` is the calendar year and ``week`` the ISO week, so 2000-01-01 is
    year 2000, week 52.  ``day_of_week`` is ISO (Monday = 1).
    """
    n = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast(T.IntegerType()))
    days = spark.range(n).select(d.alias("full_date"))
    dow = iso_day_of_week("full_date")
    return days.select(
        date_key("full_date").alias("date_key"),
        F.col("full_date"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.weekofyear("full_date").alias("week"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def extend_calendar(existing: DataFrame, new_days: DataFrame) -> DataFrame:
    """Add days not yet present; existing rows are untouched."""
    fresh = new_days.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(fresh)


# --------------------------------------------------------------------------- code lists


def _codes(code_list: DataFrame, code_set: str) -> DataFrame:
    """One row per id of a code set (rows equal in set and id are copies)."""
    return code_list.where(F.col("code_set") == code_set).dropDuplicates(["code_id"])


def latest_extract_date(product: DataFrame) -> _dt.date:
    return product.agg(F.max("extract_date")).first()[0]


def extract_dates(product: DataFrame) -> list[_dt.date]:
    """Distinct extract dates in ascending order (one value per daily extract)."""
    return [r[0] for r in product.select("extract_date").distinct().orderBy("extract_date").collect()]


# --------------------------------------------------------------------------- product


def product_rows(
    product: DataFrame, code_list: DataFrame, extract_date: _dt.date | None = None, code_rows: int | None = None
) -> DataFrame:
    """Incoming product rows with subcategory and category names flattened in.

    With ``extract_date`` only that extract is used; otherwise every extract,
    each row carrying its own ``extract_date`` as load date.  Exact repeats
    within an extract count once.  Discontinued products are kept.
    ``code_rows`` bounds the code list's size when known.
    """
    p = product
    if extract_date is not None:
        p = p.where(F.col("extract_date") == F.lit(extract_date))
    p = p.dropDuplicates(["extract_date", "productid"])
    sub = _codes(code_list, "product_subcategory").select(
        F.col("code_id").alias("__sub_id"), F.col("parent_id").alias("__cat_id"), F.col("name").alias("subcategory")
    )
    cat = _codes(code_list, "product_category").select(
        F.col("code_id").alias("__cat_id2"), F.col("name").alias("category")
    )
    p = p.join(bounded_broadcast(sub, known_rows=code_rows), p["productsubcategoryid"] == F.col("__sub_id"), "left")
    p = p.join(bounded_broadcast(cat, known_rows=code_rows), F.col("__cat_id") == F.col("__cat_id2"), "left")
    return p.select(
        F.col("productid").alias("product_nk"),
        F.col("name").alias("product_name"),
        F.col("productnumber").alias("product_number"),
        "color", "size", "style", "subcategory", "category",
        F.col("standardcost").alias("standard_cost"),
        F.col("listprice").alias("list_price"),
        F.col("extract_date").alias("load_date"),
    )


# --------------------------------------------------------------------------- customer


def customer_rows(sales_customer: DataFrame, person: DataFrame, retail_store: DataFrame) -> DataFrame:
    """Incoming customer rows, in merge order per customer.

    Individuals first: one row per (email entry, phone entry) pair of the
    customer's person, by email then phone position; a NULL or empty list
    counts as one NULL entry.  Then one Store row when the store exists.
    Customers with neither a person nor a store produce no row.  Order within
    a customer is ``(branch, email_pos, phone_pos)``.
    """
    c = sales_customer.select("customerid", "personid", "storeid", "territoryid")
    people = person.select(
        F.col("businessentityid").alias("personid"), "firstname", "lastname",
        "email_addresses", "phone_numbers",
    )
    ind = c.join(people, "personid", "inner")
    ind = ind.select("*", F.posexplode_outer("email_addresses").alias("email_pos", "email_address"))
    ind = ind.select("*", F.posexplode_outer("phone_numbers").alias("phone_pos", "phone"))
    ind = ind.select(
        F.col("customerid").alias("customer_nk"),
        F.lit("Individual").alias("customer_type"),
        F.col("personid").alias("person_nk"),
        F.lit(None).cast(T.LongType()).alias("store_nk"),
        full_name("firstname", "lastname").alias("customer_name"),
        "email_address", "phone",
        F.col("territoryid").alias("territory_nk"),
        F.lit(0).alias("branch"),
        F.coalesce(F.col("email_pos"), F.lit(0)).alias("email_pos"),
        F.coalesce(F.col("phone_pos"), F.lit(0)).alias("phone_pos"),
    )
    stores = retail_store.select(F.col("businessentityid").alias("storeid"), F.col("name").alias("store_name"))
    sto = c.join(stores, "storeid", "inner").select(
        F.col("customerid").alias("customer_nk"),
        F.lit("Store").alias("customer_type"),
        F.lit(None).cast(T.LongType()).alias("person_nk"),
        F.col("storeid").alias("store_nk"),
        F.col("store_name").alias("customer_name"),
        F.lit(None).cast(T.StringType()).alias("email_address"),
        F.lit(None).cast(T.StringType()).alias("phone"),
        F.col("territoryid").alias("territory_nk"),
        F.lit(1).alias("branch"),
        F.lit(0).alias("email_pos"),
        F.lit(0).alias("phone_pos"),
    )
    return ind.unionByName(sto)


def last_customer_rows(rows: DataFrame) -> DataFrame:
    """Only the last incoming row of each customer (the Store row if any)."""
    order = F.struct("branch", "email_pos", "phone_pos")
    others = [c for c in rows.columns if c != "customer_nk"]
    return (
        rows.groupBy("customer_nk")
        .agg(F.max_by(F.struct(*others), order).alias("__r"))
        .select("customer_nk", "__r.*")
    )


# --------------------------------------------------------------------------- type 1 sources


def territory_rows(code_list: DataFrame) -> DataFrame:
    return _codes(code_list, "territory").select(
        F.col("code_id").alias("territory_nk"), "name",
        F.col("code").alias("country_region_code"), F.col("group_name").alias("group"),
    )


def employee_rows(person: DataFrame) -> DataFrame:
    return person.where(F.col("persontype") == "SP").select(
        F.col("businessentityid").alias("employee_nk"),
        full_name("firstname", "lastname").alias("employee_name"),
    )


def store_rows(retail_store: DataFrame) -> DataFrame:
    return retail_store.select(F.col("businessentityid").alias("store_nk"), F.col("name").alias("store_name"))


def shipmethod_rows(code_list: DataFrame) -> DataFrame:
    return _codes(code_list, "ship_method").select(F.col("code_id").alias("ship_method_nk"), "name")


def promotion_rows(special_offer: DataFrame) -> DataFrame:
    return special_offer.select(
        F.col("specialofferid").alias("promotion_nk"), "description",
        F.col("discountpct").cast(T.DecimalType(9, 6)).alias("discount_pct"), "type", "category",
    )


def vendor_rows(code_list: DataFrame) -> DataFrame:
    return _codes(code_list, "vendor").select(F.col("code_id").alias("vendor_nk"), F.col("name").alias("vendor_name"))


def creditcard_rows(credit_card: DataFrame) -> DataFrame:
    """Card type only: the card number and expiry never enter the warehouse."""
    return credit_card.select(F.col("creditcardid").alias("credit_card_nk"), F.col("cardtype").alias("card_type"))


def location_rows(code_list: DataFrame) -> DataFrame:
    return _codes(code_list, "location").select(
        F.col("code_id").alias("location_nk"), F.col("name").alias("location_name")
    )


def type1_rows(name: str, source) -> DataFrame:
    """Incoming rows of type 1 dimension ``name`` from a source."""
    if name == "dim_territory":
        return territory_rows(source.table("code_list"))
    if name == "dim_employee":
        return employee_rows(source.table("person"))
    if name == "dim_store":
        return store_rows(source.table("retail_store"))
    if name == "dim_shipmethod":
        return shipmethod_rows(source.table("code_list"))
    if name == "dim_promotion":
        return promotion_rows(source.table("special_offer"))
    if name == "dim_vendor":
        return vendor_rows(source.table("code_list"))
    if name == "dim_creditcard":
        return creditcard_rows(source.table("credit_card"))
    if name == "dim_location":
        return location_rows(source.table("code_list"))
    raise KeyError(name)


# --------------------------------------------------------------------------- merges


# Source table that bounds the incoming rows of each type 1 dimension.
TYPE1_SOURCE = {
    "dim_territory": "code_list", "dim_employee": "person", "dim_store": "retail_store",
    "dim_shipmethod": "code_list", "dim_promotion": "special_offer", "dim_vendor": "code_list",
    "dim_creditcard": "credit_card", "dim_location": "code_list",
}


def merge_type1(name: str, existing: DataFrame, incoming: DataFrame, max_key: int,
                rows_hint: int | None = None) -> tuple[DataFrame, int | None]:
    spec = TYPE1[name]
    return scd1_upsert(existing, incoming, spec.nk, spec.key, list(spec.attrs), max_key, rows_hint=rows_hint)


def merge_product(existing: DataFrame, incoming: DataFrame, max_key: int,
                  rows_hint: int | None = None) -> tuple[DataFrame, int | None]:
    """Type 2 product merge; ``incoming`` from :func:`product_rows`."""
    return scd2_merge(
        existing, incoming, "product_nk", "product_key", PRODUCT_ATTRS,
        load_date_col="load_date", order_cols=[], max_key=max_key, rows_hint=rows_hint,
    )


def merge_customer(existing: DataFrame, incoming: DataFrame, load_date: _dt.date, max_key: int) -> tuple[DataFrame, int]:
    """Type 2 customer merge; ``incoming`` from :func:`customer_rows`, all on ``load_date``."""
    inc = incoming.withColumn("load_date", F.lit(load_date))
    return scd2_merge(
        existing, inc, "customer_nk", "customer_key", CUSTOMER_ATTRS,
        load_date_col="load_date", order_cols=["branch", "email_pos", "phone_pos"], max_key=max_key,
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the source tables for each dimension loaded into an empty
# warehouse on 2025-07-01.  Surrogate keys are numbered in natural-key order
# (then position within a customer), as the loader assigns them.

_LOAD_DATE_SQL = "DATE '2025-07-01'"


def _type1_sql(key: str, nk: str, select: str, source: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {nk}) AS BIGINT) AS {key}, *
FROM (SELECT DISTINCT ON ({nk}) {select} FROM {source} ORDER BY {nk})"""


DIM_TERRITORY_SQL = _type1_sql(
    "territory_key", "territory_nk",
    "code_id AS territory_nk, name, code AS country_region_code, group_name AS \"group\"",
    "code_list WHERE code_set = 'territory'")
DIM_EMPLOYEE_SQL = _type1_sql(
    "employee_key", "employee_nk",
    "businessentityid AS employee_nk, CASE WHEN firstname IS NULL OR lastname IS NULL THEN 'N/A' "
    "ELSE firstname || ' ' || lastname END AS employee_name",
    "person WHERE persontype = 'SP'")
DIM_STORE_SQL = _type1_sql("store_key", "store_nk", "businessentityid AS store_nk, name AS store_name", "retail_store")
DIM_SHIPMETHOD_SQL = _type1_sql(
    "ship_method_key", "ship_method_nk", "code_id AS ship_method_nk, name", "code_list WHERE code_set = 'ship_method'")
DIM_PROMOTION_SQL = _type1_sql(
    "promotion_key", "promotion_nk",
    "specialofferid AS promotion_nk, description, discountpct AS discount_pct, type, category", "special_offer")
DIM_VENDOR_SQL = _type1_sql(
    "vendor_key", "vendor_nk", "code_id AS vendor_nk, name AS vendor_name", "code_list WHERE code_set = 'vendor'")
DIM_CREDITCARD_SQL = _type1_sql(
    "credit_card_key", "credit_card_nk", "creditcardid AS credit_card_nk, cardtype AS card_type", "credit_card")
DIM_LOCATION_SQL = _type1_sql(
    "location_key", "location_nk", "code_id AS location_nk, name AS location_name",
    "code_list WHERE code_set = 'location'")

PRODUCT_ROWS_CTE = """
sub_d AS (SELECT code_id, any_value(parent_id) AS parent_id, any_value(name) AS name FROM code_list
          WHERE code_set = 'product_subcategory' GROUP BY code_id),
cat_d AS (SELECT code_id, any_value(name) AS name FROM code_list WHERE code_set = 'product_category'
          GROUP BY code_id),
prow AS (
  SELECT p.productid AS product_nk, p.name AS product_name, p.productnumber AS product_number, p.color, p.size,
         p.style, s.name AS subcategory, c.name AS category, p.standardcost AS standard_cost,
         p.listprice AS list_price, p.extract_date
  FROM (SELECT DISTINCT ON (extract_date, productid) * FROM product) p
  LEFT JOIN sub_d s ON s.code_id = p.productsubcategoryid LEFT JOIN cat_d c ON c.code_id = s.parent_id
)"""

DIM_PRODUCT_SQL = "WITH " + PRODUCT_ROWS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY product_nk) AS BIGINT) AS product_key, product_nk, product_name,
       product_number, color, size, style, subcategory, category, standard_cost, list_price,
       {_LOAD_DATE_SQL} AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM prow WHERE extract_date = (SELECT max(extract_date) FROM product)"""

_PRODUCT_CHANGED = """
  nullif(product_name, '') IS DISTINCT FROM lag(nullif(product_name, '')) OVER w
  OR nullif(product_number, '') IS DISTINCT FROM lag(nullif(product_number, '')) OVER w
  OR nullif(color, '') IS DISTINCT FROM lag(nullif(color, '')) OVER w
  OR nullif(size, '') IS DISTINCT FROM lag(nullif(size, '')) OVER w
  OR nullif(style, '') IS DISTINCT FROM lag(nullif(style, '')) OVER w
  OR nullif(subcategory, '') IS DISTINCT FROM lag(nullif(subcategory, '')) OVER w
  OR nullif(category, '') IS DISTINCT FROM lag(nullif(category, '')) OVER w
  OR standard_cost IS DISTINCT FROM lag(standard_cost) OVER w
  OR list_price IS DISTINCT FROM lag(list_price) OVER w"""

PRODUCT_HISTORY_CTE = PRODUCT_ROWS_CTE + f""",
flag AS (
  SELECT *, row_number() OVER w = 1 OR {_PRODUCT_CHANGED} AS keep
  FROM prow WINDOW w AS (PARTITION BY product_nk ORDER BY extract_date)
),
hist AS (
  SELECT CAST(row_number() OVER (ORDER BY extract_date, product_nk) AS BIGINT) AS product_key, product_nk,
         product_name, product_number, color, size, style, subcategory, category, standard_cost, list_price,
         extract_date AS valid_from,
         lead(extract_date) OVER (PARTITION BY product_nk ORDER BY extract_date) AS valid_to,
         lead(extract_date) OVER (PARTITION BY product_nk ORDER BY extract_date) IS NULL AS is_current
  FROM flag WHERE keep
)"""

DIM_PRODUCT_HISTORY_SQL = "WITH " + PRODUCT_HISTORY_CTE + "\nSELECT * FROM hist"

PRODUCT_AS_OF_SQL = "WITH " + PRODUCT_HISTORY_CTE + """
SELECT product_nk, product_name, product_number, color, size, style, subcategory, category, standard_cost,
       list_price, valid_from
FROM hist WHERE valid_from <= DATE '2025-04-15' AND (valid_to IS NULL OR DATE '2025-04-15' < valid_to)"""

PRODUCT_CHANGE_REPORT_SQL = "WITH " + PRODUCT_ROWS_CTE + """,
dates AS (SELECT DISTINCT extract_date FROM product),
e2 AS (SELECT max(extract_date) AS d FROM dates),
e1 AS (SELECT max(extract_date) AS d FROM dates WHERE extract_date < (SELECT d FROM e2)),
n AS (SELECT * FROM prow WHERE extract_date = (SELECT d FROM e2)),
o AS (SELECT * FROM prow WHERE extract_date = (SELECT d FROM e1))
SELECT n.product_nk,
  CASE WHEN o.product_nk IS NULL THEN 'new'
       WHEN nullif(n.product_name, '') IS DISTINCT FROM nullif(o.product_name, '')
         OR nullif(n.product_number, '') IS DISTINCT FROM nullif(o.product_number, '')
         OR nullif(n.color, '') IS DISTINCT FROM nullif(o.color, '')
         OR nullif(n.size, '') IS DISTINCT FROM nullif(o.size, '')
         OR nullif(n.style, '') IS DISTINCT FROM nullif(o.style, '')
         OR nullif(n.subcategory, '') IS DISTINCT FROM nullif(o.subcategory, '')
         OR nullif(n.category, '') IS DISTINCT FROM nullif(o.category, '')
         OR n.standard_cost IS DISTINCT FROM o.standard_cost
         OR n.list_price IS DISTINCT FROM o.list_price THEN 'changed'
       ELSE 'unchanged' END AS status
FROM n LEFT JOIN o ON o.product_nk = n.product_nk"""

CUSTOMER_ROWS_CTE = """
ind_e AS (
  SELECT c.customerid, c.personid, c.territoryid, p.firstname, p.lastname, p.phone_numbers,
    unnest(CASE WHEN len(p.email_addresses) > 0 THEN p.email_addresses ELSE [NULL::VARCHAR] END) AS email_address,
    unnest(CASE WHEN len(p.email_addresses) > 0 THEN range(len(p.email_addresses)) ELSE [0] END) AS email_pos
  FROM sales_customer c JOIN person p ON p.businessentityid = c.personid
),
ind AS (
  SELECT customerid, personid, territoryid, firstname, lastname, email_address, email_pos,
    unnest(CASE WHEN len(phone_numbers) > 0 THEN phone_numbers ELSE [NULL::VARCHAR] END) AS phone,
    unnest(CASE WHEN len(phone_numbers) > 0 THEN range(len(phone_numbers)) ELSE [0] END) AS phone_pos
  FROM ind_e
),
incoming AS (
  SELECT customerid AS customer_nk, 'Individual' AS customer_type, personid AS person_nk,
    CAST(NULL AS BIGINT) AS store_nk,
    CASE WHEN firstname IS NULL OR lastname IS NULL THEN 'N/A' ELSE firstname || ' ' || lastname END
      AS customer_name,
    email_address, phone, territoryid AS territory_nk, 0 AS branch, email_pos, phone_pos
  FROM ind
  UNION ALL
  SELECT c.customerid, 'Store', CAST(NULL AS BIGINT), c.storeid, s.name, CAST(NULL AS VARCHAR),
    CAST(NULL AS VARCHAR), c.territoryid, 1, 0, 0
  FROM sales_customer c JOIN retail_store s ON s.businessentityid = c.storeid
)"""

_CUSTOMER_CHANGED = """
  nullif(customer_type, '') IS DISTINCT FROM lag(nullif(customer_type, '')) OVER w
  OR nullif(person_nk, 0) IS DISTINCT FROM lag(nullif(person_nk, 0)) OVER w
  OR nullif(store_nk, 0) IS DISTINCT FROM lag(nullif(store_nk, 0)) OVER w
  OR nullif(customer_name, '') IS DISTINCT FROM lag(nullif(customer_name, '')) OVER w
  OR nullif(email_address, '') IS DISTINCT FROM lag(nullif(email_address, '')) OVER w
  OR nullif(phone, '') IS DISTINCT FROM lag(nullif(phone, '')) OVER w
  OR nullif(territory_nk, 0) IS DISTINCT FROM lag(nullif(territory_nk, 0)) OVER w"""

DIM_CUSTOMER_SQL = "WITH " + CUSTOMER_ROWS_CTE + f""",
flag AS (
  SELECT *, row_number() OVER w = 1 OR {_CUSTOMER_CHANGED} AS keep
  FROM incoming WINDOW w AS (PARTITION BY customer_nk ORDER BY branch, email_pos, phone_pos)
)
SELECT CAST(row_number() OVER (ORDER BY customer_nk, branch, email_pos, phone_pos) AS BIGINT) AS customer_key,
  customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
  {_LOAD_DATE_SQL} AS valid_from,
  CASE WHEN lead(branch) OVER v IS NULL THEN CAST(NULL AS DATE) ELSE {_LOAD_DATE_SQL} END AS valid_to,
  lead(branch) OVER v IS NULL AS is_current
FROM flag WHERE keep
WINDOW v AS (PARTITION BY customer_nk ORDER BY branch, email_pos, phone_pos)"""

DIM_CUSTOMER_LAST_ONLY_SQL = "WITH " + CUSTOMER_ROWS_CTE + f""",
last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_nk
                                               ORDER BY branch DESC, email_pos DESC, phone_pos DESC) AS rn
                 FROM incoming) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY customer_nk) AS BIGINT) AS customer_key,
  customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
  {_LOAD_DATE_SQL} AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM last_row"""

_RUN1_SELECT = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_nk, branch, email_pos, phone_pos) AS BIGINT) AS customer_key,
  customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
  {_LOAD_DATE_SQL} AS valid_from,
  CASE WHEN lead(branch) OVER v IS NULL THEN CAST(NULL AS DATE) ELSE {_LOAD_DATE_SQL} END AS valid_to,
  lead(branch) OVER v IS NULL AS is_current
FROM flag WHERE keep
WINDOW v AS (PARTITION BY customer_nk ORDER BY branch, email_pos, phone_pos)"""

# The same incoming rows merged a second time, on 2025-07-02, into the first load's result.
DIM_CUSTOMER_RERUN_SQL = "WITH " + CUSTOMER_ROWS_CTE + f""",
flag AS (
  SELECT *, row_number() OVER w = 1 OR {_CUSTOMER_CHANGED} AS keep
  FROM incoming WINDOW w AS (PARTITION BY customer_nk ORDER BY branch, email_pos, phone_pos)
),
run1 AS ({_RUN1_SELECT}),
inc2 AS (
  SELECT customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
         1 AS src, branch, email_pos, phone_pos FROM incoming
  UNION ALL
  SELECT customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
         0, 0, 0, 0 FROM run1 WHERE is_current
),
flag2 AS (
  SELECT *, row_number() OVER w = 1 OR {_CUSTOMER_CHANGED} AS keep
  FROM inc2 WINDOW w AS (PARTITION BY customer_nk ORDER BY src, branch, email_pos, phone_pos)
),
surv2 AS (
  SELECT *, lead(src) OVER v AS nxt FROM flag2 WHERE keep
  WINDOW v AS (PARTITION BY customer_nk ORDER BY src, branch, email_pos, phone_pos)
),
reopened AS (SELECT DISTINCT customer_nk FROM surv2 WHERE src = 1),
n1 AS (SELECT count(*) AS n FROM run1)
SELECT customer_key, customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone,
  territory_nk, valid_from,
  CASE WHEN is_current AND customer_nk IN (SELECT customer_nk FROM reopened) THEN DATE '2025-07-02'
       ELSE valid_to END AS valid_to,
  is_current AND customer_nk NOT IN (SELECT customer_nk FROM reopened) AS is_current
FROM run1
UNION ALL
SELECT CAST((SELECT n FROM n1) + row_number() OVER (ORDER BY customer_nk, branch, email_pos, phone_pos) AS BIGINT),
  customer_nk, customer_type, person_nk, store_nk, customer_name, email_address, phone, territory_nk,
  DATE '2025-07-02', CASE WHEN nxt IS NULL THEN CAST(NULL AS DATE) ELSE DATE '2025-07-02' END, nxt IS NULL
FROM surv2 WHERE src = 1"""
