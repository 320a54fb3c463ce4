"""Small hand-built source tables for golden tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lodestar.schemas import SOURCE_SCHEMAS
from lodestar.sources import FrameSource

T0 = dt.datetime(2011, 1, 1)


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def frames(spark, **tables):
    """A FrameSource holding the given rows; every other source table is empty."""
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        out[name] = spark.createDataFrame(full, schema)
    return FrameSource(out)


def golden_sales(spark):
    """Four orders and five lines with known exact results."""
    money = lambda v: Decimal(str(v))
    header = lambda oid, od, due, ship, sub, tax, fr, terr: dict(
        salesorderid=oid, salesordernumber=f"SO{oid}", status=5, onlineorderflag=False, orderdate=od,
        duedate=due, shipdate=ship, customerid=1, salespersonid=0, territoryid=terr, shipmethodid=1,
        creditcardid=0, subtotal=money(sub), taxamt=money(tax), freight=money(fr), modifieddate=T0)
    line = lambda lid, oid, pid, qty, price, disc: dict(
        salesorderdetailid=lid, salesorderid=oid, orderqty=qty, productid=pid, unitprice=money(price),
        unitpricediscount=money(disc), linetotal=money(0), modifieddate=T0)
    product = lambda pid, cost: dict(
        productid=pid, extract_date=dt.date(2011, 1, 1), name=f"P{pid}", productnumber=f"PN{pid}",
        standardcost=money(cost), listprice=money(cost * 2), sellstartdate=T0, modifieddate=T0)
    return frames(
        spark,
        order_header=[
            header(1, ts(2011, 5, 31), ts(2011, 6, 12), ts(2011, 6, 7), 300, 10, 10, 1),
            header(2, ts(2011, 5, 15), ts(2011, 5, 27), None, 0, 5, 1, None),
            header(3, ts(2011, 6, 1), ts(2011, 6, 13), ts(2011, 6, 14), 0, 0, 0, 1),
            header(4, None, None, None, 100, 0, 0, 1),
        ],
        order_line=[
            line(1, 1, 1, 1, 100, 0), line(2, 1, 2, 2, 125, "0.2"), line(3, 2, 99, 1, 50, 0),
            line(4, 3, 1, 1, 100, 1), line(5, 4, 1, 1, 100, 0),
        ],
        product=[product(1, 60), product(2, 70)],
        offer_product=[dict(specialofferid=1, productid=1, modifieddate=T0),
                       dict(specialofferid=1, productid=2, modifieddate=T0),
                       dict(specialofferid=2, productid=2, modifieddate=T0)],
        special_offer=[dict(specialofferid=i, description=f"Offer {i}", discountpct=money(0), type="t",
                            startdate=T0, enddate=T0, minqty=0) for i in (1, 2)],
        sales_customer=[dict(customerid=1, personid=10, territoryid=1, accountnumber="A1", modifieddate=T0)],
        person=[dict(businessentityid=10, persontype="IN", firstname="Ana", lastname="Lima", modifieddate=T0)],
        code_list=[dict(code_set="territory", code_id=1, name="North", modifieddate=T0),
                   dict(code_set="ship_method", code_id=1, name="Truck", modifieddate=T0)],
    )
