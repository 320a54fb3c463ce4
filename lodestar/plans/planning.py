"""Planning on top of the facts: products bought together, expected demand, and stock that does not add up."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.plans import dimensions as D
from lodestar.plans import sales as S
from lodestar.sources import written_once

#: A set of products counts as bought together from this share of all baskets, and from so many baskets.
MIN_SUPPORT_PER_MILLE = 2
MIN_BASKETS = 5
#: Months that a forecast covers, most and fewest months that it learns from, and how much less each earlier one weighs.
FORECAST_MONTHS = 3
HISTORY_MONTHS = 24
FEWEST_MONTHS = 6
MONTHLY_DECAY = 0.9
BILLION = 1_000_000_000


def basket_rules(fact: DataFrame) -> DataFrame:
    """Which products are bought together, as rules ``antecedent -> consequent``.

    ``fact`` holds stored sales rows; a basket is the set of known products of one order id.
    Frequent sets of any size are found by FP-growth, which shares the baskets out by
    product, so no task compares all of them. Every part of a frequent set is frequent
    itself, so the counts behind a rule come from the same table.
    """
    baskets = fact.where("product_nk IS NOT NULL").groupBy("sales_order_id").agg(F.collect_set("product_nk").alias("items"))
    baskets = written_once(baskets.select("items"), "baskets")
    n = baskets.count()
    least = max(MIN_BASKETS, -(-n * MIN_SUPPORT_PER_MILLE // 1000))
    if n < least:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, orders_together bigint, support double, confidence double, lift double")
    # Half a basket below the limit, so that rounding of the share cannot move it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(baskets)
    sets = written_once(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("orders_together"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    known = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    rules = rules.join(known, "antecedent").join(single, "consequent")
    confidence = F.col("orders_together") / F.col("with_antecedent")
    return rules.select("antecedent", "consequent", "orders_together", (F.col("orders_together") / n).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("with_consequent") / n)).alias("lift"))


def demand_forecast(fact: DataFrame, products: DataFrame, first: _dt.date) -> DataFrame:
    """Units that each product is expected to sell in the three months from ``first``, and what it did sell.

    ``fact`` holds stored sales rows at line grain. The forecast is the exponentially
    weighted mean of the product's months before ``first``, up to ``HISTORY_MONTHS`` and
    from its first sale on, but at least ``FEWEST_MONTHS``. Each product's sales are added
    up in one pass; later sales change no forecast.
    """
    def month_of(key: Column) -> Column:
        return F.call_function("div", key, F.lit(10000)) * 12 + F.call_function("div", key, F.lit(100)) % 100 - 1

    origin = first.year * 12 + first.month - 1
    age, units = F.lit(origin) - month_of(F.col("order_date_key")), F.col("order_qty")
    # Weights in whole billionths add up to the same in any order.
    weight = F.round(F.pow(F.lit(MONTHLY_DECAY), age) * BILLION).cast("long")
    weighted = F.sum(F.when(age.between(1, HISTORY_MONTHS), units * weight)) / BILLION
    actual = [F.coalesce(F.sum(F.when(age == -k, units)), F.lit(0)).alias(f"actual{k}") for k in range(FORECAST_MONTHS)]
    sold = fact.where("product_nk IS NOT NULL").groupBy("product_nk").agg(weighted.alias("weighted"), F.max(age).alias("oldest"), *actual)

    months = F.least(F.greatest("oldest", F.lit(FEWEST_MONTHS)), F.lit(HISTORY_MONTHS))
    weights = MONTHLY_DECAY * (1 - F.pow(F.lit(MONTHLY_DECAY), months)) / (1 - MONTHLY_DECAY)
    rows = products.select("product_nk").join(sold, "product_nk", "left")
    expected = F.greatest(F.coalesce(F.col("weighted") / weights, F.lit(0.0)), F.lit(0.0))
    ahead = [F.struct(F.lit((origin + k) // 12 * 100 + (origin + k) % 12 + 1).alias("month"), expected.alias("units_forecast"),
                      F.coalesce(f"actual{k}", F.lit(0)).cast("long").alias("units_actual")) for k in range(FORECAST_MONTHS)]
    return rows.select("product_nk", F.explode(F.array(*ahead)).alias("m")).select("product_nk", "m.*")


def stock_reconciliation(fact: DataFrame, purchase_line: DataFrame, stock_extract: DataFrame, products: DataFrame) -> DataFrame:
    """Stock counted on each extract date against the count before it and the goods moved in between.

    An extract shows the stock at the start of its day, so movements from the day of the
    earlier one up to the day before the later one belong between them. Goods arrive on
    their due date. ``fact`` holds stored sales rows at line grain. All movements are added
    up per product and day before they meet the extracts.
    """
    stock = stock_extract.select("extract_date", "locationid", "productid", "quantity").distinct()
    dates = stock.select("extract_date").distinct()
    # One row per extract date: few enough for one task.
    dates = dates.withColumn("since", F.lag("extract_date").over(Window.orderBy("extract_date"))).where("since IS NOT NULL")
    days = F.broadcast(dates.select("extract_date", F.explode(F.sequence("since", F.date_sub("extract_date", 1))).alias("day")))

    counts = stock.groupBy("productid", "extract_date").agg(F.sum("quantity").alias("counted"))
    last = Window.partitionBy("productid").orderBy("extract_date")
    counts = counts.withColumn("before", F.lag(F.struct(F.col("extract_date").alias("day"), "counted")).over(last))
    counts = counts.join(F.broadcast(dates), "extract_date").where(F.col("before.day") == F.col("since"))

    arrived = purchase_line.select(F.col("productid"), F.to_date("duedate").alias("day"), F.col("orderqty").alias("received"), F.lit(0).alias("shipped"))
    left = fact.where("ship_date_key IS NOT NULL").select(
        F.col("product_nk").alias("productid"), F.to_date(F.col("ship_date_key").cast("string"), "yyyyMMdd").alias("day"),
        F.lit(0).alias("received"), F.col("order_qty").alias("shipped"))
    moved = arrived.unionByName(left).where("productid IS NOT NULL").join(days, "day")
    moved = moved.groupBy("productid", "extract_date").agg(F.sum("received").alias("received"), F.sum("shipped").alias("shipped"))

    rows = counts.join(products.select(F.col("product_nk").alias("productid")), "productid", "left_semi")
    rows = rows.join(moved, ["productid", "extract_date"], "left").fillna(0, ["received", "shipped"])
    expected = F.col("before.counted") + F.col("received") - F.col("shipped")
    return rows.select(
        F.col("productid").alias("product_nk"), F.date_format("extract_date", "yyyyMMdd").cast("int").alias("snapshot_date_key"),
        F.col("before.counted").alias("opening"), "received", "shipped", "counted", (F.col("counted") - expected).alias("difference"))


# --------------------------------------------------------------------------- reference SQL

# All subsets of each basket's frequent products, which small tables allow.
BASKET_RULES_SQL = "WITH RECURSIVE " + S.fact_sales_cte("line") + """,
sold AS MATERIALIZED (SELECT DISTINCT m.salesorderid AS o, fs.product_nk AS p FROM fs JOIN measured m ON m.salesorderdetailid = fs.sales_order_line_id
         WHERE fs.product_nk IS NOT NULL),
total AS MATERIALIZED (SELECT count(DISTINCT o) AS n, greatest(5, (count(DISTINCT o) * 2 + 999) // 1000) AS least FROM sold),
often AS MATERIALIZED (SELECT o, p FROM sold WHERE p IN (SELECT p FROM sold GROUP BY p HAVING count(*) >= (SELECT least FROM total))),
subsets AS (SELECT o, [p] AS items, p AS last FROM often
            UNION ALL SELECT s.o, list_append(s.items, x.p), x.p FROM subsets s JOIN often x ON x.o = s.o AND x.p > s.last),
sets AS MATERIALIZED (SELECT items, count(*) AS freq FROM subsets GROUP BY items HAVING count(*) >= (SELECT least FROM total)),
rules AS (SELECT items, freq, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
SELECT a.items AS antecedent, r.consequent, r.freq AS orders_together, r.freq / n AS support, r.freq / a.freq AS confidence,
  (r.freq / a.freq) / (c.freq / n) AS lift
FROM rules r JOIN sets a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN sets c ON c.items = [r.consequent], total"""

STOCK_RECONCILIATION_SQL = "WITH dp AS (" + D.DIM_PRODUCT_SQL + ")," + S.fact_sales_cte("line") + """,
stock AS (SELECT productid, extract_date, sum(quantity) AS q
          FROM (SELECT DISTINCT productid, extract_date, locationid, quantity FROM stock_extract) GROUP BY productid, extract_date),
days AS (SELECT extract_date AS d, lag(extract_date) OVER (ORDER BY extract_date) AS p FROM (SELECT DISTINCT extract_date FROM stock_extract)),
shipped AS MATERIALIZED (SELECT product_nk, strptime(CAST(ship_date_key AS VARCHAR), '%Y%m%d')::DATE AS day, order_qty FROM fs WHERE ship_date_key IS NOT NULL),
base AS (SELECT a.productid AS product_nk, days.p, days.d, b.q AS opening, a.q AS counted
         FROM days JOIN stock a ON a.extract_date = days.d JOIN stock b ON b.extract_date = days.p AND b.productid = a.productid
         WHERE a.productid IN (SELECT product_nk FROM dp)),
came AS (SELECT b.product_nk, b.d, sum(l.orderqty) AS n FROM base b JOIN purchase_line l
         ON l.productid = b.product_nk AND l.duedate::DATE >= b.p AND l.duedate::DATE < b.d GROUP BY ALL),
went AS (SELECT b.product_nk, b.d, sum(s.order_qty) AS n FROM base b JOIN shipped s
         ON s.product_nk = b.product_nk AND s.day >= b.p AND s.day < b.d GROUP BY ALL)
SELECT b.product_nk, CAST(strftime(b.d, '%Y%m%d') AS INTEGER) AS snapshot_date_key, CAST(b.opening AS BIGINT) AS opening,
  CAST(coalesce(came.n, 0) AS BIGINT) AS received, CAST(coalesce(went.n, 0) AS BIGINT) AS shipped, CAST(b.counted AS BIGINT) AS counted,
  CAST(b.counted - (b.opening + coalesce(came.n, 0) - coalesce(went.n, 0)) AS BIGINT) AS difference
FROM base b LEFT JOIN came ON came.product_nk = b.product_nk AND came.d = b.d LEFT JOIN went ON went.product_nk = b.product_nk AND went.d = b.d"""
