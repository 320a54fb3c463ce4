"""Sales totals at every level of period, product and territory, for dashboards and pivot tables."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.keys import bounded_broadcast, lookup
from lodestar.plans import dimensions as D
from lodestar.plans import sales as S
from lodestar.plans.reports import year_month
from lodestar.schemas import SUM_MONEY
from lodestar.sources.warehouse import written_once

#: Each hierarchy's level column, with the columns that its levels add from the top down.
HIERARCHIES = {
    "period_level": {"year": "year", "quarter": "quarter", "month": "month"},
    "product_level": {"category": "category", "subcategory": "subcategory"},
    "territory_level": {"group": "territory_group", "territory": "territory"},
}
#: The number of a cell is the sum of the numbers of its places. Those of a hierarchy are multiples of its
#: unit, and there are fewer than this many of them, so that the sum of each cell is another one.
PLACES = {"period_level": 1 << 16, "product_level": 1 << 26, "territory_level": 1 << 20}
UNITS = {"period_level": 1 << 46, "product_level": 1 << 20, "territory_level": 1}
FINEST = [column for levels in HIERARCHIES.values() for column in levels.values()]
CELL = [c for level, levels in HIERARCHIES.items() for c in (level, *levels.values())]


def _levels(level: str) -> Column:
    """One struct for each level of a hierarchy; columns below the level are NULL."""
    names, columns = list(HIERARCHIES[level]), list(HIERARCHIES[level].values())

    def at(depth: int) -> Column:
        shown = [F.when(F.lit(i < depth), F.col(c)).alias(c) for i, c in enumerate(columns)]
        return F.struct(F.lit("all" if depth == 0 else names[depth - 1]).alias(level), *shown)

    return F.array(*[at(depth) for depth in range(len(columns) + 1)])


def _places(leaves: DataFrame, level: str) -> DataFrame:
    """Number every place of a hierarchy that has sales, once for each of the finest values below it."""
    columns = list(HIERARCHIES[level].values())
    found = leaves.select(*columns).distinct().withColumn("at", F.explode(_levels(level)))
    number = F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("at")).cast("long") * UNITS[level]
    return found.select(*columns, "at", number.alias("place"))


def _with_places(rows: DataFrame, places: dict[str, DataFrame]) -> DataFrame:
    """Put the numbers of all places that a row counts for in the place of its levels."""
    for level, found in places.items():
        columns = list(HIERARCHIES[level].values())
        above = found.groupBy(*[F.col(c).alias(f"__{c}") for c in columns]).agg(F.collect_list("place").alias(level))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns])
        rows = rows.join(bounded_broadcast(above), same).drop(*columns, *[f"__{c}" for c in columns])
    return rows


def _cells(row: Column) -> Column:
    """The numbers of all cells that a row with places counts for: one for each combination of levels."""
    depths = [range(len(levels) + 1) for levels in HIERARCHIES.values()]
    return F.array(*[sum((row[level][i] for level, i in zip(HIERARCHIES, at)), F.lit(0)) for at in product(*depths)])


def _distinct(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Exact distinct values of ``column`` per cell.

    The places of each value come together in one row, which then names each of its cells
    once; so values are shuffled once, and only counts per cell after that.
    """
    found = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set(F.struct(*HIERARCHIES)).alias("found"))
    cells = F.array_distinct(F.flatten(F.transform("found", _cells)))
    return found.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias(name))


def sales_cube(wh) -> DataFrame:
    """Revenue, net sales, margin, units, orders and customers of each cell that has sales.

    Sums are taken at the finest level first and rolled up from there. Levels are named in
    columns of their own, so an unknown category is told from the total over all of them.
    """
    fact = lookup(wh.read("fact_sales"), wh.read("dim_product"), "product_key", "product_key", ["category", "subcategory"],
                  dim_rows=wh.row_count("dim_product"))
    fact = lookup(fact, wh.read("dim_customer"), "customer_key", "customer_key", ["customer_nk"], dim_rows=wh.row_count("dim_customer"))
    fact = lookup(fact, wh.read("dim_territory"), "territory_key", "territory_key", ["group", "name"],
                  {"group": "territory_group", "name": "territory"}, dim_rows=wh.row_count("dim_territory"))
    fact = fact.select(*year_month(), "*").withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    sums = {"revenue": "total_due_line", "net_sales": "line_subtotal", "gross_margin": "gross_margin_amount", "units": "order_qty"}
    base = written_once(fact.groupBy(*FINEST).agg(*[F.sum(c).alias(name) for name, c in sums.items()]), "sales-by-leaf")
    places = {level: _places(base, level) for level in HIERARCHIES}
    row = F.struct(*HIERARCHIES)
    measures = _with_places(base, places).select(F.explode(_cells(row)).alias("cell"), *sums)
    measures = measures.groupBy("cell").agg(*[F.sum(name).alias(name) for name in sums])
    placed = _with_places(fact.select("sales_order_number", "customer_nk", *FINEST), places)
    parts = measures.unionByName(_distinct(placed, "sales_order_number", "orders"), allowMissingColumns=True)
    parts = parts.unionByName(_distinct(placed, "customer_nk", "customers"), allowMissingColumns=True)
    cells = parts.groupBy("cell").agg(*[F.sum(name).alias(name) for name in (*sums, "orders", "customers")])
    for level, found in places.items():
        named = found.select(F.col("place").alias("__place"), "at").distinct()
        place = F.col("cell") % (UNITS[level] * PLACES[level]) - F.col("cell") % UNITS[level]
        cells = cells.join(bounded_broadcast(named), place == F.col("__place")).select(*cells.columns, "at.*")
    money = [F.col(name).cast(SUM_MONEY).alias(name) for name in ("revenue", "net_sales", "gross_margin")]
    return cells.select(*CELL, *money, "units", "orders", F.coalesce("customers", F.lit(0).cast("long")).alias("customers"))


def store_sales_cube(wh) -> DataFrame:
    """Replace the warehouse table ``sales_cube`` by the totals of the present fact, and return it."""
    wh.write_and_commit("sales_cube", sales_cube(wh), sort_within=["period_level", "product_level", "territory_level"])
    return wh.read("sales_cube")


# --------------------------------------------------------------------------- reference SQL

SALES_CUBE_SQL = "WITH dp AS (" + D.DIM_PRODUCT_SQL + "),dt AS (" + D.DIM_TERRITORY_SQL + ")," + S.fact_sales_cte("offer") + """,
f AS (
  SELECT fs.*, order_date_key // 10000 AS y, (order_date_key // 100 % 100 + 2) // 3 AS q, order_date_key // 100 % 100 AS m,
    dp.category AS c, dp.subcategory AS s, dt."group" AS g, dt.name AS t
  FROM fs LEFT JOIN dp ON dp.product_nk = fs.product_nk LEFT JOIN dt ON dt.territory_nk = fs.territory_nk
)
SELECT CASE WHEN grouping(y) = 1 THEN 'all' WHEN grouping(q) = 1 THEN 'year' WHEN grouping(m) = 1 THEN 'quarter' ELSE 'month' END AS period_level,
  CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, CAST(m AS INTEGER) AS month,
  CASE WHEN grouping(c) = 1 THEN 'all' WHEN grouping(s) = 1 THEN 'category' ELSE 'subcategory' END AS product_level,
  c AS category, s AS subcategory,
  CASE WHEN grouping(g) = 1 THEN 'all' WHEN grouping(t) = 1 THEN 'group' ELSE 'territory' END AS territory_level,
  g AS territory_group, t AS territory,
  CAST(sum(total_due_line) AS DECIMAL(38,4)) AS revenue, CAST(sum(line_subtotal) AS DECIMAL(38,4)) AS net_sales,
  CAST(sum(gross_margin_amount) AS DECIMAL(38,4)) AS gross_margin, CAST(sum(order_qty) AS BIGINT) AS units,
  count(DISTINCT sales_order_number) AS orders, count(DISTINCT customer_nk) AS customers
FROM f GROUP BY ROLLUP (y, q, m), ROLLUP (c, s), ROLLUP (g, t)
HAVING count(*) > 0"""
