"""Compare a Spark result with reference rows as unordered multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "order_line", "order_header", "product", "offer_product", "special_offer", "sales_customer",
    "person", "retail_store", "credit_card", "purchase_line", "product_inventory", "code_list",
    "order_header_edit", "stock_extract",
)


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each source table as a view of its own name."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, None if v is None or math.isnan(v) else round(v, 6)))
        else:
            out.append((kind, v is None, v if v is not None else 0))
    return tuple(repr(x) for x in out)


def diff_rows(got: list, want: list, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists, ignoring order; empty when equal."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        for (kx, vx), (ky, vy) in zip(x, y):
            if kx == "f" or ky == "f":
                if vx is None or vy is None:
                    ok = vx is None and vy is None
                else:
                    ok = math.isclose(float(vx), float(vy), rel_tol=rel, abs_tol=1e-12)
            else:
                ok = vx == vy
            if not ok:
                problems.append(f"{[v for _, v in x]} != {[v for _, v in y]}")
                break
        if len(problems) > 5:
            break
    return problems


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> list[str]:
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    if names != df.columns:
        return [f"columns {df.columns} != {names}"]
    return diff_rows(got, want, rel)
