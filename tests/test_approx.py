"""Approximate answers stay inside their stated error against exact brute force."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans import star, star_reports as sr
from tidewater.sources.tables import read_sources


def test_daily_customers_within_bounds(spark, odd_dir):
    got = {r.OrderDate: r.Customers for r in sr.approx_daily_customers(spark, odd_dir).collect()}
    exact = {
        r.OrderDate: r.n
        for r in read_sources(spark, odd_dir, "order_header")["order_header"]
        .groupBy("OrderDate").agg(F.count_distinct("CustomerID").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (2 if n < 40 else 0.05 * n), (d, got[d], n)


def test_net_quantiles_rank_error(spark, small_dir):
    s = read_sources(spark, small_dir, "order_line", "order_header", "product", "product_category", "product_supplier")
    fact = star.fact_lines(s["order_line"], s["order_header"], s["product"]).join(
        star.dim_product(s["product"], s["product_category"], s["product_supplier"]).select("ProductKey", "CategoryName"),
        "ProductKey",
    )
    got = {r.CategoryName: r for r in sr.approx_net_quantiles(spark, small_dir).collect()}
    w = Window.partitionBy("CategoryName")
    ranked = fact.select(
        "CategoryName", "NetSalesAmount",
        F.rank().over(w.orderBy("NetSalesAmount")).alias("lo"),
        F.count(F.lit(1)).over(w.orderBy("NetSalesAmount")).alias("hi"),
        F.count(F.lit(1)).over(w).alias("n"),
    ).collect()
    by_cat: dict = {}
    for r in ranked:
        by_cat.setdefault(r.CategoryName, []).append(r)
    assert set(got) == set(by_cat)
    for cat, rows in by_cat.items():
        n = rows[0].n
        for q, col in [(0.5, "P50"), (0.9, "P90"), (0.99, "P99")]:
            value = getattr(got[cat], col)
            spans = [(r.lo, r.hi) for r in rows if r.NetSalesAmount == value]
            assert spans, (cat, col, value)
            lo, hi = spans[0]
            # Below 100 rows no rank may lie in the band, so either neighbour of q * n is right.
            band = 0.01 * n if n >= 100 else 0.999999
            assert lo - band <= q * n <= hi + band, (cat, col, lo, hi, n)
