"""Small worked examples with totals worked out by hand.

All rows are made up for these tests: a small shop for books and tools.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.plans import customers as cu
from tidewater.plans import retail_jobs, star
from tidewater.plans import star_reports as sr
from tidewater.plans.batch_load import BatchLoad
from tidewater.plans.retail import STAGE_SCHEMA
from tidewater.sources.warehouse import Warehouse


def _line(batch, order, line, day, category, store, quantity, price, discount):
    item = {"Books": (1, "Atlas"), "Tools": (2, "Rasp")}[category]
    return (batch, "POS", order, line, day, 900 + order, f"Buyer {order}", *item, category, store, f"Shop {store}",
            quantity, Decimal(price), Decimal(discount), date(2025, 2, batch - 490))


FIRST = [
    _line(501, 11, 1, "2025-02-03", "Books", 3, 3, "12.50", "10"),  # 37.50 - 3.75
    _line(501, 11, 2, "2025-02-03", "Tools", 3, 1, "7.05", "0"),
    _line(501, 12, 1, "2025-02-04", "Books", 5, 4, "2.25", "25"),  # 9.00 - 2.25
    _line(501, 13, 1, "2025-02-04", "Books", 5, 0, "2.25", "0"),
    _line(501, 14, 1, "2025-02-05", "Tools", 5, 2, "5.00", "-1"),
]
SECOND = [
    _line(502, 12, 1, "2025-02-04", "Books", 5, 6, "2.25", "25"),  # 13.50 - 3.375, each rounded on its own
    _line(502, 15, 1, "2025-02-10", "Tools", 5, 1, "100.00", "50"),
]


def _totals(curated):
    sums = [F.sum(c) for c in ("Quantity", "GrossSalesAmount", "DiscountAmount", "NetSalesAmount")]
    return tuple(map(str, curated.agg(F.count("*"), *sums).first()))


def test_two_batches_load_and_a_reset_survives_a_new_session(spark):
    warehouse = Warehouse.fresh(spark, "t_example")
    load = BatchLoad(warehouse, "2025-02-28")
    load.run(spark.createDataFrame(FIRST, STAGE_SCHEMA))
    assert _totals(load.curated()) == ("3", "8", "53.55", "6.00", "47.55")
    assert {r.OrderID: r.ErrorReason for r in load.errors().collect()} == {
        13: "Invalid Quantity", 14: "Invalid Discount Percent"}
    both = spark.createDataFrame(FIRST + SECOND, STAGE_SCHEMA)
    BatchLoad(warehouse, "2025-02-28").run(both)
    assert _totals(load.curated()) == ("4", "11", "158.05", "57.13", "100.93")
    assert {r.BatchID: tuple(r)[1:] for r in load.metrics().collect()} == {501: (5, 2, 3, 0), 502: (2, 0, 1, 1)}
    assert load.wh.table(load.view).count() == 4
    load.reset()
    again = BatchLoad(warehouse, "2025-02-28")
    assert again.ledger().count() == 0
    again.run(spark.createDataFrame(FIRST, STAGE_SCHEMA))
    assert BatchLoad(warehouse, "2025-02-28").ledger().count() == 1


def test_published_table_catches_up_after_a_stop_at_the_switch(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "t_switch")
    BatchLoad(warehouse, "2025-02-28").run(spark.createDataFrame(FIRST, STAGE_SCHEMA))
    stopped = BatchLoad(warehouse, "2025-02-28")
    both = spark.createDataFrame(FIRST + SECOND, STAGE_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "register_ranges", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            stopped.apply_pass(stopped.pending(both))
    assert warehouse.table("curated_sales").count() == 3
    BatchLoad(warehouse, "2025-02-28").run(both)
    assert warehouse.table("curated_sales").count() == 4


SNAPSHOT = ("BatchID int, BusinessCustomerID long, FullName string, Email string, City string, LoyaltyTier string, "
            "SourceEffectiveDate date")


def test_customer_moves_between_two_extracts(spark):
    rows = [
        (1, 71, "Ines Roth", "ines@mail.test", "Lyon", "Gold", date(2025, 1, 1)),
        (1, 72, "Omar Falk", None, "Turin", "Bronze", date(2025, 1, 1)),
        (2, 71, "Ines Roth", "ines@mail.test", "Metz", "Gold", date(2025, 3, 1)),
        (2, 73, "Bo Lind", None, None, "Silver", date(2025, 3, 1)),
    ]
    dims = cu.CustomerDimensions(Warehouse.fresh(spark, "t_scd_example"))
    dims.run(spark.createDataFrame(rows, SNAPSHOT))
    assert {r.TableName: r.RowCount for r in dims.row_counts().collect()} == {
        "scd_type0": 3, "scd_type1": 3, "scd_type2": 4, "scd_type3": 3, "scd_type4_current": 3,
        "scd_type4_history": 1, "scd_type6": 4}
    versions = {r.CustomerKey: r for r in dims.table("scd_type2").collect()}
    assert [versions[k].BusinessCustomerID for k in (1, 2, 3, 4)] == [71, 72, 71, 73]
    assert versions[1].EffectiveEndDate == date(2025, 2, 28) and versions[2].EffectiveEndDate is None
    assert {r.BusinessCustomerID: r.PreviousCity for r in dims.table("scd_type3").collect()} == {71: "Lyon", 72: None, 73: None}
    assert {r.CustomerKey: r.PreviousCity for r in dims.table("scd_type6").collect()} == {1: None, 2: None, 3: "Lyon", 4: None}
    backdated = [*rows, (3, 74, "Late Comer", None, "Graz", "Gold", date(2025, 2, 1))]
    with pytest.raises(Exception, match="on or before a current version's start"):
        dims.run(spark.createDataFrame(backdated, SNAPSHOT))


def test_json_loads(spark):
    stage = spark.createDataFrame(FIRST + SECOND, STAGE_SCHEMA)
    lines = retail_jobs.jsonl_medallion(spark, stage, Warehouse.fresh(spark, "t_jsonl"))
    assert {r.TableName: r.RowCount for r in lines["counts"].collect()} == {"bronze": 7, "silver": 4, "errors": 2, "gold": 4}
    net = lines["gold"].groupBy("CategoryName").agg(F.sum("NetRevenue").alias("n")).collect()
    assert {r.CategoryName: str(r.n) for r in net} == {"Books": "43.88", "Tools": "57.05"}
    arrays = retail_jobs.json_warehouse(spark, spark.createDataFrame(FIRST[:4], STAGE_SCHEMA), Warehouse.fresh(spark, "t_arrays"))
    assert arrays["typed"].count() == 4
    assert [(r.OrderID, r.ErrorReason) for r in arrays["errors"].collect()] == [(13, "Invalid Quantity")]
    assert sorted(r.NetSalesAmount for r in arrays["curated"].collect()) == [Decimal("6.75"), Decimal("7.05"), Decimal("33.75")]


def test_csv_load_keeps_line_breaks_in_texts(spark):
    rows = [(1, "2025-04-01", "Ada\nLee", "Atlas", "Books", 2, Decimal("3.10")),
            (2, "2025-04-02", "Bo", "Atlas", "Books", 1, Decimal("4.05")),
            (3, "2025-04-02", "Cy", "Rasp", "Tools", 5, Decimal("0.99"))]
    schema = ("OrderID long, OrderDate string, CustomerName string, ProductName string, CategoryName string, "
              "Quantity int, UnitPrice decimal(10,2)")
    out = retail_jobs.csv_medallion(spark, spark.createDataFrame(rows, schema), Warehouse.fresh(spark, "t_csv"))
    assert {r.Category: (r.TotalOrders, r.TotalUnits, str(r.TotalSales)) for r in out["gold"].collect()} == {
        "Books": (2, 3, "10.25"), "Tools": (1, 5, "4.95")}


def test_text_dated_stage(spark):
    schema = ("BatchID int, OrderID long, OrderLineID int, OrderDate string, CustomerID long, ProductID int, "
              "Quantity int, UnitPrice decimal(10,2), DiscountPct decimal(5,2)")
    rows = [(1, 21, 1, "2025-07-09", 5, 1, 2, Decimal("3.35"), Decimal("50")),
            (1, 22, 1, "2025-07-10", 6, 2, -2, Decimal("8.00"), Decimal("0"))]
    errors, facts = retail_jobs.text_stage_facts(spark.createDataFrame(rows, schema))
    assert [(r.OrderID, r.ErrorReason) for r in errors.collect()] == [(22, "Invalid Quantity")]
    assert [(r.SalesKey, str(r.NetSalesAmount)) for r in facts.collect()] == [(1, "3.35")]


def test_star_from_four_order_lines(spark):
    d = Decimal
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    source = {
        "product_category": make([(1, "Lights", "Home"), (2, "Seeds", "Garden")], "CategoryID int, CategoryName string, Department string"),
        "product_supplier": make([(1, "Nord", "Norway")], "SupplierID int, SupplierName string, Country string"),
        "product": make([(1, "Lamp", 1, 1, d("4.00"), d("10.00"), "Lux"), (2, "Clover", 2, 1, d("0.50"), d("1.20"), "Feld")],
                        "ProductID int, ProductName string, CategoryID int, SupplierID int, UnitCost decimal(10,2), "
                        "UnitPrice decimal(10,2), Brand string"),
        "city": make([(1, "Bergen", "Vestland", "Norway")], "CityID int, CityName string, StateProvince string, Country string"),
        "retail_store": make([(8, "Quay", 1, "Standard", date(2020, 2, 2), 900)],
                             "StoreID int, StoreName string, CityID int, StoreType string, OpenDate date, SquareFootage int"),
        "shopper": make([(5, "Ada", "Lee", None, 1, "Gold", 1990, "F")],
                        "CustomerID long, FirstName string, LastName string, Email string, CityID int, LoyaltyTier string, "
                        "BirthYear int, Gender string"),
        "promotion": make([(4, "Spring", d("20"), date(2025, 5, 1), date(2025, 5, 31), "App")],
                          "PromotionID int, PromotionName string, DiscountPct decimal(5,2), StartDate date, EndDate date, Channel string"),
        "order_header": make([(31, date(2025, 5, 4), 5, 8, None), (32, date(2025, 5, 20), 5, 8, 4), (33, date(2025, 6, 1), 5, 8, None)],
                             "OrderID long, OrderDate date, CustomerID long, StoreID int, PromotionID int"),
        "order_line": make([(1, 31, 1, 2, d("10.00"), d("0")), (2, 31, 2, 10, d("1.20"), d("5")),
                            (3, 32, 1, 1, d("9.50"), d("20")), (4, 33, 2, 5, d("1.00"), d("0"))],
                           "OrderLineID long, OrderID long, ProductID int, Quantity int, UnitPrice decimal(10,2), Discount decimal(5,2)"),
    }
    built = star.star_schema(source)
    fact = built["fact_sales"]
    measures = ("QuantitySold", "GrossSalesAmount", "DiscountAmount", "NetSalesAmount", "CostAmount", "GrossProfit")
    assert [str(x) for x in fact.agg(*map(F.sum, measures)).first()] == ["18", "46.50", "2.50", "44.00", "19.50", "24.50"]
    monthly = {r.MonthNumber: (r.TotalOrders, str(r.NetRevenue)) for r in sr.monthly_profit(fact, built["dim_date"]).collect()}
    assert monthly == {5: (2, "39.00"), 6: (1, "5.00")}
    top = sorted((r.Rank, r.ProductName, str(r.NetRevenue)) for r in sr.top_products(fact, built["dim_product"]).collect())
    assert top == [(1, "Lamp", "27.60"), (2, "Clover", "16.40")]
    promotions = {r.Promotion: str(r.NetRevenue) for r in sr.promotions(fact, built["dim_promotion"]).collect()}
    assert promotions == {"No Promotion": "36.40", "Spring": "7.60"}
    parts = [source[t] for t in ("order_line", "order_header", "product", "product_category", "retail_store", "city")]
    starred = sr.category_state_star(fact, built["dim_date"], built["dim_product"], built["dim_store"])
    assert sr.reconcile(sr.category_state_3nf(*parts), starred).count() == 0
