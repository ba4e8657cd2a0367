"""Declared defaults fill omitted properties and keep explicit NULLs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.plans.line_loads import load_with_defaults
from tidewater.sources.typed import DeclaredColumn, create_declared, insert_with_defaults
from tidewater.sources.warehouse import Warehouse


def test_default_fills_only_omitted_discounts(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up landing records: discount sent, left out, sent as null.
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"OrderLineID":1,"OrderID":10,"ProductID":5,"Quantity":2,"UnitPrice":9.99,"Discount":12.5}\n')
        f.write('{"OrderLineID":2,"OrderID":10,"ProductID":6,"Quantity":1,"UnitPrice":5.00}\n')
        f.write('{"OrderLineID":3,"OrderID":11,"ProductID":6,"Quantity":3,"UnitPrice":5.00,"Discount":null}\n')
    out = load_with_defaults(spark, folder, Warehouse.fresh(spark, "t_defaults"))
    got = {r.OrderLineID: r.Discount for r in out.collect()}
    assert str(got[1]) == "12.50" and str(got[2]) == "0.00" and got[3] is None


def test_any_set_of_omitted_columns_takes_one_insert(spark):
    wh = Warehouse.fresh(spark, "t_many_defaults")
    columns = [DeclaredColumn("id", "bigint")] + [
        DeclaredColumn(name, "int", nullable=True, default=default) for name, default in (("a", "7"), ("b", "2 * 3"), ("c", None), ("d", "9"))
    ]
    create_declared(wh, "many", columns)
    rows = spark.range(8).selectExpr("id", "1 AS a", "IF(id = 7, NULL, 1) AS b", "1 AS c")
    present = {name: F.getbit("id", F.lit(bit)) == 1 for bit, name in enumerate("abc")}
    insert_with_defaults(wh, "many", rows, ["id", "a", "b", "c"], present)
    want = {(i, 1 if i & 1 else 7, (None if i == 7 else 1) if i & 2 else 6, 1 if i & 4 else None, 9) for i in range(8)}
    assert {tuple(r) for r in wh.table("many").collect()} == want
