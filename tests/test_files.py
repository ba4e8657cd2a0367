"""Landing files round-trip values exactly."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tidewater.plans.retail import STAGE_SCHEMA
from tidewater.sources import files
from tidewater.sources.warehouse import Warehouse


def _rows(spark):
    # Made-up order lines with awkward text: trailing spaces, commas, quotes, non-ASCII, NULLs.
    rows = [
        (6001, "POS ", 1, 1, "2024-01-05", 7, 'Ann "Annie" Lee, Jr.', 3, "Lamp, desk", "Home ", 10, "Café Ünter", 2,
         Decimal("9.99"), Decimal("12.50"), date(2024, 1, 6)),
        (6001, None, 2, 1, " 2024-13-01", None, None, 3, "", None, 10, "x", None, None, None, date(2024, 1, 6)),
    ]
    return spark.createDataFrame(rows, STAGE_SCHEMA)


def test_json_lines_round_trip(spark):
    df = _rows(spark)
    path = f"{Warehouse.fresh(spark, 't_files').root}/jsonl"
    files.write_json_lines(df, path)
    back = files.read_json_lines(spark, path, STAGE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_array_round_trip(spark):
    from pyspark.sql import functions as F

    df = _rows(spark)
    path = f"{Warehouse.fresh(spark, 't_files').root}/arrays"
    files.write_json_arrays(df.withColumn("LandingBatch", F.col("BatchID")), path, "LandingBatch", ["OrderID"])
    back = files.read_json_arrays(spark, path, STAGE_SCHEMA).select(*STAGE_SCHEMA.fieldNames())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trip_keeps_text_and_reads_blank_as_null(spark):
    df = _rows(spark).select("OrderID", "OrderDate", "CustomerName", "ProductName", "CategoryName", "Quantity",
                             "UnitPrice")
    path = f"{Warehouse.fresh(spark, 't_files').root}/csv"
    files.write_csv(df, path)
    back = {r.OrderID: r for r in files.read_csv(spark, path).collect()}
    assert back["1"].CustomerName == 'Ann "Annie" Lee, Jr.' and back["1"].CategoryName == "Home "
    assert back["1"].ProductName == "Lamp, desk" and back["1"].UnitPrice == "9.99"
    assert back["2"].ProductName is None and back["2"].CategoryName is None and back["2"].OrderDate == " 2024-13-01"


def test_json_lines_are_compressed(spark):
    path = f"{Warehouse.fresh(spark, 't_files').root}/jsonl"
    files.write_json_lines(_rows(spark), path)
    assert all(name.endswith(".json.gz") for name in spark.read.json(path).inputFiles())


def test_json_arrays_are_compressed(spark):
    path = f"{Warehouse.fresh(spark, 't_files').root}/arrays"
    files.write_json_arrays(_rows(spark), path, "BatchID", ["OrderID"])
    assert all(name.endswith(".gz") for name in spark.read.text(path).inputFiles())
