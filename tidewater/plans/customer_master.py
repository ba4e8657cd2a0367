"""Keeping stored customer tables in step with full customer extracts.

* A mirror is emptied before each extract loads, so customers that an extract
  no longer holds disappear.
* The customer master takes e-mail and loyalty tier from each customer's newest
  extract and keeps everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import mutate
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse


def load_mirror(extracts: DataFrame, warehouse: Warehouse, table: str = "customer_mirror") -> DataFrame:
    """Replace the mirror's rows by each extract in rising BatchID; returns the stored table.

    A row repeated within an extract is loaded once.
    """
    if not warehouse.exists(table):
        warehouse.overwrite(mutate.delete_all(extracts), table)
    # The list of extracts is metadata: one value per extract.
    for batch in extracts.select("BatchID").distinct().orderBy("BatchID").collect():
        warehouse.overwrite(mutate.delete_all(warehouse.table(table)), table, replace_schema=False)
        warehouse.append(extracts.where(F.col("BatchID") == batch.BatchID).dropDuplicates(), table)
    return warehouse.table(table)


def newest_contacts(extracts: DataFrame) -> DataFrame:
    """E-mail and loyalty tier of each customer in the last extract that holds them."""
    newest = F.max_by(F.struct("Email", "LoyaltyTier"), "BatchID").alias("newest")
    return extracts.groupBy(F.col("BusinessCustomerID").alias("CustomerID")).agg(newest).select("CustomerID", "newest.*")


def refresh_contacts(master: DataFrame, extracts: DataFrame) -> DataFrame:
    """The customer master with e-mail and loyalty tier as last extracted, NULLs included."""
    new = {c: F.col(f"s.{c}") for c in ("Email", "LoyaltyTier")}
    return mutate.update_from(master, newest_contacts(extracts), ["CustomerID"], new)


def mirrored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer mirror after the last full extract."""
    return load_mirror(read_source(spark, tables_dir, "customer_snapshot"), Warehouse.fresh(spark, "mirror"))


def refreshed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the customer master, then its next state with refreshed contacts in its place."""
    wh = Warehouse.fresh(spark, "customer_master")
    master = wh.overwrite(read_source(spark, tables_dir, "shopper"), "shopper")
    return wh.overwrite(refresh_contacts(master, read_source(spark, tables_dir, "customer_snapshot")), "shopper")


# --- DuckDB statements of the same answers --------------------------------------------

MIRROR_SQL = """
SELECT DISTINCT * FROM customer_snapshot WHERE BatchID = (SELECT max(BatchID) FROM customer_snapshot)
"""

REFRESHED_SQL = """
WITH n AS (
  SELECT DISTINCT BusinessCustomerID, Email, LoyaltyTier
  FROM (SELECT *, rank() OVER (PARTITION BY BusinessCustomerID ORDER BY BatchID DESC) AS r FROM customer_snapshot)
  WHERE r = 1
)
SELECT CustomerID, FirstName, LastName,
       CASE WHEN BusinessCustomerID IS NULL THEN s.Email ELSE n.Email END AS Email, CityID,
       CASE WHEN BusinessCustomerID IS NULL THEN s.LoyaltyTier ELSE n.LoyaltyTier END AS LoyaltyTier, BirthYear, Gender
FROM shopper s LEFT JOIN n ON s.CustomerID = n.BusinessCustomerID
"""
