"""Operational views over the warehouse: feed quality over time, trip patterns, customer base.

* ``stage_rule_trend``: per source system (as sent) and load week, staged rows and rows failing
  each order-line rule, to spot a feed that starts sending bad rows.
* ``trip_zone_hourly_profile``: per pickup zone and pickup hour, clean trips, revenue and mean
  distance, for planning coverage by zone and time of day.
* ``scd_month_end_counts``: customers per city and loyalty tier as of each month end, from the
  versioned (type 2) customer dimension.

Each is one grouped aggregate with partial aggregation before its shuffle.  The month-end
counts expand every version into the month ends it covers (a sequence per version, bounded
by the version's own span), so no range join or pairing of rows is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, exact_ratio
from tidewater.functions.sql_text import exact_ratio_sql
from tidewater.operators import quality
from tidewater.plans import customers, trips
from tidewater.plans.staging import RULE_COUNT_NAMES, RULE_CONDITIONS_SQL
from tidewater.sources.tables import read_source


def rule_trend(stage: DataFrame) -> DataFrame:
    """Rows and per-rule failures by source system and the Monday starting the load week."""
    week = F.date_trunc("week", F.col("LoadDate")).cast("date")
    return quality.violation_counts(
        stage.withColumn("LoadWeek", week), quality.retail_line_rules(), by=["SourceSystem", "LoadWeek"]
    )


def stage_rule_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows and per-rule failures by source system and load week."""
    return rule_trend(read_source(spark, tables_dir, "retail_stage"))


def zone_hourly_profile(clean_trips: DataFrame) -> DataFrame:
    """Clean trips per pickup zone and hour with revenue and mean distance (2 places)."""
    hour = F.floor(F.col("PickupTimeID") / 100).cast("int")
    return clean_trips.groupBy(F.col("PickupGeographyID").alias("GeographyID"), hour.alias("HourlyBucket")).agg(
        F.count(F.lit(1)).alias("TotalTrips"),
        F.sum("TotalAmount").cast(AMOUNT).alias("TotalRevenue"),
        exact_ratio(F.sum("TripDistanceMiles"), F.count(F.lit(1)), places=2, to=AMOUNT).alias("AvgDistance"),
    )


def trip_zone_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the clean trip layer, keeping the pickup time (trips without one drop out)."""
    conv = trips.converted(read_source(spark, tables_dir, "trip"))
    staged = conv.where(F.col("DateID").isNotNull() & F.col("PickupTimeID").isNotNull())
    valid = quality.keep_valid(quality.label_rows(staged, quality.trip_rules()))
    return zone_hourly_profile(valid)


def month_end_counts(versions: DataFrame) -> DataFrame:
    """Customers per city and tier as of each month end a version covers.

    The month ends run from the first month end on or after the earliest
    version start to the month end of the latest start.  A version covers a
    month end when it starts on or before it and ends on or after it (or is
    open).
    """
    # One scalar: the latest version start bounds the open versions' month ends.
    latest = versions.agg(F.max("EffectiveStartDate")).first()[0]
    if latest is None:
        return versions.select(
            F.lit(None).cast("date").alias("MonthEnd"), "City", "LoyaltyTier",
            F.lit(0).cast("bigint").alias("Customers"),
        ).limit(0)
    horizon = F.last_day(F.lit(latest).cast("date"))
    first_end = F.last_day("EffectiveStartDate")
    last_end = F.least(horizon, F.coalesce(F.col("EffectiveEndDate"), horizon))
    months = F.sequence(first_end, last_end, F.expr("INTERVAL 1 MONTH"))
    covered = versions.select(
        "BusinessCustomerID", "City", "LoyaltyTier", "EffectiveEndDate",
        F.explode(F.when(first_end <= last_end, months).otherwise(F.array())).alias("MonthEnd"),
    )
    covered = covered.withColumn("MonthEnd", F.last_day("MonthEnd")).where(
        F.col("EffectiveEndDate").isNull() | (F.col("EffectiveEndDate") >= F.col("MonthEnd"))
    )
    return covered.groupBy("MonthEnd", "City", "LoyaltyTier").agg(
        F.count_distinct("BusinessCustomerID").alias("Customers")
    )


def scd_month_end_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per city and tier as of each month end, from the type 2 versions."""
    return month_end_counts(customers.scd_type2(spark, tables_dir))


# --- DuckDB statements ------------------------------------------------------------------

RULE_TREND_SQL = (
    "SELECT SourceSystem, CAST(date_trunc('week', LoadDate) AS DATE) AS LoadWeek, count(*) AS TotalRows, "
    + ", ".join(f"count(*) FILTER (WHERE {cond}) AS {name}" for (_, cond), name in zip(RULE_CONDITIONS_SQL, RULE_COUNT_NAMES))
    + " FROM retail_stage GROUP BY 1, 2"
)

ZONE_HOURLY_SQL = f"""
SELECT PickupGeographyID AS GeographyID, CAST(PickupTimeID // 100 AS INTEGER) AS HourlyBucket,
       count(*) AS TotalTrips, CAST(sum(TotalAmount) AS DECIMAL(18,2)) AS TotalRevenue,
       {exact_ratio_sql('sum(TripDistanceMiles)', 'count(*)', 2, to='DECIMAL(18,2)')} AS AvgDistance
FROM ({trips.CLEAN_TRIPS_SQL}) WHERE PickupTimeID IS NOT NULL
GROUP BY 1, 2
"""

MONTH_END_COUNTS_SQL = f"""
WITH v AS ({customers.TYPE2_SQL}),
b AS (SELECT last_day(max(EffectiveStartDate)) AS hi FROM v),
m AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS MonthEnd
      FROM (SELECT min(EffectiveStartDate) AS lo FROM v), b,
           generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(d))
SELECT m.MonthEnd, v.City, v.LoyaltyTier, count(DISTINCT v.BusinessCustomerID) AS Customers
FROM v JOIN m ON v.EffectiveStartDate <= m.MonthEnd AND (v.EffectiveEndDate IS NULL OR v.EffectiveEndDate >= m.MonthEnd)
GROUP BY 1, 2, 3
"""
