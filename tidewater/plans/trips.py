"""Taxi trip records: lenient staging, rules, clean layer, summary and reports.

Amount and distance arrive as text.  Staging converts them leniently (plain
decimals only, anything else NULL) so junk never fails a load; the four trip
rules then decide what reaches the clean layer.  The per-date, per-pickup
summary is merged into its stored table with totals replaced, not added, so
merging the same trips again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT, exact_ratio
from tidewater.functions.parse import blank_to, date_from_key, lenient_decimal
from tidewater.functions.sql_text import exact_ratio_sql, lenient_decimal_sql
from tidewater.operators import mutate, profile, quality
from tidewater.sources.tables import read_source
from tidewater.sources.warehouse import Warehouse

SUMMARY_KEY = ["DateID", "GeographyID"]
STAGE_COLUMNS = ["MedallionID", "DateID", "PickupTimeID", "PickupGeographyID", "PassengerCount", "TotalAmount",
                 "PaymentType", "TripDistanceMiles"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "trip")


def converted(trips: DataFrame) -> DataFrame:
    """Trips with the four amount texts converted leniently to ``decimal(18,2)``."""
    return trips.withColumns({c: lenient_decimal(c) for c in
                              ("TripDistanceMiles", "FareAmount", "TipAmount", "TotalAmount")})


def trip_stage(trips: DataFrame) -> DataFrame:
    """Trips with a DateID, in the stage's eight columns, amounts converted leniently."""
    return converted(trips).where(F.col("DateID").isNotNull()).select(*STAGE_COLUMNS)


def label_trips(stage: DataFrame) -> DataFrame:
    """Every staged trip with its first failing trip rule, or Valid."""
    return quality.label_rows(stage, quality.trip_rules())


def trip_clean(stage: DataFrame) -> DataFrame:
    """Valid staged trips in six columns; blank or NULL payment types become ``Unknown``."""
    valid = quality.keep_valid(label_trips(stage))
    return valid.select(
        "DateID", "PickupGeographyID", "PassengerCount", "TotalAmount",
        blank_to("PaymentType", "Unknown").alias("PaymentType"), "TripDistanceMiles",
    )


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Summary rows from running sums (trips, revenue, distance) per date and pickup zone."""
    return totals.select(
        F.col("DateID").cast("int"),
        F.col("GeographyID").cast("int"),
        F.col("TotalTrips").cast("bigint"),
        F.col("TotalRevenue").cast(AMOUNT),
        exact_ratio("DistanceSum", "TotalTrips", places=2, to=AMOUNT).alias("AvgDistance"),
    )


def group_totals(clean: DataFrame) -> DataFrame:
    """Trips, revenue and distance summed per date and pickup zone (the mergeable state)."""
    return clean.groupBy(F.col("DateID"), F.col("PickupGeographyID").alias("GeographyID")).agg(
        F.count(F.lit(1)).alias("TotalTrips"),
        F.sum("TotalAmount").alias("TotalRevenue"),
        F.sum("TripDistanceMiles").alias("DistanceSum"),
    )


def trip_summary(clean: DataFrame) -> DataFrame:
    """Per date and pickup zone: trips, revenue and mean distance (sum over count, 2 places)."""
    return summary_from_totals(group_totals(clean))


def control_totals(summary: DataFrame) -> DataFrame:
    """Summary rows, trips represented and revenue of a trip summary."""
    return summary.agg(
        F.count(F.lit(1)).alias("SummaryRows"),
        F.sum("TotalTrips").cast("bigint").alias("TripsRepresented"),
        F.sum("TotalRevenue").cast(AMOUNT).alias("TotalRevenue"),
    )


def layer_counts(trips: DataFrame) -> DataFrame:
    """Source, stage, clean and summary row counts from one scan of the source."""
    conv = converted(trips)
    valid = ~quality.trip_rules()[0].fails()
    for rule in quality.trip_rules()[1:]:
        valid = valid & ~rule.fails()
    return conv.agg(
        F.count(F.lit(1)).alias("SourceRows"),
        F.count_if(F.col("DateID").isNotNull()).alias("StageRows"),
        F.count_if(valid).alias("CleanRows"),
        F.count_distinct(F.when(valid, F.struct("DateID", "PickupGeographyID"))).alias("SummaryRows"),
    )


def trip_olap(spark: SparkSession, trips: DataFrame, wh: Warehouse) -> dict[str, DataFrame]:
    """Stage, check, clean, summarise and merge, then audit the layers."""
    stage = wh.overwrite(trip_stage(trips), "trip_stage")
    checks = wh.overwrite(quality.violation_counts(stage, quality.trip_rules()), "trip_rule_violations")
    clean = wh.overwrite(trip_clean(stage), "trip_clean")
    fresh = trip_summary(clean)
    summary = wh.table("trip_summary") if wh.exists("trip_summary") else fresh.limit(0)
    summary = wh.overwrite(mutate.merge_aggregate(summary, fresh, SUMMARY_KEY), "trip_summary")
    totals = wh.overwrite(control_totals(summary), "trip_control_totals")
    counts = wh.overwrite(
        profile.table_counts({"source": trips, "stage": stage, "clean": clean, "summary": summary}),
        "trip_layer_counts",
    )
    return {"stage": stage, "checks": checks, "clean": clean, "summary": summary, "totals": totals,
            "counts": counts}


def job_trip_olap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip summary after staging, checking, cleaning and merging."""
    return trip_olap(spark, _trips(spark, tables_dir), Warehouse.fresh(spark, "trips"))["summary"]


def audit_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the source, stage, clean and summary trip layers."""
    return layer_counts(_trips(spark, tables_dir))


def audit_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of the trip summary, to reconcile with the clean layer."""
    return control_totals(trip_summary(trip_clean(trip_stage(_trips(spark, tables_dir)))))


def top_cities(summary: DataFrame, city: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pickup cities with the highest revenue, re-aggregated from the summary."""
    joined = summary.join(city.select(F.col("CityID").alias("GeographyID"), "CityName"), "GeographyID")
    grouped = joined.groupBy("CityName").agg(
        F.sum("TotalTrips").cast("bigint").alias("TotalTrips"),
        F.sum("TotalRevenue").cast(AMOUNT).alias("Revenue"),
        exact_ratio(F.sum("AvgDistance"), F.count("AvgDistance"), places=6, to="decimal(38,6)").alias("AvgDistance"),
    )
    order = [F.col("Revenue").desc(), F.col("CityName")]
    top = grouped.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"),
        "CityName", "TotalTrips", "Revenue", "AvgDistance",
    )


def rpt_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 pickup cities with the highest revenue."""
    summary = trip_summary(trip_clean(trip_stage(_trips(spark, tables_dir))))
    return top_cities(summary, read_source(spark, tables_dir, "city"))


def trip_validation_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged trip with its first failing rule, or Valid."""
    return label_trips(trip_stage(_trips(spark, tables_dir))).select(
        "MedallionID", "DateID", "PickupTimeID", "PickupGeographyID", "PassengerCount", "TotalAmount",
        "TripDistanceMiles", "ValidationStatus",
    )


def trip_top_fares(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` highest-fare trips that carried passengers (a distributed top-k)."""
    conv = converted(_trips(spark, tables_dir))
    carried = conv.where((F.col("PassengerCount") > 0) & F.col("FareAmount").isNotNull())
    order = [F.col("FareAmount").desc(), F.col("TripDistanceMiles").desc_nulls_last(),
             F.col("TipAmount").desc_nulls_last(), F.col("PassengerCount").desc_nulls_last()]
    return carried.orderBy(*order).limit(n).select("TripDistanceMiles", "PassengerCount", "FareAmount", "TipAmount")


def _hour(c: str = "PickupTimeID"):
    return F.floor(F.col(c) / 100).cast("int")


def trip_hourly_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup hours ranked densely by fare plus tip revenue."""
    conv = converted(_trips(spark, tables_dir)).where(F.col("PickupTimeID").isNotNull())
    hourly = conv.groupBy(_hour().alias("HourlyBucket")).agg(
        F.sum(F.col("FareAmount") + F.col("TipAmount")).cast(AMOUNT).alias("TotalRevenue")
    )
    # At most 24 rows reach this window.
    rank = F.dense_rank().over(Window.orderBy(F.col("TotalRevenue").desc_nulls_last()))
    return hourly.withColumn("RevenueRank", rank.cast("int"))


def trip_weekday_hour_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip counts by weekday flag and hour, by weekday flag, and overall."""
    trips = _trips(spark, tables_dir).where(F.col("PickupTimeID").isNotNull() & F.col("DateID").isNotNull())
    dated = trips.select(
        F.dayofweek(date_from_key("DateID")).between(2, 6).alias("IsWeekday"), _hour().alias("HourlyBucket")
    )
    # (weekday, hour), (weekday) and () are exactly the rollup of (weekday, hour).
    return dated.rollup("IsWeekday", "HourlyBucket").agg(F.count(F.lit(1)).alias("TripCount"))


def trip_daily_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per calendar day and its running total."""
    conv = converted(_trips(spark, tables_dir)).where(F.col("DateID").isNotNull())
    daily = conv.groupBy(date_from_key("DateID").alias("CalendarDate")).agg(
        F.sum("FareAmount").cast(AMOUNT).alias("DailyFare")
    )
    # One row per calendar day reaches this window, so its size follows the date span.
    running = Window.orderBy("CalendarDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("RunningTotalFare", F.sum("DailyFare").over(running).cast(AMOUNT))


def trip_passenger_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per passenger count."""
    return profile.value_distribution(_trips(spark, tables_dir), "PassengerCount", count="TripCount")


def trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a missing fare or distance, and all trips, in one pass."""
    t = _trips(spark, tables_dir)
    return t.agg(
        F.count_if(F.col("FareAmount").isNull()).alias("NullFareAmountRows"),
        F.count_if(F.col("TripDistanceMiles").isNull()).alias("NullDistanceRows"),
        F.count(F.lit(1)).alias("TotalRows"),
    )


def trip_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` raw trip rows, for a quick look (reads only as many files as it needs)."""
    return _trips(spark, tables_dir).limit(n)


def trip_calendar_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with calendar date, pickup hour and minute, passengers, distance and fare."""
    conv = converted(_trips(spark, tables_dir)).where(F.col("DateID").isNotNull() & F.col("PickupTimeID").isNotNull())
    return conv.select(
        date_from_key("DateID").alias("Date"),
        _hour().alias("HourNumber"),
        (F.col("PickupTimeID") % 100).cast("int").alias("MinuteNumber"),
        "PassengerCount", "TripDistanceMiles", "FareAmount",
    )


# --- DuckDB statements ------------------------------------------------------------------

_CONVERTED_SQL = f"""
SELECT MedallionID, DateID, PickupTimeID, PickupGeographyID, PassengerCount,
       {lenient_decimal_sql('TripDistanceMiles')} AS TripDistanceMiles, {lenient_decimal_sql('FareAmount')} AS FareAmount,
       {lenient_decimal_sql('TipAmount')} AS TipAmount, {lenient_decimal_sql('TotalAmount')} AS TotalAmount, PaymentType
FROM trip
"""

_TRIP_STATUS_SQL = (
    "CASE WHEN DateID IS NULL THEN 'Invalid DateID' WHEN PickupGeographyID IS NULL THEN 'Invalid GeographyID' "
    "WHEN TotalAmount IS NULL THEN 'Missing TotalAmount' "
    "WHEN coalesce(NOT (TripDistanceMiles > 0), true) THEN 'Invalid TripDistanceMiles' ELSE 'Valid' END"
)

VALIDATION_LABELS_SQL = f"""
SELECT MedallionID, DateID, PickupTimeID, PickupGeographyID, PassengerCount, TotalAmount, TripDistanceMiles,
       {_TRIP_STATUS_SQL} AS ValidationStatus
FROM ({_CONVERTED_SQL}) WHERE DateID IS NOT NULL
"""

CLEAN_TRIPS_SQL = f"SELECT * FROM ({_CONVERTED_SQL}) WHERE DateID IS NOT NULL AND ({_TRIP_STATUS_SQL}) = 'Valid'"

SUMMARY_SQL = f"""
SELECT DateID, PickupGeographyID AS GeographyID, count(*) AS TotalTrips,
       CAST(sum(TotalAmount) AS DECIMAL(18,2)) AS TotalRevenue,
       {exact_ratio_sql('sum(TripDistanceMiles)', 'count(*)', 2, to='DECIMAL(18,2)')} AS AvgDistance
FROM ({CLEAN_TRIPS_SQL}) GROUP BY DateID, PickupGeographyID
"""

LAYER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM trip) AS SourceRows,
       (SELECT count(*) FROM trip WHERE DateID IS NOT NULL) AS StageRows,
       (SELECT count(*) FROM ({CLEAN_TRIPS_SQL})) AS CleanRows,
       (SELECT count(*) FROM ({SUMMARY_SQL})) AS SummaryRows
"""

CONTROL_TOTALS_SQL = f"""
SELECT count(*) AS SummaryRows, CAST(sum(TotalTrips) AS BIGINT) AS TripsRepresented,
       CAST(sum(TotalRevenue) AS DECIMAL(18,2)) AS TotalRevenue
FROM ({SUMMARY_SQL})
"""

TOP_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, CityName) AS INTEGER) AS Rank, *
FROM (
  SELECT c.CityName, CAST(sum(s.TotalTrips) AS BIGINT) AS TotalTrips,
         CAST(sum(s.TotalRevenue) AS DECIMAL(18,2)) AS Revenue,
         {exact_ratio_sql('sum(s.AvgDistance)', 'count(s.AvgDistance)', 6, to='DECIMAL(38,6)')} AS AvgDistance
  FROM ({SUMMARY_SQL}) s JOIN city c ON s.GeographyID = c.CityID
  GROUP BY c.CityName
)
ORDER BY Revenue DESC, CityName LIMIT 20
"""

TOP_FARES_SQL = f"""
SELECT TripDistanceMiles, PassengerCount, FareAmount, TipAmount FROM ({_CONVERTED_SQL})
WHERE PassengerCount > 0 AND FareAmount IS NOT NULL
ORDER BY FareAmount DESC, TripDistanceMiles DESC NULLS LAST, TipAmount DESC NULLS LAST,
         PassengerCount DESC NULLS LAST
LIMIT 50
"""

HOURLY_RANK_SQL = f"""
SELECT HourlyBucket, TotalRevenue,
       CAST(dense_rank() OVER (ORDER BY TotalRevenue DESC NULLS LAST) AS INTEGER) AS RevenueRank
FROM (SELECT CAST(PickupTimeID // 100 AS INTEGER) AS HourlyBucket,
             CAST(sum(FareAmount + TipAmount) AS DECIMAL(18,2)) AS TotalRevenue
      FROM ({_CONVERTED_SQL}) WHERE PickupTimeID IS NOT NULL GROUP BY 1)
"""

_DATE_OF_KEY = "CAST(try_strptime(CAST(DateID AS VARCHAR), '%Y%m%d') AS DATE)"

WEEKDAY_HOUR_SETS_SQL = f"""
SELECT IsWeekday, HourlyBucket, count(*) AS TripCount
FROM (SELECT dayofweek({_DATE_OF_KEY}) BETWEEN 1 AND 5 AS IsWeekday,
             CAST(PickupTimeID // 100 AS INTEGER) AS HourlyBucket
      FROM trip WHERE PickupTimeID IS NOT NULL AND DateID IS NOT NULL)
GROUP BY GROUPING SETS ((IsWeekday, HourlyBucket), (IsWeekday), ())
"""

DAILY_RUNNING_SQL = f"""
SELECT CalendarDate, DailyFare,
       CAST(sum(DailyFare) OVER (ORDER BY CalendarDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS RunningTotalFare
FROM (SELECT {_DATE_OF_KEY} AS CalendarDate, CAST(sum(FareAmount) AS DECIMAL(18,2)) AS DailyFare
      FROM ({_CONVERTED_SQL}) WHERE DateID IS NOT NULL GROUP BY 1)
"""

PASSENGER_DISTRIBUTION_SQL = "SELECT PassengerCount, count(*) AS TripCount FROM trip GROUP BY PassengerCount"

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE FareAmount IS NULL) AS NullFareAmountRows,
       count(*) FILTER (WHERE TripDistanceMiles IS NULL) AS NullDistanceRows, count(*) AS TotalRows
FROM trip
"""

CALENDAR_DETAIL_SQL = f"""
SELECT {_DATE_OF_KEY} AS Date, CAST(PickupTimeID // 100 AS INTEGER) AS HourNumber,
       CAST(PickupTimeID % 100 AS INTEGER) AS MinuteNumber, PassengerCount, TripDistanceMiles, FareAmount
FROM ({_CONVERTED_SQL}) WHERE DateID IS NOT NULL AND PickupTimeID IS NOT NULL
"""
