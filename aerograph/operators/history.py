"""Time-based and data-quality views of the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.functions.expressions import haversine_miles, month_start
from aerograph.operators.ranking import top_k
from aerograph.sources.tables import FEED_NUMERIC_COLUMNS, FEED_STRING_COLUMNS, FLIGHT_COLUMNS

FLIGHT_KEY = ["fl_date", "carrier", "flnum", "org_id"]
LATE_LOAD_HOURS = 72


def fill_numbers(flights: DataFrame) -> DataFrame:
    """Missing numbers become 0; other values, NaN among them, are unchanged."""
    types = dict(flights.dtypes)
    return flights.withColumns({c: F.coalesce(c, F.lit(0).cast(types[c])) for c in FEED_NUMERIC_COLUMNS})


def fill_defaults(flights: DataFrame) -> DataFrame:
    """Missing numbers become 0 and missing texts ''; other values unchanged."""
    return fill_numbers(flights).withColumns({c: F.coalesce(c, F.lit("")) for c in FEED_STRING_COLUMNS})


def table_preview(flights: DataFrame, n: int = 20) -> DataFrame:
    """The n first rows ordered by all columns ascending, NULLs first, numbered."""
    order = [F.col(c).asc_nulls_first() for c in FLIGHT_COLUMNS]
    return top_k(flights.select(*FLIGHT_COLUMNS), order, n).select("rank", *FLIGHT_COLUMNS)


def daily_network_activity(flights: DataFrame) -> DataFrame:
    """Per operating date: flights, active airports, active routes, legs not departed."""
    base = (flights.groupBy("fl_date")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_distinct("org_id", "dest_id").alias("routes"),
                 F.count_if(F.col("deptime").isNull()).alias("no_departure")))
    active = (flights.select("fl_date", F.explode(F.array("org_id", "dest_id")).alias("id"))
              .distinct().groupBy("fl_date").agg(F.count(F.lit(1)).alias("airports")))
    return (base.join(active, "fl_date", "left")
            .select("fl_date", "flights", "airports", "routes", "no_departure"))


def new_routes_by_month(flights: DataFrame) -> DataFrame:
    """How many airport pairs are flown for the first time in each month."""
    first = flights.groupBy("org_id", "dest_id").agg(F.min("fl_date").alias("first"))
    return (first.groupBy(month_start(F.col("first")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("new_routes")))


def route_changes_by_month(flights: DataFrame) -> DataFrame:
    """Per month after the first: pairs operated, added and dropped versus the month before."""
    flown = flights.select(month_start(F.col("fl_date")).alias("month_start"),
                           "org_id", "dest_id").distinct()
    prior = flown.select(F.add_months("month_start", 1).alias("month_start"),
                         "org_id", "dest_id", F.lit(True).alias("before"))
    cur = flown.withColumn("now", F.lit(True))
    both = cur.join(prior, ["month_start", "org_id", "dest_id"], "full_outer")
    counts = (both.groupBy("month_start")
              .agg(F.count_if(F.col("now").isNotNull()).alias("operated"),
                   F.count_if(F.col("now").isNotNull() & F.col("before").isNull()).alias("added"),
                   F.count_if(F.col("now").isNull() & F.col("before").isNotNull()).alias("dropped")))
    # One row per calendar month present: a tiny table, so a global window is cheap.
    months = (flown.select("month_start").distinct()
              .withColumn("m0", F.min("month_start").over(Window.partitionBy()))
              .where(F.col("month_start") > F.col("m0")).select("month_start"))
    return (counts.join(months, "month_start", "left_semi")
            .select("month_start", "operated", "added", "dropped"))


def late_loaded_flights(flights: DataFrame, late_hours: int = LATE_LOAD_HOURS) -> DataFrame:
    """Per operating date: rows, rows loaded more than ``late_hours`` late, worst lateness."""
    # The difference of two wall-clock values, whatever the time zone of the session.
    late = F.col("loaded_at").cast("timestamp_ntz") - F.col("fl_date").cast("timestamp_ntz")
    lateness = late.cast("interval second").cast("decimal(18, 6)").cast("double") / F.lit(3600.0)
    return (flights.select("fl_date", lateness.alias("h"))
            .groupBy("fl_date")
            .agg(F.count(F.lit(1)).alias("flight_rows"),
                 F.count_if(F.col("h") > late_hours).alias("late_rows"),
                 F.max("h").alias("max_lateness_hours")))


def flight_duplicate_report(flights: DataFrame) -> DataFrame:
    """Natural flight keys seen twice or more, with the number of distinct versions."""
    versions = flights.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*FLIGHT_KEY)
            .agg(F.sum("n").alias("flight_rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("flight_rows") >= 2)
            .withColumn("exact_repeat", F.col("versions") == 1))


def airport_code_conflicts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids whose recorded codes disagree with each other or with the master."""
    seen = (flights.select(F.explode(F.array(
                F.struct(F.col("org_id").alias("id"), F.col("origin").alias("code")),
                F.struct(F.col("dest_id").alias("id"), F.col("dest").alias("code")))).alias("s"))
            .where(F.col("s.code").isNotNull())
            .select("s.id", "s.code").distinct()
            .groupBy("id").agg(F.sort_array(F.collect_list("code")).alias("seen_codes")))
    touched = (flights.select(F.explode(F.array_distinct(F.array("org_id", "dest_id"))).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("flight_rows")))
    master = airports.select(F.col("airport_id").alias("id"), F.col("code").alias("master_code"))
    out = (touched.join(seen, "id", "left")
           .withColumn("seen_codes", F.coalesce("seen_codes", F.array().cast("array<string>")))
           .join(master, "id", "left"))
    differs = F.exists("seen_codes", lambda c: c != F.col("master_code"))
    return (out.where((F.size("seen_codes") >= 2) | F.col("master_code").isNull() | differs)
            .select("id", "seen_codes", "master_code", "flight_rows"))


def route_distance_check(flights: DataFrame, airports: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Recorded route distance versus the great-circle distance of the two airports."""
    routes = flights.where(F.col("dist").isNotNull()).select("org_id", "dest_id", "dist").distinct()
    geo = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = geo.select(F.col("airport_id").alias("org_id"), F.col("latitude").alias("lat1"),
                   F.col("longitude").alias("lon1"))
    b = geo.select(F.col("airport_id").alias("dest_id"), F.col("latitude").alias("lat2"),
                   F.col("longitude").alias("lon2"))
    gc = haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    out = routes.join(a, "org_id").join(b, "dest_id").withColumn("great_circle", gc)
    deviation = F.when(F.col("great_circle") != 0,
                       (F.col("dist") - F.col("great_circle")) / F.col("great_circle"))
    flagged = F.when(F.col("great_circle") == 0, F.col("dist") != 0).otherwise(
        F.abs(F.col("deviation")) > tolerance)
    return (out.withColumn("deviation", deviation).withColumn("flagged", flagged)
            .select("org_id", "dest_id", "dist", "great_circle", "deviation", "flagged"))


def airport_hourly_departures(flights: DataFrame) -> DataFrame:
    """Departures per origin and scheduled departure hour (NULL when unscheduled)."""
    hour = F.floor(F.col("crsdeptime") / 100).cast("int")
    return (flights.groupBy("org_id", hour.alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("departures")))


def route_late_share_by_month(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per route and month: arrived flights and the share more than ``late_minutes`` late."""
    arrived = F.col("arrdelay").isNotNull()
    return (flights.where(arrived)
            .groupBy("org_id", "dest_id", month_start(F.col("fl_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("arrived"),
                 (F.count_if(F.col("arrdelay") > late_minutes) / F.count(F.lit(1))).alias("late_share")))
