"""Jobs over the flight history: defaults, previews, time series and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerograph.operators import history as h
from aerograph.operators.timetable import late_aircraft
from aerograph.sources import tables

_FEED_TEXT = ["dofm", "dofw", "carrier", "tailnum", "origin", "dest"]
_FEED_NUM = ["flnum", "org_id", "dest_id", "crsdeptime", "deptime", "depdelaymins", "crsarrtime",
             "arrtime", "arrdelay", "crselapsedtime", "dist"]


def flights_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The flight table with loader defaults filled in: 0 for numbers, '' for text."""
    return h.fill_defaults(tables.flights(spark, folder))


FLIGHTS_FILL_DEFAULTS_SQL = "SELECT " + ", ".join(
    [f"COALESCE({c}, '') AS {c}" if c in _FEED_TEXT else f"COALESCE({c}, 0) AS {c}"
     for c in tables.FEED_COLUMNS] + ["fl_date", "loaded_at"]) + " FROM flights"


def table_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n flight rows in a fixed order over all columns."""
    return h.table_preview(tables.flights(spark, folder), n)


TABLE_PREVIEW_SQL = ("SELECT CAST(ROW_NUMBER() OVER (ORDER BY "
                     + ", ".join(f"{c} ASC NULLS FIRST" for c in tables.FLIGHT_COLUMNS)
                     + ") AS INTEGER) AS rank, " + ", ".join(tables.FLIGHT_COLUMNS)
                     + " FROM flights QUALIFY rank <= 20")


def daily_network_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per operating date: flights, active airports and routes, legs not departed."""
    return h.daily_network_activity(tables.flights(spark, folder))


DAILY_NETWORK_ACTIVITY_SQL = """WITH ids AS (SELECT fl_date, org_id AS id FROM flights UNION SELECT fl_date, dest_id FROM flights),
a AS (SELECT fl_date, COUNT(*) AS airports FROM ids GROUP BY fl_date)
SELECT f.fl_date, COUNT(*) AS flights, ANY_VALUE(a.airports) AS airports,
       COUNT(DISTINCT (org_id, dest_id)) AS routes, COUNT(*) FILTER (WHERE deptime IS NULL) AS no_departure
FROM flights f JOIN a USING (fl_date) GROUP BY f.fl_date"""


def new_routes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs flown for the first time, per month."""
    return h.new_routes_by_month(tables.flights(spark, folder))


NEW_ROUTES_BY_MONTH_SQL = """SELECT date_trunc('month', first)::DATE AS month_start, COUNT(*) AS new_routes
FROM (SELECT org_id, dest_id, MIN(fl_date) AS first FROM flights GROUP BY org_id, dest_id) GROUP BY 1"""


def route_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: pairs operated, started and stopped versus the calendar month before."""
    return h.route_changes_by_month(tables.flights(spark, folder))


ROUTE_CHANGES_BY_MONTH_SQL = """WITH m AS (SELECT DISTINCT date_trunc('month', fl_date)::DATE AS month_start, org_id, dest_id FROM flights),
months AS (SELECT DISTINCT month_start FROM m WHERE month_start > (SELECT MIN(month_start) FROM m))
SELECT x.month_start,
  (SELECT COUNT(*) FROM m WHERE m.month_start = x.month_start) AS operated,
  (SELECT COUNT(*) FROM m WHERE m.month_start = x.month_start AND NOT EXISTS (
     SELECT 1 FROM m p WHERE p.month_start = (x.month_start - INTERVAL 1 MONTH)::DATE AND p.org_id = m.org_id AND p.dest_id = m.dest_id)) AS added,
  (SELECT COUNT(*) FROM m p WHERE p.month_start = (x.month_start - INTERVAL 1 MONTH)::DATE AND NOT EXISTS (
     SELECT 1 FROM m WHERE m.month_start = x.month_start AND p.org_id = m.org_id AND p.dest_id = m.dest_id)) AS dropped
FROM months x"""


def late_loaded_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Per operating date: rows, rows loaded more than 72 hours late, worst lateness."""
    return h.late_loaded_flights(tables.flights(spark, folder))


LATE_LOADED_FLIGHTS_SQL = """SELECT fl_date, COUNT(*) AS flight_rows,
  COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(fl_date::TIMESTAMP) > 72 * 3600 * 1000000::BIGINT) AS late_rows,
  MAX((epoch_us(loaded_at) - epoch_us(fl_date::TIMESTAMP)) / 3600000000.0) AS max_lateness_hours
FROM flights GROUP BY fl_date"""


def flight_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Natural flight keys occurring more than once, exact repeats told from conflicts."""
    return h.flight_duplicate_report(tables.flights(spark, folder))


FLIGHT_DUPLICATE_REPORT_SQL = ("WITH v AS (SELECT " + ", ".join(tables.FLIGHT_COLUMNS)
                               + ", COUNT(*) AS n FROM flights GROUP BY ALL)"
                               + " SELECT fl_date, carrier, flnum, org_id, SUM(n)::BIGINT AS flight_rows,"
                               + " COUNT(*) AS versions, COUNT(*) = 1 AS exact_repeat FROM v"
                               + " GROUP BY fl_date, carrier, flnum, org_id HAVING SUM(n) >= 2")


def airport_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Airport ids whose codes disagree across flight rows or with the airport master."""
    return h.airport_code_conflicts(tables.flights(spark, folder), tables.airports(spark, folder))


AIRPORT_CODE_CONFLICTS_SQL = """WITH seen AS (
  SELECT id, list_sort(list(DISTINCT code)) AS seen_codes FROM (
    SELECT org_id AS id, origin AS code FROM flights UNION ALL SELECT dest_id, dest FROM flights)
  WHERE code IS NOT NULL GROUP BY id),
touched AS (
  SELECT id, COUNT(*) AS flight_rows FROM (
    SELECT org_id AS id FROM flights UNION ALL SELECT dest_id FROM flights WHERE dest_id <> org_id) GROUP BY id)
SELECT t.id, COALESCE(s.seen_codes, []::VARCHAR[]) AS seen_codes, a.code AS master_code, t.flight_rows
FROM touched t LEFT JOIN seen s USING (id) LEFT JOIN airports a ON a.airport_id = t.id
WHERE len(COALESCE(s.seen_codes, [])) >= 2 OR a.code IS NULL
   OR len(list_filter(COALESCE(s.seen_codes, []), lambda c: c <> a.code)) > 0"""


def route_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded route distances against great-circle distances, large deviations flagged."""
    return h.route_distance_check(tables.flights(spark, folder), tables.airports(spark, folder))


ROUTE_DISTANCE_CHECK_SQL = """WITH r AS (SELECT DISTINCT org_id, dest_id, dist FROM flights WHERE dist IS NOT NULL),
g AS (SELECT r.*, (2 * 3958.8) * asin(sqrt(least(greatest(
        pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2), 0.0), 1.0))) AS great_circle
      FROM r JOIN airports a ON a.airport_id = r.org_id JOIN airports b ON b.airport_id = r.dest_id
      WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL)
SELECT org_id, dest_id, dist, great_circle,
       CASE WHEN great_circle <> 0 THEN (dist - great_circle) / great_circle END AS deviation,
       CASE WHEN great_circle = 0 THEN dist <> 0 ELSE abs((dist - great_circle) / great_circle) > 0.05 END AS flagged
FROM g"""


def airport_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per origin and scheduled departure hour: hub banks and peak load."""
    return h.airport_hourly_departures(tables.flights(spark, folder))


AIRPORT_HOURLY_DEPARTURES_SQL = """SELECT org_id, CAST(FLOOR(crsdeptime / 100) AS INTEGER) AS dep_hour, COUNT(*) AS departures
FROM flights GROUP BY ALL"""


def route_late_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and month: arrived flights and the share more than 15 minutes late."""
    return h.route_late_share_by_month(tables.flights(spark, folder))


ROUTE_LATE_SHARE_BY_MONTH_SQL = """SELECT org_id, dest_id, date_trunc('month', fl_date)::DATE AS month_start, COUNT(*) AS arrived,
       (COUNT(*) FILTER (WHERE arrdelay > 15))::DOUBLE / COUNT(*) AS late_share
FROM flights WHERE arrdelay IS NOT NULL GROUP BY ALL"""


def late_aircraft_knock_on(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, how often flights leave late after their aircraft came in late, and after it came in on time."""
    return late_aircraft(tables.flights(spark, folder))


LATE_AIRCRAFT_KNOCK_ON_SQL = """WITH l AS (SELECT *, ROW_NUMBER() OVER () AS n FROM flights),
fed AS (SELECT l.n, l.org_id, l.depdelaymins,
               FIRST(f.arrdelay ORDER BY f.crsdeptime DESC, f.arrdelay DESC NULLS LAST) AS late_in
        FROM l JOIN flights f ON f.tailnum = l.tailnum AND f.fl_date = l.fl_date AND f.dest_id = l.org_id
                             AND f.crsdeptime < l.crsdeptime
        GROUP BY l.n, l.org_id, l.depdelaymins)
SELECT org_id, COUNT(*) AS fed, COUNT(*) FILTER (late_in > 15) AS late_in,
       COUNT(*) FILTER (late_in > 15 AND depdelaymins > 15) AS late_in_late_out,
       COUNT(*) FILTER (late_in <= 15) AS on_time_in,
       COUNT(*) FILTER (late_in <= 15 AND depdelaymins > 15) AS on_time_in_late_out
FROM fed GROUP BY org_id"""
