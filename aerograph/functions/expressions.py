"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare model of the network statistics job: a fixed 50 per leg plus 1/20 per mile.
FARE_BASE = 50.0
FARE_PER_MILE_DIVISOR = 20
# The same fare in exact integer units of 1/20: 1000 units per leg plus one per mile.
FARE_UNITS_PER_LEG = 1000

# Mean earth radius in statute miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8

# Label of an airport that never departs, as used in route descriptions.
NOWHERE = "nowhere"


def fare(dist: Column) -> Column:
    """Price of one leg: 50 + dist / 20, in floating point."""
    return F.lit(FARE_BASE) + dist.cast("double") / F.lit(float(FARE_PER_MILE_DIVISOR))


def fare_units(dist: Column) -> Column:
    """Cost of one leg in 1/20 fare units (1000 + dist), exact for whole miles."""
    return F.lit(float(FARE_UNITS_PER_LEG)) + dist.cast("double")


def fare_from_units(units: Column) -> Column:
    """Turn a sum of fare units back into a fare."""
    return units.cast("double") / F.lit(float(FARE_PER_MILE_DIVISOR))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def route_distance(dist: Column) -> Column:
    """Edge weight of a route: a missing distance counts as 0."""
    return F.coalesce(dist.cast("int"), F.lit(0))


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(d, "month")
