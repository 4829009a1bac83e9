"""Questions about scheduled times: earliest arrivals, and aircraft that come in late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.session import Scratch

CONNECT_MINUTES = 45         # least time between two flights of an itinerary
LATE_MINUTES = 15            # delays above this count as late


def timetable(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``org_id, dest_id, departs_at, arrives_at`` in UTC for flights with a usable schedule.

    A departure time is a whole hhmm number, a duration a whole number of minutes above
    0, and the origin must have a UTC offset.
    """
    offsets = (airports.where("utc_offset_min is not null")
               .select(F.col("airport_id").alias("org_id"), "utc_offset_min").distinct())
    time = F.col("crsdeptime").cast("int")
    usable = ((F.col("crsdeptime") == time) & time.between(0, 2359) & (time % 100 < 60)
              & (F.col("crselapsedtime") == F.floor("crselapsedtime")) & (F.col("crselapsedtime") > 0)
              & F.col("dest_id").isNotNull() & F.col("fl_date").isNotNull())
    minutes = F.floor(time / 100) * 60 + time % 100 - F.col("utc_offset_min")
    zero = F.lit(0)

    def later(start, span):
        return start + F.make_dt_interval(zero, zero, span.cast("int"))

    return (flights.where(usable).join(offsets, "org_id")
            .withColumn("departs_at", later(F.col("fl_date").cast("timestamp_ntz"), minutes))
            .select("org_id", "dest_id", "departs_at", later(F.col("departs_at"), F.col("crselapsedtime")).alias("arrives_at")))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for steps that read it more than once."""
    df.write.parquet(path := Scratch(df.sparkSession, "timetable").path(name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connections(legs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``origin_id, via, dest_id``: the airports where travellers of ``pairs`` can change planes.

    Each pair looks through the routes of the end that has fewer, so a large hub does not
    list all its routes for every small airport that it is asked for with.
    """
    routes = _stored(legs.select("org_id", "dest_id").distinct(), "routes")
    out = routes.select(F.col("org_id").alias("origin_id"), F.col("dest_id").alias("via"))
    into = routes.select(F.col("org_id").alias("via"), "dest_id")
    sized = (pairs.join(out.groupBy("origin_id").agg(F.count("*").alias("n_out")), "origin_id")
             .join(into.groupBy("dest_id").agg(F.count("*").alias("n_into")), "dest_id"))
    from_origin = sized.where("n_out <= n_into").join(out, "origin_id").join(into, ["via", "dest_id"], "left_semi")
    from_dest = sized.where("n_out > n_into").join(into, "dest_id").join(out, ["origin_id", "via"], "left_semi")
    return from_origin.unionByName(from_dest).select("origin_id", "via", "dest_id")


def itineraries(legs: DataFrame, pairs: DataFrame, connect: int = CONNECT_MINUTES) -> DataFrame:
    """``origin_id, dest_id, departs_at, arrives_at, legs, via``: all direct flights of ``pairs``
    and, for every flight that can end a connection, the latest flight that reaches it.

    No other first flight can be better: it would leave earlier and arrive no sooner.  That
    flight is found in one pass over the arrivals and departures between an origin
    and a connecting airport, in order of time.  Connecting airports are found from the routes
    first, so flights are only repeated for origins that they can serve.
    """
    direct = (legs.join(pairs, (F.col("org_id") == F.col("origin_id")) & (legs["dest_id"] == pairs["dest_id"]), "left_semi")
              .select(F.col("org_id").alias("origin_id"), "dest_id", "departs_at", "arrives_at",
                      F.lit(1).alias("legs"), F.lit(None).cast("long").alias("via")))
    changes = _stored(connections(legs, pairs), "connections")
    second = (legs.withColumnRenamed("org_id", "via").join(changes, ["via", "dest_id"])
              .select("origin_id", "via", (F.col("departs_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(connect))).alias("at"),
                      F.lit(None).cast("timestamp_ntz").alias("first_departs"), "dest_id", "arrives_at"))
    served = changes.select(F.col("origin_id").alias("org_id"), F.col("via").alias("dest_id")).distinct()
    first = (legs.join(served, ["org_id", "dest_id"], "left_semi")
             .select(F.col("org_id").alias("origin_id"), F.col("dest_id").alias("via"), F.col("arrives_at").alias("at"),
                     F.col("departs_at").alias("first_departs"), F.lit(None).cast("long").alias("dest_id"),
                     F.lit(None).cast("timestamp_ntz").alias("arrives_at")))
    # Rows with the same time see each other, so a flight that arrives just in time counts.
    so_far = Window.partitionBy("origin_id", "via").orderBy("at")
    connected = (first.unionByName(second).withColumn("departs_at", F.max("first_departs").over(so_far))
                 .where("dest_id is not null and departs_at is not null")
                 .select("origin_id", "dest_id", "departs_at", "arrives_at", F.lit(2).alias("legs"), "via"))
    return direct.unionByName(connected)


def next_flights(requests: DataFrame, legs: DataFrame, connect: int = CONNECT_MINUTES) -> DataFrame:
    """``request_id, legs, via, departs_at, arrives_at`` for every row of ``requests``.

    The itinerary, direct or with one connection, leaves at or after ``requested_at`` and
    arrives first; ties go to fewer legs, the later departure and the smaller ``via``.
    Without one the columns are NULL.

    Requests meet the itineraries of their airports day by day, so a pair that is asked for
    very often is spread over tasks.  The best of all later days is one row per day.
    """
    pair, day = ["origin_id", "dest_id"], F.col("at").cast("date").alias("day")
    asks = F.coalesce((F.col("origin_id") != F.col("dest_id")) & F.col("requested_at").isNotNull(), F.lit(False))
    asked = requests.where(asks)
    best = F.struct("arrives_at", "legs", (-F.unix_micros(F.col("departs_at").cast("timestamp"))).alias("early"), "via", "departs_at")
    options = (_stored(itineraries(legs, asked.select(*pair).distinct(), connect), "itineraries")
               .select(*pair, F.col("departs_at").alias("at"), best.alias("best"), F.lit(None).cast("long").alias("request_id")))
    events = options.unionByName(asked.select(*pair, F.col("requested_at").alias("at"), F.lit(None).cast(
        options.schema["best"].dataType).alias("best"), "request_id")).select("*", day)
    same_day = Window.partitionBy(*pair, "day").orderBy(F.desc("at"))
    after = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*pair, "day").agg(F.min("best").alias("best")).select(*pair, "day", F.min("best").over(after).alias("later"))
    found = (events.withColumn("today", F.min("best").over(same_day)).where("request_id is not null")
             .join(days, [*pair, "day"]).select("request_id", F.least("today", "later").alias("best")))
    others = requests.where(~asks).select("request_id", F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return found.unionByName(others).select("request_id", "best.legs", "best.via", "best.departs_at", "best.arrives_at")


def late_aircraft(flights: DataFrame) -> DataFrame:
    """Per origin, flights whose aircraft came in before them that day, by how late it and they were.

    The feeder is the aircraft's last flight into the origin that was scheduled to depart
    earlier.  Arrivals and departures of an aircraft at an airport are read in order of time,
    each departure after all earlier arrivals.  They go to that order as they are: hardly any
    two share a time, so summing them up first would only fill memory.
    """
    known = flights.where("tailnum is not null and fl_date is not null and crsdeptime is not null")
    late_out = F.coalesce(F.col("depdelaymins") > LATE_MINUTES, F.lit(False))
    events = (known.select("tailnum", "fl_date", "crsdeptime", F.explode(F.array(
        F.struct(F.col("org_id").alias("airport"), F.lit(False).alias("arrives"), F.lit(None).cast("double").alias("arrdelay"),
                 late_out.cast("int").alias("late")),
        F.struct(F.col("dest_id").alias("airport"), F.lit(True).alias("arrives"), "arrdelay", F.lit(0).alias("late")))).alias("end"))
        .select("tailnum", "fl_date", "crsdeptime", "end.*").where("airport is not null"))
    # At equal times departures come first, so they do not see those arrivals; the largest delay comes last.
    before = (Window.partitionBy("tailnum", "fl_date", "airport").orderBy("crsdeptime", "arrives", F.asc_nulls_first("arrdelay"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    feeder = F.last(F.when(F.col("arrives"), F.struct("arrdelay")), ignorenulls=True).over(before)
    fed = events.withColumn("feeder", feeder).where("not arrives and feeder is not null").withColumn("n", F.lit(1))
    late, on_time = F.col("feeder.arrdelay") > LATE_MINUTES, F.col("feeder.arrdelay") <= LATE_MINUTES

    def total(condition, count):
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    return fed.groupBy(F.col("airport").alias("org_id")).agg(
        F.sum("n").alias("fed"), total(late, "n").alias("late_in"), total(late, "late").alias("late_in_late_out"),
        total(on_time, "n").alias("on_time_in"), total(on_time, "late").alias("on_time_in_late_out"))
