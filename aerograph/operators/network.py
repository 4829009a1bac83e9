"""Network-level analytics over the flight table and its route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.expressions import NOWHERE, fare, route_distance
from aerograph.operators.degrees import degree_table
from aerograph.operators.graph import attach_codes, departure_codes
from aerograph.operators.ranking import top_k


def route_fares(edges: DataFrame) -> DataFrame:
    """Every edge priced at 50 + dist / 20."""
    return edges.select("src", "dst", "dist", fare(F.col("dist")).alias("fare"))


def source_seed_costs(vertices: DataFrame, source: int | None) -> DataFrame:
    """Starting cost of a single-source search: 0 at ``source``, +inf elsewhere."""
    cost = F.when(F.col("id") == F.lit(source).cast("bigint"), F.lit(0.0)).otherwise(F.lit(float("inf")))
    return vertices.select("id", cost.alias("cost"))


def longest_routes(edges: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k longest edges with their end codes (from an ``(id, code)`` table) and a sentence each."""
    best = top_k(edges, [F.desc("dist"), F.asc("src"), F.asc("dst")], k)
    best = attach_codes(best, codes, "src", "src_code")
    best = attach_codes(best, codes, "dst", "dst_code")
    src_code = F.coalesce("src_code", F.lit(NOWHERE))
    dst_code = F.coalesce("dst_code", F.lit(NOWHERE))
    description = F.concat(F.lit("The route from "), src_code, F.lit(" to "), dst_code,
                           F.lit(" is "), F.col("dist").cast("string"), F.lit(" miles."))
    return best.select("rank", "src", src_code.alias("src_code"), "dst",
                       dst_code.alias("dst_code"), "dist", description.alias("description"))


def pair_flight_counts(flights: DataFrame) -> DataFrame:
    """``(org_id, dest_id, flights)``: flight rows per airport pair."""
    return flights.groupBy("org_id", "dest_id").agg(F.count(F.lit(1)).alias("flights"))


def busiest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k airport pairs with most flight rows, ties by smaller ids."""
    ranked = top_k(pair_flight_counts(flights),
                   [F.desc("flights"), F.asc("org_id"), F.asc("dest_id")], k)
    return ranked.select("rank", "org_id", "dest_id", "flights")


def unreturned_routes(flights: DataFrame) -> DataFrame:
    """Pairs flown A to B but never B to A (self-loops excluded)."""
    pairs = pair_flight_counts(flights).where(F.col("org_id") != F.col("dest_id"))
    reverse = flights.select(F.col("dest_id").alias("org_id"), F.col("org_id").alias("dest_id")).distinct()
    return pairs.join(reverse, ["org_id", "dest_id"], "left_anti")


def parallel_route_distances(flights: DataFrame) -> DataFrame:
    """Pairs recorded with two or more distances (NULL read as 0)."""
    return (flights
            .groupBy("org_id", "dest_id")
            .agg(F.sort_array(F.collect_set(route_distance(F.col("dist")))).alias("distances"),
                 F.count(F.lit(1)).alias("flights"))
            .where(F.size("distances") >= 2))


def destination_only_airports(flights: DataFrame) -> DataFrame:
    """Airports that are arrived at but never departed from."""
    origins = flights.select(F.col("org_id").alias("id")).distinct()
    arrivals = (flights.groupBy(F.col("dest_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("arrivals"),
                     F.sort_array(F.collect_set("dest")).alias("codes")))
    return arrivals.join(origins, "id", "left_anti")


def carrier_network_stats(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, airports served, routes and aircraft."""
    base = (flights.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_distinct("org_id", "dest_id", route_distance(F.col("dist"))).alias("routes"),
                 F.count_distinct("tailnum").alias("aircraft")))
    served = (flights.select("carrier", F.explode(F.array("org_id", "dest_id")).alias("id"))
              .distinct().groupBy("carrier").agg(F.count(F.lit(1)).alias("airports")))
    joined = base.alias("b").join(served.alias("s"),
                                  F.col("b.carrier").eqNullSafe(F.col("s.carrier")), "left")
    return joined.select(F.col("b.carrier").alias("carrier"), "flights",
                         F.coalesce("airports", F.lit(0)).alias("airports"), "routes", "aircraft")


def airport_profiles(flights: DataFrame, edges: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per vertex: code, master attributes, route degrees and traffic."""
    degrees = degree_table(edges).select("id", "in_degree", "out_degree")
    traffic = (flights.select(F.explode(F.array(
        F.struct(F.col("org_id").alias("id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_id").alias("id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("t"))
        .groupBy(F.col("t.id").alias("id"))
        .agg(F.sum("t.dep").cast("bigint").alias("departures"),
             F.sum("t.arr").cast("bigint").alias("arrivals")))
    master = airports.select(F.col("airport_id").alias("id"), "name", "city", "country")
    return (degrees.join(departure_codes(flights), "id", "left")
            .join(master, "id", "left")
            .join(traffic, "id", "left")
            .select("id", "code", "name", "city", "country", "in_degree", "out_degree",
                    F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals")))


def airport_delay_stats(flights: DataFrame) -> DataFrame:
    """Per origin: departures, legs without departure, mean delay, on-time share."""
    arrived = F.col("arrdelay").isNotNull()
    return (flights.groupBy("org_id")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("deptime").isNull()).alias("no_departure"),
                 F.avg("depdelaymins").alias("avg_depdelay"),
                 (F.count_if(arrived & (F.col("arrdelay") <= 15))
                  / F.nullif(F.count_if(arrived), F.lit(0))).alias("on_time_share")))


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per airport pair: flights, arrivals, mean arrival delay, share over 15 minutes late."""
    arrived = F.col("arrdelay").isNotNull()
    return (flights.groupBy("org_id", "dest_id")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(arrived).alias("arrived"),
                 F.avg("arrdelay").alias("avg_arrdelay"),
                 (F.count_if(arrived & (F.col("arrdelay") > 15))
                  / F.nullif(F.count_if(arrived), F.lit(0))).alias("late_share")))
