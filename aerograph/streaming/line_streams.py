"""Structured Streaming over landed feed lines.

Sources are file streams of Parquet line tables (one or many files; new files
are picked up in arrival order).  Sinks are written from ``foreachBatch``
into one folder per micro-batch id, overwritten on replay, so a batch that is
re-run after a failure or restart replaces its own output instead of adding
to it; together with the query checkpoint this gives exactly-once results.
Final tables are compacted from those folders at read time.  Counts that must not
count a file line twice are kept by operating day instead (``recount_days``).

Progress and operator state live in a checkpoint folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.functions.expressions import route_distance
from aerograph.operators import paths as p
from aerograph.operators.iterate import path_exists
from aerograph.sources import feed
from aerograph.sources.snapshots import SnapshotTable
from aerograph.sources.tables import FLIGHT_LINES_SCHEMA

LATE_AFTER_DAYS = 4


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landed lines from a folder, or from one table file."""
    reader = spark.readStream.schema(FLIGHT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (resumable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything written by ``_write_batch`` under ``folder``, with ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the latest batch per key (update-mode outputs compacted)."""
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _accepted(lines: DataFrame) -> DataFrame:
    return feed.parse_feed_lines(lines).where("accepted")


# ------------------------------------------------------------------ ingest


def ingest_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Validate streamed lines; accepted rows and quarantined lines per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_feed_lines(batch).withColumn(
            "outcome", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")))
        parsed.drop("accepted").write.mode("overwrite").partitionBy("outcome").parquet(
            f"{out}/batch_id={batch_id}")
    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantine) written by ``ingest_stream``."""
    sample = feed.parse_feed_lines(spark.createDataFrame([], FLIGHT_LINES_SCHEMA)).drop("accepted")
    schema = T.StructType(list(sample.schema.fields) + [T.StructField("outcome", T.StringType())])
    rows = read_batches(spark, out, schema)
    return (rows.where(F.col("outcome") == "accepted").select(*feed.ACCEPTED_COLUMNS),
            rows.where(F.col("outcome") == "rejected").select(*feed.QUARANTINE_COLUMNS))


# ------------------------------------------------- counts per operating day


FIRST_DELIVERY_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_id", T.LongType()), T.StructField("fl_date", T.DateType()),
    T.StructField("org_id", T.LongType()), T.StructField("dest_id", T.LongType())])


def recount_days(lines: DataFrame, wanted: Column, count: Callable[[DataFrame], DataFrame],
                 out: str, checkpoint: str) -> None:
    """Keep counts of accepted lines current, each file line counted once by its earliest delivery.

    First deliveries are a stored table partitioned by operating day, not operator
    state.  A batch reads and rewrites only the days of its files and counts those
    days anew, so results do not depend on the order of files, on batch boundaries or
    on how late a file is delivered again, and a repeated batch changes nothing.
    ``count`` turns first deliveries into rows that keep their ``day``.
    """
    spark = lines.sparkSession
    seen = SnapshotTable(spark, f"{out}/lines", partition_col="day")
    counts = SnapshotTable(spark, f"{out}/counts", partition_col="day")

    def day(date: Column) -> Column:
        return F.coalesce(date.cast("string"), F.lit("undated")).alias("day")

    def write(batch: DataFrame, batch_id: int) -> None:
        # One value per operating day: a calendar-bounded list.
        days = [r[0] for r in batch.select(day(feed.file_operating_date(F.col("file_name")))).distinct().collect()]
        rows = _accepted(batch).where(wanted).select(day(F.col("fl_date")), *FIRST_DELIVERY_SCHEMA.names[1:])
        known = seen.read(days, FIRST_DELIVERY_SCHEMA)
        rows = rows if known is None else known.unionByName(rows)
        keys, values = FIRST_DELIVERY_SCHEMA.names[:3], FIRST_DELIVERY_SCHEMA.names[3:]
        first = rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias("first"))
        seen.commit_partitions(first.select(*keys, "first.*"))
        counts.commit_partitions(count(seen.read(days, FIRST_DELIVERY_SCHEMA)))
    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def recounted(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The current counts of all days."""
    found = SnapshotTable(spark, f"{out}/counts", partition_col="day")
    return spark.createDataFrame([], schema) if not found.folders() else found.read(schema=schema)


# ------------------------------------------------------------- route counts


ROUTE_COUNT_SCHEMA = T.StructType([T.StructField("org_id", T.LongType()),
                                   T.StructField("dest_id", T.LongType()),
                                   T.StructField("flights", T.LongType())])


def route_flight_counts_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Running flights per airport pair; a file line counts once over all deliveries."""
    def count(known: DataFrame) -> DataFrame:
        return known.groupBy("day", "org_id", "dest_id").agg(F.count(F.lit(1)).alias("flights"))

    recount_days(lines, F.col("org_id").isNotNull() & F.col("dest_id").isNotNull(), count, out, checkpoint)


def route_flight_counts(spark: SparkSession, out: str) -> DataFrame:
    days = recounted(spark, out, ROUTE_COUNT_SCHEMA)
    return days.groupBy("org_id", "dest_id").agg(F.sum("flights").alias("flights"))


# ------------------------------------------------------------------ degrees


DEGREE_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                              T.StructField("in_degree", T.LongType()),
                              T.StructField("out_degree", T.LongType())])


def degree_updates_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """In- and out-degrees over distinct routes, updated as new routes appear."""
    routes = (_accepted(lines)
              .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull())
              .select("org_id", "dest_id", route_distance(F.col("dist")).alias("dist"))
              .dropDuplicates(["org_id", "dest_id", "dist"]))
    ends = routes.select(F.explode(F.array(
        F.struct(F.col("org_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dest_id").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    degrees = (ends.groupBy(F.col("e.id").alias("id"))
               .agg(F.sum("e.i").cast("bigint").alias("in_degree"),
                    F.sum("e.o").cast("bigint").alias("out_degree")))
    run_available(degrees.writeStream.outputMode("update")
                  .foreachBatch(lambda df, i: _write_batch(df, out, i)), checkpoint)


def degree_updates(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out, DEGREE_SCHEMA), ["id"], ["in_degree", "out_degree"])


# ------------------------------------------------------- daily departures


DEPARTURE_SCHEMA = T.StructType([T.StructField("fl_date", T.DateType()),
                                 T.StructField("org_id", T.LongType()),
                                 T.StructField("departures", T.LongType()),
                                 T.StructField("late_lines", T.LongType())])


def daily_departures_stream(lines: DataFrame, out: str, checkpoint: str,
                            late_after_days: int = LATE_AFTER_DAYS) -> None:
    """Departures per operating date and origin, late-landing lines counted apart.

    A line is late when its first delivery lands ``late_after_days`` or more after
    its operating date; late lines never add to departures.  Lines of files
    without a date are never late.
    """
    deadline = F.to_timestamp_ntz(F.date_add("fl_date", late_after_days).cast("string"))
    late = F.coalesce(F.col("landed_at") >= deadline, F.lit(False))

    def count(known: DataFrame) -> DataFrame:
        return known.groupBy("day", "fl_date", "org_id").agg(
            F.count_if(~late).alias("departures"), F.count_if(late).alias("late_lines"))

    recount_days(lines, F.col("org_id").isNotNull(), count, out, checkpoint)


def daily_departures(spark: SparkSession, out: str) -> DataFrame:
    return recounted(spark, out, DEPARTURE_SCHEMA)


# ------------------------------------------------------- new route alerts


ALERT_SCHEMA = T.StructType([T.StructField("org_id", T.LongType()),
                             T.StructField("dest_id", T.LongType()),
                             T.StructField("first_landed_at", T.TimestampNTZType()),
                             T.StructField("first_line_id", T.LongType()),
                             T.StructField("lines", T.LongType())])


def new_route_alerts_stream(lines: DataFrame, history: DataFrame, out: str, checkpoint: str) -> None:
    """Pairs seen in the stream but never in the history; each alerted once.

    The flown pairs are stored when the stream first starts, so that batches do not
    read the history again.
    """
    stored = SnapshotTable(lines.sparkSession, f"{out}/flown")
    if stored.folders() is None:
        stored.commit(history.select("org_id", "dest_id").distinct())
    flown = stored.read()
    pairs = (_accepted(lines)
             .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull())
             .join(flown, ["org_id", "dest_id"], "left_anti")
             .groupBy("org_id", "dest_id")
             .agg(F.min(F.struct("landed_at", "line_id")).alias("first"),
                  F.count(F.lit(1)).alias("lines"))
             .select("org_id", "dest_id", F.col("first.landed_at").alias("first_landed_at"),
                     F.col("first.line_id").alias("first_line_id"), "lines"))
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/state", batch_id)
        earlier = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
        fresh = batch.join(earlier.select("org_id", "dest_id"), ["org_id", "dest_id"], "left_anti")
        _write_batch(fresh, f"{out}/alerts", batch_id)
    run_available(pairs.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def new_route_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Current figures per alerted pair."""
    return latest_per_key(read_batches(spark, f"{out}/state", ALERT_SCHEMA), ["org_id", "dest_id"],
                          ["first_landed_at", "first_line_id", "lines"])


def alerts_sent(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as emitted, one per pair, with the batch that raised it."""
    return read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)


# ------------------------------------------------- landmark refresh


EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
                            T.StructField("dist", T.IntegerType())])


def landmark_refresh_stream(lines: DataFrame, history: DataFrame, landmarks: DataFrame,
                            out: str, checkpoint: str) -> None:
    """Distances to landmarks kept current as new routes stream in.

    The history's edges are stored once; each batch appends only routes not
    seen before and, if there are any, continues the previous distances from
    the destinations of the new edges instead of searching from scratch.
    Each refreshed result is committed as a new snapshot.
    """
    spark = lines.sparkSession
    edges_dir = f"{out}/edges"
    result = SnapshotTable(spark, f"{out}/distances")
    marks = landmarks.select(F.col("airport_id").alias("root")).distinct()
    if result.folders() is None:
        base = history.select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                              route_distance(F.col("dist")).alias("dist")).distinct()
        base.write.mode("overwrite").parquet(f"{edges_dir}/batch_id=-1")
        all_edges = read_batches(spark, edges_dir, EDGE_SCHEMA).select("src", "dst", "dist")
        result.commit(p.relax(all_edges, marks, mode=p.DISTANCE, reverse=True,
                              label="landmark-refresh").state)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = (_accepted(batch)
               .where(F.col("org_id").isNotNull() & F.col("dest_id").isNotNull())
               .select(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"),
                       route_distance(F.col("dist")).alias("dist")).distinct())
        known = read_batches(spark, edges_dir, EDGE_SCHEMA).where(F.col("batch_id") < batch_id)
        fresh = new.join(known.select("src", "dst", "dist"), ["src", "dst", "dist"], "left_anti")
        _write_batch(fresh, edges_dir, batch_id)
        fresh = read_batches(spark, edges_dir, EDGE_SCHEMA).where(F.col("batch_id") == batch_id)
        if fresh.limit(1).count() == 0:
            return
        all_edges = read_batches(spark, edges_dir, EDGE_SCHEMA).where(F.col("batch_id") <= batch_id)
        previous = result.read()
        touched = fresh.select(F.col("dst").alias("id")).distinct().withColumn("t", F.lit(True))
        start = (previous.join(touched, "id", "left")
                 .select("root", "id", "d", F.col("t").isNotNull().alias("is_new")))
        vertices = all_edges.select(F.explode(F.array("src", "dst")).alias("root")).distinct()
        new_seeds = (marks.join(vertices, "root", "left_semi")
                     .join(previous.where(F.col("root") == F.col("id")).select("root"), "root", "left_anti")
                     .select("root", F.col("root").alias("id"), F.lit(0).cast("bigint").alias("d"),
                             F.lit(True).alias("is_new")))
        state = p.relax(all_edges.select("src", "dst", "dist"), marks, mode=p.DISTANCE, reverse=True,
                        label="landmark-refresh", start=start.unionByName(new_seeds)).state
        result.commit(state)
    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def landmark_refresh(spark: SparkSession, out: str) -> DataFrame:
    state = SnapshotTable(spark, f"{out}/distances").read()
    return state.select("id", F.col("root").alias("landmark"), F.col("d").cast("double").alias("distance"))
