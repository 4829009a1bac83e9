"""Key-based merges of new data into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.history import FLIGHT_KEY
from aerograph.sources.tables import AIRPORT_COLUMNS, FEED_COLUMNS, FLIGHT_COLUMNS


def newest_per_key(accepted: DataFrame, with_line_id: bool = False) -> DataFrame:
    """One accepted line per natural flight key: latest landed_at, then largest line_id.

    Lines with a NULL key part never match anything and are left out.
    """
    line_id = ["line_id"] if with_line_id else []
    keyed = accepted.where(" AND ".join(f"{k} IS NOT NULL" for k in FLIGHT_KEY))
    # An aggregate, not a window: partial aggregation keeps a heavily repeated
    # key from landing in one task.
    values = [c for c in FEED_COLUMNS if c not in FLIGHT_KEY] + ["landed_at", *line_id]
    best = keyed.groupBy(*FLIGHT_KEY).agg(
        F.max_by(F.struct(*values), F.struct("landed_at", "line_id")).alias("w"))
    return best.select(*FLIGHT_KEY, *[F.col(f"w.{c}").alias(c) for c in values]).select(
        *FEED_COLUMNS, "fl_date", F.col("landed_at").alias("loaded_at"), *line_id)


def flight_changes(history: DataFrame, winners: DataFrame) -> DataFrame:
    """What merging ``winners`` (one line per key, with its ``line_id``) would do to ``history``.

    One row per key: ``change`` is 'insert' for a new key, 'unchanged' if all its rows equal
    the line in every feed column, NULL equal to NULL, and otherwise 'update', with the names
    of the columns that differ in any row.  Rows of a key are counted, never gathered.
    """
    old = history.select(*FLIGHT_KEY, F.struct(*FEED_COLUMNS).alias("old"))
    both = winners.join(old, FLIGHT_KEY, "left")
    differ = [F.coalesce(F.bool_or(F.col("old").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"old.{c}"))), F.lit(False)).alias(f"is_{c}")
              for c in FEED_COLUMNS]
    counted = both.groupBy(*FLIGHT_KEY, "line_id", F.col("loaded_at").alias("landed_at")).agg(
        F.count("old").alias("old_rows"), *differ)
    changed = F.filter(F.array(*[F.when(F.col(f"is_{c}"), c) for c in FEED_COLUMNS]), lambda c: c.isNotNull())
    change = (F.when(F.col("old_rows") == 0, "insert").when(F.size("changed_fields") == 0, "unchanged").otherwise("update"))
    return (counted.withColumn("changed_fields", changed).withColumn("change", change)
            .select(*FLIGHT_KEY, "change", "changed_fields", "old_rows", "line_id", "landed_at"))


def merge_flights(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert newest accepted lines into the history by natural flight key.

    See ``merge_flight_winners``; this form picks the winners itself.
    """
    return merge_flight_winners(history, newest_per_key(accepted))


def merge_flight_winners(history: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert winning lines (one per key, see ``newest_per_key``) into the history.

    History rows whose key matches a source key are replaced, row for row, by
    the winning line (so a key held by k rows keeps k rows); new keys are
    inserted once; all other rows are kept as they are.  Replacing row for row
    keeps a heavily repeated key spread over the tasks that hold its rows.
    """
    keys = winners.select(*FLIGHT_KEY)
    kept = history.join(keys, FLIGHT_KEY, "left_anti")
    replaced = history.select(*FLIGHT_KEY).join(winners, FLIGHT_KEY, "inner")
    inserted = winners.join(history.select(*FLIGHT_KEY).distinct(), FLIGHT_KEY, "left_anti")
    return (kept.select(*FLIGHT_COLUMNS)
            .unionByName(replaced.select(*FLIGHT_COLUMNS))
            .unionByName(inserted.select(*FLIGHT_COLUMNS)))


def missing_airports(master: DataFrame, flights: DataFrame) -> DataFrame:
    """Master rows for ids seen on flights but absent from the master.

    The code is the smallest non-NULL origin or destination text of the id;
    every other attribute is NULL.
    """
    seen = flights.select(F.explode(F.array(
        F.struct(F.col("org_id").alias("id"), F.col("origin").alias("code")),
        F.struct(F.col("dest_id").alias("id"), F.col("dest").alias("code")))).alias("s"))
    codes = seen.groupBy(F.col("s.id").alias("airport_id")).agg(F.min("s.code").alias("code"))
    new = codes.join(master.select("airport_id"), "airport_id", "left_anti")
    return new.select(
        "airport_id", "code",
        *[F.lit(None).cast(master.schema[c].dataType).alias(c) for c in AIRPORT_COLUMNS[2:]])


def merge_airports(master: DataFrame, flights: DataFrame) -> DataFrame:
    """The master unchanged plus rows for airports it lacks."""
    return master.select(*AIRPORT_COLUMNS).unionByName(missing_airports(master, flights))
