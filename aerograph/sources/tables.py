"""Table layouts and loading.

Tables are Parquet; a table path may be one file or a folder of files.  Only
the columns a job selects are read, because Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 fields of a feed record, in feed order, with their types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("dofm", T.StringType()),
    ("dofw", T.StringType()),
    ("carrier", T.StringType()),
    ("tailnum", T.StringType()),
    ("flnum", T.IntegerType()),
    ("org_id", T.LongType()),
    ("origin", T.StringType()),
    ("dest_id", T.LongType()),
    ("dest", T.StringType()),
    ("crsdeptime", T.DoubleType()),
    ("deptime", T.DoubleType()),
    ("depdelaymins", T.DoubleType()),
    ("crsarrtime", T.DoubleType()),
    ("arrtime", T.DoubleType()),
    ("arrdelay", T.DoubleType()),
    ("crselapsedtime", T.DoubleType()),
    ("dist", T.IntegerType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_STRING_COLUMNS = [n for n, t in FEED_FIELDS if isinstance(t, T.StringType)]
FEED_NUMERIC_COLUMNS = [n for n, t in FEED_FIELDS if not isinstance(t, T.StringType)]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# The flight history: the feed fields, then the operating date and load time.
FLIGHT_COLUMNS = FEED_COLUMNS + ["fl_date", "loaded_at"]
FLIGHTS_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("fl_date", T.DateType(), True),
       T.StructField("loaded_at", T.TimestampNTZType(), True)])

# Raw feed lines as they land.
FLIGHT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])

AIRPORT_COLUMNS = ["airport_id", "code", "name", "city", "country",
                   "latitude", "longitude", "utc_offset_min"]


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_lines")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def trip_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_requests")


def landmark_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landmark_airports")
