"""Validation and typing of raw flight feed lines.

A landed line is accepted when, after dropping one trailing carriage return,
it is a well-formed CSV record (double quotes enclose fields and may contain
commas; ``""`` inside quotes is a literal quote) of exactly 17 fields, and
every non-empty numeric field is plain ASCII:

* ``flnum``, ``org_id``, ``dest_id``: an optional ``-`` and digits that fit
  the column type;
* the seven time and delay fields: decimal numbers;
* ``dist``: digits only, fitting an int.

Text fields keep their exact text; empty fields become NULL.  Everything is
done with built-in expressions on the JVM, one narrow pass per line, so the
parse scales with the number of input partitions and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.sources.tables import FEED_FIELDS, FEED_STRING_COLUMNS

EXPECTED_FIELDS = len(FEED_FIELDS)

# One CSV field: a quoted run (with "" escapes) or an unquoted run without
# commas or quotes.  Possessive quantifiers keep the match linear on long junk.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A record, written with a leading comma so that every field is ",field".
_RECORD = r"^(?:," + _FIELD + r")++\z"
_FIELD_CAPTURE = r",(" + _FIELD + r")"

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DIGITS = r"^[0-9]+\z"

_INT_FIELDS = {"flnum": "int", "org_id": "bigint", "dest_id": "bigint"}
_DECIMAL_FIELDS = ["crsdeptime", "deptime", "depdelaymins", "crsarrtime",
                   "arrtime", "arrdelay", "crselapsedtime"]

# The operating date is the yyyymmdd part of the file name's last path element,
# named CARRIER_yyyymmdd_KIND_....
_FILE_DATE = r"(?:^|/)[^/_]*_([0-9]{8})_[^/]*\z"


def file_operating_date(file_name: Column) -> Column:
    """Operating date carried in a landed file name, NULL if it has none."""
    digits = F.regexp_extract(file_name, _FILE_DATE, 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def _field_checks(fields: Column) -> list[tuple[str, Column, Column]]:
    """(name, is_valid, typed_value) per feed field, from the unquoted texts."""
    out = []
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        raw = F.get(fields, F.lit(i))
        empty = raw.isNull()
        if name in FEED_STRING_COLUMNS:
            out.append((name, F.lit(True), raw))
            continue
        if name in _INT_FIELDS:
            typed = F.when(raw.rlike(_INTEGER), raw.try_cast(_INT_FIELDS[name]))
        elif name in _DECIMAL_FIELDS:
            typed = F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))
        else:  # dist
            typed = F.when(raw.rlike(_DIGITS), raw.try_cast("int"))
        out.append((name, empty | typed.isNotNull(), typed.cast(dtype)))
    return out


# How the header line of a feed file starts.
HEADER_PREFIX = "dofM,"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Validate and type every line.

    Input columns: ``line_id, file_name, landed_at, line`` and optionally
    ``line_no``.  Output: those columns except ``line``, plus ``fl_date``, the 17 typed feed fields,
    ``accepted`` (boolean), ``reason`` (NULL when accepted) and ``line``
    (kept only for rejected lines, for the quarantine), and ``is_header``.
    ``fl_date`` comes from the file name and is NULL where that has no date.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    framed = F.concat(F.lit(","), text)
    well_formed = framed.rlike(_RECORD)
    raw_fields = F.regexp_extract_all(framed, F.lit(_FIELD_CAPTURE), 1)
    unquoted = F.transform(
        raw_fields,
        lambda x: F.nullif(
            F.when(x.startswith('"'),
                   F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"')))
            .otherwise(x),
            F.lit("")))

    extra = ["line_no"] if "line_no" in lines.columns else []
    staged = lines.select(
        "line_id", "file_name", "landed_at", *extra, "line",
        well_formed.alias("_well_formed"),
        F.when(well_formed, unquoted).alias("_fields"))
    checks = _field_checks(F.col("_fields"))
    # Each field is converted once into its own column; the checks below then
    # only compare those columns with the raw texts.
    typed = staged.select(
        "*", F.size("_fields").alias("_n"),
        *[value.alias(f"_v_{name}") for name, _, value in checks])

    reason = F.when(F.col("line").isNull(), F.lit("null line"))
    reason = reason.when(~F.col("_well_formed"), F.lit("malformed quoting"))
    reason = reason.when(F.col("_n") != EXPECTED_FIELDS,
                         F.format_string("expected %d fields, found %d",
                                         F.lit(EXPECTED_FIELDS), F.col("_n")))
    for i, (name, _) in enumerate(FEED_FIELDS):
        if name not in FEED_STRING_COLUMNS:
            bad = F.get(F.col("_fields"), F.lit(i)).isNotNull() & F.col(f"_v_{name}").isNull()
            reason = reason.when(bad, F.lit(f"invalid {name}"))

    judged = (typed.withColumn("_fl_date", file_operating_date(F.col("file_name")))
              .withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    parsed = judged.select(
        "line_id", "file_name", "landed_at", *extra,
        F.col("_fl_date").alias("fl_date"),
        *[F.when(ok, F.col(f"_v_{name}")).alias(name) for name, _ in FEED_FIELDS],
        ok.alias("accepted"),
        F.col("_reason").alias("reason"),
        F.when(~ok, F.col("line")).alias("line"),
        F.coalesce(F.col("line").startswith(HEADER_PREFIX), F.lit(False)).alias("is_header"))
    # A one-row generator ends the parse: filters on its output (accepted,
    # reason, ...) cannot be pushed below it, which would otherwise copy the
    # field-splitting expression into every check and run it many times a row.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


ACCEPTED_COLUMNS = ["line_id", "file_name", "landed_at", "fl_date"] + [n for n, _ in FEED_FIELDS]
QUARANTINE_COLUMNS = ["line_id", "file_name", "landed_at", "line", "reason"]


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The typed rows of accepted lines, one per line_id."""
    return parse_feed_lines(lines).where("accepted").select(*ACCEPTED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first reason found."""
    return parse_feed_lines(lines).where("NOT accepted").select(*QUARANTINE_COLUMNS)


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """Make any rejected line fail the running job, like a FAILFAST reader.

    The error is raised inside the tasks, so the first bad line aborts the job
    and a file write in progress is never committed.
    """
    guard = F.when(~F.col("accepted"),
                   F.raise_error(F.format_string(
                       "rejected feed line %s in %s: %s",
                       F.col("line_id").cast("string"), F.col("file_name"), F.col("reason"))))
    return parsed.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_guard")


def read_feed_files(spark, path: str) -> DataFrame:
    """Landed CSV text files as feed lines, ready for ``parse_feed_lines``.

    ``file_name`` is each file's path and ``landed_at`` its modification time;
    ``line_id`` is unique within this read.  Text files carry no line numbers
    once split across tasks, so ``line_no`` is NULL.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("line"))


def read_flight_csv(spark, path: str, strict: bool = False, fl_date: str | None = None) -> DataFrame:
    """Typed flight rows from headerless 17-field CSV files of any name.

    ``fl_date`` is the operating date of files whose name has none.

    With ``strict`` the first malformed line fails the job, as a FAILFAST
    reader does; otherwise malformed lines are left out (see
    ``rejected_lines`` for why).
    """
    parsed = parse_feed_lines(read_feed_files(spark, path))
    if strict:
        parsed = fail_on_rejects(parsed)
    rows = parsed.where("accepted").select(*ACCEPTED_COLUMNS)
    return rows.withColumn("fl_date", F.coalesce("fl_date", F.lit(fl_date).cast("date")))
