"""Feed-based jobs against DuckDB over lines accepted by the plain-Python parser."""

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from aerograph.plans import feed_jobs as fj
from aerograph.plans.path_jobs import search_sql
from aerograph.sources.tables import FEED_COLUMNS
from tests.helpers import _norm, spark_rows
from tests.test_feed import python_parse

TEXT = {"dofm", "dofw", "carrier", "tailnum", "origin", "dest"}


def accepted_frame(folder):
    rows = duckdb.sql(f"SELECT line_id, file_name, line_no, landed_at, line "
                      f"FROM read_parquet('{folder}/flight_lines.parquet')").fetchall()
    out = []
    for line_id, file_name, line_no, landed_at, line in rows:
        parsed = python_parse(line)
        if parsed is None:
            continue
        day = re.search(r"_([0-9]{8})_[^/]*$", file_name).group(1)
        rec = dict(zip(FEED_COLUMNS, parsed))
        rec.update(line_id=line_id, file_name=file_name, line_no=line_no, landed_at=landed_at,
                   fl_date=dt.datetime.strptime(day, "%Y%m%d").date())
        out.append(rec)
    return rows, pd.DataFrame(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_case(request, data_root):
    folder = f"{data_root}/{request.param}"
    lines, acc = accepted_frame(folder)
    con = duckdb.connect()
    con.register("acc_raw", acc)
    fill = ", ".join(f"COALESCE({c}, '') AS {c}" if c in TEXT else f"COALESCE({c}, 0) AS {c}"
                     for c in FEED_COLUMNS)
    con.execute(f"CREATE VIEW acc AS SELECT {fill}, fl_date FROM acc_raw")
    for t in ["flights", "landmark_airports", "airports"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, lines, acc, con


def duck(con, sql):
    rel = con.sql(sql)
    return [d[0] for d in rel.description], Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


ACC_EDGES = """edges AS (SELECT DISTINCT org_id AS src, dest_id AS dst, dist FROM acc),
vertex_ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
codes AS (SELECT org_id AS id, MIN(origin) AS code FROM acc GROUP BY org_id),
vertices AS (SELECT v.id, c.code FROM vertex_ids v LEFT JOIN codes c USING (id))"""


def test_network_statistics_report(spark, feed_case):
    folder, _, _, con = feed_case
    sql = f"""WITH {ACC_EDGES},
    ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges),
    deg AS (SELECT id, SUM(i)::BIGINT AS i, SUM(o)::BIGINT AS o, COUNT(*) AS t FROM ends GROUP BY id)
    SELECT (SELECT COUNT(*) FROM acc) AS flights,
           (SELECT COUNT(*) FROM (SELECT DISTINCT org_id, origin FROM acc)) AS origin_airports,
           (SELECT COUNT(*) FROM vertices) AS airports, (SELECT COUNT(*) FROM edges) AS routes,
           (SELECT COUNT(*) FROM edges WHERE dist > 1000) AS long_routes,
           (SELECT id FROM deg ORDER BY i DESC, id LIMIT 1) AS max_in_id,
           (SELECT MAX(i) FROM deg) AS max_in_degree,
           (SELECT id FROM deg ORDER BY o DESC, id LIMIT 1) AS max_out_id,
           (SELECT MAX(o) FROM deg) AS max_out_degree,
           (SELECT id FROM deg ORDER BY t DESC, id LIMIT 1) AS max_total_id,
           (SELECT MAX(t) FROM deg) AS max_total_degree,
           (SELECT list(COALESCE(v.code, 'nowhere') ORDER BY d.i DESC, d.id) FROM
              (SELECT * FROM deg WHERE i > 0 ORDER BY i DESC, id LIMIT 3) d JOIN vertices v USING (id)) AS top_in_codes,
           (SELECT list(COALESCE(v.code, 'nowhere') ORDER BY d.o DESC, d.id) FROM
              (SELECT * FROM deg WHERE o > 0 ORDER BY o DESC, id LIMIT 3) d JOIN vertices v USING (id)) AS top_out_codes"""
    got = spark_rows(fj.network_statistics_report(spark, folder))
    assert got == duck(con, sql)


def test_shortest_itinerary_report(spark, feed_case):
    folder, _, _, con = feed_case
    origin = "SELECT org_id AS root FROM acc GROUP BY org_id ORDER BY COUNT(*) DESC, org_id LIMIT 1"
    sql = f"""WITH RECURSIVE {ACC_EDGES}, {search_sql(origin, "path")},
    target AS (SELECT MAX(id) AS id FROM vertices),
    res AS (SELECT r.root AS origin, t.id AS destination, b.s.d::DOUBLE AS distance, b.s.h AS hops, b.s.p AS path
            FROM roots r CROSS JOIN target t LEFT JOIN best b ON b.id = t.id),
    stops AS (SELECT unnest(path) AS id, generate_subscripts(path, 1) AS pos FROM res),
    cl AS (SELECT list(v.code ORDER BY pos) AS codes FROM stops LEFT JOIN vertices v USING (id))
    SELECT res.*, CASE WHEN res.path IS NOT NULL THEN cl.codes END AS codes FROM res, cl"""
    assert spark_rows(fj.shortest_itinerary_report(spark, folder)) == duck(con, sql)


def test_landmark_distance_report(spark, feed_case):
    folder, _, _, con = feed_case
    sql = f"""WITH RECURSIVE {ACC_EDGES}, {search_sql("SELECT MAX(id) AS root FROM vertices", "d")}
    SELECT root AS start_id, id AS landmark, s::DOUBLE AS distance FROM best
    WHERE id IN (SELECT airport_id FROM landmark_airports WHERE set_name = 'core')"""
    assert spark_rows(fj.landmark_distance_report(spark, folder)) == duck(con, sql)


def test_file_load_audit(spark, feed_case):
    folder, lines, acc, _ = feed_case
    accepted_ids = set(acc["line_id"]) if len(acc) else set()
    per = defaultdict(lambda: [0, 0, 0, 0, None, None])
    for line_id, file_name, _, landed_at, line in lines:
        r = per[(file_name, landed_at)]
        r[0] += 1
        r[1 if line_id in accepted_ids else 2] += 1
        r[3] += line is not None and line.startswith("dofM,")
        r[4] = line_id if r[4] is None else min(r[4], line_id)
        r[5] = line_id if r[5] is None else max(r[5], line_id)
    order = defaultdict(list)
    for f, t in per:
        order[f].append(t)
    want = Counter()
    for (f, t), r in per.items():
        delivery = sorted(set(order[f])).index(t) + 1
        want[tuple(_norm(x) for x in (f, t, r[0], r[1], r[2], r[3], delivery, r[4], r[5]))] += 1
    cols, got = spark_rows(fj.file_load_audit(spark, folder))
    assert cols == ["file_name", "landed_at", "lines", "accepted", "rejected", "header_lines",
                    "delivery", "first_line_id", "last_line_id"]
    assert got == want


def test_flight_history_upsert(spark, feed_case):
    folder, _, _, con = feed_case
    cols = FEED_COLUMNS + ["fl_date", "loaded_at"]
    sql = f"""WITH src AS (
      SELECT * FROM acc_raw WHERE fl_date IS NOT NULL AND carrier IS NOT NULL AND flnum IS NOT NULL AND org_id IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY fl_date, carrier, flnum, org_id ORDER BY landed_at DESC, line_id DESC) = 1),
    hist AS (SELECT * FROM flights)
    SELECT {", ".join(cols)} FROM hist h WHERE NOT EXISTS (
      SELECT 1 FROM src s WHERE s.fl_date = h.fl_date AND s.carrier = h.carrier AND s.flnum = h.flnum AND s.org_id = h.org_id)
    UNION ALL
    SELECT {", ".join("s." + c for c in FEED_COLUMNS)}, s.fl_date, s.landed_at
    FROM src s JOIN hist h ON s.fl_date = h.fl_date AND s.carrier = h.carrier AND s.flnum = h.flnum AND s.org_id = h.org_id
    UNION ALL
    SELECT {", ".join("s." + c for c in FEED_COLUMNS)}, s.fl_date, s.landed_at FROM src s WHERE NOT EXISTS (
      SELECT 1 FROM hist h WHERE s.fl_date = h.fl_date AND s.carrier = h.carrier AND s.flnum = h.flnum AND s.org_id = h.org_id)"""
    got = spark_rows(fj.flight_history_upsert(spark, folder))
    assert got == duck(con, sql)


def test_upsert_is_idempotent(spark, sf0001):
    from aerograph.operators.merge import merge_flights
    from aerograph.sources import feed, tables
    accepted = feed.accepted_lines(tables.flight_lines(spark, sf0001))
    once = merge_flights(tables.flights(spark, sf0001), accepted)
    twice = merge_flights(once, accepted)
    assert spark_rows(once) == spark_rows(twice)


def test_partitioned_upsert_rewrites_only_touched_dates(spark, sf0001, tmp_folder):
    from aerograph.sources import tables
    from aerograph.sources.snapshots import SnapshotTable
    table = SnapshotTable(spark, tmp_folder + "/history", partition_col="fl_date")
    table.commit(tables.flights(spark, sf0001).select(*tables.FLIGHT_COLUMNS))
    before = set(table.folders())
    lines = tables.flight_lines(spark, sf0001)
    first = spark_rows(fj.upsert_flight_history(table, lines))
    after = set(table.folders())
    assert before & after, "untouched dates keep their folders"
    assert after - before, "touched dates get new folders"
    assert spark_rows(fj.upsert_flight_history(table, lines)) == first


def test_airport_master_upsert(spark, feed_case):
    folder, _, _, con = feed_case
    got = spark_rows(fj.airport_master_upsert(spark, folder))
    assert got == duck(con, fj.AIRPORT_MASTER_UPSERT_SQL)
    ids = [r[0] for r in got[1].elements()]
    assert len(ids) == len(set(ids))
