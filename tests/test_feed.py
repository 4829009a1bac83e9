"""Feed line validation against a plain Python reading of the same rule."""

import re

import duckdb
import pytest

from aerograph.plans import feed_jobs as fj
from aerograph.sources import feed
from aerograph.sources.tables import FEED_FIELDS

INT_RANGES = {"flnum": (-2**31, 2**31 - 1), "org_id": (-2**63, 2**63 - 1), "dest_id": (-2**63, 2**63 - 1)}
DECIMALS = {"crsdeptime", "deptime", "depdelaymins", "crsarrtime", "arrtime", "arrdelay", "crselapsedtime"}


def split_csv(line):
    """Split one CSV record; None when its quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            chunk = line[i:] if j < 0 else line[i:j]
            if '"' in chunk:
                return None
            fields.append(chunk)
            if j < 0:
                return fields
            i = j + 1


def python_parse(line):
    """The acceptance rule written out with the csv module; None when rejected."""
    if line is None:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    fields = split_csv(line)
    if fields is None or len(fields) != 17:
        return None
    out = []
    for (name, _), raw in zip(FEED_FIELDS, fields):
        if raw == "":
            out.append(None)
            continue
        if name in INT_RANGES:
            if not re.fullmatch(r"-?[0-9]+", raw, flags=re.ASCII):
                return None
            v = int(raw)
            lo, hi = INT_RANGES[name]
            if not lo <= v <= hi:
                return None
            out.append(v)
        elif name in DECIMALS:
            if not re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", raw, flags=re.ASCII):
                return None
            out.append(float(raw))
        elif name == "dist":
            if not re.fullmatch(r"[0-9]+", raw, flags=re.ASCII) or int(raw) > 2**31 - 1:
                return None
            out.append(int(raw))
        else:
            out.append(raw)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_acceptance_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = duckdb.sql(f"SELECT line_id, line FROM read_parquet('{folder}/flight_lines.parquet')").fetchall()
    want = {i: p for i, p in ((i, python_parse(l)) for i, l in lines) if p is not None}
    got = {r["line_id"]: tuple(r[n] for n, _ in FEED_FIELDS)
           for r in fj.flight_csv_ingest(spark, folder).collect()}
    assert got == want


def test_odd_lines(spark):
    # Lines made up for the test, covering each rejection rule.
    good = "1,4,AA,N1,12,100,ABC,200,DEF,1435,1440,5,1700,1710,10,150,900"
    rows = [
        (1, good),
        (2, good + "\r"),
        (3, good + "\r\r"),
        (4, 'dofM,dofW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist'),
        (5, ""),
        (6, good + ",X"),
        (7, good.rsplit(",", 1)[0]),
        (8, good.replace(",1440,", ",NA,")),
        (9, good.replace(",1440,", ",12:05,")),
        (10, good.replace(",900", ",900.00")),
        (11, good.replace(",900", ",-5")),
        (12, good.replace(",12,", ",１２,")),
        (13, good.replace(",AA,", ',"A,A",')),
        (14, good.replace(",1440,5,", ",,,").replace(",1710,10,", ",,,")),
        (15, good.replace(",900", ",")),
        (16, good.replace(",ABC,", ", abc ,")),
        (17, good.replace(",12,", ",99999999999,")),
        (18, good.replace(",AA,", ',"A""A",')),
        (19, good.replace(",AA,", ',"AA,')),
    ]
    df = spark.createDataFrame(
        [(i, "X1_20260701_daily_b000.csv", None, l) for i, l in rows],
        "line_id bigint, file_name string, landed_at timestamp_ntz, line string")
    parsed = {r["line_id"]: r for r in feed.parse_feed_lines(df).collect()}
    accepted = {i for i, r in parsed.items() if r["accepted"]}
    assert accepted == {1, 2, 13, 14, 15, 16, 18}
    assert parsed[13]["carrier"] == "A,A"
    assert parsed[18]["carrier"] == 'A"A'
    assert parsed[14]["deptime"] is None and parsed[14]["arrdelay"] is None
    assert parsed[15]["dist"] is None
    assert parsed[16]["origin"] == " abc "
    assert str(parsed[1]["fl_date"]) == "2026-07-01"
    for i in set(parsed) - accepted:
        assert parsed[i]["reason"]
    for i, line in rows:
        assert (python_parse(line) is not None) == (i in accepted), i


def test_strict_load_fails_without_writing(spark, tmp_folder):
    # A made-up delivery with one malformed line.
    df = spark.createDataFrame(
        [(1, "X1_20260701_daily_b000.csv", None, "1,4,AA,N1,12,100,ABC,200,DEF,1435,1440,5,1700,1710,10,150,900"),
         (2, "X1_20260701_daily_b000.csv", None, "not,a,flight")],
        "line_id bigint, file_name string, landed_at timestamp_ntz, line string")
    import os
    target = os.path.join(tmp_folder, "strict")
    with pytest.raises(Exception):
        fj.strict_load(df, target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))
    ok = fj.strict_load(df.where("line_id = 1"), os.path.join(tmp_folder, "strict-ok"))
    assert ok.count() == 1


def random_line(rnd):
    """A made-up feed line: mostly valid fields, with quoting and damage mixed in."""
    good = ["1", "4", "AA", "N1", "12", "100", "ABC", "200", "DEF", "1435", "1440", "5", "1700",
            "1710", "10", "150", "900"]
    fields = []
    for value in good:
        roll = rnd.random()
        if roll < 0.08:
            value = ""
        elif roll < 0.14:
            value = rnd.choice(["NA", "-7", "3.5", " 12", "１２", "1e3", "+4", "0012"])
        elif roll < 0.20:
            value = rnd.choice(['a,b', 'x"y', ' pad ', 'q""q', ''])
            value = '"' + value.replace('"', '""') + '"'
        elif roll < 0.23:
            value = rnd.choice(['"open', 'mid"quote', '"a"b'])
        fields.append(value)
    roll = rnd.random()
    if roll < 0.05:
        fields = fields[:-1]
    elif roll < 0.10:
        fields = fields + ["extra"]
    line = ",".join(fields)
    return line + ("\r" if rnd.random() < 0.1 else "")


def test_random_lines_match_python(spark):
    import random
    rnd = random.Random(7)
    lines = [random_line(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, "X1_20260701_daily_b000.csv", None, l) for i, l in enumerate(lines)],
                               "line_id bigint, file_name string, landed_at timestamp_ntz, line string")
    got = {r["line_id"]: (tuple(r[n] for n, _ in FEED_FIELDS) if r["accepted"] else None)
           for r in feed.parse_feed_lines(df).collect()}
    want = {i: python_parse(l) for i, l in enumerate(lines)}
    assert got == want
    assert 0 < sum(v is not None for v in want.values()) < len(lines)
