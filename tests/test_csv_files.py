"""Reading landed CSV files from a folder."""

import os

import pytest

from aerograph.sources import feed


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_flight_csv_files(spark, tmp_folder):
    # Made-up feed files: two good lines, a header, a short line and a quoted field.
    good = "1,4,AA,N1,12,100,ABC,200,DEF,1435,1440,5,1700,1710,10,150,900"
    write(tmp_folder, "AA_20260701_daily_b000.csv", [good, good.replace(",12,", ",13,")])
    write(tmp_folder, "BB_20260702_late_b001.csv", [
        "dofM,dofW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist",
        good.rsplit(",", 2)[0],
        good.replace(",AA,", ',"B,B",')])
    rows = feed.read_flight_csv(spark, tmp_folder).collect()
    assert sorted((r["carrier"], r["flnum"], str(r["fl_date"])) for r in rows) == [
        ("AA", 12, "2026-07-01"), ("AA", 13, "2026-07-01"), ("B,B", 12, "2026-07-02")]
    rejected = feed.rejected_lines(feed.read_feed_files(spark, tmp_folder)).collect()
    assert len(rejected) == 2
    with pytest.raises(Exception):
        feed.read_flight_csv(spark, tmp_folder, strict=True).collect()
