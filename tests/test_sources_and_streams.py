"""Readers and streams on files the tests write: CSV shards, archives, rosters, JSON, streams.

All rows are invented for the tests.
"""

from __future__ import annotations

import io
import json
import os
import zipfile

import pytest

from siteledger.sources import archives, call_records, roster_csv
from siteledger.streaming import upserts


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


SHARD_A = 'Handler ID,Zip (Code),Note\nH1,01234,"say ""hi"""\nH2,,"two\nlines"\n'
SHARD_B = 'Zip (Code),Note,Handler ID\n99999," padded ",H3\n00001,"",H3\n'


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_jobs_do_not_grow_with_the_tables(spark, scratch_dir):
    def jobs(tables):
        for n in range(tables):
            _write(f"{scratch_dir}/in{tables}/t{n}/a.csv", f"c{n % 3},shared\n{n},0{n}\n")
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(f"land{tables}", "")
        landed = archives.ingest_by_directory(spark, f"{scratch_dir}/in{tables}", f"{scratch_dir}/db{tables}", "weekly").collect()
        assert len(landed) == tables and all(r.row_count == 1 for r in landed)
        ids = tracker.getJobIdsForGroup(f"land{tables}")
        spark.sparkContext.setJobGroup("", "")
        return len(ids)

    assert jobs(9) <= jobs(2) + 1
    assert archives.landed_table(spark, f"{scratch_dir}/db9", "t4").first().asDict() == {"c1": "4", "shared": "04"}


def test_roster_csv_types(spark, scratch_dir):
    _write(f"{scratch_dir}/r/roster.csv",
           "Row ID,Account ID,Facility ID,Business Unit,Status,Type,Value\n"
           "1,7,0012, Freight ,active ,EPA,txd000001234\n2,7,0012,,Closed,epa,TXD1\n")
    df = roster_csv.read_roster(spark, f"{scratch_dir}/r")
    assert df.dtypes == [("row_id", "bigint"), ("account_id", "bigint"), ("facility_id", "string"),
                         ("business_unit", "string"), ("status", "string"), ("type", "string"), ("value", "string")]
    assert tuple(df.orderBy("row_id").first()) == (1, 7, "0012", " Freight ", "active ", "EPA", "txd000001234")


def test_one_leading_zero_keeps_a_column_text_however_files_are_split(spark, scratch_dir):
    for n in range(6):
        _write(f"{scratch_dir}/r/{n}.csv", f"ID,Zip,Big,Plus,None\n{n},{'00123' if n == 4 else 12345 + n},{10 ** 18 * 3 * n},+{n},\n")
    df = roster_csv.read_roster(spark, f"{scratch_dir}/r")
    assert df.dtypes == [("id", "bigint"), ("zip", "string"), ("big", "string"), ("plus", "string"), ("none", "string")]
    assert "00123" in {r.zip for r in df.collect()}


def test_call_responses_without_calls_give_no_rows(spark, scratch_dir):
    # Invented call responses.
    _write(f"{scratch_dir}/calls/u1.json", json.dumps({"calls": [
        {"metaData": {"id": "10", "started": "2024-01-01T05:00:00-05:00", "duration": 90}},
        {"metaData": {"id": "11", "started": "2024-01-02T00:00:00+00:00"}}]}))
    _write(f"{scratch_dir}/calls/u2.json", json.dumps({"user": 2}))
    rows = {r.call_id: r for r in call_records.land_call_records(spark, f"{scratch_dir}/calls").collect()}
    assert set(rows) == {"10", "11"}
    assert rows["10"].duration_seconds == 90 and rows["10"].minutes == 1.5
    assert rows["10"].started.isoformat().startswith("2024-01-01T10:00")
    assert rows["11"].minutes is None


def test_manifest_upsert_survives_restart_and_late_rows(spark, scratch_dir):
    import datetime as dt
    schema = ("manifest_tracking_number string, shipped_date string, generator_id string, des_facility_id string, "
              "total_quantity_tons string, loaded_at timestamp")
    t0 = dt.datetime(2024, 1, 1)
    batches = [
        [("M1", "20231201", "G", "D", "1.5", t0), ("M1", "20231201", "G", "D", "1.5", t0)],
        [("M2", "20220101", "G", "D", "x", t0 + dt.timedelta(days=400))],
        [("M1", "20231201", "G", "D", "1.5", t0)],
    ]
    src, table, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    spark.createDataFrame(batches[0], schema).coalesce(1).write.parquet(f"{src}/b0")
    upserts.run_manifest_upsert(spark, f"{src}/*", table, ckpt)
    for i, rows in enumerate(batches[1:], start=1):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
    upserts.run_manifest_upsert(spark, f"{src}/*", table, ckpt)
    got = sorted(r.manifest_tracking_number for r in upserts.merged_manifests(spark, table).collect())
    assert got == ["M1", "M2"]


def test_daily_tons_counts_repeats_once(spark, scratch_dir):
    import datetime as dt
    schema = ("manifest_tracking_number string, shipped_date string, generator_id string, des_facility_id string, "
              "total_quantity_tons string, loaded_at timestamp")
    t0 = dt.datetime(2024, 1, 2)
    src, table, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    spark.createDataFrame([("M1", "20240101", "G", "D", "1.5", t0)], schema).write.parquet(f"{src}/b0")
    upserts.run_daily_shipped_tons(spark, f"{src}/*", table, ckpt)
    spark.createDataFrame([("M1", "20240101", "G", "D", "1.5", t0),
                           ("M2", "20240101", "G", "D", "2", t0 + dt.timedelta(days=200)),
                           ("M3", "bad", "G", "D", "2", t0)], schema).write.parquet(f"{src}/b1")
    upserts.run_daily_shipped_tons(spark, f"{src}/*", table, ckpt)
    rows = upserts.daily_shipped_tons(spark, table).collect()
    assert [(r.shipped_day.isoformat(), r.manifests, float(r.tons), r.late_manifests) for r in rows] == [
        ("2024-01-01", 2, 3.5, 1)]


def test_current_sites_do_not_depend_on_arrival_order(spark, scratch_dir):
    schema = ("handler_id string, activity_location string, source_type string, seq_number string, "
              "current_record string, handler_name string, location_state string, receive_date string, "
              "fed_waste_generator string")
    rows = [("H1", "TX", "N", "2", "Y", "new", "TX", "20240101", "1"),
            ("H1", "TX", "A", "10", "Y", "newest", "TX", "20240201", "2"),
            ("H1", "TX", "B", "10", "Y", "tie", "TX", "20240201", None),
            ("H2", "TX", "N", "1", "N", "old", "TX", None, "3")]
    results = []
    for order in (rows, list(reversed(rows))):
        base = f"{scratch_dir}/{len(results)}"
        for i, r in enumerate(order):
            spark.createDataFrame([r], schema).write.parquet(f"{base}/src/b{i}")
        upserts.run_current_sites_upsert(spark, f"{base}/src/*", f"{base}/table", f"{base}/ckpt")
        results.append(sorted(tuple(r) for r in upserts.current_sites(spark, f"{base}/table").collect()))
    assert results[0] == results[1] == [("H1", "10", "A", "newest", "TX", "20240201", "SQG")]


def test_daily_tons_take_manifests_in_any_order(spark, scratch_dir):
    import datetime as dt
    schema = ("manifest_tracking_number string, shipped_date string, generator_id string, des_facility_id string, "
              "total_quantity_tons string, loaded_at timestamp")
    t0 = dt.datetime(2024, 6, 1)
    src, table, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    batches = [
        [("M1", "20240101", "G", "D", "1", t0)],
        [("M2", "20240101", "G", "D", "2", t0 + dt.timedelta(days=200))],
        # A copy of the first, and a manifest loaded long before both.
        [("M1", "20240101", "G", "D", "1", t0),
         ("M3", "20240101", "G", "D", "4", t0 - dt.timedelta(days=100))],
        [("M4", "20240102", "G", "D", "x", t0)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
        upserts.run_daily_shipped_tons(spark, f"{src}/*", table, ckpt)
        upserts.run_daily_shipped_tons(spark, f"{src}/*", table, ckpt)  # nothing new: nothing changes
    rows = upserts.daily_shipped_tons(spark, table).orderBy("shipped_day").collect()
    assert [(r.shipped_day.isoformat(), r.manifests, float(r.tons), r.late_manifests) for r in rows] == [
        ("2024-01-01", 3, 7.0, 2), ("2024-01-02", 1, 0.0, 1)]


def test_a_merged_log_gives_the_same_table(spark, scratch_dir, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(upserts, "MERGE_EVERY", 2)
    schema = ("manifest_tracking_number string, shipped_date string, generator_id string, des_facility_id string, "
              "total_quantity_tons string, loaded_at timestamp")
    src, table, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    for i, days in enumerate((3, 1, 5, 2, 4)):
        row = ("M1", "20240101", "G", "D", str(days), dt.datetime(2024, 6, days))
        spark.createDataFrame([row, ("M2", *row[1:])][:1 + (i == 0)], schema).coalesce(1).write.parquet(f"{src}/b{i}")
        upserts.run_manifest_upsert(spark, f"{src}/*", table, ckpt)
    assert spark.read.parquet(table).filter("merged = 1 and batch_id = 3").count() == 2
    got = {r.manifest_tracking_number: r.total_quantity_tons for r in upserts.merged_manifests(spark, table).collect()}
    assert got == {"M1": "5", "M2": "3"}
