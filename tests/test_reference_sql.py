"""Queries compared with their reference SQL run by DuckDB on the same table."""

import os

import duckdb

from plantstream.plans import dedup, reports


def _duck(data_dir, sql):
    con = duckdb.connect()
    path = os.path.join(data_dir, "sf0.001", "shard_records.parquet")
    con.execute(f"CREATE VIEW shard_records AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_redelivered_records(spark, data_dir):
    got = {(r["shard_id"], r["sequence_number"], r["copies"])
           for r in dedup.redelivered_records(spark, os.path.join(data_dir, "sf0.001")).collect()}
    want = {(r[0], r[1], r[3]) for r in _duck(data_dir, dedup.REDELIVERED_RECORDS_SQL)}
    assert got == want


def test_key_skew_report(spark, data_dir):
    got = {(r["partition_key"], r["records"], round(r["share"], 12), r["rank"], r["shards"])
           for r in reports.key_skew_report(spark, os.path.join(data_dir, "sf0.001")).collect()}
    want = {(r[0], r[1], round(float(r[2]), 12), r[3], r[4]) for r in _duck(data_dir, reports.KEY_SKEW_REPORT_SQL)}
    assert got == want
