"""JSON ingest with inferred columns: new fields, changed types, restarts and replays."""

import glob
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from stratum.streaming.inferred import column_report, ingest_inferred, read_inferred

KEEP = T.StructType([T.StructField("at", T.StringType())])


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w", encoding="utf-8") as file:
        file.writelines(line + "\n" for line in lines)


def record(data, at="t"):
    return json.dumps({"at": at, "data": data})


def run(spark, folder, **options):
    return ingest_inferred(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/checkpoint", keep=KEEP, **options)


def report(spark, folder):
    return {r.column_name: tuple(r)[1:] for r in column_report(spark, f"{folder}/table").collect()}


def test_columns_and_types_come_from_the_records(spark, tmp_dir):
    # Made-up records for the test.
    land(f"{tmp_dir}/landing", "a", [
        record({"id": 1, "price": 1.0, "ok": True, "tags": [1, "x"], "to": {"city": "é"}, "mix": 1, "none": None, "Big": 2**70, "a`b c": "q"}),
        '{"at": "t", "data": {"id": 2, "price": 3, "mix": "x", "X": 1, "x": "last", "inner": {"a": 1, "a": 2}}}',
        "{broken",
        record({}),
    ])
    run(spark, tmp_dir)
    first = {"id": "BIGINT", "price": "DOUBLE", "ok": "BOOLEAN", "tags": "ARRAY", "to": "STRUCT", "mix": "STRING", "big": "DOUBLE", "a`b c": "STRING", "x": "STRING", "inner": "STRUCT"}
    assert {name: found[0] for name, found in report(spark, tmp_dir).items()} == first

    land(f"{tmp_dir}/landing", "b", [record({"id": "three", "price": 4, "mix": {"k": [1]}, "none": 5, "at": "clash"}), record({"id": 4.5, "ok": "yes", "to": [1]})])
    os.replace(f"{tmp_dir}/landing/a.json", f"{tmp_dir}/read.json")  # files of earlier runs are never opened again
    run(spark, tmp_dir)
    got = report(spark, tmp_dir)
    assert got["none"] == ("BIGINT", 2, 1, 0)
    assert got["id"] == ("BIGINT", 1, 2, 2) and got["price"] == ("DOUBLE", 1, 3, 0) and got["mix"] == ("STRING", 1, 3, 0)
    assert got["ok"] == ("BOOLEAN", 1, 1, 1) and got["to"] == ("STRUCT", 1, 1, 1) and "at" not in got
    rows = read_inferred(spark, f"{tmp_dir}/table", KEEP).select("at", "id", "price", "mix", "x", "_rescued", "_broken_record", "_run").collect()
    assert len(rows) == 6 and [r._broken_record for r in rows if r._broken_record] == ["{broken"]
    assert sorted((r._rescued for r in rows if r._rescued), key=str) == [{"at": '"clash"', "id": '"three"'}, {"id": "4.5", "ok": '"yes"', "to": "[1]"}]
    assert {r.mix for r in rows} == {None, "1", "x", '{"k":[1]}'} and "last" in {r.x for r in rows}

    files = sorted(glob.glob(f"{tmp_dir}/table/**/*.parquet", recursive=True))
    run(spark, tmp_dir)  # nothing new
    assert sorted(glob.glob(f"{tmp_dir}/table/**/*.parquet", recursive=True)) == files


def test_changed_type_can_stop_the_run(spark, tmp_dir):
    land(f"{tmp_dir}/landing", "a", [record({"id": 1})])
    run(spark, tmp_dir, conflicts="fail")
    land(f"{tmp_dir}/landing", "b", [record({"id": "x", "new": 1})])
    with pytest.raises(StreamingQueryException, match="another type in id"):
        run(spark, tmp_dir, conflicts="fail")
    assert report(spark, tmp_dir) == {"id": ("BIGINT", 1, 1, 0)}
    run(spark, tmp_dir)  # the same files, now rescued
    assert report(spark, tmp_dir) == {"id": ("BIGINT", 1, 1, 1), "new": ("BIGINT", 2, 1, 0)}


def test_repeated_run_replaces_its_rows(spark, tmp_dir):
    land(f"{tmp_dir}/landing", "a", [record({"id": 1})])
    run(spark, tmp_dir)
    land(f"{tmp_dir}/landing", "b", [record({"id": 2, "new": True})])
    run(spark, tmp_dir)
    before = report(spark, tmp_dir)
    for commit in ("1", ".1.crc"):  # as if the run had stopped before its commit
        os.replace(f"{tmp_dir}/checkpoint/commits/{commit}", f"{tmp_dir}/{commit}")
    run(spark, tmp_dir)
    assert report(spark, tmp_dir) == before and read_inferred(spark, f"{tmp_dir}/table").count() == 2
