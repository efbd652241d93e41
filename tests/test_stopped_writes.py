"""Jobs that are stopped inside a write and run again: nothing is lost, nothing comes twice.

All scans and restocks here are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest

from fleetflow import jobs
from fleetflow.runtime import fresh_dir
from fleetflow.sources import sinks
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming import tables as streaming
from fleetflow.streaming.tables import COMPACT_EVERY, EpochTable
from tests.fixture import CREATED, tables

AT = datetime(2026, 4, 10, 1, 0, tzinfo=timezone.utc)


class Stopped(Exception):
    pass


def scan(trolley, location, action, minute):
    return json.dumps({"trolley_id": trolley, "user_id": "S1", "location_id": location, "action": action,
                       "event_ts": f"2026-04-10T00:{minute:02d}:00Z"})


SCANS = [scan("K08", 11, "pickup", 1), scan("K08", 12, "dropoff", 9), scan("K01", 13, "dropoff", 5), scan("K99", 11, "pickup", 7), "{"]


@pytest.fixture(scope="module")
def folder(spark):
    """The invented fleet as stored tables, with a few deliveries."""
    path, frames = fresh_dir(spark, "small-fleet"), tables(spark)
    frames["trolley_events_v1"] = spark.createDataFrame([], SCHEMAS["trolley_events_v1"])
    frames["scan_intake"] = spark.createDataFrame([(1, AT, "authenticated", p) for p in SCANS], SCHEMAS["scan_intake"])
    frames["restock_requests"] = spark.createDataFrame(
        [(1, "service_role", 11, 4, "E1", None, None, CREATED), (1, "service_role", 11, 4, "E1", None, CREATED, CREATED),
         (1, "anon", 11, 4, None, "n", None, CREATED)], SCHEMAS["restock_requests"])
    for name, df in frames.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def outputs(spark, out, names):
    """What readers of the output tables see."""
    frames = {n: sinks.read_appended(spark, f"{out}/{n}") for n in names}
    return {n: [] if df is None else sorted(map(tuple, df.collect()), key=repr) for n, df in frames.items()}


def stop_at(monkeypatch, spark, number):
    """Let the write with that number leave its files but not its mark, and stop there."""
    whole, seen = sinks.write_marked, []

    def write(df, path, partition_by=None):
        seen.append(path)
        whole(df, path, partition_by)
        if len(seen) == number + 1:
            mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
            mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(mark, False)
            raise Stopped(path)

    monkeypatch.setattr(sinks, "write_marked", write)


JOBS = [(jobs.daily_fleet_run, ["results", "trolley_events", "quarantine", "reward_ledger", "trolleys", "report"]),
        (jobs.restock_ingest, ["results", "restock_events", "quarantine"])]


@pytest.mark.parametrize("job,names", JOBS, ids=["fleet_run", "restocks"])
def test_a_job_stopped_inside_any_write_is_completed(spark, folder, monkeypatch, job, names):
    clean = fresh_dir(spark, "clean")
    result = sorted(map(tuple, job(spark, folder, clean).collect()), key=repr)
    wanted = outputs(spark, clean, names)
    assert all(wanted.values())
    assert sorted(map(tuple, job(spark, folder, clean).collect()), key=repr) == result
    assert outputs(spark, clean, names) == wanted
    for number, name in enumerate(names):
        out = fresh_dir(spark, "stopped")
        with monkeypatch.context() as patched:
            stop_at(patched, spark, number)
            with pytest.raises(Stopped):
                job(spark, folder, out)
        assert not outputs(spark, out, [name])[name]
        assert sorted(map(tuple, job(spark, folder, out).collect()), key=repr) == result
        assert outputs(spark, out, names) == wanted


def test_fleet_run_reports_what_it_took_in(spark, folder):
    report = {r["location_id"]: tuple(r)[1:] for r in jobs.daily_fleet_run(spark, folder).collect()}
    assert len(report) == 9
    assert report[12] == (0, 1, 10, 4, "OVERSTOCKED")  # K08 joins K02, K06 and K07
    assert report[13] == (0, 1, 10, 2, None)
    assert report[11] == (1, 0, 0, 2, None)  # K08 left
    assert report[23] == (0, 0, 0, 1, None)  # short of trolleys, but inactive
    assert report[21][-1] == "UNDERSTOCKED"


def test_a_later_delivery_only_adds(spark, folder):
    out = fresh_dir(spark, "later")
    jobs.scan_ingest(spark, folder, out)
    before = outputs(spark, out, ["trolley_events", "reward_ledger"])
    more = fresh_dir(spark, "more-scans")
    for name in ("trolleys", "users", "locations", "trolley_events", "trolley_events_v1", "reward_ledger"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{more}/{name}.parquet")
    rows = [(1, AT, "authenticated", SCANS[1]), (2, AT, "authenticated", scan("K02", 11, "dropoff", 30))]
    spark.createDataFrame(rows, SCHEMAS["scan_intake"]).write.parquet(f"{more}/scan_intake.parquet")
    assert jobs.scan_ingest(spark, more, out).count() == 2
    after = outputs(spark, out, ["trolley_events", "reward_ledger"])
    assert all(set(before[n]) < set(after[n]) and len(after[n]) == len(before[n]) + 1 for n in before)
    ids = [r[0] for r in after["trolley_events"]]
    assert len(set(ids)) == len(ids) == max(ids) - 13


def test_stream_tables_show_the_state_before_an_unfinished_write(spark, monkeypatch):
    frame = lambda *rows: spark.createDataFrame(list(rows), "k long, v long")
    table = EpochTable(spark, fresh_dir(spark, "epochs"), frame((1, 1)).schema)
    for epoch in range(COMPACT_EVERY - 1):
        table.upsert(frame((epoch % 3, epoch)), epoch, ["k"])
    before = sorted(map(tuple, table.current(["k"]).collect()))
    for number in (0, 1):  # inside the batch itself, then inside the compaction that follows it
        with monkeypatch.context() as patched:
            stop_at(patched, spark, number)
            patched.setattr(streaming, "write_marked", sinks.write_marked)
            with pytest.raises(Stopped):
                table.upsert(frame((7, 7)), COMPACT_EVERY - 1, ["k"])
        assert sorted(map(tuple, table.current(["k"]).collect())) == before + [(7, 7)] * number
    assert sorted(map(tuple, table.latest_epoch().collect())) == [(7, 7)]
