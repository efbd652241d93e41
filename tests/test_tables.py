"""Table defaults, role filters, strict intake and grouped dashboard measures."""

import pytest
from pyspark.sql import functions as F

from fleetflow import jobs
from fleetflow.operators.policy import rows_for_role
from fleetflow.plans import activity
from fleetflow.runtime import fresh_dir
from fleetflow.sources import tables as stored
from fleetflow.sources.tables import Tables, with_table_defaults
from tests.fixture import tables


def test_defaults_fill_only_omitted_columns(spark):
    # made-up insert rows: one omits is_active, the other gives an explicit NULL zone
    df = spark.createDataFrame([(10, "New - Dock", None)], "location_id long, location_name string, zone string")
    row = with_table_defaults(df, "locations", "2026-05-01T00:00:00Z").collect()[0]
    assert (row["target_min"], row["target_max"], row["is_active"]) == (0, 9999, True)
    assert row["zone"] is None and row["store_code"] is None
    assert str(row["created_at"]) == "2026-05-01 00:00:00"
    users = with_table_defaults(spark.createDataFrame([("U1",)], "user_id string"), "users", "2026-05-01")
    assert users.first()["source"] == "shopback"


def test_role_filters(spark):
    fx = tables(spark)
    assert rows_for_role(fx["reward_ledger"], "reward_ledger", "anon").count() == 0
    assert rows_for_role(fx["locations"], "locations", "anon").count() == 9
    assert rows_for_role(fx["locations"], "locations", "Anon").count() == 0
    assert rows_for_role(fx["locations"], "locations", "service_role").count() == 9


def test_rows_for_role_counts_every_table(spark, small_dir):
    got = {r["table_name"]: r["readable_rows"] for r in jobs.rows_for_role(spark, small_dir, "authenticated").collect()}
    t = Tables(spark, small_dir)
    assert got["reward_ledger"] == 0 and got["trolley_events"] == t.trolley_events.count()
    assert len(got) == 7
    assert set(r["readable_rows"] for r in jobs.rows_for_role(spark, small_dir, "admin").collect()) == {0}


def test_strict_intake_writes_nothing(spark, small_dir):
    out = fresh_dir(spark, "strict-intake")
    with pytest.raises(ValueError):
        jobs.scan_ingest(spark, small_dir, out, strict=True)
    with pytest.raises(Exception):
        spark.read.parquet(f"{out}/trolley_events").count()


def test_measures_by_zone(spark):
    fx = tables(spark)
    ev = fx["trolley_events"].join(fx["locations"].select("location_id", "zone"), "location_id")
    picks = {r["zone"]: r["total_pickups"] for r in activity.total_pickups(ev, by=["zone"]).collect()}
    drops = {r["zone"]: r["total_dropoffs"] for r in activity.total_dropoffs(ev, by=["zone"]).collect()}
    assert picks == {"gate": 3, "lifts": 2, "roof": 0, "kerb": 3}
    assert drops == {"gate": 1, "lifts": 3, "roof": 1, "kerb": 0}


def test_repeated_keys_within_batch_and_against_stored(spark):
    from fleetflow.operators.quality import repeated_keys
    batch = spark.createDataFrame([("A",), ("A",), ("B",), ("C",), (None,)], "k string")
    stored = spark.createDataFrame([("C",), ("D",)], "k string")
    got = {r["k"]: (r["in_batch"], r["stored"]) for r in repeated_keys(batch, "k", stored).collect()}
    assert got == {"A": (2, False), "C": (1, True)}
    assert {r["k"] for r in repeated_keys(batch, "k").collect()} == {"A"}


def test_insert_rules_by_role(spark):
    fx = tables(spark)
    # made-up scans to insert: valid, inactive location 7, unknown user, bad action
    rows = [(1, "K08", "S1", 11, "pickup"), (2, "K08", "S1", 23, "pickup"),
            (3, "K08", "S99", 11, "pickup"), (4, "K08", "S1", 11, "Pickup")]
    scans = spark.createDataFrame(rows, "event_id long, trolley_id string, user_id string, location_id long, "
                                        "action string")
    kw = {"trolleys": fx["trolleys"], "users": fx["users"], "locations": fx["locations"]}

    def ids(role, table="trolley_events"):
        return sorted(r["event_id"] for r in rows_for_role(scans, table, role, "insert", **kw).collect())

    assert ids("anon") == [1, 3]
    assert ids("authenticated") == [1, 2, 4]
    assert ids("service_role") == [1, 2, 3, 4]
    assert ids("Anon") == [] and ids("anon", "locations") == []
    assert ids("service_role", "reward_ledger") == [1, 2, 3, 4]


@pytest.mark.parametrize("report", ["log", "dwell_times", "trolley_position_history"])
def test_a_task_holds_no_more_of_a_longer_log(spark, tmp_path, monkeypatch, report):
    # made-up scans: 50 trolleys, picked up and returned in turn at changing places
    scans = spark.range(4_000).select(
        F.col("id").alias("event_id"), F.format_string("T%d", F.col("id") % 50).alias("trolley_id"), F.lit("U1").alias("user_id"),
        (F.col("id") % 7).alias("location_id"), F.when(F.col("id") % 100 < 50, "pickup").otherwise("dropoff").alias("action"),
        F.timestamp_seconds(1_770_000_000 + 60 * F.col("id")).alias("event_ts"))
    for name, rows in (("trolley_events", scans), ("trolley_events_v1", scans.limit(0))):
        with_table_defaults(rows, name, "2026-05-01").write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(stored, "TASK_ROWS", 100)
    t = Tables(spark, str(tmp_path))
    found = stored.event_log(t) if report == "log" else getattr(jobs, report)(t.spark, t)
    largest = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert found.count() >= 1_900 and largest <= 250
