"""Write jobs: round trips, reruns that change nothing, appends that never repeat."""

import json
import os
import re

from pyspark.sql import functions as F

from fleetflow import jobs
from fleetflow.runtime import fresh_dir
from fleetflow.sources.tables import Tables


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_round_trip_keeps_nulls_and_microseconds(spark, small_dir):
    out = fresh_dir(spark, "export-test")
    back = jobs.table_export(spark, small_dir, "trolley_events", out)
    src = Tables(spark, small_dir).trolley_events
    assert back.schema == src.schema
    assert _multiset(back) == _multiset(src)
    local = out.replace("file:", "")
    line = next(open(os.path.join(local, "json", f)) for f in sorted(os.listdir(os.path.join(local, "json")))
                if f.endswith(".json") and os.path.getsize(os.path.join(local, "json", f)) > 0).readline()
    assert "dwell_minutes" in json.loads(line) and json.loads(line)["dwell_minutes"] is None
    parquet = spark.read.parquet(f"{out}/parquet")
    assert parquet.count() == src.count()


def test_compaction_keeps_every_event_once_and_reruns_clean(spark, small_dir):
    first_dir = fresh_dir(spark, "compact-1")
    first = jobs.event_log_compaction(spark, small_dir, first_dir)
    src = Tables(spark, small_dir).trolley_events
    assert first.count() == src.select("event_id").distinct().count()
    assert first.groupBy("event_id").count().where("count > 1").count() == 0
    again = jobs.compact_log(spark, first_dir, fresh_dir(spark, "compact-2"))
    assert _multiset(again) == _multiset(first)


def test_v2_upgrade_rerun_is_a_no_op(spark, small_dir):
    from fleetflow.sources.tables import upgrade_events
    out = jobs.events_v2_upgrade(spark, small_dir)
    t = Tables(spark, small_dir)
    assert _multiset(upgrade_events(out)) == _multiset(out)
    assert _multiset(upgrade_events(out, t.trolley_events, t.trolley_events_v1)) == _multiset(out)
    v1 = out.join(t.trolley_events_v1.select("event_id"), "event_id", "left_semi")
    assert {(r["condition"], r["source"], r["dwell_minutes"]) for r in v1.collect()} == {("good", "app_user", None)}


def test_backfill_second_run_adds_nothing(spark, small_dir):
    ledger_dir = fresh_dir(spark, "ledger-test")
    first = jobs.reward_backfill(spark, small_dir, ledger_dir)
    assert first.count() > 0
    stored_max = Tables(spark, small_dir).reward_ledger.agg(F.max("reward_id")).first()[0]
    ids = [r["reward_id"] for r in first.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > stored_max
    assert jobs.reward_backfill(spark, small_dir, ledger_dir).count() == 0


def test_scan_ingest_appends_and_never_reuses_ids(spark, small_dir):
    out = fresh_dir(spark, "ingest-test")
    res = jobs.scan_ingest(spark, small_dir, out)
    accepted = res.where("accepted")
    events = spark.read.parquet(f"{out}/trolley_events")
    assert events.count() == accepted.count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == res.where("NOT accepted").count()
    ledger = spark.read.parquet(f"{out}/reward_ledger")
    assert ledger.count() == accepted.where("action = 'dropoff'").count()
    stored = Tables(spark, small_dir).trolley_events.agg(F.max("event_id")).first()[0]
    assert events.agg(F.min("event_id")).first()[0] > stored


def test_scan_ingest_again_adds_nothing_and_finishes_a_stopped_run(spark, small_dir):
    out = fresh_dir(spark, "ingest-again")
    outputs = ("results", "trolley_events", "quarantine", "reward_ledger")
    first = _multiset(jobs.scan_ingest(spark, small_dir, out))
    before = {name: _multiset(spark.read.parquet(f"{out}/{name}")) for name in outputs}
    assert _multiset(jobs.scan_ingest(spark, small_dir, out)) == first
    assert {name: _multiset(spark.read.parquet(f"{out}/{name}")) for name in outputs} == before
    # a run that stopped after its verdicts: only the results were written
    stopped = fresh_dir(spark, "ingest-stopped")
    spark.read.parquet(f"{out}/results/batch=000000").write.parquet(f"{stopped}/results/batch=000000")
    assert _multiset(jobs.scan_ingest(spark, small_dir, stopped)) == first
    assert spark.read.parquet(f"{stopped}/reward_ledger").count() == len(before["reward_ledger"])


def test_snapshots_are_new_folders(spark, small_dir):
    a = jobs.trolley_state_refresh(spark, small_dir)
    b = jobs.coordinate_update(spark, small_dir)
    t = Tables(spark, small_dir)
    assert a.count() == t.trolleys.count() and b.count() == t.locations.count()
    alerts = jobs.stock_alert_check(spark, small_dir)
    assert alerts.where("status NOT IN ('UNDERSTOCKED', 'OVERSTOCKED')").count() == 0


def test_reports_read_a_compacted_log_without_deduplication(spark, small_dir):
    merged, out = fresh_dir(spark, "merged"), fresh_dir(spark, "compacted")
    jobs.events_v2_upgrade(spark, small_dir, merged)
    jobs.compact_log(spark, merged, out)
    compacted = Tables(spark, small_dir, compacted_log=out)
    for job in (jobs.store_summary, jobs.daily_trend, jobs.total_pickups, jobs.overview_kpis, jobs.dwell_times):
        assert _multiset(job(spark, compacted)) == _multiset(job(spark, small_dir)), job.__name__
    plan = jobs.total_pickups(spark, compacted)._jdf.queryExecution().executedPlan().toString()
    assert "event_id" not in plan


def test_alert_document_keeps_null_fields(spark, small_dir):
    out = fresh_dir(spark, "report-json")
    jobs.threshold_report(spark, small_dir, out_dir=out)
    local = out.replace("file:", "")
    text = "".join(open(os.path.join(local, f)).read() for f in os.listdir(local) if f.endswith(".json"))
    doc = json.loads(text)
    assert doc["checked_at"] == "2026-07-01T00:00:00.000Z"
    assert doc["alerts_count"] == len(doc["alerts"])
    assert all(set(a) == {"location_id", "location_name", "store_code", "zone", "current_count", "target_min",
                          "target_max", "status", "message"} for a in doc["alerts"])


def test_overview_on_a_compacted_log_prunes_dates(spark, small_dir):
    merged_dir = fresh_dir(spark, "merged")
    jobs.events_v2_upgrade(spark, small_dir, merged_dir)
    compacted = fresh_dir(spark, "compacted")
    jobs.compact_log(spark, merged_dir, compacted)
    fast = jobs.overview_kpis(spark, Tables(spark, small_dir, compacted_log=compacted))
    assert fast.collect() == jobs.overview_kpis(spark, small_dir).collect()
    plan = re.sub(r"#\d+", "", fast._jdf.queryExecution().executedPlan().toString())
    assert "PartitionFilters: [isnotnull(event_date), (event_date >= 2026-06-29), (event_date <= 2026-06-30)]" in plan


def test_erasure_keeps_totals_references_and_all_other_characters(spark, small_dir):
    people = ["usr_0009e3779b1", "usr_0013c6ef362"]
    out = fresh_dir(spark, "erased")
    jobs.user_erasure(spark, small_dir, people, out)
    before, after = Tables(spark, small_dir), Tables(spark, out)
    assert after.users.count() == after.users.select("user_id").distinct().count() == before.users.count()
    new = {r[0] for r in after.users.join(before.users, "user_id", "left_anti").select("user_id").collect()}
    assert len(new) == 2
    count = lambda t: sorted(r["count"] for r in t.trolley_events.groupBy("user_id").count().collect())
    assert count(after) == count(before)
    assert after.reward_ledger.join(after.users, "user_id", "left_anti").count() == before.reward_ledger.join(before.users, "user_id", "left_anti").count()
    for old in people:  # put the one id back that stands for this person, and the payloads are the same as before
        payloads = [r[0] for r in after.scan_intake.select("payload").collect()]
        assert not any(f'"{old}"' in p for p in payloads)
    plain = lambda t, ids: sorted(re.sub("|".join(ids), "somebody", r[0]) for r in t.scan_intake.select("payload").collect())
    assert plain(after, new) == plain(before, people)
    assert {r["changed_rows"] for r in jobs.user_erasure(spark, out, people).collect()} == {0}
