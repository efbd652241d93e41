"""Every job as ``job(spark, tables_dir, **params) -> DataFrame``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.  Jobs that
write (snapshots, appends, exports) write below the shared checkpoint folder
(``fleetflow.runtime.shared_root``) unless given an explicit output path, and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import quality
from fleetflow.operators.ids import max_id
from fleetflow.operators.policy import rows_for_role as policy_rows_for_role
from fleetflow.plans import activity, audit, dashboard, dwell, erasure, fleet, ingest, movement, needs, places, rewards, stock
from fleetflow.plans import forecast as forecasts
from fleetflow.runtime import fresh_dir
from fleetflow.sources import sinks
from fleetflow.sources import tables as tables_mod
from fleetflow.sources.intake import scan_payload_parse as _parse
from fleetflow.sources.tables import SCHEMAS, Tables, event_log, log_partitions, raw_event_log, upgrade_events

DEFAULT_AS_OF = "2026-07-01T00:00:00Z"

ACTIVITY_COLS = ["event_id", "trolley_id", "user_id", "location_id", "action", "event_ts"]


def _t(spark: SparkSession, tables_dir: str | Tables) -> Tables:
    return tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)


def _log(spark, tables_dir, cols=None, where=None) -> DataFrame:
    return event_log(_t(spark, tables_dir), cols or ACTIVITY_COLS, where=where)


# ---------------------------------------------------------------- activity

def location_volume(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.location_volume(event_log(t, ["location_id", "action"]), t.locations)


def trolley_activity(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.trolley_activity(event_log(t, ["trolley_id", "action", "event_ts"]), t.trolleys)


def user_activity(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.user_activity(event_log(t, ACTIVITY_COLS), t.users)


def daily_trend(spark, tables_dir):
    return activity.daily_trend(_log(spark, tables_dir, ["trolley_id", "user_id", "action", "event_ts"]))


def hourly_pattern(spark, tables_dir):
    return activity.hourly_pattern(_log(spark, tables_dir, ["action", "event_ts"]))


def store_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.store_summary(event_log(t, ["location_id", "action"]),
                                  raw_event_log(t, ["location_id", "trolley_id", "user_id"]), t.locations)


def zone_ratio(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.zone_ratio(event_log(t, ["location_id", "action"]), t.locations)


def trolley_reach(spark, tables_dir):
    return activity.trolley_reach(_log(spark, tables_dir, ["trolley_id", "location_id"]))


def overview_kpis(spark, tables_dir, as_of="2026-06-30T05:00:00Z"):
    """Overview cards.  Of a compacted log only the day's folders are read."""
    t = _t(spark, tables_dir)
    if t.compacted_log:
        today = (tables_mod.read_compacted_log(spark, t.compacted_log)
                 .where(activity.local_day_filter(as_of, partitioned=True)).select("event_id", "event_ts"))
    else:
        today = event_log(t, ["event_ts"], where=activity.local_day_filter(as_of))
    return activity.overview_kpis(today, t.trolleys, t.locations)


def top_users(spark, tables_dir, k: int = 20):
    t = _t(spark, tables_dir)
    return activity.top_users(event_log(t, ["user_id", "action"]), t.users, k)


def total_pickups(spark, tables_dir, by: tuple[str, ...] = ()):
    """Pickups overall, or for each value of ``by``: any of ``activity.FILTERS``."""
    return activity.total_pickups(_filtered(spark, tables_dir, by), by)


def total_dropoffs(spark, tables_dir, by: tuple[str, ...] = ()):
    return activity.total_dropoffs(_filtered(spark, tables_dir, by), by)


def pickup_ratio(spark, tables_dir, by: tuple[str, ...] = ()):
    return activity.pickup_ratio(_filtered(spark, tables_dir, by), by)


def _filtered(spark, tables_dir, by) -> DataFrame:
    t = _t(spark, tables_dir)
    columns = ["action"] if not by else ["action", "location_id", "event_ts"]
    return activity.with_filter_columns(event_log(t, columns), t.locations, by)


def hour_weekday_matrix(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.hour_weekday_matrix(event_log(t, ["location_id", "action", "event_ts"]), t.locations)


def net_flow_by_location_day(spark, tables_dir):
    return activity.net_flow_by_location_day(_log(spark, tables_dir, ["location_id", "action", "event_ts"]))


def store_daily_trend(spark, tables_dir):
    t = _t(spark, tables_dir)
    return activity.store_daily_trend(event_log(t, ["location_id", "action", "event_ts"]),
                                      raw_event_log(t, ["location_id", "trolley_id", "user_id", "event_ts"]), t.locations)


def late_arrival_profile(spark, tables_dir):
    return activity.late_arrival_profile(_log(spark, tables_dir, ["event_ts", "created_at"]))


def scan_heatmap(spark, tables_dir):
    return activity.scan_heatmap(_log(spark, tables_dir, ["trolley_id", "action", "latitude", "longitude"]))


def approx_daily_unique_users(spark, tables_dir):
    return activity.approx_daily_unique_users(_log(spark, tables_dir, ["user_id", "event_ts"]))


def approx_busiest_trolleys(spark, tables_dir, k: int = 100):
    return activity.approx_busiest_trolleys(_log(spark, tables_dir, ["trolley_id"]), k)


# ---------------------------------------------------------------- stock

def active_stock_counts(spark, tables_dir):
    return stock.active_stock_counts(_t(spark, tables_dir).trolleys)


def stock_levels(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stock.stock_levels(t.locations, t.trolleys)


def threshold_alerts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stock.threshold_alerts(t.locations, t.trolleys)


def understocked_count(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stock.understocked_count(t.locations, t.trolleys)


def stalest_trolleys(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7, limit: int = 20):
    t = _t(spark, tables_dir)
    return stock.stalest_trolleys(t.trolleys, t.locations, as_of, days, limit)


def idle_trolleys(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7):
    t = _t(spark, tables_dir)
    return stock.idle_trolleys(t.trolleys, t.locations, as_of, days)


def trolley_snapshot_drift(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stock.trolley_snapshot_drift(t.trolleys, raw_event_log(t, ["event_id", "trolley_id", "location_id",
                                                                      "action", "event_ts"]))


def daily_stock_history(spark, tables_dir, date_from="2026-01-01", date_to="2026-06-30"):
    t = _t(spark, tables_dir)
    raw = raw_event_log(t, ["event_id", "trolley_id", "location_id", "event_ts"])
    return stock.daily_stock_history(t.locations, t.trolleys, raw, date_from, date_to)


def redistribution_plan(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stock.redistribution_plan(t.locations, t.trolleys)


# ---------------------------------------------------------------- dwell

def _dwell(t: Tables) -> DataFrame:
    return dwell.dwell_times(raw_event_log(t, ACTIVITY_COLS), deduplicated=False, partitions=log_partitions(t))


def dwell_times(spark, tables_dir):
    return _dwell(_t(spark, tables_dir))


def unmatched_dropoffs(spark, tables_dir):
    return dwell.unmatched_dropoffs(_log(spark, tables_dir))


def dwell_summary_by_zone(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dwell.dwell_summary_by_zone(_dwell(t), t.locations)


def pickup_dropoff_flows(spark, tables_dir):
    return dwell.pickup_dropoff_flows(_dwell(_t(spark, tables_dir)))


def approx_dwell_quantiles(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dwell.approx_dwell_quantiles(_dwell(t), t.locations)


# ---------------------------------------------------------------- rewards

LEDGER_SCHEMA = SCHEMAS["reward_ledger"]
EVENT_SCHEMA = SCHEMAS["trolley_events"]


def _ledger(spark, t: Tables, ledger_dir: str | None) -> DataFrame:
    """Stored ledger plus any rows appended under ``ledger_dir``."""
    extra = sinks.read_appended(spark, ledger_dir, LEDGER_SCHEMA) if ledger_dir else None
    return t.reward_ledger if extra is None else t.reward_ledger.unionByName(extra)


def award_rewards(spark, tables_dir, since="2026-06-24T00:00:00Z", points: int = 10):
    return rewards.award_rewards(_log(spark, tables_dir, ACTIVITY_COLS + ["created_at"]), since, points)


def reward_eligibility(spark, tables_dir, points: int = 10):
    t = _t(spark, tables_dir)
    return rewards.reward_eligibility(event_log(t, ACTIVITY_COLS), t.locations, t.reward_ledger, points)


def reward_backfill(spark, tables_dir, ledger_dir: str | None = None, as_of=DEFAULT_AS_OF, points: int = 10):
    """Append rewards for unpaid dropoffs to ``ledger_dir`` and return the appended rows.

    Run it again with the same ``ledger_dir`` and it finds nothing left to pay.
    """
    t = _t(spark, tables_dir)
    ledger_dir = ledger_dir or fresh_dir(spark, "reward-ledger")
    ledger = _ledger(spark, t, ledger_dir)
    after = max_id((ledger, "reward_id"))
    rows = rewards.backfill_rewards(event_log(t, ACTIVITY_COLS), ledger, as_of, points, after)
    path = sinks.append_batch(rows, ledger_dir)
    return sinks.read_parquet(spark, path, LEDGER_SCHEMA)


def reward_balances(spark, tables_dir):
    return rewards.reward_balances(_t(spark, tables_dir).reward_ledger)


def reward_reconciliation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rewards.reward_reconciliation(event_log(t, ["event_id", "action", "user_id", "trolley_id"]),
                                         t.reward_ledger)


# ---------------------------------------------------------------- intake

def scan_payload_parse(spark, tables_dir):
    return _parse(_t(spark, tables_dir).scan_intake)


def apply_defaults(spark, tables_dir):
    return ingest.apply_defaults(_t(spark, tables_dir).scan_intake)


def admit_anonymous(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.admit_anonymous(t.scan_intake, t.trolleys, t.locations)


def admit_authenticated(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.admit_authenticated(t.scan_intake, t.users)


def quarantine_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.quarantine_summary(ingest.validate_scans(t.scan_intake, t.trolleys, t.users, t.locations))


def _finish(spark, out: str, batch: str, steps: dict) -> None:
    """Write ``batch`` of every output in ``steps`` (name: function that makes it) that is not there whole, in order."""
    for name, make in steps.items():
        if batch not in sinks.finished(spark, f"{out}/{name}"):
            sinks.append_batch(make(), f"{out}/{name}", batch)


def _take_in(spark, out: str, rows: DataFrame, keys: list[str], judge, steps) -> DataFrame:
    """Judge the ``rows`` without a stored verdict, finish every batch's outputs and return the verdicts on all ``rows``.

    Verdicts are written first and everything else follows from them, so a run that was stopped anywhere is
    completed by the next one, which repeats nothing.  ``keys`` tell one row from another; ``judge`` gets the new rows; ``steps`` gets a batch's
    verdicts and names the outputs to write.
    """
    same = lambda other: reduce(lambda a, b: a & b, [rows[c].eqNullSafe(other[c]) for c in keys])
    batches = sinks.finished(spark, f"{out}/results")
    for batch in batches:
        _finish(spark, out, batch, steps(spark.read.parquet(f"{out}/results/batch={batch}")))
    fresh = rows.distinct()
    if batches:
        judged = sinks.read_appended(spark, f"{out}/results").select(*keys)
        fresh = rows.join(judged, same(judged), "left_anti").distinct()
    if not batches or not fresh.isEmpty():
        batch = f"{len(batches):06d}"
        results = sinks.append_batch(judge(fresh), f"{out}/results", batch)
        _finish(spark, out, batch, steps(spark.read.parquet(results)))
    results = sinks.read_appended(spark, f"{out}/results")
    return results.join(rows, same(results), "left_semi")


def _take_in_scans(spark, t: Tables, out: str, rows: DataFrame, points: int, earlier: list[str], strict: bool = False, repair: bool = False):
    """Judge scans and write what follows below ``out``; ids continue above those stored, given out there and in the folders ``earlier``."""
    def judge(fresh):
        stored = [(t.trolley_events, "event_id"), (t.trolley_events_v1, "event_id")]
        results = [sinks.read_appended(spark, f"{folder}/results") for folder in (out, *earlier)]
        stored += [(r, "event_id") for r in results if r is not None]
        result = ingest.ingest_scans(fresh, t.trolleys, t.users, t.locations, max_id(*stored), repair)
        if strict and not result.where(~F.col("accepted")).isEmpty():
            raise ValueError("intake has rejected rows; nothing was written")
        return result

    def reward(events):
        after = max_id(*[(_ledger(spark, t, f"{folder}/reward_ledger"), "reward_id") for folder in (out, *earlier)])
        return rewards.award_rewards(events.where("action = 'dropoff'"), "1970-01-01T00:00:00Z", points, after)

    steps = lambda res: {
        "trolley_events": lambda: ingest.accepted_events(res),
        "quarantine": lambda: res.where(~F.col("accepted")).select(*ingest.INTAKE_COLUMNS, "reasons"),
        "reward_ledger": lambda: reward(ingest.accepted_events(res)),
    }
    return _take_in(spark, out, rows.select(*ingest.INTAKE_COLUMNS), ingest.INTAKE_COLUMNS, judge, steps).select(*ingest.SCAN_RESULT_COLUMNS)


def scan_ingest(spark, tables_dir, out_dir: str | None = None, points: int = 10, strict: bool = False):
    """Validate the intake, append accepted scans, quarantine the rest and reward dropoffs.

    Writes under ``out_dir``: ``results`` (every distinct intake row with its verdict),
    ``trolley_events`` (appended events), ``quarantine`` (rejected rows with reasons) and
    ``reward_ledger`` (one reward per accepted dropoff).  Event ids continue above every
    id stored in the log or appended before; reward ids above the ledger's.  With
    ``strict=True`` a delivery with any rejected row is refused whole and nothing is written.

    Safe to run again on the same ``out_dir``, also after a stop inside any write: rows with a stored verdict
    keep it, missing outputs are completed, and nothing is appended twice.
    """
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "scan-ingest")).rstrip("/")
    return _take_in_scans(spark, t, out, t.scan_intake, points, [], strict)


def quarantine_recovery(spark, tables_dir, out_dir: str | None = None, points: int = 10):
    """Take in the rejected scans whose faults have one safe reading; leave the rest in quarantine with what still fails.

    ``out_dir`` is the folder of ``scan_ingest``, which runs first and finds nothing new if it ran before.  Recovered scans, their
    rewards and what stays in quarantine are written to ``recovered`` inside it, under the same guarantees.
    """
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "scan-ingest")).rstrip("/")
    rejected = scan_ingest(spark, t, out, points).where("NOT accepted")
    return _take_in_scans(spark, t, f"{out}/recovered", rejected, points, [out], repair=True).withColumnRenamed("accepted", "recovered")


def _run_name(spark, t: Tables) -> str:
    """A name for the state that a run reports on: its deliveries and the length of the stored log."""
    rows, mark = (t.scan_intake.select(*ingest.INTAKE_COLUMNS).distinct()
                  .agg(F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64(*ingest.INTAKE_COLUMNS)))).first())
    return f"{rows}-{mark or 0}-{t.trolley_events.count()}"


def daily_fleet_run(spark, tables_dir, out_dir: str | None = None, points: int = 10):
    """The scheduled run: take in scans, reward dropoffs, move trolleys to their newest positions, report stock and alerts.

    On top of what ``scan_ingest`` writes under ``out_dir``, each run leaves a new ``trolleys`` snapshot and a ``report``
    (also if it has no alert), named by what they were made from.  Every output counts only once it is whole, and
    the outputs that are there are the journal: a run that was stopped between or inside two writes goes on with the
    missing ones, and a run over the same deliveries returns the same report and appends nothing.
    """
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "fleet-run")).rstrip("/")
    accepted = scan_ingest(spark, t, out, points).where("accepted")
    run, columns = _run_name(spark, t), ["event_id", "trolley_id", "location_id", "action", "event_ts"]

    def positions():
        appended = sinks.read_appended(spark, f"{out}/trolley_events", EVENT_SCHEMA).select(*columns)
        return stock.refresh_trolley_state(t.trolleys, raw_event_log(t, columns).unionByName(appended))

    def report():
        snapshot = sinks.read_parquet(spark, f"{out}/trolleys/batch={run}", SCHEMAS["trolleys"])
        return fleet.run_report(t.locations, snapshot, accepted, points)

    _finish(spark, out, run, {"trolleys": positions, "report": report})
    return sinks.read_parquet(spark, f"{out}/report/batch={run}")


def restock_ingest(spark, tables_dir, out_dir: str | None = None):
    """Validate restock submissions; append accepted ones to the restock log, quarantine the rest.

    Like ``scan_ingest``, it may run again on the same ``out_dir`` after any stop and appends nothing twice.
    """
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "restock-ingest")).rstrip("/")

    def judge(fresh):
        results = sinks.read_appended(spark, f"{out}/results")
        return ingest.ingest_restocks(fresh, t.locations, max_id((results, "restock_id")) if results is not None else 0)

    steps = lambda res: {"restock_events": lambda: ingest.restock_log_rows(res), "quarantine": lambda: res.where(~F.col("accepted"))}
    requests = t.restock_requests.select(*ingest.RESTOCK_COLUMNS, F.col("event_ts").alias("given_ts"))
    keys = [c for c in requests.columns if c != "event_ts"]
    return _take_in(spark, out, requests, keys, judge, steps).drop("given_ts")


def restock_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.restock_summary(ingest.validate_restocks(t.restock_requests, t.locations))


def assign_ids(spark, tables_dir, after: int = 0):
    return ingest.assign_ids(_t(spark, tables_dir).restock_requests, after)


# ---------------------------------------------------------------- table upkeep

def events_v2_upgrade(spark, tables_dir, out_dir: str | None = None):
    """Write the archive and the current log as one v2 table and return it read back."""
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "events-v2")
    sinks.write_snapshot(upgrade_events(t.trolley_events, t.trolley_events_v1), out)
    return sinks.read_parquet(spark, out, EVENT_SCHEMA)


def coordinate_update(spark, tables_dir, out_dir: str | None = None):
    """Write a new locations snapshot with surveyed coordinates and return it read back."""
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "locations")
    sinks.write_snapshot(ingest.coordinate_update(t.locations, t.coordinate_patches), out)
    return sinks.read_parquet(spark, out, SCHEMAS["locations"])


def coordinate_completion(spark, tables_dir, out_dir: str | None = None):
    """Write a new locations snapshot in which every location has coordinates, if its scans give any, and say where they come from."""
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "locations-completed")
    log = event_log(t, ["location_id", "latitude", "longitude"])
    sinks.write_snapshot(places.coordinate_completion(t.locations, t.coordinate_patches, log, t.scan_intake), out)
    return sinks.read_parquet(spark, out).select("location_id", "latitude", "longitude", "coordinate_source", "gps_scans")


def user_erasure(spark, tables_dir, user_ids=("usr_0009e3779b1", "usr_0013c6ef362"), out_dir: str | None = None):
    """Write copies of all tables that name people, with random substitutes for ``user_ids``; returns rows and changed rows per table.

    The tables that are read stay as they are; replacing them with the copies is left to whoever keeps them.  Fails if an id is left in a copy.
    """
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "erased")).rstrip("/")
    chosen, counts = erasure.substitutes(list(user_ids), t.users), []
    for name in erasure.NAMED_IN:
        sinks.write_snapshot(erasure.erase(t.table(name), chosen), f"{out}/{name}.parquet")
        copy = Tables(spark, out).table(name)
        total, changed, left = copy.agg(F.count(F.lit(1)), F.count_if(erasure.names_any(copy, list(chosen.values()))),
                                        F.count_if(erasure.names_any(copy, list(chosen)))).first()
        if left:
            raise RuntimeError(f"{left} rows of {name} still name an erased person")
        counts.append((name, total, changed))
    return spark.createDataFrame(counts, "table_name string, total_rows bigint, changed_rows bigint")


def compact_log(spark, source_dir: str, out_dir: str) -> DataFrame:
    """Compact ``trolley_events`` found in ``source_dir`` (a table folder) into ``out_dir``."""
    raw = spark.read.schema(EVENT_SCHEMA).parquet(source_dir)
    sinks.write_snapshot(ingest.compact_event_log(raw.select(*tables_mod.EVENT_COLUMNS)), out_dir,
                         partition_by=["event_date"])
    return sinks.read_parquet(spark, out_dir).select(*tables_mod.EVENT_COLUMNS)


def event_log_compaction(spark, tables_dir, out_dir: str | None = None):
    """Rewrite the scan log without replayed copies, partitioned by UTC date of event_ts."""
    out = out_dir or fresh_dir(spark, "trolley_events-compacted")
    return compact_log(spark, f"{tables_dir.rstrip('/')}/trolley_events.parquet", out)


def table_export(spark, tables_dir, table: str = "trolley_events", out_dir: str | None = None):
    """Export a whole table as JSON lines and Parquet; return the JSON copy read back."""
    df = _t(spark, tables_dir).table(table)
    out = (out_dir or fresh_dir(spark, f"export-{table}")).rstrip("/")
    sinks.export_json(df, f"{out}/json")
    sinks.write_snapshot(df, f"{out}/parquet")
    return sinks.read_json(spark, f"{out}/json", SCHEMAS[table])


def scan_table(spark, tables_dir, table: str = "trolleys", columns=("trolley_id", "current_location_id"),
               equals=None):
    equals = {"status": "active"} if equals is None else equals
    return tables_mod.scan_table(spark, tables_dir, table, list(columns) if columns else None, equals)


def trolley_state_refresh(spark, tables_dir, out_dir: str | None = None):
    """Write a refreshed trolley snapshot to a new folder and return it read back."""
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "trolleys")
    raw = raw_event_log(t, ["event_id", "trolley_id", "location_id", "action", "event_ts"])
    sinks.write_snapshot(stock.refresh_trolley_state(t.trolleys, raw), out)
    return sinks.read_parquet(spark, out, SCHEMAS["trolleys"])


def threshold_report(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """The single alert document; also written as JSON (nulls kept) under ``out_dir``."""
    t = _t(spark, tables_dir)
    report = stock.threshold_report(t.locations, t.trolleys, as_of)
    sinks.export_json(report, out_dir or fresh_dir(spark, "threshold-report"))
    return report


def stock_alert_check(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None):
    """Refresh trolley positions from the log, write the snapshot and the alert document, return alerts."""
    t = _t(spark, tables_dir)
    out = (out_dir or fresh_dir(spark, "stock-alert-check")).rstrip("/")
    raw = raw_event_log(t, ["event_id", "trolley_id", "location_id", "action", "event_ts"])
    sinks.write_snapshot(stock.refresh_trolley_state(t.trolleys, raw), f"{out}/trolleys")
    fresh = sinks.read_parquet(spark, f"{out}/trolleys", SCHEMAS["trolleys"])
    sinks.export_json(stock.threshold_report(t.locations, fresh, as_of), f"{out}/report")
    return stock.threshold_alerts(t.locations, fresh)


# ---------------------------------------------------------------- quality and roles

def _frames(t: Tables, names) -> dict:
    return {n: t.table(n) for n in names}


def check_rows(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.check_rows(_frames(t, quality.ROW_RULES))


def check_unique(spark, tables_dir):
    t = _t(spark, tables_dir)
    frames = _frames(t, ["locations", "trolleys", "users", "reward_ledger"])
    frames["events"] = t.trolley_events.select("event_id").unionByName(t.trolley_events_v1.select("event_id"))
    return quality.check_unique(frames)


def check_foreign_keys(spark, tables_dir):
    t = _t(spark, tables_dir)
    frames = _frames(t, ["locations", "trolleys", "users", "trolley_events", "trolley_events_v1",
                         "reward_ledger", "restock_requests"])
    frames["events"] = t.trolley_events.select("event_id").unionByName(t.trolley_events_v1.select("event_id"))
    return quality.check_foreign_keys(frames)


ROLE_TABLES = ["locations", "trolleys", "users", "trolley_events", "trolley_events_v1", "reward_ledger",
               "restock_requests"]


def rows_for_role(spark, tables_dir, role: str = "anon"):
    """Rows of each stored table the role may read (all seven tables, zeros included)."""
    t = _t(spark, tables_dir)
    parts = []
    for name in ROLE_TABLES:
        visible = policy_rows_for_role(t.table(name), name, role)
        parts.append(visible.agg(F.count(F.lit(1)).alias("readable_rows"))
                     .select(F.lit(name).alias("table_name"), "readable_rows"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- audits

def location_band_audit(spark, tables_dir):
    return audit.location_band_audit(_t(spark, tables_dir).locations)


def double_scan_detection(spark, tables_dir):
    return audit.double_scan_detection(_log(spark, tables_dir))


def gps_distance_check(spark, tables_dir, max_m: float = 500.0):
    t = _t(spark, tables_dir)
    return audit.gps_distance_check(event_log(t, ["location_id", "latitude", "longitude"]), t.locations, max_m)


def trolley_condition_status(spark, tables_dir):
    t = _t(spark, tables_dir)
    return audit.trolley_condition_status(raw_event_log(t, ["event_id", "trolley_id", "location_id", "event_ts",
                                                            "condition"]))


def restock_demand_forecast(spark, tables_dir, as_of=DEFAULT_AS_OF, horizon: int = 7, weeks: int = 8):
    t = _t(spark, tables_dir)
    restocks = ingest.validate_restocks(t.restock_requests, t.locations)
    log = event_log(t, ["location_id", "action", "event_ts"], where=forecasts.forecast_window(as_of, weeks))
    return forecasts.restock_demand_forecast(log, t.locations, restocks, as_of, horizon, weeks)


def restock_forecast_backtest(spark, tables_dir, as_of=DEFAULT_AS_OF, weeks: int = 8):
    t = _t(spark, tables_dir)
    log = event_log(t, ["location_id", "action", "event_ts"], where=forecasts.backtest_window(as_of, weeks))
    return forecasts.restock_forecast_backtest(log, t.locations, as_of, weeks)


def location_turnover(spark, tables_dir):
    t = _t(spark, tables_dir)
    log = event_log(t, ACTIVITY_COLS)
    return dwell.location_turnover(log, _dwell(t), log_partitions(t))


def trolley_dwell_by_user(spark, tables_dir):
    return dwell.trolley_dwell_by_user(_dwell(_t(spark, tables_dir)))


def trolley_loss_watch(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 14):
    t = _t(spark, tables_dir)
    raw = raw_event_log(t, ["event_id", "trolley_id", "user_id", "location_id", "action", "event_ts"])
    return stock.trolley_loss_watch(raw, as_of, days)


def dashboard_measures(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.dashboard_measures(event_log(t, ["location_id", "action", "event_ts"]), t.locations, t.trolleys)


def trolley_position_history(spark, tables_dir):
    return _positions(_t(spark, tables_dir))


def _positions(t: Tables) -> DataFrame:
    return movement.trolley_position_history(raw_event_log(t, ["event_id", "trolley_id", "location_id", "event_ts"]), log_partitions(t))


def fleet_utilisation(spark, tables_dir, date_from="2025-07-01", date_to="2026-06-30"):
    t = _t(spark, tables_dir)
    return movement.fleet_utilisation(_dwell(t), t.trolleys, date.fromisoformat(date_from), date.fromisoformat(date_to),
                                      log_partitions(t))


def reward_return_effect(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rewards.reward_return_effect(event_log(t, ACTIVITY_COLS), t.reward_ledger)


def reward_ledger_repair(spark, tables_dir, ledger_dir: str | None = None, as_of=DEFAULT_AS_OF, points: int = 10):
    """Append missing rewards and reversals to ``ledger_dir`` and return them; a second run finds none."""
    t = _t(spark, tables_dir)
    ledger_dir = ledger_dir or fresh_dir(spark, "reward-repair")
    ledger = _ledger(spark, t, ledger_dir)
    rows = rewards.repair_ledger(event_log(t, ACTIVITY_COLS), ledger, as_of, max_id((ledger, "reward_id")), points)
    return sinks.read_parquet(spark, sinks.append_batch(rows, ledger_dir), LEDGER_SCHEMA).drop("created_at")


# ---------------------------------------------------------------- needs

def opening_stock_needs(spark, tables_dir, date_from="2026-01-01", date_to="2026-06-30", coverage: int = 95):
    t = _t(spark, tables_dir)
    log = event_log(t, ["location_id", "action", "event_ts"], where=needs.in_days(date_from, date_to))
    return needs.opening_stock_needs(log, t.locations, date_from, date_to, coverage)


def stock_alert_periods(spark, tables_dir, date_from="2026-01-01", date_to="2026-06-30"):
    t = _t(spark, tables_dir)
    history = _positions(t)
    restocks = ingest.validate_restocks(t.restock_requests, t.locations)
    return needs.stock_alert_periods(history, t.trolleys, t.locations, restocks, date_from, date_to, log_partitions(t))
