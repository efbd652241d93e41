"""Scan and restock validation on made-up submissions (none of these rows are real)."""

import json
from datetime import datetime, timezone

import pytest

from fleetflow.plans import ingest
from fleetflow.sources.intake import parse_scan_payloads, scan_payload_parse
from fleetflow.sources.tables import SCHEMAS
from tests.fixture import tables

RECEIVED = datetime(2026, 4, 10, 1, 0, tzinfo=timezone.utc)


def scan(**over):
    body = {"trolley_id": "K08", "user_id": "S1", "location_id": 11, "action": "pickup",
            "event_ts": "2026-04-10T00:59:00Z", "latitude": -35.1, "longitude": 148.9}
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v != "<omit>"})


@pytest.fixture(scope="module")
def fx(spark):
    return tables(spark)


def verdicts(spark, fx, rows):
    df = spark.createDataFrame([(1, RECEIVED, role, p) for role, p in rows], SCHEMAS["scan_intake"])
    out = ingest.validate_scans(df, fx["trolleys"], fx["users"], fx["locations"]).collect()
    return {(r["role"], r["payload"]): r for r in out}


CASES = [
    # (description, role, payload, expected reasons)
    ("valid anon", "anon", scan(), []),
    ("valid signed-in", "authenticated", scan(), []),
    ("anon at inactive location", "anon", scan(location_id=23), ["denied"]),
    ("signed-in at inactive location", "authenticated", scan(location_id=23), []),
    ("service at inactive location", "service_role", scan(location_id=23), []),
    ("inactive trolley", "anon", scan(trolley_id="K21"), []),
    ("unknown trolley", "service_role", scan(trolley_id="K99"), ["unknown_trolley"]),
    ("unknown user, anon", "anon", scan(user_id="S99"), ["unknown_user"]),
    ("unknown user, signed-in", "authenticated", scan(user_id="S99"), ["denied", "unknown_user"]),
    ("unknown location", "service_role", scan(location_id=99), ["unknown_location"]),
    ("capitalised action", "service_role", scan(action="Pickup"), ["bad_action"]),
    ("padded action", "service_role", scan(action=" dropoff"), ["bad_action"]),
    ("other action", "anon", scan(action="return"), ["bad_action", "denied"]),
    ("null action", "service_role", scan(action=None), ["bad_action"]),
    ("null time", "service_role", scan(event_ts=None), ["missing_event_ts"]),
    ("absent time", "service_role", scan(event_ts="<omit>"), ["missing_event_ts"]),
    ("day-first time", "service_role", scan(event_ts="10/04/2026 10:59"), ["missing_event_ts"]),
    ("a year late", "service_role", scan(event_ts="2025-04-10T00:59:00Z"), []),
    ("bad condition", "service_role", scan(condition="broken"), ["bad_condition"]),
    ("bad source", "service_role", scan(source="kiosk"), ["bad_source"]),
    ("null condition", "service_role", scan(condition=None), []),
    ("quoted location", "service_role", scan(location_id="11"), ["malformed", "unknown_location"]),
    ("unknown role", "admin", scan(), ["denied"]),
    ("role with capital", "Anon", scan(), ["denied"]),
]


def test_each_rule(spark, fx):
    got = verdicts(spark, fx, [(role, p) for _, role, p, _ in CASES])
    for desc, role, payload, expected in CASES:
        r = got[(role, payload)]
        assert r["reasons"] == expected, desc
        assert r["accepted"] == (expected == []), desc


def test_truncated_payload_lists_every_failing_rule(spark, fx):
    bad = '{"trolley_id":"K08","user_id":"S'
    r = verdicts(spark, fx, [("anon", bad)])[("anon", bad)]
    assert r["reasons"] == ["bad_action", "denied", "malformed", "missing_event_ts", "unknown_location",
                            "unknown_trolley", "unknown_user"]
    assert r["trolley_id"] is None and r["condition"] is None


def test_defaults_fill_only_omitted_keys(spark, fx):
    got = verdicts(spark, fx, [("anon", scan()), ("anon", scan(condition=None, source="staff_manual"))])
    omitted = got[("anon", scan())]
    assert (omitted["condition"], omitted["source"]) == ("good", "app_user")
    explicit = got[("anon", scan(condition=None, source="staff_manual"))]
    assert (explicit["condition"], explicit["source"]) == (None, "staff_manual")


def test_offsets_and_zone_less_times(spark):
    rows = [(1, RECEIVED, "anon", scan(event_ts=t)) for t in
            ("2026-04-10T10:59:00+10:00", "2026-04-10T00:59:00", "2026-04-10T00:59:00.123456Z", "garbage")]
    out = scan_payload_parse(spark.createDataFrame(rows, SCHEMAS["scan_intake"])).collect()
    got = [r["event_ts"] for r in out]
    assert got[0] == got[1] == datetime(2026, 4, 10, 0, 59)
    assert got[2] == datetime(2026, 4, 10, 0, 59, 0, 123456)
    assert got[3] is None


def test_missing_keys_and_unparseable(spark):
    rows = [(1, RECEIVED, "anon", p) for p in
            (json.dumps({"trolley_id": "K08", "condition": None, "device": {"os": "x"}}), "[1, 2]", "{oops")]
    out = scan_payload_parse(spark.createDataFrame(rows, SCHEMAS["scan_intake"])).collect()
    assert out[0]["parse_ok"] and out[0]["missing_keys"] == [
        "user_id", "location_id", "action", "event_ts", "latitude", "longitude", "source"]
    assert out[0]["condition"] is None
    assert [r["parse_ok"] for r in out[1:]] == [False, False]
    assert all(r["missing_keys"] is None and r["trolley_id"] is None for r in out[1:])


@pytest.mark.parametrize("payload, ok", [
    ("{'trolley_id': 'K08'}", False),  # single quotes
    ('{"trolley_id": "K08"} and more', False),
    ('{"trolley_id": "K08"}}', False),
    ('{"trolley_id": "K08"}, {"trolley_id": "K09"}', False),
    ('{"trolley_id": "K\t08"}', False),  # a raw tab inside a string
    ('"{}"', False), ("null", False), ("", False),
    (' {"trolley_id": "K08"}\n', True),
    ('{"trolley_id": "K09", "trolley_id": "K08"}', True),  # the last of a repeated key counts
])
def test_only_a_whole_json_object_is_a_payload(spark, payload, ok):
    r, = scan_payload_parse(spark.createDataFrame([(1, RECEIVED, "anon", payload)], SCHEMAS["scan_intake"])).collect()
    assert (r["parse_ok"], r["trolley_id"]) == ((True, "K08") if ok else (False, None))


def test_numbers_are_not_text(spark, fx):
    users = spark.createDataFrame([("5", "app", RECEIVED)], SCHEMAS["users"])
    df = spark.createDataFrame([(1, RECEIVED, "authenticated", scan(user_id=u)) for u in (5, "5")], SCHEMAS["scan_intake"])
    assert [r["payload"] for r in ingest.admit_authenticated(df, users).collect()] == [scan(user_id="5")]


def test_repeated_delivery_counts_once_but_resent_scan_counts_twice(spark, fx):
    drop = scan(action="dropoff")
    later = datetime(2026, 4, 10, 1, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, RECEIVED, "anon", drop), (1, RECEIVED, "anon", drop), (2, later, "anon", drop)],
                               SCHEMAS["scan_intake"])
    out = ingest.ingest_scans(df, fx["trolleys"], fx["users"], fx["locations"], after=100).collect()
    assert len(out) == 2 and all(r["accepted"] for r in out)
    assert sorted(r["event_id"] for r in out) == [101, 102]


def test_admission_by_role_rules(spark, fx):
    rows = [(1, RECEIVED, "authenticated", p) for p in
            (scan(), scan(location_id=23), scan(user_id="S99"), scan(action="Pickup"), "{oops")]
    df = spark.createDataFrame(rows + rows[:1], SCHEMAS["scan_intake"])
    anon = ingest.admit_anonymous(df, fx["trolleys"], fx["locations"]).collect()
    assert sorted(r["payload"] for r in anon) == sorted([scan(), scan(), scan(user_id="S99")])
    auth = ingest.admit_authenticated(df, fx["users"]).collect()
    assert len(auth) == 4  # every row with a known user, the repeat included


def test_restock_rules(spark, fx):
    sub = datetime(2026, 4, 10, 2, 0, tzinfo=timezone.utc)
    rows = [
        (1, "service_role", 11, 5, "S1", None, None, sub),
        (1, "service_role", 11, 0, "S1", None, None, sub),
        (1, "service_role", 11, 5, None, None, None, sub),
        (1, "service_role", 99, 5, "S1", "note", None, sub),
        (1, "anon", 23, -1, " s2 ", "", None, sub),
        (1, "service_role", 11, 5, "S1", None, None, sub),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["restock_requests"])
    out = ingest.ingest_restocks(df, fx["locations"]).collect()
    assert len(out) == 5
    reasons = sorted(tuple(r["reasons"]) for r in out)
    assert reasons == [(), ("bad_count",), ("bad_count", "denied"), ("missing_staff",), ("unknown_location",)]
    ok = [r for r in out if r["accepted"]][0]
    assert ok["restock_id"] == 1 and ok["event_ts"] == sub.replace(tzinfo=None)
    assert all(r["restock_id"] is None for r in out if not r["accepted"])


def test_apply_defaults_keeps_out_of_set_values(spark):
    rows = [(1, RECEIVED, "anon", p) for p in (scan(condition="broken"), scan(), "{oops")]
    out = ingest.apply_defaults(spark.createDataFrame(rows, SCHEMAS["scan_intake"])).collect()
    assert [(r["condition"], r["condition_defaulted"]) for r in out] == [("broken", False), ("good", True)]


def test_parse_presence_flags(spark):
    df = spark.createDataFrame([(1, RECEIVED, "anon", scan(location_id=None))], SCHEMAS["scan_intake"])
    r = parse_scan_payloads(df).collect()[0]
    assert r["has_location_id"] and r["location_id"] is None and r["location_id_ok"]


def test_safe_readings_are_taken_and_others_are_not(spark, fx):
    """Made-up faulty scans and what they are read as."""
    utc = lambda *t: datetime(*t, tzinfo=timezone.utc)
    cases = [
        (scan(action=" PickUp "), ("pickup", 11, RECEIVED.replace(hour=0, minute=59)), []),
        (scan(action="pick up"), ("pick up", 11, RECEIVED.replace(hour=0, minute=59)), ["bad_action"]),
        (scan(location_id="12"), ("pickup", 12, RECEIVED.replace(hour=0, minute=59)), []),
        (scan(location_id="12a"), ("pickup", None, RECEIVED.replace(hour=0, minute=59)), ["malformed", "unknown_location"]),
        (scan(location_id="9" * 30), ("pickup", None, RECEIVED.replace(hour=0, minute=59)), ["malformed", "unknown_location"]),
        (scan(event_ts="10/04/2026 09:30"), ("pickup", 11, utc(2026, 4, 9, 23, 30)), []),
        (scan(event_ts="05/04/2026 02:30"), ("pickup", 11, utc(2026, 4, 4, 15, 30)), []),  # clocks show it twice
        (scan(event_ts="04/10/2026 02:30"), ("pickup", 11, None), ["missing_event_ts"]),  # clocks skip it
        (scan(event_ts="31/02/2026 02:30"), ("pickup", 11, None), ["missing_event_ts"]),
        ("{", (None, None, None), ["bad_action", "malformed", "missing_event_ts", "unknown_location", "unknown_trolley", "unknown_user"]),
    ]
    df = spark.createDataFrame([(1, RECEIVED, "service_role", p) for p, _, _ in cases], SCHEMAS["scan_intake"])
    found = {r["payload"]: r for r in ingest.validate_scans(df, fx["trolleys"], fx["users"], fx["locations"], repair=True).collect()}
    for payload, read, reasons in cases:
        r = found[payload]
        ts = r["event_ts"] and r["event_ts"].astimezone(timezone.utc)
        assert ((r["action"], r["location_id"], ts), r["reasons"]) == (read, reasons), payload
