"""Scan and restock intake: validation with reasons, id assignment, and table upkeep jobs.

Bad rows are quarantined with every failing rule instead of aborting the batch.
Identical intake rows (a redelivered batch) are one submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.timefn import local_date, local_instant, utc_date
from fleetflow.operators.ids import assign_dense_ids
from fleetflow.operators.policy import ACTIONS, admits, known
from fleetflow.plans.sql import local_date as sql_local_date
from fleetflow.runtime import shared_root
from fleetflow.sources.intake import JSON_OPTIONS, parse_scan_payloads, parsed_intake_sql
from fleetflow.sources.tables import COORD, DWELL, EVENT_COLUMNS

# Allowed values of the v2 event columns, and their defaults when a payload omits them.
CONDITIONS = ("good", "damaged", "needs_cleaning")
SOURCES = ("app_user", "staff_manual", "bulk_restock")
CONDITION_DEFAULT, SOURCE_DEFAULT = "good", "app_user"

INTAKE_COLUMNS = ["batch_id", "received_at", "role", "payload"]
SCAN_RESULT_COLUMNS = [*INTAKE_COLUMNS, "accepted", "reasons", "event_id", "trolley_id", "user_id", "location_id",
                       "action", "event_ts", "condition", "source"]


def with_defaults(parsed: DataFrame) -> DataFrame:
    """Omitted condition/source take their defaults; an explicit JSON null stays NULL."""
    out = parsed
    for key, default in (("condition", CONDITION_DEFAULT), ("source", SOURCE_DEFAULT)):
        out = out.withColumn(f"{key}_defaulted", F.col("parse_ok") & ~F.col(f"has_{key}"))
        out = out.withColumn(key, F.when(F.col(f"{key}_defaulted"), F.lit(default)).otherwise(F.col(key)))
    return out


def apply_defaults(intake: DataFrame) -> DataFrame:
    """Every JSON-object scan (repeats kept) with condition and source defaulted as on insert."""
    out = with_defaults(parse_scan_payloads(intake)).where(F.col("parse_ok"))
    return out.select(*INTAKE_COLUMNS, "condition", "source", "condition_defaulted", "source_defaulted")


def _with_parent_flags(parsed: DataFrame, trolleys: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    out = known(parsed, "trolley_id", trolleys, "trolley_id", "trolley_known")
    out = known(out, "user_id", users, "user_id", "user_known")
    loc = locations.select("location_id", F.lit(True).alias("location_known"),
                           F.coalesce(F.col("is_active"), F.lit(False)).alias("location_active"))
    out = out.join(loc, "location_id", "left")
    return out.fillna(False, subset=["location_known", "location_active"])


_DIGITS = r"^[0-9]+$"
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def with_safe_readings(parsed: DataFrame) -> DataFrame:
    """Parsed scans with the faults repaired that have only one safe reading.

    An action may differ in ASCII letter case and surrounding spaces, a location id may be a quoted number, and a time
    may be written day first, in Melbourne local time.
    """
    word = F.translate(F.trim("action"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    given = F.when(F.col("parse_ok"), F.from_json("payload", "location_id string, event_ts string", JSON_OPTIONS))
    quoted = F.when(~F.col("location_id_ok") & given["location_id"].rlike(_DIGITS), given["location_id"].try_cast("bigint"))
    utc = F.regexp_replace(given["event_ts"], r"^(..)/(..)/(....) (.*)$", "$3-$2-$1T$4:00Z")
    wall = F.when(given["event_ts"].rlike(_DAY_FIRST), F.unix_micros(F.try_to_timestamp(utc)))
    return parsed.withColumns({
        "action": F.when(word.isin(*ACTIONS), word).otherwise(F.col("action")),
        "location_id": F.coalesce("location_id", quoted), "location_id_ok": F.col("location_id_ok") | quoted.isNotNull(),
        "event_ts": F.coalesce("event_ts", local_instant(wall))})


def validate_scans(intake: DataFrame, trolleys: DataFrame, users: DataFrame, locations: DataFrame, repair: bool = False) -> DataFrame:
    """One row per distinct intake row with ``accepted``, sorted ``reasons`` and parsed fields.

    The parsed rows are written once, since each lookup below starts from them.  With ``repair``, faults that
    have one safe reading are mended first.
    """
    shared_root(intake.sparkSession)
    parsed = with_defaults(parse_scan_payloads(intake.select(*INTAKE_COLUMNS).distinct()))
    parsed = (with_safe_readings(parsed) if repair else parsed).checkpoint()
    flagged = _with_parent_flags(parsed, trolleys, users, locations)
    action_ok = F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))
    rules = [
        ("malformed", ~F.col("parse_ok") | ~F.col("location_id_ok")),
        ("missing_event_ts", F.col("event_ts").isNull()),
        ("unknown_trolley", ~F.col("trolley_known")),
        ("unknown_user", ~F.col("user_known")),
        ("unknown_location", ~F.col("location_known")),
        ("bad_action", ~action_ok),
        ("bad_condition", F.col("condition").isNotNull() & ~F.col("condition").isin(*CONDITIONS)),
        ("bad_source", F.col("source").isNotNull() & ~F.col("source").isin(*SOURCES)),
        ("denied", ~F.coalesce(admits(F.col("role")), F.lit(False))),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))
    return (flagged.withColumn("reasons", reasons)
            .withColumn("accepted", F.size("reasons") == 0))


def ingest_scans(intake: DataFrame, trolleys: DataFrame, users: DataFrame, locations: DataFrame,
                 after: int, repair: bool = False) -> DataFrame:
    """Validated intake with event ids for accepted rows, dense above ``after``.

    Extra columns ``latitude``, ``longitude`` are kept for writing the event rows.
    """
    checked = validate_scans(intake, trolleys, users, locations, repair).checkpoint()
    keep = [*SCAN_RESULT_COLUMNS[:6], "trolley_id", "user_id", "location_id", "action", "event_ts", "condition",
            "source", "latitude", "longitude"]
    accepted = checked.where(F.col("accepted")).select(*keep)
    rejected = checked.where(~F.col("accepted")).select(*keep).withColumn("event_id", F.lit(None).cast("long"))
    numbered = assign_dense_ids(accepted, ["received_at", "batch_id", "payload", "role"], "event_id", after)
    return numbered.unionByName(rejected)


def accepted_events(result: DataFrame) -> DataFrame:
    """Event-log rows for the accepted scans; stored time is when the scan was received."""
    acc = result.where(F.col("accepted"))
    return acc.select("event_id", "trolley_id", "user_id", "location_id", "action", "event_ts",
                      F.col("latitude").cast(COORD).alias("latitude"), F.col("longitude").cast(COORD).alias("longitude"),
                      F.col("received_at").alias("created_at"), "condition", "source",
                      F.lit(None).cast(DWELL).alias("dwell_minutes")).select(*EVENT_COLUMNS)


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Rejected distinct rows per delivery and reason, with the delivery's distinct row count."""
    batch_rows = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    per_reason = (checked.where(~F.col("accepted"))
                  .select("batch_id", F.explode("reasons").alias("reason"))
                  .groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rejected_rows")))
    return (per_reason.join(batch_rows, "batch_id")
            .select("batch_id", "reason", "rejected_rows", "batch_rows").orderBy("batch_id", "reason"))


def _objects(intake: DataFrame, *fields: str) -> DataFrame:
    """The raw scans that are JSON objects, with some parsed fields.  They are written once, since each lookup starts from them."""
    shared_root(intake.sparkSession)
    parsed = parse_scan_payloads(intake.select(*INTAKE_COLUMNS)).where("parse_ok")
    return parsed.select(*INTAKE_COLUMNS, *fields).checkpoint()


def admit_anonymous(intake: DataFrame, trolleys: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw scans the anonymous role may insert: known trolley, known active location, valid action."""
    scans = _objects(intake, "trolley_id", "location_id", "action").where(F.col("action").isin(*ACTIONS))
    flagged = known(scans, "trolley_id", trolleys, "trolley_id", "trolley_known")
    flagged = known(flagged, "location_id", locations, "location_id", "location_active", condition=F.col("is_active"))
    return flagged.where("trolley_known AND location_active").select(*INTAKE_COLUMNS)


def admit_authenticated(intake: DataFrame, users: DataFrame) -> DataFrame:
    """Raw scans the signed-in role may insert: the user exists; nothing else is tested."""
    return known(_objects(intake, "user_id"), "user_id", users, "user_id", "user_known").where("user_known").select(*INTAKE_COLUMNS)


# ---------------------------------------------------------------- restocks

RESTOCK_COLUMNS = ["batch_id", "role", "location_id", "trolley_count", "staff_id", "notes", "event_ts",
                   "submitted_at"]
# Total order used to number restock submissions.
RESTOCK_ORDER = ["submitted_at", "batch_id", "role", "location_id", "trolley_count", "staff_id", "notes", "event_ts"]


def assign_ids(requests: DataFrame, after: int = 0) -> DataFrame:
    """Distinct restock submissions numbered densely above ``after`` in ``RESTOCK_ORDER`` (NULLs first)."""
    rows = requests.select(*RESTOCK_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_first() for c in RESTOCK_ORDER]
    return assign_dense_ids(rows, order, "restock_id", after).select("restock_id", *RESTOCK_COLUMNS)


def validate_restocks(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct submissions with ``accepted`` and sorted ``reasons``; a NULL time takes submitted_at."""
    rows = requests.select(*RESTOCK_COLUMNS).distinct()
    flagged = known(rows, "location_id", locations, "location_id", "location_known")
    rules = [
        ("bad_count", F.col("trolley_count").isNull() | (F.col("trolley_count") <= 0)),
        ("denied", ~F.coalesce(F.col("role") == "service_role", F.lit(False))),
        ("missing_staff", F.col("staff_id").isNull()),
        ("unknown_location", ~F.col("location_known")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules])))
    return (flagged.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
            .withColumn("given_ts", F.col("event_ts")).withColumn("event_ts", F.coalesce("event_ts", "submitted_at")))


def ingest_restocks(requests: DataFrame, locations: DataFrame, after: int = 0) -> DataFrame:
    """Validated restocks; accepted rows get dense restock ids above ``after``.

    ``given_ts`` keeps the time as submitted, which tells a left-out time from one equal to ``submitted_at``.
    """
    checked = validate_restocks(requests, locations).select(*RESTOCK_COLUMNS, "given_ts", "accepted", "reasons")
    acc = checked.where(F.col("accepted"))
    rej = checked.where(~F.col("accepted")).withColumn("restock_id", F.lit(None).cast("long"))
    order = [F.col(c).asc_nulls_first() for c in RESTOCK_ORDER]
    numbered = assign_dense_ids(acc, order, "restock_id", after)
    return numbered.unionByName(rej).select(*RESTOCK_COLUMNS, "accepted", "reasons", "restock_id", "given_ts")


def restock_log_rows(result: DataFrame) -> DataFrame:
    """Restock-log rows for the accepted submissions (stored time: when submitted)."""
    return result.where(F.col("accepted")).select(
        "restock_id", "location_id", "trolley_count", "staff_id", "notes", "event_ts",
        F.col("submitted_at").alias("created_at"))


def restock_summary(checked: DataFrame) -> DataFrame:
    """Accepted restocks per location and local day, with trolleys brought."""
    acc = checked.where(F.col("accepted"))
    return (acc.groupBy("location_id", local_date("event_ts").alias("restock_date"))
            .agg(F.count(F.lit(1)).alias("restocks"), F.sum("trolley_count").cast("long").alias("trolleys_restocked"))
            .orderBy("location_id", "restock_date"))


RESTOCK_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM restock_requests),
a AS (SELECT location_id, coalesce(event_ts, submitted_at) AS ts, trolley_count FROM r
      WHERE role = 'service_role' AND trolley_count > 0 AND staff_id IS NOT NULL
        AND location_id IN (SELECT location_id FROM locations))
SELECT location_id, {sql_local_date('ts')} AS restock_date, count(*) AS restocks,
       CAST(sum(trolley_count) AS BIGINT) AS trolleys_restocked
FROM a GROUP BY 1, 2 ORDER BY 1, 2
"""

ASSIGN_IDS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, role, location_id, trolley_count, staff_id, notes, event_ts, submitted_at
           FROM restock_requests)
SELECT CAST(row_number() OVER (ORDER BY submitted_at NULLS FIRST, batch_id NULLS FIRST, role NULLS FIRST,
          location_id NULLS FIRST, trolley_count NULLS FIRST, staff_id NULLS FIRST,
          notes NULLS FIRST, event_ts NULLS FIRST) AS BIGINT) AS restock_id,
       batch_id, role, location_id, trolley_count, staff_id, notes, event_ts, submitted_at
FROM r
"""

# ---------------------------------------------------------------- table upkeep


def surveyed_pairs(patches: DataFrame) -> DataFrame:
    """``location_name``, ``p_lat`` and ``p_lon`` of names whose patch rows agree on one pair (exact copies count once)."""
    return (patches.groupBy("location_name")
            .agg(F.min(F.struct("latitude", "longitude")).alias("lo"),
                 F.max(F.struct("latitude", "longitude")).alias("hi"))
            .where(F.col("lo") == F.col("hi"))
            .select("location_name", F.col("lo.latitude").alias("p_lat"), F.col("lo.longitude").alias("p_lon")))


def coordinate_update(locations: DataFrame, patches: DataFrame) -> DataFrame:
    """Locations with surveyed coordinates applied by exact name; names matching no location add nothing."""
    j = locations.join(surveyed_pairs(patches), "location_name", "left")
    hit = F.col("p_lat").isNotNull()
    return j.select("location_id", "location_name", "store_code", "zone",
                    F.when(hit, F.col("p_lat")).otherwise(F.col("latitude")).alias("latitude"),
                    F.when(hit, F.col("p_lon")).otherwise(F.col("longitude")).alias("longitude"),
                    "target_min", "target_max", "is_active", "created_at")


COORDINATE_UPDATE_SQL = """
WITH p AS (SELECT location_name, min(latitude) AS lat, min(longitude) AS lon FROM
             (SELECT DISTINCT * FROM coordinate_patches) GROUP BY location_name HAVING count(*) = 1)
SELECT l.location_id, l.location_name, l.store_code, l.zone,
       CASE WHEN p.location_name IS NOT NULL THEN p.lat ELSE l.latitude END AS latitude,
       CASE WHEN p.location_name IS NOT NULL THEN p.lon ELSE l.longitude END AS longitude,
       l.target_min, l.target_max, l.is_active, l.created_at
FROM locations l LEFT JOIN p ON p.location_name = l.location_name
"""


def compact_event_log(raw_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per event id with a UTC ``event_date`` column, laid out for a date-partitioned write.

    A single range shuffle on (event_date, event_id) both de-duplicates (copies share
    date and id, so they meet in one partition) and gives each task a contiguous date
    range, so a busy date is split across tasks and each task writes few files.
    """
    dated = raw_log.withColumn("event_date", utc_date("event_ts"))
    ranged = (dated.repartitionByRange(partitions, "event_date", "event_id") if partitions
              else dated.repartitionByRange("event_date", "event_id"))
    return ranged.distinct().sortWithinPartitions("event_date", "event_id")


EVENTS_V2_UPGRADE_SQL = """
SELECT DISTINCT * FROM (
  SELECT event_id, trolley_id, user_id, location_id, action, event_ts, latitude, longitude, created_at,
         condition, source, dwell_minutes FROM trolley_events
  UNION ALL
  SELECT event_id, trolley_id, user_id, location_id, action, event_ts, latitude, longitude, created_at,
         'good', 'app_user', CAST(NULL AS DECIMAL(18,1)) FROM trolley_events_v1)
"""

EVENT_LOG_COMPACTION_SQL = "SELECT DISTINCT * FROM trolley_events"



def _validated_sql(repaired: str = "") -> str:
    """Check SQL: distinct intake rows with defaults, flags, sorted reasons and ``accepted``.

    ``repaired`` replaces parsed columns before the rows are judged.
    """
    parsed = parsed_intake_sql("(SELECT DISTINCT batch_id, received_at, role, payload FROM scan_intake)")
    if repaired:
        parsed = f"(SELECT * REPLACE ({repaired}) FROM {parsed})"
    return f"""
    (WITH d AS (SELECT * REPLACE (
                  CASE WHEN parse_ok AND NOT has_condition THEN 'good' ELSE condition END AS condition,
                  CASE WHEN parse_ok AND NOT has_source THEN 'app_user' ELSE source END AS source)
                FROM {parsed}),
     k AS (SELECT d.*,
                  coalesce(trolley_id IN (SELECT trolley_id FROM trolleys), false) AS trolley_known,
                  coalesce(user_id IN (SELECT user_id FROM users), false) AS user_known,
                  coalesce(location_id IN (SELECT location_id FROM locations), false) AS location_known,
                  coalesce(location_id IN (SELECT location_id FROM locations WHERE is_active), false)
                    AS location_active,
                  coalesce(action IN ('pickup', 'dropoff'), false) AS action_ok
           FROM d),
     r AS (SELECT k.*, list_sort(list_filter([
                  CASE WHEN NOT parse_ok OR NOT location_id_ok THEN 'malformed' END,
                  CASE WHEN event_ts IS NULL THEN 'missing_event_ts' END,
                  CASE WHEN NOT trolley_known THEN 'unknown_trolley' END,
                  CASE WHEN NOT user_known THEN 'unknown_user' END,
                  CASE WHEN NOT location_known THEN 'unknown_location' END,
                  CASE WHEN NOT action_ok THEN 'bad_action' END,
                  CASE WHEN condition IS NOT NULL AND condition NOT IN ('good', 'damaged', 'needs_cleaning')
                       THEN 'bad_condition' END,
                  CASE WHEN source IS NOT NULL AND source NOT IN ('app_user', 'staff_manual', 'bulk_restock')
                       THEN 'bad_source' END,
                  CASE WHEN CASE role WHEN 'service_role' THEN false
                                      WHEN 'anon' THEN NOT (trolley_known AND location_active AND action_ok)
                                      WHEN 'authenticated' THEN NOT user_known
                                      ELSE true END THEN 'denied' END], lambda x: x IS NOT NULL)) AS reasons
           FROM k)
     SELECT *, len(reasons) = 0 AS accepted FROM r)"""


QUARANTINE_SUMMARY_SQL = f"""
WITH v AS {_validated_sql()},
b AS (SELECT batch_id, count(*) AS batch_rows FROM v GROUP BY 1),
q AS (SELECT batch_id, unnest(reasons) AS reason FROM v WHERE NOT accepted)
SELECT q.batch_id, reason, count(*) AS rejected_rows, any_value(b.batch_rows) AS batch_rows
FROM q JOIN b USING (batch_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

SCAN_INGEST_SQL = f"""
WITH v AS {_validated_sql()},
m AS (SELECT max(event_id) AS top FROM (SELECT event_id FROM trolley_events UNION ALL
                                        SELECT event_id FROM trolley_events_v1))
SELECT batch_id, received_at, role, payload, accepted, reasons,
       CASE WHEN accepted THEN CAST((SELECT top FROM m) + row_number() OVER (
            PARTITION BY accepted ORDER BY received_at, batch_id, payload, role) AS BIGINT) END AS event_id,
       trolley_id, user_id, location_id, action, event_ts, condition, source
FROM v
"""

_QUOTED = "CASE WHEN json_type(pj, '$.location_id') = 'VARCHAR' AND regexp_full_match(pj->>'$.location_id', '[0-9]+') THEN TRY_CAST(pj->>'$.location_id' AS BIGINT) END"
_WALL = "CASE WHEN regexp_full_match(ts_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(ts_text, '%d/%m/%Y %H:%M') END"
_SUMMER, _WINTER = (f"timezone('UTC', {_WALL} - INTERVAL {hours} HOUR)" for hours in (11, 10))

QUARANTINE_RECOVERY_SQL = f"""
WITH r AS (SELECT batch_id, received_at, role, payload, (SELECT count(*) FROM ({SCAN_INGEST_SQL}) WHERE accepted) AS taken
           FROM ({SCAN_INGEST_SQL}) WHERE NOT accepted),
v AS {_validated_sql(f"""
       CASE WHEN lower(trim(action)) IN ('pickup', 'dropoff') THEN lower(trim(action)) ELSE action END AS action,
       coalesce(location_id, {_QUOTED}) AS location_id, location_id_ok OR {_QUOTED} IS NOT NULL AS location_id_ok,
       coalesce(event_ts, CASE WHEN timezone('Australia/Melbourne', {_SUMMER}) = {_WALL} THEN {_SUMMER}
                               WHEN timezone('Australia/Melbourne', {_WINTER}) = {_WALL} THEN {_WINTER} END) AS event_ts""")},
m AS (SELECT max(event_id) AS top FROM (SELECT event_id FROM trolley_events UNION ALL SELECT event_id FROM trolley_events_v1))
SELECT batch_id, received_at, role, payload, accepted AS recovered, reasons,
       CASE WHEN accepted THEN CAST((SELECT top FROM m) + taken + row_number() OVER (
            PARTITION BY accepted ORDER BY received_at, batch_id, payload, role) AS BIGINT) END AS event_id,
       trolley_id, user_id, location_id, action, event_ts, condition, source
FROM v JOIN r USING (batch_id, received_at, role, payload)
"""

APPLY_DEFAULTS_SQL = """
SELECT batch_id, received_at, role, payload,
       CASE WHEN has_condition THEN condition ELSE 'good' END AS condition,
       CASE WHEN has_source THEN source ELSE 'app_user' END AS source,
       NOT has_condition AS condition_defaulted, NOT has_source AS source_defaulted
FROM {parsed} WHERE parse_ok
"""

ADMIT_ANONYMOUS_SQL = """
SELECT batch_id, received_at, role, payload FROM {parsed}
WHERE parse_ok AND trolley_id IN (SELECT trolley_id FROM trolleys)
  AND location_id IN (SELECT location_id FROM locations WHERE is_active) AND action IN ('pickup', 'dropoff')
"""

ADMIT_AUTHENTICATED_SQL = """
SELECT batch_id, received_at, role, payload FROM {parsed}
WHERE parse_ok AND user_id IN (SELECT user_id FROM users)
"""


def _fill_parsed(sql: str) -> str:
    return sql.replace("{parsed}", parsed_intake_sql())


APPLY_DEFAULTS_SQL = _fill_parsed(APPLY_DEFAULTS_SQL)
ADMIT_ANONYMOUS_SQL = _fill_parsed(ADMIT_ANONYMOUS_SQL)
ADMIT_AUTHENTICATED_SQL = _fill_parsed(ADMIT_AUTHENTICATED_SQL)

RESTOCK_INGEST_SQL = """
WITH r AS (SELECT DISTINCT batch_id, role, location_id, trolley_count, staff_id, notes, event_ts, submitted_at
           FROM restock_requests),
v AS (SELECT batch_id, role, location_id, trolley_count, staff_id, notes, coalesce(event_ts, submitted_at) AS event_ts,
             submitted_at, event_ts AS given_ts,
             list_filter([CASE WHEN trolley_count IS NULL OR trolley_count <= 0 THEN 'bad_count' END,
                          CASE WHEN role IS DISTINCT FROM 'service_role' THEN 'denied' END,
                          CASE WHEN staff_id IS NULL THEN 'missing_staff' END,
                          CASE WHEN location_id IS NULL OR location_id NOT IN (SELECT location_id FROM locations)
                               THEN 'unknown_location' END], lambda x: x IS NOT NULL) AS reasons
      FROM r)
SELECT batch_id, role, location_id, trolley_count, staff_id, notes, event_ts, submitted_at,
       len(reasons) = 0 AS accepted, reasons,
       CASE WHEN len(reasons) = 0 THEN CAST(row_number() OVER (PARTITION BY len(reasons) = 0
            ORDER BY submitted_at NULLS FIRST, batch_id NULLS FIRST, role NULLS FIRST, location_id NULLS FIRST,
                     trolley_count NULLS FIRST, staff_id NULLS FIRST, notes NULLS FIRST, given_ts NULLS FIRST)
            AS BIGINT) END AS restock_id
FROM v
"""
