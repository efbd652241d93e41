"""Reward ledger jobs: trigger-equivalent awards, owed rewards, backfill, balances, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.asof import latest_prior_anchor
from fleetflow.operators.ids import assign_dense_ids
from fleetflow.plans.sql import LOG_CTE
from fleetflow.runtime import to_utc_datetime, ts_lit

REASON = "trolley_dropoff"
LEDGER_COLUMNS = ["reward_id", "user_id", "trolley_id", "points", "reason", "source_event_id", "created_at"]


def _reward_rows(dropoffs: DataFrame, points: int, created_at: F.Column) -> DataFrame:
    return dropoffs.select("user_id", "trolley_id", F.lit(points).cast("int").alias("points"),
                           F.lit(REASON).alias("reason"), F.col("event_id").alias("source_event_id"),
                           created_at.alias("created_at"))


def award_rewards(log: DataFrame, since, points: int = 10, after: int = 0) -> DataFrame:
    """One ledger row per dropoff stored at or after ``since``, as the insert trigger does.

    No earlier pickup is needed and the ledger is not read; ``created_at`` is the
    event's.  Ids are dense above ``after`` in (created_at, event_id) order.
    """
    new = log.where((F.col("action") == "dropoff") & (F.col("created_at") >= ts_lit(to_utc_datetime(since))))
    rows = _reward_rows(new, points, F.col("created_at"))
    return assign_dense_ids(rows, ["created_at", "source_event_id"], "reward_id", after).select(*LEDGER_COLUMNS)


def unpaid_dropoffs(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dropoff events that no ledger row points at, whatever that row's reason.

    An anti join on the non-null source ids: NULL ids match nothing and repeated ids do
    not multiply rows.  The de-duplicated log is already hash-partitioned by event_id,
    so the anti join reuses that partitioning.
    """
    paid = ledger.where(F.col("source_event_id").isNotNull()).select(F.col("source_event_id").alias("event_id"))
    return log.where(F.col("action") == "dropoff").join(paid, "event_id", "left_anti")


def reward_eligibility(log: DataFrame, locations: DataFrame, ledger: DataFrame, points: int = 10) -> DataFrame:
    """Dropoffs still owed points, with location name and points to award, in time order."""
    owed = unpaid_dropoffs(log, ledger).join(locations.select("location_id", "location_name"), "location_id")
    return (owed.orderBy("event_ts", "event_id")
            .select("user_id", "trolley_id", "location_id", "location_name", "event_ts",
                    F.lit(points).cast("int").alias("points_to_award"), F.lit(REASON).alias("reason")))


REWARD_ELIGIBILITY_SQL = f"""
WITH {LOG_CTE}
SELECT e.user_id, e.trolley_id, e.location_id, l.location_name, e.event_ts,
       CAST(10 AS INTEGER) AS points_to_award, 'trolley_dropoff' AS reason
FROM log e JOIN locations l USING (location_id)
WHERE e.action = 'dropoff'
  AND NOT EXISTS (SELECT 1 FROM reward_ledger r WHERE r.source_event_id = e.event_id)
ORDER BY e.event_ts, e.event_id
"""


def backfill_rewards(log: DataFrame, ledger: DataFrame, as_of, points: int = 10, after: int = 0) -> DataFrame:
    """Ledger rows for every unpaid dropoff, ids dense above ``after`` (the stored maximum)."""
    rows = _reward_rows(unpaid_dropoffs(log, ledger), points, ts_lit(to_utc_datetime(as_of)))
    return assign_dense_ids(rows, ["source_event_id"], "reward_id", after).select(*LEDGER_COLUMNS)


def reward_balances(ledger: DataFrame) -> DataFrame:
    """Points balance per user with counts of dropoff rewards and all entries."""
    return (ledger.groupBy("user_id")
            .agg(F.sum("points").cast("long").alias("balance"), F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("reason") == REASON).alias("dropoff_rewards"),
                 F.min("created_at").alias("first_entry"), F.max("created_at").alias("last_entry"))
            .orderBy("user_id"))


REWARD_BALANCES_SQL = """
SELECT user_id, CAST(sum(points) AS BIGINT) AS balance, count(*) AS entries,
       count(*) FILTER (WHERE reason = 'trolley_dropoff') AS dropoff_rewards,
       min(created_at) AS first_entry, max(created_at) AS last_entry
FROM reward_ledger GROUP BY user_id ORDER BY user_id
"""


def reward_reconciliation(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per ledger row and issue: no_event, not_dropoff, duplicate, mismatch.

    Repeats per source id are counted with an aggregate and joined back (no window over
    a possibly hot id); both joins are on the source id, so they share one partitioning.
    """
    rows = ledger.where(F.col("source_event_id").isNotNull()).select(
        "reward_id", "source_event_id", F.col("user_id").alias("r_user"), F.col("trolley_id").alias("r_trolley"))
    repeats = (rows.groupBy("source_event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select("source_event_id", F.lit(True).alias("dup")))
    events = log.select(F.col("event_id").alias("source_event_id"), "action", "user_id", "trolley_id")
    j = rows.join(events, "source_event_id", "left").join(repeats, "source_event_id", "left")
    found = F.col("action").isNotNull()
    issues = F.array_compact(F.array(
        F.when(~found, F.lit("no_event")),
        F.when(found & (F.col("action") == "pickup"), F.lit("not_dropoff")),
        F.when(F.col("dup"), F.lit("duplicate")),
        F.when(found & ((F.col("user_id") != F.col("r_user")) | (F.col("trolley_id") != F.col("r_trolley"))),
               F.lit("mismatch"))))
    return (j.select("reward_id", "source_event_id", F.explode(issues).alias("issue"))
            .orderBy("reward_id", "issue"))


REWARD_RECONCILIATION_SQL = f"""
WITH {LOG_CTE},
r AS (SELECT * FROM reward_ledger WHERE source_event_id IS NOT NULL),
d AS (SELECT source_event_id FROM r GROUP BY 1 HAVING count(*) > 1)
SELECT reward_id, source_event_id, issue FROM (
  SELECT r.reward_id, r.source_event_id, 'no_event' AS issue FROM r
  WHERE NOT EXISTS (SELECT 1 FROM log WHERE log.event_id = r.source_event_id)
  UNION ALL
  SELECT r.reward_id, r.source_event_id, 'not_dropoff' FROM r JOIN log ON log.event_id = r.source_event_id
  WHERE log.action = 'pickup'
  UNION ALL
  SELECT r.reward_id, r.source_event_id, 'duplicate' FROM r JOIN d USING (source_event_id)
  UNION ALL
  SELECT r.reward_id, r.source_event_id, 'mismatch' FROM r JOIN log ON log.event_id = r.source_event_id
  WHERE log.user_id <> r.user_id OR log.trolley_id <> r.trolley_id)
ORDER BY reward_id, issue
"""


AWARD_REWARDS_SQL = f"""
WITH {LOG_CTE}
SELECT CAST(row_number() OVER (ORDER BY created_at, event_id) AS BIGINT) AS reward_id, user_id, trolley_id,
       CAST(10 AS INTEGER) AS points, 'trolley_dropoff' AS reason, event_id AS source_event_id, created_at
FROM log WHERE action = 'dropoff' AND created_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00'
"""

REWARD_BACKFILL_SQL = f"""
WITH {LOG_CTE}
SELECT CAST((SELECT coalesce(max(reward_id), 0) FROM reward_ledger)
            + row_number() OVER (ORDER BY e.event_id) AS BIGINT) AS reward_id,
       e.user_id, e.trolley_id, CAST(10 AS INTEGER) AS points, 'trolley_dropoff' AS reason,
       e.event_id AS source_event_id, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM log e
WHERE e.action = 'dropoff'
  AND NOT EXISTS (SELECT 1 FROM reward_ledger r WHERE r.source_event_id = e.event_id)
"""


def repair_ledger(log: DataFrame, ledger: DataFrame, as_of, after: int, points: int = 10) -> DataFrame:
    """Ledger rows that pay every dropoff exactly once to the user who made it.

    Rewards are taken together per event, user and trolley.  Each is due what its first ledger
    row paid if that user made that dropoff with that trolley, and nothing otherwise; a dropoff
    without any is due ``points``.  What is due and unpaid is added, what was overpaid is taken back.
    """
    key = ["source_event_id", "user_id", "trolley_id"]
    paid = (ledger.where("source_event_id IS NOT NULL").groupBy(*key)
            .agg(F.sum("points").alias("paid"), F.min(F.struct("reward_id", "points"))["points"].alias("first")))
    drops = log.where(F.col("action") == "dropoff").select(F.col("event_id").alias("source_event_id"), "user_id", "trolley_id", F.lit(True).alias("made"))
    due = F.when(F.col("made"), F.coalesce("first", F.lit(points))).otherwise(0)
    owed = (paid.join(drops, key, "full").withColumn("points", (due - F.coalesce("paid", F.lit(0))).cast("int")).where("points != 0")
            .withColumn("reason", F.when(F.col("points") > 0, REASON).otherwise("reward_reversal")).withColumn("created_at", ts_lit(to_utc_datetime(as_of))))
    return assign_dense_ids(owed.select(*[c for c in LEDGER_COLUMNS if c != "reward_id"]), key, "reward_id", after).select(*LEDGER_COLUMNS)


def reward_return_effect(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """How often shoppers return the trolleys they took, before and after their first reward, or without one."""
    events = log.select("event_id", "trolley_id", "user_id", "action", "event_ts")
    matched = latest_prior_anchor(events, "trolley_id", "event_ts", "event_id", is_anchor=F.col("action") == "pickup",
                                  is_probe=F.col("action") == "dropoff", carry=["user_id"])
    back = matched.where(F.col("match.user_id") == F.col("user_id")).select(F.col("match.event_id").alias("event_id"), F.lit(True).alias("back")).distinct()
    first = ledger.where(F.col("reason") == REASON).groupBy("user_id").agg(F.min("created_at").alias("first"))
    pickups = events.where(F.col("action") == "pickup").join(back, "event_id", "left").join(first, "user_id", "left")
    phase = F.when(F.col("first").isNull(), "never").when(F.col("event_ts") < F.col("first"), "before").otherwise("after")
    return (pickups.groupBy(phase.alias("phase")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("pickups"), F.count("back").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("pickups")))


REWARD_RETURN_EFFECT_SQL = f"""
WITH {LOG_CTE},
m AS (SELECT d.event_id, d.user_id, arg_max(p.event_id, (p.event_ts, p.event_id)) AS pickup_id
      FROM log d JOIN log p ON p.trolley_id = d.trolley_id AND p.event_ts < d.event_ts AND p.action = 'pickup'
      WHERE d.action = 'dropoff' GROUP BY 1, 2),
f AS (SELECT user_id, min(created_at) AS first FROM reward_ledger WHERE reason = 'trolley_dropoff' GROUP BY 1)
SELECT CASE WHEN first IS NULL THEN 'never' WHEN event_ts < first THEN 'before' ELSE 'after' END AS phase,
       count(DISTINCT l.user_id) AS users, count(*) AS pickups,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m WHERE m.pickup_id = l.event_id AND m.user_id = l.user_id)) AS returned,
       returned / pickups AS return_rate
FROM log l LEFT JOIN f ON f.user_id = l.user_id WHERE action = 'pickup' GROUP BY 1
"""
