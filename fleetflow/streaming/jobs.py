"""The streaming jobs.  Each ``start_*`` returns a running ``StreamingQuery``; each
``*_table`` reads the job's output as the table a dashboard would query.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "1 minute"}`` in production or ``{"availableNow": True}`` to drain
what has landed and stop).

Reference tables (trolleys, users, locations, the stored log and ledger) are passed as
functions that read them, for example ``lambda: Tables(spark, path).trolleys``.  Each batch
calls them again, so it sees rows that were added since the stream started.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetflow.functions.timefn import MICROS_PER_HOUR, local_date, utc_date, utc_hour_start
from fleetflow.operators.ids import assign_dense_ids, max_id
from fleetflow.operators.latest import newest_per_key
from fleetflow.plans import activity, dwell, ingest, rewards, stock
from fleetflow.runtime import date_lit
from fleetflow.sources.sinks import finished, write_marked
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming.tables import EpochTable

EVENT_SCHEMA = SCHEMAS["trolley_events"]
INTAKE_SCHEMA = SCHEMAS["scan_intake"]
LEDGER_SCHEMA = SCHEMAS["reward_ledger"]


Reader = Callable[[], DataFrame]

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "boolean": T.BooleanType(),
          "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
          "decimal(18,1)": T.DecimalType(18, 1), "array<string>": T.ArrayType(T.StringType())}


def _schema(*fields: str) -> T.StructType:
    """StructType from 'name type' pairs (built without a running session)."""
    out = []
    for f in fields:
        name, typ = f.split(" ", 1)
        out.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(out)


HOURLY_SCHEMA = _schema("location_id bigint", "hour_start timestamp", "total_events bigint", "pickups bigint",
                        "dropoffs bigint")
DAILY_SCHEMA = _schema("event_date date", "total_events bigint", "pickups bigint", "dropoffs bigint",
                       "unique_trolleys bigint", "unique_users bigint")
DWELL_SCHEMA = _schema("dropoff_event_id bigint", "trolley_id string", "user_id string", "location_id bigint",
                       "pickup_ts timestamp", "dropoff_ts timestamp", "dwell_minutes decimal(18,1)",
                       "pickup_location_id bigint")
ALERT_SCHEMA = _schema("location_id bigint", "location_name string", "store_code string", "zone string",
                       "current_count bigint", "target_min int", "target_max int", "status string", "message string")
RESULT_SCHEMA = _schema("batch_id bigint", "received_at timestamp", "role string", "payload string",
                        "accepted boolean", "reasons array<string>", "event_id bigint", "trolley_id string",
                        "user_id string", "location_id bigint", "action string", "event_ts timestamp",
                        "condition string", "source string", "latitude double", "longitude double",
                        "received_date date")
QUARANTINE_SCHEMA = _schema("batch_id bigint", "received_at timestamp", "role string", "payload string",
                            "reasons array<string>")
STORE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])
BUCKETS = 64  # folders that trolleys are dealt into
SCAN_STORE_SCHEMA = _schema("event_id bigint", "trolley_id string", "user_id string", "location_id bigint", "action string",
                            "event_ts timestamp", "bucket bigint")
NEWEST_SCHEMA = _schema("trolley_id string", "last_ts timestamp", "event_ts timestamp", "event_id bigint", "user_id string",
                        "location_id bigint", "bucket bigint")
DAY_ENDS_SCHEMA = _schema("trolley_id string", "d date", "event_ts timestamp", "event_id bigint", "location_id bigint", "bucket bigint")
STOCK_SCHEMA = _schema("stock_date date", "location_id bigint", "trolleys bigint")
ID_RANGE = 1 << 20  # event ids per folder of rewards
PAID_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("id_range", T.LongType())])
HOUR_STORE_SCHEMA = _schema("event_id bigint", "location_id bigint", "action string", "event_ts timestamp",
                            "hour_key bigint", "event_date date")


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The scan log as a stream of Parquet files landing in ``source_dir``; a batch takes all that has landed."""
    return _file_stream(spark, EVENT_SCHEMA, source_dir, files_per_batch)


def intake_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw scan deliveries as a stream of Parquet files landing in ``source_dir``."""
    return _file_stream(spark, INTAKE_SCHEMA, source_dir, files_per_batch)


def _file_stream(spark, schema, source_dir, files_per_batch) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _in_batch(batch: DataFrame, column: str):
    """A filter for the values of ``column`` in the batch, as literals, so that only their partition folders are read.

    Meant for dates: their number is bounded by the days that scans can lie apart.
    """
    return F.col(column).isin([r[0] for r in batch.select(column).distinct().collect()])


def _bucket(key: str) -> Column:
    """The folder of a key, one of ``BUCKETS``."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(**trigger).start())


def _persisted(handler):
    """Run a foreachBatch handler on a cached micro-batch (it is read more than once)."""
    def run(df: DataFrame, epoch: int) -> None:
        df.persist()
        try:
            handler(df, epoch)
        finally:
            df.unpersist()
    return run


class HighWater:
    """The greatest id given out so far, handed on from batch to batch.

    ``stored`` finds the greatest id of the stored tables.  It is asked once per start of the stream, so ids that
    others added in the meantime are respected; from then on a batch reads only the mark left by the one before.
    """

    def __init__(self, spark: SparkSession, path: str, stored: Callable[[], int]):
        self.marks = EpochTable(spark, path, _schema("highest bigint"))
        self.stored, self.at_start = stored, None

    def before(self, epoch: int) -> int:
        if self.at_start is None:
            self.at_start = self.stored()
        return max(self.at_start, max_id((self.marks.latest_epoch(before=epoch), "highest")))

    def advance(self, given: DataFrame, column: str, epoch: int) -> None:
        """Leave the mark of ``epoch``, whose ids are in ``given``."""
        if not self.marks.has(epoch):
            highest = max(self.before(epoch), max_id((given, column)))
            self.marks.write(given.sparkSession.createDataFrame([(highest,)], self.marks.schema), epoch)


# ---------------------------------------------------------------- live hourly counts

def start_location_hourly(events: DataFrame, store_dir: str, out_dir: str, checkpoint: str,
                          trigger: dict) -> StreamingQuery:
    """Per (location, UTC hour) counts, updated as scans arrive, late ones included.

    Each batch appends its scans to a store partitioned by UTC date and recounts only
    the hours it touched, reading only the date partitions holding them; replayed copies
    are removed in that recount, and changed hours are upserted.  No streaming state
    grows with the number of events and no scan is dropped however late; a replayed
    batch rewrites its own store folder and the same hour rows.
    """
    spark = events.sparkSession
    store = EpochTable(spark, store_dir, HOUR_STORE_SCHEMA)
    table = EpochTable(spark, out_dir, HOURLY_SCHEMA)

    def handle(df: DataFrame, epoch: int) -> None:
        batch = (df.select("event_id", "location_id", "action", "event_ts")
                 .withColumn("hour_key", F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_HOUR)))
                 .withColumn("event_date", utc_date("event_ts")))
        store.write(batch, epoch, partition_by=["event_date"])
        hours = batch.select("hour_key").distinct()
        touched = store.read().where(_in_batch(batch, "event_date")).join(hours, "hour_key", "left_semi").distinct()
        counts = (touched.groupBy("location_id", utc_hour_start("event_ts").alias("hour_start"))
                  .agg(*activity.action_counts()))
        table.upsert(counts, epoch, ["location_id", "hour_start"])

    return _start(events, _persisted(handle), checkpoint, trigger)


LOCATION_HOURLY_SQL = """
SELECT location_id,
       to_timestamp((epoch_us(event_ts) - epoch_us(event_ts) % 3600000000) / 1000000) AS hour_start,
       count(*) AS total_events, count(*) FILTER (WHERE action = 'pickup') AS pickups,
       count(*) FILTER (WHERE action = 'dropoff') AS dropoffs
FROM (SELECT DISTINCT * FROM trolley_events) GROUP BY 1, 2
"""


def location_hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochTable(spark, out_dir, HOURLY_SCHEMA).current(["location_id", "hour_start"])


# ---------------------------------------------------------------- incremental daily trend

def start_daily_trend(events: DataFrame, store_dir: str, out_dir: str, checkpoint: str,
                      trigger: dict) -> StreamingQuery:
    """Keep the daily trend table current: each batch recomputes only the days it touches.

    Arriving scans are appended to a store partitioned by local date; the touched days
    are recomputed exactly (distinct counts included) from that store, reading only
    those date partitions, and upserted.  A replayed batch rewrites the same store
    folder and the same day rows.
    """
    spark = events.sparkSession
    store = EpochTable(spark, store_dir, STORE_SCHEMA)
    table = EpochTable(spark, out_dir, DAILY_SCHEMA)

    def handle(df: DataFrame, epoch: int) -> None:
        batch = df.withColumn("event_date", local_date("event_ts"))
        store.write(batch, epoch, partition_by=["event_date"])
        touched = store.read().where(_in_batch(batch, "event_date")).distinct()
        table.upsert(activity.daily_trend(touched), epoch, ["event_date"])

    return _start(events, _persisted(handle), checkpoint, trigger)


def daily_trend_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochTable(spark, out_dir, DAILY_SCHEMA).current(["event_date"]).orderBy("event_date")


# ---------------------------------------------------------------- dwell matches

def start_dwell_times(events: DataFrame, store_dir: str, out_dir: str, checkpoint: str,
                      trigger: dict) -> StreamingQuery:
    """Maintain pickup-to-return matches; a late pickup creates or replaces matches.

    Trolleys are dealt into ``BUCKETS`` folders.  Of each trolley a small table holds its newest scan and its newest
    pickup.  A batch reads that table's rows in the buckets of its trolleys.  If a trolley's new scans are newer
    than all stored ones, the newest pickup is all that its past adds, and its stored scans are not read.  Only for
    late scans are the trolley's scans of earlier batches read, again from its bucket alone: those from the first late
    scan on, plus the newest pickup before it.  Matches are upserted by dropoff id and never withdrawn,
    because scans are only added.
    """
    spark = events.sparkSession
    store = EpochTable(spark, f"{store_dir}/scans", SCAN_STORE_SCHEMA)
    newest = EpochTable(spark, f"{store_dir}/newest", NEWEST_SCHEMA)
    table = EpochTable(spark, out_dir, DWELL_SCHEMA)
    cols, key = [f for f in SCAN_STORE_SCHEMA.names if f != "bucket"], ["trolley_id", "bucket"]
    order, payload = ["event_ts", "event_id"], ["user_id", "location_id"]

    def pickups(scans: DataFrame, keys: list[str]) -> DataFrame:
        return (newest_per_key(scans.where("action = 'pickup'"), keys, order, payload, "p")
                .select(*keys, "p.*", F.lit("pickup").alias("action")))

    def handle(df: DataFrame, epoch: int) -> None:
        batch = df.withColumn("bucket", _bucket("trolley_id"))
        store.write(batch, epoch, partition_by=["bucket"])
        known = newest.current(key, upto=epoch - 1, where=_in_batch(batch, "bucket"))
        touched = (batch.groupBy(*key).agg(F.min("event_ts").alias("since"), F.max("event_ts").alias("until"))
                   .join(known, key, "left").persist())
        late = touched.where("last_ts >= since").select(*key, "since")
        past = store.read(before_epoch=epoch).where(_in_batch(late, "bucket")).join(late, key)
        # the match goes over its scans twice; the few it needs of the past are kept, so that the store is not read again
        needed = (past.where("event_ts >= since").select(*cols)
                  .unionByName(pickups(past.where("event_ts < since"), ["trolley_id"]).select(*cols)).persist())
        calm = touched.where("last_ts IS NULL OR last_ts < since")
        carried = touched.where("event_id IS NOT NULL").withColumn("action", F.lit("pickup"))
        # scans without a time cannot be placed among late ones
        scans = [batch.where("event_ts IS NOT NULL"), batch.where("event_ts IS NULL").join(calm, key, "left_semi"),
                 carried.join(calm, key, "left_semi"), needed]
        scans = reduce(DataFrame.unionByName, [s.select(*cols) for s in scans])
        table.upsert(dwell.dwell_times(scans, deduplicated=False), epoch, ["dropoff_event_id"])
        latest = pickups(carried.select(*cols, "bucket").unionByName(batch), key).drop("action")
        newest.upsert(touched.select(*key, F.greatest("last_ts", "until").alias("last_ts")).join(latest, key, "left"),
                      epoch, key, partition_by=["bucket"])
        needed.unpersist()
        touched.unpersist()

    return _start(events.select(*cols), _persisted(handle), checkpoint, trigger)


def dwell_times_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochTable(spark, out_dir, DWELL_SCHEMA).current(["dropoff_event_id"])


# ---------------------------------------------------------------- stock history

def start_stock_history(events: DataFrame, trolleys: Reader, store_dir: str, out_dir: str, checkpoint: str, trigger: dict,
                        date_from="2026-01-01", date_to="2026-06-30") -> StreamingQuery:
    """Keep the number of active trolleys per location and local date current, late scans included.

    Stored are each trolley's position at the end of each of its days, in folders by trolley, and the counts.  For
    the trolleys of a batch, the arrivals and departures that follow from their days before the batch are taken back and
    those that follow from them now are put in.  Most cancel out; what is left says by how much which dates and
    locations change, and only those counts are written.  Which trolleys are active is read with each batch
    and holds for its scans.
    """
    spark = events.sparkSession
    ends = EpochTable(spark, store_dir, DAY_ENDS_SCHEMA)
    counts = EpochTable(spark, out_dir, STOCK_SCHEMA)
    key = ["trolley_id", "d", "bucket"]

    def handle(df: DataFrame, epoch: int) -> None:
        active = trolleys().where(F.col("status") == stock.ACTIVE).select("trolley_id")
        batch = (df.select("*", local_date("event_ts").alias("d"), _bucket("trolley_id"))
                 .where(F.col("d") <= date_lit(date_to)).join(active, "trolley_id", "left_semi"))
        new = stock.day_ends(batch, key).persist()
        before = (ends.current(key, upto=epoch - 1, where=_in_batch(new, "bucket"))
                  .join(new.select("trolley_id").distinct(), "trolley_id", "left_semi").persist())
        after = stock.day_ends(before.unionByName(new), key).persist()
        put, taken = (stock.stock_changes(e, date_from, date_to) for e in (after, before))
        changes = (put.union(taken.withColumn("delta", -F.col("delta"))).groupBy("location_id", "d")
                   .agg(F.sum("delta").alias("delta")).where("delta != 0"))
        order = Window.partitionBy("location_id").orderBy("d")  # one row per date at most
        last = F.coalesce(F.date_sub(F.lead("d").over(order), 1), date_lit(date_to))
        revised = (changes.select("location_id", F.sum("delta").over(order).alias("more"), "d", last.alias("last")).where("more != 0")
                   .select("location_id", "more", F.explode(F.sequence("d", "last")).alias("stock_date")))
        known = counts.current(["stock_date", "location_id"], upto=epoch - 1)
        counts.upsert(revised.join(known, ["stock_date", "location_id"], "left")
                      .withColumn("trolleys", F.coalesce("trolleys", F.lit(0)) + F.col("more")), epoch, ["stock_date", "location_id"])
        ends.upsert(after.join(new, key, "left_semi"), epoch, key, partition_by=["bucket"])
        after.unpersist()
        before.unpersist()
        new.unpersist()

    # each batch is read once, for its day ends, so the scans themselves are not kept
    return _start(events.select("trolley_id", "event_ts", "event_id", "location_id"), handle, checkpoint, trigger)


def stock_history_table(spark: SparkSession, locations: DataFrame, out_dir: str, date_from="2026-01-01", date_to="2026-06-30") -> DataFrame:
    """One row per date and location, zeros included, against the location's band."""
    counts = EpochTable(spark, out_dir, STOCK_SCHEMA).current(["stock_date", "location_id"]).withColumnRenamed("stock_date", "d")
    dates = stock.stock_on_dates(locations, date_from, date_to).join(counts, ["d", "location_id"], "left")
    return stock.history_rows(dates.withColumn("trolleys", F.coalesce("trolleys", F.lit(0))))


# ---------------------------------------------------------------- stock alerts

def start_stock_alerts(events: DataFrame, trolleys: Reader, locations: Reader, state_dir: str,
                       out_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep trolley positions current and republish stock alerts after every batch.

    The newest scan per trolley is a streaming aggregation (state is one row per
    trolley, so it is bounded by the fleet and needs no watermark; the newest scan does
    not depend on arrival order).  Each batch receives the trolleys whose newest scan
    changed, applies the snapshot refresh rule to them against the stored snapshot,
    merges those rows into the live snapshot (``state_dir``) and republishes the alerts
    computed from it.
    """
    spark = events.sparkSession
    snapshot_tbl = EpochTable(spark, state_dir, SCHEMAS["trolleys"])
    alerts_tbl = EpochTable(spark, out_dir, ALERT_SCHEMA)
    newest = stock.newest_events(events)

    def handle(df: DataFrame, epoch: int) -> None:
        changed = df.select("trolley_id", "newest.*")
        stored = trolleys()
        base = stored.join(changed.select("trolley_id"), "trolley_id", "left_semi")
        snapshot_tbl.upsert(stock.refresh_trolley_state(base, changed), epoch, ["trolley_id"])
        alerts_tbl.write(stock.threshold_alerts(locations(), live_snapshot(spark, stored, state_dir)), epoch)

    return _start(newest, _persisted(handle), checkpoint, trigger, mode="update")


def live_snapshot(spark: SparkSession, trolleys: DataFrame, state_dir: str) -> DataFrame:
    """The stored snapshot with every trolley the stream has refreshed so far merged in."""
    merged = EpochTable(spark, state_dir, SCHEMAS["trolleys"]).current(["trolley_id"])
    return trolleys.join(merged.select("trolley_id"), "trolley_id", "left_anti").unionByName(merged)


def stock_alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochTable(spark, out_dir, ALERT_SCHEMA).latest_epoch()


# ---------------------------------------------------------------- rewards

def _id_range(column: str) -> Column:
    return F.floor(F.col(column) / ID_RANGE)


def _index_ledger(ledger: DataFrame, index_dir: str) -> DataFrame:
    """The events that ``ledger`` has paid, in folders by ranges of event ids: ``event_id``, ``id_range``.

    The index of a ledger is kept, by its size and greatest id, and built again only once the ledger has grown.
    """
    size, highest = ledger.agg(F.count(F.lit(1)), F.max("reward_id")).first()
    name = f"{size}-{highest or 0}"
    if name not in finished(ledger.sparkSession, index_dir, "ledger"):
        paid = (ledger.where("source_event_id IS NOT NULL").select(F.col("source_event_id").alias("event_id")).distinct()
                .withColumn("id_range", _id_range("event_id")))
        write_marked(paid.repartitionByRange("id_range"), f"{index_dir}/ledger={name}", ["id_range"])
    return ledger.sparkSession.read.schema("event_id bigint, id_range bigint").parquet(f"{index_dir}/ledger={name}")


def paid_among(drops: DataFrame, *paid: DataFrame) -> DataFrame:
    """Which events of ``paid`` (``event_id``, ``id_range``) lie in the id ranges of ``drops``; only those folders are read."""
    return reduce(DataFrame.unionByName, paid).where(_in_batch(drops, "id_range")).select("event_id")


def start_rewards(events: DataFrame, ledger: Reader, out_dir: str, checkpoint: str, trigger: dict,
                  points: int = 10) -> StreamingQuery:
    """Award each arriving dropoff once, even across replays and restarts.

    When the stream starts, the events that the stored ledger has paid are indexed by ranges of event ids; the
    stream's own rewards lie in folders by the same ranges.  A batch reads only the ranges of its dropoffs
    and pays those that neither names.  Reward ids continue above the ledger's and all given out before.
    """
    spark, out = events.sparkSession, out_dir.rstrip("/")
    table = EpochTable(spark, out, PAID_SCHEMA)
    ids = HighWater(spark, f"{out}/highest", lambda: max_id((ledger(), "reward_id")))
    indexed = []  # filled by the first batch after a start

    def handle(df: DataFrame, epoch: int) -> None:
        if not indexed:
            indexed.append(_index_ledger(ledger(), f"{out}/index"))
        if not table.has(epoch):
            drops = df.where(F.col("action") == "dropoff").distinct().withColumn("id_range", _id_range("event_id"))
            before = table.read(before_epoch=epoch).select(F.col("source_event_id").alias("event_id"), "id_range")
            owed = drops.join(paid_among(drops, *indexed, before), "event_id", "left_anti")
            rows = owed.select("user_id", "trolley_id", F.lit(points).cast("int").alias("points"),
                               F.lit(rewards.REASON).alias("reason"), F.col("event_id").alias("source_event_id"),
                               F.current_timestamp().alias("created_at"), "id_range")
            table.write(assign_dense_ids(rows, ["source_event_id"], "reward_id", ids.before(epoch)), epoch, ["id_range"])
        ids.advance(table.read(only_epoch=epoch), "reward_id", epoch)

    return _start(events, _persisted(handle), checkpoint, trigger)


def rewards_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return EpochTable(spark, out_dir, PAID_SCHEMA).read().select(*LEDGER_SCHEMA.names)


# ---------------------------------------------------------------- scan intake

def start_scan_ingest(intake: DataFrame, trolleys: Reader, users: Reader, locations: Reader,
                      stored_events: Reader, ledger: Reader, out_dir: str, checkpoint: str,
                      trigger: dict, points: int = 10) -> StreamingQuery:
    """Continuous scan intake: validate, append accepted scans, quarantine rejects, reward dropoffs.

    Rows already processed by an earlier batch (redelivered deliveries) are skipped with
    an anti join against the results of the same dates; event and reward ids continue above every
    stored and previously appended id.  A batch's verdicts are written first and its other outputs follow from
    them, each once, so a replay after a crash neither loses nor repeats anything.
    """
    spark = intake.sparkSession
    out = out_dir.rstrip("/")
    results = EpochTable(spark, f"{out}/results", RESULT_SCHEMA)
    events_out = EpochTable(spark, f"{out}/trolley_events", EVENT_SCHEMA)
    quarantine = EpochTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    ledger_out = EpochTable(spark, f"{out}/reward_ledger", LEDGER_SCHEMA)
    keys = ingest.INTAKE_COLUMNS
    event_ids = HighWater(spark, f"{out}/highest_event", lambda: max_id((stored_events(), "event_id")))
    reward_ids = HighWater(spark, f"{out}/highest_reward", lambda: max_id((ledger(), "reward_id")))

    def judge(df: DataFrame, epoch: int) -> None:
        # a redelivered row repeats received_at, so only results of the same received
        # dates (partitions) need checking
        rows = df.select(*keys).distinct().withColumn("received_date", utc_date("received_at"))
        seen = results.read(before_epoch=epoch).where(_in_batch(rows, "received_date")).select(*keys)
        fresh = rows.drop("received_date").join(seen, keys, "left_anti")
        checked = ingest.ingest_scans(fresh, trolleys(), users(), locations(), event_ids.before(epoch))
        results.write(checked.withColumn("received_date", utc_date("received_at")), epoch,
                      partition_by=["received_date"])

    def handle(df: DataFrame, epoch: int) -> None:
        if not results.has(epoch):
            judge(df, epoch)
        res = results.read(only_epoch=epoch).drop("received_date")
        event_ids.advance(res, "event_id", epoch)
        accepted = ingest.accepted_events(res)
        events_out.write(accepted, epoch)
        quarantine.write(res.where(~F.col("accepted")), epoch)
        if not ledger_out.has(epoch):
            ledger_out.write(rewards.award_rewards(accepted.where(F.col("action") == "dropoff"), "1970-01-01T00:00:00Z",
                                                   points, reward_ids.before(epoch)), epoch)
        reward_ids.advance(ledger_out.read(only_epoch=epoch), "reward_id", epoch)

    return _start(intake, _persisted(handle), checkpoint, trigger)


def scan_ingest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    res = EpochTable(spark, f"{out_dir.rstrip('/')}/results", RESULT_SCHEMA).read()
    return res.select(*ingest.SCAN_RESULT_COLUMNS)
