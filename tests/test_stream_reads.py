"""What a micro-batch of a stream reads: the folders it touches, however much was stored before.

The ledger rows and scans are made up for the tests.
"""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetflow.runtime import fresh_dir
from fleetflow.sources.tables import SCHEMAS
from fleetflow.streaming import jobs as streams
from fleetflow.streaming.tables import EpochTable

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def folders_read(df, column):
    """The values of a partition column whose folders each file scan of the plan reads."""
    text = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    return {tuple(sorted(int(v) for v in re.search(rf"{column} (?:IN \(|= )([\d,]+)", f).group(1).split(","))) for f in filters}


def ledger(spark, ids):
    return spark.createDataFrame([(i, "S1", "K1", 10, "trolley_dropoff", e, T0) for i, e in enumerate(ids, 1)], SCHEMAS["reward_ledger"])


def test_rewards_read_only_the_id_ranges_of_the_batch(spark):
    width, out = streams.ID_RANGE, fresh_dir(spark, "index")
    for ranges in (5, 50):  # ten times the ledger
        index = streams._index_ledger(ledger(spark, [r * width + k for r in range(ranges) for k in range(3)]), out)
        drops = spark.createDataFrame([(3 * width + 1, 3), (4 * width + 9, 4)], "event_id long, id_range long")
        paid = streams.paid_among(drops, index)
        assert sorted(r[0] for r in paid.collect()) == [r * width + k for r in (3, 4) for k in range(3)]
        assert folders_read(paid, "id_range") == {(3, 4)}


def test_an_unchanged_ledger_is_indexed_once(spark):
    out = fresh_dir(spark, "index")
    first = streams._index_ledger(ledger(spark, [1, 2, 3]), out).inputFiles()
    assert streams._index_ledger(ledger(spark, [1, 2, 3]), out).inputFiles() == first
    grown = streams._index_ledger(ledger(spark, [1, 2, 3, 4]), out)
    assert sorted(r[0] for r in grown.collect()) == [1, 2, 3, 4]


def test_ids_go_on_from_the_last_mark(spark):
    asked = []
    marks = lambda: streams.HighWater(spark, path, lambda: asked.append(1) or 100)
    path, ids = fresh_dir(spark, "marks"), lambda *n: spark.createDataFrame([(i,) for i in n], "id long")
    first = marks()
    assert first.before(0) == 100
    first.advance(ids(101, 102), "id", 0)
    first.advance(ids(), "id", 1)
    assert first.before(2) == 102 and len(asked) == 1
    again = marks()  # after a restart, the second batch comes once more
    assert again.before(1) == 102 and again.before(2) == 102 and len(asked) == 2


def test_dwell_matches_read_the_folders_of_their_trolleys(spark):
    table = EpochTable(spark, fresh_dir(spark, "newest"), streams.NEWEST_SCHEMA)
    scans = spark.range(300).selectExpr("concat('K', id) AS trolley_id", "timestamp'2026-04-01' AS last_ts", "timestamp'2026-04-01' AS event_ts",
                                        "id AS event_id", "'S1' AS user_id", "1L AS location_id").withColumn("bucket", streams._bucket("trolley_id"))
    table.upsert(scans, 0, ["trolley_id", "bucket"], partition_by=["bucket"])
    batch = scans.where("trolley_id IN ('K5', 'K6')")
    known = table.current(["trolley_id", "bucket"], where=streams._in_batch(batch, "bucket"))
    assert {"K5", "K6"} <= {r["trolley_id"] for r in known.collect()}
    assert folders_read(known, "bucket") == {tuple(sorted({r["bucket"] for r in batch.collect()}))}


def test_a_late_pickup_and_a_late_return_are_matched(spark):
    """Scans arrive in three batches; later ones reach back behind earlier ones."""
    root = fresh_dir(spark, "late-scans")
    event = lambda i, trolley, action, minute: (i, trolley, "S1", i, action, T0 + timedelta(minutes=minute), None, None, T0, "good", "app_user", None)
    batches = [[event(1, "K1", "pickup", 0), event(2, "K1", "dropoff", 30), event(3, "K2", "dropoff", 9)],
               [event(4, "K1", "pickup", 20), event(5, "K2", "pickup", 5), event(3, "K2", "dropoff", 9), event(6, "K3", "pickup", 1)],
               [event(7, "K1", "dropoff", 10), event(8, "K3", "dropoff", 2), event(9, "K2", "dropoff", 60)]]
    wanted = [{(2, 1)}, {(2, 4), (3, 5)}, {(2, 4), (3, 5), (7, 1), (8, 6), (9, 5)}]
    for number, (rows, pairs) in enumerate(zip(batches, wanted)):
        spark.createDataFrame(rows, SCHEMAS["trolley_events"]).write.parquet(f"{root}/in/{number}")
        streams.start_dwell_times(streams.event_stream(spark, f"{root}/in/*"), f"{root}/store", f"{root}/out", f"{root}/checkpoint",
                                  {"availableNow": True}).awaitTermination()
        found = streams.dwell_times_table(spark, f"{root}/out").collect()
        assert {(r["dropoff_event_id"], r["pickup_location_id"]) for r in found} == pairs


def scan(i, trolley, action, minute):
    at = None if minute is None else T0 + timedelta(minutes=minute)
    return i, trolley, "S1", i, action, at, None, None, T0, "good", "app_user", None


def match_batches(spark, root, *batches):
    """Pairs of dropoff and pickup after the batches arrived one by one."""
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["trolley_events"]).write.parquet(f"{root}/in/{number}")
        streams.start_dwell_times(streams.event_stream(spark, f"{root}/in/*"), f"{root}/store", f"{root}/out", f"{root}/checkpoint",
                                  {"availableNow": True}).awaitTermination()
    return {(r["dropoff_event_id"], r["pickup_location_id"]) for r in streams.dwell_times_table(spark, f"{root}/out").collect()}


def test_late_scans_read_each_stored_scan_twice_at_most(spark, monkeypatch):
    """Once for the scans behind the late one and once for the newest pickup before it; the batch itself is at hand."""
    seen, read = spark.sparkContext.accumulator(0), EpochTable.read

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counted(table, *args, **kwargs):
        stored = read(table, *args, **kwargs)
        return stored.mapInArrow(count, stored.schema)

    monkeypatch.setattr(EpochTable, "read", counted)
    stored = [scan(i, "K1", "pickup" if i % 2 else "dropoff", 10 * i) for i in range(1, 21)]
    pairs = match_batches(spark, fresh_dir(spark, "late-reads"), stored, [scan(21, "K1", "pickup", 195), scan(22, "K1", "dropoff", 300)])
    assert pairs == {(i, i - 1) for i in range(2, 20, 2)} | {(20, 21), (22, 21)}
    assert 0 < seen.value <= 2 * len(stored)


def test_pickups_without_a_time_match_only_for_trolleys_without_late_scans(spark):
    pairs = match_batches(spark, fresh_dir(spark, "no-time"), [scan(1, "K1", "pickup", 10)],
                          [scan(2, "K1", "pickup", None), scan(3, "K1", "dropoff", 5), scan(4, "K2", "pickup", None), scan(5, "K2", "dropoff", 6),
                           scan(6, None, "pickup", 1), scan(7, None, "dropoff", 2)])
    assert pairs == {(5, 4)}


def test_stock_history_reads_stored_day_ends_once_per_batch(spark, monkeypatch):
    """Repeated scans, one without a time and one without a trolley change nothing."""
    seen, current = spark.sparkContext.accumulator(0), EpochTable.current

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counted(table, *args, **kwargs):
        rows = current(table, *args, **kwargs)
        return rows.mapInArrow(count, rows.schema) if table.schema == streams.DAY_ENDS_SCHEMA else rows

    monkeypatch.setattr(EpochTable, "current", counted)
    root, day = fresh_dir(spark, "stock-reads"), 24 * 60
    trolleys = spark.createDataFrame([("K1", "active")], "trolley_id string, status string")
    for number, rows in enumerate([[scan(i, "K1", "pickup", i * day) for i in (1, 2, 5)],
                                   [scan(3, "K1", "dropoff", 3 * day)] * 2 + [scan(8, "K1", "pickup", None), scan(9, None, "pickup", day)]]):
        spark.createDataFrame(rows, SCHEMAS["trolley_events"]).write.parquet(f"{root}/in/{number}")
        streams.start_stock_history(streams.event_stream(spark, f"{root}/in/*"), lambda: trolleys, f"{root}/store", f"{root}/out", f"{root}/checkpoint",
                                    {"availableNow": True}, "2026-04-01", "2026-04-07").awaitTermination()
    assert seen.value == 3
    counts = EpochTable(spark, f"{root}/out", streams.STOCK_SCHEMA).current(["stock_date", "location_id"]).where("trolleys > 0").collect()
    assert sorted((r["stock_date"].day, r["location_id"], r["trolleys"]) for r in counts) == [(2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 3, 1), (6, 5, 1), (7, 5, 1)]


def test_a_write_in_folders_computes_its_rows_once(spark, tmp_path):
    """However costly the rows of a batch are, no extra pass looks for the bounds of its folders."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100, numPartitions=4).select(F.col("id").alias("n"), (F.col("id") % 8).alias("bucket"))
    table = EpochTable(spark, str(tmp_path / "table"), rows.schema)
    table.write(rows.mapInArrow(count, rows.schema), 0, partition_by=["bucket"])
    assert computed.value == 100
    assert sorted(r["n"] for r in table.read().collect()) == list(range(100))
    folders = list((tmp_path / "table").glob("epoch=*/bucket=*"))
    assert len(folders) == 8 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
