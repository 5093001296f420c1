"""Change-feed merge, the streaming variants, custom objects and the report layout."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from revloom.operators.scope import Scope
from revloom.plans.reports import Section, long_rows
from revloom.session import run_dir
from revloom.sources.custom import custom_objects
from revloom.streaming.activity_counts import daily_counts, streaming_activity_counts
from revloom.streaming.deal_updates import merge_deal_updates, stream_deal_updates
from tests.rows import T0, deal, raw


def _feed(spark, rows):
    return raw(spark, "deal_updates", [{"archived": False, "synced_at": T0 + timedelta(days=30), **r} for r in rows])


def test_merge_rules(spark):
    snap = raw(spark, "deals", [deal(1, amount="1"), deal(2, amount="2"), deal(3, amount="3"),
                                deal(4, amount="4", updated_at=T0 + timedelta(days=2))])
    feed = _feed(spark, [
        deal(1, amount="10", updated_at=T0 + timedelta(days=1)),
        deal(1, amount="10", updated_at=T0 + timedelta(days=1)),
        deal(2, amount="20", updated_at=T0 + timedelta(days=1), archived=True),
        deal(3, amount="30", updated_at=T0),
        deal(4, amount="40", updated_at=T0 + timedelta(days=1), synced_at=T0 + timedelta(days=90)),
        deal(5, amount="50", updated_at=T0),
    ])
    root = f"{run_dir(spark, 'test_merge')}/deals"
    got = {r.id: r.amount for r in merge_deal_updates(spark, snap, feed, root).collect()}
    assert got == {1: "10", 3: "30", 4: "4", 5: "50"}
    # In two batches by the time of arrival, the second of which also holds the first.
    late = F.col("synced_at") > F.lit(T0 + timedelta(days=60))
    merge_deal_updates(spark, snap, feed.where(~late), f"{root}-b")
    batched = {r.id: r.amount for r in merge_deal_updates(spark, snap, feed, f"{root}-b").collect()}
    assert batched == got
    rerun = {r.id: r.amount for r in merge_deal_updates(spark, snap, feed, root).collect()}
    assert rerun == got


def test_stream_matches_batch_merge_and_restarts(spark, data_root):
    source = f"{data_root}/sf0.001"
    snap = spark.read.parquet(f"{source}/deals.parquet")
    feed = spark.read.parquet(f"{source}/deal_updates.parquet")
    root = f"{run_dir(spark, 'test_stream')}/deals"
    streamed = stream_deal_updates(spark, snap, f"{source}/deal_updates.parquet", root)
    batch = merge_deal_updates(spark, snap, feed, f"{run_dir(spark, 'test_stream_batch')}/deals")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    restarted = stream_deal_updates(spark, snap, f"{source}/deal_updates.parquet", root)
    assert restarted.count() == batch.count()


def test_deleted_deals_stay_deleted(spark):
    snap = raw(spark, "deals", [deal(1, amount="1"), deal(2, amount="2")])
    gone = _feed(spark, [deal(1, updated_at=T0 + timedelta(days=9), archived=True)])
    # An older version that arrives later, and a row of the very time that was applied last.
    late = _feed(spark, [deal(1, amount="5", updated_at=T0 + timedelta(days=3), synced_at=T0 + timedelta(days=60)),
                         deal(2, amount="7", updated_at=T0 + timedelta(days=1))])
    root = run_dir(spark, "test_deleted")
    assert [r.id for r in merge_deal_updates(spark, snap, gone, f"{root}/a").collect()] == [2]
    again = merge_deal_updates(spark, snap, gone.unionByName(late), f"{root}/a")
    assert [(r.id, r.amount) for r in again.collect()] == [(2, "7")]
    for part in (gone, late):
        part.coalesce(1).write.mode("append").parquet(f"{root}/feed.parquet")
        streamed = stream_deal_updates(spark, snap, f"{root}/feed.parquet", f"{root}/s")
    assert [(r.id, r.amount) for r in streamed.collect()] == [(2, "7")]


def test_streams_read_folders_many_files_at_a_time(spark):
    root = run_dir(spark, "test_folders")
    rows = raw(spark, "engagements", [{"id": i, "activity_type": "calls", "hs_timestamp": "2025-01-01"} for i in range(12)])
    rows.repartition(6).write.parquet(f"{root}/engagements.parquet")
    counts = streaming_activity_counts(spark, f"{root}/engagements.parquet", f"{root}/out").collect()
    assert [(r.activity_type, r.activity_count) for r in counts] == [("calls", 12)]
    assert spark.read.text(f"{root}/out/_checkpoint/commits").where("value LIKE '{%'").count() == 1


def test_activity_state_moves_counts(spark):
    first = raw(spark, "engagements", [{"id": 1, "activity_type": "calls", "hs_timestamp": "2025-01-01T10:00:00Z"},
                                       {"id": 2, "activity_type": "meetings", "hs_meeting_start_time": "2025-01-01"}])
    later = raw(spark, "engagements", [{"id": 1, "activity_type": "calls", "hs_timestamp": "2025-01-02T10:00:00Z",
                                        "updated_at": T0 + timedelta(days=1)},
                                       {"id": 2, "activity_type": "meetings", "hs_meeting_start_time": "2025-01-01"}])
    got = sorted((r.activity_type, str(r.activity_day), r.activity_count) for r in daily_counts(first.unionByName(later)).collect())
    assert got == [("calls", "2025-01-02", 1), ("meetings", "2025-01-01", 1)]


def test_custom_objects_columns_and_period(spark):
    recs = raw(spark, "custom_records", [
        {"id": 1, "object_type": "2-1", "archived": False,
         "properties": [{"name": "plan", "value": "pro"}, {"name": "createdate", "value": "2025-02-01"}]},
        {"id": 2, "object_type": "2-1", "archived": True, "properties": [{"name": "createdate", "value": "2025-02-01"}]},
        {"id": 3, "object_type": "2-1", "archived": False, "properties": [{"name": "createdate", "value": "TBD"}]},
        {"id": 4, "object_type": "2-2", "archived": False, "properties": [{"name": "createdate", "value": "2025-02-01"}]},
        {"id": 5, "object_type": "2-1", "archived": False,
         "properties": [{"name": "seats", "value": None}, {"name": "createdate", "value": "1738368000000"}]},
    ])
    out = custom_objects(recs, "2-1", ["plan", "seats", "createdate"], Scope.calendar_year(2025))
    assert out.columns == ["id", "plan", "seats", "createdate"]
    assert sorted((r.id, r.plan, r.seats) for r in out.collect()) == [(1, "pro", None), (5, None, None)]


def test_long_layout_labels_and_values(spark):
    df = spark.createDataFrame(
        [("p", None, "USD", 2, 10.5, True, "text")],
        "pipeline string, dealstage string, currency string, n bigint, v double, flag boolean, note string",
    )
    rows = long_rows("pipeline", Section("s", df, ["pipeline", "dealstage", "currency"])).collect()
    got = {r.metric: (r.label, r.currency, r.value) for r in rows}
    assert got == {"n": ("p / (none)", "USD", 2.0), "v": ("p / (none)", "USD", 10.5), "flag": ("p / (none)", "USD", 1.0)}
    keyless = long_rows("x", Section("w", df.select("n").withColumn("n", F.col("n")), [])).collect()
    assert [(r.label, r.currency) for r in keyless] == [("", "")]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        raw(spark, "engagements", rows).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_activity_stream_moves_counts_across_batches(spark):
    folder = run_dir(spark, "test_activity_stream_input")
    _write_batches(spark, folder, [
        [{"id": 1, "activity_type": "calls", "hs_timestamp": "2025-01-01T10:00:00Z"},
         {"id": 2, "activity_type": "calls", "hs_timestamp": "2025-01-01T11:00:00Z"}],
        [{"id": 1, "activity_type": "calls", "hs_timestamp": "2025-01-03T10:00:00Z", "updated_at": T0 + timedelta(days=2)},
         {"id": 2, "activity_type": "calls", "hs_timestamp": "2025-01-01T11:00:00Z"},
         {"id": 3, "activity_type": "meetings", "hs_meeting_start_time": "2025-01-01"}],
    ])
    out = streaming_activity_counts(spark, folder, run_dir(spark, "test_activity_stream"), files_per_batch=1)
    got = sorted((r.activity_type, str(r.activity_day), r.activity_count) for r in out.collect())
    assert got == [("calls", "2025-01-01", 1), ("calls", "2025-01-03", 1), ("meetings", "2025-01-01", 1)]


def test_restart_after_a_stop_within_a_batch(spark):
    folder, root = run_dir(spark, "test_restart_input"), run_dir(spark, "test_restart")
    calls = [[{"id": i, "activity_type": "calls", "hs_timestamp": "2025-02-01T00:00:00Z"}] for i in range(4)]
    _write_batches(spark, folder, calls[:3])
    streaming_activity_counts(spark, folder, root, files_per_batch=1)
    # As if the run had stopped after the third batch was written and before the checkpoint said so.
    (Path(root) / "_checkpoint/commits/2").unlink()
    (Path(root) / "_checkpoint/commits/.2.crc").unlink()
    raw(spark, "engagements", calls[3]).coalesce(1).write.parquet(f"{folder}/late")
    again = streaming_activity_counts(spark, folder, root)
    assert [(r.activity_type, str(r.activity_day), r.activity_count) for r in again.collect()] == [("calls", "2025-02-01", 4)]
    assert spark.read.parquet(f"{root}/versions").count() == 4
