"""Test that streaming results are consistent across batch boundaries, restarts and failures."""

from dataclasses import replace
from functools import partial
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from airledger.operators.cooldown import apply_cooldown
from airledger.plans.catalogue import JOBS
from airledger.plans.defaults import DELIVERY_CUTOFFS
from airledger.plans.feeds import stream_change_feed, stream_unique_readings
from airledger.plans.ingest import (
    stream_device_sessions,
    stream_ingest,
    stream_rolling_aggregates,
)
from airledger.schemas import NOTICE_HEADER, SIGNALS
from airledger.session import configure
from airledger.sources import layouts
from airledger.sources.tables import FolderTable
from airledger.sources.workspace import Workspace
from airledger.streaming import polls
from airledger.streaming.ingest import IngestTables, start_ingest
from airledger.streaming.runner import Run, await_all
from airledger.streaming.sinks import store_device_history
from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import (
    BROKEN,
    CRIT,
    WARN,
    append_rows,
    timestamp_at,
    make_df,
    make_message,
    assign_ids,
    read_table,
    make_submission,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, values
from tests.faults import outage

POLLED_JOBS = [
    "stream_change_feed",
    "stream_live_alerts",
    "stream_subscribed_feed",
    "stream_alert_cooldown",
    "stream_station_health",
]
ORDER_INDEPENDENT_JOBS = [
    "stream_device_history",
    "stream_location_history",
    "stream_latest_readings",
    "stream_alerts",
    "stream_batch_metrics",
    "stream_device_sessions",
    "stream_confirmed_alerts",
    "stream_unique_readings",
]


def run_per_delivery(spark, base_dir, job, deliveries, **tables):
    """Run a job after each delivery, reusing the output directory, and return the final result."""
    data_dir = write_tables(base_dir / "in", **tables)
    for delivery in deliveries:
        append_rows(data_dir, "sensor_messages", delivery)
        result_df = job(spark, data_dir, str(base_dir / "out"))
    return result_df


def get_job_with_flush(name):
    """Return the named job, with flush enabled for polled jobs so the final poll is emitted."""
    return partial(JOBS[name], flush=True) if name in POLLED_JOBS else JOBS[name]


def assign_message_ids(*deliveries):
    """Assign increasing message IDs across consecutive deliveries."""
    return [assign_ids(rows, start=100 * i) for i, rows in enumerate(deliveries)]


def split_into_three_deliveries(messages):
    """Split messages into three deliveries, with each boundary between equal arrival times."""
    arrivals = [row["received_at"] for row in messages]
    tie_indices = [i for i in range(1, len(messages)) if arrivals[i - 1] == arrivals[i]]
    first = tie_indices[len(tie_indices) // 3]
    second = tie_indices[2 * len(tie_indices) // 3]
    return [messages[:first], messages[first:second], messages[second:]]


@pytest.mark.parametrize("name", [*POLLED_JOBS, "stream_device_heartbeat"])
def test_restart_mid_poll_does_not_change_result(spark, tmp_path, awkward_dir, name):
    tables = generate_edge_case_tables()
    *earlier, last = split_into_three_deliveries(tables.pop("sensor_messages"))
    run_per_delivery(spark, tmp_path, JOBS[name], earlier, **tables)
    result_df = run_per_delivery(spark, tmp_path, get_job_with_flush(name), [last])
    assert_same_rows(result_df, run_sql(awkward_dir, name))


@pytest.mark.parametrize(
    ("name", "unreachable"),
    [
        ("stream_alert_cooldown", "pages"),
        ("stream_alert_cooldown", "cooldowns"),
        ("stream_change_feed", "newest_heard"),
        ("stream_confirmed_alerts", "confirmed_alerts"),
        ("stream_confirmed_alerts", "alerts_heard"),
    ],
)
def test_output_is_exactly_once_after_crash_between_feed_and_state_writes(
    spark, tmp_path, awkward_dir, monkeypatch, name, unreachable
):
    first, second, third = split_into_three_deliveries(
        generate_edge_case_tables()["sensor_messages"]
    )
    run_per_delivery(spark, tmp_path, JOBS[name], [first])
    with outage(unreachable):
        run_per_delivery(spark, tmp_path, JOBS[name], [second])
    result_df = run_per_delivery(spark, tmp_path, get_job_with_flush(name), [third])
    assert_same_rows(result_df, run_sql(awkward_dir, name))


def test_final_poll_is_buffered_and_can_be_flushed_without_new_messages(
    spark, tmp_path
):
    deliveries = assign_message_ids([make_message(0.1, **CRIT)], [make_message(0.2)])
    assert run_per_delivery(spark, tmp_path, stream_change_feed, deliveries).isEmpty()
    for _ in range(2):
        feed_df = stream_change_feed(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), flush=True
        )
        assert values(feed_df, "poll_at", "ts", "alert_level") == [
            (timestamp_at(0), timestamp_at(0.2), "NORMAL")
        ]


def test_backlog_is_emitted_in_ranges_and_resumes_after_crash(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(polls, "READINGS_PER_RANGE", 400)
    expected = run_sql(awkward_dir, "stream_change_feed")
    job = partial(stream_change_feed, spark, awkward_dir, str(tmp_path), flush=True)
    with outage("change_feed", from_write=1):
        job()
    feed = Workspace(spark, awkward_dir, str(tmp_path)).table(layouts.CHANGE_FEED)
    assert 0 < feed.read().count() < len(expected) / 2
    assert_same_rows(job(), expected)
    assert len(feed.live_folders()) == 3


def test_routing_of_both_sources_resumes_after_interruption(spark, tmp_path):
    subscription = {
        "client_id": "c1",
        "device_id": "d1",
        "subscribed_at": timestamp_at(0),
    }
    data_dir = write_tables(tmp_path / "in", feed_subscriptions=[subscription] * 2)
    job = partial(JOBS["route_live_readings"], spark, data_dir, str(tmp_path / "out"))
    submissions = [make_submission(10, arrives=10.5), make_submission(1, arrives=12)]
    tied, stale = assign_ids(submissions, "submission_id")
    append_rows(
        data_dir, "sensor_messages", assign_ids([make_message(5), make_message(10)])
    )
    assert values(job(), "origin", "source_id") == [("MESSAGE", 1)]

    append_rows(data_dir, "direct_readings", [tied, tied])
    with outage("submission_feed"):
        job()
    append_rows(data_dir, "direct_readings", [tied, stale])
    assert values(job(flush=True), "origin", "source_id", "polled", "alert_level") == [
        ("DIRECT", 1, False, None),
        ("DIRECT", 1, True, None),
        ("DIRECT", 2, False, None),
        ("MESSAGE", 1, True, "NORMAL"),
    ]


@pytest.mark.parametrize("wait_seconds", [0, 7, 60])
def test_cooldown_matches_sequential_reference_across_arrow_batches(
    spark, wait_seconds
):
    rng, alerts, expected = Random(6), [], []
    for device_id in ("d1", "d2"):
        now = 0
        paged_at = None
        paged_level = None
        suppressed_count = 0
        for _ in range(200):
            now += rng.choice([0.5, 1, 1, 7, 7, 30, 60, 500])
            level = rng.choice(["WARNING"] * 4 + ["CRITICAL"])
            alerts.append(
                {"device_id": device_id, "ts": timestamp_at(now), "alert_level": level}
            )
            is_escalation = (paged_level, level) == ("WARNING", "CRITICAL")
            if paged_at is None or now - paged_at >= wait_seconds or is_escalation:
                expected.append((device_id, timestamp_at(now), suppressed_count))
                paged_at = now
                paged_level = level
                suppressed_count = 0
            else:
                suppressed_count += 1
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    empty_state_df = make_df(session, layouts.COOLDOWNS.schema, [])
    pages_df = apply_cooldown(
        make_df(session, NOTICE_HEADER, alerts), empty_state_df, wait_seconds
    )
    assert values(pages_df, "device_id", "ts", "suppressed_before") == expected


def test_invalid_reading_is_counted_but_does_not_replace_latest(spark, tmp_path):
    malformed = {"received_at": timestamp_at(30), "payload": "made-up line noise"}
    deliveries = assign_message_ids(
        [make_message(0)],
        [make_message(10, **CRIT)],
        [make_message(20, **BROKEN)],
        [malformed],
    )
    run_per_delivery(spark, tmp_path, stream_ingest, deliveries)
    tables = IngestTables.open(Workspace(spark, "", str(tmp_path / "out")).table)
    assert values(tables.latest.read(), "ts", "alert_level") == [
        (timestamp_at(10), "CRITICAL")
    ]
    assert values(tables.heartbeat.read(), "last_seen_at") == [timestamp_at(10)]
    metric_columns = (
        "batch_id",
        "records_processed",
        "invalid_records",
        "alerts_generated",
    )
    assert values(tables.metrics.read(), *metric_columns) == [
        (0, 1, 0, 0),
        (1, 1, 0, 1),
        (2, 1, 1, 0),
    ]


@pytest.mark.parametrize("restarts", [True, False])
def test_watermark_applies_per_window_and_only_to_aggregates(spark, tmp_path, restarts):
    late_messages = [
        make_message(ts, device=f"at{ts}", arrives=1001) for ts in (700, 845, 900)
    ]
    deliveries = assign_message_ids([make_message(1000)], late_messages)
    workspace = Workspace(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    tables = IngestTables.open(workspace.table)
    if restarts:
        run_per_delivery(spark, tmp_path, stream_ingest, deliveries)
    else:
        for delivery in deliveries:
            append_rows(workspace.data_dir, "sensor_messages", delivery)
        rate_limited_topic = replace(workspace.topic, delivery_bytes=1)
        source = SimpleNamespace(
            read_stream=lambda at_once=False: rate_limited_topic.read_stream()
        )
        await_all(*start_ingest(source, tables, Run(str(tmp_path / "run"))))

    windows = values(
        tables.aggregates.read().filter("device_id != 'd1'"), "device_id", "window_end"
    )
    open_windows = [
        ("at845", 890),
        ("at845", 900),
        *(("at900", end) for end in range(910, 961, 10)),
    ]
    assert windows == [
        (device_id, timestamp_at(end)) for device_id, end in open_windows
    ]
    assert tables.device_history.read().count() == 4


@pytest.mark.parametrize(
    ("lead", "senders"), [(None, {"d1", "ahead"}), (3600, {"d1", "d2"})]
)
def test_far_future_timestamp_closes_all_windows_unless_guarded(
    spark, tmp_path, lead, senders
):
    future_message = make_message("2999-01-01", device="ahead", arrives=0)
    job = partial(JOBS["live_broker_ingest"], max_clock_lead_seconds=lead)
    run_per_delivery(
        spark,
        tmp_path,
        job,
        assign_message_ids([make_message(0), future_message], [make_message(5, "d2")]),
    )
    open_table = Workspace(spark, "", str(tmp_path / "out")).table
    assert set(values(open_table(layouts.AGGREGATES).read(), "device_id")) == senders
    assert values(open_table(layouts.FUTURE_DATED_READINGS).read(), "device_id") == [
        "ahead"
    ] * bool(lead)


def test_guarded_aggregates_quarantine_future_dated_readings(
    spark, sample_dir, tmp_path
):
    source_tables = ("sensor_messages", "clock_fault_messages")
    messages = [row for name in source_tables for row in read_table(sample_dir, name)]
    renumbered = [
        row | {"message_id": message_id} for message_id, row in enumerate(messages)
    ]
    merged_dir = write_tables(tmp_path / "in", sensor_messages=renumbered)
    delivery_index_sql = " + ".join(
        f"(processed_at >= '{cutoff}')::INTEGER" for cutoff in DELIVERY_CUTOFFS
    )
    valid_clock_sql = "ts <= processed_at + INTERVAL 60 SECOND"
    aggregate_sql = f""", kept AS (SELECT *, {delivery_index_sql} AS part FROM result WHERE {valid_clock_sql}),
        cutoffs AS (
            SELECT part, max(max(ts)) OVER (ORDER BY part ROWS UNBOUNDED PRECEDING EXCLUDE GROUP)
                - INTERVAL 2 MINUTE AS cutoff
            FROM kept GROUP BY part)
        SELECT device_id, location_id, window_start, window_end, utc_day, count(*) AS sample_count,
            {", ".join(f"avg({name}) AS avg_{name}" for name in SIGNALS)}, max(aqi) AS max_aqi
        FROM kept JOIN cutoffs USING (part)
        WHERE cutoff IS NULL OR window_end > cutoff
        GROUP BY ALL"""
    job = partial(JOBS["stream_guarded_aggregates"], spark, sample_dir, str(tmp_path))
    with outage("aggregates", from_write=2):
        job()
    assert_same_rows(job(), run_sql(merged_dir, "windowed_readings", aggregate_sql))

    future_dated = run_sql(
        merged_dir,
        "valid_readings",
        f"SELECT * FROM result WHERE NOT {valid_clock_sql}",
    )
    quarantined_df = (
        Workspace(spark, "", str(tmp_path)).table(layouts.FUTURE_DATED_READINGS).read()
    )
    assert (
        values(quarantined_df, "device_id", "ts")
        == values(future_dated, "device_id", "ts")
        != []
    )


def test_multiple_checkpoint_dirs_preserve_all_metrics_and_samples(spark, tmp_path):
    for source, aqi in [("backfill", 10), ("live", 40), ("backfill", 70)]:
        data_dir = write_tables(
            tmp_path / source, sensor_messages=assign_ids([make_message(0, aqi=aqi)])
        )
        stream_ingest(
            spark, data_dir, str(tmp_path / "out"), progress_dir=f"{data_dir}/progress"
        )
    tables = IngestTables.of(Workspace(spark, "", str(tmp_path / "out")))
    metrics = values(tables.metrics.read(), "batch_id", "records_processed")
    assert metrics == [(0, 1), (1, 1), (2, 1)]
    windows = values(tables.aggregates.read(), "sample_count", "avg_aqi", "max_aqi")
    assert windows == [(3, 40.0, 70)] * 6


def test_windows_recover_from_crash_between_write_and_checkpoint_commit(
    spark, tmp_path
):
    first, second = assign_message_ids([make_message(0)], [make_message(1)])
    with outage("aggregates", after_writing=True):
        run_per_delivery(spark, tmp_path, stream_rolling_aggregates, [first])
    windows_df = run_per_delivery(spark, tmp_path, stream_rolling_aggregates, [second])
    assert values(windows_df, "sample_count") == [2] * 6


def test_window_row_is_upserted_when_new_readings_arrive(spark, tmp_path):
    deliveries = assign_message_ids(
        [make_message(0, aqi=10)], [make_message(1, aqi=30)]
    )
    windows_df = run_per_delivery(
        spark, tmp_path, stream_rolling_aggregates, deliveries
    )
    assert (
        values(windows_df, "sample_count", "avg_aqi", "max_aqi") == [(2, 20.0, 30)] * 6
    )


def test_query_failure_fails_job_and_stops_other_query(spark, tmp_path):
    class UnreachableTable:
        def upsert(self, df=None, label=""):
            raise ConnectionError("made-up outage")

        read = upsert

    data_dir = write_tables(
        tmp_path / "in", sensor_messages=assign_ids([make_message(0)])
    )
    workspace = Workspace(spark, data_dir, str(tmp_path / "out"))
    tables = replace(IngestTables.open(workspace.table), aggregates=UnreachableTable())
    unbounded_run = Run(workspace.progress_dir("ingest"), interval="1 second")
    queries = start_ingest(workspace.topic, tables, unbounded_run)
    with pytest.raises(StreamingQueryException, match="outage"):
        await_all(*queries)
    assert not any(query.isActive for query in queries)


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, tmp_path):
    history = FolderTable(spark, str(tmp_path / "history"), layouts.DEVICE_HISTORY)
    for ts in (0, 1):
        data_dir = write_tables(
            tmp_path / f"in{ts}", sensor_messages=assign_ids([make_message(ts)])
        )
        readings_df = Workspace(spark, data_dir).reading_stream()
        run = Run(str(tmp_path / f"progress{ts}"))
        await_all(run.start(readings_df, partial(store_device_history, history)))
    assert values(history.read(), "ts") == [timestamp_at(0), timestamp_at(1)]


def test_change_feed_skips_duplicate_timestamp_and_emits_newer_one(spark, tmp_path):
    deliveries = assign_message_ids(
        [make_message(0)],
        [make_message(0, arrives=1, **CRIT)],
        [make_message(2, **WARN)],
    )
    feed_df = run_per_delivery(
        spark, tmp_path, get_job_with_flush("stream_change_feed"), deliveries
    )
    assert values(feed_df, "ts", "alert_level") == [
        (timestamp_at(0), "NORMAL"),
        (timestamp_at(2), "WARNING"),
    ]


def test_late_reading_merges_two_sessions(spark, tmp_path):
    late_messages = [
        make_message(120, arrives=901, **WARN),
        make_message(0, arrives=901),
        make_message(-5, arrives=901),
    ]
    deliveries = assign_message_ids(
        [make_message(0), make_message(240), make_message(900)], late_messages
    )
    sessions_df = run_per_delivery(spark, tmp_path, stream_device_sessions, deliveries)
    assert values(
        sessions_df, "started_at", "ended_at", "reading_count", "alert_count"
    ) == [
        (timestamp_at(-5), timestamp_at(240), 5, 1),
        (timestamp_at(900), timestamp_at(900), 1, 0),
    ]


def test_multi_day_session_stays_one_row_after_out_of_order_updates(spark, tmp_path):
    hourly = [make_message(hour * 3600) for hour in range(240)]
    deliveries = assign_message_ids(
        hourly[100:150], hourly[:100], hourly[150:], [make_message(20 * 3600 + 1)]
    )
    job = partial(stream_device_sessions, gap_seconds=3600)
    sessions_df = run_per_delivery(spark, tmp_path, job, deliveries)
    expected_session = (timestamp_at(0), timestamp_at(239 * 3600), 241)
    assert values(sessions_df, "started_at", "ended_at", "reading_count") == [
        expected_session
    ]


@pytest.mark.parametrize("job", [stream_device_sessions, stream_unique_readings])
def test_batch_prunes_unrelated_day_partitions(spark, tmp_path, job):
    first, second = assign_message_ids(
        [make_message(-99 * 86400), make_message(0)], [make_message(0), make_message(1)]
    )
    run_per_delivery(spark, tmp_path, job, [first])
    (old_file,) = tmp_path.glob("out/*/*/utc_day=2025-08-03/*.parquet")
    old_file.write_text("made-up damage, which any reader of this day would fail on")
    files = run_per_delivery(spark, tmp_path, job, [second]).inputFiles()
    assert sum("utc_day=2025-11-10" in file for file in files) == 2


def test_resends_are_deduplicated_only_within_horizon(spark, tmp_path):
    deliveries = assign_message_ids(
        [make_message(0)],
        [make_message(0, arrives=30), make_message(500)],
        [make_message(501)],
        [make_message(0, arrives=502)],
    )
    job = partial(stream_unique_readings, resend_horizon="1 minute")
    deduplicated_df = run_per_delivery(spark, tmp_path, job, deliveries)
    assert values(deduplicated_df, "ts") == [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(500),
        timestamp_at(501),
    ]
