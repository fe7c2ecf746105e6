"""Streaming jobs give the same result regardless of batching, reruns or interruptions."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartlake.functions.tiers import TIER_LABELS
from chartlake.functions.times import build_batch_filters
from chartlake.operators.reports import count_by_tier
from chartlake.plans.live import streams
from chartlake.sources.feeds import (
    ARRIVAL_EVENTS,
    BRONZE_FILES,
    read_files,
    stream_feed,
)
from chartlake.sources.folders import Folder
from chartlake.stages.gold import gold_tier_state
from chartlake.stages.recovery import append_repaired, recover_quarantine
from chartlake.stages.routing import route_files, read_routing_log
from chartlake.streaming import alerts, files, lakehouse, matching, rows
from tests.support import (
    assert_matches_spec,
    data_files,
    deliver_incrementally,
    query,
    collect_sorted_rows,
    write_tables,
)

# Maps each streaming job to the tables it treats as static.
STREAMS = {
    streams.route_on_arrival: [],
    streams.stream_lakehouse: [],
    streams.stream_route_observations: [],
    streams.stream_drop_resends: [],
    streams.stream_match_encounters: [],
    streams.stream_patient_360: [],
    streams.stream_risk_segmentation: ["patients"],
    streams.stream_tier_alerts: [],
    streams.stream_daily_vitals: [],
}
CUTOFFS = [date(2023, 12, 25), date(2024, 7, 1)]


@pytest.fixture
def crashes(monkeypatch):
    """Inject one failure right after the first write of a stream's second micro-batch or a job's second batch."""
    original_move_to = Folder.move_to
    crashed_targets = []

    def move_then_crash(folder, target):
        original_move_to(folder, target)
        if (
            target.path.endswith(("-0000000001", "recovered/initial-2"))
            and not crashed_targets
        ):
            crashed_targets.append(target)
            raise OSError("made-up crash")

    monkeypatch.setattr(Folder, "move_to", move_then_crash)


def assert_completes_idempotently(job, run_job, data_dir, lake):
    assert_matches_spec(job, run_job(), data_dir)
    files_before = data_files(Path(lake.root.path))
    run_job()
    assert data_files(Path(lake.root.path)) == files_before


@pytest.mark.parametrize(
    "job", [streams.stream_drain_quarantine, streams.stream_recover_files]
)
def test_quarantine_drain_resumes_after_crash_and_is_idempotent(
    spark, odd, lake, crashes, job
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, odd, lake.root.path, cutoffs=CUTOFFS)
    assert_completes_idempotently(
        job, lambda: job(spark, odd, lake.root.path, cutoffs=CUTOFFS), odd, lake
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_feed(spark, str(tmp_path), "observations")


def test_backlog_is_routed_and_logged_in_size_limited_batches(
    spark, odd, lake, tmp_path
):
    *_, raw_dir = deliver_incrementally(odd, tmp_path / "raw", [date(2024, 1, 1)])
    feed = stream_feed(spark, raw_dir, "observations", max_bytes_per_batch=1)
    rows.route_rows(feed, lake, "observations").awaitTermination()
    count_exprs = (
        "count(*), count(*) FILTER (NOT quarantined), count(*) FILTER (quarantined)"
    )
    expected = query(
        odd,
        f"SELECT {count_exprs} FROM observation_rows GROUP BY landed_at >= '2024-01-01'",
    )
    assert sorted(
        collect_sorted_rows(lake.log("observations_batches").read().drop("batch"))
    ) == sorted(expected)


def test_null_like_source_file_names_are_preserved(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=[{"source_file": name} for name in ("", "NA")]
    )
    assert collect_sorted_rows(
        streams.stream_route_observations(spark, data_dir).select("source_file")
    ) == [("",), ("NA",)]


def test_running_stream_picks_up_new_files(spark, odd, lake, tmp_path):
    deliveries = deliver_incrementally(odd, tmp_path / "raw", CUTOFFS)
    feed = stream_feed(spark, next(deliveries), "encounters")
    stream = rows.deduplicate_feed(feed, lake, "encounters", every="100 milliseconds")
    try:
        stream.processAllAvailable()
        for _ in deliveries:
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_matches_spec(
        streams.stream_drop_resends,
        rows.get_deduplicated_store(lake, "encounters").read(),
        odd,
    )


def test_encounter_join_evicts_expired_state(spark, odd, lake):
    streams.stream_match_encounters(spark, odd, lake.root.path)
    state_timestamps = [
        row.landed_at for row in matching.matchable_rows(lake).read().collect()
    ]
    assert (
        0
        < len(state_timestamps)
        < 0.2
        * query(odd, "SELECT count(*) FROM entity_rows WHERE entity <> 'patients'")[0][
            0
        ]
    )
    assert min(state_timestamps) >= datetime(2024, 12, 20) - timedelta(days=14)


@pytest.mark.parametrize("ahead", ["observations", "encounters"])
def test_encounter_join_waits_for_lagging_feed(spark, odd, lake, tmp_path, ahead):
    for raw_dir in deliver_incrementally(
        odd, tmp_path / "raw", [date(2020, 1, 1), date(2024, 1, 1)], at_once=[ahead]
    ):
        matched_df = streams.stream_match_encounters(spark, raw_dir, lake.root.path)
    assert_matches_spec(streams.stream_match_encounters, matched_df, odd)


@pytest.mark.parametrize("ahead", [ARRIVAL_EVENTS, BRONZE_FILES])
def test_continuous_lakehouse_handles_files_and_arrival_events_in_either_order(
    spark, odd, lake, tmp_path, ahead
):
    deliveries = deliver_incrementally(odd, tmp_path / "raw", CUTOFFS, at_once=[ahead])
    raw_dir = next(deliveries)
    feeds = (
        stream_feed(spark, raw_dir, name) for name in (ARRIVAL_EVENTS, BRONZE_FILES)
    )
    stream = lakehouse.run_continuously(
        *feeds, lake, every="100 milliseconds", compact_after=1
    )
    try:
        stream.processAllAvailable()
        next(deliveries)
        stream.processAllAvailable()
    finally:
        stream.stop()
    routed_before_restart = read_routing_log(lake).count()
    next(deliveries)
    gold_df = streams.stream_lakehouse(spark, raw_dir, lake.root.path)
    assert_matches_spec(streams.stream_lakehouse, gold_df, odd)
    routing_log_df = read_routing_log(lake).select(
        "file_key", "status", "clean_rows", "quarantined_rows"
    )
    assert_matches_spec(streams.route_on_arrival, routing_log_df, odd)
    assert 0 < routed_before_restart < read_routing_log(lake).count()
    assert collect_sorted_rows(
        gold_tier_state(lake).tier_counts.read()
    ) == collect_sorted_rows(count_by_tier(gold_df))


def test_streaming_and_batch_recovery_share_quarantine_queue(spark, odd, lake):
    def drain(lake):
        files.drain_quarantine(lake).awaitTermination()

    steps_per_batch = [
        (append_repaired, drain),
        (recover_quarantine, drain),
        (drain, recover_quarantine),
    ]
    for index, ((batch, batch_filter), steps) in enumerate(
        zip(
            build_batch_filters("landed_at", CUTOFFS, "initial").items(),
            steps_per_batch,
        )
    ):
        route_files(read_files(spark, odd).where(batch_filter), lake, batch)
        for step in steps:
            step(lake)
        assert len(lake.archive("observations").batches()) == index + 1
    assert (
        lake.quarantine("observations").batches()
        == []
        != lake.quarantine("other").batches()
    )
    job = streams.stream_recover_files
    assert_matches_spec(job, job(spark, odd, lake.root.path, cutoffs=CUTOFFS), odd)


def test_ordered_stream_commits_backlog_in_multiple_steps(spark, odd, lake):
    observations, encounters = (
        stream_feed(spark, odd, entity, None)
        for entity in ("observations", "encounters")
    )
    alerts.alert_on_tier_change(
        observations, lake, max_rows_per_step=150
    ).awaitTermination()
    matching.match_encounters(
        observations, encounters, lake, max_rows_per_step=400
    ).awaitTermination()
    assert (
        len(alerts.get_alert_store(lake).batches())
        > 2
        < len(matching.get_matched_observations_store(lake).batches())
    )
    for job in (streams.stream_tier_alerts, streams.stream_match_encounters):
        assert_matches_spec(job, job(spark, odd, lake.root.path), odd)


def deliver_reading(spark, data_dir, day, value):
    """Append a synthetic observation and its encounter, both landing on the given day of March 2024."""
    landed_at_expr = f"TIMESTAMP_NTZ '2024-03-{day:02d} 00:00:00' AS landed_at"
    columns_by_entity = {
        "observations": f"'p' AS patient, 'e' AS encounter, '{value}' AS value",
        "encounters": "'e' AS id",
    }
    for entity, columns in columns_by_entity.items():
        spark.sql(f"SELECT {columns}, {landed_at_expr}").write.parquet(
            f"{data_dir}/{entity}.parquet", mode="append"
        )


def test_alerts_are_persisted_immediately_with_at_most_one_per_landing_time(
    spark, lake, tmp_path
):
    high, elevated, day_1, day_2 = (
        *TIER_LABELS[:2],
        datetime(2024, 3, 1),
        datetime(2024, 3, 2),
    )
    final_day_1_alert = ("p", day_1, None, elevated, 21.0, 2)
    steps = [
        (1, 40, [("p", day_1, None, high, 40.0, 1)]),
        (1, 2, [final_day_1_alert]),
        (2, 48, [final_day_1_alert, ("p", day_2, elevated, high, 30.0, 3)]),
        (2, -6, [final_day_1_alert]),
    ]
    for day, value, expected in steps:
        deliver_reading(spark, tmp_path, day, value)
        alerts_df = streams.stream_tier_alerts(spark, str(tmp_path), lake.root.path)
        assert (
            collect_sorted_rows(alerts_df)
            == collect_sorted_rows(alerts.get_alert_store(lake).read())
            == expected
        )


def test_encounter_join_appends_state_and_deletes_compacted_files(
    spark, lake, tmp_path
):
    for day in (1, 2, 20, 21):
        deliver_reading(spark, tmp_path, day, 1)
        matched_df = streams.stream_match_encounters(
            spark, str(tmp_path), lake.root.path
        )
    state = matching.matchable_rows(lake)
    assert matched_df.count() == 8 and {
        row.landed_at.day for row in state.read().collect()
    } == {20, 21}
    assert (
        len(state.loads()) == 4
        and len({path.parent for path in data_files(Path(state.folder.path))}) == 2
    )


@pytest.mark.parametrize(
    "job", [streams.stream_tier_alerts, streams.stream_match_encounters]
)
def test_ordered_stream_rejects_out_of_order_rows(spark, lake, tmp_path, job):
    deliver_reading(spark, tmp_path, 20, 1)
    job(spark, str(tmp_path), lake.root.path)
    deliver_reading(spark, tmp_path, 1, 1)
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        job(spark, str(tmp_path), lake.root.path)
