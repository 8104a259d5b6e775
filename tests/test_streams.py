"""Tests for streaming jobs with late data, duplicates and crashes, using synthetic feeds.

The job stops after each input batch, so the tests also cover recovery from a checkpoint.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path
from shutil import copytree, ignore_patterns
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fibregrade.jobs.events import events
from fibregrade.plans.outreach import SERVED_SCORECARDS_SQL, served_scorecards
from fibregrade.plans.streams import WEAK_ALERT_STREAM_SQL
from fibregrade.sources import files, scratch
from fibregrade.sources.feeds import read_feed
from fibregrade.sources.warehouse import Warehouse
from fibregrade.streaming import (
    alerts,
    breaches,
    evidence,
    intake,
    liveness,
    ping_windows,
    snapshot,
    views,
    visits,
)
from fibregrade.streaming.runner import publish_batches, replay
from tests.support import (
    TODAY,
    arrow_table,
    assert_same_rows,
    at,
    day,
    query,
    collect_sorted,
    task_metrics,
)


class StreamHarness:
    """Writes rows to a streaming job's input directories and runs it until they are processed."""

    def __init__(self, spark, base_dir: Path, monkeypatch) -> None:
        self.spark = spark
        self.folder = base_dir
        self.monkeypatch = monkeypatch

    def deliver(self, start_query, crash: bool = False, **rows_by_feed) -> str:
        """Write the rows, run the query to completion and return the successful run's ID.

        With `crash`, a first attempt fails after publishing but before Spark commits the batch.
        """
        for name, rows in rows_by_feed.items():
            input_dir = self.folder / name
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        streams = [
            read_feed(self.spark, str(self.folder / name), name)
            for name in rows_by_feed
        ]
        if crash:
            with self.monkeypatch.context() as patch:
                patch.setattr(
                    files, "create_text", partial(_call_then_fail, files.create_text)
                )
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start_query(*streams).awaitTermination()
        streaming_query = start_query(*streams)
        streaming_query.awaitTermination()
        return streaming_query.runId


def _call_then_fail(function, *arguments) -> None:
    function(*arguments)
    raise InterruptedError


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch).deliver


def ping(event_time: str, level, loaded: str | None = None, device_id="da"):
    return {
        "partner_id": 1,
        "device_id": device_id,
        "date_ist": at(event_time).date(),
        "hour_ist": at(event_time).hour,
        "optical_avg": level,
        "loaded_at": at(loaded or event_time),
    }


def page_open(open_id: int, opened_at: str | None):
    return {"open_id": open_id, "ts": opened_at and at(opened_at), "url": "/?id=p00001"}


def test_serving_streams_each_source_file_once_without_copying(
    spark, sources, tmp_path, monkeypatch
):
    feeds = ("telemetry.parquet", "device_pings.parquet")
    source_dir = tmp_path / "sources"
    copytree(sources["awkward"], source_dir, ignore=ignore_patterns(*feeds))
    for feed in feeds:
        (source_dir / feed).mkdir()
        rows = pq.read_table(Path(sources["awkward"], feed))
        for n, name in enumerate(["a (1)", "b+%", "c", "d"]):
            part_file = source_dir / feed / f"{name}.parquet"
            pq.write_table(rows.take(list(range(n, len(rows), 4))), part_file)
            mtime = 1_700_000_000 - n * 100_000_000
            os.utime(part_file, (mtime, mtime))

    batch_sizes = []
    add_device_days = snapshot.add_device_days

    def add_device_days_spy(draft, device_days_df) -> None:
        batch_sizes.append(device_days_df.count())
        add_device_days(draft, device_days_df)

    monkeypatch.setattr(snapshot, "add_device_days", add_device_days_spy)
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    served_rows = collect_sorted(served_scorecards(spark, str(source_dir)))
    assert_same_rows(served_rows, query(sources["awkward"], SERVED_SCORECARDS_SQL))
    assert len(batch_sizes) == 2 and min(batch_sizes) > 0.8 * max(batch_sizes)
    assert not list((tmp_path / "scratch").glob("*inbox*"))


def test_files_with_glob_characters_in_name_are_replayed_once(spark, tmp_path, output):
    names = ["a{1,2}", "b[0]", "c", "d"]
    (tmp_path / "telemetry.parquet").mkdir()
    for name in names:
        rows = arrow_table("telemetry", [{"csp_id": name}])
        pq.write_table(rows, tmp_path / "telemetry.parquet" / f"{name}.parquet")

    def start_job(feed):
        return publish_batches(
            feed, output, "all", lambda draft, batch: draft.append("all", batch)
        )

    replay(
        Warehouse(spark, str(tmp_path)),
        ["telemetry"],
        start_job,
        deliveries=2,
        any_order=True,
    )
    assert collect_sorted(output.read("all"), "csp_id") == [(name,) for name in names]


def test_windows_deduplicate_pings_and_enforce_lateness_limit(spark, output, deliver):
    job = partial(ping_windows.start, output=output)
    deliver(
        job,
        device_pings=[ping("2024-01-10 05:00", -20.0), ping("2024-01-13 05:00", -20.0)],
    )
    late_pings = [
        ping("2024-01-10 05:00", -20.0, loaded="2024-01-13 05:00"),
        ping("2024-01-10 05:00", -30.0, loaded="2024-01-13 05:00"),
        ping("2024-01-10 05:00", -99.0, loaded="2024-01-13 05:01"),
        ping("2024-01-14 05:00", -99.0, loaded="2024-01-13 05:01"),
        ping("2024-01-13 05:00", None),
    ]
    deliver(job, device_pings=late_pings[:1])
    deliver(job, crash=True, device_pings=late_pings[1:])
    windows = collect_sorted(ping_windows.windows(output.current()))
    starts = [
        "2024-01-09 06:00",
        "2024-01-09 12:00",
        "2024-01-09 18:00",
        "2024-01-10 00:00",
    ]
    assert windows[:4] == [(1, at(start), 2, 1, -25.0) for start in starts]
    assert len(windows) == 8

    deliver(partial(intake.start_quarantine, output=output), device_pings=[])
    quarantined_df = spark.read.parquet(intake.quarantine_path(output))
    assert collect_sorted(quarantined_df, "reason") == [
        ("bad_time",),
        ("incomplete",),
        ("too_late",),
    ]


def test_late_or_null_ping_does_not_overwrite_latest_reading(output, deliver):
    job = partial(liveness.start, output=output)
    deliver(job, crash=True, device_pings=[ping("2024-01-26 09:00", -21.0)])
    null_pings = [ping("2024-01-30", None, device_id=device) for device in ("da", "db")]
    deliver(job, device_pings=[ping("2024-01-20", -30.0), *null_pings])
    assert collect_sorted(liveness.device_status(output.current(), TODAY)) == [
        ("da", 1, day("2024-01-26"), -21.0, "silent"),
        ("db", None, None, None, "no_signal"),
    ]


def test_late_ping_updates_alert_and_streaks_span_state_horizon(output, deliver):
    job = partial(alerts.start, output=output, releases_per_move=1)
    deliver(
        job, device_pings=[ping(f"2024-01-03 0{hour}:00", -30.0) for hour in (1, 3, 4)]
    )
    assert collect_sorted(alerts.alerts(output.current())) == [
        ("da", at("2024-01-03 04:00"), -30.0, None)
    ]

    healthy_ping = ping("2024-01-03 02:00", -25.0, loaded="2024-01-04")
    deliver(
        job,
        crash=True,
        device_pings=[healthy_ping, ping("2024-01-10", -20.0, device_id="db")],
    )
    assert collect_sorted(alerts.alerts(output.current())) == []

    recovery_pings = [ping("2024-01-12", -20.0), ping("2024-01-20", -20.0)]
    deliver(job, device_pings=[ping("2024-01-11", -31.0), *recovery_pings])
    latest_ping = ping("2024-01-30", -20.0, device_id="db")
    deliver(job, device_pings=[ping("2024-01-21", -20.0), latest_ping])
    assert collect_sorted(alerts.alerts(output.current())) == [
        ("da", at("2024-01-11"), -31.0, at("2024-01-21"))
    ]

    deliver(job, device_pings=[ping("2024-01-03 02:00", -40.0)])
    assert collect_sorted(alerts.alerts(output.current())) == [
        ("da", at("2024-01-03 03:00"), -30.0, at("2024-01-21"))
    ]


def reference_windows(pings: list[dict]) -> list[tuple]:
    levels_by_window = defaultdict(list)
    for _, ts, level in {
        (p["device_id"], p["loaded_at"], p["optical_avg"]) for p in pings
    }:
        for offset_hours in (0, 6, 12, 18):
            levels_by_window[ts - timedelta(hours=ts.hour % 6 + offset_hours)].append(
                level
            )
    return [
        (1, start, len(levels), sum(level >= -25 for level in levels), fmean(levels))
        for start, levels in levels_by_window.items()
    ]


def reference_alerts(pings: list[dict]) -> list[tuple]:
    min_levels_by_device = defaultdict(dict)
    for row in sorted(pings, key=lambda row: -row["optical_avg"]):
        min_levels_by_device[row["device_id"]][row["loaded_at"]] = row["optical_avg"]
    alert_rows = []
    for device_id, levels in min_levels_by_device.items():
        is_alerting, streak = False, 0
        for ts, level in sorted(levels.items()):
            streak = streak + 1 if (level < -25) != is_alerting else 0
            if streak == 3:
                alert = (
                    (*alert_rows.pop()[:3], ts)
                    if is_alerting
                    else (device_id, ts, level, None)
                )
                alert_rows.append(alert)
                is_alerting, streak = not is_alerting, 0
    return alert_rows


def test_windows_and_alerts_handle_out_of_order_and_pre_epoch_pings(output, deliver):
    rng = random.Random(0)
    batches = [
        [
            ping(
                str(at(start) + timedelta(hours=rng.randrange(100))),
                level,
                device_id=device_id,
            )
            for device_id in ("da", "db", "dc")
            for level in rng.choices([-30.0, -25.0], k=25)
        ]
        for start in ("2024-01-20", "2024-01-17", "2024-01-03", "1969-12-29")
    ]
    for rows in batches:
        deliver(partial(ping_windows.start, output=output), device_pings=rows)
        deliver(
            partial(alerts.start, output=output, releases_per_move=1), device_pings=[]
        )
    pings = [row for rows in batches for row in rows]
    assert_same_rows(
        collect_sorted(ping_windows.windows(output.current())), reference_windows(pings)
    )
    assert_same_rows(
        collect_sorted(alerts.alerts(output.current())), reference_alerts(pings)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_alerts_limit_shuffle_records_read_per_task(
    spark, output, deliver, monkeypatch, broadcast_bytes
):
    def make_ping(device: int, hour: int) -> dict:
        ts = at("2024-01-03") + timedelta(hours=hour)
        return ping(
            str(ts), -30.0 if (device + hour) % 80 < 40 else -20.0, None, f"d{device}"
        )

    monkeypatch.setattr(alerts, "LEVELS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(
        alerts, "BROADCAST_DEVICE_BYTES", broadcast_bytes, raising=False
    )
    first_batch = [
        make_ping(device, hour) for device in range(100) for hour in range(80)
    ]
    second_batch = [
        make_ping(device, hour) for device in range(100) for hour in range(80, 120)
    ]
    resent_batch = [
        {**make_ping(device, 1), "optical_avg": -40.0} for device in range(0, 100, 2)
    ]
    for rows in (first_batch, second_batch, resent_batch):
        run_id = deliver(
            partial(alerts.start, output=output, releases_per_move=2), device_pings=rows
        )
        records_read = [
            task.shuffleReadMetrics().recordsRead()
            for task in task_metrics(spark, run_id)
        ]
        assert max(records_read) <= 2_500
    expected = reference_alerts(first_batch + second_batch + resent_batch)
    assert_same_rows(collect_sorted(alerts.alerts(output.current())), expected)


def test_backlog_is_split_into_batches_that_append_only_their_devices(
    spark, tmp_path, output
):
    (tmp_path / "inbox").mkdir()
    for device_id in ("da", "db"):
        rows = arrow_table(
            "device_pings", [ping("2024-01-30", -20.0, device_id=device_id)]
        )
        pq.write_table(rows, tmp_path / "inbox" / f"{device_id}.parquet")
    feed = read_feed(spark, str(tmp_path / "inbox"), "device_pings", batch_bytes=1)
    liveness.start(feed, output).awaitTermination()
    paths = output.current().paths(liveness.DEVICES_TABLE)
    assert [pq.read_table(path).num_rows for path in paths] == [1, 1]


def test_alerts_match_reference_sql_when_batch_span_is_close_to_delay(
    spark, sources, output
):
    warehouse = Warehouse(spark, sources["awkward"])
    job = partial(alerts.start, output=output, releases_per_move=2)
    replay(warehouse, ["device_pings"], job, deliveries=12)
    expected = query(sources["awkward"], WEAK_ALERT_STREAM_SQL)
    assert collect_sorted(alerts.alerts(output.current())) == sorted(expected)


def test_breaches_are_raised_as_clock_advances_and_retracted_by_corrections(
    output, deliver
):
    def make_version(complaint_id: int, synced_at: str, **columns) -> dict:
        times = {"opened_at": at("2024-01-10 08:00"), "synced_at": at(synced_at)}
        return {"complaint_id": complaint_id, **times, **columns}

    def collect_breaches() -> list[tuple]:
        breaches_df = breaches.breaches(output.current())
        return collect_sorted(breaches_df, "complaint_id", "status", "minutes_over")

    job = partial(breaches.start, output=output)
    deliver(
        job,
        complaints=[
            make_version(number, "2024-01-10 12:00") for number in (1, 2, 3, 4)
        ],
    )
    assert collect_breaches() == []
    breaches.advance_clock(output, at("2024-01-10 12:01:59"))
    assert collect_breaches() == [(number, "still_open", 1) for number in (1, 2, 3, 4)]

    corrections = [
        make_version(1, "2024-01-10 14:00", resolved_at=at("2024-01-10 12:00")),
        make_version(2, "2024-01-10 14:00", resolved_at=at("2024-01-10 12:30")),
        make_version(3, "2024-01-10 14:00", is_active=False),
        make_version(3, "2024-01-10 09:00"),
    ]
    deliver(job, crash=True, complaints=corrections)
    assert collect_breaches() == [(2, "resolved_late", 30), (4, "still_open", 120)]


def test_late_page_open_merges_visits_across_week_boundary(output, deliver):
    job = partial(visits.start, output=output)
    deliver(
        job,
        page_opens=[page_open(1, "2024-01-14 23:20"), page_open(2, "2024-01-15 00:20")],
    )
    assert visits.visits(output.current()).count() == 2

    ignored_opens = [page_open(1, "2024-01-14 23:20"), page_open(4, None)]
    deliver(
        job, crash=True, page_opens=[page_open(3, "2024-01-14 23:50"), *ignored_opens]
    )
    deliver(
        job,
        page_opens=[
            page_open(5, "2024-01-15 00:50"),
            page_open(6, "2024-01-15 01:20:01"),
        ],
    )
    assert collect_sorted(
        visits.visits(output.current()), "started_at", "ended_at", "opens"
    ) == [
        (at("2024-01-14 23:20"), at("2024-01-15 00:50"), 4),
        (at("2024-01-15 01:20:01"), at("2024-01-15 01:20:01"), 1),
    ]


def test_evidence_join_emits_each_match_once_regardless_of_arrival_order(
    table, output, deliver
):
    def make_complaint(complaint_id: int) -> dict:
        opened_at = at("2024-01-08 10:00")
        return {
            "complaint_id": complaint_id,
            "connection_id": 1,
            "opened_at": opened_at,
        }

    connections_df = table("connections", {"connection_id": 1, "device_id": "da"})
    job = partial(evidence.start, connections=connections_df, output=output)
    times = [
        "2024-01-07 09:00",
        "2024-01-07 10:00",
        "2024-01-08 10:00",
        "2024-01-08 11:00",
    ]
    pings = [ping(time, -30.0) for time in times]
    deliver(job, complaints=[make_complaint(1)], device_pings=[])
    deliver(
        job, crash=True, complaints=[], device_pings=[*pings, ping("2024-01-30", -30.0)]
    )
    deliver(job, complaints=[make_complaint(1), make_complaint(2)], device_pings=pings)
    assert collect_sorted(evidence.matches(output.current())) == [
        (complaint_id, "da", at(time)) for complaint_id in (1, 2) for time in times[1:3]
    ]


def test_redelivered_page_open_emits_no_duplicate_event(spark, output, deliver):
    event_names_df = spark.createDataFrame(
        [("p00001", "scorecard", "View_A_red", "View_B_green")],
        "csp_id string, page string, on_optical string, on_service string",
    )
    job = partial(views.start, names=event_names_df, output=output)
    deliver(job, page_opens=[page_open(1, "2024-01-30")])
    second_batch = [
        page_open(1, "2024-01-30"),
        page_open(2, "2020-01-01"),
        page_open(3, None),
    ]
    deliver(job, crash=True, page_opens=second_batch)
    assert collect_sorted(events(output.current()), "open_id") == [(1,), (2,), (3,)]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_new_rows(
    output, deliver
):
    output.publish_once(visits.VISITS, lambda draft: None, sequence=5)
    with pytest.raises(StreamingQueryException, match="checkpoint of visits is behind"):
        deliver(
            partial(visits.start, output=output),
            page_opens=[page_open(1, "2024-01-30")],
        )
