"""Test batch jobs with reruns, out-of-order batches, invalid input and failures on synthetic data."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fibregrade.jobs import backfill, events, load, pings
from fibregrade.jobs.ledgers import (
    COMPLAINT_LEDGER,
    Layout,
    complaint_ledger,
    daily_totals,
    merge_complaints,
    merge_telemetry,
)
from fibregrade.plans.history import INPUTS_BACKFILL_SQL
from fibregrade.plans.loads import COMPLAINT_LEDGER_MERGE_SQL, TELEMETRY_DAILY_MERGE_SQL
from fibregrade.rules import Rules
from fibregrade.sources import files, outputs
from fibregrade.sources.feeds import split_into_batches
from fibregrade.sources.reports import ReportError, run_report
from fibregrade.sources.warehouse import SchemaError, Warehouse
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    day,
    query,
    collect_sorted,
    settings,
    count_shuffled_rows,
    write_sources,
)

BATCH_BOUNDARIES = [day("2023-12-20"), day("2024-01-16")]


def ping(date="2024-01-10", level=-20.0, **overrides):
    key = {"partner_id": 1, "device_id": "da", "date_ist": day(date), "hour_ist": 3}
    return {**key, "optical_avg": level, **overrides}


@pytest.fixture
def stop_before_release(monkeypatch):
    """Inject a one-time failure after a release's data is written but before it is published."""
    create_text = files.create_text

    def inject_failure(release_number: int) -> None:
        def failing_create_text(spark, path, text):
            if Path(path).name == f"{release_number:010d}.json":
                monkeypatch.setattr(files, "create_text", create_text)
                raise InterruptedError
            create_text(spark, path, text)

        monkeypatch.setattr(files, "create_text", failing_create_text)

    return inject_failure


@pytest.mark.parametrize(
    ("flawed", "message"),
    [
        (
            arrow_table("device_addresses", []).drop_columns("added_time"),
            "added_time is missing",
        ),
        (pa.table({"device_id": [1]}), "device_id is bigint, not string"),
    ],
)
def test_schema_mismatch_fails_load_before_any_write(
    spark, tmp_path, output, flawed, message
):
    source_dir = write_sources(tmp_path / "sources")
    pq.write_table(flawed, f"{source_dir}/device_addresses.parquet")
    with pytest.raises(SchemaError, match=message):
        load.load_sources(Warehouse(spark, source_dir), output)
    assert not Path(output.path).exists()


def test_load_quarantines_with_reason_and_overwrites_on_rerun(spark, tmp_path, output):
    accounts = [
        *[{"csp_id": " p1", "partner_id": 1}] * 2,
        {"csp_id": "", "partner_id": 2},
        {"csp_id": "p3"},
        {"csp_id": "", "is_active": None},
    ]
    warehouse = Warehouse(spark, write_sources(tmp_path / "sources", accounts=accounts))
    for _ in range(2):
        load.load_sources(warehouse, output)
    assert collect_sorted(output.read("accounts"), "csp_id") == [(" p1",), (" p1",)]
    assert collect_sorted(
        output.read(load.quarantine_table_name("accounts")), "csp_id", "reason"
    ) == [
        ("", "missing_csp_id"),
        ("p3", "missing_partner_id"),
    ]


def test_late_ping_updates_only_its_partition_and_replay_is_noop(table, output):
    first_df = table(
        "device_pings", ping(loaded_at=at("2024-01-10 04:00")), ping("2024-01-11")
    )
    late_df = table(
        "device_pings", ping(level=-30.0), ping(hour_ist=24), ping(level=None)
    )
    assert pings.ingest_delivery(output, "first", first_df)
    unaffected_paths = output.current().paths(pings.READINGS, {"2024-01-11"})
    assert pings.ingest_delivery(output, "late", late_df)
    release = output.current()

    assert not pings.ingest_delivery(output, "first", first_df)
    assert output.current() == release
    assert release.paths(pings.READINGS, {"2024-01-11"}) == unaffected_paths
    assert collect_sorted(release.read(pings.QUARANTINE), "reason") == [
        ("bad_time",),
        ("no_reading",),
    ]
    assert collect_sorted(pings.build_ingestion_report(release)) == [
        (day("2024-01-10"), 4, 0, 1, 1, 1, 1, -30.0),
        (day("2024-01-11"), 1, 0, 0, 0, 0, 1, -20.0),
    ]


def test_device_days_upsert_applies_retried_batch_exactly_once(
    table, output, stop_before_release
):
    pings.upsert_device_days(
        output, "first", table("device_pings", ping(), ping("2024-01-11"))
    )
    unaffected_paths = output.current().paths(pings.DEVICE_DAYS, {"2024-01-11"})
    late_df = table("device_pings", ping(level=-30.0), ping(level=None))
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        pings.upsert_device_days(output, "late", late_df)
    assert [pings.upsert_device_days(output, "late", late_df) for _ in range(2)] == [
        True,
        False,
    ]

    assert output.current().paths(pings.DEVICE_DAYS, {"2024-01-11"}) == unaffected_paths
    assert collect_sorted(pings.device_days(output.current()))[0][3:] == (
        3,
        2,
        1,
        -25.0,
        -30.0,
    )


@pytest.mark.parametrize(
    ("feed", "merge", "read", "statement"),
    [
        ("complaints", merge_complaints, complaint_ledger, COMPLAINT_LEDGER_MERGE_SQL),
        ("telemetry", merge_telemetry, daily_totals, TELEMETRY_DAILY_MERGE_SQL),
    ],
    ids=["complaints", "telemetry"],
)
def test_merges_handle_out_of_order_replayed_and_interrupted_batches(
    spark,
    sources,
    output,
    stop_before_release,
    monkeypatch,
    feed,
    merge,
    read,
    statement,
):
    oldest, middle, newest = split_into_batches(
        Warehouse(spark, sources["awkward"]), feed, BATCH_BOUNDARIES
    )
    merge(output, newest)
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        merge(output, oldest)
    merge(output, oldest)
    monkeypatch.setattr(outputs, "BROADCAST_KEY_BYTES", 0)
    for non_broadcast_batch in (middle, oldest):
        merge(output, non_broadcast_batch)
    assert_same_rows(
        collect_sorted(read(output.current())), query(sources["awkward"], statement)
    )


def test_small_merge_rewrites_few_rows_and_does_not_shuffle_ledger(
    spark, sources, table, output
):
    merge_complaints(output, Warehouse(spark, sources["large_sample"])["complaints"])
    initial_paths = output.current().paths(COMPLAINT_LEDGER)
    initial_count = output.read(COMPLAINT_LEDGER).count()
    latest = (
        output.read(COMPLAINT_LEDGER).orderBy("complaint_id", ascending=False).take(10)
    )
    updates = [
        {"complaint_id": row.complaint_id, "synced_at": at("2030-01-01")}
        for row in latest
    ]

    updates_df = table("complaints", *updates)
    assert (
        count_shuffled_rows(spark, lambda: merge_complaints(output, updates_df)) < 100
    )
    rewritten_paths = set(output.current().paths(COMPLAINT_LEDGER)) - set(initial_paths)
    assert (
        10
        <= sum(pq.read_table(path).num_rows for path in rewritten_paths)
        < initial_count / 8
    )
    ledger_df = output.read(COMPLAINT_LEDGER)
    assert (ledger_df.count(), ledger_df.filter("year(synced_at) = 2030").count()) == (
        initial_count,
        10,
    )


def test_late_pings_do_not_shuffle_existing_partition_rows(
    spark, sources, table, output
):
    def ingest(delivery_id: str, df) -> None:
        pings.ingest_delivery(output, delivery_id, df)
        pings.upsert_device_days(output, delivery_id, df)

    pings_df = Warehouse(spark, sources["large_sample"])["device_pings"]
    ingest("day", pings_df.filter("date_ist = '2024-01-10'"))
    initial_count = output.read(pings.READINGS).count()
    late_df = table("device_pings", *[ping(hour_ist=hour) for hour in range(10)])
    assert count_shuffled_rows(spark, lambda: ingest("late", late_df)) < 200
    assert output.read(pings.READINGS).count() == initial_count + 10 > 30_000


def test_ledger_bucket_layout_is_fixed_at_creation(table, output):
    merge_complaints(output, table("complaints", {"complaint_id": 25}), Layout(10, 4))
    merge_complaints(output, table("complaints", {"complaint_id": -1}))
    assert output.current().partitions(COMPLAINT_LEDGER) == {"2", "3"}
    with pytest.raises(ValueError, match="needs a new output"):
        merge_complaints(output, table("complaints"), Layout(20, 4))


def test_rollup_date_change_removes_stale_daily_total(table, output):
    def make_rollup(date: str, numerator: int | None):
        counts = {"optical_numerator": numerator, "optical_denominator": 5}
        time_fields = {"signal_date": day(date), "synced_at": at(date)}
        return table(
            "telemetry", {"rollup_id": 7, "csp_id": "p1", **counts, **time_fields}
        )

    merge_telemetry(output, make_rollup("2023-12-31", 0))
    merge_telemetry(output, make_rollup("2024-01-01", None))
    assert collect_sorted(daily_totals(output.current())) == [
        ("p1", day("2024-01-01"), 1, None, 5)
    ]


def test_interrupted_backfill_resumes_from_last_release(
    spark, sources, output, stop_before_release
):
    warehouse = Warehouse(spark, sources["awkward"])
    period = (day("2023-12-16"), day("2024-01-15"))
    stop_before_release(2)
    with pytest.raises(InterruptedError):
        backfill.backfill(warehouse, output, *period, dates_per_pass=20)
    committed_paths = output.current().paths(backfill.INPUTS)
    assert len(committed_paths) == 20

    backfill.backfill(warehouse, output, *period)
    assert output.current().paths(backfill.INPUTS)[:20] == committed_paths
    expected = query(sources["awkward"], INPUTS_BACKFILL_SQL)
    assert_same_rows(collect_sorted(output.read(backfill.INPUTS)), expected)
    with pytest.raises(ValueError, match="other rules"):
        backfill.backfill(warehouse, output, *period, Rules(track_split_pct=99))


def test_emit_events_rerun_adds_only_new_opens(spark, table, output):
    event_names_df = spark.createDataFrame(
        [("p00001", "scorecard", "View_A_red", "View_B_green")],
        "csp_id string, page string, on_optical string, on_service string",
    )
    opens = [{"url": "/service-sla/?id=p00001"}, {"url": "/?id=p00001"}]
    for count in (1, 2, 2):
        events.emit_events(output, table("page_opens", *opens[:count]), event_names_df)
    events_df = events.events(output.current())
    assert collect_sorted(events_df, "open_id", "event_name") == [
        (0, "View_B_green"),
        (1, "View_A_red"),
    ]


def test_report_parameters_prevent_sql_injection(spark, sources, tmp_path):
    report_path = tmp_path / "classes.sql"
    text = "SELECT count(*) AS `गिनती` FROM complaints WHERE primary_class = :c"
    report_path.write_text(text, encoding="utf-8")
    # Simulate a SQL injection attempt.
    result = run_report(
        Warehouse(spark, sources["awkward"]), report_path, {"c": "x' OR '1'='1"}
    )
    assert result.first().asDict() == {"गिनती": 0}


def test_report_preserves_row_order_duplicate_column_names_and_intervals(
    spark, sources, tmp_path
):
    report_path = tmp_path / "ordered.sql"
    report_path.write_text(
        "SELECT id, -id AS id, make_interval(0, 1) FROM range(5000) ORDER BY 2"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = run_report(Warehouse(spark, sources["empty"]), report_path)
    assert result.columns[:2] == ["id", "id"] and result.rdd.getNumPartitions() > 1
    formatted_df = result.toDF("n", "negated", "span").selectExpr("n", "string(span)")
    assert list(map(tuple, formatted_df.collect())) == [
        (n, "1 months") for n in reversed(range(5000))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "SELEKT",
        "SELECT nothing FROM accounts",
        "SELECT partner_id / 0 AS n FROM accounts",
    ],
)
def test_report_error_includes_file_name(spark, sources, tmp_path, text):
    report_path = tmp_path / "monthly.sql"
    report_path.write_text(text)
    with pytest.raises(ReportError, match="monthly.sql"):
        run_report(Warehouse(spark, sources["awkward"]), report_path)
