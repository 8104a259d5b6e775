"""Test that the CLI passes its path and date arguments to the jobs."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from fibregrade.cli import STREAMS, main
from fibregrade.jobs import pings
from fibregrade.jobs.audiences import RECIPIENTS, UNREACHABLE
from fibregrade.jobs.backfill import INPUTS
from fibregrade.jobs.settle import PAYOUTS
from tests.support import query, collect_sorted


@pytest.fixture
def run_job(spark, sources, output):
    return lambda *args: main(
        [*args, "--sources", sources["awkward"], "--output", output.path]
    )


def test_list_prints_available_plans(capsys):
    main(["list"])
    assert "weak_devices" in capsys.readouterr().out


def test_audiences_use_business_date_and_quarantine_invalid_ids(run_job, output):
    run_job("audiences", "--business-date", "2024-01-30")
    assert output.read(RECIPIENTS).count() > 0 < output.read(UNREACHABLE).count()
    run_job("audiences", "--business-date", "2025-06-01")
    assert output.read(RECIPIENTS).isEmpty()


def test_run_requires_date_parameters_and_saves_sorted_by_provider(sources, tmp_path):
    args = [
        "run",
        "scorecard",
        "--sources",
        sources["awkward"],
        "--save",
        str(tmp_path / "saved"),
    ]
    with pytest.raises(SystemExit, match="needs --set as_of="):
        main(args)
    main([*args, "--set", "as_of=2024-01-30"])
    provider_ids = pq.read_table(tmp_path / "saved")["csp_id"].to_pylist()
    assert len(provider_ids) > 5 and provider_ids == sorted(provider_ids)


def test_settle_and_backfill_apply_date_and_rule_arguments(spark, run_job, output):
    run_job("settle", "--cycle-end", "2023-12-15")
    run_job("settle", "--cycle-end", "2023-12-15", "--rule", "bonus=500")
    run_job("backfill", "--first", "2023-12-31", "--last", "2024-01-01")
    assert output.current().partitions(PAYOUTS) == {"2023-12-15"}
    assert max(collect_sorted(output.read(PAYOUTS), "amount")) == (500,)
    parquet_df = spark.read.parquet(f"{output.path}/{PAYOUTS}")
    assert collect_sorted(parquet_df, "csp_id", "amount") == collect_sorted(
        output.read(PAYOUTS), "csp_id", "amount"
    )
    assert output.current().partitions(INPUTS) == {"2023-12-31", "2024-01-01"}


@pytest.mark.parametrize(
    ("words", "message"),
    [("2023-12-31", "15th"), ("2023-12-15 --rule bonus=much", "does not fit")],
)
def test_invalid_cycle_end_or_rule_raises_usage_error(run_job, capsys, words, message):
    with pytest.raises(SystemExit):
        run_job("settle", "--cycle-end", *words.split())
    assert message in capsys.readouterr().err


def test_deliver_is_idempotent_for_same_path(spark, sources, output):
    delivery_path = f"{sources['awkward']}/device_pings.parquet"
    for _ in range(2):
        main(["deliver", "device_pings", delivery_path, "--output", output.path])
    rows_read_df = (
        pings.build_ingestion_report(output.current()).groupBy().sum("rows_read")
    )
    assert collect_sorted(rows_read_df) == query(
        sources["awkward"], "SELECT count(*) FROM device_pings"
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_starts_and_commits_first_batch(run_job, sources, tmp_path, job):
    for feed in STREAMS[job][1:]:
        (tmp_path / feed).mkdir()
        shutil.copy(f"{sources['empty']}/{feed}.parquet", tmp_path / feed)
    run_job("stream", job, "--inbox", str(tmp_path))
    assert list(tmp_path.glob("output/_checkpoints/*/commits/0"))


def test_plans_and_sql_reports_accept_typed_parameters(
    spark, sources, tmp_path, capsys
):
    output_path = str(tmp_path / "saved")
    date_args = ["--set", "first=2024-01-02", "--set", "last=2024-01-03"]
    main(
        [
            "run",
            "ticket_backlog",
            "--sources",
            sources["awkward"],
            *date_args,
            "--save",
            output_path,
        ]
    )
    assert (
        spark.read.parquet(output_path).select("backlog_date").distinct().count() == 2
    )

    sql_path = tmp_path / "report.sql"
    sql_path.write_text("SELECT DISTINCT date_add(:first, :days) AS due FROM accounts")
    main(
        [
            "sql",
            str(sql_path),
            "--sources",
            sources["awkward"],
            *date_args,
            "--set",
            "days=30",
        ]
    )
    assert "2024-02-01" in capsys.readouterr().out
