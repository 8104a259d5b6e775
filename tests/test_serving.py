"""Tests for serving published documents and exporting sorted reports, using synthetic rows."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from fibregrade.jobs.export import export_reports, read_in_order
from fibregrade.jobs.serve import serve
from fibregrade.operators.records import sort_by_provider
from fibregrade.sources.warehouse import Warehouse
from tests.support import TODAY, day, collect_sorted, settings, write_sources

STORED_RECORD = {
    "tr": "A",
    "ok": 3,
    "all": 4,
    "wn": 5,
    "wk": [{"d": "da", "v": -30, "a": "East"}, {"d": "db", "v": -26, "a": ""}],
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SORTED_IDS = [
    "",
    " p",
    "Z",
    *(f"a{number:03}" for number in range(200)),
    "é",
    "𐀀",
    None,
]


def test_serves_page_opens_from_first_readable_location_or_live_response(
    table, tmp_path
):
    (tmp_path / "copy").write_text(
        json.dumps({"data": {"p00001": STORED_RECORD, "p00002": STORED_RECORD}})
    )
    live_record = {"sok": 4, "stot": 5, "wk": [], "tk": '[{"a": "West", "g": "9.5"}]'}
    responses_df = table(
        "live_replies", {"csp_id": "P00002", "body": json.dumps(live_record)}
    )
    urls = ["/p00001", "/service-sla/?", "/p00002", "/?track=B", "/p00003", "/?id=bad"]
    page_opens = [
        {"url": url, "session_id": 1} for url in [*urls, "/celebrate.html#p00001"]
    ]

    locations = [str(tmp_path / "missing"), str(tmp_path / "copy")]
    served_df = serve(locations, table("page_opens", *page_opens), responses_df)
    assert collect_sorted(served_df.drop("csp_id")) == [
        (
            0,
            1,
            "A",
            "stored",
            75.0,
            "amber",
            5,
            "fix_devices",
            5,
            "da",
            -30,
            None,
            "East",
        ),
        (0, 2, "A", "stored", 75.0, "amber", 5, "fix_devices", 5, "db", -26, None, ""),
        (
            1,
            0,
            "B",
            "stored",
            None,
            "idle",
            None,
            "keep_sla",
            0,
            None,
            None,
            None,
            None,
        ),
        (
            2,
            0,
            "A",
            "live",
            None,
            "idle",
            None,
            "keep_optical",
            0,
            None,
            None,
            None,
            None,
        ),
        (
            3,
            1,
            "B",
            "live",
            80.0,
            "green",
            1,
            "resolve_tickets",
            1,
            None,
            None,
            9,
            "West",
        ),
        (4, 0, "A", "not_ready", *[None] * 9),
        (5, 0, "A", "no_id", *[None] * 9),
    ]


def test_providers_sort_by_code_point_with_null_last(spark):
    df = spark.createDataFrame(
        [(csp_id,) for csp_id in reversed(SORTED_IDS)], "csp_id string"
    )
    assert [row.csp_id for row in sort_by_provider(df).collect()] == SORTED_IDS


def test_export_sorts_across_files_and_overwrites_previous_run(spark, tmp_path, output):
    def export(ids) -> None:
        snapshots = [
            {"csp_id": csp_id, "snapshot_date": day("2024-01-01")} for csp_id in ids
        ]
        warehouse = Warehouse(
            spark, write_sources(tmp_path / "sources", snapshots=snapshots)
        )
        with settings(spark, NO_COALESCE_SETTINGS):
            export_reports(warehouse, output, TODAY)

    export(["earlier"])
    export(reversed(SORTED_IDS))
    paths = sorted(Path(output.path, "provider_inputs").rglob("*.parquet"))
    saved_ids = [
        csp_id for path in paths for csp_id in pq.read_table(path)["csp_id"].to_pylist()
    ]
    assert len(paths) > 1 and saved_ids == SORTED_IDS
    numbered_rows = collect_sorted(
        read_in_order(output, "provider_inputs"), "row_no", "csp_id"
    )
    assert numbered_rows == list(enumerate(SORTED_IDS, 1))
