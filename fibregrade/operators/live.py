"""Parse replies from the on-demand lookup service, whose bodies are loosely typed JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import json
from fibregrade.functions.ids import normalize_id
from fibregrade.functions.records import (
    LIST_FIELDS,
    LIST_TOTALS,
    RECORD_KEYS,
    normalize_items,
)
from fibregrade.operators.groups import get_max_row_per_key
from fibregrade.operators.metrics import COUNT_COLUMNS

_METRIC_COLUMNS = ("conns", *COUNT_COLUMNS)


def _parse_live_list(body: Column, name: str) -> Column:
    items = normalize_items(json.json_array(body, RECORD_KEYS[name]))
    return F.transform(
        items, lambda item: F.struct(*[item[f].alias(f) for f in LIST_FIELDS[name]])
    )


def prefer_live(
    live_replies: DataFrame, records: DataFrame, lists: bool = False
) -> DataFrame:
    """Return each provider's latest reply if it has either denominator, else its stored record.

    All fields come from one source, so metrics from different times are never mixed. With `lists`,
    that source also supplies the action lists and totals, so a live record never has a stored list.
    """
    replies = live_replies.withColumn("csp_id", normalize_id(F.col("csp_id")))
    latest = get_max_row_per_key(replies, ["csp_id"], ["fetched_at", "reply_id"])

    body = F.col("body")
    has_denominator = (
        json.json_value(body, RECORD_KEYS["all_pings"]).isNotNull()
        | json.json_value(body, RECORD_KEYS["sla_tot"]).isNotNull()
    )
    list_cols = {}
    for name, total_col in LIST_TOTALS.items() if lists else ():
        list_cols[total_col] = json.json_truncated(body, RECORD_KEYS[total_col])
        list_cols[name] = _parse_live_list(body, name)
    live_struct = F.struct(
        F.lit("live").alias("origin"),
        json.json_text(body, RECORD_KEYS["track"]).alias("track"),
        *[
            json.json_integer(body, RECORD_KEYS[name]).alias(name)
            for name in _METRIC_COLUMNS
        ],
        *[value.alias(name) for name, value in list_cols.items()],
    )
    live = latest.withColumn("body", json.parse_json_safe(body)).select(
        "csp_id", F.when(has_denominator, live_struct).alias("live")
    )
    stored_struct = F.struct(
        F.lit("stored").alias("origin"), "track", *_METRIC_COLUMNS, *list_cols
    )
    stored = records.select("csp_id", stored_struct.alias("stored"))
    return (
        live.join(stored, "csp_id", "full")
        .select("csp_id", F.coalesce("live", "stored").alias("served"))
        .filter(F.col("served").isNotNull())
        .select("csp_id", "served.*")
    )


def normalize_action_items(live_replies: DataFrame) -> DataFrame:
    """Explode each reply's device and ticket lists into one typed row per item."""
    body, item = F.col("body"), F.col("item")

    def extract_list(kind: str, items_field: str, total_field: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            json.json_array(body, RECORD_KEYS[items_field]).alias("items"),
            json.json_truncated(body, RECORD_KEYS[total_field]).alias("stated_n"),
        )

    action_lists = F.array(
        extract_list("device", "worst", "weak_n"),
        extract_list("ticket", "tickets", "open_n"),
    )
    is_device = F.col("kind") == "device"
    return (
        live_replies.dropDuplicates(["reply_id"])
        .select("reply_id", json.parse_json_safe(body).alias("body"))
        .select("reply_id", F.inline(action_lists))
        .select(
            "reply_id",
            "kind",
            F.coalesce(F.nullifzero("stated_n"), F.array_size("items")).alias(
                "total_n"
            ),
            F.posexplode(normalize_items(F.col("items"))).alias("position", "item"),
        )
        .select(
            "reply_id",
            "kind",
            (F.col("position") + 1).alias("item_no"),
            "total_n",
            F.when(is_device, item["device_id"]).alias("device_id"),
            F.when(is_device, item["dbm"]).alias("dbm"),
            F.when(~is_device, item["age_days"]).alias("age_days"),
            item["area"].alias("area"),
        )
    )
