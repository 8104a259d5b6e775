"""Serialisation of the compact provider record that the pages load, and of its action items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibregrade.functions.json import is_json_object, json_field, json_truncated
from fibregrade.functions.values import cast_with_default, join_parts

# Maps each record column to its JSON key, in serialisation order.
RECORD_KEYS = {
    "track": "tr",
    "conns": "cn",
    "ok_pings": "ok",
    "all_pings": "all",
    "sla_ok": "sok",
    "sla_tot": "stot",
    "op0": "op0",
    "weak_n": "wn",
    "worst": "wk",
    "open_n": "tn",
    "tickets": "tk",
}

# JSON keys for action item fields, and the fields included in each list.
ITEM_KEYS = {"device_id": "d", "dbm": "v", "area": "a", "age_days": "g"}
LIST_FIELDS = {"worst": ("device_id", "dbm", "area"), "tickets": ("area", "age_days")}
LIST_TOTALS = {"worst": "weak_n", "tickets": "open_n"}

# JSON writer options that omit null fields.
SPARSE_JSON_OPTIONS = {"ignoreNullFields": "true"}


def action_item(**fields: Column) -> Column:
    """Build an action item struct with its fields renamed to their JSON keys."""
    return F.struct(*[value.alias(ITEM_KEYS[name]) for name, value in fields.items()])


def sparse_record() -> Column:
    """Build a provider record struct using its JSON keys. Null fields are omitted on write."""
    values = {name: F.col(name) for name in RECORD_KEYS}
    values.update({name: _items_with_json_keys(name) for name in LIST_FIELDS})
    # Cast to decimal so the value always has one fractional digit and no scientific notation.
    values["op0"] = F.col("op0").try_cast("decimal(38,1)")
    return F.struct(*[values[name].alias(key) for name, key in RECORD_KEYS.items()])


def _items_with_json_keys(name: str) -> Column:
    fields = LIST_FIELDS[name]
    return F.transform(
        name, lambda item: action_item(**{field: item[field] for field in fields})
    )


def record_columns(record: Column) -> list[Column]:
    """Unpack a `sparse_record` struct into its original columns."""

    def restore_field_names(name: str) -> Column:
        return F.transform(
            record[RECORD_KEYS[name]],
            lambda item: F.struct(
                *[item[ITEM_KEYS[f]].alias(f) for f in LIST_FIELDS[name]]
            ),
        )

    values = {name: record[key] for name, key in RECORD_KEYS.items()}
    values.update({name: restore_field_names(name) for name in LIST_FIELDS})
    values["op0"] = values["op0"].cast("double")
    return [value.alias(name) for name, value in values.items()]


def normalize_items(elements: Column) -> Column:
    """Parse JSON array elements into typed structs with defaults; null unless all are objects."""

    def parse_item(element: Column) -> Column:
        area = json_field(element, ITEM_KEYS["area"])
        age = json_truncated(element, ITEM_KEYS["age_days"])
        return F.struct(
            json_field(element, ITEM_KEYS["device_id"]).alias("device_id"),
            json_truncated(element, ITEM_KEYS["dbm"]).try_cast("int").alias("dbm"),
            cast_with_default(age, "int", 0).alias("age_days"),
            cast_with_default(area, "string", "").alias("area"),
        )

    return F.when(F.forall(elements, is_json_object), F.transform(elements, parse_item))


def items_as_text(items: Column, *fields: str) -> Column:
    """Serialise items to a single string, with ':' between fields and '|' between items."""
    item_strings = F.transform(
        items,
        lambda item: join_parts(
            F.array(*[item[f].cast("string") for f in fields]), ":"
        ),
    )
    return F.array_join(item_strings, "|")
