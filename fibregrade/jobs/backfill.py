"""Backfill historical provider inputs into a table partitioned by `as_of`."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from fibregrade.operators.history import dates_between, build_inputs_history
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import OutputFolder

INPUTS = "provider_inputs"

# Dates rebuilt per scan of the sources. This also bounds the work lost if a run is interrupted.
DATES_PER_BATCH = 31

_RULES_KEY = f"{INPUTS}:rules"


def _batch_date_ranges(
    days: Sequence[date], batch_size: int
) -> Iterator[tuple[date, date]]:
    """Yield the inclusive start and end of each batch of at most `batch_size` consecutive dates."""
    start = None
    for day, next_day in zip(days, [*days[1:], None]):
        start = start or day
        if (
            next_day is None
            or (next_day - day).days > 1
            or (next_day - start).days >= batch_size
        ):
            yield start, day
            start = None


def backfill(
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_RULES,
    dates_per_pass: int = DATES_PER_BATCH,
) -> None:
    """Publish the missing partitions from `start_date` through `end_date`, inclusive.

    Point-in-time inputs never change, so an interrupted backfill can simply resume. Rules that
    differ from those the table was built with are rejected, to keep its partitions comparable.
    """
    release = output.current()
    rules_json = json.dumps(asdict(rules))
    if INPUTS in release and release.marks.get(_RULES_KEY) != rules_json:
        raise ValueError(
            f"{output.path} was built under other rules; use a new output for {rules}"
        )
    existing = release.partitions(INPUTS)
    missing = [
        day for day in dates_between(start_date, end_date) if str(day) not in existing
    ]
    facts = tables["snapshots"], tables["telemetry"], tables["complaints"]
    for start, end in _batch_date_ranges(missing, dates_per_pass):
        with output.publish() as draft:
            draft.replace_partitions(
                INPUTS, build_inputs_history(*facts, start, end, rules), "as_of"
            )
            draft.marks[_RULES_KEY] = rules_json
