"""Tests for fuzzy matching of locality names. All place names are synthetic."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter

import pytest

from fibregrade.operators.localities import count_locality_spellings, match_localities
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import DEVICE_AREAS_SQL, locality_matching
from fibregrade.plans.fleet import DEVICE_SIGNAL_SQL, matched_area_hotspots
from tests.support import query, collect_sorted


@pytest.fixture
def match(table):
    def match_spellings(*spellings: tuple[str, str | None, int]) -> dict:
        addresses = [
            {
                "address": json.dumps(
                    {"address": f"House 1,{locality}", "pincode": pincode}
                )
            }
            for locality, pincode, count in spellings
            for _ in range(count)
        ]
        addresses_df = table("device_addresses", *addresses, {"address": "{bad"})
        rows = match_localities(
            count_locality_spellings(addresses_df, table("connections", {}))
        ).collect()
        return {
            (row.locality, row.pincode): (row.canonical, row.matched_by) for row in rows
        }

    return match_spellings


def test_spelling_variants_map_to_canonical_name(match):
    variants = {
        ("RAMU  nagar\t", "1"): "format",
        ("RamuNagar", "2"): "format",
        ("रामू नगर", "1"): "script",
        ("Rmu Nagar", "1"): "typo",
        ("Rammu Nagar", "1"): "typo",
        ("Ramu Nagra", "1"): "typo",
        ("Ramo Nagar", ""): "typo",
    }
    result = match(("Ramu Nagar", "1", 9), *[(*variant, 1) for variant in variants])
    expected = {**variants, ("Ramu Nagar", "1"): "exact"}
    assert result == {
        variant: ("Ramu Nagar", method) for variant, method in expected.items()
    }


def test_distinct_localities_with_similar_names_are_not_merged(match):
    result = match(
        ("Ramu Nagar", "1", 12),
        ("Rama Nagar", "1", 4),
        ("Rami Nagar", "2", 1),
        ("Sector 4", "1", 20),
        ("Sector 5", "1", 1),
        ("???", "1", 9),
        ("--", "1", 1),
    )
    assert all(
        actual == (locality, "exact") for (locality, _), actual in result.items()
    )


def test_held_out_typos_match_original_names(match):
    rng = random.Random(5)
    stems = map(
        "".join, itertools.product(["ka", "ki", "lo", "mu", "re", "zo"], repeat=3)
    )
    places = [(f"{stem.title()} Park", str(rng.randrange(40))) for stem in stems]
    expected = {}
    for name, pincode in places:
        position = rng.randrange(1, 6)
        replacement = rng.choice(["", "x"])
        expected[name[:position] + replacement + name[position + 1 :], pincode] = name

    canonical_spellings = [(*place, rng.randint(15, 40)) for place in places]
    result = match(*canonical_spellings, *[(*typo, 1) for typo in expected])
    assert all(result[place][0] == place[0] for place in places)
    assert sum(result[typo][0] == name for typo, name in expected.items()) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_matching_returns_one_row_per_pincode_and_spelling(spark, sources, data):
    expected = query(
        sources[data],
        f"""SELECT coalesce(trim(doc ->> 'pincode', ' '), ''), {sql.locality("doc")} AS name,
            count(*)
        FROM (
            SELECT {sql.json_object_or_null("address")} AS doc FROM device_addresses UNION ALL
            SELECT {sql.json_object_or_null("service_address")} FROM connections
        ) WHERE name IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted(locality_matching(spark, sources[data]))
    assert [row[:3] for row in result] == sorted(expected)
    assert all(row[3] is not None for row in result)


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_hotspots_aggregate_by_canonical_locality(spark, sources, data):
    matches = collect_sorted(
        locality_matching(spark, sources[data]), "pincode", "locality", "canonical"
    )
    canonical = {
        (pincode, locality): name.lower() for pincode, locality, name in matches
    }
    device_areas = query(
        sources[data],
        f"""SELECT coalesce(trim(pincode, ' '), ''), locality
        FROM ({DEVICE_SIGNAL_SQL}) LEFT JOIN ({DEVICE_AREAS_SQL}) USING (device_id)
        WHERE is_live AND is_customer""",
    )
    expected = Counter((area[0], canonical.get(area, "")) for area in device_areas)
    result = collect_sorted(
        matched_area_hotspots(spark, sources[data]), "pincode", "locality", "devices"
    )
    assert result == sorted((*area, count) for area, count in expected.items())
