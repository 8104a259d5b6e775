"""Canonicalize locality names so that spelling variants do not split lists and hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions import names
from fibregrade.operators.areas import parse_address_fields, device_areas
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.filters import drop_null_rows
from fibregrade.sources.scratch import materialize

# A name is treated as a typo only if its correction is at least this many times as frequent.
TYPO_RATIO = 4

_NO_PINCODE = ""


def _pincode() -> Column:
    return F.coalesce(F.trim("pincode"), F.lit(_NO_PINCODE)).alias("pincode")


def count_locality_spellings(
    device_addresses: DataFrame, connections: DataFrame
) -> DataFrame:
    """Count current and historical addresses per pincode and locality spelling."""
    addresses = union_by_name(
        device_addresses.select("address"),
        connections.select(F.col("service_address").alias("address")),
    )
    return (
        parse_address_fields(addresses, "address")
        .groupBy(_pincode(), "locality")
        .agg(F.count("*").alias("addresses"))
    )


def _get_most_common_spellings(keyed_spellings: DataFrame) -> DataFrame:
    """Build a `name` struct per key with its count across all pincodes and most common spelling.

    Ties are broken by preferring Latin script, then title case.
    """
    spelling = F.col("spelling")
    is_title_case = spelling == F.initcap(spelling)
    sort_key = F.struct(
        "copies", ~names.is_devanagari(spelling), is_title_case, spelling
    )
    return (
        keyed_spellings.groupBy(
            "key", names.normalize_whitespace(F.col("locality")).alias("spelling")
        )
        .agg(F.sum("addresses").alias("copies"))
        .groupBy("key")
        .agg(
            F.sum("copies").alias("uses"),
            F.max_by(spelling, sort_key).alias("spelling"),
        )
        .select("key", F.struct("uses", "key", "spelling").alias("name"))
    )


def _find_typo_corrections(localities: DataFrame) -> DataFrame:
    """Find the `intended` name for each misspelt (pincode, key).

    Matching blocks on pincode and fuzzy key, and reduces each block to its most common name to avoid
    pairwise comparison. Names with digits are skipped, since Sector 4 is not a typo of Sector 5.
    """
    key = F.col("key")
    name = F.col("name")
    intended = F.col("intended")
    alphabetic_names = localities.filter(key.rlike(r"\A[\p{L}\p{M}]+\z"))
    blocks = alphabetic_names.withColumn(
        "block", F.explode(names.fuzzy_match_keys(key))
    )
    scopes = F.array_distinct(F.array("pincode", F.lit(_NO_PINCODE)))
    candidates = (
        blocks.withColumn("pincode", F.explode(scopes))
        .groupBy("pincode", "block")
        .agg(F.max(name).alias("intended"))
    )
    is_anagram = F.array_sort(F.split(key, "")) == F.array_sort(
        F.split(intended["key"], "")
    )
    within_edit_distance = F.levenshtein(key, intended["key"]) <= F.when(
        is_anagram, 2
    ).otherwise(1)
    return (
        skew_safe_join(blocks, candidates, "pincode", "block")
        .filter((intended["uses"] >= TYPO_RATIO * name["uses"]) & within_edit_distance)
        .groupBy("pincode", "key")
        .agg(F.max(intended).alias("intended"))
    )


def match_localities(spellings: DataFrame) -> DataFrame:
    """Add the `canonical` name and `matched_by` method to the output of `count_locality_spellings`.

    Spellings that differ only in script, case or spacing are the same name. A rare name one edit from
    a much more common one in its pincode is a typo. Names without a pincode match across all pincodes.
    """
    keyed_spellings = materialize(
        spellings.withColumn("key", names.name_key(F.col("locality")))
    )
    keyed_spellings = drop_null_rows(keyed_spellings, "locality")
    with_names = materialize(
        skew_safe_join(
            keyed_spellings, _get_most_common_spellings(keyed_spellings), "key"
        )
    )
    corrections = _find_typo_corrections(
        with_names.select("pincode", "key", "name").distinct()
    )

    locality = F.col("locality")
    canonical = F.coalesce("intended.spelling", "name.spelling")
    matched_by = (
        F.when(F.col("intended").isNotNull(), "typo")
        .when(locality == canonical, "exact")
        .when(names.is_devanagari(locality) != names.is_devanagari(canonical), "script")
        .otherwise("format")
    )
    return skew_safe_join(with_names, corrections, "pincode", "key", how="left").select(
        "pincode",
        "locality",
        "addresses",
        canonical.alias("canonical"),
        matched_by.alias("matched_by"),
    )


def get_canonical_device_areas(
    device_addresses: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return each device's trimmed `pincode` and canonical `locality`."""
    matches = match_localities(count_locality_spellings(device_addresses, connections))
    locations = device_areas(device_addresses).select(
        "device_id", _pincode(), "locality"
    )
    matched = skew_safe_join(locations, matches, "pincode", "locality", how="left")
    return matched.select("device_id", "pincode", F.col("canonical").alias("locality"))
