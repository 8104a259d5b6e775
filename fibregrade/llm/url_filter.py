"""URL allowlists and blocklists, implemented with built-in Spark functions only.

A rule such as `example.org/es/` matches URLs on its host or any subdomain whose path starts with
the rule's path. To avoid a cross join, each URL is expanded into lookup expressions that could
equal a rule: a host suffix followed by a path prefix. These are equi-joined to the rules on a
four-byte SHA-256 prefix, the full digest confirms each match, and the longest rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.llm.frames import left_join_as_struct, quoted_col, unique_column_name
from fibregrade.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, or empty strings."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a DataFrame from a few (verdict, rule) pairs. Read long lists from files instead."""
    entries = F.array(
        *(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules)
    )
    typed_entries = entries.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_entries))


def _hash_columns(expression: Column, prefix_bytes: int) -> list[Column]:
    digest = F.sha2(expression, 256)
    prefix = F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return [prefix.alias("prefix"), F.unhex(digest).alias("digest")]


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each rule's host label count, path length, hashes and sortable precedence struct."""
    verdict = F.col("verdict")
    error_message = F.concat(
        F.lit("a rule's verdict must be allow or block, not "), verdict
    )
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(error_message)
    )
    parsed_rules = (
        rules.select("verdict", "rule")
        .dropna()
        .withColumns(host_and_path(F.concat(F.lit("://"), "rule")))
        .filter(F.col("host") != "")
    )
    expression = F.concat("host", "path")
    precedence = F.struct(
        F.length(expression).alias("length"),
        F.length("host").alias("host_length"),
        validated_verdict.alias("verdict"),
        expression.alias("rule"),
    )
    return parsed_rules.select(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        *_hash_columns(expression, prefix_bytes),
        precedence.alias("precedence"),
    )


def _build_lookup_expressions(urls: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Combine each URL's host suffixes and path prefixes, limited to sizes found in the rules."""
    # Safe to collect: the number of distinct sizes is bounded by the length of the longest rule.
    sizes = compiled_rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(labels)),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    prefixes = F.transform(
        F.filter(path_lengths, lambda length: length <= F.length("path")),
        lambda length: F.left("path", length),
    )
    return (
        urls.select("key", prefixes.alias("paths"), F.explode(suffixes).alias("host"))
        .select("key", "host", F.explode("paths").alias("path"))
        .select("key", F.concat("host", "path").alias("expression"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host`, `path`, best-matching `rule` and `verdict`.

    `rules` has the columns `verdict` and `rule`, and may be of any size: Spark broadcasts it only
    if it is small, and otherwise splits the skewed partition of a hot host. Rules with a null field
    or no host are skipped. Ties on rule length prefer the longer host, and then block over allow.

    If no rule matches, `rule` is null and the verdict is `default`. A URL that is null, empty or
    has no host cannot be verified and is blocked. Every input row is returned exactly once, even
    with a null or duplicate id. Existing columns with the output names are overwritten.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes from 1 to 7")
    compiled_rules = _compile_rules(rules, prefix_bytes)
    # Include the id in the join key so that a URL shared by many pages does not become a hot key.
    join_key = F.struct(
        quoted_col(id_column).alias("id"), quoted_col(url_column).alias("url")
    )
    urls = pages.select(join_key.alias("key")).withColumns(
        host_and_path(F.col("key.url"))
    )

    lookup_hashes = _build_lookup_expressions(urls, compiled_rules).select(
        "key", *_hash_columns(F.col("expression"), prefix_bytes)
    )
    candidates = lookup_hashes.join(
        compiled_rules.withColumnRenamed("digest", "rule_digest"), "prefix"
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = candidates.groupBy("key").agg(
        F.max(match_precedence).alias("winner")
    )

    match_column = unique_column_name(pages, "found")
    best_match = quoted_col(match_column)["winner"]
    url_parts = host_and_path(quoted_col(url_column))
    fallback_verdict = F.when(url_parts["host"] == "", BLOCK).otherwise(default)
    output_columns = {
        **url_parts,
        "rule": best_match["rule"],
        "verdict": F.coalesce(best_match["verdict"], fallback_verdict),
    }
    return (
        left_join_as_struct(pages, join_key, best_matches, match_column)
        .withColumns(output_columns)
        .drop(match_column)
    )
