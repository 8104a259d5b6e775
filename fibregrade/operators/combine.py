"""Union and join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.operators.filters import drop_null_rows


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_empty_groups(df: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Add a null placeholder row for each group so that aggregations include empty groups."""
    return union_by_name(
        df, df.sparkSession.range(1).select(F.explode(F.lit([*groups])).alias(column))
    )


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates key skew in `facts`.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small, and otherwise splits the
    skewed partition across tasks. However, it skips the split when an aggregation before or after
    the join shares the join's partitioning, which is the usual case here. Null-safe equality hashes
    differently from the plain keys, so this join gets its own shuffles and can always be split.
    Null keys still never match, because they are dropped from `lookup` first.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    aliased_lookup = drop_null_rows(lookup, *join_keys).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts.join(aliased_lookup, join_conditions, how).drop(*aliases.values())
